"""Benchmark passages in documents.

The test items are cut into windows of consecutive normalised words. Their hashes are broadcast,
every document is scanned for them, and each hit is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.tables import documents, identified_texts
from tidyreel.session import table_path

#: Bytes of benchmark text broadcast at once. A larger benchmark is scanned for in several parts.
BROADCAST_BYTES = 64 << 20

HITS = "doc_id long, text_hash long, n_words long, starts array<int>, ends array<int>, items array<string>"


@dataclass
class Passages:
    """Windows of the test items: by width their sorted hashes, and by their words the items they stand in."""

    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[bytes, set[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[str, str]], width: int) -> Passages:
        out, found_hashes = cls(), {}
        texts = pa.array([text for _, text in rows], pa.string())
        for first, data, offsets in words.text_slices(texts):
            found = words.find_words(data, offsets, words.ALPHANUMERIC, True)
            hashes = found.hashes()
            for i, (low, high) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
                if low == high:
                    continue
                size = min(width, high - low)
                found_hashes.setdefault(size, []).append(words.window_hashes(hashes[low:high], size))
                for at in range(low, high - size + 1):
                    out.items.setdefault(_phrase(found, at, size), set()).add(rows[first + i][0])
        out.hashes = {size: np.unique(np.concatenate(parts)) for size, parts in found_hashes.items()}
        return out


def _phrase(found: words.Words, at: int, size: int) -> bytes:
    spans = zip(found.starts[at : at + size].tolist(), found.ends[at : at + size].tolist(), strict=True)
    return b" ".join(found.data[a:b].tobytes() for a, b in spans)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per row of ``docs``: its words, those covered by benchmark windows, and the items they come from.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A window is
    ``width`` consecutive words of an item of ``benchmark`` (``item_id``, ``text``); a shorter item
    is one window. Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as
    sorted strings) and ``contaminated``. A null, empty or wordless text has no words and no hits;
    items without words, or without an id, match nothing.
    """
    texts = identified_texts(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // broadcast_bytes + 1
    scans = []
    for part in range(parts):
        rows = [tuple(r) for r in items.where(F.expr(f"pmod(xxhash64(text), {parts}) = {part}")).collect()]
        passages = docs.sparkSession.sparkContext.broadcast(Passages.of(rows, width))
        scans.append(texts.mapInArrow(_scanner(passages), HITS))
    hits = scans[0] if parts == 1 else _merged(scans)
    covered = F.expr("size(array_distinct(flatten(zip_with(starts, ends, (a, b) -> sequence(a, b - 1)))))")
    return hits.select("doc_id", "n_words",
                       F.when(F.size("starts") > 0, covered).otherwise(0).cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"), F.array_sort("items").alias("items"),
                       (F.size("starts") > 0).alias("contaminated"))


def _merged(scans: list[DataFrame]) -> DataFrame:
    """One row per document from the scans for each part of a large benchmark."""
    rows = scans[0]
    for scan in scans[1:]:
        rows = rows.unionByName(scan)
    one = rows.groupBy("doc_id", "text_hash", "n_words").agg(
        F.collect_set(F.struct("starts", "ends")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"), (F.count("*") / len(scans)).cast("int").alias("copies"))
    return (one.withColumns({"starts": F.flatten("spans.starts"), "ends": F.flatten("spans.ends")})
            .withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
            .select("doc_id", "text_hash", "n_words", "starts", "ends", "items"))


def _scanner(passages):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Passages = passages.value
        filters = {}
        for size, hashes in known.hashes.items():
            filters[size] = np.zeros(1 << 22, dtype=bool)
            filters[size][hashes & np.uint64((1 << 22) - 1)] = True
        for batch in batches:
            for first, data, offsets in words.text_slices(batch.column("text")):
                found = words.find_words(data, offsets, words.ALPHANUMERIC, True)
                hashes, count = found.hashes(), len(offsets) - 1
                spans: dict[int, list[tuple[int, int]]] = {}
                items: dict[int, set[str]] = {}
                for size, wanted in known.hashes.items():
                    windows = words.window_hashes(hashes, size)
                    at = np.flatnonzero(filters[size][windows & np.uint64((1 << 22) - 1)])
                    at = at[np.isin(windows[at], wanted)]
                    doc = np.searchsorted(found.bounds, at, side="right") - 1
                    inside = at + size <= found.bounds[doc + 1]
                    for p, d in zip(at[inside].tolist(), doc[inside].tolist(), strict=True):
                        if sources := known.items.get(_phrase(found, p, size)):
                            items.setdefault(d, set()).update(sources)
                            own, low = spans.setdefault(d, []), p - int(found.bounds[d])
                            if own and own[-1][0] <= low <= own[-1][1]:
                                own[-1] = (own[-1][0], max(own[-1][1], low + size))
                            else:
                                own.append((low, low + size))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, count), batch.column("text_hash").slice(first, count),
                     pa.array(np.diff(found.bounds)),
                     pa.array([[a for a, _ in spans.get(i, ())] for i in range(count)], pa.list_(pa.int32())),
                     pa.array([[b for _, b in spans.get(i, ())] for i in range(count)], pa.list_(pa.int32())),
                     pa.array([sorted(items.get(i, ())) for i in range(count)], pa.list_(pa.string()))],
                    names=["doc_id", "text_hash", "n_words", "starts", "ends", "items"])

    return scan


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the documents table."""
    found = benchmark_hits(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
