"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of hashed word shingles, and every set a MinHash signature. Groups of
   the signature's minima form band keys; of the minima themselves only the low bits are kept.
2. Texts with equal sets are collapsed to one representative.
3. Representatives sharing a band key are candidates. Within a key, similarities are estimated by
   counting equal low bits, corrected for bits that agree by chance. This joins candidates into
   clusters that hold every link, bar a chance of about one in a million.
4. Within a cluster, the full shingle sets are compared, and only links confirmed there count.

Groups of any size are dealt out in blocks of a fixed number of documents, so that no task holds a
whole group, and no pair of documents is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.components import connected_components
from tidyreel.llm.tables import (binary_rows, documents, group_bounds, identified_texts, shuffle_width, stored,
                                 to_binary, whole_groups)


@dataclass(frozen=True)
class Settings:
    """What counts as a near duplicate, and how candidates are found.

    With 24 bands of 5 minima, a pair of similarity 0.85 shares no band with probability 8e-7.
    ``slack`` is how far below the threshold an estimate may fall, about five standard deviations.
    """

    shingle_words: int = 3
    percent: int = 85
    bands: int = 24
    band_rows: int = 5
    kept_bits: int = 2
    slack: float = 0.19
    block_documents: int = 256
    block_shingles: int = 1 << 18

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows


#: Parts in which a cluster of more than one block is joined with facts about it.
SHARES = 256

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def near_duplicates(docs: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are separated by ASCII white space, and A-Z count as a-z. Two documents are linked when
    the shared part of their shingle sets is at least ``percent`` per cent of the union.
    ``component_id`` is the smallest id reachable over links; that document is ``kept``.
    A text with fewer words than a shingle is one shingle. A null, empty or blank text has none and
    is linked with nothing. Rows with the same id count as one document; a row without an id is
    returned with a null ``component_id`` and is not kept.
    """
    texts = identified_texts(docs, id_col, text_col)
    sketches = stored(texts.mapInArrow(_sketcher(settings), SKETCH), "sketches")
    distinct = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                      .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
                           F.first("bands").alias("bands")), "distinct-sets")
    clusters = connected_components(_estimated_links(distinct, settings))
    # The list of clustered documents grows with the corpus, so it is never broadcast.
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).hint("merge")
    sets = stored(texts.join(members, "doc_id").mapInArrow(
        _set_builder(settings), "doc_id long, cluster long, n_shingles long, shingles binary"), "shingle-sets")
    found = connected_components(_confirmed_links(sets, settings))
    groups = (distinct.select("set_a", "set_b", "n_shingles", F.col("doc_id").alias("node"))
              .join(found, "node", "left")
              .select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(groups, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(documents(spark, folder))


def shingle_sets(found: words.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, with the bounds of each text."""
    hashes = found.hashes()
    windows = words.window_hashes(hashes, width)
    sets = []
    for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if high - low >= width:
            sets.append(np.unique(windows[low : high - width + 1]))
        else:
            sets.append(words.window_hashes(hashes[low:high], high - low) if high > low else hashes[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else hashes[:0], bounds


def _sketcher(settings: Settings):
    draws = np.random.default_rng(20240229).integers(0, 1 << 32, (2, settings.minima), dtype=np.uint64).astype(np.uint32)
    factors, offsets = draws[0] | np.uint32(1), draws[1]

    def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts), settings.minima), dtype=np.uint32)
        for k in range(settings.minima):
            ranks = short * factors[k] + offsets[k]
            ranks ^= ranks >> np.uint32(15)
            ranks *= np.uint32(0x2C1B3C6D)
            out[:, k] = np.minimum.reduceat(ranks, starts)
        return out

    def low_bits(minima: np.ndarray) -> np.ndarray:
        """Bit plane after bit plane, each padded to whole 64-bit words."""
        width = -(-settings.minima // 64) * 64
        planes = np.zeros((len(minima), settings.kept_bits, width), dtype=bool)
        for bit in range(settings.kept_bits):
            planes[:, bit, : settings.minima] = (minima >> np.uint32(bit)) & np.uint32(1)
        return np.packbits(planes, axis=-1, bitorder="little").reshape(len(minima), -1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(words.find_words(data, offsets, words.SPACED, True), settings.shingle_words)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                set_a, set_b = (np.zeros(len(sizes), dtype=np.uint64) for _ in range(2))
                bands = np.zeros((len(filled), settings.bands), dtype=np.uint64)
                bits = np.zeros((len(filled), 0), dtype=np.uint8)
                if len(filled):
                    starts = bounds[:-1][filled]
                    set_a[filled] = np.add.reduceat(hashes, starts)
                    set_b[filled] = np.add.reduceat(words.mix(hashes + np.uint64(1)), starts)
                    minima = signatures(hashes, starts)
                    bits = low_bits(minima)
                    for band in range(settings.bands):
                        key = np.full(len(filled), band + 1, dtype=np.uint64)
                        for k in range(band * settings.band_rows, (band + 1) * settings.band_rows):
                            key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + minima[:, k])
                        bands[:, band] = key
                rows = np.zeros(len(sizes) + 1, dtype=np.int64)
                rows[1:] = np.cumsum(sizes > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes), pa.array(set_a.view(np.int64)),
                     pa.array(set_b.view(np.int64)), to_binary(bits, rows * (bits.shape[1] if len(filled) else 0)),
                     pa.ListArray.from_arrays(pa.array((rows * settings.bands).astype(np.int32)),
                                              pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return sketch


def _set_builder(settings: Settings):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(words.find_words(data, offsets, words.SPACED, True), settings.shingle_words)
                count = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, count), batch.column("cluster").slice(first, count),
                     pa.array(np.diff(bounds)), to_binary(hashes, bounds)],
                    names=["doc_id", "cluster", "n_shingles", "shingles"])

    return build


def _block(blocks: str) -> F.Column:
    """A block for each document, spread evenly whatever its id."""
    return F.expr(f"pmod(xxhash64(doc_id), {blocks})")


def _per_share(clusters: DataFrame) -> DataFrame:
    """A row of facts about each cluster, once for every share of its documents.

    Documents look the facts up by cluster and share, so that no task receives all of a large cluster.
    """
    return clusters.withColumn("share", F.explode(F.expr(f"sequence(0L, {SHARES - 1}L)")))


def _dealt(tiles: DataFrame) -> DataFrame:
    """Rows of a tile together and in order, tiles spread over the cluster."""
    return tiles.repartition(shuffle_width(tiles.sparkSession), "tile").sortWithinPartitions("tile")


def _estimated_links(distinct: DataFrame, settings: Settings) -> DataFrame:
    """Links that join all documents of a band whose estimated similarity comes near the threshold.

    Bands of more than one block are compared in two steps, as large clusters are in ``_confirmed_links``.
    """
    # Written before the join, which lets Spark split the documents of a very common band.
    shared = stored(distinct.select(F.explode("bands").alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
                    .select("cluster", F.ceil(F.col("n") / settings.block_documents).alias("blocks")), "shared-bands")
    # Few documents share a band, so signatures join only those that do. The list of shared bands grows with the corpus and is never broadcast.
    placed = (distinct.select(F.explode("bands").alias("cluster"), "doc_id", "set_a").join(shared.hint("merge"), "cluster")
              .join(distinct.select("doc_id", "set_a", "signature"), ["doc_id", "set_a"]).withColumn("block", _block("blocks")))
    by_chance = 0.5 ** settings.kept_bits
    least = settings.percent / 100 - settings.slack
    differing = int((1 - (least * (1 - by_chance) + by_chance)) * settings.minima)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            ids = table.column("doc_id").to_numpy()
            bits = binary_rows(table.column("signature"), "<u8")[0].reshape(len(ids), settings.kept_bits, -1)
            bounds = group_bounds(table.column("tile").to_numpy())
            yield _links(_joined(ids[a:b], _differing(bits[a:b]) <= differing)
                         for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))

    links = stored(_dealt(_with_first_block(placed, "signature")).mapInArrow(estimate, "a long, b long"), "estimated")
    large = shared.where("blocks > 1")
    if large.isEmpty():
        return links
    members = (distinct.select(F.explode("bands").alias("cluster"), "doc_id").join(large, "cluster")
               .select("cluster", "blocks", _block("blocks").alias("block"), "doc_id", F.lit(0).alias("n_shingles")))
    groups = connected_components(links)
    spots = _spots_of_rest(members, groups, settings)
    return _as_links(groups).unionByName(_dealt(spots.join(distinct.select("doc_id", "signature"), "doc_id").select("tile", "doc_id", "signature"))
                             .mapInArrow(estimate, "a long, b long"))


def _with_first_block(placed: DataFrame, value: str) -> DataFrame:
    """Tiles that compare every block of a cluster with itself and with block 0, at most two rows per document on average."""
    return (placed.withColumn("with", F.explode(F.expr("if(block = 0, sequence(0L, blocks - 1), array(block))")))
            .select(F.xxhash64("cluster", "with").alias("tile"), "doc_id", value))


def _per_block(clusters: DataFrame) -> DataFrame:
    """A row of facts about each cluster, once for every block of it, so that no task looks them up for a whole cluster."""
    return clusters.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")


def _as_links(groups: DataFrame) -> DataFrame:
    """Connected groups as one link per document, which stand for all the links they were found by."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _spots_of_rest(large: DataFrame, groups: DataFrame, settings: Settings) -> DataFrame:
    """Tiles that compare documents which ``groups`` leave apart from their cluster's largest group with all others.

    ``large`` has the documents of clusters of more than one block. Only ids are dealt out here.
    """
    grouped = stored(large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .withColumn("group", F.coalesce("component", "doc_id")), "large-clusters")
    main = (grouped.groupBy("cluster", "blocks", "group").agg(F.count("*").alias("n"))
            .groupBy("cluster", "blocks").agg(F.max_by("group", F.struct("n", "group")).alias("main")))
    apart = stored(grouped.join(_per_block(main), ["cluster", "block"]).where("group <> main"), "apart")
    rest = _per_block(apart.groupBy("cluster", "blocks").agg(
        F.ceil(F.greatest(F.count("*") / settings.block_documents, F.sum("n_shingles") / settings.block_shingles)).alias("rests")))
    queries = (apart.join(rest, ["cluster", "block"]).withColumn("rest", _block("rests"))
               .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    others = grouped.join(rest, ["cluster", "block"]).withColumn("rest", F.explode(F.expr("sequence(0L, rests - 1)")))
    return (queries.select("cluster", "rest", "block", "doc_id").unionByName(others.select("cluster", "rest", "block", "doc_id"))
            .distinct().select(F.xxhash64("cluster", "rest", "block").alias("tile"), "doc_id"))


def _differing(bits: np.ndarray) -> np.ndarray:
    """For each pair of signatures, the number of minima whose kept bits differ."""
    out = np.zeros((len(bits), len(bits)), dtype=np.int32)
    for word in range(bits.shape[2]):
        unequal = np.zeros((len(bits), len(bits)), dtype=np.uint64)
        for plane in range(bits.shape[1]):
            unequal |= bits[:, None, plane, word] ^ bits[None, :, plane, word]
        out += np.bitwise_count(unequal)
    return out


def _joined(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links among ``ids`` reduced to one per document: to the first one it can reach."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        reached = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (reached == label).all():
            break
        label = reached
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _links(pairs) -> pa.RecordBatch:
    left, right = zip(*pairs, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])


def _confirmed_links(sets: DataFrame, settings: Settings) -> DataFrame:
    """Links between documents whose full shingle sets are similar enough.

    A cluster of one block is compared at once. In a larger one, every block is first compared with
    block 0, which joins nearly all documents of a group of copies. The documents still apart from
    the cluster's largest group are then compared with all others, in blocks.
    """
    # Written before the join: Spark then knows how few clusters are large, and leaves the shingle sets where they are.
    sizes = stored(sets.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
                   .select("cluster", F.ceil(F.greatest(F.col("n") / settings.block_documents,
                                                        F.col("s") / settings.block_shingles)).alias("blocks"))
                   .where("blocks > 1"), "cluster-blocks")
    placed = (sets.withColumn("share", _block(str(SHARES))).join(_per_share(sizes), ["cluster", "share"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", _block("blocks")))
    links = stored(_dealt(_with_first_block(placed, "shingles")).mapInArrow(_comparer(settings), "a long, b long"), "confirmed")
    if sizes.isEmpty():
        return links
    large = placed.where("blocks > 1").select("cluster", "blocks", "block", "doc_id", "n_shingles")
    groups = connected_components(links)
    spots = stored(_spots_of_rest(large, groups, settings), "spots")
    tiles = spots.join(sets.select("doc_id", "shingles"), "doc_id").select("tile", "doc_id", "shingles")
    return _as_links(groups).unionByName(_dealt(tiles).mapInArrow(_comparer(settings), "a long, b long"))


def _comparer(settings: Settings):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            ids = table.column("doc_id").to_numpy()
            hashes, rows = binary_rows(table.column("shingles"), "<u8")
            bounds = group_bounds(table.column("tile").to_numpy())
            yield _links(_joined(ids[a:b], _similar(hashes[rows[a] : rows[b]], rows[a : b + 1] - rows[a], settings.percent))
                         for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))

    return compare


def _similar(hashes: np.ndarray, bounds: np.ndarray, percent: int, columns: int = 4096) -> np.ndarray:
    """Which sets of a tile are linked, from exact intersection sizes.

    The shared shingles become columns of a 0/1 matrix, whose product with itself counts them.
    """
    sizes = np.diff(bounds)
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    used = uses > 1
    number = np.cumsum(used) - 1
    row, keep = np.repeat(np.arange(len(sizes)), sizes), used[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(used.sum()), columns):
        a, b = np.searchsorted(column, [low, low + columns])
        part = np.zeros((len(sizes), columns), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += (part @ part.T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
