"""Credentials in documents, judged by who else has them.

Texts are scanned for things that look like credentials. For every value found, the distinct
repositories and owners that have it are counted over the whole corpus: a value that many owners
share is a copied example, one that a single owner has may well be live. That also settles long
random-looking tokens without a telling name beside them, which are reported unless they are copied examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm.tables import documents, stored

KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")

FOUND = "doc_id long, repository string, owner string, spans array<struct<start:int,kind:int,end:int,secret:string>>"


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Credential-like spans of a text, as start, kind, end and value, in order.

    Offsets count code points. The kinds are numbered as in ``KINDS``. A ``token`` is at least 24
    characters long, mixes upper case, lower case and digits, and touches no other span.
    """
    spans = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        spans += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted(spans)
    for m in _TOKEN.finditer(text):
        value = m[0]
        if (re.search("[A-Z]", value) and re.search("[a-z]", value) and re.search("[0-9]", value)
                and not any(start < m.end() and m.start() < end for start, _, end, _ in taken)):
            spans.append((m.start(), 3, m.end(), value))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.string())]))
    for batch in batches:
        found = [[{"start": a, "kind": k, "end": b, "secret": hashlib.sha256(value.encode()).hexdigest()}
                  for a, k, b, value in find_secrets(text.as_py())] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "repository", "owner")), pa.array(found, kind)],
                                         names=["doc_id", "repository", "owner", "spans"])


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _number_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(docs: DataFrame, repository: Column, owner: Column, examples_from: int = 3) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its credential spans and how far their values have spread.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_spans``, those of these three
    kinds; ``spans``, with lone tokens that are no examples; ``n_live``, spans whose value one owner
    has; and ``n_example``, those whose value at least ``examples_from`` owners have in as many
    repositories. Only SHA-256 hashes of values leave the scan. A null text has no spans; all rows
    without an owner count as one owner's. Repositories of two owners differ, whatever their names.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_scan, FOUND).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("secret", F.col("span.secret"))
    pairs = each.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    # Written before the join, which lets Spark split the uses of a very common value.
    owners = stored(pairs.groupBy("secret", "owner").agg(F.count("*").alias("repositories")).groupBy("secret").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "owners")
    example = (F.col("owners") >= examples_from) & (F.col("repositories") >= examples_from)
    judged = (each.join(owners, "secret").where((F.col("span.kind") < 3) | ~example).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end"))).alias("spans"),
        F.count_if(F.col("owners") == 1).alias("n_live"),
        F.count_if(example).alias("n_example")))
    spans = F.coalesce("judged.spans", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    base = F.filter(spans, lambda s: s["kind"] < 3)
    return (found.select("row", "doc_id").join(judged.alias("judged"), "row", "left")
            .select("doc_id", *(_number_of(spans, kind).alias(f"n_{KINDS[kind]}") for kind in range(3)),
                    _listed(base).alias("base_spans"), _listed(spans).alias("spans"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example"))))


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents table. A source is an owner, and its texts in one language a repository."""
    found = secret_scan(documents(spark, folder), F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live", "n_example")
