"""Exact duplicate texts, found with an extendible-hash index kept on shared files.

Every text has a 64-bit key, whose leading bits name a slot of the directory and so a bucket. A
bucket with too many keys is split by one more bit, doubling the directory when needed. Texts then go
to their bucket, where those of equal key are chained and their bytes compared: each distinct text
becomes one entry, however many copies there are, because copies are combined before they move. The
index is written bucket by bucket, each owned by one range of keys, and every row looks its entry up
there by key and SHA-256. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm.tables import documents, identified_texts, stored
from tidyreel.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Directory:
    """Buckets of an extendible hash: the first slot of each, in order, out of ``2 ** depth`` slots."""

    depth: int
    firsts: tuple[int, ...]

    @classmethod
    def grown(cls, counts: dict[int, int], finest: int, capacity: int) -> Directory:
        """Split buckets until none holds more than ``capacity`` keys.

        ``counts`` has the keys per slot of a directory of depth ``finest``, where splitting ends.
        """
        total, done, depth = sum(counts.values()), [], 0
        open_buckets = [(0, 0, counts, total)]  # depth, leading bits, slots, entries
        while open_buckets:
            level, prefix, slots, entries = open_buckets.pop()
            if entries <= capacity or level == finest:
                done.append((prefix << (finest - level)))
                depth = max(depth, level)
                continue
            bit = finest - level - 1
            for side in (0, 1):
                part = {slot: n for slot, n in slots.items() if (slot >> bit) & 1 == side}
                open_buckets.append((level + 1, prefix * 2 + side, part, sum(part.values())))
        return cls(depth, tuple(sorted(first >> (finest - depth) for first in done)))

    def bucket(self, key: Column) -> Column:
        """The number of the bucket that owns a key."""
        if not self.depth:
            return F.lit(0)
        owners = ", ".join(str(bisect_right(self.firsts, slot) - 1) for slot in range(1 << self.depth))
        return F.element_at(F.expr(f"array({owners})"), F.shiftrightunsigned(key, 64 - self.depth).cast("int") + 1)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 50_000,
                     finest: int = 12) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are after lower-casing A-Z alone. Of equal texts the row with
    the largest id stays. A null text counts as empty. A row without an id counts in its group and
    is never kept; ``keep_id`` is null if no row of the group has one. Rows that repeat both the id
    and the text are all marked kept, as the id is all that could tell them apart.
    ``capacity`` is the number of keys a bucket holds before it is split, down to ``2 ** finest``
    buckets.
    """
    texts = identified_texts(docs, id_col, text_col).select("doc_id", F.translate("text", UPPER, LOWER).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    slots = keyed.select("key").distinct().groupBy(F.shiftrightunsigned("key", 64 - finest).alias("slot")).count().collect()
    directory = Directory.grown({r["slot"]: r["count"] for r in slots}, finest, capacity)
    placed = keyed.withColumn("bucket", directory.bucket(F.col("key")))
    entries = stored(placed.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries")
    path = fresh_dir(docs.sparkSession, "hash-index")
    (entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(path))
    index = docs.sparkSession.read.schema(entries.schema).parquet(path)
    return (placed.select("doc_id", "bucket", "key", F.sha2("text", 256).alias("text_sha256")).join(index, ["bucket", "key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(documents(spark, folder))
