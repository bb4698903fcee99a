"""Commit ledgers for loads that must survive stops and restarts.

A ledger is a folder with one small Parquet entry per committed unit of
work (a chunk of input files, an applied batch). Work is written first,
idempotently, to a location derived from its id; the ledger entry is written
last and is the commit point. On restart, units with an entry are skipped
and any other unit is redone from scratch, so each unit lands exactly once.
Only ids and counts reach the driver: one row per unit.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyreel.sinks.tables import LoadReport, path_exists

ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("detail", T.StringType()),
    T.StructField("committed_at", T.DoubleType()),
])

CHUNK_BYTES = 64 * 1024 ** 3


class CommitLedger:
    """Committed unit ids with their row counts, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> list:
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.path}/*.entry").collect()
        return sorted(rows, key=lambda r: r["seq"])

    def committed(self) -> set[str]:
        return {r["entry_id"] for r in self.entries()}

    def record(self, entry_id: str, seq: int, rows: int, seconds: float, detail: str = "") -> None:
        """Commit one unit. Rewriting the same id is harmless."""
        row = [(entry_id, seq, rows, seconds, detail, time.time())]
        (self.spark.createDataFrame(row, ENTRY_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/{entry_id}.entry"))


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of the files under ``path``, by path. Their contents are not read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return sorted((r["path"], r["length"]) for r in files.collect())


def chunks_of(files: Sequence[tuple[str, int]], chunk_bytes: int) -> list[list[str]]:
    """Consecutive files grouped up to ``chunk_bytes``; a larger file is a chunk of its own."""
    chunks, size = [], 0
    for path, length in files:
        if not chunks or size + length > chunk_bytes:
            chunks.append([])
            size = 0
        chunks[-1].append(path)
        size += length
    return chunks


class ChunkedLoad:
    """Append Parquet files to a table chunk by chunk, restartably.

    The ledger names the files of every committed chunk; each call forms new
    chunks of the files it does not name yet, so files that arrive between two
    calls never move a loaded file into another chunk. A chunk's rows go to a
    folder of their own, which readers see once the ledger names it. A chunk
    interrupted midway is therefore written again and counted once.
    """

    def __init__(self, spark: SparkSession, table_path: str, ledger_path: str, schema: T.StructType):
        self.spark = spark
        self.table_path = table_path.rstrip("/")
        self.ledger = CommitLedger(spark, ledger_path)
        self.schema = schema

    def run(self, source_path: str, chunk_bytes: int = CHUNK_BYTES, max_chunks: int | None = None) -> LoadReport:
        """Load the pending files of ``source_path`` (at most ``max_chunks`` chunks this call)."""
        start = time.time()
        entries = self.ledger.entries()
        loaded = {path for e in entries for path in e["detail"].split("\n")}
        total = sum(e["rows"] for e in entries)
        pending = [f for f in input_files(self.spark, source_path) if f[0] not in loaded]
        for seq, files in enumerate(chunks_of(pending, chunk_bytes)[:max_chunks], len(entries) + 1):
            began, chunk = time.time(), uuid.uuid4().hex
            self.spark.read.schema(self.schema).parquet(*files).write.parquet(self._chunk_path(chunk))
            rows = self.spark.read.parquet(self._chunk_path(chunk)).count()
            self.ledger.record(chunk, seq, rows, time.time() - began, "\n".join(files))
            total += rows
        return LoadReport("ratings", total, time.time() - start)

    def _chunk_path(self, chunk: str) -> str:
        return f"{self.table_path}/chunk={chunk}"

    def read(self) -> DataFrame:
        """The rows of all committed chunks."""
        committed = sorted(self.ledger.committed())
        if not committed:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._chunk_path(c) for c in committed])


class IncrementalCounts:
    """Group counts merged batch by batch into stored snapshots.

    Each applied batch writes a new snapshot ``state/v=<seq>`` holding the
    previous counts plus the batch's own counts, then commits the batch id
    with the snapshot number. The state is always the latest committed
    snapshot, so a batch interrupted before its commit leaves no trace and
    a batch applied before is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], counted: str,
                 key_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.counted = counted
        self.schema = f"{key_schema}, n bigint"
        self.ledger = CommitLedger(spark, f"{self.root}/ledger")
        self._entries: list | None = None

    def _snapshot(self, seq: int) -> str:
        return f"{self.root}/state/v={seq}"

    def entries(self) -> list:
        """Committed batches; read from the ledger once, then kept current by :meth:`apply`."""
        if self._entries is None:
            self._entries = self.ledger.entries()
        return self._entries

    def read(self) -> DataFrame:
        entries = self.entries()
        if not entries:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self._snapshot(entries[-1]["seq"]))

    def apply(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge a batch's counts; returns False when it was applied before.

        One writer per state folder is assumed; a new instance rereads the
        ledger, so a restarted process picks up where the last commit left.
        """
        entries = self.entries()
        if batch_id in {e["entry_id"] for e in entries}:
            return False
        start = time.time()
        seq = (entries[-1]["seq"] if entries else 0) + 1
        delta = (batch.dropna(subset=self.keys).groupBy(*self.keys)
                 .agg(F.count(F.col(self.counted)).alias("n")))
        merged = (self.read().unionByName(delta).groupBy(*self.keys)
                  .agg(F.sum("n").cast("bigint").alias("n")))
        merged.write.mode("overwrite").parquet(self._snapshot(seq))
        rows = self.spark.read.parquet(self._snapshot(seq)).count()
        self.ledger.record(batch_id, seq, rows, time.time() - start)
        self._entries = [*entries, {"entry_id": batch_id, "seq": seq, "rows": rows}]
        return True
