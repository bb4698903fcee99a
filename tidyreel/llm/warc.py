"""Web pages written to WARC archives, and read back through an index of byte ranges.

Each task writes archives of its own and returns an index entry per record: archive, offset, length,
URL and payload digest. Reading starts from the index: the entries wanted are sorted by place, and
records that lie close together are fetched in one read.

Every record is a gzip member of its own, so a record can be unpacked without what lies before it.
Archives are opened through pyarrow's file systems, so the shared folder may be local or remote.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm.tables import shuffle_width, stored
from tidyreel.session import fresh_dir, table_path

#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 256 << 20
#: Records of one archive are fetched together while their ranges are this close and this long in all.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string, refers_to long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of equal payloads of at least 100 bytes, the row with the smallest id is stored as ``response``
    and the others as ``revisit`` records that refer to it. A null ``html`` is an empty payload. Rows
    without an id are always stored in full. ``folder`` must be new; archives left by a failed task
    are in no index entry. The index is itself a table in the shared storage.
    """
    placed = _referred(pages)
    file_system, root = fs.FileSystem.from_uri(folder)
    file_system.create_dir(root, recursive=True)
    return stored(placed.mapInArrow(_writer(folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), INDEX), "warc-index")


def _referred(pages: DataFrame) -> DataFrame:
    """Pages with the digest of their payload and the page that they refer to, if any.

    The digests of shared payloads are written before the join, which lets Spark split the copies of a very common page.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha2("html", 256).alias("digest")
    shared = stored(rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", digest)
                    .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                    "shared-payloads")
    return (rows.select("*", digest).join(shared.hint("merge"), "digest", "left")
            .select("page_id", "url", "html", "digest", F.expr("if(first <> page_id, first, null)").alias("refers_to")))


def _record(row: dict, date: str) -> bytes:
    payload = row["html"].encode() if row["refers_to"] is None else b""
    kind = "response" if row["refers_to"] is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(row['page_id'])}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join((row['url'] or '').split())}", f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if row["page_id"] is not None:
        head.append(f"X-Page-ID: {row['page_id']}")
    if row["refers_to"] is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(row['refers_to'])}", f"X-Refers-To-Page-ID: {row['refers_to']}",
                 f"X-Payload-Length: {len(row['html'].encode())}"]
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder)
        archive, out, offset, entries = None, None, 0, []
        for batch in batches:
            for low in range(0, batch.num_rows, 64):
                for row in batch.slice(low, 64).to_pylist():
                    if out is None:
                        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = file_system.open_output_stream(f"{root}/{archive}", compression=None)
                    record = _record(row, date)
                    out.write(record)
                    entries.append({"page_id": row["page_id"], "url": row["url"], "archive": archive, "offset": offset,
                                    "length": len(record), "payload_digest": row["digest"],
                                    "record_type": "response" if row["refers_to"] is None else "revisit", "refers_to": row["refers_to"]})
                    offset += len(record)
                if offset >= ARCHIVE_BYTES:
                    out.close()  # entries are only returned for archives that are complete
                    yield pa.RecordBatch.from_pylist(entries, _SCHEMA)
                    out, entries = None, []
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(entries, _SCHEMA)

    return write


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("archive", pa.string()), ("offset", pa.int64()),
                     ("length", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_records(index: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records that ``index`` selects, as read from the archives in ``folder``.

    Sizes and digests of responses are taken from the payload itself, those of revisits from the
    record's header. With ``payloads``, the column ``payload`` holds the stored bytes (none for a
    revisit).
    """
    schema = RECORDS + (", payload binary" if payloads else "")
    ranges = (index.select("archive", "offset", "length").withColumn("span", F.expr(f"offset div {READ_BYTES}"))
              .repartition(shuffle_width(index.sparkSession), "archive", "span").sortWithinPartitions("archive", "offset"))
    return ranges.mapInArrow(_reader(folder, payloads), schema)


def _reader(folder: str, payloads: bool):
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * payloads
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in _close_together(batch.to_pylist()):
                first, last = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
                with file_system.open_input_file(f"{root}/{run[0]['archive']}") as archive:
                    data = archive.read_at(last - first, first)
                rows = [_parsed(data[r["offset"] - first : r["offset"] - first + r["length"]]) for r in run]
                yield pa.RecordBatch.from_pylist([{n: row[n] for n in names} for row in rows], schema)

    return read


def _close_together(ranges: list[dict]) -> Iterator[list[dict]]:
    """Sorted byte ranges in runs that are worth one read each."""
    run: list[dict] = []
    for entry in ranges:
        if run and (entry["archive"] != run[0]["archive"]
                    or entry["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES
                    or entry["offset"] + entry["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def _parsed(member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    payload = rest[: int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None, "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "record_type": fields["WARC-Type"], "refers_to": int(fields["X-Refers-To-Page-ID"]) if revisit else None, "payload": payload}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table written to WARC archives in the shared folder and read back."""
    archives = fresh_dir(spark, "warc")
    index = write_archives(spark.read.parquet(table_path(folder, "pages")), archives)
    return read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
