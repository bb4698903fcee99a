import gzip
import hashlib

from tidyreel.llm.warc import read_records, write_archives
from tidyreel.session import fresh_dir

SCHEMA = "page_id long, url string, html string"


def test_pages_come_back_with_repeats_as_revisits(spark, odd_texts):
    rows = [(i, f"http://x.test/{i}\r\nX: y", text) for i, text in enumerate(odd_texts * 3)]
    rows += [(None, None, "word " * 30_000), (None, "u", "short")]
    folder = fresh_dir(spark, "test-warc")
    index = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), folder)
    got = read_records(index, folder, payloads=True).collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first.setdefault(html, page_id)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        response = page_id is None or first.get(html, page_id) == page_id
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if response else "revisit",
                         None if response else first[html], data if response else b""))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_selected_records_are_read_from_readable_archives(spark):
    folder = fresh_dir(spark, "test-warc")
    pages = spark.createDataFrame([(i, f"http://x.test/{i}", f"page {i}") for i in range(50)], SCHEMA)
    index = write_archives(pages, folder)
    assert {r.page_id for r in read_records(index.where("page_id % 10 = 3"), folder).collect()} == {3, 13, 23, 33, 43}
    entry = index.first()
    text = gzip.open(f"{folder.removeprefix('file:')}/{entry.archive}").read().decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and f"WARC-Target-URI: {entry.url}\r\n" in text
    empty = write_archives(pages.limit(0), fresh_dir(spark, "test-warc"))
    assert read_records(empty, folder).count() == 0
