import re

import pytest
from pyspark.sql import functions as F

from tidyreel.llm.decontamination import benchmark_hits

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, width=10):
    windows = {}
    for item, text in items:
        found = split(text)
        size = min(width, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    out = []
    for doc_id, text in texts:
        found, hit, sources = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if own := windows.get(tuple(found[i:i + size])):
                    hit.update(range(i, i + size))
                    sources |= own
        out.append((doc_id, len(found), len(hit), len(sources), sorted(sources), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 300])
def test_hits_equal_those_of_a_plain_scan(spark, odd_texts, prose, broadcast_bytes):
    items = [(i, prose(100 + i, 14 + i)) for i in range(12)] + [(20, "Short one"), (21, ""), (22, None), (20, prose(101, 11)), (23, "--")]
    leaked = [prose(s, 30) + " " + prose(100 + s % 12, 14 + s % 12).upper().replace(" ", "_") + " " + prose(s + 50, 20) for s in range(20)]
    texts = odd_texts + leaked + ["a short ONE, short one", prose(100, 9), prose(100, 10)] + [leaked[0]] * 2
    rows = [(i // 2 if i > 20 else i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"items": F.lit(1), "item_id": F.lit(2)})
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(docs, bench, broadcast_bytes=broadcast_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_hits(docs, none).collect()] == [(1, 3, 0, 0, [], False)]
    assert benchmark_hits(docs.limit(0), none).count() == 0
