import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tidyreel.llm.exact_duplicates import Directory, exact_duplicates


def test_groups_equal_those_of_a_dictionary(spark, odd_texts, prose):
    texts = odd_texts * 2 + [prose(s % 9, 40) for s in range(60)] + [prose(1, 40).upper(), "É", "é"]
    rows = list(enumerate(texts))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(doc_id)
    expected = {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for d in ids}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("clash"), "bucket": F.lit(1)})
    for capacity in (3, 1_000_000):
        got = exact_duplicates(docs, capacity=capacity).collect()
        assert len(got) == len(rows) and set(map(tuple, got)) == expected


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "b"), (3, "a"), (3, "a")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, False)]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_full_buckets():
    grown = Directory.grown({0: 5, 1: 5, 8: 2, 15: 1}, finest=4, capacity=5)
    assert grown == Directory(4, (0, 1, 2, 4, 8))
    assert Directory.grown({}, 4, 5) == Directory(0, (0,))
