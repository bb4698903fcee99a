import math
import re
from collections import Counter

from tidyreel.plans.search import latest_overviews, search, write_word_index


def expected(texts, query):
    """Scores by reading every text."""
    words = {i: Counter(w.lower() for w in re.findall(r"[^\W_]+", t)) for i, t in texts.items()}
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    scores = dict.fromkeys(texts, 0.0)
    for word in {w.lower() for w in re.findall(r"[^\W_]+", query)}:
        holders = sum(word in c for c in words.values())
        for i, c in words.items():
            if c[word]:
                scores[i] += (math.log(1 + (len(texts) - holders + 0.5) / (holders + 0.5))
                              * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * sum(c.values()) / mean))
    ranked = sorted(((-round(s, 6), i) for i, s in scores.items() if round(s, 6) > 0))
    return [(query, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]


def test_matches_scores_of_every_text(spark, scratch):
    texts = {"1": "A ship, a SHIP!", "2": "The ship_wreck", "10": "ship at 7 o'clock", "3": "", "4": "--", "5": "Éclair à la carte",
             "6": "the the the " * 5000, "7": "The ship_wreck"}
    write_word_index(spark.createDataFrame(list(texts.items()), "id string, text string"), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    for query in ["ship ship", "THE éclair", "7", "unknown", "", "?!"]:
        assert [tuple(r) for r in search(index, [query, query]).orderBy("rank").collect()] == expected(texts, query)
    assert [r.id for r in search(index, ["ship"], top=2).orderBy("rank").collect()] == [r[2] for r in expected(texts, "ship")[:2]]


def test_empty_catalog(spark, scratch):
    write_word_index(spark.createDataFrame([], "id string, text string"), f"{scratch}/index")
    index = spark.read.schema("word string, id string, length int, uses long, starts long").parquet(f"{scratch}/index")
    assert search(index, ["ship"]).collect() == []


def test_one_overview_per_film(spark):
    rows = [("1", "False", "a"), ("1", "False", "b"), ("1", "False", None), ("2", "True", "c"), ("3", None, "d"), (None, "False", "e")]
    catalog = spark.createDataFrame(rows, "id string, adult string, overview string")
    assert [tuple(r) for r in latest_overviews(catalog).collect()] == [("1", "b")]
