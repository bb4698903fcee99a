import random
import re

import pytest
from pyspark.sql import functions as F

from tidyreel.llm import near_duplicates as near_duplicates_module
from tidyreel.llm.components import connected_components
from tidyreel.llm.near_duplicates import Settings, _block, _spots_of_rest, _with_first_block, near_duplicates


def expected(rows, width=3, percent=85):
    """Components by comparing every pair of texts."""
    sets = {}
    for doc_id, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[doc_id] = ({tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if len(found) >= width
                        else {tuple(found)} if found else set())
    component = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def copies(prose, group, count, edits):
    words = prose(group, 120).split()
    for i in range(count):
        draw, copy = random.Random(group * 1000 + i), list(words)
        for _ in range(draw.randrange(edits)):
            copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("settings", [Settings(), Settings(block_documents=8, block_shingles=2000),
                                      Settings(shingle_words=5, percent=80, bands=32)])
def test_groups_equal_those_of_all_pairs(spark, prose, odd_texts, settings):
    texts = [prose(s, 5 + s) for s in range(60)] + odd_texts * 2
    for group, count, edits in ((901, 60, 7), (902, 25, 4), (903, 3, 2), (904, 30, 1)):
        texts += copies(prose, group, count, edits)
    texts.append(texts[3].upper())
    order = list(range(1, len(texts) + 1))
    random.Random(5).shuffle(order)
    rows = list(zip(order, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumns({"component_id": F.lit("clash"), "tile": F.lit(1)})
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, settings).collect()}
    assert got == expected(rows, settings.shingle_words, settings.percent)


def test_empty_table_and_missing_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (None, None), (7, "a b c d"), (7, "a b c d"), (9, "x y z q")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == [(7, 2, 7, True), (7, 2, 7, True), (9, 2, 9, True),
                                                 (None, 0, None, False), (None, 2, None, False)]


@pytest.mark.parametrize("n", [5_000, 20_000])
def test_large_groups_of_near_copies_take_linear_work(spark, n):
    settings = Settings()
    blocks = -(-n // settings.block_documents)
    members = (spark.range(n).select(F.lit(1).cast("long").alias("cluster"), F.lit(blocks).cast("long").alias("blocks"),
                                     F.col("id").alias("doc_id"), F.lit(0).alias("n_shingles"))
               .withColumn("block", _block("blocks")))
    assert _with_first_block(members, "n_shingles").count() < 2.2 * n
    links = spark.range(11, n).select(F.col("id").alias("a"), F.lit(10).cast("long").alias("b"))
    spots = _spots_of_rest(members, connected_components(links), settings)  # documents 0 to 9 are apart from the others
    assert n <= spots.count() <= n + 10 * blocks


def test_signatures_are_not_copied_for_every_band(spark, monkeypatch):
    placed, deal = [], near_duplicates_module._with_first_block
    monkeypatch.setattr(near_duplicates_module, "_with_first_block", lambda rows, value: placed.append(rows) or deal(rows, value))
    rows = [(doc, 7 * doc, bytearray(32), [doc % 2, 10 + doc]) for doc in range(6)]
    distinct = spark.createDataFrame(rows, "doc_id long, set_a long, signature binary, bands array<long>")
    links = near_duplicates_module._estimated_links(distinct, Settings())
    assert {tuple(r) for r in links.collect()} == {(2, 0), (4, 0), (3, 1), (5, 1)}
    plan = placed[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "signature" not in plan.split("Generate explode")[1].splitlines()[1]
