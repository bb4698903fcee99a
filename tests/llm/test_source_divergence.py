import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyreel.llm.source_divergence import Settings, source_divergence


def expected(rows, settings):
    """The same shares from dictionaries, in Python integers."""
    counts, n_docs = {}, {}
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        n_docs.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang, sources in counts.items():
        terms = [t for t, n in n_docs[lang].items() if n >= settings.min_documents]

        def shares(counter):
            total = sum(counter[t] for t in terms)
            return {t: 1 + settings.unit * (counter[t] + settings.smoothing) // (total + settings.smoothing * len(terms)) for t in terms}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in terms), other.encode()) for other, q in own.items() if other != source]
            best = [(whole[t] - p[t], t.encode()) for t in terms if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:settings.top_terms])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("settings", [Settings(min_documents=8, top_terms=12), Settings(min_documents=8, top_terms=12, digest_bits=7),
                                      Settings(min_documents=8, top_terms=12, held_rows=300, tile_sources=2, tile_terms=9)])
def test_shares_equal_those_of_dictionaries(spark, odd_texts, settings):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abÉßд漢xyz") for _ in range(draw.randrange(1, 12))) for _ in range(150)]
    rows = []
    for i in range(600):
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", "é", None, "S1"])
        usual = vocabulary[: 40 + 10 * len(source or "")] if source != "s3" else vocabulary[30:]
        rows.append((draw.choice(["en", "de", None]), source, draw.choice([" ", "1", "-"]).join(draw.choice(usual) for _ in range(draw.randrange(25))).title()))
    rows += [("en", "s1", text) for text in odd_texts] + rows[:20] + [("fr", "x", "lone"), ("fr", "y", None), ("it", "z", "alone"), ("en", "none", "7")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3).withColumns({"n": F.lit("x"), "term": F.lit(1), "rank": F.lit(1)})
    assert sorted(map(tuple, source_divergence(docs, settings).collect())) == expected(rows, settings)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
