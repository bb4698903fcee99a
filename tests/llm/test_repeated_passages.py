import hashlib
import random
import re

from pyspark.sql import functions as F

from tidyreel.llm.repeated_passages import repeated_passages


def expected(rows, width=50):
    """Every window of every text in a dictionary."""
    split = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, found in split:
        for i in range(len(found) - width + 1) if doc_id is not None else ():
            window = tuple(found[i:i + width])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, found in split:
        gone = set()
        for i in range(len(found) - width + 1) if doc_id is not None else ():
            if first[tuple(found[i:i + width])] < doc_id:
                gone.update(range(i, i + width))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        out.append((doc_id, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_removed_words_equal_those_of_a_dictionary_of_windows(spark, odd_texts, prose):
    draw, passages = random.Random(3), [prose(500 + i, 45 + 9 * i) for i in range(12)]
    texts = odd_texts * 2
    for i in range(150):
        parts = [prose(i, draw.randrange(90))]
        for _ in range(draw.randrange(4)):
            cut = draw.choice(passages).split()
            low = draw.randrange(0, 30)
            parts += [draw.choice(["\t", "\n ", " "]).join(cut[low:low + draw.randrange(20, 140)]), prose(draw.randrange(10**6), draw.randrange(30))]
        texts.append(" ".join(parts))
    texts += [texts[60]] * 4 + ["again " * n for n in (49, 50, 51, 130, 300)]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    rows = [*zip(ids, texts, strict=True), (None, texts[60]), (3, texts[60]), (3, texts[61])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).withColumns({"row": F.lit(1), "phrase": F.lit("x")})
    assert sorted(map(tuple, repeated_passages(docs).collect()), key=str) == expected(rows)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_every_occurrence_in_a_passage_s_first_document_loses_what_is_older(spark, prose):
    shared, before, after = prose(1, 60), prose(2, 60), prose(3, 60)
    twice = " ".join([before, shared, after] * 2)
    for rows in ([(1, "again " * 50), (2, "again " * 300)],
                 [(1, f"{prose(4, 60)} {shared} {prose(5, 60)}"), (2, twice), (3, twice)],
                 [(1, shared), (2, f"{before} {shared} {after}"), (2, f"{before} {shared} {after}")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert sorted(map(tuple, repeated_passages(docs).collect()), key=str) == expected(rows)
