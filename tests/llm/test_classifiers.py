import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyreel.llm import quality, toxicity
from tidyreel.llm.labelled import best_temperature, held_out


def held_out_rows(module, spark, folder, label):
    scores = module.scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return rows


def test_quality_of_documents_never_learnt_from(spark, data_dir):
    rows = held_out_rows(quality, spark, f"{data_dir}/sf0.1", "quality")
    assert np.mean([r.predicted for r in rows if r.label == 1]) > 0.97
    assert np.mean([r.predicted for r in rows if r.label == 0]) < 0.2


def test_toxicity_of_documents_never_learnt_from(spark, data_dir):
    rows = held_out_rows(toxicity, spark, f"{data_dir}/sf0.1", "toxic")
    assert np.mean([r.predicted for r in rows if r.label == 1]) > 0.75
    assert np.mean([r.predicted for r in rows if r.label == 0]) < 0.02


def test_toxicity_learns_that_two_words_count_only_together(spark):
    draw = random.Random(1)
    rows = []
    for i in range(3000):
        a, b = draw.random() < 0.5, draw.random() < 0.5
        filler = [f"w{draw.randrange(30)}" for _ in range(6)]
        rows.append((i, " ".join(filler + ["awful"] * a + ["people"] * b), int(a and b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    seen = docs.where(held_out(F.col("doc_id"))).select("toxic", toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in seen]) > 0.97


def test_toxicity_learns_a_neutral_word_that_matters_only_next_to_an_insult(spark):
    draw = random.Random(2)
    rows = []
    for i in range(4000):
        awful, people = draw.random() < 0.3, draw.random() < 0.5
        vile = not people and draw.random() < 0.3  # as many toxic texts without "people" as with it
        filler = [f"w{draw.randrange(30)}" for _ in range(6)]
        rows.append((i, " ".join(filler + ["awful"] * awful + ["people"] * people + ["vile"] * vile), int(awful and people or vile)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    seen = docs.where(held_out(F.col("doc_id"))).select("toxic", toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in seen]) > 0.97


@pytest.mark.parametrize(("module", "score"), [(quality, quality.quality_score), (toxicity, toxicity.toxicity_score)])
def test_odd_texts_missing_labels_and_empty_tables(spark, odd_texts, module, score):
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(odd_texts)], "doc_id long, text string").withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(None, 1, 1)] + [(i, i % 2, None if i == 3 else i % 2) for i in range(len(odd_texts))], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        got = docs.select(score(module.train(docs, known), F.col("text")).alias("score")).collect()
        assert len(got) == len(odd_texts) and all(0 <= r.score <= 1 for r in got)
    assert docs.limit(0).select(score(module.train(docs.limit(0), labels), F.col("text"))).count() == 0


def test_temperature_calms_overconfident_scores():
    labels = np.array([1.0, 1, 1, 0] * 50)
    assert best_temperature(np.full(200, 8.0), labels) > 5
