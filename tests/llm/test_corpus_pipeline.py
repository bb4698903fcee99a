from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_its_input_columns_and_only_drops_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        left = {r.doc_id for r in out.select("doc_id").collect()}
        assert left <= ids and len(left) == out.count(), name
        if i == 0:
            good = [d for d, quality in labels.items() if quality == 1]
            assert sum(d in left for d in good) > 0.95 * len(good)
        if i < 4:
            assert out.schema == docs.schema and len(left) < len(ids), name
        docs, ids = out, left
    assert docs.columns == ["doc_id", "n_tokens", "token_ids", "text"] and len(ids) > 500


def test_missing_and_repeated_ids_lose_no_text(spark, data_dir, prose, odd_texts):
    folder = f"{data_dir}/sf0.001"
    passage = max((r.text or "" for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (5, prose(3, 80)), (5, prose(3, 80)), (6, prose(4, 80)), (6, prose(1, 80)),
            (7, prose(4, 80) + " more"), (6, passage), (8, prose(5, 80)), *((9, text) for text in odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("x"), "key": F.lit(1), "component_id": F.lit(2)})
    stages = dict(corpus_pipeline.STAGES)
    left = corpus_pipeline.stored(stages["exact dedup"](spark, docs, folder), "test-stage")
    texts = [r.text or "" for r in left.collect()]
    assert left.columns == docs.columns and len({t.lower() for t in texts}) == len(texts) == len({(t or "").lower() for _, t in rows})
    left = corpus_pipeline.stored(stages["near dedup"](spark, left, folder), "test-stage")
    texts = [r.text or "" for r in left.collect()]
    assert {prose(1, 80), prose(2, 80), prose(3, 80), prose(5, 80), passage} <= set(texts) and sum(t.startswith(prose(4, 80)) for t in texts) == 1
    left = stages["benchmark decontamination"](spark, left, folder)
    assert left.count() == len(texts) - 1 and passage not in {r.text for r in left.collect()}


def test_every_stage_takes_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0, name
