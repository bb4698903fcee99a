"""Plan checks: no Python evaluation, pruned scans, partial aggregation."""

import json

import pytest

from tidyreel import config
from tidyreel.plans import catalog, movies, ratings, wiki
from tidyreel.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [(wiki, "clean_wiki_movies"), (wiki, "parse_budget"), (wiki, "sparse_column_report"),
        (catalog, "clean_catalog"), (catalog, "validate_catalog_rows"), (ratings, "rating_count_pivot"),
        (ratings, "user_activity_summary"), (movies, "movies_with_ratings"), (movies, "reconciliation_report")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_no_python_in_plans(spark, data_dir, mod, job):
    plan = _plan(getattr(mod, job)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ratings_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(ratings.rating_counts(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "timestamp" not in scan.split("]")[0]
    assert "partial_count" in plan


def test_movie_counts_aggregate_before_join(spark, data_dir):
    plan = _plan(movies.movies_with_ratings(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


def test_json_array_and_lines_sources(spark, tmp_path):
    records = [{"a": 1}, {"b": [1, 2]}]
    (tmp_path / "one.json").write_text(json.dumps(records))
    (tmp_path / "bad.json").write_text('[{"a": 1}, {"b"')  # made-up truncated file for the test
    df = tables.scan_json_records(spark, str(tmp_path / "*.json"))
    got = sorted((r["src_file"].rsplit("/", 1)[1], r["src_pos"], r["record"]) for r in df.collect())
    assert got[0][0] == "bad.json" and got[1:] == [("one.json", 0, '{"a":1}'), ("one.json", 1, '{"b":[1,2]}')]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.jsonl").write_text("\n".join(json.dumps(r) for r in records))
    ordered = [r["record"] for r in tables.scan_json_records(spark, str(lines), json_lines=True)
               .orderBy("src_file", "src_pos").collect()]
    assert ordered == [json.dumps(r) for r in records]


def test_catalog_csv_with_quoted_newlines(spark, tmp_path):
    header = ",".join(tables.CATALOG_SCHEMA.fieldNames())
    values = ['' for _ in tables.CATALOG_SCHEMA.fieldNames()]
    values[0], values[5], values[9] = "False", "7", '"A tale, with ""quotes""\nand a newline"'
    (tmp_path / "catalog.csv").write_text(header + "\n" + ",".join(values) + "\n")
    row = tables.scan_catalog_csv(spark, str(tmp_path / "catalog.csv")).collect()[0]
    assert row["id"] == "7" and row["overview"] == 'A tale, with "quotes"\nand a newline' and row["title"] is None


def test_hot_key_dedup_combines_before_shuffle(spark):
    from pyspark.sql import functions as F
    from tidyreel.operators import clean
    # One NULL key holds most rows, spread over many partitions.
    df = (spark.range(0, 20000, numPartitions=16)
          .select(F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("k"),
                  F.col("id").alias("pos"), (F.col("id") * 7).alias("v")))
    first = clean.dedupe_keep_first(df, ["k"], ["pos"])
    plan = _plan(first)
    exchange_at = plan.index("Exchange")
    assert "partial_min_by" in plan[exchange_at:]
    got = {r["k"]: r["pos"] for r in first.collect()}
    assert got[None] == 1 and len(got) == 1 + 20000 // 3 + 1


def test_ratings_csv_round_trip(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,11,4.5,1425941529\n,12,,\n")
    got = [tuple(r) for r in tables.scan_ratings_csv(spark, str(tmp_path / "ratings.csv")).collect()]
    assert got == [(1, 11, 4.5, 1425941529), (None, 12, None, None)]


def test_each_json_file_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": 1}, null, "x"]')
    (tmp_path / "b.json").write_text("[]")
    (tmp_path / "c.json").write_text('[{"k": ')  # cut off on purpose
    records = tables.scan_json_records(spark, str(tmp_path))
    assert sorted((r.src_file[-6:], r.src_pos, r.record) for r in records.collect()) == [
        ("a.json", 0, '{"k":1}'), ("a.json", 1, "null"), ("a.json", 2, '"x"'), ("c.json", 0, '[{"k": ')]
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
