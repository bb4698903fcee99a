"""Table lifecycle: create, replace, clear, upsert, chunked and incremental loads."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tidyreel.sinks.ledger import ChunkedLoad, IncrementalCounts, chunks_of, input_files
from tidyreel.sources.tables import RATINGS_SCHEMA


def people(spark, data):
    return spark.createDataFrame(data, "id string, name string, score double")


def _ratings_files(spark, scratch, data_dir, parts=4):
    src = f"{scratch}/source"
    spark.read.parquet(f"{data_dir}/sf0.001/movie_ratings.parquet").repartition(parts).write.parquet(src)
    return src


def test_chunked_load_resumes_without_reloading(spark, scratch, data_dir):
    src = _ratings_files(spark, scratch, data_dir)
    two_files = 2 * max(size for _, size in input_files(spark, src))
    load = ChunkedLoad(spark, f"{scratch}/ratings", f"{scratch}/ledger", RATINGS_SCHEMA)
    load.run(src, two_files, max_chunks=1)
    assert len(load.ledger.entries()) == 1
    # A file that sorts before all others arrives between the stop and the restart.
    extra = f"{scratch}/extra"
    spark.createDataFrame([(1, 2, 3.0, 4)], RATINGS_SCHEMA).coalesce(1).write.parquet(extra)
    shutil.copy(input_files(spark, extra)[0][0].removeprefix("file:"), f"{src}/a-first.parquet")
    report = load.run(src, two_files)
    load.run(src, two_files)
    expected = rows(spark.read.parquet(src))
    assert rows(load.read()) == expected and report.rows_loaded == len(expected)
    assert len(load.ledger.entries()) == 3


def test_chunks_hold_files_up_to_a_size():
    files = [("a", 4), ("b", 5), ("c", 20), ("d", 1), ("e", 0)]
    assert chunks_of(files, 10) == [["a", "b"], ["c"], ["d", "e"]]
    assert chunks_of([], 10) == []


def test_incremental_counts_equal_full_recount(spark, scratch, data_dir):
    ratings = spark.read.parquet(f"{data_dir}/sf0.001/movie_ratings.parquet")
    counts = IncrementalCounts(spark, scratch, ["movieId", "rating"], "userId", "movieId bigint, rating double")
    digit = F.abs(F.coalesce(F.col("timestamp"), F.lit(0))) % 3
    for d in range(3):
        assert counts.apply(f"b{d}", ratings.where(digit == d))
    assert not counts.apply("b1", ratings.where(digit == 1))
    full = (ratings.dropna(subset=["movieId", "rating"]).groupBy("movieId", "rating")
            .agg(F.count("userId").alias("n")))
    assert rows(counts.read()) == rows(full)


def test_validation_jobs_write_both_outputs(spark, data_dir):
    import glob
    from tidyreel.plans import catalog, ratings
    from tidyreel.session import shared_dir
    folder = f"{data_dir}/sf0.01"
    bad = ratings.validate_ratings(spark, folder)
    root = bad.inputFiles()[0].split("/quarantine/")[0].replace("file:", "")
    valid = spark.read.parquet(f"{root}/valid")
    assert valid.count() + bad.count() == spark.read.parquet(f"{folder}/movie_ratings.parquet").count()
    quarantined = catalog.validate_catalog_rows(spark, folder)
    croot = quarantined.inputFiles()[0].split("/quarantine/")[0].replace("file:", "")
    total = spark.read.parquet(f"{croot}/clean").count() + spark.read.parquet(f"{croot}/quarantine").count()
    assert total == spark.read.parquet(f"{folder}/catalog_movies.parquet").count()
    assert shared_dir(spark) and glob.glob(f"{croot}/quarantine/*.parquet")
