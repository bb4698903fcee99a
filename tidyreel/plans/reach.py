"""How many different users rated films of a genre, for any span of days.

Users cannot be added up over days, as the same ones return. Each day and genre therefore keeps a small
sketch of its users. Sketches merge into one of any span without going back to the ratings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.functions import text as tx
from tidyreel.plans.catalog import listed_items
from tidyreel.plans.ratings import valid_ratings
from tidyreel.session import fresh_dir, written
from tidyreel.sources.tables import read_catalog, read_ratings

#: A sketch has two to this power of registers, 4 KB at most, and a standard error of 1.6%.
SKETCH_POWER = 12


def film_genres(catalog: DataFrame) -> DataFrame:
    """``movieId`` and the distinct names of its genres, ``genres``, for non-adult films; genres without a name are left out."""
    items = (catalog.where(F.col("adult") == "False")
             .select(F.col("id").try_cast("bigint").alias("movieId"), F.inline(listed_items("genres", F.lit(False)))))
    return (items.where("movieId IS NOT NULL AND name IS NOT NULL")
            .groupBy("movieId").agg(F.collect_set("name").alias("genres")))


def write_daily_reach(ratings: DataFrame, genres: DataFrame, path: str) -> None:
    """Write one sketch of users per UTC day and genre to a new folder."""
    # Written first, so that Spark can split the ratings of a very popular film.
    rated = ratings.join(written(genres, "film-genres"), "movieId")
    (rated.select(tx.epoch_to_timestamp(F.col("timestamp")).cast("date").alias("day"), F.explode("genres").alias("genre"), "userId")
     .groupBy("day", "genre").agg(F.hll_sketch_agg("userId", SKETCH_POWER).alias("users")).write.parquet(path))


def reach_between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Per genre, the estimated number of users from day ``first`` to day ``last``, both included."""
    return (daily.where(F.col("day").between(first, last)).groupBy("genre")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users")))


def reach_by_calendar(daily: DataFrame) -> DataFrame:
    """The estimated number of users per genre in every month, every year and the whole time."""
    def merged(rows: DataFrame, first_day) -> DataFrame:
        return rows.groupBy(first_day.alias("day"), "genre").agg(F.hll_union_agg("users").alias("users"))

    # Each span is merged from the next shorter ones.
    months = written(merged(daily, F.trunc("day", "month")), "monthly-reach")
    years = written(merged(months, F.trunc("day", "year")), "yearly-reach")
    spans = {"month": months, "year": years, "all": merged(years, F.lit("1995-01-01").cast("date"))}
    parts = [rows.select(F.lit(span).alias("span"), F.col("day").alias("first_day"), "genre", F.hll_sketch_estimate("users").alias("n_users"))
             for span, rows in spans.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rater_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated users per genre and month, year and whole time, answered from stored daily sketches."""
    path = fresh_dir(spark, "daily-reach")
    write_daily_reach(valid_ratings(read_ratings(spark, folder)), film_genres(read_catalog(spark, folder)), path)
    return reach_by_calendar(spark.read.parquet(path))
