"""Ratings: typing, validation, counting and summaries.

The ratings table is by far the largest input and is skewed: one film can
hold a large share of all rows and one user rates in bulk. Every job here
is an aggregate with map-side combining (partial aggregation before the
shuffle), so a hot key costs one partial row per input partition, never a
task holding all its rows. Joins to the catalog happen after aggregation,
on tables with one row per film.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidyreel import config
from tidyreel.functions import text as tx
from tidyreel.operators import profile, reshape
from tidyreel.plans import catalog as catalog_plan
from tidyreel.session import fresh_dir, shared_dir
from tidyreel.sources.tables import read_catalog, read_rating_deliveries, read_ratings

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
SPAN_SECONDS = 30 * 86400


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rated_at``, the UTC wall-clock time of the epoch seconds."""
    return ratings.select("userId", "movieId", "rating",
                          tx.epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def _epoch(day: str) -> Column:
    """Epoch seconds of a UTC midnight, fixed here so the session time zone plays no part."""
    return F.lit(calendar.timegm(datetime.date.fromisoformat(day).timetuple()))


def rating_rule() -> Column:
    """The first rating rule a row breaks, or NULL."""
    lo, hi = _epoch(config.RATING_TIME_LO), _epoch(config.RATING_TIME_HI)
    c = F.col
    return (F.when(c("userId").isNull() | c("movieId").isNull(), F.lit("null_key"))
            .when(c("rating").isNull(), F.lit("null_rating"))
            .when(~c("rating").isin(config.RATING_VALUES), F.lit("rating_domain"))
            .when(c("timestamp").isNull(), F.lit("null_timestamp"))
            .when((c("timestamp") < lo) | (c("timestamp") >= hi), F.lit("timestamp_range")))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``)."""
    checked = ratings.withColumn("reason", rating_rule())
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(rating_rule().isNull())


def write_ratings_split(ratings: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid and quarantined rating rows to separate Parquet outputs."""
    good, bad = split_ratings(ratings)
    good.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def counts_per_movie_rating(ratings: DataFrame) -> DataFrame:
    """``movieId, rating, n``: n counts rows with a non-null userId."""
    return reshape.group_count(ratings, ["movieId", "rating"], "userId")


def rating_pivot(ratings: DataFrame, fill: int | None = None) -> DataFrame:
    """One row per rated film with one count column per half-star value."""
    return reshape.pivot_counts(ratings, "movieId", "rating", config.RATING_VALUES,
                                config.RATING_COLUMNS, "userId", fill=fill)


def catalog_titles(catalog_typed: DataFrame) -> DataFrame:
    """One row per catalog id with its smallest non-null title."""
    return catalog_typed.groupBy("id").agg(F.min("title").alias("title"))


def summary_per_movie(ratings: DataFrame, catalog_typed: DataFrame) -> DataFrame:
    """Per catalog film with valid ratings: count, mean and distinct raters."""
    stats = valid_ratings(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("n_users"))
    titles = catalog_titles(catalog_typed)
    joined = stats.join(titles, stats["movieId"] == titles["id"], "inner")
    return joined.select("movieId", "title", "n_ratings", "mean_rating", "n_users")


# ---------------------------------------------------------------- jobs

def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its typed rating time."""
    return typed_ratings(read_ratings(spark, folder))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows with a missing key, an off-scale rating or an implausible time.

    Valid and quarantined rows are written to separate outputs in a new
    folder; the quarantine is returned read back.
    """
    root = fresh_dir(spark, "ratings-validation")
    write_ratings_split(read_ratings(spark, folder), f"{root}/valid", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def ratings_at_value(spark: SparkSession, folder: str, value: float = 1.5) -> DataFrame:
    """Every rating row with the given star value, for a spot check (pushed to the scan)."""
    return read_ratings(spark, folder).where(F.col("rating") == F.lit(value))


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film and rating value."""
    return counts_per_movie_rating(read_ratings(spark, folder))


def rating_count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated film, one count column per half-star value (NULL when absent)."""
    return rating_pivot(read_ratings(spark, folder))


def ratings_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every ratings column."""
    return profile.describe_numeric(read_ratings(spark, folder), RATING_COLUMNS)


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of the rating values."""
    return profile.histogram(read_ratings(spark, folder), "rating", 10)


def distinct_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct rating row."""
    return read_ratings(spark, folder).distinct()


def repeated_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows occurring more than once, with their number of copies."""
    grouped = read_ratings(spark, folder).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's most recent rating of each film (highest rating on a tie), and how many it replaces.

    Two combining hash aggregates: the highest rating per (user, film,
    time), then per (user, film) the rating at the latest of those now
    unique times. This avoids the sort-based aggregate a struct maximum
    would need.
    """
    per_time = ratings.dropna(subset=RATING_COLUMNS).groupBy("userId", "movieId", "timestamp").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("copies"))
    latest = per_time.groupBy("userId", "movieId").agg(
        F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp"),
        F.sum("copies").cast("bigint").alias("n_ratings"))
    return latest.select("userId", "movieId", "rating", "timestamp", "n_ratings")


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recent rating of each film, with its number of ratings."""
    return latest_ratings(read_ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film id that matches no catalog id.

    Ratings are counted per film first, so the anti-join runs between two
    film-sized tables whatever the skew of the ratings.
    """
    counts = (read_ratings(spark, folder).where(F.col("movieId").isNotNull())
              .groupBy("movieId").agg(F.count(F.lit(1)).alias("n")))
    cat = read_catalog(spark, folder)
    ids = cat.where(F.col("id").rlike(tx.DIGITS_TEXT)).select(F.col("id").try_cast("bigint").alias("id"))
    ids = ids.where(F.col("id").isNotNull()).distinct()
    return counts.join(ids, counts["movieId"] == ids["id"], "left_anti")


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog film: ratings, mean rating and distinct raters."""
    return summary_per_movie(read_ratings(spark, folder), catalog_plan.clean_catalog(spark, folder))


def top_rated_movies(spark: SparkSession, folder: str, n: int = 100, min_ratings: int = 50) -> DataFrame:
    """The ``n`` best-rated films among those with at least ``min_ratings`` ratings."""
    summary = movie_rating_summary(spark, folder).where(F.col("n_ratings") >= min_ratings)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()]
    top = summary.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "movieId", "title", "n_ratings", "mean_rating")


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per UTC calendar year of rating time."""
    rows = typed_ratings(valid_ratings(read_ratings(spark, folder))).withColumn("year", F.year("rated_at"))
    # One distinct count per aggregate: two in one would copy every row for each.
    users = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                                     F.count_distinct("userId").alias("n_users"))
    return users.join(rows.groupBy("year").agg(F.count_distinct("movieId").alias("n_movies")), "year")


def rating_time_gaps(spark: SparkSession, folder: str, rows_per_block: int = 1_000_000) -> DataFrame:
    """Per user, the longest pause between two ratings and how many ratings arrived out of time order.

    A user's rows are compared within spans of time and blocks of arrival
    first, and only the ends of spans and blocks with one another, so the
    rows of a bulk rater spread over many tasks.
    """
    rows = valid_ratings(read_rating_deliveries(spark, folder)).select(
        "userId", "timestamp", "arrival_no", F.floor(F.col("timestamp") / SPAN_SECONDS).alias("span"),
        F.floor(F.col("arrival_no") / rows_per_block).alias("block"))
    in_span = Window.partitionBy("userId", "span").orderBy("timestamp")
    spans = (rows.withColumn("gap", F.col("timestamp") - F.lag("timestamp").over(in_span))
             .groupBy("userId", "span").agg(F.max("gap").alias("gap"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    pause = F.col("first") - F.lag("last").over(Window.partitionBy("userId").orderBy("span"))
    gaps = spans.withColumn("pause", pause).groupBy("userId").agg(F.max(F.greatest("gap", "pause")).alias("longest_gap"))

    def earlier(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)

    blocks = (rows.groupBy("userId", "block").agg(F.max("timestamp").alias("latest"))
              .select("userId", "block", F.max("latest").over(earlier("userId", "block")).alias("before_block")))
    in_order = rows.withColumn("before", F.max("timestamp").over(earlier("userId", "block", "arrival_no")))
    late = F.col("timestamp") < F.greatest("before", "before_block")
    counts = in_order.join(blocks, ["userId", "block"]).groupBy("userId").agg(F.count_if(late).alias("n_out_of_order"))
    return gaps.join(counts, "userId")


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: valid ratings, distinct films, mean rating, first and last time."""
    r = valid_ratings(read_ratings(spark, folder))
    agg = r.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_rating"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"))
    return agg.select("userId", "n", "n_movies", "mean_rating",
                      tx.epoch_to_timestamp(F.col("first")).alias("first_at"),
                      tx.epoch_to_timestamp(F.col("last")).alias("last_at"))


def approx_distinct_raters(spark: SparkSession, folder: str, rsd: float = 0.02,
                           exact_below: int = 200) -> DataFrame:
    """Distinct raters per film: a HyperLogLog estimate, exact for small films.

    The sketch pass keeps one fixed-size register array per film (2%
    relative standard error, so the 5% bound holds for well over 97% of
    films). Films whose estimate is below ``exact_below`` (every film whose
    true count is below 100 lands there) are recounted exactly from their
    own rows only, which by construction are few.
    """
    r = read_ratings(spark, folder).where(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    shared_dir(spark)
    # Used twice below: kept, so that the sketches are built once.
    approx = r.groupBy("movieId").agg(F.approx_count_distinct("userId", rsd).alias("estimate")).checkpoint()
    small = approx.where(F.col("estimate") < exact_below).select("movieId")
    exact = (r.join(small, "movieId", "left_semi").groupBy("movieId")
             .agg(F.count_distinct("userId").alias("exact")))
    merged = approx.join(exact, "movieId", "left")
    return merged.select("movieId", F.coalesce("exact", "estimate").cast("bigint").alias("n_users"))


def approx_rating_quantiles(spark: SparkSession, folder: str, min_n: int = 100,
                            accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile rating of each widely rated film, by sketch.

    Each film keeps a mergeable quantile sketch of at most about
    ``accuracy`` entries; its rank error, 1/accuracy of the film's count, is
    well inside the 1% allowed.
    """
    r = read_ratings(spark, folder).where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    agg = r.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"))
    return agg.where(F.col("n") >= min_n).select("movieId", "n", F.col("q")[0].alias("p50"),
                                                 F.col("q")[1].alias("p90"))


def approx_top_movies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most rated films with their rating counts.

    Counting per film is one combining aggregate with one row per film, so
    the counts are exact at no extra cost; a top-k selection keeps only
    ``k`` rows per partition before the final merge.
    """
    r = read_ratings(spark, folder).where(F.col("movieId").isNotNull())
    counts = r.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("movieId").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movieId", "n")


# ---------------------------------------------------------------- results as DuckDB SQL
# DuckDB statements over views named after the input tables. Each states
# what its job returns; the tests compare the two.

_VALID_RATING = ("userId IS NOT NULL AND movieId IS NOT NULL AND rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) "
                 "AND timestamp IS NOT NULL AND timestamp >= 788918400 AND timestamp < 1514764800")

CLEAN_RATINGS_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS rated_at FROM movie_ratings
"""

VALIDATE_RATINGS_SQL = """
SELECT * FROM (SELECT userId, movieId, rating, timestamp,
  CASE WHEN userId IS NULL OR movieId IS NULL THEN 'null_key'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'rating_domain'
       WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN timestamp < 788918400 OR timestamp >= 1514764800 THEN 'timestamp_range' END AS reason
FROM movie_ratings) WHERE reason IS NOT NULL
"""

RATING_COUNTS_SQL = """
SELECT movieId, rating, count(userId)::BIGINT AS n FROM movie_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId, rating
"""

RATING_COUNT_PIVOT_SQL = "SELECT movieId, " + ", ".join(
    f"CASE WHEN count_if(rating = {v}) > 0 THEN count(userId) FILTER (WHERE rating = {v}) END::BIGINT AS {c}"
    for v, c in zip(config.RATING_VALUES, config.RATING_COLUMNS)
) + " FROM movie_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId"

RATINGS_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS p25, quantile_cont({c}, 0.5)::DOUBLE AS p50, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max FROM movie_ratings"
    for c in RATING_COLUMNS)

RATING_HISTOGRAM_SQL = """
WITH s AS (SELECT min(rating) AS lo, max(rating) AS hi FROM movie_ratings WHERE rating IS NOT NULL),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM s WHERE lo IS NOT NULL),
bins AS (SELECT range::INT AS bin FROM range(1, 11)),
v AS (SELECT least(floor((r.rating - b.lo) / ((b.hi - b.lo) / 10))::INT + 1, 10) AS bin
      FROM movie_ratings r, b WHERE r.rating IS NOT NULL)
SELECT bins.bin, b.lo + (bins.bin - 1) * ((b.hi - b.lo) / 10) AS lower,
       CASE WHEN bins.bin = 10 THEN b.hi ELSE b.lo + bins.bin * ((b.hi - b.lo) / 10) END AS upper,
       count(v.bin)::BIGINT AS n
FROM bins CROSS JOIN b LEFT JOIN v ON v.bin = bins.bin GROUP BY bins.bin, b.lo, b.hi
"""

DISTINCT_RATING_ROWS_SQL = "SELECT DISTINCT userId, movieId, rating, timestamp FROM movie_ratings"

REPEATED_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*)::BIGINT AS copies FROM movie_ratings
GROUP BY ALL HAVING count(*) > 1
"""

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT userId, movieId, rating, timestamp, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId)::BIGINT AS n_ratings
  FROM movie_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
    AND timestamp IS NOT NULL) WHERE rn = 1
"""

ORPHAN_RATINGS_SQL = """
WITH ids AS (SELECT DISTINCT try_cast(id AS BIGINT) AS id FROM catalog_movies WHERE regexp_full_match(id, '[0-9]+'))
SELECT r.movieId, count(*)::BIGINT AS n FROM movie_ratings r LEFT JOIN ids ON ids.id = r.movieId
WHERE r.movieId IS NOT NULL AND ids.id IS NULL GROUP BY r.movieId
"""

_SUMMARY = """
WITH v AS (SELECT * FROM movie_ratings WHERE """ + _VALID_RATING + """),
c AS (SELECT CAST(id AS BIGINT) AS id, min(title) AS title FROM catalog_movies WHERE adult = 'False' GROUP BY 1),
s AS (SELECT v.movieId, c.title, count(*)::BIGINT AS n_ratings, avg(v.rating) AS mean_rating,
             count(DISTINCT v.userId)::BIGINT AS n_users
      FROM v JOIN c ON v.movieId = c.id GROUP BY v.movieId, c.title)
"""

MOVIE_RATING_SUMMARY_SQL = _SUMMARY + "SELECT * FROM s"

TOP_RATED_MOVIES_SQL = _SUMMARY + """
SELECT (row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movieId))::INT AS rank,
       movieId, title, n_ratings, mean_rating
FROM s WHERE n_ratings >= 50 ORDER BY rank LIMIT 100
"""

RATINGS_BY_YEAR_SQL = """
SELECT year(make_timestamp(timestamp * 1000000))::INT AS year, count(*)::BIGINT AS n, avg(rating) AS mean_rating,
       count(DISTINCT userId)::BIGINT AS n_users, count(DISTINCT movieId)::BIGINT AS n_movies
FROM movie_ratings WHERE """ + _VALID_RATING + " GROUP BY 1"

USER_ACTIVITY_SUMMARY_SQL = """
SELECT userId, count(*)::BIGINT AS n, count(DISTINCT movieId)::BIGINT AS n_movies, avg(rating) AS mean_rating,
       make_timestamp(min(timestamp) * 1000000) AS first_at, make_timestamp(max(timestamp) * 1000000) AS last_at
FROM movie_ratings WHERE """ + _VALID_RATING + " GROUP BY userId"

APPROX_TOP_MOVIES_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, movieId))::INT AS rank, movieId, n FROM (
  SELECT movieId, count(*)::BIGINT AS n FROM movie_ratings WHERE movieId IS NOT NULL GROUP BY movieId)
ORDER BY rank LIMIT 20
"""

RATINGS_AT_VALUE_SQL = "SELECT userId, movieId, rating, timestamp FROM movie_ratings WHERE rating = 1.5"

RATING_TIME_GAPS_SQL = """
SELECT userId, max(gap) AS longest_gap, count(*) FILTER (WHERE late)::BIGINT AS n_out_of_order
FROM (SELECT userId, timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS gap,
             timestamp < max(timestamp) OVER (PARTITION BY userId ORDER BY arrival_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
      FROM rating_deliveries WHERE """ + _VALID_RATING + ") GROUP BY userId"
