"""Catalog export: typing, validation, quarantine and profiling jobs.

The export is read with every column as text. Typing is strict for the rows
the movie pipeline keeps (non-adult rows): a value that does not convert
fails the job with an error naming the column. The removed rows are never
converted, because the adult filter runs before the typed projection.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyreel import config
from tidyreel.functions import text as tx
from tidyreel.operators import clean, profile
from tidyreel.session import fresh_dir, written
from tidyreel.sources.tables import read_catalog

ADULT_VALUES = ["True", "False"]
LIST_COLUMNS = ["genres", "production_companies", "production_countries", "spoken_languages", "belongs_to_collection"]
SINGLE_ITEM = "belongs_to_collection"
ITEM_CODES = ["id", "iso_3166_1", "iso_639_1"]
ITEMS = T.ArrayType(T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]))
CODED_COLUMNS = ["adult", "video", "status", "original_language"]
CLEAN_CATALOG_COLUMNS = [c for c in config.CATALOG_COLUMNS if c != "adult"]


def typed_catalog(catalog: DataFrame) -> DataFrame:
    """Non-adult rows with typed numeric, date and flag columns (strict)."""
    kept = catalog.where(F.col("adult") == "False").drop("adult")
    typed: dict[str, Column] = {
        "id": tx.strict_long(F.col("id"), "id"),
        "budget": tx.strict_long(F.col("budget"), "budget", signed=True, required=True),
        "vote_count": tx.strict_long(F.col("vote_count"), "vote_count"),
        "popularity": tx.strict_double(F.col("popularity"), "popularity"),
        "runtime": tx.strict_double(F.col("runtime"), "runtime"),
        "revenue": tx.strict_double(F.col("revenue"), "revenue"),
        "vote_average": tx.strict_double(F.col("vote_average"), "vote_average"),
        "release_date": tx.strict_date(F.col("release_date"), "release_date"),
        "video": tx.flag_true(F.col("video")),
    }
    return kept.select(*[typed.get(c, F.col(c)).alias(c) for c in CLEAN_CATALOG_COLUMNS])


def validate_typed(typed: DataFrame) -> None:
    """Evaluate every strict conversion once; raises on the first bad value.

    Runs as one aggregate so that a failure surfaces before anything is
    written, even for rows a later join would not touch.
    """
    typed.agg(*[F.count(F.col(c)).alias(c) for c in typed.columns]).collect()


def breaking_rule() -> Column:
    """The first catalog typing rule a row breaks, or NULL."""
    col = F.col
    number_cols = ["runtime", "revenue", "vote_average"]
    bad_number = F.lit(False)
    for n in number_cols:
        bad_number = bad_number | (col(n).isNotNull() & ~tx.is_decimal_text(col(n)))
    bad_number = bad_number | (col("vote_count").isNotNull() & ~col("vote_count").rlike(tx.DIGITS_TEXT))
    return (F.when(~F.coalesce(col("adult").isin(ADULT_VALUES), F.lit(False)), F.lit("adult"))
            .when(~F.coalesce(col("id").rlike(tx.DIGITS_TEXT), F.lit(False)), F.lit("id"))
            .when(~F.coalesce(col("budget").rlike(tx.SIGNED_DIGITS_TEXT), F.lit(False)), F.lit("budget"))
            .when(col("popularity").isNotNull() & ~tx.is_decimal_text(col("popularity")), F.lit("popularity"))
            .when(col("release_date").isNotNull() & ~tx.is_real_date(col("release_date")), F.lit("release_date"))
            .when(bad_number, F.lit("number"))
            .when(col("video").isNotNull() & ~col("video").isin(ADULT_VALUES), F.lit("video")))


def split_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) by the typing rules."""
    checked = catalog.withColumn("reason", breaking_rule())
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def write_catalog_split(catalog: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean and quarantined catalog rows to separate Parquet outputs."""
    good, bad = split_catalog(catalog)
    good.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def split_typable(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Non-adult rows that ``typed_catalog`` can convert, and those that it cannot.

    A number too large for its column counts as bad. Any value of ``video`` is fine, as it becomes a flag.
    """
    fits = F.coalesce(breaking_rule(), F.lit("video")) == "video"
    for name in ["id", "budget", "vote_count"]:
        fits &= F.col(name).isNull() | F.col(name).try_cast("bigint").isNotNull()
    for name in ["popularity", "runtime", "revenue", "vote_average"]:
        fits &= F.col(name).isNull() | F.coalesce(F.abs(F.col(name).try_cast("double")) < float("inf"), F.lit(False))
    kept = catalog.where(F.col("adult") == "False")
    return kept.where(fits), kept.where(~fits)


# ---------------------------------------------------------------- jobs

def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Non-adult catalog rows with typed columns; bad text fails the job."""
    return typed_catalog(read_catalog(spark, folder))


def clean_catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``clean_catalog``, with rows that hold bad values written aside instead of failing the job."""
    good, bad = split_typable(read_catalog(spark, folder))
    bad.write.parquet(fresh_dir(spark, "catalog-quarantine"))
    return typed_catalog(good)


def validate_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that cannot be typed, with the first rule each breaks.

    Clean and quarantined rows (all columns plus ``reason``) are written to
    separate outputs in a new folder; the quarantine is returned read back.
    """
    root = fresh_dir(spark, "catalog-validation")
    write_catalog_split(read_catalog(spark, folder), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("id", "reason")


def catalog_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and non-null counts of every catalog column, from one scan."""
    return profile.null_profile(read_catalog(spark, folder))


def adult_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False', nulls included."""
    return clean.domain_violations(read_catalog(spark, folder), "adult", ADULT_VALUES).select("id", "adult")


def catalog_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value of the coded catalog columns."""
    return profile.value_counts(read_catalog(spark, folder), CODED_COLUMNS)


def catalog_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in several rows: how many rows and how many distinct full rows.

    Only rows of repeated ids are compared in full. They are counted per
    distinct row first (NULL equal to NULL), then per id, so no group is ever
    collected.
    """
    catalog = read_catalog(spark, folder)
    repeated = catalog.groupBy(F.col("id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    catalog = catalog.join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi")
    per_row = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("id").agg(F.sum("copies").cast("bigint").alias("n"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("n") > 1)


def catalog_numeric_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Money, runtime and popularity read as numbers, bad text as NULL."""
    catalog = read_catalog(spark, folder)
    return catalog.select("id", *[tx.lenient_number(F.col(c)).alias(c)
                                  for c in ["budget", "revenue", "runtime", "popularity"]])


def catalog_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose title, overview or tagline is missing ('null') or blank."""
    catalog = read_catalog(spark, folder)
    fields = ["title", "overview", "tagline"]
    cells = catalog.select("id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.when(F.col(f).isNull(), F.lit("null"))
                 .when(tx.is_blank(F.col(f)), F.lit("blank")).alias("state"))
        for f in fields])).alias("c"))
    return cells.select("id", "c.field", "c.state").where(F.col("state").isNotNull())


def listed_names(text_col: str) -> Column:
    """Names in a list-of-dict text such as ``[{'id': 1, 'name': 'Drama'}]``.

    A name is quoted with single quotes, or with double quotes when it holds
    an apostrophe.
    """
    single = F.regexp_extract_all(F.col(text_col), F.lit("'name': '([^']*)'"), 1)
    double = F.regexp_extract_all(F.col(text_col), F.lit("'name': \"([^\"]*)\""), 1)
    return F.array_union(single, double)


def catalog_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per genre name in the clean catalog, each catalog id counted once."""
    typed = clean_catalog(spark, folder).select("id", listed_names("genres").alias("names"))
    pairs = typed.select("id", F.explode("names").alias("genre")).distinct()
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def _items(text: str, single: bool) -> list[dict] | None:
    """``code`` and ``name`` of each dict in a Python-source text.

    None when it is not a list of dicts, or not a dict where ``single`` says that the column holds one.
    """
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    dicts = [value] if single and value != [] else value
    if not isinstance(dicts, list) or not all(isinstance(d, dict) for d in dicts):
        return None
    codes = [next((d[k] for k in ITEM_CODES if d.get(k) is not None), None) for d in dicts]
    return [{"code": None if code is None else str(code), "name": None if d.get("name") is None else str(d["name"])}
            for code, d in zip(codes, dicts)]


@F.pandas_udf(ITEMS)
def listed_items(texts: pd.Series, single: pd.Series) -> pd.Series:
    """Items of dict texts. Quotes and escapes follow Python, which no built-in function reads."""
    return pd.Series([None if text is None else _items(text, one) for text, one in zip(texts, single, strict=True)], dtype=object)


def write_list_items(catalog: DataFrame, items_path: str, quarantine_path: str) -> None:
    """Write the distinct items of the list columns, and aside the texts that cannot be read."""
    fields = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in LIST_COLUMNS]))
    texts = catalog.where(F.col("adult") == "False").select("id", fields).where(F.col("text").isNotNull())
    # Stored, so that Python reads each text once for both outputs.
    read = written(texts.withColumn("items", listed_items("text", F.col("field") == SINGLE_ITEM)), "list-items")
    (read.select("id", "field", F.inline("items")).distinct().select("id", "field", "code", "name")
     .write.parquet(items_path))
    read.where(F.col("items").isNull()).select("id", "field", "text").write.parquet(quarantine_path)


def catalog_list_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film and genre, company, country, language or collection, with its code and name.

    Texts that cannot be read are written aside with their id and field.
    """
    root = fresh_dir(spark, "catalog-items")
    write_list_items(read_catalog(spark, folder), f"{root}/items", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/items")


def approx_popularity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of popularity over the clean catalog, from a mergeable sketch."""
    typed = clean_catalog(spark, folder)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sketch = typed.agg(F.percentile_approx("popularity", qs, accuracy).alias("v"))
    rows = F.array(*[F.struct(F.lit(q).cast("double").alias("q"), F.col("v")[i].cast("double").alias("value"))
                     for i, q in enumerate(qs)])
    return sketch.select(F.inline(rows))


# ---------------------------------------------------------------- results as DuckDB SQL
# DuckDB statements over views named after the input tables.

_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_WS = r"[\s\pZ\x{0085}\x{000B}]"

CLEAN_CATALOG_SQL = """
SELECT belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage, CAST(id AS BIGINT) AS id,
       imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity,
       poster_path, production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
       CAST(revenue AS DOUBLE) AS revenue, CAST(runtime AS DOUBLE) AS runtime, spoken_languages, status,
       tagline, title, coalesce(video = 'True', false) AS video, CAST(vote_average AS DOUBLE) AS vote_average,
       CAST(vote_count AS BIGINT) AS vote_count
FROM catalog_movies WHERE adult = 'False'
"""

VALIDATE_CATALOG_ROWS_SQL = f"""
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult'
    WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9]+') THEN 'id'
    WHEN budget IS NULL OR NOT regexp_full_match(budget, '-?[0-9]+') THEN 'budget'
    WHEN popularity IS NOT NULL AND NOT regexp_full_match(popularity, '{_DECIMAL}') THEN 'popularity'
    WHEN release_date IS NOT NULL AND NOT (regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL) THEN 'release_date'
    WHEN (runtime IS NOT NULL AND NOT regexp_full_match(runtime, '{_DECIMAL}'))
      OR (revenue IS NOT NULL AND NOT regexp_full_match(revenue, '{_DECIMAL}'))
      OR (vote_average IS NOT NULL AND NOT regexp_full_match(vote_average, '{_DECIMAL}'))
      OR (vote_count IS NOT NULL AND NOT regexp_full_match(vote_count, '[0-9]+')) THEN 'number'
    WHEN video IS NOT NULL AND video NOT IN ('True', 'False') THEN 'video' END AS reason
  FROM catalog_movies) WHERE reason IS NOT NULL
"""

CLEAN_CATALOG_QUARANTINE_SQL = f"""
{CLEAN_CATALOG_SQL.replace("CAST(", "TRY_CAST(")}
  AND coalesce(regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL, false)
  AND coalesce(regexp_full_match(budget, '-?[0-9]+') AND TRY_CAST(budget AS BIGINT) IS NOT NULL, false)
  AND (vote_count IS NULL OR regexp_full_match(vote_count, '[0-9]+') AND TRY_CAST(vote_count AS BIGINT) IS NOT NULL)
  AND (release_date IS NULL OR regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL)
""" + "".join(f"  AND ({c} IS NULL OR regexp_full_match({c}, '{_DECIMAL}') AND isfinite(TRY_CAST({c} AS DOUBLE)))\n"
              for c in ["popularity", "runtime", "revenue", "vote_average"])

CATALOG_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS null_count, "
    f"count({c})::BIGINT AS non_null_count FROM catalog_movies" for c in config.CATALOG_COLUMNS)

ADULT_DOMAIN_VIOLATIONS_SQL = """
SELECT id, adult FROM catalog_movies WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOG_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n FROM catalog_movies "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CODED_COLUMNS)

CATALOG_DUPLICATE_IDS_SQL = """
SELECT id, sum(copies)::BIGINT AS n, count(*)::BIGINT AS distinct_rows FROM (
  SELECT id, count(*) AS copies FROM catalog_movies GROUP BY ALL) GROUP BY id HAVING sum(copies) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(config.CATALOG_COLUMNS))

CATALOG_NUMERIC_LENIENT_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN regexp_full_match(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '{_DECIMAL}') "
    f"THEN CAST(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END AS {c}"
    for c in ["budget", "revenue", "runtime", "popularity"]) + " FROM catalog_movies"

CATALOG_MISSING_TEXT_SQL = " UNION ALL ".join(
    f"SELECT id, '{f}' AS field, CASE WHEN {f} IS NULL THEN 'null' ELSE 'blank' END AS state "
    f"FROM catalog_movies WHERE {f} IS NULL OR regexp_full_match({f}, '{_WS}*')"
    for f in ["title", "overview", "tagline"])

CATALOG_GENRE_COUNTS_SQL = """
WITH c AS (SELECT CAST(id AS BIGINT) AS id, genres FROM catalog_movies WHERE adult = 'False'),
g AS (SELECT DISTINCT id, unnest(list_distinct(list_concat(
        regexp_extract_all(genres, '''name'': ''([^'']*)''', 1),
        regexp_extract_all(genres, '''name'': "([^"]*)"', 1)))) AS genre FROM c)
SELECT genre, count(*)::BIGINT AS n_movies FROM g GROUP BY genre
"""
