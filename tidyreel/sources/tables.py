"""Readers for the three film inputs, each with a declared schema.

The tables come as Parquet (one row per record, catalog as text, ratings
typed). The same shapes can be produced from the raw exports: a JSON array
file of records, or JSON Lines, and CSV files. See :func:`scan_json_records`
and :func:`scan_catalog_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyreel import config
from tidyreel.session import table_path

WIKI_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in config.CATALOG_COLUMNS])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

DELIVERIES_SCHEMA = T.StructType([T.StructField("arrival_no", T.LongType()), T.StructField("delivery", T.LongType()),
                                  *RATINGS_SCHEMA.fields])


def read_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw encyclopedia records: ``src_file, src_pos, record`` (JSON text)."""
    return spark.read.schema(WIKI_SCHEMA).parquet(table_path(folder, config.WIKI_TABLE))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog export, every column as text."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(folder, config.CATALOG_TABLE))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """User ratings: ``userId, movieId, rating, timestamp`` (epoch seconds)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(folder, config.RATINGS_TABLE))


def read_rating_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with ``arrival_no``, their place in the order of arrival, and the ``delivery`` that brought them."""
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(table_path(folder, config.DELIVERIES_TABLE))


def scan_json_records(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Records of raw JSON files as ``src_file, src_pos, record``.

    A JSON-array file is read whole (one task per file, so scale comes from
    many files) and exploded with each element's position. With
    ``json_lines`` every line is one record and the file stays splittable;
    ``src_pos`` then orders lines within the file but need not be dense.
    A file that is not a valid JSON array yields one record holding the whole
    text, which the record parser marks invalid.
    """
    if json_lines:
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("record"))
        # Lines are numbered within their file split (a group no larger than
        # one split), then placed after the split's byte offset. A line takes
        # at least one byte, so positions of two splits never meet.
        split = Window.partitionBy("src_file", "block").orderBy("row")
        numbered = lines.withColumn("n", F.row_number().over(split) - 1)
        return numbered.select("src_file", (F.col("block") + F.col("n")).alias("src_pos"),
                               "record")
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("value").alias("text"))
    elements = F.expr("from_json(text, 'array<variant>')")
    parsed = files.select("src_file", "text", elements.alias("items"))
    # An outer explode gives an unreadable file a row too, so each text is parsed once.
    rows = (parsed.select("src_file", F.when(F.col("items").isNull(), F.col("text")).alias("unread"),
                          F.posexplode_outer("items").alias("src_pos", "item"))
            .where(F.col("src_pos").isNotNull() | F.col("unread").isNotNull()))
    return rows.select("src_file", F.coalesce("src_pos", F.lit(0)).cast("bigint").alias("src_pos"),
                       F.coalesce("unread", F.expr("to_json(item)")).alias("record"))


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog CSV export with a header, every column as text.

    Quoted fields may hold newlines, commas and doubled quotes, so the file is
    read in multi-line mode. Empty fields become null.
    """
    return (spark.read.schema(CATALOG_SCHEMA)
            .option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE")
            .csv(path))


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV export with a header; splittable, typed on read.

    A value that cannot be read as its column's type fails the job that reads it. Empty values are null.
    """
    return spark.read.schema(RATINGS_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
