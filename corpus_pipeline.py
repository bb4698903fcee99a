"""Prepares a document corpus for language-model training, stage by stage.

Documents of poor quality go first, then exact copies, near copies and documents with benchmark
passages; what is left is tokenized. Each stage works on all documents its predecessor kept, and its
result is written to the shared folder before the next begins, so a lost executor costs one stage at
most. Rows are chosen by a number of their own or by their text, so missing and repeated ids lose no text:
one row stays of each text, whatever its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import decontamination, exact_duplicates, near_duplicates, quality, tokenization
from tidyreel.llm.tables import documents, stored
from tidyreel.session import table_path

#: Name of a row while a stage chooses rows. The stage's result does not have it.
ROW = "_row"
# Near copies share four fifths of their five-word phrases. With 32 bands, a pair at that limit is
# missed as a candidate with probability 3e-6.
NEAR_COPIES = near_duplicates.Settings(shingle_words=5, percent=80, bands=32)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality.quality_score(model, F.col("text")) >= model.settings.accept)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    # Written, so that a row computed again keeps its number.
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    return _only(rows, exact_duplicates.exact_duplicates(rows, id_col=ROW).where("kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Rows with one text, which exact dedup leaves only once, stay or go together."""
    rows = _named_by_text(docs)
    return _only(rows, near_duplicates.near_duplicates(rows, NEAR_COPIES, id_col=ROW).where("kept"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    rows = _named_by_text(docs)
    return _only(rows, decontamination.benchmark_hits(rows, benchmark, id_col=ROW).where("not contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return tokenization.tokenized(docs, tokenization.default_model())


def _named_by_text(docs: DataFrame) -> DataFrame:
    """Documents with a hash of their text, which names a row as well as a number would once equal texts are gone."""
    return docs.withColumn(ROW, F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1))


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows that were chosen. Their list grows with the corpus, so it is never broadcast."""
    return rows.join(chosen.select(F.col("doc_id").alias(ROW)).hint("merge"), ROW, "left_semi").drop(ROW)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equal),
    ("near dedup", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
