"""Text search over film overviews, from a stored word index.

The index is one table with a row per word and document, sorted by word, so that a query reads only
the parts of it that may hold its words. A very common word is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyreel.session import fresh_dir
from tidyreel.sources.tables import read_catalog

WORD = r"[\p{L}\p{Nd}]+"
QUERIES = ("lost brother", "Secret ISLAND mission", "detective, village; remastered", "ship ship")


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def latest_overviews(catalog: DataFrame) -> DataFrame:
    """``id`` and ``text`` of every non-adult film with an overview; of several overviews, the last in code point order."""
    return (catalog.where((F.col("adult") == "False") & F.col("overview").isNotNull() & F.col("id").isNotNull())
            .groupBy("id").agg(F.max("overview").alias("text")))


def write_word_index(documents: DataFrame, path: str) -> None:
    """Write the index of ``documents`` (``id``, unique, and ``text``) to a new folder.

    ``uses`` is how often a document has a word and ``length`` its number of words. ``starts`` is 1 in one
    row of each document, so its sum counts the documents. A text without words has one row, with a null word.
    """
    words = documents.select("id", words_of(F.col("text")).alias("words"))
    (words.select("id", F.size("words").alias("length"), F.posexplode_outer("words").alias("place", "word"))
     .groupBy("word", "id", "length")
     .agg(F.count("word").alias("uses"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("starts"))
     .repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path))


def search(index: DataFrame, queries: list[str], top: int = 20) -> DataFrame:
    """The ``top`` documents of each query by BM25 score, from the index alone; ties go to the smaller id.

    A repeated query counts once, as does a repeated word of a query. Queries without a known word give no rows.
    """
    spark = index.sparkSession
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word")))
    # The words of the queries reach the scan as a filter, so that it skips the rest of the index.
    found = index.where(F.col("word").isin([row.word for row in asked.select("word").distinct().collect()]))
    documents, words = index.agg(F.sum("starts"), F.sum("uses")).first()
    if not words:
        documents = words = 1
    rarity = F.log(1 + (documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = asked.join(found.groupBy("word").agg(F.count("*").alias("holders")), "word").select("query", "word", rarity.alias("weight"))
    part = F.col("weight") * 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * F.col("length") * documents / words)
    # There are no more weights than words in the queries.
    scored = (found.join(F.broadcast(weights), "word").groupBy("query", "id").agg(F.round(F.sum(part), 6).alias("score"))
              .where("score > 0"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query", "rank", "id", "score")


def search_overviews(spark: SparkSession, folder: str, queries: tuple[str, ...] = QUERIES) -> DataFrame:
    """The 20 films whose overviews fit each query best."""
    path = fresh_dir(spark, "word-index")
    write_word_index(latest_overviews(read_catalog(spark, folder)), path)
    return search(spark.read.parquet(path), list(queries))


SEARCH_OVERVIEWS_SQL = r"""
WITH texts AS (SELECT id, max(overview) AS text FROM catalog_movies
               WHERE adult = 'False' AND overview IS NOT NULL AND id IS NOT NULL GROUP BY id),
docs AS (SELECT id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM texts),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM docs),
postings AS (SELECT id, length, word, count(*) AS f FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM docs) GROUP BY ALL),
holders AS (SELECT word, count(*) AS d FROM postings GROUP BY word),
asked(query, word) AS (VALUES ('lost brother', 'lost'), ('lost brother', 'brother'), ('Secret ISLAND mission', 'secret'),
  ('Secret ISLAND mission', 'island'), ('Secret ISLAND mission', 'mission'), ('detective, village; remastered', 'detective'),
  ('detective, village; remastered', 'village'), ('detective, village; remastered', 'remastered'), ('ship ship', 'ship')),
scored AS (SELECT query, id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
           FROM asked JOIN postings USING (word) JOIN holders USING (word), totals GROUP BY query, id)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, id))::INT AS rank, id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
