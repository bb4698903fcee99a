"""The movies table: encyclopedia films reconciled with the catalog.

``joined_pairs`` is the inner join of the two cleaned sources on imdb id
(NULL matching NULL). The encyclopedia side holds one row per id after its
dedup, so the join never multiplies beyond the catalog's own repeats; the
physical strategy (broadcast or sort-merge, with skewed partitions split)
is left to adaptive execution, which measures both sides at run time.

``build_movies`` drops wrongly matched pairs (encyclopedia date after
1996 while the catalog date is before 1965), lets the catalog win where the
sources compete, fills catalog zeros from the encyclopedia and shapes the
31-column table. ``movies_with_ratings`` adds per-value rating counts,
aggregated to one row per film before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel import config
from tidyreel.functions import json_values as jv
from tidyreel.functions import text as tx
from tidyreel.operators import clean, normalize, profile, quantiles, records, reshape
from tidyreel.plans import catalog as catalog_plan
from tidyreel.plans import ratings as ratings_plan
from tidyreel.plans import wiki as wiki_plan
from tidyreel.sources.tables import read_catalog, read_ratings, read_wiki_records

CLASHING = ["title", "budget", "release_date"]
WIKI_SUPERSEDED = ["production_companies"]


def joined_pairs(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every matching (film, catalog row) pair, clashing names suffixed.

    ``title``, ``budget`` and ``release_date`` appear as ``*_wiki`` and
    ``*_kaggle``; the encyclopedia's production companies, superseded by the
    catalog's, become ``production_companies_wiki``; the catalog ``id`` is
    kept as ``id``.
    """
    w = wiki.select(*[F.col(c).alias(f"{c}_wiki") if c in CLASHING + WIKI_SUPERSEDED else F.col(c)
                      for c in wiki.columns])
    c = catalog.select(*[F.col(x).alias(f"{x}_kaggle") if x in CLASHING
                         else F.col(x).alias("_imdb_id") if x == "imdb_id" else F.col(x)
                         for x in catalog.columns])
    joined = w.join(c, w["imdb_id"].eqNullSafe(c["_imdb_id"]), "inner")
    return joined.drop("_imdb_id")


def conflict(pairs_release_wiki: Column, pairs_release_kaggle: Column) -> Column:
    """The wrong-match rule; NULL when either date is NULL."""
    return ((pairs_release_wiki > F.lit(config.CONFLICT_WIKI_AFTER).cast("date"))
            & (pairs_release_kaggle < F.lit(config.CONFLICT_CATALOG_BEFORE).cast("date")))


def _conflict_col() -> Column:
    return conflict(F.col("release_date_wiki"), F.col("release_date_kaggle"))


def shape_movies(pairs: DataFrame) -> DataFrame:
    """Drop conflicts, fill catalog zeros and select the 31 movie columns."""
    kept = clean.keep_unless(pairs, _conflict_col())
    out = {
        "imdb_id": F.col("imdb_id"),
        "kaggle_id": F.col("id"),
        "title": F.col("title_kaggle"),
        "wikipedia_url": F.col("url"),
        "runtime": clean.fill_zero_from(F.col("runtime"), F.col("running_time")).cast("double"),
        "budget": clean.fill_zero_from(F.col("budget_kaggle"), F.col("budget_wiki")).cast("double"),
        "revenue": clean.fill_zero_from(F.col("revenue"), F.col("box_office")).cast("double"),
        "release_date": F.col("release_date_kaggle"),
        "country": F.col("country"),
    }
    return kept.select(*[out.get(c, F.col(c)).alias(c) for c in config.MOVIES_COLUMNS])


def movies_from(wiki_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """The movies table from raw encyclopedia records and the raw catalog."""
    pairs = joined_pairs(wiki_plan.wiki_movies(wiki_raw), catalog_plan.typed_catalog(catalog_raw))
    return shape_movies(pairs)


def add_rating_counts(movies: DataFrame, ratings: DataFrame, movie_key: str = "kaggle_id",
                      rating_key: str = "movieId") -> DataFrame:
    """Left-join one count column per half-star value; no match gives 0.

    ``movie_key`` of the movies and ``rating_key`` of the ratings must name
    the same kind of id (by default the catalog id on both sides).
    """
    counts = ratings_plan.rating_pivot(ratings.withColumnRenamed(rating_key, "movieId"), fill=0)
    counts = counts.withColumnRenamed("movieId", "_rated_id")
    return reshape.left_join_counts(movies, counts, movies[movie_key], "_rated_id", config.RATING_COLUMNS)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return joined_pairs(wiki_plan.wiki_movies(read_wiki_records(spark, folder)),
                        catalog_plan.typed_catalog(read_catalog(spark, folder)))


# ---------------------------------------------------------------- jobs

def build_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciled 31-column movies table."""
    return movies_from(read_wiki_records(spark, folder), read_catalog(spark, folder))


def movies_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with the number of ratings at each half-star value."""
    return add_rating_counts(build_movies(spark, folder), read_ratings(spark, folder))


def title_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose two titles are not both present and equal."""
    pairs = _pairs(spark, folder)
    return (pairs.where(clean.differs(F.col("title_wiki"), F.col("title_kaggle")))
            .select("imdb_id", "title_wiki", "title_kaggle"))


def release_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The joined pairs that build_movies drops as wrong matches."""
    pairs = _pairs(spark, folder)
    return pairs.where(F.coalesce(_conflict_col(), F.lit(False))).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "release_date_wiki", "release_date_kaggle")


def runtime_gaps(spark: SparkSession, folder: str, minutes: float = 10.0) -> DataFrame:
    """Joined pairs whose runtimes differ by more than ``minutes``."""
    pairs = _pairs(spark, folder)
    w, c = F.col("running_time"), F.col("runtime")
    cond = w.isNotNull() & c.isNotNull() & (w != 0) & (c != 0) & (F.abs(c - w) > minutes)
    return pairs.where(cond).select("imdb_id", F.col("id").alias("kaggle_id"),
                                    w.alias("runtime_wiki"), c.alias("runtime_kaggle"), (c - w).alias("gap"))


RECONCILED_FIELDS = {
    "title": ("title_wiki", "title_kaggle"),
    "release_date": ("release_date_wiki", "release_date_kaggle"),
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared field: equal, different, or missing on one or both sides."""
    pairs = _pairs(spark, folder)
    aggs = []
    for name, (a, b) in RECONCILED_FIELDS.items():
        wa, cb = F.col(a), F.col(b)
        if name in ("budget",):
            cb = cb.cast("double")
        aggs.append(F.struct(
            F.lit(name).alias("field"),
            F.count_if(wa.isNotNull() & cb.isNotNull() & (wa == cb)).alias("equal"),
            F.count_if(wa.isNotNull() & cb.isNotNull() & (wa != cb)).alias("different"),
            F.count_if(wa.isNull() & cb.isNotNull()).alias("wiki_missing"),
            F.count_if(wa.isNotNull() & cb.isNull()).alias("catalog_missing"),
            F.count_if(wa.isNull() & cb.isNull()).alias("both_missing")).alias(name))
    wide = pairs.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(n) for n in RECONCILED_FIELDS])).alias("r")).select("r.*")


def source_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """2-D bin counts comparing the two sources' runtime, budget, revenue and year."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def year(c: str) -> Column:
        return F.year(c).cast("double")

    return profile.pair_density(_pairs(spark, folder), {
        "runtime": (z("running_time"), z("runtime"), 10.0),
        "budget": (z("budget_wiki"), z("budget_kaggle"), 1e7),
        "revenue": (z("box_office"), z("revenue"), 1e7),
        "release_year": (year("release_date_wiki"), year("release_date_kaggle"), 1.0),
    })


def revenue_ratio_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of catalog revenue over encyclopedia box office, per order of magnitude of the box office.

    Over the joined pairs where both are above 0. ``size`` is the power of
    ten at or below the box office: 6 for one million up to ten million.
    """
    pairs = _pairs(spark, folder).where((F.col("box_office") > 0) & (F.col("revenue") > 0))
    size = F.floor(F.log10("box_office"))
    # The logarithm of a value just below a power of ten may round up to it.
    size = F.when(F.col("box_office") < F.pow(F.lit(10.0), size), size - 1).otherwise(size)
    ratios = pairs.select(size.cast("int").alias("size"), (F.col("revenue") / F.col("box_office")).alias("ratio"))
    quartiles = quantiles.group_quantiles(ratios, "size", "ratio", {"ratio_25": 0.25, "ratio_50": 0.5, "ratio_75": 0.75})
    counts = ratios.groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(quartiles, "size").select("size", "n", "ratio_25", "ratio_50", "ratio_75")


def joined_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each language and video value among the movies, nulls counted too.

    Shows which source's language serves better and which columns say
    nothing. A list of languages counts as one value, its JSON text.
    """
    language = jv.groupable(records.lookup(F.col("rec"), "Language")).alias("Language")
    films = wiki_plan.first_film_values(read_wiki_records(spark, folder), language, wiki_plan.release_date_text().alias("date_text"))
    films = normalize.with_date(films, "date_text", "release_date").select("imdb_id", "Language", "release_date")
    catalog = catalog_plan.clean_catalog(spark, folder).select("imdb_id", "release_date", "original_language", "video")
    pairs = clean.keep_unless(joined_pairs(films, catalog), _conflict_col())
    return profile.value_counts(pairs, ["Language", "original_language", "video"], include_nulls=True)


def match_films_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog films that share title and year, give or take one, with films the join by imdb id loses.

    One row per encyclopedia record and matching catalog id. Titles compare
    without case and outer or repeated white space. Records whose imdb id is
    missing or unknown to the catalog are the lost ones.
    """
    def title_key(title: Column) -> Column:
        return F.lower(F.trim(F.regexp_replace(title, r"(?U)\s+", " ")))

    catalog = read_catalog(spark, folder).where(F.col("adult") == "False")
    rec = F.col("rec")
    films = records.filter_by_keys(records.valid_records(read_wiki_records(spark, folder)), any_of=config.DIRECTOR_KEYS,
                                   none_of=config.SERIES_KEYS)
    films = films.select(*wiki_plan.ORDER, wiki_plan.imdb_id_of(rec).alias("imdb_id"),
                         jv.string_value(records.lookup(rec, "title")).alias("title"), records.lookup(rec, "year").alias("year"))
    lost = films.join(catalog.select("imdb_id").where(F.col("imdb_id").isNotNull()).distinct(), "imdb_id", "left_anti")
    year = F.when(jv.value_type(F.col("year")) == "number", F.col("year").try_cast("double"))
    lost = lost.select(*wiki_plan.ORDER, "title", title_key(F.col("title")).alias("key"), year.alias("year"))
    lost = lost.where((F.col("key") != "") & (F.col("year") == F.floor("year")) & F.col("year").between(0, 10_000))
    lost = lost.withColumn("year", F.explode(F.array(*[F.col("year").try_cast("int") + d for d in (-1, 0, 1)])))
    released = F.when(tx.is_real_date(F.col("release_date")), F.year(F.try_to_date("release_date", "yyyy-MM-dd")))
    titles = catalog.select("id", title_key(F.col("title")).alias("key"), released.alias("year")).distinct()
    return lost.join(titles, ["key", "year"]).select(*wiki_plan.ORDER, "id", "title").distinct()


MONEY_SOURCES = ["catalog", "wiki", "wiki_null", "catalog_null"]
FILLED_MEASURES = {"runtime": ("runtime", "running_time"), "budget": ("budget_kaggle", "budget_wiki"),
                   "revenue": ("revenue", "box_office")}


def money_fill_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per filled measure, how many movies take each source of the value."""
    pairs = clean.keep_unless(_pairs(spark, folder), _conflict_col())
    cells = []
    for name, (cat, wik) in FILLED_MEASURES.items():
        c, w = F.col(cat), F.col(wik)
        source = (F.when(c.isNull(), F.lit("catalog_null")).when(c != 0, F.lit("catalog"))
                  .when(w.isNotNull(), F.lit("wiki")).otherwise(F.lit("wiki_null")))
        cells.append(F.struct(F.lit(name).alias("measure"), source.alias("source")))
    counted = (pairs.select(F.explode(F.array(*cells)).alias("s")).select("s.*")
               .groupBy("measure", "source").agg(F.count(F.lit(1)).alias("n")))
    frame = spark.createDataFrame([(m, s) for m in FILLED_MEASURES for s in MONEY_SOURCES],
                                  "measure string, source string")
    return (frame.join(counted, ["measure", "source"], "left")
            .select("measure", "source", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies rows with no counted rating at any half-star value."""
    rated = movies_with_ratings(spark, folder)
    none = F.lit(True)
    for c in config.RATING_COLUMNS:
        none = none & (F.col(c) == 0)
    return rated.where(none).select("imdb_id", "kaggle_id", "title")


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct imdb ids found only in one source or in both."""
    w = (wiki_plan.wiki_movies(read_wiki_records(spark, folder)).select("imdb_id")
         .where(F.col("imdb_id").isNotNull()).distinct())
    c = (catalog_plan.clean_catalog(spark, folder).select("imdb_id")
         .where(F.col("imdb_id").isNotNull()).distinct())
    both = (w.withColumn("in_wiki", F.lit(True))
            .join(c.withColumn("in_catalog", F.lit(True)), "imdb_id", "full_outer"))
    side = (F.when(F.col("in_wiki") & F.col("in_catalog"), F.lit("both"))
            .when(F.col("in_wiki"), F.lit("wiki_only")).otherwise(F.lit("catalog_only")))
    counted = both.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame([("wiki_only",), ("catalog_only",), ("both",)], "side string")
    return frame.join(counted, "side", "left").select("side", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


CREDIT_ROLES = ["director", "producers", "writers", "starring", "cinematography", "editors", "composers"]


def people_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and credit role, the number of distinct films crediting them."""
    movies = build_movies(spark, folder).where(F.col("imdb_id").isNotNull())
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("names")) for r in CREDIT_ROLES])
    per_role = movies.select("imdb_id", F.explode(roles).alias("r"))
    names = per_role.select("imdb_id", F.col("r.role").alias("role"), F.explode("r.names").alias("name"))
    names = names.withColumn("name", F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    names = names.where(F.col("name") != "").distinct()
    return names.groupBy("role", "name").agg(F.count(F.lit(1)).alias("n"))


def revenue_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year: films, films with known revenue, total and median revenue."""
    return wiki_plan.money_by_year(build_movies(spark, folder), "revenue")


def movies_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the movies table holding one value in every row."""
    return profile.constant_columns(build_movies(spark, folder))


def row_counts_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Encyclopedia record counts after each cleaning stage."""
    raw = read_wiki_records(spark, folder)
    parsed = records.parse_records(raw)
    film = F.col("valid")
    for k in config.SERIES_KEYS:
        film = film & ~records.has_key(F.col("rec"), k)
    has_dir = F.lit(False)
    for k in config.DIRECTOR_KEYS:
        has_dir = has_dir | records.has_key(F.col("rec"), k)
    film = film & has_dir & records.has_key(F.col("rec"), config.LINK_KEY)
    film = F.coalesce(film, F.lit(False))
    imdb_id = wiki_plan.imdb_id_of(F.col("rec"))
    stages = parsed.select("valid", film.alias("film"), F.when(film, imdb_id).alias("imdb_id"))
    first = stages.agg(F.count(F.lit(1)).alias("raw"), F.count_if("valid").alias("valid"), F.count_if("film").alias("films"),
                       F.count_distinct("imdb_id").alias("ids"),
                       F.count_if(F.col("film") & F.col("imdb_id").isNull()).alias("without_id")).collect()[0]
    dedup = first["ids"] + min(first["without_id"], 1)  # films without an id form one group
    joined = _pairs(spark, folder).count()
    rows = [("raw", first["raw"]), ("valid", first["valid"]), ("films", first["films"]),
            ("deduplicated", dedup), ("joined", joined)]
    return spark.createDataFrame(rows, "stage string, n bigint")


# ---------------------------------------------------------------- results as DuckDB SQL

_PAIRS_CTES = wiki_plan._WIKI_MOVIES_CTES + ",\ncatalog AS (" + catalog_plan.CLEAN_CATALOG_SQL + """),
pairs AS (
  SELECT w.imdb_id, w.url, w.imdb_link, w.title AS title_wiki, w.box_office, w.budget AS budget_wiki,
         w.release_date AS release_date_wiki, w.running_time, w.country, w.distributor, w.producers, w.director,
         w.starring, w.cinematography, w.editors, w.writers, w.composers, w.based_on,
         c.id, c.title AS title_kaggle, c.original_title, c.tagline, c.belongs_to_collection, c.runtime,
         c.budget AS budget_kaggle, c.revenue, c.release_date AS release_date_kaggle, c.popularity, c.vote_average,
         c.vote_count, c.genres, c.original_language, c.overview, c.spoken_languages, c.production_companies,
         c.production_countries
  FROM wiki_movies w JOIN catalog c ON w.imdb_id IS NOT DISTINCT FROM c.imdb_id),
kept AS (SELECT * FROM pairs
         WHERE NOT coalesce(release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01', false)),
movies AS (
  SELECT imdb_id, id AS kaggle_id, title_kaggle AS title, original_title, tagline, belongs_to_collection,
         url AS wikipedia_url, imdb_link,
         CAST(CASE WHEN runtime = 0 THEN running_time ELSE runtime END AS DOUBLE) AS runtime,
         CAST(CASE WHEN budget_kaggle = 0 THEN budget_wiki ELSE budget_kaggle END AS DOUBLE) AS budget,
         CAST(CASE WHEN revenue = 0 THEN box_office ELSE revenue END AS DOUBLE) AS revenue,
         release_date_kaggle AS release_date, popularity, vote_average, vote_count, genres, original_language,
         overview, spoken_languages, country, production_companies, production_countries, distributor, producers,
         director, starring, cinematography, editors, writers, composers, based_on
  FROM kept)"""

BUILD_MOVIES_SQL = "WITH " + _PAIRS_CTES + " SELECT * FROM movies"

MOVIES_WITH_RATINGS_SQL = "WITH " + _PAIRS_CTES + """,
counts AS (SELECT movieId, """ + ", ".join(
    f"count(userId) FILTER (WHERE rating = {v})::BIGINT AS {c}"
    for v, c in zip(config.RATING_VALUES, config.RATING_COLUMNS)) + """
  FROM movie_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId)
SELECT m.*, """ + ", ".join(f"coalesce(k.{c}, 0)::BIGINT AS {c}" for c in config.RATING_COLUMNS) + """
FROM movies m LEFT JOIN counts k ON m.kaggle_id = k.movieId
"""

_WS = wiki_plan._WS

TITLE_MISMATCHES_SQL = "WITH " + _PAIRS_CTES + """
SELECT imdb_id, title_wiki, title_kaggle FROM pairs
WHERE title_wiki IS NULL OR title_kaggle IS NULL OR title_wiki <> title_kaggle
"""

RELEASE_DATE_CONFLICTS_SQL = "WITH " + _PAIRS_CTES + """
SELECT imdb_id, id AS kaggle_id, release_date_wiki, release_date_kaggle FROM pairs
WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'
"""

RUNTIME_GAPS_SQL = "WITH " + _PAIRS_CTES + """
SELECT imdb_id, id AS kaggle_id, running_time AS runtime_wiki, runtime AS runtime_kaggle, runtime - running_time AS gap
FROM pairs WHERE running_time IS NOT NULL AND runtime IS NOT NULL AND running_time <> 0 AND runtime <> 0
  AND abs(runtime - running_time) > 10
"""

RECONCILIATION_REPORT_SQL = "WITH " + _PAIRS_CTES + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS field, count_if(a IS NOT NULL AND b IS NOT NULL AND a = b)::BIGINT AS equal, "
    f"count_if(a IS NOT NULL AND b IS NOT NULL AND a <> b)::BIGINT AS different, "
    f"count_if(a IS NULL AND b IS NOT NULL)::BIGINT AS wiki_missing, "
    f"count_if(a IS NOT NULL AND b IS NULL)::BIGINT AS catalog_missing, "
    f"count_if(a IS NULL AND b IS NULL)::BIGINT AS both_missing FROM (SELECT {w} AS a, {c} AS b FROM pairs)"
    for name, (w, c) in {"title": ("title_wiki", "title_kaggle"),
                         "release_date": ("release_date_wiki", "release_date_kaggle"),
                         "runtime": ("running_time", "runtime"),
                         "budget": ("budget_wiki", "CAST(budget_kaggle AS DOUBLE)"),
                         "revenue": ("box_office", "revenue")}.items())

MONEY_FILL_SOURCES_SQL = "WITH " + _PAIRS_CTES + """,
cells AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CASE WHEN {c} IS NULL THEN 'catalog_null' WHEN {c} <> 0 THEN 'catalog' "
    f"WHEN {w} IS NOT NULL THEN 'wiki' ELSE 'wiki_null' END AS source FROM kept"
    for m, (c, w) in {"runtime": ("runtime", "running_time"), "budget": ("budget_kaggle", "budget_wiki"),
                      "revenue": ("revenue", "box_office")}.items()) + """),
frame AS (SELECT * FROM (VALUES ('runtime'), ('budget'), ('revenue')) m(measure),
                        (VALUES ('catalog'), ('wiki'), ('wiki_null'), ('catalog_null')) s(source))
SELECT f.measure, f.source, count(c.measure)::BIGINT AS n
FROM frame f LEFT JOIN cells c ON c.measure = f.measure AND c.source = f.source GROUP BY f.measure, f.source
"""

REVENUE_BY_RELEASE_YEAR_SQL = "WITH " + _PAIRS_CTES + """
SELECT year(release_date)::INT AS year, count(*)::BIGINT AS n_movies,
       count(CASE WHEN revenue > 0 THEN 1 END)::BIGINT AS n_with_revenue,
       sum(CASE WHEN revenue > 0 THEN revenue END) AS total_revenue,
       quantile_cont(CASE WHEN revenue > 0 THEN revenue END, 0.5) AS median_revenue
FROM movies WHERE release_date IS NOT NULL GROUP BY 1
"""

PEOPLE_CREDITS_SQL = "WITH " + _PAIRS_CTES + ",\nnames AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT imdb_id, '{r}' AS role, "
    f"regexp_replace(unnest({r}), '^{_WS}+|{_WS}+$', '', 'g') AS name FROM movies WHERE imdb_id IS NOT NULL"
    for r in CREDIT_ROLES) + """)
SELECT role, name, count(DISTINCT imdb_id)::BIGINT AS n FROM names WHERE name <> '' GROUP BY role, name
"""

SOURCE_COVERAGE_SQL = "WITH " + _PAIRS_CTES + """,
w AS (SELECT DISTINCT imdb_id FROM wiki_movies WHERE imdb_id IS NOT NULL),
c AS (SELECT DISTINCT imdb_id FROM catalog WHERE imdb_id IS NOT NULL),
sides AS (SELECT CASE WHEN w.imdb_id IS NOT NULL AND c.imdb_id IS NOT NULL THEN 'both'
                      WHEN w.imdb_id IS NOT NULL THEN 'wiki_only' ELSE 'catalog_only' END AS side
          FROM w FULL OUTER JOIN c ON w.imdb_id = c.imdb_id)
SELECT f.side, count(s.side)::BIGINT AS n
FROM (VALUES ('wiki_only'), ('catalog_only'), ('both')) f(side) LEFT JOIN sides s ON s.side = f.side GROUP BY f.side
"""

UNRATED_MOVIES_SQL = "WITH " + _PAIRS_CTES + """,
rated AS (SELECT DISTINCT movieId FROM movie_ratings
          WHERE movieId IS NOT NULL AND userId IS NOT NULL AND rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0))
SELECT m.imdb_id, m.kaggle_id, m.title FROM movies m
WHERE m.kaggle_id IS NULL OR m.kaggle_id NOT IN (SELECT movieId FROM rated)
"""

ROW_COUNTS_BY_STAGE_SQL = "WITH " + _PAIRS_CTES + """
SELECT 'raw' AS stage, (SELECT count(*) FROM wiki_records)::BIGINT AS n
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)::BIGINT
UNION ALL SELECT 'films', (SELECT count(*) FROM films)::BIGINT
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM firsts)::BIGINT
UNION ALL SELECT 'joined', (SELECT count(*) FROM pairs)::BIGINT
"""

MOVIES_CONSTANT_COLUMNS_SQL = "WITH " + _PAIRS_CTES + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM movies HAVING count(*) > 0 AND "
    f"(count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))"
    for c in config.MOVIES_COLUMNS)

SOURCE_PAIR_DENSITY_SQL = "WITH " + _PAIRS_CTES + ",\ncells AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, floor(coalesce(CAST({w} AS DOUBLE), 0) / {width}) * {width} AS wiki_bin, "
    f"floor(coalesce(CAST({c} AS DOUBLE), 0) / {width}) * {width} AS catalog_bin FROM pairs"
    for m, (w, c, width) in {"runtime": ("running_time", "runtime", 10.0),
                             "budget": ("budget_wiki", "budget_kaggle", 1e7),
                             "revenue": ("box_office", "revenue", 1e7)}.items()) + """
  UNION ALL SELECT 'release_year', CAST(year(release_date_wiki) AS DOUBLE), CAST(year(release_date_kaggle) AS DOUBLE)
  FROM pairs WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL)
SELECT measure, CAST(wiki_bin AS DOUBLE) AS wiki_bin, CAST(catalog_bin AS DOUBLE) AS catalog_bin, count(*)::BIGINT AS n
FROM cells GROUP BY ALL
"""

REVENUE_RATIO_BY_SIZE_SQL = "WITH " + _PAIRS_CTES + """
SELECT floor(log10(box_office))::INT AS size, count(*)::BIGINT AS n, quantile_cont(revenue / box_office, 0.25) AS ratio_25,
       quantile_cont(revenue / box_office, 0.5) AS ratio_50, quantile_cont(revenue / box_office, 0.75) AS ratio_75
FROM pairs WHERE box_office > 0 AND revenue > 0 GROUP BY 1
"""
