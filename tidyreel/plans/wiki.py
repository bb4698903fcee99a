"""Encyclopedia records: from raw JSON text to one typed film row per imdb id.

Stages, each a narrow step unless noted:

1. parse each record once into ``map<string, variant>``; malformed text is
   quarantined (``valid`` false);
2. keep film records by key presence (director key, link key, no episode
   count);
3. fold alternate-title keys into ``alt_titles`` and merge alias keys into
   their canonical key;
4. take the imdb id out of the link;
5. keep the first record per imdb id in (src_file, src_pos) order — the only
   shuffle, an aggregate that combines before the exchange;
6. parse money, dates and durations and turn credit fields into lists.

Every job here is a function of ``(spark, folder)`` that returns a lazy
DataFrame; the building blocks take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyreel import config
from tidyreel.functions import json_values as jv
from tidyreel.functions import text as tx
from tidyreel.operators import clean, normalize, quantiles, records
from tidyreel.session import fresh_dir
from tidyreel.sources.tables import read_wiki_records

ORDER = ["src_file", "src_pos"]


# ---------------------------------------------------------------- building blocks

def film_records(raw: DataFrame) -> DataFrame:
    """Valid film records: ``src_file, src_pos, rec``."""
    parsed = records.valid_records(raw).select(*ORDER, "rec")
    return records.filter_by_keys(parsed, any_of=config.DIRECTOR_KEYS, all_of=[config.LINK_KEY],
                                  none_of=config.SERIES_KEYS)


def imdb_id_of(rec: Column) -> Column:
    """imdb id from the record's link, which must be a JSON string."""
    return tx.extract_imdb_id(jv.string_value(records.lookup(rec, config.LINK_KEY)))


def merged(rec: Column, canonical: str) -> Column:
    """The record's value for a canonical key after alias merging."""
    return records.merged_value(rec, canonical, config.KEY_ALIASES.get(canonical, []))


def films_with_ids(raw: DataFrame) -> DataFrame:
    """Film records with ``imdb_id``."""
    return film_records(raw).withColumn("imdb_id", imdb_id_of(F.col("rec")))


def deduplicated_films(raw: DataFrame) -> DataFrame:
    """The first film record per imdb id: ``imdb_id, src_file, src_pos, rec``."""
    firsts = clean.dedupe_keep_first(films_with_ids(raw), ["imdb_id"], ORDER)
    return firsts.select("imdb_id", *ORDER, "rec")


def first_film_values(raw: DataFrame, *values: Column) -> DataFrame:
    """``imdb_id`` and the given values of the first film record per id; only these are shuffled."""
    fields = films_with_ids(raw).select("imdb_id", *ORDER, *values)
    return clean.dedupe_keep_first(fields, ["imdb_id"], ORDER)


def _keys(canonical: str) -> list[str]:
    """Keys consulted for a canonical key: its aliases by priority, then itself."""
    return [*config.KEY_ALIASES.get(canonical, []), canonical]


def _flat(keys: list[str]) -> Column:
    """Flattened text of the first present key of the ``rec`` column."""
    return F.expr(jv.flatten_text_sql(jv.first_present_sql("rec", keys)))


def box_office_text() -> Column:
    return _flat(["Box office"])


def budget_raw_text() -> Column:
    return _flat(["Budget"])


def release_date_text() -> Column:
    return _flat(_keys("Release date"))


def running_time_text() -> Column:
    return _flat(_keys("Running time"))


def free_text_columns() -> list[Column]:
    """Flattened free-text fields of the ``rec`` column, ready for the normalisers."""
    return [box_office_text().alias("_box_office_text"),
            budget_raw_text().alias("_budget_text"),
            release_date_text().alias("_release_date_text"),
            running_time_text().alias("_running_time_text")]


def with_typed_values(df: DataFrame) -> DataFrame:
    """Replace the flattened free-text columns by money, date and minutes."""
    df = normalize.with_parsed(df, money={"_box_office_text": "box_office"},
                               budget={"_budget_text": "budget"},
                               date={"_release_date_text": "release_date"},
                               duration={"_running_time_text": "running_time"})
    return df.drop("_box_office_text", "_budget_text", "_release_date_text", "_running_time_text")


def text_columns() -> list[Column]:
    """url, imdb link and title as their string values."""
    return [F.expr(jv.string_value_sql(jv.lookup_sql("rec", key))).alias(name)
            for name, key in config.WIKI_TEXT_FIELDS.items()]


def list_columns() -> list[Column]:
    """Credit and other list fields of the ``rec`` column as ``array<string>``."""
    return [F.expr(jv.as_text_list_sql(jv.first_present_sql("rec", _keys(key)))).alias(name)
            for name, key in config.WIKI_LIST_FIELDS.items()]


WIKI_MOVIE_COLUMNS = (["imdb_id"] + list(config.WIKI_TEXT_FIELDS)
                      + ["box_office", "budget", "release_date", "running_time"]
                      + list(config.WIKI_LIST_FIELDS))


def wiki_movies(raw: DataFrame) -> DataFrame:
    """One typed film row per imdb id (a single NULL-id row may survive).

    Only the fields the film table needs are projected out of each record
    before the dedup, so the shuffle carries compact columns instead of
    whole record maps; the dedup keeps the row of the smallest
    (src_file, src_pos) per id and the free text is parsed afterwards, once
    per surviving film. The sparse-column rule is applied with every output
    column protected, so it never removes one.
    """
    films = films_with_ids(raw)
    fields = films.select("imdb_id", *ORDER, *text_columns(), *free_text_columns(), *list_columns())
    firsts = clean.dedupe_keep_first(fields, ["imdb_id"], ORDER)
    typed = with_typed_values(firsts.drop(*ORDER))
    typed = clean.drop_sparse_columns(typed, config.SPARSE_NULL_RATIO, keep=WIKI_MOVIE_COLUMNS)
    return typed.select(*WIKI_MOVIE_COLUMNS)


# ---------------------------------------------------------------- jobs

def write_quarantine(raw: DataFrame, path: str) -> None:
    """Write the records that are not valid JSON objects, with their position."""
    records.invalid_records(raw).select(*ORDER, "record").write.mode("overwrite").parquet(path)


def clean_wiki_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated encyclopedia films, one row per imdb id.

    Malformed records are first written aside to a new quarantine folder
    under the shared folder.
    """
    raw = read_wiki_records(spark, folder)
    write_quarantine(raw, fresh_dir(spark, "wiki-quarantine"))
    return wiki_movies(raw)


def wiki_money_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year of the deduplicated encyclopedia films: films, films
    with a known box office, and its total and median.

    The counterpart of the catalog-side revenue per year, to show where the
    two sources diverge.
    """
    return money_by_year(wiki_movies(read_wiki_records(spark, folder)), "box_office")


def money_by_year(films: DataFrame, column: str) -> DataFrame:
    """Per release year: films, films with ``column`` above 0, and its total and exact median."""
    dated = films.where(F.col("release_date").isNotNull()).select(
        F.year("release_date").alias("year"), F.when(F.col(column) > 0, F.col(column)).alias("money"))
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"), F.count("money").alias(f"n_with_{column}"),
                                       F.sum("money").alias(f"total_{column}"))
    medians = quantiles.group_quantiles(dated, "year", "money", {f"median_{column}": 0.5})
    return totals.join(medians, "year", "left")


def parse_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw record: is it a JSON object, and how many keys it has.

    The invalid records are also written aside with their position.
    """
    raw = read_wiki_records(spark, folder)
    write_quarantine(raw, fresh_dir(spark, "wiki-quarantine"))
    parsed = records.parse_records(raw)
    return parsed.select(*ORDER, "valid", records.key_count(F.col("rec")).alias("key_count"))


def quarantined_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that are not valid JSON objects, with their position."""
    return records.invalid_records(read_wiki_records(spark, folder)).select(*ORDER, "record")


def record_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid record and key with the value's JSON type and text."""
    return records.key_values(records.valid_records(read_wiki_records(spark, folder)))


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """A wide table with one column per key seen in any valid record."""
    return records.records_to_table(records.valid_records(read_wiki_records(spark, folder)))


def filter_film_records(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the records that describe films."""
    return film_records(read_wiki_records(spark, folder)).select(*ORDER)


def fold_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Film records with their alternate-title keys gathered in one map."""
    films = film_records(read_wiki_records(spark, folder))
    return records.fold_keys(films, config.ALT_TITLE_KEYS, "alt_titles").select(*ORDER, "alt_titles")


def alt_title_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many film records carry each alternate-title key."""
    films = film_records(read_wiki_records(spark, folder))
    folded = records.fold_keys(films, config.ALT_TITLE_KEYS, "alt_titles")
    keys = folded.select(F.explode(F.map_keys("alt_titles")).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def merge_key_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record and canonical key present, the winning alias's JSON value."""
    films = film_records(read_wiki_records(spark, folder))
    return records.merged_entries(films, config.KEY_ALIASES)


def extract_imdb_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record, the imdb id taken from its link."""
    return films_with_ids(read_wiki_records(spark, folder)).select(*ORDER, "imdb_id")


def dedupe_wiki_by_imdb(spark: SparkSession, folder: str) -> DataFrame:
    """Per imdb id (NULL included), the position of its first film record."""
    films = films_with_ids(read_wiki_records(spark, folder)).select("imdb_id", *ORDER)
    return clean.dedupe_keep_first(films, ["imdb_id"], ORDER)


def duplicate_wiki_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """imdb ids found in several film records, with the kept record's position."""
    films = films_with_ids(read_wiki_records(spark, folder)).where(F.col("imdb_id").isNotNull())
    firsts = clean.first_per_key(films.select("imdb_id", *ORDER), ["imdb_id"], ORDER)
    return firsts.where(F.col("n") >= 2).select(
        "imdb_id", "n", F.col("src_file").alias("first_file"), F.col("src_pos").alias("first_pos"))


def head_records(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw records in source order (a top-n, not a full sort)."""
    return read_wiki_records(spark, folder).orderBy(*ORDER).limit(n)


def flatten_list_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every string-or-list value of the valid records as one text."""
    return records.flatten_values(records.valid_records(read_wiki_records(spark, folder)))


def parse_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record, its box office in dollars."""
    films = film_records(read_wiki_records(spark, folder))
    texts = films.select(*ORDER, box_office_text().alias("t"))
    return normalize.with_money(texts, "t", "box_office").select(*ORDER, "box_office")


def parse_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record, its budget in dollars (ranges to upper end, marks removed)."""
    films = film_records(read_wiki_records(spark, folder))
    texts = films.select(*ORDER, budget_raw_text().alias("t"))
    return normalize.with_budget(texts, "t", "budget").select(*ORDER, "budget")


def parse_release_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record, its merged release date as a calendar date."""
    films = film_records(read_wiki_records(spark, folder))
    texts = films.select(*ORDER, release_date_text().alias("t"))
    return normalize.with_date(texts, "t", "release_date").select(*ORDER, "release_date")


def parse_running_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per film record, its merged running time in minutes."""
    films = film_records(read_wiki_records(spark, folder))
    texts = films.select(*ORDER, running_time_text().alias("t"))
    return normalize.with_duration(texts, "t", "running_time").select(*ORDER, "running_time")


def _money_texts(raw: DataFrame) -> DataFrame:
    """``imdb_id, field, text`` for box office and prepared budget texts."""
    firsts = first_film_values(raw, box_office_text().alias("box_office"), budget_raw_text().alias("budget"))
    pairs = F.array(F.struct(F.lit("box_office").alias("field"), F.col("box_office").alias("text")),
                    F.struct(F.lit("budget").alias("field"), tx.budget_text(F.col("budget")).alias("text")))
    rows = firsts.select("imdb_id", F.explode(pairs).alias("p"))
    return rows.select("imdb_id", F.col("p.field").alias("field"), F.col("p.text").alias("text"))


def money_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per money field, how many texts match each money form, both or neither."""
    texts = _money_texts(read_wiki_records(spark, folder)).where(F.col("text").isNotNull())
    one = tx.contains(F.col("text"), config.MONEY_FORM_ONE, ignore_case=True)
    two = tx.contains(F.col("text"), config.MONEY_FORM_TWO, ignore_case=True)
    flags = texts.select("field", one.alias("one"), two.alias("two"))
    return flags.groupBy("field").agg(
        F.count(F.lit(1)).alias("non_null"), F.count_if("one").alias("form_one"),
        F.count_if("two").alias("form_two"), F.count_if(F.col("one") & F.col("two")).alias("both"),
        F.count_if(~F.col("one") & ~F.col("two")).alias("neither"))


def unmatched_money_text(spark: SparkSession, folder: str) -> DataFrame:
    """Money texts that match neither money form, for review."""
    texts = _money_texts(read_wiki_records(spark, folder)).where(F.col("text").isNotNull())
    one = tx.contains(F.col("text"), config.MONEY_FORM_ONE, ignore_case=True)
    two = tx.contains(F.col("text"), config.MONEY_FORM_TWO, ignore_case=True)
    return texts.where(~one & ~two)


def unmatched_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Release-date texts containing none of the four date forms."""
    texts = first_film_values(read_wiki_records(spark, folder), release_date_text().alias("text")).drop(*ORDER)
    return texts.where(F.col("text").isNotNull() & tx.date_token(F.col("text")).isNull())


def unmatched_duration_text(spark: SparkSession, folder: str) -> DataFrame:
    """Running-time texts that do not start with a number of minutes."""
    texts = first_film_values(read_wiki_records(spark, folder), running_time_text().alias("text")).drop(*ORDER)
    starts = tx.contains(F.col("text"), config.MINUTES_PREFIX, ignore_case=True)
    return texts.where(F.col("text").isNotNull() & ~starts)


def running_time_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many running-time texts fit each duration form, for review.

    Over deduplicated film records with non-null merged running-time text:
    ``minutes_only`` counts texts that are optional digits, optional spaces
    and exactly 'minutes'; ``minutes_prefix`` those starting with optional
    digits, optional spaces and 'm' (both case-insensitive); ``parsed`` those
    with a match of the duration pattern the running-time parser reads.
    """
    texts = first_film_values(read_wiki_records(spark, folder), running_time_text().alias("t")).where(F.col("t").isNotNull())
    t = F.col("t")
    return texts.agg(F.count(F.lit(1)).alias("non_null"),
                     F.count_if(tx.contains(t, config.MINUTES_ONLY, ignore_case=True)).alias("minutes_only"),
                     F.count_if(tx.contains(t, config.MINUTES_PREFIX, ignore_case=True)).alias("minutes_prefix"),
                     F.count_if(tx.contains(t, config.DURATION)).alias("parsed"))


def non_string_values(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text field values of film records that are not plain strings."""
    films = film_records(read_wiki_records(spark, folder))
    rec = F.col("rec")
    entries = F.array(*[F.struct(F.lit(k).alias("key"), merged(rec, k).alias("value"))
                        for k in config.WIKI_FREE_TEXT_KEYS])
    rows = films.select(*ORDER, F.explode(entries).alias("e"))
    v = F.col("e.value")
    rows = rows.where(v.isNotNull() & ~jv.is_json_null(v) & (jv.value_type(v) != "string"))
    return rows.select(*ORDER, F.col("e.key").alias("key"), jv.value_type(v).alias("value_type"),
                       jv.json_text(v).alias("value_json"))


def cleaned_records(raw: DataFrame) -> DataFrame:
    """Deduplicated film records with aliases merged and alternate titles folded."""
    firsts = deduplicated_films(raw)
    folded = records.fold_keys(firsts, config.ALT_TITLE_KEYS, "alt_titles")
    return records.merge_key_aliases(folded, config.KEY_ALIASES)


def sparse_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields survive the rule that a column at least 90% null is dropped.

    Measured over the deduplicated, merged records in long form: one row per
    record and key, then one aggregate, so the width of the key vocabulary
    never becomes the width of a table. One more entry per record, without a
    name, counts the records.
    """
    def entry(kind: str, name: Column, filled: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("column_name"), filled.alias("filled"))

    recs = cleaned_records(read_wiki_records(spark, folder))
    of_keys = F.transform(F.map_entries("rec"), lambda e: entry("key", e["key"], ~jv.is_json_null(e["value"])))
    fixed = F.array(entry("record", F.lit(None).cast("string"), F.lit(True)),
                    *[entry("column", F.lit(c), F.col(c).isNotNull()) for c in ("imdb_id", "alt_titles")])
    counts = (recs.select(F.inline(F.concat(of_keys, fixed)))
              .groupBy("kind", "column_name").agg(F.count_if("filled").alias("filled")))
    # One row per key is left: small enough for a window over all of them.
    rows = F.max(F.when(F.col("kind") == "record", F.col("filled"))).over(Window.partitionBy(F.lit(1)))
    report = counts.withColumn("rows", rows).where(F.col("kind") != "record").select(
        "column_name", "rows", (F.col("rows") - F.col("filled")).alias("null_count"))
    return clean.sparse_report(report, config.SPARSE_NULL_RATIO)


def rescrape_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that changed between two scrapes of a film, record by record.

    Shows what is lost by keeping only the first record per imdb id. Aliases
    are merged first, so a renamed key alone is no change; an absent value and
    a JSON null are the same.
    """
    films = films_with_ids(read_wiki_records(spark, folder)).where(F.col("imdb_id").isNotNull())
    merged_films = records.merge_key_aliases(films, config.KEY_ALIASES)
    new = F.transform_values("rec", lambda k, v: jv.json_text(v))
    scrapes = merged_films.select("imdb_id", *ORDER, new.alias("new"))
    pairs = scrapes.withColumn("old", F.lag("new").over(Window.partitionBy("imdb_id").orderBy(*ORDER)))
    fields = F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("field")
    values = pairs.where(F.col("old").isNotNull()).select(*ORDER, "imdb_id", "old", "new", fields).select(
        *ORDER, "field", "imdb_id", F.try_element_at("old", F.col("field")).alias("old_value"),
        F.try_element_at("new", F.col("field")).alias("new_value"))
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def wiki_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each Language value among deduplicated films; lists as whole values."""
    language = jv.groupable(records.lookup(F.col("rec"), "Language")).alias("value")
    values = first_film_values(read_wiki_records(spark, folder), language)
    return values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def record_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each record key with the JSON types of its values and how often."""
    kv = records.key_values(records.valid_records(read_wiki_records(spark, folder)))
    return kv.groupBy("key", "value_type").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- results as DuckDB SQL
# DuckDB statements over a view named wiki_records. Money parsing needs
# regex lookahead, which DuckDB lacks, so only the other jobs have one.

def _path(key: str) -> str:
    return "'$.\"" + key.replace("'", "''") + "\"'"


_VALID = """valid AS (
  SELECT src_file, src_pos, record FROM wiki_records
  WHERE coalesce(CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT', false))"""

_FILMS = _VALID + """,
films AS (
  SELECT src_file, src_pos, record FROM valid
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link') AND NOT list_contains(json_keys(record), 'No. of episodes'))"""

_IDS = _FILMS + """,
ids AS (
  SELECT src_file, src_pos, record,
         CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR'
              THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id
  FROM films)"""

_FIRSTS = _IDS + """,
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY src_file, src_pos) AS rn FROM ids)
  WHERE rn = 1)"""

_TYPE = """CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
  WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

PARSE_WIKI_RECORDS_SQL = """
SELECT src_file, src_pos,
       coalesce(CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT', false) AS valid,
       CASE WHEN coalesce(CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT', false)
            THEN len(json_keys(record))::BIGINT END AS key_count
FROM wiki_records
"""

FILTER_FILM_RECORDS_SQL = "WITH " + _FILMS + " SELECT src_file, src_pos FROM films"

EXTRACT_IMDB_ID_SQL = "WITH " + _IDS + " SELECT src_file, src_pos, imdb_id FROM ids"

DEDUPE_WIKI_BY_IMDB_SQL = "WITH " + _FIRSTS + " SELECT imdb_id, src_file, src_pos FROM firsts"

DUPLICATE_WIKI_IMDB_IDS_SQL = "WITH " + _FIRSTS + """
SELECT f.imdb_id, c.n, f.src_file AS first_file, f.src_pos AS first_pos
FROM firsts f JOIN (SELECT imdb_id, count(*)::BIGINT AS n FROM ids WHERE imdb_id IS NOT NULL GROUP BY imdb_id) c
  ON c.imdb_id = f.imdb_id WHERE c.n >= 2
"""

HEAD_RECORDS_SQL = "SELECT src_file, src_pos, record FROM wiki_records ORDER BY src_file, src_pos LIMIT 5"

RECORD_KEY_VALUES_SQL = "WITH " + _VALID + f"""
SELECT v.src_file, v.src_pos, e.key, {_TYPE} AS value_type,
       CASE WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END AS value_json
FROM valid v, json_each(v.record) e
"""

RECORD_KEY_PROFILE_SQL = "WITH " + _VALID + f"""
SELECT e.key, {_TYPE} AS value_type, count(*)::BIGINT AS n FROM valid v, json_each(v.record) e GROUP BY ALL
"""

ALT_TITLE_KEY_COUNTS_SQL = "WITH " + _FILMS + """
SELECT k AS key, count(*)::BIGINT AS n FROM (SELECT unnest(json_keys(record)) AS k FROM films)
WHERE k IN (""" + ", ".join("'" + k + "'" for k in config.ALT_TITLE_KEYS) + ") GROUP BY k"

MERGE_KEY_ALIASES_SQL = "WITH " + _FILMS + ",\nmerged AS (" + " UNION ALL ".join(
    f"SELECT src_file, src_pos, '{canonical}' AS canonical_key, coalesce("
    + ", ".join(f"json_extract(record, {_path(k)})" for k in [*aliases, canonical])
    + ") AS v FROM films"
    for canonical, aliases in config.KEY_ALIASES.items()) + """)
SELECT src_file, src_pos, canonical_key, CASE WHEN json_type(v) = 'NULL' THEN NULL ELSE v::VARCHAR END AS value_json
FROM merged WHERE v IS NOT NULL
"""

WIKI_LANGUAGE_COUNTS_SQL = "WITH " + _FIRSTS + """
SELECT value, count(*)::BIGINT AS n FROM (
  SELECT CASE WHEN json_type(record, '$.Language') = 'VARCHAR' THEN json_extract_string(record, '$.Language')
              WHEN json_type(record, '$.Language') <> 'NULL' THEN json_extract(record, '$.Language')::VARCHAR END
         AS value
  FROM firsts) WHERE value IS NOT NULL GROUP BY value
"""

_WS = r"[\s\pZ\x{0085}\x{000B}]"
_D = r"\p{Nd}"


def _flat_sql(v: str) -> str:
    """DuckDB: one text for a JSON string or list value (NULL otherwise)."""
    return (f"CASE json_type({v}) WHEN 'VARCHAR' THEN json_extract_string({v}, '$') "
            f"WHEN 'ARRAY' THEN array_to_string(list_transform(json_extract({v}, '$[*]'), lambda x: "
            f"CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') ELSE x::VARCHAR END), ' ') END")


def _path_value(key: str) -> str:
    return f"json_extract(record, {_path(key)})"


def _merged_sql(canonical: str) -> str:
    keys = [*config.KEY_ALIASES.get(canonical, []), canonical]
    parts = [f"json_extract(record, {_path(k)})" for k in keys]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


_DATE = "|".join([
    "(?:" + "|".join(config.MONTH_NAMES) + f"){_WS}[123]{_D},{_WS}{_D}{{4}}",
    f"{_D}{{4}}.[01]{_D}.[123]{_D}",
    "(?:" + "|".join(config.MONTH_NAMES) + f"){_WS}{_D}{{4}}",
    f"{_D}{{4}}",
])
_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in config.MONTH_NAMES) + "]"

FLATTEN_LIST_TEXT_SQL = "WITH " + _VALID + f"""
SELECT v.src_file, v.src_pos, e.key, {_flat_sql('e.value')} AS text
FROM valid v, json_each(v.record) e WHERE e.type IN ('VARCHAR', 'ARRAY')
"""

PARSE_RUNNING_TIME_SQL = "WITH " + _FILMS + f""",
t AS (SELECT src_file, src_pos, {_flat_sql(_merged_sql('Running time'))} AS t FROM films),
m AS (SELECT *, regexp_extract(t, '({_D}+){_WS}*(?:ho?u?r?s?{_WS}*({_D}*)|(m))', ['h', 'mi', 'mo']) AS g FROM t)
SELECT src_file, src_pos,
       CASE WHEN t IS NULL THEN NULL
            WHEN g.mo = 'm' THEN coalesce(try_cast(g.h AS DOUBLE), 0)
            ELSE coalesce(try_cast(g.h AS DOUBLE), 0) * 60 + coalesce(try_cast(g.mi AS DOUBLE), 0) END
       AS running_time
FROM m
"""

PARSE_RELEASE_DATE_SQL = "WITH " + _FILMS + f""",
t AS (SELECT src_file, src_pos, nullif(regexp_extract({_flat_sql(_merged_sql('Release date'))}, '{_DATE}', 0), '')
      AS tok FROM films),
p AS (SELECT src_file, src_pos, tok,
             nullif(regexp_extract(tok, '^([A-Z][a-z]+){_WS}', 1), '') AS month_name,
             nullif(regexp_extract(tok, '^[A-Z][a-z]+{_WS}({_D}{_D}),{_WS}', 1), '') AS named_day,
             regexp_extract(tok, '({_D}{{4}})$', 1) AS named_year,
             regexp_full_match(tok, '{_D}{{4}}.{_D}{_D}.{_D}{_D}') AS iso FROM t),
ymd AS (SELECT src_file, src_pos,
          CASE WHEN month_name IS NOT NULL THEN try_cast(named_year AS INT)
               WHEN iso THEN try_cast(substr(tok, 1, 4) AS INT) WHEN tok IS NOT NULL THEN try_cast(tok AS INT) END AS y,
          CASE WHEN month_name IS NOT NULL THEN nullif(list_position({_MONTH_LIST}, month_name), 0)
               WHEN iso THEN try_cast(substr(tok, 6, 2) AS INT) WHEN tok IS NOT NULL THEN 1 END AS m,
          CASE WHEN month_name IS NOT NULL THEN coalesce(try_cast(named_day AS INT), 1)
               WHEN iso THEN try_cast(substr(tok, 9, 2) AS INT) WHEN tok IS NOT NULL THEN 1 END AS d
        FROM p)
SELECT src_file, src_pos,
       CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d')::DATE END AS release_date
FROM ymd
"""

UNMATCHED_DURATION_TEXT_SQL = "WITH " + _FIRSTS + f""",
t AS (SELECT imdb_id, {_flat_sql(_merged_sql('Running time'))} AS text FROM firsts)
SELECT imdb_id, text FROM t WHERE text IS NOT NULL AND NOT regexp_matches(text, '^{_D}*{_WS}*m', 'i')
"""

UNMATCHED_DATE_TEXT_SQL = "WITH " + _FIRSTS + f""",
t AS (SELECT imdb_id, {_flat_sql(_merged_sql('Release date'))} AS text FROM firsts)
SELECT imdb_id, text FROM t WHERE text IS NOT NULL AND regexp_extract(text, '{_DATE}', 0) = ''
"""

NON_STRING_VALUES_SQL = "WITH " + _FILMS + ",\nv AS (" + " UNION ALL ".join(
    f"SELECT src_file, src_pos, '{k}' AS key, {_merged_sql(k)} AS v FROM films"
    for k in config.WIKI_FREE_TEXT_KEYS) + """)
SELECT src_file, src_pos, key,
       CASE json_type(v) WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS value_type, v::VARCHAR AS value_json
FROM v WHERE v IS NOT NULL AND json_type(v) NOT IN ('VARCHAR', 'NULL')
"""

FOLD_ALT_TITLES_SQL = "WITH " + _FILMS + """,
e AS (SELECT src_file, src_pos, list_filter([""" + ", ".join(
    f"{{'k': '{k}', 'v': json_extract(record, {_path(k)})::VARCHAR}}" for k in config.ALT_TITLE_KEYS) + """],
    lambda x: x.v IS NOT NULL) AS kv FROM films)
SELECT src_file, src_pos, CASE WHEN len(kv) > 0 THEN map_from_entries(kv) END AS alt_titles FROM e
"""

RUNNING_TIME_PATTERN_COVERAGE_SQL = "WITH " + _FIRSTS + f""",
t AS (SELECT {_flat_sql(_merged_sql('Running time'))} AS t FROM firsts)
SELECT count(*)::BIGINT AS non_null,
       count_if(regexp_matches(t, '^{_D}*{_WS}*minutes$', 'i'))::BIGINT AS minutes_only,
       count_if(regexp_matches(t, '^{_D}*{_WS}*m', 'i'))::BIGINT AS minutes_prefix,
       count_if(regexp_matches(t, '({_D}+){_WS}*(?:ho?u?r?s?{_WS}*({_D}*)|(m))'))::BIGINT AS parsed
FROM t WHERE t IS NOT NULL
"""

_MERGED_KEYS = sorted({k for c, a in config.KEY_ALIASES.items() for k in [c, *a]})

SPARSE_COLUMN_REPORT_SQL = "WITH " + _FIRSTS + """,
total AS (SELECT count(*) AS n FROM firsts),
plain AS (SELECT e.key AS column_name, count_if(e.type <> 'NULL') AS filled
          FROM firsts f, json_each(f.record) e
          WHERE e.key NOT IN (""" + ", ".join("'" + k + "'" for k in _MERGED_KEYS + config.ALT_TITLE_KEYS) + """)
          GROUP BY e.key),
canon AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if(v IS NOT NULL AND json_type(v) <> 'NULL') AS filled, "
    f"count_if(v IS NOT NULL) AS present FROM (SELECT {_merged_sql(c)} AS v FROM firsts)"
    for c in config.KEY_ALIASES) + """),
report AS (
  SELECT column_name, n AS rows, n - filled AS null_count FROM plain, total
  UNION ALL SELECT column_name, n, n - filled FROM canon, total WHERE present > 0
  UNION ALL SELECT 'imdb_id', n, (SELECT count(*) FROM firsts WHERE imdb_id IS NULL) FROM total
  UNION ALL SELECT 'alt_titles', n, (SELECT count(*) FROM firsts WHERE NOT list_has_any(json_keys(record), ["""
SPARSE_COLUMN_REPORT_SQL += ", ".join("'" + k + "'" for k in config.ALT_TITLE_KEYS) + """])) FROM total)
SELECT column_name, rows::BIGINT AS rows, null_count::BIGINT AS null_count, null_count < 0.9 * rows AS kept FROM report
"""

QUARANTINED_WIKI_RECORDS_SQL = """
SELECT src_file, src_pos, record FROM wiki_records
WHERE NOT coalesce(CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT', false)
"""

# Money in DuckDB. Its regex engine has no lookahead, so the second money
# form's "not followed by a space and million/billion" is settled per '$'
# position: take the form's greedy match; when a space and million/billion
# follow it, one group fewer is the match if there were at least two groups.
_F1 = f"[$]{_WS}*{_D}+[.]?{_D}*{_WS}*[mb]illi?on"
_F2 = f"[$]{_WS}*{_D}{{1,3}}(?:[.,]{_D}{{3}})+"
_F2_HEAD = f"[$]{_WS}*{_D}{{1,3}}"
_DEC = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DOLLARS = "list_filter(range(1, length(mt) + 1), lambda i: substr(mt, i, 1) = '$')"


def _form_two_at(s: str) -> str:
    full = f"regexp_extract({s}, '^{_F2}', 0, 'i')"
    return (f"CASE WHEN regexp_matches({s}, '^{_F2}', 'i') THEN "
            f"CASE WHEN NOT regexp_matches({s}, '^{_F2}{_WS}[mb]illion', 'i') THEN {full} "
            f"WHEN length({full}) - length(regexp_extract({s}, '^{_F2_HEAD}', 0, 'i')) >= 8 "
            f"THEN left({full}, length({full}) - 4) END END")


def _money_token_sql() -> str:
    """Leftmost money token of column ``mt``."""
    s = "substr(mt, p)"
    at = (f"CASE WHEN regexp_matches({s}, '^{_F1}', 'i') THEN regexp_extract({s}, '^{_F1}', 0, 'i') "
          f"ELSE {_form_two_at(s)} END")
    return f"list_filter(list_transform({_DOLLARS}, lambda p: {at}), lambda x: x IS NOT NULL)[1]"


def _has_form_two_sql() -> str:
    return f"len(list_filter({_DOLLARS}, lambda p: ({_form_two_at('substr(mt, p)')}) IS NOT NULL)) > 0"


def _money_value_sql(tok: str) -> str:
    def num(x: str) -> str:
        return f"CASE WHEN regexp_full_match({x}, '{_DEC}') THEN CAST({x} AS DOUBLE) END"
    scaled = f"regexp_replace({tok}, '[$\\s\\pZ\\x{{0085}}\\x{{000B}} a-zA-Z]', '', 'g')"
    plain = f"regexp_replace({tok}, '[$,\\s\\pZ\\x{{0085}}\\x{{000B}}]', '', 'g')"
    return (f"CASE WHEN {tok} IS NULL THEN NULL "
            f"WHEN regexp_matches({tok}, '^[$]{_WS}*{_D}+[.]?{_D}*{_WS}*milli?on', 'i') THEN {num(scaled)} * 1e6 "
            f"WHEN regexp_matches({tok}, '^[$]{_WS}*{_D}+[.]?{_D}*{_WS}*billi?on', 'i') THEN {num(scaled)} * 1e9 "
            f"ELSE {num(plain)} END")


def _budget_text_sql(t: str) -> str:
    """Range collapse (first '$' to the last dash on its line not followed by
    a lowercase letter, replaced by '$'), then citation marks removed."""
    dashes = (f"list_filter(range(strpos({t}, '$') + 1, length({t}) + 1), lambda i: "
              f"substr({t}, i, 1) IN ('-', '–', '—') AND NOT regexp_matches(substr({t}, i + 1, 1), '^[a-z]$') "
              f"AND strpos(substr({t}, strpos({t}, '$'), i - strpos({t}, '$')), chr(10)) = 0)")
    collapsed = (f"CASE WHEN strpos({t}, '$') > 0 AND len({dashes}) > 0 "
                 f"THEN left({t}, strpos({t}, '$') - 1) || '$' || substr({t}, list_max({dashes}) + 1) "
                 f"ELSE {t} END")
    return f"regexp_replace({collapsed}, '\\[{_D}+\\]{_WS}*', '', 'g')"


PARSE_BOX_OFFICE_SQL = "WITH " + _FILMS + f""",
t AS (SELECT src_file, src_pos, {_flat_sql(_path_value('Box office'))} AS mt FROM films),
k AS (SELECT src_file, src_pos, {_money_token_sql()} AS tok FROM t)
SELECT src_file, src_pos, {_money_value_sql('tok')} AS box_office FROM k
"""

PARSE_BUDGET_SQL = "WITH " + _FILMS + f""",
r AS (SELECT src_file, src_pos, {_flat_sql(_path_value('Budget'))} AS raw FROM films),
t AS (SELECT src_file, src_pos, {_budget_text_sql('raw')} AS mt FROM r),
k AS (SELECT src_file, src_pos, {_money_token_sql()} AS tok FROM t)
SELECT src_file, src_pos, {_money_value_sql('tok')} AS budget FROM k
"""

_MONEY_TEXTS = "WITH " + _FIRSTS + f""",
raw AS (SELECT imdb_id, {_flat_sql(_path_value('Box office'))} AS bo, {_flat_sql(_path_value('Budget'))} AS bu
        FROM firsts),
texts AS (SELECT imdb_id, 'box_office' AS field, bo AS mt FROM raw
          UNION ALL SELECT imdb_id, 'budget', {_budget_text_sql('bu')} FROM raw),
flags AS (SELECT imdb_id, field, mt, regexp_matches(mt, '{_F1}', 'i') AS one, {_has_form_two_sql()} AS two
          FROM texts WHERE mt IS NOT NULL)"""

MONEY_PATTERN_COVERAGE_SQL = _MONEY_TEXTS + """
SELECT field, count(*)::BIGINT AS non_null, count_if(one)::BIGINT AS form_one, count_if(two)::BIGINT AS form_two,
       count_if(one AND two)::BIGINT AS both, count_if(NOT one AND NOT two)::BIGINT AS neither
FROM flags GROUP BY field
"""

UNMATCHED_MONEY_TEXT_SQL = _MONEY_TEXTS + """
SELECT imdb_id, field, mt AS text FROM flags WHERE NOT one AND NOT two
"""


def _date_value_sql(text: str) -> str:
    """DuckDB: the date read from free text by the four date forms."""
    tok = f"nullif(regexp_extract({text}, '{_DATE}', 0), '')"
    month_name = f"nullif(regexp_extract({tok}, '^([A-Z][a-z]+){_WS}', 1), '')"
    named_day = f"nullif(regexp_extract({tok}, '^[A-Z][a-z]+{_WS}({_D}{_D}),{_WS}', 1), '')"
    named_year = f"regexp_extract({tok}, '({_D}{{4}})$', 1)"
    iso = f"regexp_full_match({tok}, '{_D}{{4}}.{_D}{_D}.{_D}{_D}')"
    y = (f"CASE WHEN {month_name} IS NOT NULL THEN try_cast({named_year} AS INT) "
         f"WHEN {iso} THEN try_cast(substr({tok}, 1, 4) AS INT) WHEN {tok} IS NOT NULL THEN try_cast({tok} AS INT) END")
    m = (f"CASE WHEN {month_name} IS NOT NULL THEN nullif(list_position({_MONTH_LIST}, {month_name}), 0) "
         f"WHEN {iso} THEN try_cast(substr({tok}, 6, 2) AS INT) WHEN {tok} IS NOT NULL THEN 1 END")
    d = (f"CASE WHEN {month_name} IS NOT NULL THEN coalesce(try_cast({named_day} AS INT), 1) "
         f"WHEN {iso} THEN try_cast(substr({tok}, 9, 2) AS INT) WHEN {tok} IS NOT NULL THEN 1 END")
    return f"CASE WHEN ({y}) >= 1 THEN try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d')::DATE END"


def _duration_sql(text: str) -> str:
    g = f"regexp_extract({text}, '({_D}+){_WS}*(?:ho?u?r?s?{_WS}*({_D}*)|(m))', ['h', 'mi', 'mo'])"
    return (f"CASE WHEN {text} IS NULL THEN NULL WHEN ({g}).mo = 'm' THEN coalesce(try_cast(({g}).h AS DOUBLE), 0) "
            f"ELSE coalesce(try_cast(({g}).h AS DOUBLE), 0) * 60 + coalesce(try_cast(({g}).mi AS DOUBLE), 0) END")


def _list_sql(v: str) -> str:
    item = "CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') ELSE x::VARCHAR END"
    return (f"CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
            f"WHEN json_type({v}) = 'ARRAY' THEN list_transform(json_extract({v}, '$[*]'), lambda x: {item}) "
            f"ELSE [list_transform([{v}], lambda x: {item})[1]] END")


def _string_sql(key: str) -> str:
    return f"CASE WHEN json_type(record, {_path(key)}) = 'VARCHAR' THEN json_extract_string(record, {_path(key)}) END"


_WIKI_MOVIES_CTES = _FIRSTS + f""",
wf AS (SELECT imdb_id, {', '.join(f'{_string_sql(k)} AS {n}' for n, k in config.WIKI_TEXT_FIELDS.items())},
              {_flat_sql(_path_value('Box office'))} AS bo_text, {_flat_sql(_path_value('Budget'))} AS bu_raw,
              {_flat_sql(_merged_sql('Release date'))} AS rd_text, {_flat_sql(_merged_sql('Running time'))} AS rt_text,
              {', '.join(f'{_list_sql(_merged_sql(k))} AS {n}' for n, k in config.WIKI_LIST_FIELDS.items())}
       FROM firsts),
wb AS (SELECT * EXCLUDE (mt), {_money_token_sql()} AS bo_tok FROM (SELECT *, bo_text AS mt FROM wf)),
wc AS (SELECT * EXCLUDE (mt), {_money_token_sql()} AS bu_tok FROM (SELECT *, {_budget_text_sql('bu_raw')} AS mt FROM wb)),
wiki_movies AS (
  SELECT imdb_id, url, imdb_link, title, {_money_value_sql('bo_tok')} AS box_office,
         {_money_value_sql('bu_tok')} AS budget, {_date_value_sql('rd_text')} AS release_date,
         {_duration_sql('rt_text')} AS running_time, {', '.join(config.WIKI_LIST_FIELDS)}
  FROM wc)"""

CLEAN_WIKI_MOVIES_SQL = "WITH " + _WIKI_MOVIES_CTES + " SELECT * FROM wiki_movies"
