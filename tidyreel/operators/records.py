"""Operators on semi-structured records held as ``map<string, variant>``.

Input DataFrames carry the raw JSON text in ``record``; :func:`parse_records`
adds the parsed map ``rec``. Every operator is a narrow projection or filter
except :func:`records_to_table`, whose output columns depend on the data
and so cost one small aggregate job that returns only key names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions import json_values as jv


def parse_records(df: DataFrame, text_col: str = "record", out_col: str = "rec") -> DataFrame:
    """Add ``rec`` (the parsed JSON object) and ``valid`` (it is an object).

    The parse is produced by a one-element generator rather than a plain
    projection: filters on the map above it cannot be rewritten into copies
    of the parse, so each record is parsed exactly once. Of a key that a
    record repeats, the last value counts.
    """
    others = [F.col(f"`{c}`") for c in df.columns]
    # The setting is fixed into the plan here, so the session's own is put back.
    conf, setting = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        parsed = df.select(*others, F.explode(F.array(jv.parse_record(F.col(text_col)))).alias(out_col))
    finally:
        conf.set(setting, before)
    return parsed.withColumn("valid", F.col(out_col).isNotNull())


def valid_records(df: DataFrame) -> DataFrame:
    """Parsed records that are JSON objects; malformed ones are left out."""
    return parse_records(df).where(F.col("valid"))


def invalid_records(df: DataFrame) -> DataFrame:
    """The quarantine side of :func:`parse_records`: records that are not objects."""
    return parse_records(df).where(~F.col("valid")).drop("rec")


def key_count(rec: Column) -> Column:
    """Number of keys of a record (keys with JSON null values included)."""
    return F.when(rec.isNotNull(), F.size(rec).cast("bigint"))


def has_key(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def lookup(rec: Column, key: str) -> Column:
    """Value of ``key``; SQL NULL when absent, a variant null for JSON null."""
    return F.try_element_at(rec, F.lit(key))


def key_values(df: DataFrame, keep: Sequence[str] = ("src_file", "src_pos")) -> DataFrame:
    """One row per record and key: ``key, value_type, value_json``."""
    exploded = df.select(*keep, F.explode(F.col("rec")).alias("key", "value"))
    return exploded.select(*keep, "key", jv.value_type(F.col("value")).alias("value_type"),
                           jv.json_text(F.col("value")).alias("value_json"))


def filter_by_keys(df: DataFrame, any_of: Iterable[str] = (), all_of: Iterable[str] = (),
                   none_of: Iterable[str] = (), rec_col: str = "rec") -> DataFrame:
    """Keep records by key presence only; values, even JSON null, are ignored."""
    rec = F.col(rec_col)
    cond = F.lit(True)
    any_of = list(any_of)
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(rec, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return df.where(cond)


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, rec_col: str = "rec") -> DataFrame:
    """Move ``keys`` out of the record into map column ``into`` of JSON texts.

    A JSON null value is kept as the text ``null``; ``into`` is NULL when no
    key is present.
    """
    rec = F.col(rec_col)
    key_set = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(rec, lambda k, v: F.array_contains(key_set, k))
    folded = F.transform_values(folded, lambda k, v: F.to_json(v))
    rest = F.map_filter(rec, lambda k, v: ~F.array_contains(key_set, k))
    return (df.withColumn(into, F.when(F.size(folded) > 0, folded))
              .withColumn(rec_col, rest))


def merged_value(rec: Column, canonical: str, aliases: Sequence[str]) -> Column:
    """Value of the highest-priority present key among ``aliases`` then ``canonical``."""
    return F.coalesce(*[lookup(rec, k) for k in [*aliases, canonical]])


def merge_key_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]],
                      rec_col: str = "rec") -> DataFrame:
    """Replace alias keys by their canonical key; the highest-priority alias wins."""
    rec = F.col(rec_col)
    merged_keys = sorted({k for c, a in aliases.items() for k in [c, *a]})
    drop = F.array(*[F.lit(k) for k in merged_keys])
    rest = F.map_filter(rec, lambda k, v: ~F.array_contains(drop, k))
    entries = F.array(*[F.struct(F.lit(c).alias("key"), merged_value(rec, c, a).alias("value"))
                        for c, a in aliases.items()])
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    return df.withColumn(rec_col, F.map_concat(rest, F.map_from_entries(present)))


def merged_entries(df: DataFrame, aliases: Mapping[str, Sequence[str]],
                   keep: Sequence[str] = ("src_file", "src_pos"), rec_col: str = "rec") -> DataFrame:
    """One row per record and canonical key present: ``canonical_key, value_json``."""
    rec = F.col(rec_col)
    entries = F.array(*[F.struct(F.lit(c).alias("canonical_key"), merged_value(rec, c, a).alias("value"))
                        for c, a in aliases.items()])
    rows = df.select(*keep, F.explode(entries).alias("e")).where(F.col("e.value").isNotNull())
    return rows.select(*keep, F.col("e.canonical_key").alias("canonical_key"),
                       jv.json_text(F.col("e.value")).alias("value_json"))


def flatten_values(df: DataFrame, keep: Sequence[str] = ("src_file", "src_pos"),
                   rec_col: str = "rec") -> DataFrame:
    """One row per record and string-or-list value: ``key, text``."""
    exploded = df.select(*keep, F.explode(F.col(rec_col)).alias("key", "value"))
    return (exploded.select(*keep, "key", jv.flatten_text(F.col("value")).alias("text"))
            .where(F.col("text").isNotNull()))


def distinct_keys(df: DataFrame, rec_col: str = "rec") -> list[str]:
    """All keys present in any record, sorted. Only key names reach the driver."""
    keys = df.select(F.explode(F.map_keys(F.col(rec_col))).alias("key")).distinct()
    return sorted(r["key"] for r in keys.collect())


def safe_column_names(keys: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Column names for keys, unique even when compared without case."""
    seen = {t.lower() for t in taken}
    names = []
    for k in keys:
        name, n = k, 2
        while name.lower() in seen:
            name = f"{k} ({n})"
            n += 1
        seen.add(name.lower())
        names.append(name)
    return names


def records_to_table(df: DataFrame, keys: Sequence[str] | None = None,
                     keep: Sequence[str] = ("src_file", "src_pos"), rec_col: str = "rec") -> DataFrame:
    """One column per record key, absent keys and JSON nulls as NULL.

    String values keep their text; other values become compact JSON text.
    Pass ``keys`` to skip the discovery job. Keys that differ only in case
    get a numbered suffix so the columns stay addressable.
    """
    if keys is None:
        keys = distinct_keys(df, rec_col)
    names = safe_column_names(keys, keep)
    rec = F.col(rec_col)
    cols = [jv.groupable(lookup(rec, k)).alias(n) for k, n in zip(keys, names)]
    return df.select(*keep, *cols)
