"""Column functions over JSON record text and variant values.

A record is parsed once into ``map<string, variant>``: keys keep their exact
text (case, trailing spaces, dots), a JSON null value stays a present key
holding a variant null, and an absent key is a SQL NULL on lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_record(text: Column) -> Column:
    """``map<string, variant>`` of a JSON object text; NULL unless an object."""
    return F.try_parse_json(text).try_cast("map<string,variant>")


def value_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, array, object or null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


def is_json_null(v: Column) -> Column:
    """True for a variant holding JSON null."""
    return F.is_variant_null(v)


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant; NULL for JSON null or an absent value."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def string_value(v: Column) -> Column:
    """The text of a JSON string value, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string"))


def _item_text(item: Column) -> Column:
    return F.coalesce(string_value(item), F.to_json(item))


def flatten_text(v: Column) -> Column:
    """One text for a string or list value.

    A string is returned unchanged; a list has its items joined by single
    spaces, each string item as is and any other item as compact JSON text
    (an empty list gives ''). Other values, JSON null and absent give NULL.
    """
    items = v.try_cast("array<variant>")
    joined = F.array_join(F.transform(items, _item_text), " ")
    s = F.schema_of_variant(v)
    return (F.when(s == "STRING", v.try_cast("string"))
            .when(s.startswith("ARRAY"), joined))


def as_text_list(v: Column) -> Column:
    """``array<string>`` of a value: a string becomes a one-element list.

    A list keeps its items in order, non-string items as compact JSON text;
    any other non-null value becomes a one-element list of its JSON text.
    JSON null and absent give NULL.
    """
    items = v.try_cast("array<variant>")
    s = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<string>"))
            .when(s.startswith("ARRAY"), F.transform(items, _item_text))
            .otherwise(F.array(_item_text(v))))


def groupable(v: Column) -> Column:
    """A grouping key for a variant: a string's text, else its JSON text."""
    return F.coalesce(string_value(v), json_text(v))


# ---------------------------------------------------------------- SQL-text forms
# The same functions written as Spark SQL expression text. A wide projection
# built from these costs one call into the JVM per column instead of one per
# sub-expression; they compile to the same plan as the Column forms above.

def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_sql(rec: str, key: str) -> str:
    return f"try_element_at({rec}, {sql_literal(key)})"


def first_present_sql(rec: str, keys: list[str]) -> str:
    """Value of the first present key among ``keys`` (JSON null counts as present)."""
    parts = [lookup_sql(rec, k) for k in keys]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def string_value_sql(v: str) -> str:
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN try_cast({v} AS STRING) END"


def _item_text_sql(x: str) -> str:
    return f"coalesce({string_value_sql(x)}, to_json({x}))"


def flatten_text_sql(v: str) -> str:
    return (f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN try_cast({v} AS STRING) "
            f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN "
            f"array_join(transform(try_cast({v} AS ARRAY<VARIANT>), x -> {_item_text_sql('x')}), ' ') END")


def as_text_list_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS ARRAY<STRING>) "
            f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN "
            f"transform(try_cast({v} AS ARRAY<VARIANT>), x -> {_item_text_sql('x')}) "
            f"ELSE array({_item_text_sql(v)}) END")
