"""Column-normalising steps over whole tables.

Each step adds its typed column in two projections: the first finds the
regex token, the second reads the value from it. Because a regex match is
not a cheap expression, Spark keeps the token as its own column instead of
repeating the match in every branch of the value expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions import text as tx


def with_money(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add dollars read from ``text_col`` by the two money forms."""
    tok = f"_{out_col}_token"
    return (df.withColumn(tok, tx.money_token(F.col(text_col)))
              .withColumn(out_col, tx.money_value(F.col(tok))).drop(tok))


def with_budget(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add dollars of a budget text after range collapsing and citation removal."""
    prepared = f"_{out_col}_text"
    return with_money(df.withColumn(prepared, tx.budget_text(F.col(text_col))), prepared, out_col).drop(prepared)


def with_date(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the calendar date read from ``text_col`` by the four date forms."""
    tok = f"_{out_col}_token"
    return (df.withColumn(tok, tx.date_token(F.col(text_col)))
              .withColumn(out_col, tx.date_from_token(F.col(tok))).drop(tok))


def with_duration(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add minutes read from ``text_col`` (hours and minutes, or minutes)."""
    return df.withColumn(out_col, tx.parse_duration(F.col(text_col)))


def with_parsed(df: DataFrame, money: dict[str, str] | None = None, budget: dict[str, str] | None = None,
                date: dict[str, str] | None = None, duration: dict[str, str] | None = None) -> DataFrame:
    """Several normalisers at once, each mapping ``{text column: output column}``.

    Two projections in all: one for the prepared texts and tokens, one for
    the values.
    """
    money, budget, date, duration = money or {}, budget or {}, date or {}, duration or {}
    tokens = {}
    for src, out in money.items():
        tokens[f"_{out}_token"] = tx.money_token(F.col(src))
    for src, out in budget.items():
        tokens[f"_{out}_token"] = tx.money_token(tx.budget_text(F.col(src)))
    for src, out in date.items():
        tokens[f"_{out}_token"] = tx.date_token(F.col(src))
    df = df.withColumns(tokens)
    values = {}
    for out in [*money.values(), *budget.values()]:
        values[out] = tx.money_value(F.col(f"_{out}_token"))
    for out in date.values():
        values[out] = tx.date_from_token(F.col(f"_{out}_token"))
    for src, out in duration.items():
        values[out] = tx.parse_duration(F.col(src))
    return df.withColumns(values).drop(*tokens)
