"""Free-text parsing: money, dates, durations, ids, numbers and flags."""

import pytest
from pyspark.sql import functions as F

from tidyreel.functions import text as tx
from tidyreel.operators import normalize

NBSP = " "

MONEY = [
    ("$21.5 million", 21500000, 21500000), ("$1.25 Billion", 1250000000, 1250000000),
    ("$3 millon", 3000000, 3000000), ("US$5 million", 5000000, 5000000),
    ("$2,700,000", 2700000, 2700000), ("$ 4,000 (est.)", 4000, 4000),
    ("$1,500,000 $9 million", 1500000, 1500000), ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None), ("$1,234 million", None, None),
    ("$1,234,567 million", 1234, 1234), ("$500", None, None), ("£3 million", None, None),
    ("$4.25-4.5 million", None, 4500000), ("$10–$12 million", 12000000, 12000000),
    ("$5 million (co-production)", 5000000, 5000000), ("$20 million (1990-91)", 20000000, None),
    ("$60 [2] million", None, 60000000), (f"${NBSP}7{NBSP}million", 7000000, 7000000), (None, None, None),
]

DATES = [
    ("July 11, 1990", "1990-07-11"), (f"July{NBSP}11,{NBSP}1990", "1990-07-11"), ("1990-07-11", "1990-07-11"),
    ("1990/07/11", "1990-07-11"), ("March 1995", "1995-03-01"), ("1987", "1987-01-01"),
    ("11 July 1990", "1990-07-01"), ("July 4, 1990", "1990-01-01"), ("1990-07-04", "1990-01-01"),
    ("July 4, 1990 ( 1990-07-04 )", "1990-01-01"), ("1989 (festival) May 20, 1990", "1989-01-01"),
    ("February 31, 1990", None), ("1990-13-15", None), ("TBA", None), (None, None),
]

DURATIONS = [
    ("102 minutes", 102), ("1 hour 35 minutes", 95), ("1h 48min", 108), ("2 hours", 120),
    ("1 hour, 35 minutes", 60), ("1.5 hours", 300), ("90-100 minutes", 100),
    ("95 minutes 120 minutes", 95), ("90 Minutes", 0), ("unknown", 0), (None, None),
]


def _f(x):
    return None if x is None else float(x)


def test_money_box_office_and_budget(spark):
    df = spark.createDataFrame([(t, _f(a), _f(b)) for t, a, b in MONEY], "t string, bo double, bu double")
    df = normalize.with_money(df, "t", "got_bo")
    df = normalize.with_budget(df, "t", "got_bu")
    for r in df.collect():
        assert r["got_bo"] == pytest.approx(r["bo"]) if r["bo"] is not None else r["got_bo"] is None, r["t"]
        assert r["got_bu"] == pytest.approx(r["bu"]) if r["bu"] is not None else r["got_bu"] is None, r["t"]


def test_dates(spark):
    df = normalize.with_date(spark.createDataFrame(DATES, "t string, d string"), "t", "got")
    for r in df.collect():
        assert (None if r["got"] is None else r["got"].isoformat()) == r["d"], r["t"]


def test_durations(spark):
    df = normalize.with_duration(spark.createDataFrame([(t, _f(m)) for t, m in DURATIONS], "t string, m double"),
                                 "t", "got")
    for r in df.collect():
        assert r["got"] == r["m"], r["t"]


def test_column_and_table_forms_agree(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MONEY] + [(t,) for t, _ in DATES], "t string")
    table = normalize.with_date(normalize.with_money(df, "t", "m"), "t", "d")
    inline = df.select("t", tx.parse_money(F.col("t")).alias("m"), tx.parse_date(F.col("t")).alias("d"))
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, inline.collect()), key=repr)


def test_imdb_id(spark):
    df = spark.createDataFrame([("https://x/title/tt00000091/",), ("tt123",), (None,), ("a tt1234567 tt7654321",)],
                               "l string")
    got = [r[0] for r in df.select(tx.extract_imdb_id(F.col("l"))).collect()]
    assert got == ["tt0000009", None, None, "tt1234567"]


def test_epoch_flag_and_blank(spark):
    row = spark.range(1).select(tx.epoch_to_timestamp(F.lit(1425941529)).cast("string").alias("ts"),
                                tx.flag_true(F.lit("True")).alias("a"), tx.flag_true(F.lit("true")).alias("b"),
                                tx.flag_true(F.lit(None).cast("string")).alias("c"),
                                tx.is_blank(F.lit(f" {NBSP}\t")).alias("blank"), tx.is_blank(F.lit("x")).alias("x")
                                ).collect()[0]
    assert row["ts"] == "2015-03-09 22:52:09"
    assert (row["a"], row["b"], row["c"]) == (True, False, False)
    assert row["blank"] and not row["x"]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(" 12 ",), ("1e3",), ("1.5.2",), ("1d",), ("0",), (None,), ("abc",)], "t string")
    assert [r[0] for r in df.select(tx.lenient_number(F.col("t"))).collect()] == [12.0, 1000.0, None, None, 0.0, None, None]


@pytest.mark.parametrize("text,fn", [
    ("12.5", lambda c: tx.strict_long(c, "id")),
    ("abc", lambda c: tx.strict_double(c, "popularity")),
    ("1990-02-31", lambda c: tx.strict_date(c, "release_date")),
])
def test_strict_conversions_name_the_column(spark, text, fn):
    df = spark.createDataFrame([(text,)], "t string").select(fn(F.col("t")))
    with pytest.raises(Exception) as err:
        df.collect()
    assert "column" in str(err.value)


def test_strict_conversions_keep_nulls_and_good_values(spark):
    df = spark.createDataFrame([("12", "1.5", "1990-07-11"), (None, None, None)], "a string, b string, c string")
    got = df.select(tx.strict_long(F.col("a"), "a"), tx.strict_double(F.col("b"), "b"),
                    tx.strict_date(F.col("c"), "c").cast("string")).collect()
    assert [tuple(r) for r in got] == [(12, 1.5, "1990-07-11"), (None, None, None)]


def test_strict_numbers_refuse_a_trailing_line_break(spark):
    from pyspark.sql import functions as F
    from tidyreel.functions import text
    row = spark.createDataFrame([("12", "12\n")], "a string, b string")
    assert row.select(F.col("a").rlike(text.DIGITS_TEXT), F.col("b").rlike(text.DIGITS_TEXT), F.col("b").rlike(text.DECIMAL_TEXT),
                      F.col("b").rlike(text.SIGNED_DIGITS_TEXT)).first()[:] == (True, False, False, False)
