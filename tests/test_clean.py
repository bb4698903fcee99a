"""Null truth tables and edge cases of the generic cleaning and profiling operators."""

from pyspark.sql import functions as F

from tidyreel.operators import clean, profile, reshape


def test_domain_violations_include_nulls(spark):
    df = spark.createDataFrame([("True",), ("False",), ("x",), (None,)], "a string")
    assert sorted(r[0] or "" for r in clean.domain_violations(df, "a", ["True", "False"]).collect()) == ["", "x"]


def test_differs_counts_nulls_as_different(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "x string, y string")
    got = [r[0] for r in df.select(clean.differs(F.col("x"), F.col("y"))).collect()]
    assert got == [False, True, True, True]


def test_keep_unless_keeps_null_conditions(spark):
    df = spark.createDataFrame([("1996-01-02",), ("1996-01-01",), (None,)], "w string")
    df = df.select(F.col("w").cast("date").alias("w"), F.lit("1964-12-31").cast("date").alias("k"))
    cond = (F.col("w") > F.lit("1996-01-01").cast("date")) & (F.col("k") < F.lit("1965-01-01").cast("date"))
    kept = [r["w"] for r in clean.keep_unless(df, cond).collect()]
    assert [None if x is None else x.isoformat() for x in kept] == ["1996-01-01", None]


def test_fill_zero_from(spark):
    df = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (None, 7.0), (0.0, None)], "p double, f double")
    assert [r[0] for r in df.select(clean.fill_zero_from(F.col("p"), F.col("f"))).collect()] == [7.0, 5.0, None, None]


def test_sparse_boundary(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, eight int, nine int")
    assert clean.drop_sparse_columns(df, 0.9).columns == ["k", "eight"]
    assert clean.drop_sparse_columns(df, 0.9, keep=["nine"]).columns == ["k", "eight", "nine"]


def test_dedupe_keeps_first_and_ignores_partitioning(spark):
    rows = [("b", 5, "x"), ("a", 3, "y"), ("a", 1, "z"), (None, 2, "n1"), (None, 0, "n0"), ("a", 7, "w")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    expected = {("a", 1, "z"), ("b", 5, "x"), (None, 0, "n0")}
    for parts in (1, 3, 7):
        got = clean.dedupe_keep_first(df.repartition(parts), ["k"], ["pos"])
        assert {tuple(r) for r in got.select("k", "pos", "v").collect()} == expected


def test_constant_columns(spark):
    df = spark.createDataFrame([(None, "x", "x", [1]), (None, "x", None, [1])], "a string, b string, c string, d array<int>")
    assert sorted(r[0] for r in profile.constant_columns(df).collect()) == ["a", "b", "d"]
    assert profile.constant_columns(df.limit(0)).count() == 0


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (r["p25"], r["p50"], r["p75"], r["count"], r["min"], r["max"]) == (1.75, 2.5, 4.75, 4, 1.0, 10.0)


def test_histogram_bins_and_degenerate_range(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None,)], "x double")
    h = profile.histogram(df, "x", 10).orderBy("bin").collect()
    assert [r["n"] for r in h] == [1] * 9 + [2] and h[-1]["upper"] == 10.0
    one = profile.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 10).orderBy("bin").collect()
    assert sum(r["n"] for r in one) == 2 and one[0]["lower"] == 2.5 and one[-1]["upper"] == 3.5


def test_pivot_counts_null_vs_fill(spark):
    df = spark.createDataFrame([(1, 1.0, 10), (1, 1.0, None), (2, 2.0, None), (3, 9.0, 1), (None, 1.0, 1)],
                               "m int, r double, u int")
    plain = {r["m"]: (r["c1"], r["c2"]) for r in reshape.pivot_counts(df, "m", "r", [1.0, 2.0], ["c1", "c2"], "u").collect()}
    assert plain == {1: (1, None), 2: (None, 0), 3: (None, None)}
    filled = {r["m"]: (r["c1"], r["c2"]) for r in
              reshape.pivot_counts(df, "m", "r", [1.0, 2.0], ["c1", "c2"], "u", fill=0).collect()}
    assert filled == {1: (1, 0), 2: (0, 0), 3: (0, 0)}


def test_exact_quantiles_match_brute_force(spark):
    import random
    from tidyreel.operators.quantiles import column_quantiles
    random.seed(5)
    columns = {"few": [float(random.randint(0, 50)) for _ in range(20000)],
               "many": [random.random() for _ in range(20000)],
               "short": [1.0, 2.0, 3.0, 10.0] + [None] * 19996,
               "one": [7.0] + [None] * 19999, "none": [None] * 20000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    # The coarse sketch makes wide brackets that may miss; the result must not change.
    for accuracy in (1000, 5):
        got, _ = column_quantiles(df, list(columns), probs, accuracy)
        assert {c for c, _ in got} == set(columns) - {"none"}
        for c, p in got:
            xs = sorted(x for x in columns[c] if x is not None)
            pos = p * (len(xs) - 1)
            lo, hi = int(pos // 1), -int(-pos // 1)
            assert got[(c, p)] == xs[lo] + (pos - lo) * (xs[hi] - xs[lo])
