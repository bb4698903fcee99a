"""The movie pipeline end to end on a small hand-built input, plus invariants
that must hold on the delivered tables."""

import json

import pytest
from pyspark.sql import functions as F

from tidyreel import config
from tidyreel.plans import catalog, movies, ratings, wiki
from tidyreel.sources.tables import CATALOG_SCHEMA, RATINGS_SCHEMA, WIKI_SCHEMA

# Film records made up for the test, in file order, each exercising one pipeline rule.
WIKI = [
    {"imdb_link": "https://imdb.example/title/tt0000001/", "Directed by": "A", "title": "One",
     "Running time": "1 hour 35 minutes", "Budget": "$10–$12 million", "Box office": "$21.5 million",
     "Release date": "July 11, 1990"},
    {"imdb_link": "https://imdb.example/title/tt0000001/", "Director": "B", "Running time": "50 minutes"},
    {"imdb_link": "https://imdb.example/title/tt0000003/", "Director": "C", "Running time": "102 minutes",
     "Box office": "$2,700,000"},
    {"imdb_link": "https://imdb.example/title/tt0000004/", "Director": "D", "Release date": "March 1999"},
    {"imdb_link": "https://imdb.example/title/tt0000005/", "Director": "E", "No. of episodes": 10},
    {"Director": "F"},
    {"imdb_link": "https://imdb.example/title/tt0000007/"},
    {"imdb_link": "https://imdb.example/title/tt0000008/", "Director": "H"},
    {"imdb_link": "https://imdb.example/title/tt00000091/", "Director": "I", "Running time": "unknown"},
    {"imdb_link": "https://imdb.example/title/none/", "Director": "J", "Starring": ["X", " Y "]},
]


def catalog_row(id_, imdb, runtime, budget, revenue, date="1990-07-11", adult="False"):
    row = {c: None for c in config.CATALOG_COLUMNS}
    row.update(adult=adult, id=id_, imdb_id=imdb, runtime=runtime, budget=budget, revenue=revenue,
               release_date=date, title=f"Film {id_}", video="False", popularity="1.5",
               vote_average="6.1", vote_count="12")
    return tuple(row[c] for c in config.CATALOG_COLUMNS)


CATALOG = [
    catalog_row("1", "tt0000001", "0.0", "0", "0.0"),
    catalog_row("3", "tt0000003", None, "7000000", None, date="1960-01-01"),
    catalog_row("4", "tt0000004", "90.0", "5", "6.0", date="1953-08-04"),
    catalog_row("5", "tt0000005", "90.0", "5", "6.0"),
    catalog_row("7", "tt0000007", "90.0", "5", "6.0"),
    catalog_row("8", "tt0000008", "90.0", "5", "6.0", adult="True"),
    catalog_row("9", "tt0000009", "0.0", "0", "0.0"),
    catalog_row("10", None, "80.0", "1000", "2000.0"),
    # A made-up shifted export row: junk in adult and budget; removed before any conversion.
    catalog_row("1976-04-07", None, None, "/path/file.jpg", None, adult=" - Written by someone"),
]

RATINGS = [(1, 1, 0.5, 900000000), (2, 1, 5.0, 900000000), (3, 1, 5.0, 900000000), (None, 1, 5.0, 900000000),
           (1, 3, 3.5, 900000000), (2, 3, None, 900000000), (1, 99, 4.0, 900000000)]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    wiki_rows = [("wiki_0.json", i, json.dumps(r)) for i, r in enumerate(WIKI)]
    spark.createDataFrame(wiki_rows, WIKI_SCHEMA).write.parquet(f"{folder}/wiki_records.parquet")
    spark.createDataFrame(CATALOG, CATALOG_SCHEMA).write.parquet(f"{folder}/catalog_movies.parquet")
    spark.createDataFrame(RATINGS, RATINGS_SCHEMA).write.parquet(f"{folder}/movie_ratings.parquet")
    return folder


def test_build_movies_golden(spark, golden):
    got = {r["kaggle_id"]: (r["imdb_id"], r["runtime"], r["budget"], r["revenue"])
           for r in movies.build_movies(spark, golden).collect()}
    assert got == {1: ("tt0000001", 95.0, 12000000.0, 21500000.0),
                   3: ("tt0000003", None, 7000000.0, None),
                   9: ("tt0000009", 0.0, None, None),
                   10: (None, 80.0, 1000.0, 2000.0)}


def test_movies_shape(spark, golden):
    df = movies.build_movies(spark, golden)
    assert df.columns == config.MOVIES_COLUMNS
    types = dict(df.dtypes)
    assert types["kaggle_id"] == "bigint" and types["release_date"] == "date"
    assert types["director"] == "array<string>" and types["production_companies"] == "string"


def test_movies_with_ratings_golden(spark, golden):
    got = {r["kaggle_id"]: tuple(r[c] for c in config.RATING_COLUMNS)
           for r in movies.movies_with_ratings(spark, golden).collect()}
    zeros = (0,) * 10
    assert got[1] == (1, 0, 0, 0, 0, 0, 0, 0, 0, 2)
    assert got[3] == (0, 0, 0, 0, 0, 0, 1, 0, 0, 0)
    assert got[9] == zeros and got[10] == zeros


def test_clean_wiki_golden(spark, golden):
    got = {r["imdb_id"]: r for r in wiki.clean_wiki_movies(spark, golden).collect()}
    assert set(got) == {"tt0000001", "tt0000003", "tt0000004", "tt0000008", "tt0000009", None}
    assert got["tt0000001"]["director"] == ["A"] and got["tt0000001"]["running_time"] == 95.0
    assert got[None]["starring"] == ["X", " Y "]


def test_catalog_strict_cast_fails_on_kept_rows_only(spark, golden, tmp_path):
    assert catalog.clean_catalog(spark, golden).count() == 7
    bad = str(tmp_path / "bad")
    rows = CATALOG + [catalog_row("11", "tt0000011", "abc", "5", "6.0")]
    spark.createDataFrame(rows, CATALOG_SCHEMA).write.parquet(f"{bad}/catalog_movies.parquet")
    with pytest.raises(Exception, match="column runtime"):
        catalog.clean_catalog(spark, bad).collect()


def test_people_credits_trim_and_distinct(spark, golden):
    got = {(r["role"], r["name"]): r["n"] for r in movies.people_credits(spark, golden).collect()}
    assert got[("director", "A")] == 1 and ("starring", "Y") not in got  # null-id film is left out


# ---------------------------------------------------------------- invariants on the delivered tables

@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_stage_counts_and_conflicts(spark, sf):
    stages = {r["stage"]: r["n"] for r in movies.row_counts_by_stage(spark, sf).collect()}
    assert stages["raw"] >= stages["valid"] >= stages["films"] >= stages["deduplicated"]
    built = movies.build_movies(spark, sf).count()
    conflicts = movies.release_date_conflicts(spark, sf).count()
    assert stages["joined"] - built == conflicts


def test_money_fill_sources_sum_to_movies(spark, sf):
    built = movies.build_movies(spark, sf).count()
    per = {}
    for r in movies.money_fill_sources(spark, sf).collect():
        per[r["measure"]] = per.get(r["measure"], 0) + r["n"]
    assert per == {"runtime": built, "budget": built, "revenue": built}


def test_money_coverage_matches_unmatched_list(spark, sf):
    cov = {r["field"]: r for r in wiki.money_pattern_coverage(spark, sf).collect()}
    for r in cov.values():
        assert r["non_null"] == r["form_one"] + r["form_two"] - r["both"] + r["neither"]
    unmatched = {r["field"]: r["count"] for r in wiki.unmatched_money_text(spark, sf).groupBy("field").count().collect()}
    assert all(unmatched.get(f, 0) == cov[f]["neither"] for f in cov)


def test_repeated_rows_account_for_distinct(spark, sf):
    total = ratings.read_ratings(spark, sf).count()
    distinct = ratings.distinct_rating_rows(spark, sf).count()
    extra = ratings.repeated_rating_rows(spark, sf).agg(F.sum(F.col("copies") - 1)).collect()[0][0]
    assert total - distinct == extra


def test_reconciliation_sums_to_pairs(spark, sf):
    pairs = movies._pairs(spark, sf).count()
    for r in movies.reconciliation_report(spark, sf).collect():
        assert r["equal"] + r["different"] + r["wiki_missing"] + r["catalog_missing"] + r["both_missing"] == pairs


def test_sparse_report_boundary_rule(spark, sf):
    for r in wiki.sparse_column_report(spark, sf).collect():
        assert r["kept"] == (r["null_count"] < 0.9 * r["rows"])


def test_approximations_within_stated_error(spark, sf):
    exact = (ratings.read_ratings(spark, sf).where("movieId is not null and userId is not null")
             .groupBy("movieId").agg(F.count_distinct("userId").alias("exact")))
    est = ratings.approx_distinct_raters(spark, sf)
    both = exact.join(est, "movieId").collect()
    assert len(both) == exact.count() == est.count()
    assert all(r["n_users"] == r["exact"] for r in both if r["exact"] < 100)
    good = sum(abs(r["n_users"] - r["exact"]) <= 0.05 * r["exact"] for r in both)
    assert good >= 0.97 * len(both)
    q = ratings.approx_rating_quantiles(spark, sf).collect()
    assert q and all(r["n"] >= 100 and 0.5 <= r["p50"] <= r["p90"] for r in q)


def rows_of(df):
    from tests.helpers import rows
    return rows(df)


def test_results_do_not_depend_on_input_partitioning(spark, data_dir, tmp_path):
    from tests.helpers import rows
    source = f"{data_dir}/sf0.01"
    shuffled = str(tmp_path / "shuffled")
    for name in ["wiki_records", "catalog_movies", "movie_ratings"]:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df.orderBy(F.rand(seed=3)).repartition(5).write.parquet(f"{shuffled}/{name}.parquet")
    for job in (wiki.clean_wiki_movies, movies.build_movies, ratings.rating_count_pivot, wiki.dedupe_wiki_by_imdb):
        assert rows(job(spark, shuffled)) == rows(job(spark, source)), job.__name__


def test_wiki_money_by_year_brute_force(spark, data_dir):
    import statistics
    folder = f"{data_dir}/sf0.01"
    films = [r for r in wiki.clean_wiki_movies(spark, folder).collect() if r["release_date"] is not None]
    expected = {}
    for r in films:
        expected.setdefault(r["release_date"].year, []).append(r["box_office"])
    got = {r["year"]: r for r in wiki.wiki_money_by_year(spark, folder).collect()}
    assert set(got) == set(expected)
    for year, values in expected.items():
        known = [v for v in values if v is not None and v > 0]
        r = got[year]
        assert (r["n_movies"], r["n_with_box_office"]) == (len(values), len(known))
        assert r["total_box_office"] == (pytest.approx(sum(known)) if known else None)
        assert r["median_box_office"] == (pytest.approx(statistics.median(known)) if known else None)


def test_genre_names_both_quote_styles(spark):
    from tidyreel.plans.catalog import listed_names
    df = spark.createDataFrame([("[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': \"Children's\"}]",), ("[]",), (None,)],
                               "genres string")
    got = [sorted(r[0]) if r[0] is not None else None for r in df.select(listed_names("genres")).collect()]
    assert got == [["Children's", "Drama"], [], None]


def test_rating_quantile_ranks_within_one_percent(spark, data_dir):
    from bisect import bisect_left, bisect_right
    folder = f"{data_dir}/sf0.01"
    values = {}
    for r in (spark.read.parquet(f"{folder}/movie_ratings.parquet")
              .where("movieId is not null and rating is not null").select("movieId", "rating").collect()):
        values.setdefault(r["movieId"], []).append(r["rating"])
    got = ratings.approx_rating_quantiles(spark, folder).collect()
    assert {r["movieId"] for r in got} == {m for m, v in values.items() if len(v) >= 100}
    for r in got:
        xs = sorted(values[r["movieId"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = bisect_left(xs, v), bisect_right(xs, v) - 1
            assert lo <= hi, "estimate must be a value present for the film"
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_popularity_deciles_within_one_percent(spark, data_dir):
    from bisect import bisect_left, bisect_right
    folder = f"{data_dir}/sf0.01"
    xs = sorted(r[0] for r in catalog.clean_catalog(spark, folder).select("popularity").collect() if r[0] is not None)
    n = len(xs)
    got = catalog.approx_popularity_quantiles(spark, folder).orderBy("q").collect()
    assert [r["q"] for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        lo, hi = bisect_left(xs, r["value"]), bisect_right(xs, r["value"]) - 1
        assert lo <= hi
        target = r["q"] * n
        assert (lo <= target <= hi) or min(abs(lo - target), abs(hi - target)) <= 0.01 * n


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from tests.helpers import rows
    folder = f"{data_dir}/sf0.01"
    jobs = (ratings.validate_ratings, ratings.ratings_by_year, ratings.user_activity_summary, ratings.clean_ratings)
    before = [rows(job(spark, folder).select([F.col(c).cast("string") for c in job(spark, folder).columns]))
              for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [rows(job(spark, folder).select([F.col(c).cast("string") for c in job(spark, folder).columns]))
                 for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
