from collections import defaultdict
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tidyreel.plans.reach import film_genres, reach_between, reach_by_calendar, write_daily_reach


def test_estimates_are_near_exact_counts(spark, scratch):
    ratings = (spark.range(60_000).select((F.col("id") * 7 % 9_001).alias("userId"), (F.col("id") % 5).alias("movieId"),
                                          (F.lit(946_684_800) + F.col("id") * 1_500).alias("timestamp")))
    films = {0: ["Drama"], 1: ["Drama", "War"], 2: ["War"], 3: []}  # film 4 is not in the catalog
    genres = spark.createDataFrame(list(films.items()), "movieId long, genres array<string>")
    write_daily_reach(ratings, genres, f"{scratch}/daily")
    daily = spark.read.parquet(f"{scratch}/daily")
    users, week = defaultdict(set), defaultdict(set)
    for user, film, seconds in ratings.collect():
        day = datetime.fromtimestamp(seconds, timezone.utc).date()
        for genre in films.get(film, []):
            for span in [("month", day.replace(day=1)), ("year", day.replace(month=1, day=1)), ("all", date(1995, 1, 1))]:
                users[(*span, genre)].add(user)
            if date(2000, 3, 1) <= day <= date(2000, 3, 7):
                week[genre].add(user)
    found = {(r.span, r.first_day, r.genre): r.n_users for r in reach_by_calendar(daily).collect()}
    assert found.keys() == users.keys()
    assert all(abs(found[k] - len(users[k])) <= max(1, 0.05 * len(users[k])) for k in users)
    between = dict(reach_between(daily, date(2000, 3, 1), date(2000, 3, 7)).collect())
    assert between.keys() == week.keys() and all(abs(between[g] - len(week[g])) <= 0.05 * len(week[g]) for g in week)


def test_genres_of_films(spark):
    rows = [("07", "False", "[{'id': 1, 'name': 'War'}, {'id': 2, 'name': None}]"), ("7", "False", "[{'id': 3, 'name': 'Drama'}]"),
            ("8", "True", "[{'id': 1, 'name': 'War'}]"), ("x", "False", "[{'id': 1, 'name': 'War'}]"), ("9", "False", "unreadable"), ("9", "False", None)]
    found = film_genres(spark.createDataFrame(rows, "id string, adult string, genres string")).collect()
    assert [(r.movieId, sorted(r.genres)) for r in found] == [(7, ["Drama", "War"])]
