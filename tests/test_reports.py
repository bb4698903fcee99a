"""Reports on small hand-built inputs, with the rows worked out by hand. All films and ratings are made up."""

import json

import pytest

from tests.helpers import rows
from tidyreel import config
from tidyreel.plans import catalog, movies, ratings, wiki
from tidyreel.sources.tables import CATALOG_SCHEMA, DELIVERIES_SCHEMA, WIKI_SCHEMA

T = 1_000_000_000


def film(number, **values):
    link = {} if number is None else {"imdb_link": f"https://imdb.example/title/tt{number:07d}/"}
    return {"Directed by": "A", **link, **values}


FILMS = [
    film(1, title="One", Language="English", **{"Box office": "$1,000,000", "Producer": "P"}),
    film(2, title="Two", Language=["English", "French"], **{"Box office": "$2,000,000"}),
    film(3, title="Three", Language=None, **{"Box office": "$999,999"}),
    film(1, title="One", Language=None, **{"Box office": "$1,000,000", "Produced by": "P", "Country": "X"}),
    film(8, title="  The \u00a0LOST film ", year=1990),
    film(None, title="Lost too", year=1990.5),
    film(1, title="Uno", Country="X", Producer="P", **{"Box office": "$1,000,000"}),
]


def catalog_row(id_, imdb, title, revenue="0.0", date="1991-01-01", adult="False", **values):
    row = dict.fromkeys(config.CATALOG_COLUMNS) | dict(
        adult=adult, id=id_, imdb_id=imdb, title=title, budget="0", revenue=revenue, release_date=date,
        original_language="en", video="False") | values
    return tuple(row[c] for c in config.CATALOG_COLUMNS)


CATALOG = [
    catalog_row("1", "tt0000001", "One", "500000.0", genres="[{'id': 7, 'name': \"Ann's \\u00c9\"}, {'id': 7, 'name': \"Ann's \\u00c9\"}]",
                production_countries="[{'iso_3166_1': 'US', 'name': None}]", belongs_to_collection="{'id': 3, 'name': 'Saga'}"),
    catalog_row("2", "tt0000002", "Two", "6000000.0", genres="[]", spoken_languages="[{'iso_639_1': 'en'"),
    catalog_row("3", "tt0000003", "Three", "999999.0", original_language=None, genres="7"),
    catalog_row("20", "tt0000020", "the lost FILM"), catalog_row("20", "tt0000020", "the lost FILM", "1.0"),
    catalog_row("21", "tt0000021", "The lost film", date="1992-01-01"),
    catalog_row("22", "tt0000022", "The lost film", adult="True"), catalog_row("23", None, "Lost too", date="1990-01-01"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    records = [("a.json", i, json.dumps(r)) for i, r in enumerate(FILMS)]
    spark.createDataFrame(records, WIKI_SCHEMA).write.parquet(f"{path}/wiki_records.parquet")
    spark.createDataFrame(CATALOG, CATALOG_SCHEMA).write.parquet(f"{path}/catalog_movies.parquet")
    arrivals = [(T + 10, 1), (T + 50, 1), (T + 20, 1), (T + 30, 1), (T + 50, 1), (T, 2), (T + 40 * 86400, 3), (T, 3), (5, 3)]
    deliveries = [(i, 1, user, 5, 4.0, at) for i, (at, user) in enumerate(arrivals)]
    spark.createDataFrame(deliveries[::-1], DELIVERIES_SCHEMA).write.parquet(f"{path}/rating_deliveries.parquet")
    return path


def test_rating_time_gaps(spark, folder):
    expected = [(1, 20, 2), (2, None, 0), (3, 40 * 86400, 1)]
    for rows_per_block in (1, 2, 1000):
        assert rows(ratings.rating_time_gaps(spark, folder, rows_per_block)) == expected


def test_catalog_list_items(spark, folder):
    assert rows(catalog.catalog_list_items(spark, folder)) == [
        ("1", "belongs_to_collection", "3", "Saga"), ("1", "genres", "7", "Ann's É"), ("1", "production_countries", "US", None)]


def test_unreadable_list_texts_are_set_aside(spark, folder, scratch):
    catalog.write_list_items(spark.createDataFrame(CATALOG, CATALOG_SCHEMA), f"{scratch}/items", f"{scratch}/bad")
    assert rows(spark.read.parquet(f"{scratch}/bad")) == [("2", "spoken_languages", "[{'iso_639_1': 'en'"), ("3", "genres", "7")]


def test_joined_value_counts(spark, folder):
    assert set(rows(movies.joined_value_counts(spark, folder))) == {
        ("Language", "English", 1), ("Language", '["English","French"]', 1), ("Language", None, 1),
        ("original_language", "en", 2), ("original_language", None, 1), ("video", "false", 3)}


def test_revenue_ratio_by_size(spark, folder):
    assert rows(movies.revenue_ratio_by_size(spark, folder)) == [(5, 1, 1.0, 1.0, 1.0), (6, 2, 1.125, 1.75, 2.375)]


def test_match_films_by_title(spark, folder):
    assert rows(movies.match_films_by_title(spark, folder)) == [("a.json", 4, "20", "  The \u00a0LOST film ")]


def test_rescrape_changes(spark, folder):
    assert set(rows(wiki.rescrape_changes(spark, folder))) == {
        ("a.json", 3, "Language", "tt0000001", '"English"', None), ("a.json", 3, "Country", "tt0000001", None, '"X"'),
        ("a.json", 6, "title", "tt0000001", '"One"', '"Uno"')}


def test_single_items_stand_only_in_their_own_column(spark, scratch):
    texts = {"genres": "{'id': 1, 'name': 'Drama'}", "belongs_to_collection": "[{'id': 2, 'name': 'Saga'}]", "spoken_languages": "[]"}
    film = {name: None for name in CATALOG_SCHEMA.names} | {"id": "1", "adult": "False"} | texts
    other = film | {"id": "2", "genres": None, "belongs_to_collection": "[]"}
    catalog.write_list_items(spark.createDataFrame([film, other], CATALOG_SCHEMA), f"{scratch}/items", f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/items").count() == 0
    assert {r.field for r in spark.read.parquet(f"{scratch}/bad").collect()} == {"genres", "belongs_to_collection"}


def test_impossible_years_match_no_film(spark, scratch):
    record = '{"Directed by": "A", "imdb_link": "https://x/tt0000009/", "title": "T", "year": 2147483647}'
    spark.createDataFrame([("a.json", 0, record)], WIKI_SCHEMA).write.parquet(f"{scratch}/wiki_records.parquet")
    film = {name: None for name in CATALOG_SCHEMA.names} | {"id": "1", "adult": "False", "title": "T", "release_date": "1999-01-01"}
    spark.createDataFrame([film], CATALOG_SCHEMA).write.parquet(f"{scratch}/catalog_movies.parquet")
    assert movies.match_films_by_title(spark, scratch).count() == 0
