"""Record parsing, key presence, alternate-title folding, alias merging, flattening."""

import json

from pyspark.sql import functions as F

from tidyreel import config
from tidyreel.functions import json_values as jv
from tidyreel.operators import records
from tidyreel.plans import wiki


def frame(spark, recs):
    texts = [(f"f{i // 100}.json", i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(recs)]
    return spark.createDataFrame(texts, "src_file string, src_pos bigint, record string")


def test_parse_marks_objects_only(spark):
    raw = frame(spark, [{"a": 1, "A": None, "a ": [1]}, '{"a": 1', '"text"', "[1, 2]"])
    got = [(r["valid"], r["k"]) for r in records.parse_records(raw)
           .select("valid", records.key_count(F.col("rec")).alias("k")).orderBy("src_pos").collect()]
    assert got == [(True, 3), (False, None), (False, None), (False, None)]


def test_film_filter_counts_presence_only(spark):
    recs = [
        {"Director": None, "imdb_link": "x"},            # null director value: kept
        {"Directed by": "a", "imdb_link": "x", "No. of episodes": None},  # episode key: dropped
        {"director": "a", "imdb_link": "x"},             # wrong case: dropped
        {"Directed by": "a"},                            # no link: dropped
        {"Directed by": "a", "imdb_link": None},         # null link value: kept
    ]
    kept = [r["src_pos"] for r in wiki.film_records(frame(spark, recs)).collect()]
    assert sorted(kept) == [0, 4]


def test_alias_priority(spark):
    recs = [
        {"Directed by": "d", "imdb_link": "l", "Writer(s)": "a", "Story by": "b", "Written by": "c"},
        {"Directed by": "d", "imdb_link": "l", "Release date": "a", "Release Date": "b", "Released": "c"},
        {"Director": "a", "Directed by": None, "imdb_link": "l"},
        {"Director": "a", "imdb_link": "l", "Productioncompany ": "p1", "Productioncompanies ": "p2"},
    ]
    films = wiki.film_records(frame(spark, recs))
    got = {(r["src_pos"], r["canonical_key"]): r["value_json"]
           for r in records.merged_entries(films, config.KEY_ALIASES).collect()}
    assert got[(0, "Writer(s)")] == '"c"'
    assert got[(1, "Release date")] == '"c"'
    assert got[(2, "Director")] is None
    assert got[(3, "Production company(s)")] == '"p1"'
    merged = records.merge_key_aliases(films, config.KEY_ALIASES)
    keys = {r["src_pos"]: set(r["k"]) for r in merged.select("src_pos", F.map_keys("rec").alias("k")).collect()}
    assert keys[0] == {"Director", "imdb_link", "Writer(s)"}


def test_fold_alt_titles(spark):
    recs = [{"Directed by": "d", "imdb_link": "l", "French": "a", "Hangul": ["b"], "McCune–Reischauer": None},
            {"Directed by": "d", "imdb_link": "l"}]
    films = wiki.film_records(frame(spark, recs))
    folded = {r["src_pos"]: r["alt_titles"] for r in
              records.fold_keys(films, config.ALT_TITLE_KEYS, "alt_titles").collect()}
    assert folded[0] == {"French": '"a"', "Hangul": '["b"]', "McCune–Reischauer": "null"}
    assert folded[1] is None


def test_flatten_and_lists(spark):
    df = spark.createDataFrame([('["$5", "million"]',), ('"[1] text"',), ("null",), ('[1, "a", null]',), ("[]",), ("5",)],
                               "j string")
    v = F.try_parse_json(F.col("j"))
    got = [(r[0], r[1]) for r in df.select(jv.flatten_text(v), jv.as_text_list(v)).collect()]
    assert got == [("$5 million", ["$5", "million"]), ("[1] text", ["[1] text"]), (None, None),
                   ('1 a null', ["1", "a", "null"]), ("", []), (None, ["5"])]


def test_records_to_table_names_are_unique_without_case(spark):
    raw = frame(spark, [{"Release Date": "a", "Release date": "b"}, {"x.y": [1]}])
    table = records.records_to_table(records.valid_records(raw))
    assert table.columns == ["src_file", "src_pos", "Release Date", "Release date (2)", "x.y"]
    assert [tuple(r)[2:] for r in table.orderBy("src_pos").collect()] == [("a", "b", None), (None, None, "[1]")]


def test_repeated_keys_are_valid_and_parsed_once(spark):
    from tidyreel.operators.records import parse_records
    df = parse_records(spark.createDataFrame([('{"a":1,"a":2}',), ("[1]",), ('{"a":',)], "record string"))
    got = [(r.valid, r.n) for r in df.select("valid", F.size("rec").alias("n")).collect()]
    assert got == [(True, 1), (False, None), (False, None)]
    assert df._jdf.queryExecution().executedPlan().toString().lower().count("parsejson") <= 1
