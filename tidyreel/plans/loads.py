"""Load jobs: the whole reload run, table lifecycle calls and the ratings load.

Each ``(spark, folder)`` job writes to a new folder under the session's
shared folder (``spark.checkpoint.dir``) and returns the written table read
back. The building blocks take a :class:`TableStore`, so the same calls load
Parquet folders on shared storage or a database over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel import config
from tidyreel.operators import records
from tidyreel.plans import catalog as catalog_plan
from tidyreel.plans import movies as movies_plan
from tidyreel.session import fresh_dir, table_path
from tidyreel.sinks.ledger import CHUNK_BYTES, ChunkedLoad
from tidyreel.sinks.tables import LoadReport, TableExistsError, TableStore
from tidyreel.sources.tables import (RATINGS_SCHEMA, read_catalog, read_ratings, read_wiki_records, scan_catalog_csv,
                                     scan_json_records, scan_ratings_csv)

MOVIES = "movies"
RATINGS = "ratings"
AUDIT = "load_audit"
QUARANTINE = "quarantine_wiki_records"


def audit_rows(spark: SparkSession, reports: list[LoadReport], run_id: str) -> DataFrame:
    """One audit row per loaded table."""
    rows = [(r.table_name, int(r.rows_loaded), float(r.seconds), run_id) for r in reports]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, seconds double, run_id string")


def run_etl(store: TableStore, wiki_raw: DataFrame, catalog_raw: DataFrame, ratings_raw: DataFrame,
            run_id: str = "run") -> DataFrame:
    """Clean, reconcile and reload the movies and ratings tables from raw rows.

    The inputs are encyclopedia records, the catalog export as text and the
    ratings, from Parquet tables or from the original exports. Every strict
    catalog conversion is evaluated first. Then movies, ratings, the malformed
    encyclopedia records and one audit row per table are each written once,
    to new folders, and all four tables switch to them together. A failure at
    any stage leaves every table as it was. Returns the movies table.
    """
    catalog_plan.validate_typed(catalog_plan.typed_catalog(catalog_raw))
    invalid = records.invalid_records(wiki_raw).select("src_file", "src_pos", "record")
    changes, reports = {}, []
    for name, rows in ((MOVIES, movies_plan.movies_from(wiki_raw, catalog_raw)), (RATINGS, ratings_raw), (QUARANTINE, invalid)):
        changes[name], report = store.stage(name, rows)
        reports.append(report)
    changes[AUDIT], _ = store.stage(AUDIT, audit_rows(store.spark, reports[:2], run_id), keep=True)
    store.publish(changes)
    return store.read(MOVIES)


def run_etl_from_tables(spark: SparkSession, folder: str, store: TableStore, run_id: str = "run") -> DataFrame:
    """:func:`run_etl` over the three Parquet tables of a folder."""
    return run_etl(store, read_wiki_records(spark, folder), read_catalog(spark, folder), read_ratings(spark, folder), run_id)


def run_etl_from_files(store: TableStore, wiki_json: str, catalog_csv: str, ratings_csv: str, run_id: str = "run") -> DataFrame:
    """:func:`run_etl` over the original exports: JSON-array files and two CSV exports."""
    spark = store.spark
    return run_etl(store, scan_json_records(spark, wiki_json), scan_catalog_csv(spark, catalog_csv),
                   scan_ratings_csv(spark, ratings_csv), run_id)


# ---------------------------------------------------------------- jobs

def movies_etl_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reload run into a new table folder; returns the movies rows."""
    store = TableStore(spark, fresh_dir(spark, "movies-etl"))
    return run_etl_from_tables(spark, folder, store)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and seconds per table written by one reload run."""
    store = TableStore(spark, fresh_dir(spark, "movies-etl"))
    run_etl_from_tables(spark, folder, store, run_id="audit")
    return store.read(AUDIT).where(F.col("run_id") == "audit").drop("run_id")


def create_movies_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the movies table; a second create is refused and changes nothing."""
    store = TableStore(spark, fresh_dir(spark, "movies-create"))
    rows = movies_plan.build_movies(spark, folder)
    store.create(MOVIES, rows)
    try:
        store.create(MOVIES, rows)
    except TableExistsError:
        pass
    return store.read(MOVIES)


def clear_movies_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the movies table, then empty it while keeping its definition."""
    store = TableStore(spark, fresh_dir(spark, "movies-clear"))
    store.create(MOVIES, movies_plan.build_movies(spark, folder))
    store.clear(MOVIES)
    return store.read(MOVIES)


def replace_movies_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the movies table's rows with freshly built ones (created if missing)."""
    store = TableStore(spark, fresh_dir(spark, "movies-replace"))
    store.replace(MOVIES, movies_plan.build_movies(spark, folder))
    return store.read(MOVIES)


def load_ratings(spark: SparkSession, source_path: str, target_root: str, chunk_bytes: int = CHUNK_BYTES,
                 max_chunks: int | None = None) -> tuple[ChunkedLoad, LoadReport]:
    """Append the ratings files to ``target_root/ratings`` in restartable chunks.

    Rows and seconds per chunk are kept in the chunk ledger; each call also
    appends an audit row (rows the table holds, seconds of this call) to
    ``target_root/load_audit``.
    """
    load = ChunkedLoad(spark, f"{target_root}/{RATINGS}", f"{target_root}/{RATINGS}_ledger", RATINGS_SCHEMA)
    report = load.run(source_path, chunk_bytes, max_chunks)
    TableStore(spark, target_root).append(AUDIT, audit_rows(spark, [report], run_id="chunked"))
    return load, report


def load_ratings_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """All rating rows loaded chunk by chunk; the table read back."""
    load, _ = load_ratings(spark, table_path(folder, config.RATINGS_TABLE), fresh_dir(spark, "ratings-load"))
    return load.read()


# ---------------------------------------------------------------- results as DuckDB SQL

LOAD_RATINGS_RESTARTABLE_SQL = "SELECT userId, movieId, rating, timestamp FROM movie_ratings"

# The movies table read back after a reload, a replace or a create equals the built movies.
MOVIES_ETL_RELOAD_SQL = movies_plan.BUILD_MOVIES_SQL
REPLACE_MOVIES_TABLE_SQL = movies_plan.BUILD_MOVIES_SQL
CREATE_MOVIES_TABLE_SQL = movies_plan.BUILD_MOVIES_SQL
