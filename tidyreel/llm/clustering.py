"""Centroid clustering of vectors in exact integers, with an equal-average equal-variance search.

Vectors and centroids are compared by their mean and their deviation from it before any distance is
worked out. Centroids are sorted by mean, and each vector looks outward from its own mean: once the
gap between means alone is too wide, no centroid further out can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm.tables import stored
from tidyreel.session import table_path

#: Largest component, as an integer, for which every squared distance fits a 64-bit number.
LARGEST = 1 << 27
#: Vectors compared at once, which bounds the arrays of a task.
ROWS = 1 << 14


@dataclass(frozen=True)
class Settings:
    """A component x becomes the integer floor(``scale`` * x). ``seed`` varies the first centroids."""

    dimensions: int = 64
    clusters: int = 40
    rounds: int = 5
    scale: int = 256
    seed: int = 2


class Centroids:
    """Integer centroids, sorted by mean for the search. ``places`` are numbered as given."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.order = np.argsort(places.sum(axis=1), kind="stable")
        self.sorted = places[self.order]
        self.sums, self.deviations = _profile(self.sorted)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller one on a tie, and its squared distance."""
        count, size = vectors.shape
        number = np.full(count, len(self.places))
        best = np.full(count, np.iinfo(np.int64).max)
        sums, deviations = _profile(vectors)
        up = np.searchsorted(self.sums, sums)
        down = up - 1
        own = np.arange(count)
        while len(own):
            above = np.abs(np.append(self.sums, np.inf)[up[own]] - sums[own])
            below = np.abs(np.append(self.sums, np.inf)[down[own]] - sums[own])  # -1 is the infinite last entry
            upward = above < below
            gap = np.where(upward, above, below)
            # A hair's breadth is granted to rounding, so that ties are never rejected.
            limit = size * best[own].astype(np.float64) * (1 + 1e-9) + 1
            open_ = gap**2 <= limit
            own, upward, gap, limit = own[open_], upward[open_], gap[open_], limit[open_]
            at = np.where(upward, up[own], down[own])
            up[own[upward]] += 1
            down[own[~upward]] -= 1
            close = gap**2 + (self.deviations[at] - deviations[own]) ** 2 <= limit
            near, at = own[close], at[close]
            apart = vectors[near] - self.sorted[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            named = self.order[at]
            better = (distance < best[near]) | ((distance == best[near]) & (named < number[near]))
            best[near[better]], number[near[better]] = distance[better], named[better]
            own = own[(up[own] < len(self.places)) | (down[own] >= 0)]
        return number, best


def _profile(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the sum of its components, and its distance from its own mean times the root of its size."""
    sums = vectors.sum(axis=1).astype(np.float64)
    size = vectors.shape[1]
    return sums, np.sqrt(size * ((vectors - sums[:, None] / size) ** 2).sum(axis=1))


def _integer_vectors(column: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold a whole finite vector, and these vectors as integers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == settings.dimensions)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, settings.dimensions)  # nulls have become NaN
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * settings.scale)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"a component exceeds {LARGEST / settings.scale}, so its distances would not fit a long")
    return rows[finite], scaled.astype(np.int64)


def _vector_slices(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the usable rows, a bounded number at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            rows, vectors = _integer_vectors(part.column("vector"), settings)
            if len(rows):
                yield part.column("id").take(pa.array(rows)), vectors


def first_centroids(vectors: DataFrame, settings: Settings) -> np.ndarray:
    """The usable vectors whose ids have the smallest SHA-256 hashes, in the order of these.

    Rows without an id come last; rows with the same id follow the order of their components.
    """
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _vector_slices(batches, settings):
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(values), pa.list_(pa.int64()))], names=["id", "vector"])

    draw = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("id").cast("string")), 256)
    chosen = (vectors.mapInArrow(usable, "id long, vector array<long>")
              .orderBy(draw.asc_nulls_last(), "vector").limit(settings.clusters).collect())
    return np.array([row.vector for row in chosen], dtype=np.int64).reshape(-1, settings.dimensions)


def _moved(vectors: DataFrame, places: np.ndarray, settings: Settings) -> np.ndarray:
    """Each centroid moved to the floor of the mean of its vectors. One without vectors stays.

    Every task adds up its own vectors first, so it hands on one row per cluster and component.
    """
    known = vectors.sparkSession.sparkContext.broadcast(Centroids(places))
    count, size = places.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for _, values in _vector_slices(batches, settings):
            number, _ = known.value.nearest(values)
            order = np.argsort(number, kind="stable")
            met, starts = np.unique(number[order], return_index=True)
            totals[met] += np.add.reduceat(values[order], starts)
            members += np.bincount(number, minlength=count)
        cluster, component = np.nonzero(np.broadcast_to(members[:, None] > 0, totals.shape))
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(totals[cluster, component]), pa.array(members[cluster])],
                                         names=["cluster", "component", "total", "members"])

    means = (vectors.mapInArrow(sums, "cluster long, component long, total long, members long").groupBy("cluster", "component")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")).collect())
    out = places.copy()
    for row in means:
        out[row.cluster, row.component] = int(row.total) // row.members
    known.unpersist()
    return out


def clustered(vectors: DataFrame, settings: Settings = Settings(), id_col: str = "vec_id",
              vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assigns vectors to centroids that moved ``rounds`` times, and returns these centroids too.

    The table has ``vec_id``, ``cluster`` and ``distance`` (squared, between the integer vectors),
    one row per usable vector, repeated ones and those without an id included. Rows with a null
    vector, another number of components, or a null or non-finite one are left out. With fewer
    usable vectors than ``clusters`` each is a centroid; without any there are no rows. A component
    beyond half a million makes the job fail, because distances would not fit a long.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    places = first_centroids(vectors, settings)
    for _ in range(settings.rounds if len(places) else 0):
        places = _moved(vectors, places, settings)
    known = vectors.sparkSession.sparkContext.broadcast(Centroids(places))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _vector_slices(batches, settings):
            number, distance = known.value.nearest(values)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assigned, "vec_id long, cluster int, distance long"), places


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the embeddings table, with how tight each cluster and the whole clustering is.

    ``cluster_inertia`` and ``inertia`` are the squared distances summed over the cluster and over
    all vectors; ``centroid_sha256`` identifies the cluster's final centroid.
    """
    rows, places = clustered(spark.read.parquet(table_path(folder, "embeddings")))
    rows = stored(rows, "clusters")
    texts = spark.createDataFrame([(i, ",".join(map(str, place))) for i, place in enumerate(places.tolist())], "cluster int, place string")
    clusters = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(texts), "cluster")
    total = rows.agg(F.sum("distance").alias("inertia")).first().inertia
    return (rows.join(F.broadcast(clusters), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    F.sha2("place", 256).alias("centroid_sha256")))
