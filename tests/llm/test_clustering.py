import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyreel.llm.clustering import Centroids, Settings, clustered, clustered_embeddings


def expected(rows, settings):
    """Every vector against every centroid, in Python integers."""
    kept = [(i, [math.floor(settings.scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == settings.dimensions and all(x is not None and math.isfinite(x) for x in v)]
    draw = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{settings.seed}:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in draw[:settings.clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, place)), i) for i, place in enumerate(places))

    for _ in range(settings.rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        places = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else place for i, place in enumerate(places)]
    return sorted(((i, *reversed(nearest(v))) for i, v in kept), key=str), places


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_clusters_equal_those_of_all_distances(spark, spread):
    draw, settings = random.Random(4), Settings(dimensions=5, clusters=7, rounds=4)
    rows = [(i, [draw.gauss(spread * (i % 4), 1) for _ in range(5)]) for i in range(400)]
    rows += [(i, [float(draw.randrange(3)) for _ in range(5)]) for i in range(400, 500)]  # many ties
    rows += [(1000 + i, rows[7][1]) for i in range(30)] + [(None, rows[8][1]), (9, rows[8][1]), (9, rows[8][1]), (2000, [500_000.0] * 5)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 4), (3003, [1.0] * 6), (3004, [math.nan] + [1.0] * 4),
             (3005, [math.inf] * 5), (3006, [None] + [1.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5).withColumns({"id": F.lit("x"), "cluster": F.lit(1)})
    got, places = clustered(vectors, settings)
    assert (sorted(map(tuple, got.collect()), key=str), places.tolist()) == expected(rows, settings)


def test_search_rejects_no_nearest_centroid():
    draw = np.random.default_rng(1)
    for scale in (2, 300, 1 << 26):
        places, vectors = draw.integers(-scale, scale, (40, 64)), draw.integers(-scale, scale, (2000, 64))
        places[7], vectors[:40] = places[3], places
        distances = ((vectors[:, None] - places) ** 2).sum(axis=2)
        number, best = Centroids(places).nearest(vectors)
        assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_vectors_none_and_too_large_ones(spark):
    schema, settings = "vec_id long, embedding array<float>", Settings(dimensions=2)
    few = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-0.001, 0.0])], schema)
    got, places = clustered(few, settings)
    assert len(places) == 3 and {tuple(r)[0] for r in got.collect()} == {1, 2, 3} and [-1, 0] in places.tolist()
    got, places = clustered(few.limit(0), settings)
    assert got.count() == len(places) == 0
    with pytest.raises(Exception, match="would not fit a long"):
        clustered(spark.createDataFrame([(1, [1e30, 0.0])], schema), settings)


def test_inertia_and_centroids_of_the_embeddings_table(spark, data_dir):
    rows = clustered_embeddings(spark, f"{data_dir}/sf0.001").collect()
    table = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    wanted, places = expected(table, Settings())
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == wanted
    assert {r.inertia for r in rows} == {sum(d for _, _, d in wanted)}
    for r in rows:
        assert r.cluster_inertia == sum(d for _, c, d in wanted if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()
