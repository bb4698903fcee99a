"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node with an edge, ``node`` and the smallest node it can reach, ``component``.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats, self-links and nulls do not
    matter. Alternates two rewriting steps, after which every node points to a smaller neighbour of
    its neighbours, until nothing changes; this takes a number of rounds that grows with the
    logarithm of the graph's size. Links stay in distributed tables throughout.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_point_to_least(_point_larger_to_least(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first())


def _point_larger_to_least(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = _least_neighbours(both)
    return (both.join(least, "node").where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")))


def _point_to_least(links: DataFrame) -> DataFrame:
    """Each node links its smaller neighbours, and itself, to the least of them."""
    least = _least_neighbours(links)
    moved = (links.join(least, "node").where("parent <> least")
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.unionByName(least.withColumnRenamed("least", "parent")).distinct()


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Per node, its least parent.

    The node is computed anew, so Spark does not take the rows as already dealt by it. A join with them
    then shuffles both sides, and the links of a node that has very many can be split.
    """
    return (links.groupBy("node").agg(F.min("parent").alias("least"))
            .select(F.col("node").bitwiseXOR(F.lit(0)).alias("node"), "least"))
