"""Documents dealt to shards by a weighted hash tree of regions, racks and shards.

From the root down, every child of a node draws a number from the document's id and its own name,
scaled by its weight, and the smallest draw wins. A child wins in proportion to its weight. When the
weight of a subtree changes, only its own draws change, so documents move only into or out of it.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyreel.llm.tables import documents, identified_texts, shuffle_width, stored


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def balanced_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling rack after rack."""
    racks = [number // per_rack for number in range(shards)]
    return [Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number) for number, rack in enumerate(racks)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    No other subtree changes its weight, so documents move to the new shard and nowhere else.
    """
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key in a tree; a shard without weight gets nothing."""
    tree = [shard for shard in tree if shard.weight > 0]
    regions = _children((("", s.region, s.weight) for s in tree), "string")
    racks = _children(((s.region, s.rack, s.weight) for s in tree), "string")
    shards = _children(((s.rack, str(s.number), s.weight) for s in tree), "string")
    region = _least_draw(key, regions[F.lit("")])
    return _least_draw(key, shards[_least_draw(key, racks[region])]).cast("int")


def _children(edges: Iterable[tuple[str, str, float]], kind: str) -> Column:
    """A map from each node to its children and their weights."""
    weights: dict[str, dict[str, float]] = {}
    for node, child, weight in edges:
        own = weights.setdefault(node, {})
        own[child] = own.get(child, 0) + weight
    pairs = []
    for node, own in weights.items():
        pairs += [F.lit(node), F.array(*(F.struct(F.lit(c).cast(kind).alias("name"), F.lit(float(w)).alias("weight"))
                                         for c, w in own.items()))]
    return F.create_map(*pairs)


def _least_draw(key: Column, children: Column) -> Column:
    """The child with the smallest exponential draw, whose rate is its weight."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))
    return F.array_min(F.transform(children, draw))["name"]


def sharded(docs: DataFrame, tree: list[Shard], grown: list[Shard], id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its shard and slot, and its shard once the tree has grown.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law`` (always
    ``key``: the id and the tree decide), ``shard``, ``slot`` (rows of a shard counted from 0 without
    gaps) and ``grown_shard``. A null text has no bytes. Rows sharing an id, and all rows without
    one, share a shard and get slots of their own.
    """
    texts = identified_texts(docs, id_col, text_col)
    parts = shuffle_width(docs.sparkSession)
    placed = stored(texts.select(
        "doc_id", (F.octet_length("text").cast("long") + 8).alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
        .withColumn("part", F.expr(f"pmod(xxhash64(doc_id, text_crc32, size), {parts})")), "placed")
    # Slots are counted within parts of a shard, each starting where the part before it ends.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("row", F.row_number().over(within)).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("row") - 1).alias("slot"),
                    "grown_shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 24 shards, and in 25."""
    tree = balanced_tree(24)
    return sharded(documents(spark, folder), tree, with_new_shard(tree))
