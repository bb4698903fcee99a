import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidyreel.llm.sharding import Shard, balanced_tree, shard_of, sharded, with_new_shard


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = balanced_tree(24)
    ids = spark.range(24_000)
    for step in range(3):
        grown = with_new_shard(tree)
        rows = ids.select(shard_of(F.col("id"), tree), shard_of(F.col("id"), grown)).collect()
        assert all(new in (old, 24 + step) for old, new in rows)
        assert 600 < sum(new == 24 + step for _, new in rows) < 1400
        tree = grown


def test_weights_set_shares_and_changes_stay_in_their_subtree(spark):
    tree = [Shard("r0", "a", 0, 1), Shard("r0", "b", 1, 3), Shard("r1", "c", 2, 4), Shard("r1", "c", 3, 0)]
    heavier = [*tree[:3], Shard("r1", "c", 3, 4)]
    rows = spark.range(16_000).select(shard_of(F.col("id"), tree), shard_of(F.col("id"), heavier)).collect()
    shares = Counter(old for old, _ in rows)
    assert 1800 < shares[0] < 2200 and 5700 < shares[1] < 6300 and 7600 < shares[2] < 8400 and not shares[3]
    assert all(new == old or new in (2, 3) for old, new in rows)


def test_rows_get_sizes_checksums_and_gapless_slots(spark, odd_texts):
    rows = [(i if i % 7 else None, text) for i, text in enumerate(odd_texts * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    tree = balanced_tree(5)
    got = sharded(docs, tree, with_new_shard(tree)).collect()
    expected = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows)
    assert Counter(tuple(r[:3]) for r in got) == expected and {r.law for r in got} == {"key"}
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharded(docs.limit(0), tree, tree).count() == 0
