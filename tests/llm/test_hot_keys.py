"""A key that very many rows share must not land in one task. Low limits make Spark treat small tables as it treats large ones."""

import pytest
from pyspark.sql import functions as F

from tidyreel.llm import components, warc
from tidyreel.llm.tables import stored

LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
          "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


@pytest.fixture
def low_limits(spark):
    before = {name: spark.conf.get(name, None) for name in LIMITS}
    for name, value in LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_common_page_are_split(spark, low_limits):
    common = F.lit("<p>" + "same page " * 40 + "</p>")
    pages = (spark.range(0, 40_000, 1, 16).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
                                                   F.when(F.col("id") % 3 > 0, common).otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 256), 2))
                                                   .alias("html")))
    assert "skew=true" in final_plan(warc._referred(stored(pages, "pages")))


def test_links_of_a_common_node_are_split(spark, low_limits):
    links = stored(spark.range(1, 60_000, 1, 16).select(F.col("id").alias("node"), F.expr("if(id % 2 = 0, 0L, id - 1)").alias("parent")), "links")
    assert "skew=true" in final_plan(components._point_larger_to_least(links))
