"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.workspace import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that has an edge.

    ``edges`` has the columns ``a`` and ``b``; loops, repeats and direction do
    not matter.  Rounds of two steps turn each component into a star around its
    smallest node: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The rounds grow with the logarithm of
    the longest path, and each is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    for step in itertools.count():
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            around.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = (
            large.join(least, "high")
            .where("low > least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least)
            .distinct()
        )
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select("low", "low").distinct()
    )
