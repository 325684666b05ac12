"""Hop distances from short label lists instead of a table of all pairs.

Every place keeps a list of *hubs* with their distances.  The lists are built so
that any two connected places share a hub on a shortest path between them: the
best-connected place on it.  Their distance is then the smallest sum over the
hubs they share, a join of two short lists.

Lists grow by one hop a round, for all places at once.  A place takes over the
hubs that its neighbors found in the round before, if they are better connected
than itself, and drops those whose distance its older hubs already explain.  A
round reads only what earlier rounds wrote, and every round is written to the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteflow.workspace import new_work_dir, shuffled_if_long

LABELS = "place string, hub string, hub_degree long, distance int"


def is_labels(distances: DataFrame) -> bool:
    """Whether ``distances`` holds hub labels rather than a row for each pair."""
    return "hub" in distances.columns


def hub_labels(adjacency: DataFrame, places: DataFrame) -> DataFrame:
    """``place, hub, hub_degree, distance`` for every place.

    ``adjacency`` has both directions of every edge (``via, next``), without
    repeats; ``places`` has one column ``name`` with every vertex once.
    """
    spark = adjacency.sparkSession
    root = new_work_dir(spark, "hub-labels")
    degrees = adjacency.groupBy(F.col("via").alias("name")).agg(F.count(F.lit(1)).alias("degree"))
    degrees = places.join(degrees, "name", "left").select("name", F.coalesce("degree", F.lit(0)).alias("degree"))
    steps = adjacency.join(degrees, F.col("next") == F.col("name")).select("via", "next", "degree")
    steps.write.parquet(f"{root}/steps")
    steps = spark.read.parquet(f"{root}/steps")
    steps = shuffled_if_long(steps, steps.count())
    start = degrees.select(F.col("name").alias("place"), F.col("name").alias("hub"), F.col("degree").alias("hub_degree"), F.lit(0).alias("distance"))

    def write(labels: DataFrame, distance: int) -> int:
        seen = Observation()
        labels.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/labels/{distance}")
        written.append(int(seen.get["rows"]))
        return written[-1]

    def read(*distances: int) -> DataFrame:
        labels = spark.read.schema(LABELS).parquet(*[f"{root}/labels/{d}" for d in distances])
        return shuffled_if_long(labels, sum(written[d] for d in distances))

    written: list[int] = []
    rows, distance = write(start, 0), 0
    while rows:
        distance += 1
        known = read(*range(distance))
        better = (F.col("hub_degree") > F.col("degree")) | ((F.col("hub_degree") == F.col("degree")) & (F.col("hub") < F.col("next")))
        found = (
            read(distance - 1)
            .join(steps, F.col("place") == F.col("via"))
            .where(better)
            .select(F.col("next").alias("place"), "hub", "hub_degree")
            .distinct()
        )
        explained = pair_distances(found.select(F.col("place").alias("src"), F.col("hub").alias("dst")), known)
        explained = explained.where(F.col("distance") <= distance).select(F.col("src").alias("place"), F.col("dst").alias("hub"))
        rows = write(found.join(explained, ["place", "hub"], "left_anti").withColumn("distance", F.lit(distance)), distance)
    return read(*range(distance))


def pair_distances(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``src, dst, distance`` for each of the different ``pairs`` that are connected."""
    near = labels.select(F.col("place").alias("src"), "hub", F.col("distance").alias("there"))
    far = labels.select(F.col("place").alias("dst"), "hub", F.col("distance").alias("back"))
    return pairs.join(near, "src").join(far, ["dst", "hub"]).groupBy("src", "dst").agg(F.min(F.col("there") + F.col("back")).alias("distance"))
