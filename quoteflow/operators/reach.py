"""Distances between all places of a large city, kept as bitmaps.

A table of all pairs has a row for each of them: 400 million for 20,000 places.
Here every place has one bitmap for each number of hops, which marks the places
within that many hops.  One more hop is a join with the next places and a bitwise
*or*.  The distance of two places is then the number of bitmaps that miss one of
them, and a task works out only the distances to one slice of the places.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteflow.workspace import new_work_dir, ship_library

# Places in one of Spark's bitmaps.
BITMAP_PLACES = 32_768
# Distances that a task holds at once, and loads of stores that it is given.
HELD_DISTANCES = 100_000_000
HELD_LOADS = 4_000_000
# Places summed up at a time, so that their distances stay in the processor's cache.
CHUNK = 32

REACHED = "place long, bucket long, reached binary"
OFFERS = "store_id long, place long, elsewhere boolean, load long"


def numbered_places(names: DataFrame) -> tuple[DataFrame, int]:
    """``name, number`` for each of the different ``names``, from 1 in code-point order, and how many there are."""
    spark = names.sparkSession
    ship_library(spark)
    path = new_work_dir(spark, "places") + "/numbers"
    numbers = names.select("name").sort("name").rdd.zipWithIndex().map(lambda row: (row[0][0], row[1] + 1))
    spark.createDataFrame(numbers, "name string, number long").write.parquet(path)
    numbers = spark.read.schema("name string, number long").parquet(path)
    return numbers, numbers.count()


def reached_by_hops(steps: DataFrame) -> tuple[DataFrame, int]:
    """``place, bucket, reached``: which places lie within 0, 1, 2, ... hops, and the number of these levels.

    ``steps`` has ``place`` and ``next``, numbers from 1, for every place and each
    of its neighbors, and for every place and itself.  The last level holds all
    places with a path.
    """
    spark = steps.sparkSession
    root = new_work_dir(spark, "reached")
    steps.write.parquet(f"{root}/steps")
    steps = spark.read.schema("place long, next long").parquet(f"{root}/steps")

    def write(level: DataFrame, hops: int) -> tuple[DataFrame, int]:
        seen = Observation()
        level.observe(seen, F.sum(F.bitmap_count("reached")).alias("pairs")).write.parquet(f"{root}/levels/{hops}")
        # Few rows of this size already make a large table, so it is never broadcast.
        return spark.read.schema(REACHED).parquet(f"{root}/levels/{hops}").hint("merge"), int(seen.get["pairs"] or 0)

    itself = steps.where("place = next").groupBy("place", F.bitmap_bucket_number("place").alias("bucket"))
    level, pairs = write(itself.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("reached")), 0)
    levels, before = 1, 0
    while pairs > before:
        before = pairs
        further = steps.join(level.withColumnRenamed("place", "next"), "next").groupBy("place", "bucket")
        level, pairs = write(further.agg(F.bitmap_or_agg("reached").alias("reached")), levels)
        levels += 1
    # The last one written found nothing new.
    levels = max(levels - 1, 1)
    return spark.read.schema(REACHED).parquet(*[f"{root}/levels/{hops}" for hops in range(levels)]), levels


def _offers_of_slice(first: int, width: int, levels: int, stores: pd.DataFrame, maps: pd.DataFrame) -> pd.DataFrame:
    """For each store its own place and the best one, if they are among the ``width`` places from number ``first`` on."""
    needed = np.unique(np.concatenate([*stores["places"], np.empty(0, dtype=np.int64)]))
    maps = maps[maps["place"].isin(needed)]
    # A distance of ``levels`` means that there is no path.
    hops = np.full((needed.size, width), levels, dtype=np.min_scalar_type(levels))
    for row, reached in zip(np.searchsorted(needed, maps["place"]), maps["reached"]):
        hops[row] -= np.unpackbits(np.frombuffer(reached, dtype=np.uint8), count=width, bitorder="little")
    cut_off = bool((hops == levels).any())
    offers = []
    for store, home, places, grams in zip(stores["store_id"], stores["home"], stores["places"], stores["grams"]):
        rows = np.searchsorted(needed, places)
        # Floating-point sums of whole numbers are fast, and exact up to here.
        exact = np.float64 if np.abs(grams.astype(float)).sum() * levels < 2**53 else np.int64
        grams, load = grams.astype(exact), np.zeros(width, dtype=exact)
        for at in range(0, rows.size, CHUNK):
            load += grams[at : at + CHUNK] @ hops[rows[at : at + CHUNK]].astype(exact)
        open_to_all = (hops[rows] < levels).all(axis=0) if cut_off else np.ones(width, dtype=bool)
        if first <= home < first + width:
            own = home - first
            offers.append((store, home, False, int(load[own]) if open_to_all[own] else None))
        if open_to_all.any():
            candidates = np.flatnonzero(open_to_all)
            best = candidates[load[candidates].argmin()]
            offers.append((store, first + best, True, int(load[best])))
    return pd.DataFrame(offers, columns=["store_id", "place", "elsewhere", "load"]).astype({"load": "Int64"})


def shipping_offers(stores: DataFrame, steps: DataFrame, count: int) -> DataFrame:
    """``store_id, place, elsewhere, load``: some places from which a store could ship, the best one among them.

    ``stores`` has ``store_id``, ``home`` (the number of its place) and the lists
    ``places`` and ``grams``: what it ships where.  ``load`` is the sum of grams
    times hops.  The store's own place has ``elsewhere`` false, and a null
    ``load`` if it has no path to one of ``places``.  Of equal loads, the place with the lowest
    number is offered.  ``steps`` (see ``reached_by_hops``) joins ``count`` places.

    A task takes a slice of the places and a group of the stores; both are cut so
    that what it holds does not grow with the tables.
    """
    spark = stores.sparkSession
    ship_library(spark)
    reached, levels = reached_by_hops(steps)
    width = BITMAP_PLACES
    while width > 8 and width * count > HELD_DISTANCES:
        width //= 2
    slices = math.ceil(count / width)
    loads = stores.agg(F.sum(F.size("places"))).first()[0] or 0
    groups = max(math.ceil(loads / HELD_LOADS), math.ceil(2 * spark.sparkContext.defaultParallelism / slices))
    tasks = slices * groups

    each_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    each_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    stores = stores.select("*", F.pmod(F.hash("store_id"), F.lit(groups)).alias("group"), each_slice)
    parts = BITMAP_PLACES // width
    here = F.explode(F.sequence(F.lit(0), F.lit(min(parts, slices) - 1))).alias("part")
    maps = (
        reached.select("place", "bucket", "reached", here)
        .select(
            "place",
            ((F.col("bucket") - 1) * parts + F.col("part")).cast("int").alias("slice"),
            F.expr(f"substring(reached, part * {width // 8} + 1, {width // 8})").alias("reached"),
        )
        .where(F.bitmap_count("reached") > 0)
        .select("*", each_group)
    )

    def offers(key: tuple, stores: pd.DataFrame, maps: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * width + 1
        return _offers_of_slice(first, min(width, count - first + 1), levels, stores, maps)

    keys = ["slice", "group"]
    return (
        stores.repartition(tasks, *keys).groupBy(*keys).cogroup(maps.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(offers, OFFERS)
    )
