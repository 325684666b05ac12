"""Hub labels give the distances of a breadth-first search."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators import graph
from quoteflow.operators.hub_labels import hub_labels, is_labels, pair_distances
from quoteflow.plans import batch


@pytest.mark.parametrize("places, extra, seed", [(60, 90, 1), (50, 8, 2), (40, 0, 3)])
def test_labels_equal_a_search_on_random_graphs(spark, places, extra, seed):
    rng = random.Random(seed)
    # Made-up city in two parts: position 25 repeats a name, and no link crosses the gap after it.
    names = [f"p{i}" for i in range(places)]
    rows = [(i if i < 25 else i + 5, n) for i, n in enumerate(names)]
    links = []
    while len(links) < extra:
        a, b = rng.sample(names, 2)
        if (int(a[1:]) < 25) == (int(b[1:]) < 25):
            links.append((a, b))
    neighborhoods = spark.createDataFrame(rows, schemas.NEIGHBORHOODS)
    edges = graph.city_edges(neighborhoods, spark.createDataFrame(links, schemas.NEIGHBORHOOD_LINKS))
    vertices = graph.vertices(neighborhoods)
    searched = graph.hop_distances(edges, vertices.select(vertices["name"].alias("src")))
    labels = hub_labels(graph.adjacency(edges), vertices)
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "src string, dst string")
    found = pair_distances(pairs, labels)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, searched.collect()))
    if extra:
        assert labels.count() < searched.count() / 2


def test_prices_are_the_same_with_labels(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    jobs = (batch.quote_orders, batch.budgets_with_distance, batch.store_info)
    want = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
    monkeypatch.setattr(graph, "MOST_PAIRS", 0)
    assert is_labels(batch.distances_of(spark, folder, batch.read_dimensions(spark, folder)))
    assert [sorted(map(str, job(spark, folder).collect())) for job in jobs] == want


def test_many_pairs_in_a_small_file_are_not_broadcast(spark):
    places = spark.range(1, 401).select(F.concat(F.lit("place "), F.col("id")).alias("dst"))
    distances = graph.hop_distances(places.select(F.lit("center").alias("src"), "dst"), places.withColumnRenamed("dst", "src"))
    trips = places.limit(5).select(F.col("dst").alias("src"), F.lit("center").alias("dst"))
    joined = trips.join(distances, ["src", "dst"], "left")
    assert [r["distance"] for r in joined.collect()] == [1] * 5
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().toString()
