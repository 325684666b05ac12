"""The search for distances joins by shuffle alone, however small its tables are."""

from pyspark.sql import functions as F

from quoteflow.operators import graph


def test_no_round_sends_tables_through_the_driver(spark, monkeypatch):
    # A made-up city: a chain of five places.
    place = lambda number: F.concat(F.lit("p"), number)
    edges = spark.range(4).select(place(F.col("id")).alias("src"), place(F.col("id") + 1).alias("dst")).localCheckpoint()
    plans, write = [], graph._write_level

    def write_and_note(level, path):
        plans.append(level._jdf.queryExecution().toString())
        return write(level, path)

    monkeypatch.setattr(graph, "_write_level", write_and_note)
    found = graph.hop_distances(edges, edges.where("src = 'p0'").select("src"))
    assert sorted(map(tuple, found.collect())) == [("p0", f"p{i}", i) for i in range(5)]
    assert len(plans) == 6
    assert all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in plans[1:])
