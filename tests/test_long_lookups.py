"""Lookup tables that are small files but many rows in memory."""

import os

from pyspark.sql import functions as F

from quoteflow.sources.tables import read_dimensions, read_table
from quoteflow.workspace import MOST_BROADCAST_ROWS


def test_long_dimension_tables_are_not_sent_to_every_executor(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("stores", "products", "order_log"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # Made-up consumers: all live in one place, so their file is far below the size up to which Spark broadcasts.
    people = spark.range(MOST_BROADCAST_ROWS + 1).select("id", F.lit("center").alias("neighborhood"))
    people.write.parquet(str(tmp_path / "consumers.parquet"))

    dims, orders = read_dimensions(spark, str(tmp_path)), read_table(spark, str(tmp_path), "order_log")
    for table, key, broadcast in ((dims.consumers, "consumer_id", False), (dims.stores, "store_id", True)):
        joined = orders.join(table.withColumnRenamed("id", key), key, "left")
        assert joined.count() == orders.count()
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().toString()) == broadcast
