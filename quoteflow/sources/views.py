"""Expose tables to Spark SQL as temporary views.

Analysts who prefer SQL can register the cleaned logs and the lookup tables
once and query them with ``spark.sql``; ``plans.report_sql`` holds the five
reports written that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators.enrich import budgets_with_distance
from quoteflow.operators.validity import complete_orders, valid_budgets
from quoteflow.sources.tables import read_table


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def log_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """``orders`` (valid orders), ``budgets`` (valid budget rows) and the dimension tables."""
    return {
        # Copies share their instant too; naming it lets time filters reach the scan.
        "orders": complete_orders(read_table(spark, base_dir, "order_log")).dropDuplicates(["order_id", "registration_time"]),
        "budgets": valid_budgets(read_table(spark, base_dir, "budget_log")),
        "consumers": read_table(spark, base_dir, "consumers"),
        "stores": read_table(spark, base_dir, "stores"),
        "products": read_table(spark, base_dir, "products"),
    }


def register_log_views(spark: SparkSession, base_dir: str, distances: DataFrame | None = None) -> list[str]:
    """Register the tables of ``log_tables`` and, when given, ``store_distances``; return the view names."""
    tables = log_tables(spark, base_dir)
    if distances is not None:
        tables["store_distances"] = distances
    register_views(tables)
    return sorted(tables)


def register_region_views(spark: SparkSession, base_dir: str, distances: DataFrame) -> list[str]:
    """Register the log views with a ``region``, the consumer's neighborhood, and budgets also with their ``distance``.

    ``region`` is null in ``orders`` for unknown consumers; ``budgets`` fails on them when read.
    """
    tables = log_tables(spark, base_dir)
    consumers = tables["consumers"]
    regions = consumers.select(consumers["id"].alias("consumer_id"), consumers["neighborhood"].alias("region"))
    budgets = budgets_with_distance(tables["budgets"], consumers, tables["stores"], distances)
    tables["orders"] = tables["orders"].join(regions, "consumer_id", "left")
    tables["budgets"] = budgets.join(regions, "consumer_id", "left")
    tables["store_distances"] = distances
    register_views(tables)
    return sorted(tables)
