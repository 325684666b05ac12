"""Batch jobs over a table folder: each reads the tables it needs and returns a DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults, so
it can be scheduled as is.  Jobs read whole tables; filters and column
selections reach the Parquet scans.  Inputs that several branches of one job
share (the sorted stock events, the distance table) are written once to the
shared checkpoint folder instead of being recomputed per branch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.columns import DEFAULT_LOOKBACK
from quoteflow.operators import enrich, graph, inventory, lifecycle, pricing, reports
from quoteflow.operators.validity import complete_orders, valid_budgets, valid_orders
from quoteflow.sources.hourly import read_recent
from quoteflow.sources.tables import Dimensions, read_city, read_dimensions, read_table
from quoteflow.workspace import checkpoint_root

# Default instant of the trailing-range reports, fixed so that a rerun gives the
# same rows; pass ``as_of`` (for instance the current time) to report on any
# other instant.
REPORT_AS_OF = "2024-03-10 12:00:00"
CANCELLED_STATES = (schemas.CANCELLED, schemas.CANCELED)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def orders_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_orders(read_table(spark, base_dir, "order_log"))


def order_rows_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete order rows for the stock fold, which drops re-sent copies itself."""
    return complete_orders(read_table(spark, base_dir, "order_log"))


def budgets_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_budgets(read_table(spark, base_dir, "budget_log"))


def distances_of(spark: SparkSession, base_dir: str, dims: Dimensions) -> DataFrame:
    """What pricing looks distances up in: a table of pairs, or hub labels for a large city."""
    city = read_city(spark, base_dir)
    return graph.cached_place_distances(city.neighborhoods, city.links, dims.stores)


# ---- graph -------------------------------------------------------------------


def city_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    city = read_city(spark, base_dir)
    return graph.city_edges(city.neighborhoods, city.links)


def neighborhood_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    city = read_city(spark, base_dir)
    return graph.neighborhood_distances(city.neighborhoods, city.links)


def store_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    city = read_city(spark, base_dir)
    return graph.cached_store_distances(city.neighborhoods, city.links, read_table(spark, base_dir, "stores"))


# ---- lookups and pricing ----------------------------------------------------


def unresolved_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    city = read_city(spark, base_dir)
    distances = graph.cached_store_distances(city.neighborhoods, city.links, dims.stores)
    return enrich.unresolved_orders(orders_of(spark, base_dir), dims, city.neighborhoods, distances)


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_orders(orders_of(spark, base_dir), read_dimensions(spark, base_dir))


def order_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return enrich.order_distances(orders_of(spark, base_dir), dims, distances_of(spark, base_dir, dims))


def price_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return pricing.price_breakdown(orders_of(spark, base_dir), dims, distances_of(spark, base_dir, dims))


def quote_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return pricing.quote_orders(orders_of(spark, base_dir), dims, distances_of(spark, base_dir, dims))


def created_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return pricing.created_budgets(orders_of(spark, base_dir), dims, distances_of(spark, base_dir, dims))


def assign_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.assign_order_ids(orders_of(spark, base_dir))


def orders_with_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orders_with_region(orders_of(spark, base_dir), read_table(spark, base_dir, "consumers"))


def budgets_with_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return enrich.budgets_with_distance(
        budgets_of(spark, base_dir), dims.consumers, dims.stores, distances_of(spark, base_dir, dims)
    )


# ---- stock and decisions ----------------------------------------------------


def allocate_stock(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    return inventory.allocate_stock(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
        partitions,
    )


def apply_restocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.apply_restocks(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "restocks"))


def closing_stock(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    return inventory.closing_stock(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
        partitions,
    )


def decide_orders(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    return lifecycle.decide_orders(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
        partitions,
    )


def decided_quotes(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Every valid order priced and decided (shared by the jobs below)."""
    dims = read_dimensions(spark, base_dir)
    orders = order_rows_of(spark, base_dir)
    distances = distances_of(spark, base_dir, dims)
    return lifecycle.decided_quotes(orders, dims, distances, read_table(spark, base_dir, "restocks"), partitions)


def decision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.decision_summary(decided_quotes(spark, base_dir))


def out_of_stock_products_from_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    allocated = inventory.allocate_stock(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
    )
    return lifecycle.out_of_stock_products(allocated, k)


def processed_budget_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The budget log this system writes for the valid orders, two rows per order."""
    return lifecycle.budget_rows(decided_quotes(spark, base_dir))


def store_info_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = processed_budget_log(spark, base_dir)
    return reports.store_info(rows, rejected_states=(schemas.REJECTED,))


# ---- reports over the logs --------------------------------------------------


def recent_orders(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Valid orders of a trailing range; only its hours are read if the log is laid out by hour."""
    return valid_orders(read_recent(spark, base_dir, "order_log", as_of, lookback))


def orders_per_minute_last_hour(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Report 1.  The time filter runs before deduplication, on the scan."""
    return reports.orders_per_minute(recent_orders(spark, base_dir, as_of, lookback))


def orders_per_minute_all_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orders_per_minute(orders_of(spark, base_dir))


def recent_budgets(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> DataFrame:
    return valid_budgets(read_recent(spark, base_dir, "budget_log", as_of, lookback))


def budgets_per_minute_last_hour(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Report 2."""
    return reports.budgets_per_minute(recent_budgets(spark, base_dir, as_of, lookback))


def budgets_per_minute_all_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.budgets_per_minute(budgets_of(spark, base_dir))


def store_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3, over the whole legacy budget log."""
    dims = read_dimensions(spark, base_dir)
    return reports.store_info_from_log(
        budgets_of(spark, base_dir), dims.consumers, dims.stores, distances_of(spark, base_dir, dims)
    )


def store_info_per_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3 over decided rows only, so each quote counts once."""
    dims = read_dimensions(spark, base_dir)
    decided = budgets_of(spark, base_dir).where(F.col("state") != schemas.CREATED)
    return reports.store_info_from_log(decided, dims.consumers, dims.stores, distances_of(spark, base_dir, dims))


def products_out_of_stock_last_hour(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
    k: int = 10,
) -> DataFrame:
    """Report 4."""
    return reports.top_rejected_products(recent_budgets(spark, base_dir, as_of, lookback), k)


def products_out_of_stock_all_time(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.top_rejected_products(budgets_of(spark, base_dir), k)


def regions_most_orders_last_hour(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
    k: int = 5,
) -> DataFrame:
    """Report 5."""
    orders = recent_orders(spark, base_dir, as_of, lookback)
    return reports.top_regions(orders, read_table(spark, base_dir, "consumers"), k)


def regions_most_orders_all_time(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return reports.top_regions(orders_of(spark, base_dir), read_table(spark, base_dir, "consumers"), k)


def rejections_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejections_by_product(budgets_of(spark, base_dir))


def orders_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orders_by_region(orders_of(spark, base_dir), read_table(spark, base_dir, "consumers"))


def store_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_gaps(budgets_of(spark, base_dir))


def budgets_in_state(spark: SparkSession, base_dir: str, states: Iterable[str] = CANCELLED_STATES) -> DataFrame:
    return reports.with_state(budgets_of(spark, base_dir), states)


def opening_stock_needed(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The least opening stock of each product that would have served every order."""
    return inventory.opening_stock_needed(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
        partitions,
    )


def stock_timeline(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Hourly stock of every product from this system's own allocation."""
    return inventory.stock_timeline(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
        partitions,
    )


def quote_turnaround_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each store's quotes waited between creation and decision, in the legacy log."""
    return reports.quote_turnaround_by_store(budgets_of(spark, base_dir))


def restock_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.restock_coverage(
        order_rows_of(spark, base_dir),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "restocks"),
    )


def cheapest_store_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    return pricing.cheapest_store_per_order(orders_of(spark, base_dir), dims, store_distances(spark, base_dir))


def best_store_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = read_dimensions(spark, base_dir)
    city = read_city(spark, base_dir)
    return pricing.best_store_locations(orders_of(spark, base_dir), dims, graph.next_places(city.neighborhoods, city.links))


def current_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.current_quotes(budgets_of(spark, base_dir))
