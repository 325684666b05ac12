"""The five reports and their building blocks.

1. orders per minute over a trailing range,
2. budget log rows per minute and state over a trailing range,
3. per-store figures over the whole budget log,
4. the products with the most rejected budget rows,
5. the consumer neighborhoods ("regions") that placed the most orders.

Every function takes already-validated rows (see ``operators.validity``) and
returns a lazy DataFrame.  Aggregations are plain ``groupBy`` with partial
aggregation before the shuffle, top-k lists are ``orderBy(...).limit(k)``
(planned as a bounded per-partition top-k), and ties are broken by ascending
key so results repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.columns import (
    MICROS_PER_SECOND,
    in_trailing_range,
    micros,
    minute_label,
    seconds_between,
)
from quoteflow.operators.enrich import budgets_with_distance
from quoteflow.workspace import checkpoint_root

def recent(
    df: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta | None,
    column: str = "registration_time",
) -> DataFrame:
    """Rows with ``as_of - lookback < column <= as_of`` (lower bound excluded).

    ``lookback=None`` keeps the whole log.
    """
    return df.where(in_trailing_range(column, as_of, lookback))


def with_state(budgets: DataFrame, states: Iterable[str]) -> DataFrame:
    """Rows whose state equals one of ``states`` exactly (case-sensitive)."""
    return budgets.where(F.col("state").isin(list(states)))


def orders_per_minute(orders: DataFrame) -> DataFrame:
    """``minute, order_count`` over valid orders, sorted by minute."""
    return (
        orders.groupBy(minute_label("registration_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("minute")
    )


def budgets_per_minute(budgets: DataFrame) -> DataFrame:
    """``minute, state, budget_count`` over valid budget rows, sorted."""
    return (
        budgets.groupBy(minute_label("registration_time").alias("minute"), "state")
        .agg(F.count(F.lit(1)).alias("budget_count"))
        .orderBy("minute", "state")
    )


def merge_order_counts(saved: DataFrame) -> DataFrame:
    """Sum saved per-minute order counts again, e.g. across several report files."""
    return (
        saved.where(F.col("minute").isNotNull())
        .groupBy("minute")
        .agg(F.sum("order_count").cast("long").alias("order_count"))
        .orderBy("minute")
    )


def merge_budget_counts(saved: DataFrame) -> DataFrame:
    """Sum saved per-minute, per-state budget counts again."""
    return (
        saved.where(F.col("minute").isNotNull() & F.col("state").isNotNull())
        .groupBy("minute", "state")
        .agg(F.sum("budget_count").cast("long").alias("budget_count"))
        .orderBy("minute", "state")
    )


# Dashboard series columns, and the state spellings each one sums.
SERIES_STATES: dict[str, tuple[str, ...]] = {
    "created": (schemas.CREATED,),
    "approved": (schemas.APPROVED,),
    "rejected": (schemas.REJECTED,),
    "pending": (schemas.PENDING,),
    "canceled": (schemas.CANCELED, schemas.CANCELLED),
}


def budget_series(saved: DataFrame) -> DataFrame:
    """One count column per state for each minute of a saved per-minute report.

    The pivot is written as conditional sums over a fixed list of states, so it
    needs no extra pass to find the distinct states.
    """
    sums = [
        F.coalesce(
            F.sum(F.when(F.col("state").isin(list(spellings)), F.col("budget_count"))), F.lit(0)
        )
        .cast("long")
        .alias(column)
        for column, spellings in SERIES_STATES.items()
    ]
    return saved.where(F.col("minute").isNotNull()).groupBy("minute").agg(*sums).orderBy("minute")


def store_measures(rejected_states: Iterable[str]) -> list:
    """The per-store aggregates of report 3, in output order."""
    state = F.col("state")
    us = micros("registration_time")
    rows = F.count(F.lit(1))
    return [
        rows.alias("total_budgets"),
        F.count_if(state == schemas.APPROVED).alias("approved_budgets"),
        F.count_if(state.isin(list(rejected_states))).alias("rejected_cancelled_budgets"),
        F.sum(F.when(state == schemas.APPROVED, F.col("price")).otherwise(F.lit(0)))
        .cast(schemas.REVENUE)
        .alias("total_revenue"),
        # Consecutive gaps add up to latest - earliest, so their mean needs no
        # sort of the store's rows.
        F.when(
            rows > 1,
            (F.max(us) - F.min(us)).cast("double") / (rows - 1).cast("double") / F.lit(float(MICROS_PER_SECOND)),
        ).alias("avg_time_between_orders"),
        F.max("distance").cast("int").alias("max_distance"),
        F.avg("distance").cast("double").alias("avg_distance"),
        F.min("distance").cast("int").alias("min_distance"),
    ]


def store_info(
    budgets: DataFrame,
    rejected_states: Iterable[str] = (schemas.REJECTED, schemas.CANCELLED, schemas.CANCELED),
) -> DataFrame:
    """Report 3: one row per store with budget rows; ``budgets`` carries ``distance``."""
    return budgets.groupBy("store_id").agg(*store_measures(rejected_states))


def rejections_by_product(budgets: DataFrame) -> DataFrame:
    """``product_id, rejected_count`` of rows in state ``rejected``, most first."""
    return (
        budgets.where(F.col("state") == schemas.REJECTED)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy(F.desc("rejected_count"), F.asc("product_id"))
    )


def top_rejected_products(budgets: DataFrame, k: int = 10) -> DataFrame:
    """Report 4: the ``k`` products with the most rejected rows, ties by id."""
    return (
        budgets.where(F.col("state") == schemas.REJECTED)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("out_of_stock_count"))
        .orderBy(F.desc("out_of_stock_count"), F.asc("product_id"))
        .limit(k)
    )


def orders_with_region(orders: DataFrame, consumers: DataFrame) -> DataFrame:
    """Each order with ``region``, its consumer's neighborhood; unknown consumers drop out."""
    regions = consumers.select(F.col("id").alias("consumer_id"), F.col("neighborhood").alias("region"))
    return orders.select("order_id", "consumer_id", "registration_time").join(regions, "consumer_id").select(
        "order_id", "consumer_id", "registration_time", "region"
    )


def region_counts(orders: DataFrame, consumers: DataFrame) -> DataFrame:
    """``region, order_count`` for every region with orders.

    Orders are counted per consumer before the join, so the join moves one row
    per active consumer rather than one per order.
    """
    per_consumer = orders.groupBy("consumer_id").agg(F.count(F.lit(1)).alias("n"))
    regions = consumers.select(F.col("id").alias("consumer_id"), F.col("neighborhood").alias("region"))
    return (
        per_consumer.join(regions, "consumer_id")
        .groupBy("region")
        .agg(F.sum("n").cast("long").alias("order_count"))
    )


def orders_by_region(orders: DataFrame, consumers: DataFrame) -> DataFrame:
    return region_counts(orders, consumers).orderBy(F.desc("order_count"), F.asc("region"))


def top_regions(orders: DataFrame, consumers: DataFrame, k: int = 5) -> DataFrame:
    """Report 5: the ``k`` regions with the most orders, ties by name."""
    return region_counts(orders, consumers).orderBy(F.desc("order_count"), F.asc("region")).limit(k)


def store_gaps(budgets: DataFrame) -> DataFrame:
    """Seconds since the same store's previous row; null for the store's first row.

    A plain ``lag`` over ``partitionBy(store_id)`` would sort a busy store's
    whole history in one task.  Rows are range partitioned on
    ``(store_id, registration_time)`` instead -- Spark samples the boundaries,
    so one store, or one crowded hour of it, is spread over many partitions --
    and each partition becomes a *slice*.  Rows are ordered within
    ``(store_id, slice)``; the first row of a slice takes its gap from the
    latest instant of the store's previous slice, found on the small
    per-slice table.  The sliced rows are checkpointed, so both passes see the
    same slices.
    """
    checkpoint_root(budgets.sparkSession)
    rows = (
        budgets.select("store_id", "registration_time")
        .repartitionByRange("store_id", "registration_time")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    in_slice = Window.partitionBy("store_id", "slice").orderBy("registration_time")
    per_slice = Window.partitionBy("store_id").orderBy("slice")
    slice_ends = (
        rows.groupBy("store_id", "slice")
        .agg(F.max("registration_time").alias("slice_end"))
        .withColumn("before_slice", F.lag("slice_end").over(per_slice))
        .select("store_id", "slice", "before_slice")
    )
    previous = F.coalesce(F.lag("registration_time").over(in_slice), F.col("before_slice"))
    return rows.join(slice_ends, ["store_id", "slice"]).select(
        "store_id",
        "registration_time",
        seconds_between(previous, F.col("registration_time")).alias("gap_seconds"),
    )


def store_totals(
    budgets: DataFrame,
    consumers: DataFrame,
    stores: DataFrame,
    distances: DataFrame,
    rejected_states: Iterable[str] = (schemas.REJECTED, schemas.CANCELLED, schemas.CANCELED),
) -> DataFrame:
    """Per store, sums and extremes that report 3 needs; those of several logs can be merged.

    All rows of one store and consumer share a distance, so the rows are first
    aggregated per pair (partially, before any shuffle); the lookups then move
    one row per pair instead of one per log row, and a consumer with many
    orders cannot skew them.
    """
    state = F.col("state")
    us = micros("registration_time")
    pairs = budgets.groupBy("store_id", "consumer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(state == schemas.APPROVED).alias("approved"),
        F.count_if(state.isin(list(rejected_states))).alias("rejected"),
        F.sum(F.when(state == schemas.APPROVED, F.col("price")).otherwise(F.lit(0))).cast(schemas.REVENUE).alias("revenue"),
        F.min(us).alias("first_us"),
        F.max(us).alias("last_us"),
    )
    located = budgets_with_distance(pairs, consumers, stores, distances)
    hops = F.col("distance").cast("long")
    return merge_store_totals(
        located.select("*", (hops * F.col("n")).alias("hops"), hops.alias("farthest"), hops.alias("nearest"))
    )


def merge_store_totals(totals: DataFrame) -> DataFrame:
    """One row per store from totals of several parts of a log."""
    return totals.groupBy("store_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n", "approved", "rejected", "hops")],
        F.sum("revenue").cast(schemas.REVENUE).alias("revenue"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.max("farthest").alias("farthest"),
        F.min("nearest").alias("nearest"),
    )


def store_report(totals: DataFrame, *keys: str) -> DataFrame:
    """Report 3 from store totals; ``keys`` are columns to keep before ``store_id``."""
    rows = F.col("n")
    seconds = (F.col("last_us") - F.col("first_us")).cast("double") / (rows - 1).cast("double") / F.lit(float(MICROS_PER_SECOND))
    return totals.select(
        *keys,
        "store_id",
        rows.alias("total_budgets"),
        F.col("approved").alias("approved_budgets"),
        F.col("rejected").alias("rejected_cancelled_budgets"),
        F.col("revenue").alias("total_revenue"),
        F.when(rows > 1, seconds).alias("avg_time_between_orders"),
        F.col("farthest").cast("int").alias("max_distance"),
        (F.col("hops").cast("double") / rows.cast("double")).alias("avg_distance"),
        F.col("nearest").cast("int").alias("min_distance"),
    )


def store_info_from_log(
    budgets: DataFrame,
    consumers: DataFrame,
    stores: DataFrame,
    distances: DataFrame,
    rejected_states: Iterable[str] = (schemas.REJECTED, schemas.CANCELLED, schemas.CANCELED),
) -> DataFrame:
    """Report 3 over a budget log without distances; equals ``store_info`` over ``budgets_with_distance``."""
    return store_report(store_totals(budgets, consumers, stores, distances, rejected_states))


def quote_turnaround_by_store(budgets: DataFrame) -> DataFrame:
    """Per store: ``decided_quotes``, and the mean and longest seconds from a
    quote's ``created`` row to its decided row.

    A quote is identified by the columns both of its rows share (``id``
    restarts, so it is not enough alone); exact repeats of a row count once.
    Quotes missing either row are left out.
    """
    quote = ["id", "creation_date", "consumer_id", "store_id", "product_id", "quantity", "price"]
    created = F.col("state") == schemas.CREATED
    per_quote = (
        budgets.dropDuplicates()
        .groupBy(*quote)
        .agg(
            F.min(F.when(created, micros("registration_time"))).alias("created_us"),
            F.min(F.when(~created, micros("registration_time"))).alias("decided_us"),
        )
        .where(F.col("created_us").isNotNull() & F.col("decided_us").isNotNull())
        .select("store_id", ((F.col("decided_us") - F.col("created_us")) / F.lit(float(MICROS_PER_SECOND))).alias("s"))
    )
    return per_quote.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("decided_quotes"),
        F.avg("s").alias("avg_turnaround_seconds"),
        F.max("s").alias("max_turnaround_seconds"),
    )


QUOTE_KEY = ["id", "creation_date", "consumer_id", "store_id", "product_id", "quantity", "price"]


def current_quotes(budgets: DataFrame) -> DataFrame:
    """One row per quote with its latest state.

    ``id`` restarts, so a quote is known by all its fixed columns.  At equal
    times a decided state wins over ``created``, then the first by spelling.
    """
    latest = F.struct(
        (-F.unix_micros("registration_time")).alias("age"),
        (F.col("state") == schemas.CREATED).alias("undecided"),
        "state",
        "registration_time",
    )
    quotes = budgets.groupBy(*QUOTE_KEY).agg(F.min(latest).alias("latest"))
    return quotes.select("*", "latest.state", "latest.registration_time").select(*schemas.BUDGET_COLUMNS)
