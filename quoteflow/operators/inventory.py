"""Shared per-product stock: restocks and allocation to orders.

Rules.  Every store sells from one stock per product.  A product starts at its
opening ``stock_quantity``; its events apply in time order, restocks before
orders at the same instant and orders by ``order_id``.  A restock sets the
stock to ``min(stock + 20, 2000)``.  An order takes its whole quantity when the
stock covers it and nothing otherwise -- even if the consumer later declines
the quote.  This is not a running sum: with stock 10 and orders of 4, 7 and 5,
the third order is served.

Distribution.  The rule is a sequential fold per product, so a product's events
must be seen in order, but one product may hold a large share of all orders.
Spark therefore range-partitions all events by product and rule order, which
splits even one crowded instant, and ``mapInPandas`` folds each partition in one
pass.  A product that spans partitions needs the stock at the start of each of
its pieces, which a parallel prefix finds:

1. every piece, in parallel, computes its *transition table* -- the stock it
   ends with for each stock it could start with;
2. the tables are chained, block by block, from the opening stock;
3. every partition, in parallel, folds its events from there.

Within a piece no event is looked at by itself unless stock is short: one
cumulative sum over the batch serves every product up to its first refusal, and
from there the fold jumps from one refused or served run to the next.  Results
are exact and do not depend on file order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from quoteflow.functions.columns import MICROS_PER_DAY, format_instant, micros
from quoteflow.workspace import checkpoint_root, ship_library

RESTOCK_UNITS = 20
STOCK_CAP = 2000
# Events that one partition holds at most, about.
PART_EVENTS = 200_000
# Consecutive partitions whose tables one task combines.
BLOCK_PARTS = 64
# Once this few stocks are still possible in a piece, each is folded on its own.
FEW_STOCKS = 8
# Events looked at first when a jump is searched; the window doubles while none is found.
FIRST_WINDOW = 32

# Event kinds, in the order they apply at one instant.
OPENING, RESTOCK, ORDER = -1, 0, 1
# The opening stock comes before every real event.
EARLIEST_MICROS = -(2**63)
# A product's events in the order they apply.
EVENT_ORDER = ["product_id", "t_us", "kind", "order_id"]

EVENT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("kind", IntegerType()),
        StructField("order_id", LongType()),
        StructField("t_us", LongType()),
        StructField("quantity", IntegerType()),
        StructField("in_stock", BooleanType()),
        StructField("stock_after", IntegerType()),
    ]
)

TABLE_SCHEMA = "product_id long, place long, table array<int>"
START_SCHEMA = "product_id long, place long, start int"


# ---- restocks without orders ---------------------------------------------


def restock_counts(restocks: DataFrame) -> DataFrame:
    """``product_id, restock_count``; repeated rows are separate restocks."""
    return restocks.groupBy("product_id").agg(F.count(F.lit(1)).alias("restock_count"))


def apply_restocks(
    products: DataFrame, restocks: DataFrame, units: int = RESTOCK_UNITS, cap: int = STOCK_CAP
) -> DataFrame:
    """Stock after all restocks and no orders: ``id, stock_quantity``.

    ``n`` restocks give ``min(stock + units * n, cap)``; a product without
    restocks keeps its stock, even above the cap.
    """
    counts = restock_counts(restocks).withColumnRenamed("product_id", "id")
    n = F.col("restock_count")
    restocked = F.least(F.col("stock_quantity") + F.lit(units) * n, F.lit(cap)).cast("int")
    return (
        products.select("id", "stock_quantity")
        .join(counts, "id", "left")
        .select("id", F.when(n >= 1, restocked).otherwise(F.col("stock_quantity")).alias("stock_quantity"))
    )


# ---- events ----------------------------------------------------------------


def stock_events(
    orders: DataFrame, products: DataFrame, restocks: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Orders, restocks and each product's opening stock as one event table.

    Columns ``product_id, kind, order_id, t_us, quantity`` and the ``carry``
    columns of the orders (null elsewhere).  Restocks of one product at one
    instant are one event, its ``quantity`` their number.  The opening stock is an event of
    its own (kind ``OPENING``, at the earliest possible instant, its
    ``quantity`` the stock), so no join of the orders with the products is
    needed.  The instant travels as epoch microseconds, so it crosses into
    Python unconverted.  An order for an unknown product fails the fold;
    restocks of unknown products are ignored.
    """
    types = dict(orders.dtypes)

    def nothing(name: str, dtype: str):
        return F.lit(None).cast(dtype).alias(name)

    order_events = orders.select(
        "product_id",
        F.lit(ORDER).alias("kind"),
        "order_id",
        micros("registration_time").alias("t_us"),
        F.col("quantity").cast("int").alias("quantity"),
        *carry,
    )
    restock_events = restocks.groupBy("product_id", micros("registration_time").alias("t_us")).agg(F.count(F.lit(1)).alias("n")).select(
        "product_id",
        F.lit(RESTOCK).alias("kind"),
        nothing("order_id", "long"),
        "t_us",
        F.col("n").cast("int").alias("quantity"),
        *[nothing(c, types[c]) for c in carry],
    )
    opening_events = products.select(
        F.col("id").alias("product_id"),
        F.lit(OPENING).alias("kind"),
        nothing("order_id", "long"),
        F.lit(EARLIEST_MICROS).alias("t_us"),
        F.col("stock_quantity").cast("int").alias("quantity"),
        *[nothing(c, types[c]) for c in carry],
    )
    return opening_events.unionByName(restock_events).unionByName(order_events)


def partitions_needed(events: DataFrame) -> int | None:
    """How many partitions the events need; None, which leaves it to Spark, if they fit into one."""
    count = events.count()
    if count <= PART_EVENTS:
        return None
    return max(math.ceil(count / PART_EVENTS), events.sparkSession.sparkContext.defaultParallelism)


def place_events(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """The events in range partitions over product and rule order, sorted, with their ``part``.

    Re-sent copies of an order have equal sort keys, so they meet in one
    partition and are dropped there, without a shuffle of their own.  The result
    is checkpointed, so that every later pass sees the same partitions.

    Without ``partitions``, their number grows with the events, so that the memory
    of a task does not.
    """
    checkpoint_root(events.sparkSession)
    partitions = partitions or partitions_needed(events)
    count = [partitions] if partitions else []
    return (
        events.repartitionByRange(*count, *EVENT_ORDER)
        .dropDuplicates(EVENT_ORDER)
        .sortWithinPartitions(*EVENT_ORDER)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )


# ---- products that span partitions -------------------------------------------


def spanning_pieces(placed: DataFrame, cap: int) -> DataFrame:
    """The pieces of products that lie in several partitions: ``part, product_id, domain, untouched``.

    ``untouched`` is the stock at the start of the piece if nothing was
    restocked or refused before it.  Any other stock is at most ``domain``: a
    restock leaves at most ``cap``, and a refused order was larger than the
    stock.  A partition has at most two such pieces, its first and its last.
    """
    quantity_of = lambda kind: F.when(F.col("kind") == kind, F.col("quantity"))
    product = Window.partitionBy("product_id")
    before = product.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("part", "product_id").agg(
        F.max(quantity_of(OPENING)).alias("opening"),
        F.sum(quantity_of(ORDER)).alias("ordered"),
        F.max(quantity_of(ORDER)).alias("largest"),
    )
    return (
        pieces.select(
            "part",
            "product_id",
            F.count(F.lit(1)).over(product).alias("pieces"),
            F.max("opening").over(product).alias("opening"),
            F.coalesce(F.max("largest").over(product), F.lit(0)).alias("largest"),
            F.coalesce(F.sum("ordered").over(before), F.lit(0)).alias("ordered"),
        )
        .where((F.col("pieces") > 1) & F.col("opening").isNotNull())
        .select(
            "part",
            "product_id",
            F.greatest(F.lit(cap), F.least("opening", "largest")).alias("domain"),
            F.greatest(F.col("opening") - F.col("ordered"), F.lit(0)).cast("int").alias("untouched"),
        )
    )


def _units(events: pd.DataFrame, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Units that each event brings (restocks) and asks for (orders)."""
    kind, quantity = events["kind"].to_numpy(), events["quantity"].to_numpy(dtype=np.int64)
    return np.where(kind == RESTOCK, units * quantity, 0), np.where(kind == ORDER, quantity, 0)


def _product_runs(products: np.ndarray) -> np.ndarray:
    """Where each product starts in sorted events, and their number at the end."""
    return np.concatenate([[0], np.flatnonzero(products[1:] != products[:-1]) + 1, [len(products)]])


def fold_by_jumps(brought: np.ndarray, asked: np.ndarray, stock: int, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each event of one product went through, and the stock after it.

    A cumulative sum serves orders up to the first that does not fit; a search
    then finds the next restock or order that does.  Every such switch uses up
    or brings units, so their number is bounded by the units, not the events.
    """
    count, restock = len(asked), brought > 0
    done, after = np.zeros(count, dtype=bool), np.empty(count, dtype=np.int64)
    at, width = 0, FIRST_WINDOW
    while at < count:
        end = min(at + width, count)
        level = stock + np.cumsum(brought[at:end] - asked[at:end])
        stops = np.flatnonzero(np.where(restock[at:end], level > cap, level < 0))
        served = stops[0] if stops.size else end - at
        if served:
            done[at : at + served], after[at : at + served] = True, level[:served]
            at, stock = at + served, int(level[served - 1])
        if not stops.size:
            width *= 2
            continue
        width = FIRST_WINDOW
        if restock[at]:
            done[at], after[at], stock = True, cap, cap
            at += 1
            continue
        first = at
        while at < count:
            end = min(at + width, count)
            fits = np.flatnonzero(restock[at:end] | (asked[at:end] <= stock))
            at = at + fits[0] if fits.size else end
            if fits.size:
                break
            width *= 2
        after[first:at] = stock
        width = FIRST_WINDOW
    return done, after


def _table_batches(batches, units: int, cap: int):
    """The transition table of every piece: its end stock for the start stocks ``0 .. domain`` and ``untouched``.

    Start stocks that reach the same value are merged as the events apply.
    While many are left, all of them take an event at once; the last few go
    through the rest of the events by jumps.
    """
    previous = None
    values = where = None
    part = 0

    def emit():
        return pd.DataFrame({"product_id": [previous], "place": [part], "table": [values[where].astype(np.int32)]})

    for pdf in batches:
        if pdf.empty:
            continue
        brought, asked = _units(pdf, units)
        products, kinds = pdf["product_id"].to_numpy(), pdf["kind"].to_numpy()
        runs = _product_runs(products)
        for first, end in zip(runs[:-1], runs[1:]):
            if products[first] != previous:
                if previous is not None:
                    yield emit()
                previous, part = products[first], int(pdf["part"].iloc[first])
                values = np.append(np.arange(int(pdf["domain"].iloc[first]) + 1), int(pdf["untouched"].iloc[first]))
                where = np.arange(values.size)
            if kinds[first] == OPENING:
                values, where = np.array([pdf["quantity"].iloc[first]]), np.zeros_like(where)
                first += 1
            while first < end and values.size > FEW_STOCKS:
                for i in range(first, min(first + FIRST_WINDOW, end)):
                    if brought[i]:
                        values = np.minimum(values + brought[i], cap)
                    else:
                        values = np.where(values >= asked[i], values - asked[i], values)
                values, merged = np.unique(values, return_inverse=True)
                where = merged[where]
                first = min(first + FIRST_WINDOW, end)
            if first < end:
                values = np.array([fold_by_jumps(brought[first:end], asked[first:end], int(v), cap)[1][-1] for v in values])
    if previous is not None:
        yield emit()


def _after(table: np.ndarray, stock):
    """End stock of a piece for a start stock; one above the domain is the untouched stock, the last entry."""
    return table[np.minimum(stock, len(table) - 1)]


def _combine(tables: pd.DataFrame) -> pd.DataFrame:
    """One table for a block of consecutive pieces of a product."""
    tables = tables.sort_values("place")
    combined = tables["table"].iloc[0]
    for table in tables["table"].iloc[1:]:
        combined = _after(table, combined)
    return pd.DataFrame({"product_id": tables["product_id"].iloc[:1], "place": tables["block"].iloc[:1], "table": [combined]})


def _chain(tables: pd.DataFrame) -> pd.DataFrame:
    """The start stock of each of some consecutive pieces or blocks, from the ``start`` of the first."""
    tables = tables.sort_values("place")
    starts = [int(tables["start"].iloc[0])]
    for table in tables["table"].iloc[:-1]:
        starts.append(int(_after(table, starts[-1])))
    return tables[["product_id", "place"]].assign(start=starts)


def piece_starts(placed: DataFrame, units: int, cap: int) -> DataFrame:
    """``part, product_id, start``: the stock with which each piece of a spanning product starts.

    Tables are combined per block of partitions, then the blocks are chained,
    so no task receives all tables of a product.
    """
    events = placed.select("part", "product_id", "kind", "order_id", "t_us", "quantity")
    spanning = events.join(F.broadcast(spanning_pieces(placed, cap)), ["part", "product_id"])
    tables = (
        spanning.sortWithinPartitions(*EVENT_ORDER)
        .mapInPandas(lambda batches: _table_batches(batches, units, cap), TABLE_SCHEMA)
        .withColumn("block", F.floor(F.col("place") / BLOCK_PARTS))
        .checkpoint()
    )
    # A product's first piece holds its opening event, so any start stock will do.
    anywhere = F.lit(0).alias("start")
    if placed.rdd.getNumPartitions() <= BLOCK_PARTS:
        starts = tables.select("*", anywhere).groupBy("product_id").applyInPandas(_chain, START_SCHEMA)
    else:
        blocks = tables.groupBy("product_id", "block").applyInPandas(_combine, TABLE_SCHEMA)
        block_starts = blocks.select("*", anywhere).groupBy("product_id").applyInPandas(_chain, START_SCHEMA)
        starts = (
            tables.join(block_starts.withColumnRenamed("place", "block"), ["product_id", "block"])
            .groupBy("product_id", "block")
            .applyInPandas(_chain, START_SCHEMA)
        )
    return starts.select(F.col("place").cast("int").alias("part"), "product_id", "start").checkpoint()


# ---- the fold ------------------------------------------------------------------


def _fold_batches(batches, units: int, cap: int, carry: Sequence[str] = ()):
    """Fold the sorted events of one partition.

    A product starts from its opening event or, when that lies in an earlier
    partition, from its ``start`` column.  One with neither is unknown: an
    order for it fails the job, a restock is ignored.
    """
    previous, stock = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        brought, asked = _units(pdf, units)
        products, kinds = pdf["product_id"].to_numpy(), pdf["kind"].to_numpy()
        runs = _product_runs(products)
        heads = runs[:-1]
        opening = kinds[heads] == OPENING
        starts = pdf["start"].to_numpy(dtype=float)[heads]
        starts[opening] = pdf["quantity"].to_numpy(dtype=float)[heads[opening]]
        if products[0] == previous:
            starts[0] = stock
        known = np.repeat(~np.isnan(starts), np.diff(runs))
        unknown_orders = ~known & (kinds == ORDER)
        if unknown_orders.any():
            raise ValueError(f"unknown product_id {products[unknown_orders.argmax()]}")

        # What every product's stock would be if nothing were refused or capped.
        change = np.cumsum(brought - asked)
        before = np.where(heads > 0, change[heads - 1], 0)
        starts = np.nan_to_num(starts).astype(np.int64)
        after = change + np.repeat(starts - before, np.diff(runs))
        done = np.ones(len(pdf), dtype=bool)
        stops = np.flatnonzero(known & np.where(brought > 0, after > cap, (after < 0) & (kinds == ORDER)))
        short, where = np.unique(np.searchsorted(runs, stops, side="right") - 1, return_index=True)
        for run, at in zip(short, stops[where]):
            end = runs[run + 1]
            left = int(after[at - 1]) if at > runs[run] else int(starts[run])
            done[at:end], after[at:end] = fold_by_jumps(brought[at:end], asked[at:end], left, cap)

        previous, stock = products[-1], float(after[-1]) if known[-1] else np.nan
        keep = known & (kinds != OPENING)
        out = pdf.loc[keep, ["product_id", "kind", "order_id", "t_us", "quantity", *carry]].copy()
        out["in_stock"] = done[keep]
        out["stock_after"] = after[keep].astype("int32")
        yield out


def allocate_events(
    orders: DataFrame,
    products: DataFrame,
    restocks: DataFrame,
    partitions: int | None = None,
    units: int = RESTOCK_UNITS,
    cap: int = STOCK_CAP,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fold every product's events; one row per event with ``in_stock`` and ``stock_after``.

    Restock rows have ``kind`` 0, their number as ``quantity`` and ``in_stock``
    true; order rows have ``kind`` 1.  Rows of ``orders`` with one ``order_id``
    are copies and count once.
    The ``carry`` columns of the orders travel through the fold, so callers
    need no join back on ``order_id`` afterwards.  ``partitions`` sets the
    number of range partitions; by default it grows with the events.
    """
    ship_library(orders.sparkSession)
    placed = place_events(stock_events(orders, products, restocks, carry), partitions)
    # At most two rows per partition.
    starts = F.broadcast(piece_starts(placed, units, cap))
    events = placed.join(starts, ["part", "product_id"], "left").sortWithinPartitions(*EVENT_ORDER)
    schema = StructType(EVENT_SCHEMA.fields + [StructField(c, orders.schema[c].dataType) for c in carry])
    folded = events.mapInPandas(lambda batches: _fold_batches(batches, units, cap, carry), schema)
    return folded.withColumn("registration_time", F.timestamp_micros("t_us"))


def allocate_stock(
    orders: DataFrame,
    products: DataFrame,
    restocks: DataFrame,
    partitions: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per order: ``order_id, product_id, registration_time, quantity, in_stock, stock_after``.

    ``carry`` names further order columns to keep on each row.
    """
    return (
        allocate_events(orders, products, restocks, partitions, carry=carry)
        .where(F.col("kind") == ORDER)
        .select("order_id", "product_id", "registration_time", "quantity", "in_stock", "stock_after", *carry)
    )


def last_stock(events: DataFrame) -> DataFrame:
    """``id, stock_quantity`` after the last event of each product that has any."""
    rule_order = F.struct("t_us", "kind", F.coalesce("order_id", F.lit(-1)), "stock_after")
    return events.groupBy(F.col("product_id").alias("id")).agg(F.max_by("stock_after", rule_order).cast("int").alias("stock_quantity"))


def stock_left(stock: DataFrame, events: DataFrame) -> DataFrame:
    """``id, stock_quantity`` of every product of ``stock`` after the folded ``events``."""
    left = last_stock(events).withColumnRenamed("stock_quantity", "left")
    return stock.join(left, "id", "left").select("id", F.coalesce("left", "stock_quantity").alias("stock_quantity"))


def opening_stock_needed(
    orders: DataFrame, products: DataFrame, restocks: DataFrame, partitions: int | None = None, units: int = RESTOCK_UNITS, cap: int = STOCK_CAP
) -> DataFrame:
    """``id, opening_stock, needed_stock``: the least opening stock that serves every order of a product.

    Let ``used`` be the units ordered so far less those restocked.  A product
    must open with the highest ``used`` of its orders.  After a restock the stock
    is at most ``cap``, so ``used`` may not rise by more than that from any
    restock to a later order; then no opening stock is enough and the need is
    null.  Both are running sums and extremes, taken in each range partition
    first and then over one row for each partition and product.
    """
    events = stock_events(orders, products.limit(0), restocks)
    placed = place_events(events, partitions)
    is_order, quantity = F.col("kind") == ORDER, F.col("quantity").cast("long")
    change = F.when(is_order, quantity).otherwise(-units * quantity)
    piece = Window.partitionBy("product_id", "part").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = placed.withColumn("used", F.sum(change).over(piece))
    lowest = used.withColumn("low", F.min(F.when(~is_order, F.col("used"))).over(piece))
    pieces = lowest.groupBy("product_id", "part").agg(
        F.sum(change).alias("total"),
        F.max(F.when(is_order, F.col("used"))).alias("most"),
        F.min("low").alias("low"),
        F.max(F.when(is_order, F.col("used") - F.col("low"))).alias("rise"),
    )
    earlier = Window.partitionBy("product_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    pieces = pieces.withColumn("low_before", F.min(F.col("before") + F.col("low")).over(earlier))
    most = F.col("before") + F.col("most")
    needs = pieces.groupBy(F.col("product_id").alias("id")).agg(
        F.greatest(F.max(most), F.lit(0)).alias("needed"),
        F.greatest(F.max("rise"), F.max(most - F.col("low_before"))).alias("rise"),
        F.max("most").isNotNull().alias("ordered"),
    )
    joined = products.select("id", F.col("stock_quantity").alias("opening_stock"), F.lit(True).alias("known")).join(needs, "id", "full")
    # One condition over both sides: a filter on the products alone would drop unknown ones before they are seen.
    unknown = F.raise_error(F.concat(F.lit("unknown product_id "), F.col("id").cast("string"))).cast("boolean")
    joined = joined.where(F.when(F.col("known").isNull() & F.col("ordered"), unknown).otherwise(F.col("known")))
    enough = F.coalesce(F.col("rise"), F.lit(0)) <= cap
    return joined.select("id", "opening_stock", F.when(enough, F.coalesce("needed", F.lit(0))).cast("long").alias("needed_stock"))


def closing_stock(
    orders: DataFrame,
    products: DataFrame,
    restocks: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Per product: ``id, opening_stock, restock_count, units_taken, closing_stock``."""
    events = allocate_events(orders, products, restocks, partitions)
    order_key = F.struct(F.col("t_us"), F.col("kind"), F.coalesce(F.col("order_id"), F.lit(-1)), F.col("stock_after"))
    per_product = events.groupBy("product_id").agg(
        F.sum(F.when(F.col("kind") == RESTOCK, F.col("quantity"))).alias("restock_count"),
        F.sum(F.when((F.col("kind") == ORDER) & F.col("in_stock"), F.col("quantity")).otherwise(0))
        .cast("long")
        .alias("units_taken"),
        F.max_by("stock_after", order_key).alias("last_stock"),
    )
    return (
        products.select(F.col("id"), F.col("stock_quantity").alias("opening_stock"))
        .join(per_product.withColumnRenamed("product_id", "id"), "id", "left")
        .select(
            "id",
            "opening_stock",
            F.coalesce("restock_count", F.lit(0)).cast("long").alias("restock_count"),
            F.coalesce("units_taken", F.lit(0)).cast("long").alias("units_taken"),
            F.coalesce("last_stock", "opening_stock").cast("int").alias("closing_stock"),
        )
    )


def stock_timeline(
    orders: DataFrame,
    products: DataFrame,
    restocks: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Per product and UTC hour with events: orders served and refused, units
    taken, restocks, and the stock left after the hour's last event.

    Grouping by (product, hour) spreads a busy product over many groups, and
    every measure combines partially before the shuffle.
    """
    events = allocate_events(orders, products, restocks, partitions)
    hour = F.substring(format_instant(F.col("registration_time")), 1, 13)
    is_order = F.col("kind") == ORDER
    last = F.struct(F.col("t_us"), F.col("kind"), F.coalesce(F.col("order_id"), F.lit(-1)), F.col("stock_after"))
    return events.groupBy("product_id", hour.alias("hour")).agg(
        F.count_if(is_order & F.col("in_stock")).alias("orders_served"),
        F.count_if(is_order & ~F.col("in_stock")).alias("orders_refused"),
        F.sum(F.when(is_order & F.col("in_stock"), F.col("quantity")).otherwise(0)).cast("long").alias("units_taken"),
        F.coalesce(F.sum(F.when(F.col("kind") == RESTOCK, F.col("quantity"))), F.lit(0)).alias("restocks"),
        F.max_by("stock_after", last).cast("int").alias("closing_stock"),
    )


def restock_coverage(
    orders: DataFrame, products: DataFrame, restocks: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Per product with refused orders: ``product_id, refused_orders, covered_orders``.

    A refused order is covered when some restock within the hour after it
    leaves at least its quantity in stock.  That hour is the rest of the order's
    own clock hour and the start of the next one, so the best restock of each
    is a running maximum over one product and clock hour.
    """
    hour_us = MICROS_PER_DAY // 24
    events = allocate_events(orders, products, restocks, partitions).where((F.col("kind") == RESTOCK) | ~F.col("in_stock"))
    restocked = F.when(F.col("kind") == RESTOCK, F.col("stock_after"))
    own = events.select("product_id", "kind", "quantity", "t_us", restocked.alias("same_hour"), F.lit(None).cast("int").alias("next_hour"))
    moved = events.where(F.col("kind") == RESTOCK).select(
        "product_id", "kind", "quantity", (F.col("t_us") - hour_us).alias("t_us"),
        F.lit(None).cast("int").alias("same_hour"), F.col("stock_after").alias("next_hour"),
    )
    hour = Window.partitionBy("product_id", F.floor(F.col("t_us") / hour_us))
    later = hour.orderBy(F.desc("t_us")).rangeBetween(Window.unboundedPreceding, -1)
    until = hour.orderBy("t_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.greatest(F.max("same_hour").over(later), F.max("next_hour").over(until))
    return (
        own.unionByName(moved)
        .withColumn("best", best)
        .where(F.col("kind") == ORDER)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("refused_orders"),
            F.count_if(F.col("best") >= F.col("quantity")).alias("covered_orders"),
        )
    )
