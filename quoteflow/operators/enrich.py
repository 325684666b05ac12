"""Attach dimension rows and hop distances to orders and budget rows.

Lookups are equi-joins; Spark picks broadcast or sort-merge joins from table
sizes at run time (adaptive execution), and splits skewed keys such as one
very popular product.  Strict variants use left joins followed by a guard that
fails the job naming the first unmatched key, so a missing dimension row can
never drop an order silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.graph import vertices
from quoteflow.operators.hub_labels import is_labels, pair_distances
from quoteflow.sources.tables import Dimensions

ENRICHED_COLUMNS = [
    "order_id",
    "consumer_id",
    "store_id",
    "product_id",
    "quantity",
    "registration_time",
    "accepted",
    "consumer_neighborhood",
    "store_neighborhood",
    "weight_rate",
    "unit_price",
    "weight",
]


def fail_when(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Keep ``df`` unchanged, but fail the job on the first row where ``condition`` holds.

    The check is a filter, so column pruning can never remove it.
    """
    return df.where(F.when(condition, F.raise_error(message)).isNull())


def consumer_places(consumers: DataFrame) -> DataFrame:
    return consumers.select(F.col("id").alias("consumer_id"), F.col("neighborhood").alias("consumer_neighborhood"))


def store_places(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("id").alias("store_id"),
        F.col("neighborhood").alias("store_neighborhood"),
        "weight_rate",
    )


def product_facts(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"),
        F.col("price").alias("unit_price"),
        "weight",
        F.lit(True).alias("_product_found"),
    )


def enrich_orders(orders: DataFrame, dims: Dimensions, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Each order with its consumer's and store's neighborhoods, the store's rate,
    and the product's unit price and weight.

    Lenient (default): orders with an unknown id are left out.  Strict: the job
    fails naming the unknown id.  ``keep`` names further order columns to carry.
    """
    how = "left" if strict else "inner"
    joined = (
        orders.join(consumer_places(dims.consumers), "consumer_id", how)
        .join(store_places(dims.stores), "store_id", how)
        .join(product_facts(dims.products), "product_id", how)
    )
    if strict:
        joined = fail_when(
            joined,
            F.col("consumer_neighborhood").isNull(),
            F.concat(F.lit("unknown consumer_id "), F.col("consumer_id").cast("string")),
        )
        joined = fail_when(
            joined,
            F.col("store_neighborhood").isNull(),
            F.concat(F.lit("unknown store_id "), F.col("store_id").cast("string")),
        )
        joined = fail_when(
            joined,
            F.col("_product_found").isNull(),
            F.concat(F.lit("unknown product_id "), F.col("product_id").cast("string")),
        )
    return joined.select(*ENRICHED_COLUMNS, *keep)


def attach_distance(
    df: DataFrame,
    distances: DataFrame,
    consumer_col: str = "consumer_neighborhood",
    store_col: str = "store_neighborhood",
) -> DataFrame:
    """Add ``distance`` from the store's to the consumer's neighborhood.

    ``distances`` is a distance table or, for cities too large for one, hub
    labels; with labels, only the pairs of places that occur are looked up.
    Fails the job naming the pair when there is no distance for it: a name
    that is no neighborhood, or two neighborhoods with no path between them.
    """
    if is_labels(distances):
        pairs = df.select(F.col(store_col).alias("src"), F.col(consumer_col).alias("dst")).distinct()
        distances = pair_distances(pairs, distances)
    lookup = distances.select(
        F.col("src").alias(store_col), F.col("dst").alias(consumer_col), F.col("distance")
    )
    joined = df.join(lookup, [store_col, consumer_col], "left")
    return fail_when(
        joined,
        F.col("distance").isNull(),
        F.concat(
            F.lit("no distance from store neighborhood '"),
            F.col(store_col),
            F.lit("' to consumer neighborhood '"),
            F.col(consumer_col),
            F.lit("'"),
        ),
    )


def order_distances(orders: DataFrame, dims: Dimensions, distances: DataFrame) -> DataFrame:
    """``order_id, consumer_neighborhood, store_neighborhood, distance``; strict."""
    places = (
        orders.select("order_id", "consumer_id", "store_id")
        .join(consumer_places(dims.consumers), "consumer_id", "left")
        .join(store_places(dims.stores).drop("weight_rate"), "store_id", "left")
    )
    places = fail_when(
        places,
        F.col("consumer_neighborhood").isNull(),
        F.concat(F.lit("unknown consumer_id "), F.col("consumer_id").cast("string")),
    )
    places = fail_when(
        places,
        F.col("store_neighborhood").isNull(),
        F.concat(F.lit("unknown store_id "), F.col("store_id").cast("string")),
    )
    return attach_distance(places, distances).select(
        "order_id", "consumer_neighborhood", "store_neighborhood", "distance"
    )


def budgets_with_distance(
    budgets: DataFrame, consumers: DataFrame, stores: DataFrame, distances: DataFrame
) -> DataFrame:
    """The budget rows with ``distance`` added from their consumer, store and the graph; strict.

    Both rows of a quote share consumer and store, so they get the same distance.
    """
    columns = budgets.columns
    places = budgets.join(consumer_places(consumers), "consumer_id", "left").join(
        store_places(stores).drop("weight_rate"), "store_id", "left"
    )
    places = fail_when(
        places,
        F.col("consumer_neighborhood").isNull(),
        F.concat(F.lit("unknown consumer_id "), F.col("consumer_id").cast("string")),
    )
    places = fail_when(
        places,
        F.col("store_neighborhood").isNull(),
        F.concat(F.lit("unknown store_id "), F.col("store_id").cast("string")),
    )
    return attach_distance(places, distances).select(*columns, "distance")


def unresolved_orders(
    orders: DataFrame, dims: Dimensions, neighborhoods: DataFrame, distances: DataFrame
) -> DataFrame:
    """Every reason an order cannot be priced: ``order_id, problem, key_value``.

    Problems: ``unknown_consumer``, ``unknown_store``, ``unknown_product`` (no
    dimension row), ``unknown_neighborhood`` (the consumer's or the store's
    neighborhood is not a vertex; one row for each such name) and ``no_path``.  Clean input gives no rows.
    ``distances`` must cover every store neighborhood (see ``store_distances``).
    """
    names = vertices(neighborhoods)
    known_consumer = names.select(F.col("name").alias("consumer_neighborhood"), F.lit(True).alias("_c_vertex"))
    known_store = names.select(F.col("name").alias("store_neighborhood"), F.lit(True).alias("_s_vertex"))
    lookup = distances.select(
        F.col("src").alias("store_neighborhood"),
        F.col("dst").alias("consumer_neighborhood"),
        F.lit(True).alias("_path"),
    )
    checked = (
        orders.select("order_id", "consumer_id", "store_id", "product_id")
        .join(consumer_places(dims.consumers), "consumer_id", "left")
        .join(store_places(dims.stores).drop("weight_rate"), "store_id", "left")
        .join(product_facts(dims.products).select("product_id", "_product_found"), "product_id", "left")
        .join(known_consumer, "consumer_neighborhood", "left")
        .join(known_store, "store_neighborhood", "left")
        .join(lookup, ["store_neighborhood", "consumer_neighborhood"], "left")
    )
    c_nb, s_nb = F.col("consumer_neighborhood"), F.col("store_neighborhood")
    c_vertex = F.col("_c_vertex").isNotNull()
    s_vertex = F.col("_s_vertex").isNotNull()

    def problem(name: str, when: Column, key: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("problem"), key.cast("string").alias("key_value")))

    problems = F.array(
        problem("unknown_consumer", c_nb.isNull(), F.col("consumer_id")),
        problem("unknown_store", s_nb.isNull(), F.col("store_id")),
        problem("unknown_product", F.col("_product_found").isNull(), F.col("product_id")),
        problem("unknown_neighborhood", c_nb.isNotNull() & ~c_vertex, c_nb),
        # One problem when both places have the same unknown name.
        problem("unknown_neighborhood", s_nb.isNotNull() & ~s_vertex & ~s_nb.eqNullSafe(c_nb), s_nb),
        problem("no_path", c_vertex & s_vertex & F.col("_path").isNull(), F.lit(None)),
    )
    return (
        checked.select("order_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select("order_id", "p.problem", "p.key_value")
    )
