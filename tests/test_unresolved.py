"""Orders that cannot be priced are reported with every reason, and pricing fails on them."""

import datetime as dt
from decimal import Decimal

import pytest

from quoteflow import schemas
from quoteflow.operators import enrich, graph
from quoteflow.sources.tables import Dimensions

T = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def world(spark):
    # A made-up city of two parts: A-B-C on the chain, and an island D that a
    # repeated position name cuts off (positions 3 and 4 are both "D").
    neighborhoods = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], schemas.NEIGHBORHOODS)
    island = spark.createDataFrame([(10, "D"), (11, "D")], schemas.NEIGHBORHOODS)
    neighborhoods = neighborhoods.unionByName(island)
    links = spark.createDataFrame([], schemas.NEIGHBORHOOD_LINKS)
    consumers = spark.createDataFrame(
        [(1, "a", "b", dt.date(1990, 1, 1), "A"), (2, "c", "d", dt.date(1990, 1, 1), "Nowhere"),
         (3, "e", "f", dt.date(1990, 1, 1), "D")],
        schemas.CONSUMERS,
    )
    stores = spark.createDataFrame([(1, "X", "S", "C", Decimal("0.2"))], schemas.STORES)
    products = spark.createDataFrame([(1, "p", Decimal("2.00"), Decimal("1.000"), 10)], schemas.PRODUCTS)
    dims = Dimensions(consumers, stores, products)
    return neighborhoods, dims, graph.store_distances(neighborhoods, links, stores)


def orders(spark, rows):
    return spark.createDataFrame([(i + 1, c, s, p, 1, T, True) for i, (c, s, p) in enumerate(rows)], schemas.ORDER_LOG)


def test_every_problem_is_reported(spark, world):
    neighborhoods, dims, distances = world
    batch = orders(spark, [(1, 1, 1), (9, 1, 1), (1, 7, 5), (2, 1, 1), (3, 1, 1)])
    got = sorted(tuple(r) for r in enrich.unresolved_orders(batch, dims, neighborhoods, distances).collect())
    assert got == [
        (2, "unknown_consumer", "9"),
        (3, "unknown_product", "5"),
        (3, "unknown_store", "7"),
        (4, "unknown_neighborhood", "Nowhere"),
        (5, "no_path", None),
    ]


def test_each_unknown_place_is_named_once(spark, world):
    neighborhoods, dims, distances = world
    stores = spark.createDataFrame(
        [(1, "X", "S", "C", Decimal("0.2")), (2, "Y", "S", "Nowhere", Decimal("0.2")), (3, "Z", "S", "Elsewhere", Decimal("0.2"))],
        schemas.STORES,
    )
    dims = Dimensions(dims.consumers, stores, dims.products)
    batch = orders(spark, [(2, 2, 1), (2, 3, 1), (1, 3, 1)])
    got = sorted(tuple(r) for r in enrich.unresolved_orders(batch, dims, neighborhoods, distances).collect())
    assert got == [
        (1, "unknown_neighborhood", "Nowhere"),
        (2, "unknown_neighborhood", "Elsewhere"),
        (2, "unknown_neighborhood", "Nowhere"),
        (3, "unknown_neighborhood", "Elsewhere"),
    ]


def test_clean_orders_give_no_rows(spark, world):
    neighborhoods, dims, distances = world
    assert enrich.unresolved_orders(orders(spark, [(1, 1, 1)]), dims, neighborhoods, distances).count() == 0
