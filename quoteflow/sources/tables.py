"""Readers for the delivery tables, always with declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Column selection and filters applied later reach the Parquet scan, so a report
that needs two columns reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quoteflow import schemas
from quoteflow.workspace import shuffled_if_long


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema, without the columns of its folders."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.fieldNames())


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def read_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "budget_log")


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables pricing needs."""

    consumers: DataFrame
    stores: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class CityMap:
    """The raw inputs of the city graph."""

    neighborhoods: DataFrame
    links: DataFrame


def read_lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table to look keys up in.  A long one is never broadcast: in memory it is many times its file's size."""
    table = read_table(spark, base_dir, name)
    return shuffled_if_long(table, table.count())


def read_dimensions(spark: SparkSession, base_dir: str) -> Dimensions:
    return Dimensions(
        consumers=read_lookup(spark, base_dir, "consumers"),
        stores=read_lookup(spark, base_dir, "stores"),
        products=read_lookup(spark, base_dir, "products"),
    )


def read_city(spark: SparkSession, base_dir: str) -> CityMap:
    return CityMap(
        neighborhoods=read_table(spark, base_dir, "neighborhoods"),
        links=read_table(spark, base_dir, "neighborhood_links"),
    )
