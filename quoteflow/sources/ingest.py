"""Ingest jobs: raw logs and dimension tables into clean, typed tables.

* Torn log rows (a null in any field) go, unchanged, to a quarantine table.
* The order log drops re-sent copies; the budget log keeps every valid row.
* Dimension tables are checked (keys, references, required values) before
  anything is written; a failed check names the table, column and value.
* Batches of the budget log are appended idempotently, one day at a time.
* A batch of raw orders is merged into the clean table: unseen orders are
  inserted, re-sent copies ignored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quoteflow import schemas
from quoteflow.functions.columns import instant, utc_date
from quoteflow.operators.graph import vertices
from quoteflow.operators.validity import (
    all_present,
    any_missing,
    torn_budgets,
    torn_orders,
    valid_budgets,
    valid_orders,
)
from quoteflow.workspace import checkpoint_root


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def ingest_orders(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the valid, deduplicated orders and the quarantined torn rows; return the clean table."""
    _write(torn_orders(raw), quarantine_path)
    _write(valid_orders(raw), clean_path)
    return spark.read.schema(schemas.ORDER_LOG).parquet(clean_path)


def ingest_budgets(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the valid budget rows (repeats kept) and the torn rows; return the clean table."""
    _write(torn_budgets(raw), quarantine_path)
    _write(valid_budgets(raw), clean_path)
    return spark.read.schema(schemas.BUDGET_LOG).parquet(clean_path)


# ---- dimensions --------------------------------------------------------------


class DimensionCheckError(ValueError):
    """A dimension table failed a key, reference or required-value check."""


def dimension_violations(
    consumers: DataFrame, stores: DataFrame, products: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Every failed check as ``table_name, column_name, value, problem``."""
    names = vertices(neighborhoods)

    def row(table: str, column: str, value, problem: str):
        return [
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            value.cast("string").alias("value"),
            F.lit(problem).alias("problem"),
        ]

    parts = []
    for table, df in (("consumers", consumers), ("stores", stores), ("products", products)):
        parts.append(df.where(F.col("id").isNull()).select(*row(table, "id", F.lit(None), "null key")))
        parts.append(
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .count()
            .where(F.col("count") > 1)
            .select(*row(table, "id", F.col("id"), "repeated key"))
        )
    for table, df in (("consumers", consumers), ("stores", stores)):
        parts.append(
            df.join(names.withColumnRenamed("name", "neighborhood"), "neighborhood", "left_anti").select(
                *row(table, "neighborhood", F.col("neighborhood"), "unknown neighborhood")
            )
        )
    required = (("stores", stores, ["weight_rate"]), ("products", products, ["price", "weight", "stock_quantity"]))
    for table, df, columns in required:
        for column in columns:
            parts.append(
                df.where(F.col(column).isNull()).select(*row(table, column, F.col("id"), "missing value for id"))
            )
    return reduce(DataFrame.unionByName, parts)


def write_dimensions(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Overwrite ``<out_dir>/<name>`` with each dimension table, in its declared column order."""
    for name, df in tables.items():
        _write(df.select(*schemas.TABLES[name].fieldNames()), f"{out_dir}/{name}")


def load_dimensions(
    spark: SparkSession,
    consumers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    neighborhoods: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Check the three dimension tables, then write them; ``table_name, row_count`` per table.

    Nothing is written when a check fails.
    """
    first = dimension_violations(consumers, stores, products, neighborhoods).limit(1).collect()
    if first:
        v = first[0]
        raise DimensionCheckError(f"{v['table_name']}.{v['column_name']} = {v['value']!r}: {v['problem']}")
    tables = {"consumers": consumers, "stores": stores, "products": products}
    write_dimensions(tables, out_dir)
    counts = [
        spark.read.schema(schemas.TABLES[name])
        .parquet(f"{out_dir}/{name}")
        .groupBy()
        .count()
        .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


# ---- quality -----------------------------------------------------------------


def log_quality(raw: DataFrame, table_name: str, columns: list[str], copy_key: list[str]) -> DataFrame:
    """One row: ``table_name, rows_read, torn_rows, valid_rows, repeated_rows``.

    Valid rows are grouped by ``copy_key``; every row past the first of a group
    is a repeat.  Torn rows all fall into one group, so the first aggregation
    already shrinks the data to one row per distinct valid key.
    """
    torn = any_missing(columns)
    per_key = raw.groupBy(
        torn.alias("torn"), *[F.when(~torn, F.col(c)).alias(c) for c in copy_key]
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(F.col("torn"), F.col("n")).otherwise(0)).alias("torn_rows"),
        F.sum(F.when(~F.col("torn"), F.col("n")).otherwise(0)).alias("valid_rows"),
        F.sum(F.when(~F.col("torn"), F.col("n") - 1).otherwise(0)).alias("repeated_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_read", "torn_rows", "valid_rows", "repeated_rows")],
    )


def log_quality_summary(orders_raw: DataFrame, budgets_raw: DataFrame) -> DataFrame:
    return log_quality(orders_raw, "order_log", schemas.ORDER_COLUMNS, ["order_id"]).unionByName(
        log_quality(budgets_raw, "budget_log", schemas.BUDGET_COLUMNS, schemas.BUDGET_COLUMNS)
    )


# ---- idempotent daily appends ----------------------------------------------------


def append_budget_batches(
    spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the budget log to ``table_path`` one UTC day of ``creation_date`` at a time.

    ``raw`` is the whole log so far.  Each day lands in its own ``batch_date``
    partition.  Once it is written, its number of rows and a hash of their
    content are recorded; a later run writes only the days for which these have
    changed.  A run after a stop therefore resumes where it stopped, and rows
    that arrive for an old day are added.  Torn rows go to the quarantine table.
    """
    _write(torn_budgets(raw), quarantine_path)
    rows = valid_budgets(raw).withColumn("batch_date", utc_date("creation_date"))
    content = F.sum(F.xxhash64(*schemas.BUDGET_COLUMNS).cast("decimal(38,0)")).cast("string")
    days = rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"), content.alias("content")).orderBy("batch_date").collect()
    done = committed_days(spark, table_path)
    for day, row_count, digest in days:
        if done.get(day) == (row_count, digest):
            continue
        start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        # Literal bounds on the column itself reach the Parquet scan, so each
        # day reads only the row groups that can hold it.
        in_day = (F.col("creation_date") >= instant(start)) & (
            F.col("creation_date") < instant(start + dt.timedelta(days=1))
        )
        _replace_day(rows.where(in_day), f"{table_path}/data")
        commit_day(spark, table_path, day, (row_count, digest))
    return read_batches(spark, table_path)


COMMITTED_DAYS = "row_count long, content string, batch_date date"


def _replace_day(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)


def commit_day(spark: SparkSession, table_path: str, day: dt.date, content: tuple[int, str]) -> None:
    """Record that the table at ``table_path`` covers a day's rows, known by their number and a hash."""
    _replace_day(spark.createDataFrame([(*content, day)], COMMITTED_DAYS), f"{table_path}/committed_days")


def committed_days(spark: SparkSession, table_path: str) -> dict[dt.date, tuple[int, str]]:
    """The days that a table covers, with the number and hash of their rows."""
    try:
        rows = spark.read.schema(COMMITTED_DAYS).parquet(f"{table_path}/committed_days").collect()
    except AnalysisException:
        return {}
    return {r["batch_date"]: (r["row_count"], r["content"]) for r in rows}


def read_batches(spark: SparkSession, table_path: str, day: dt.date | None = None) -> DataFrame:
    """The appended rows, of all days or of one."""
    schema = StructType(schemas.BUDGET_LOG.fields + [StructField("batch_date", DateType())])
    rows = spark.read.schema(schema).parquet(f"{table_path}/data")
    return (rows if day is None else rows.where(F.col("batch_date") == F.lit(day))).select(*schemas.BUDGET_COLUMNS)


# ---- merging a batch of raw orders ---------------------------------------------


def merge_order_batch(
    spark: SparkSession, batch: DataFrame, table_path: str, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Insert the batch's unseen valid orders into the clean table at ``table_path``.

    Torn batch rows go to the quarantine table, into the folder of ``batch_id``,
    which they replace; re-sent copies and orders already in the table are
    ignored.  Merging a batch twice therefore changes nothing.  Order ids rise
    with arrival, so only table rows with an id at least the batch's smallest
    can match: that bound is pushed down to the Parquet scan of the table, which
    skips older row groups.
    """
    _write(torn_orders(batch), f"{quarantine_path}/batch_id={batch_id}")
    incoming = valid_orders(batch)
    low = batch.where(all_present(schemas.ORDER_COLUMNS)).agg(F.min("order_id")).collect()[0][0]
    if low is None:
        return spark.read.schema(schemas.ORDER_LOG).parquet(table_path)
    existing = spark.read.schema(schemas.ORDER_LOG).parquet(table_path).where(F.col("order_id") >= F.lit(low))
    unseen = incoming.join(existing.select("order_id"), "order_id", "left_anti").select(*schemas.ORDER_COLUMNS)
    # The new rows are computed from the table itself, so they are fixed in
    # the checkpoint folder before the table is appended to.
    checkpoint_root(spark)
    _write(unseen.checkpoint(eager=True), table_path, mode="append")
    return spark.read.schema(schemas.ORDER_LOG).parquet(table_path)
