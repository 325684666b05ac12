"""Jobs that write tables: ingest, dimension loading, order processing, saved reports.

Each takes ``(spark, base_dir)`` and an optional output folder.  Without one,
the job writes under a fresh folder in the shared checkpoint area, so runs
never overwrite each other.  Every job returns a DataFrame read back from
what it wrote, so its result is what a later reader will see.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.columns import DEFAULT_LOOKBACK, MICROS_PER_DAY, format_instant, minute_label
from quoteflow.operators import lifecycle, reports
from quoteflow.operators.validity import valid_budgets, valid_orders
from quoteflow.plans import batch
from quoteflow.plans.batch import REPORT_AS_OF
from quoteflow.plans.order_service import run_order_service
from quoteflow.plans.report_sql import region_overview
from quoteflow.sources import hourly, ingest, logs, saved_reports
from quoteflow.sources.tables import read_dimensions, read_table, table_path
from quoteflow.workspace import new_work_dir, output_dir

MICROS_PER_HOUR = MICROS_PER_DAY // 24


def ingest_order_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean order table (one row per valid order) plus a quarantine of torn rows."""
    out = output_dir(spark, out_dir, "ingest-orders")
    raw = read_table(spark, base_dir, "order_log")
    return ingest.ingest_orders(spark, raw, f"{out}/orders", f"{out}/quarantine")


def ingest_budget_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean budget table (every valid row) plus a quarantine of torn rows."""
    out = output_dir(spark, out_dir, "ingest-budgets")
    raw = read_table(spark, base_dir, "budget_log")
    return ingest.ingest_budgets(spark, raw, f"{out}/budgets", f"{out}/quarantine")


def load_dimensions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, out_dir, "dimensions")
    dims = read_dimensions(spark, base_dir)
    return ingest.load_dimensions(
        spark, dims.consumers, dims.stores, dims.products, read_table(spark, base_dir, "neighborhoods"), out
    )


def log_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.log_quality_summary(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "budget_log"))


def csv_log_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid orders as a legacy text log and read them back."""
    out = output_dir(spark, out_dir, "text-log")
    logs.write_text_log(valid_orders(read_table(spark, base_dir, "order_log")), f"{out}/order_log")
    return logs.read_text_orders(spark, f"{out}/order_log")


def lay_out_logs_by_hour(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both logs with one folder for each UTC hour; ``table_name, utc_hour, row_count`` of what was written.

    The last-hour reports then read the files of two hours, however long the
    logs are.  ``utc_hour`` counts from 1970 and is null for rows without a time.
    """
    out = output_dir(spark, out_dir, "hourly-logs")
    counts = []
    for name in ("order_log", "budget_log"):
        path = table_path(out, name)
        hourly.write_by_hour(read_table(spark, base_dir, name), path)
        written = spark.read.schema(schemas.TABLES[name]).parquet(path)
        counts.append(written.groupBy(F.lit(name).alias("table_name"), hourly.HOUR).agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def quarantine_broken_lines(spark: SparkSession, log_path: str, out_dir: str | None = None) -> DataFrame:
    """Split an unkeyed text log into typed orders and a quarantine of broken lines; returns the quarantine.

    Writers that do not wait for each other can cut or join lines.  Every line
    ends up in exactly one of the two tables.
    """
    out = output_dir(spark, out_dir, "checked-lines")
    schema = schemas.UNKEYED_ORDER_LOG
    lines = logs.checked_lines(spark, log_path, schema)
    lines.where("problem IS NULL").select(*[f"row.{c}" for c in schema.fieldNames()]).write.mode("overwrite").parquet(f"{out}/orders")
    lines.where("problem IS NOT NULL").select("line", "problem").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema("line string, problem string").parquet(f"{out}/quarantine")


def append_budget_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, out_dir, "budget-batches")
    raw = read_table(spark, base_dir, "budget_log")
    return ingest.append_budget_batches(spark, raw, f"{out}/budgets", f"{out}/quarantine")


def process_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the budget log for the valid orders: nine columns, ``distance`` and ``reject_reason``."""
    out = output_dir(spark, out_dir, "processed-budgets")
    return _write_budget_log(batch.processed_budget_log(spark, base_dir), out)


def _write_budget_log(rows: DataFrame, out: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(f"{out}/budget_log")
    return rows.sparkSession.read.schema(schemas.PROCESSED_BUDGET_LOG).parquet(f"{out}/budget_log")


def process_unkeyed_orders(spark: SparkSession, base_dir: str, log_path: str, out_dir: str | None = None) -> DataFrame:
    """Write the budget log for a text log without order ids or answers, at ``log_path``.

    Orders are numbered by time and then by their other columns, and every
    order counts as accepted.  A copy cannot be told from a repeated order
    without an id, so every line counts.
    """
    out = output_dir(spark, out_dir, "processed-budgets")
    lines = logs.read_unkeyed_orders(spark, log_path)
    order = ["registration_time", "consumer_id", "store_id", "product_id", "quantity"]
    orders = batch.materialize(lifecycle.number_rows(lines, order, "order_id").withColumn("accepted", F.lit(True)))
    dims = read_dimensions(spark, base_dir)
    distances = batch.distances_of(spark, base_dir, dims)
    return _write_budget_log(lifecycle.process_orders(orders, dims, distances, read_table(spark, base_dir, "restocks")), out)


def split_by_outcome(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write approved and rejected quotes to two tables; return one row per order from both."""
    out = output_dir(spark, out_dir, "outcomes")
    decided_rows = batch.materialize(batch.processed_budget_log(spark, base_dir))
    approved, rejected = lifecycle.outcome_tables(decided_rows)
    approved.write.mode("overwrite").parquet(f"{out}/approved")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    both = spark.read.schema(schemas.PROCESSED_BUDGET_LOG).parquet(f"{out}/approved").unionByName(
        spark.read.schema(schemas.PROCESSED_BUDGET_LOG).parquet(f"{out}/rejected")
    )
    return both.select(F.col("id").alias("order_id"), "state", "reject_reason", "price")


def refresh_store_info(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the saved store report up to date, one day of the quote log after the other.

    ``batch_date``, ``store_id`` and the measures of report 3 over all rows up to
    that day.  A day's totals are those saved for the day before, merged with
    the day's own rows.  Days whose rows have not changed since are left alone,
    so a run reads only what is new.
    """
    out = output_dir(spark, out_dir, "store-report")
    ingest.append_budget_batches(spark, read_table(spark, base_dir, "budget_log"), f"{out}/budgets", f"{out}/quarantine")
    dims = read_dimensions(spark, base_dir)
    distances = batch.distances_of(spark, base_dir, dims)
    arrived, covered = (ingest.committed_days(spark, f"{out}/{name}") for name in ("budgets", "totals"))
    saved, changed = None, False
    for day in sorted(arrived):
        path = f"{out}/totals/days/batch_date={day}"
        # Totals run on from day to day, so a late change reaches all later days.
        changed = changed or covered.get(day) != arrived[day]
        if changed:
            totals = reports.store_totals(ingest.read_batches(spark, f"{out}/budgets", day), dims.consumers, dims.stores, distances)
            if saved:
                totals = reports.merge_store_totals(spark.read.parquet(saved).unionByName(totals))
            totals.write.mode("overwrite").parquet(path)
            ingest.commit_day(spark, f"{out}/totals", day, arrived[day])
        saved = path
    if saved is None:
        empty = reports.store_totals(spark.createDataFrame([], schemas.BUDGET_LOG), dims.consumers, dims.stores, distances)
        return reports.store_report(empty.withColumn("batch_date", F.lit(None).cast("date")), "batch_date")
    return reports.store_report(spark.read.parquet(f"{out}/totals/days"), "batch_date")


# ---- the five reports ---------------------------------------------------------


def compute_reports(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> dict[str, DataFrame]:
    """The five reports, by name."""
    return {
        "orders_per_minute_last_hour": batch.orders_per_minute_last_hour(spark, base_dir, as_of, lookback),
        "budgets_per_minute_last_hour": batch.budgets_per_minute_last_hour(spark, base_dir, as_of, lookback),
        "store_info": batch.store_info(spark, base_dir),
        "products_out_of_stock_last_hour": batch.products_out_of_stock_last_hour(spark, base_dir, as_of, lookback),
        "regions_most_orders_last_hour": batch.regions_most_orders_last_hour(spark, base_dir, as_of, lookback),
    }


def build_reports(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
    fmt: str = "parquet",
) -> DataFrame:
    """Compute and save the five reports; ``report_name, row_count`` of each saved report.

    ``fmt`` is ``parquet`` or ``csv`` (text with a header line).
    """
    out = output_dir(spark, out_dir, "reports")
    saved_reports.write_reports(compute_reports(spark, base_dir, as_of, lookback), out, fmt)
    counts = [
        saved_reports.read_report(spark, out, name, fmt)
        .groupBy()
        .count()
        .select(F.lit(name).alias("report_name"), F.col("count").alias("row_count"))
        for name in saved_reports.REPORT_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def dashboard_order_series(spark: SparkSession, base_dir: str, reports_dir: str | None = None) -> DataFrame:
    """One order count per minute from the saved report 1 (saved first when no folder is given)."""
    name = "orders_per_minute_last_hour"
    if not reports_dir:
        reports_dir = new_work_dir(spark, "reports")
        saved_reports.write_reports({name: batch.orders_per_minute_last_hour(spark, base_dir)}, reports_dir)
    return reports.merge_order_counts(saved_reports.read_report(spark, reports_dir, name))


def dashboard_budget_series(spark: SparkSession, base_dir: str, reports_dir: str | None = None) -> DataFrame:
    """One count column per state for each minute of the saved report 2."""
    name = "budgets_per_minute_last_hour"
    if not reports_dir:
        reports_dir = new_work_dir(spark, "reports")
        saved_reports.write_reports({name: batch.budgets_per_minute_last_hour(spark, base_dir)}, reports_dir)
    return reports.budget_series(saved_reports.read_report(spark, reports_dir, name))


TEXT_REPORT_COLUMNS = [
    "report_name", "minute", "state", "store_id", "product_id", "region", "order_count", "budget_count",
    "out_of_stock_count", "total_budgets", "approved_budgets", "rejected_cancelled_budgets", "total_revenue",
    "avg_time_between_orders", "max_distance", "avg_distance", "min_distance",
]


def saved_reports_text_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the five reports as text and return their rows as read back, in one table."""
    out = output_dir(spark, out_dir, "text-reports")
    saved_reports.write_reports(compute_reports(spark, base_dir), out, "csv")
    saved = [df.withColumn("report_name", F.lit(name)) for name, df in saved_reports.read_reports(spark, out, "csv").items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), saved).select(*TEXT_REPORT_COLUMNS)


def merge_hourly_budget_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save report 2 for every hour of the quote log and merge the saved counts into one history.

    A report covers the hour up to and including its full hour, so the first
    minute of an hour can be split between two.  Running again replaces the
    reports of the hours found.
    """
    out = output_dir(spark, out_dir, "hourly-reports")
    budgets = valid_budgets(read_table(spark, base_dir, "budget_log"))
    last_us = F.unix_micros("registration_time") - 1
    as_of = F.timestamp_micros(last_us - F.pmod(last_us, F.lit(MICROS_PER_HOUR)) + MICROS_PER_HOUR)
    counts = budgets.groupBy(
        F.substring(format_instant(as_of), 1, 13).alias("as_of"), minute_label("registration_time").alias("minute"), "state"
    ).agg(F.count(F.lit(1)).alias("budget_count"))
    writer = counts.repartition("as_of").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("as_of").parquet(f"{out}/budgets_per_minute")
    schema = saved_reports.REPORT_SCHEMAS["budgets_per_minute_last_hour"]
    return reports.merge_budget_counts(spark.read.schema(schema).parquet(f"{out}/budgets_per_minute"))
