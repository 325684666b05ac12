"""Saving the five reports and loading them back.

Reports are written one folder per report, overwriting the previous run, as
Parquet (the default) or as comma-separated text with a header line, the
layout the dashboard's older readers expect.  Readers always declare the
report schemas, so both formats load with the saved types and an empty report
still loads with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quoteflow import schemas
from quoteflow.sources.logs import TEXT_OPTIONS

REPORT_SCHEMAS: dict[str, StructType] = {
    "orders_per_minute_last_hour": StructType(
        [StructField("minute", StringType()), StructField("order_count", LongType())]
    ),
    "budgets_per_minute_last_hour": StructType(
        [StructField("minute", StringType()), StructField("state", StringType()), StructField("budget_count", LongType())]
    ),
    "store_info": StructType(
        [
            StructField("store_id", LongType()),
            StructField("total_budgets", LongType()),
            StructField("approved_budgets", LongType()),
            StructField("rejected_cancelled_budgets", LongType()),
            StructField("total_revenue", DecimalType(schemas.REVENUE.precision, schemas.REVENUE.scale)),
            StructField("avg_time_between_orders", DoubleType()),
            StructField("max_distance", IntegerType()),
            StructField("avg_distance", DoubleType()),
            StructField("min_distance", IntegerType()),
        ]
    ),
    "products_out_of_stock_last_hour": StructType(
        [StructField("product_id", LongType()), StructField("out_of_stock_count", LongType())]
    ),
    "regions_most_orders_last_hour": StructType(
        [StructField("region", StringType()), StructField("order_count", LongType())]
    ),
}

REPORT_NAMES = list(REPORT_SCHEMAS)


# Text comes back exactly: outer spaces, quotes and line breaks included.
REPORT_TEXT_OPTIONS = TEXT_OPTIONS | {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stands for a quoted empty field while reading; otherwise Spark reads it as null.
EMPTY_TEXT = "\x00empty\x00"


def report_path(reports_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{reports_dir.rstrip('/')}/{name}{'.csv' if fmt == 'csv' else ''}"


FORMATS = ("parquet", "csv")


def write_reports(reports: dict[str, DataFrame], reports_dir: str, fmt: str = "parquet") -> None:
    """Overwrite ``<reports_dir>/<name>`` (text: ``<name>.csv``) with each report."""
    if fmt not in FORMATS:
        raise ValueError(f"report format must be one of {FORMATS}, not {fmt!r}")
    for name, df in reports.items():
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(**REPORT_TEXT_OPTIONS).csv(report_path(reports_dir, name, fmt))
        else:
            writer.parquet(report_path(reports_dir, name))


def read_report(spark: SparkSession, reports_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(REPORT_SCHEMAS[name])
    if fmt == "csv":
        text = reader.options(**REPORT_TEXT_OPTIONS).option("emptyValue", EMPTY_TEXT).csv(report_path(reports_dir, name, fmt))
        strings = [f.name for f in text.schema if isinstance(f.dataType, StringType)]
        return text.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in strings})
    return reader.parquet(report_path(reports_dir, name))


def read_reports(spark: SparkSession, reports_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five saved reports, by name."""
    return {name: read_report(spark, reports_dir, name, fmt) for name in REPORT_NAMES}
