"""Logs laid out by UTC hour, so that a report on recent hours opens only their files.

A log table may lie in folders named ``utc_hour=<hours since 1970>``.  Readers of
a time range turn its bounds into a filter on these folders; for a table that is
not laid out so, the bounds still reach the statistics of its Parquet files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.columns import MICROS_PER_DAY, epoch_micros, in_trailing_range, micros
from quoteflow.sources.tables import table_path

HOUR = "utc_hour"
MICROS_PER_HOUR = MICROS_PER_DAY // 24


def utc_hour(t: Column | str) -> Column:
    """Whole hours from 1970-01-01 00:00 UTC to instant ``t``."""
    us = micros(t)
    return ((us - F.pmod(us, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")


def write_by_hour(log: DataFrame, path: str) -> None:
    """Write a log into one folder for each hour of ``registration_time``; rows without one get a folder of their own.

    Rows are dealt out by time, so a crowded hour is written by several tasks.
    """
    hours = log.withColumn(HOUR, utc_hour("registration_time"))
    hours.repartitionByRange(HOUR, "registration_time").write.mode("overwrite").partitionBy(HOUR).parquet(path)


def read_recent(
    spark: SparkSession, base_dir: str, name: str, as_of: str | dt.datetime, lookback: dt.timedelta | None
) -> DataFrame:
    """Rows of a log with ``as_of - lookback < registration_time <= as_of``; all rows without ``lookback``."""
    log = spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))
    if HOUR in log.columns and lookback is not None:
        last = epoch_micros(as_of)
        first = last - int(lookback / dt.timedelta(microseconds=1))
        log = log.where(F.col(HOUR).between(first // MICROS_PER_HOUR, last // MICROS_PER_HOUR))
    return log.where(in_trailing_range("registration_time", as_of, lookback)).select(*schemas.TABLES[name].fieldNames())
