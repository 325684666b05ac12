"""Minute labels and log instants equal Python's UTC formatting for any instant."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions.columns import format_instant, in_trailing_range, minute_label, utc_date

instants = st.datetimes(
    min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31), timezones=st.just(dt.timezone.utc)
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(instants, min_size=1, max_size=60))
def test_labels_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    got = df.select(minute_label("t"), format_instant("t"), utc_date("t")).collect()
    for value, row in zip(values, got):
        assert row[0] == value.strftime("%Y-%m-%d %H:%M")
        assert row[1] == value.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert row[2] == value.date()


def test_trailing_range_bounds(spark):
    as_of = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    edges = [as_of - hour, as_of - hour + dt.timedelta(microseconds=1), as_of, as_of + dt.timedelta(microseconds=1)]
    df = spark.createDataFrame([(v,) for v in edges], "t timestamp")
    kept = df.where(in_trailing_range(F.col("t"), as_of, hour)).select(F.unix_micros("t").alias("us")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert sorted(r.us for r in kept) == [(v - epoch) // dt.timedelta(microseconds=1) for v in edges[1:3]]
