"""Text logs, dimension checks, saved reports, daily appends and merges."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from quoteflow import schemas
from quoteflow.plans import jobs
from quoteflow.sources import ingest, saved_reports
from quoteflow.sources.tables import read_table


def test_failed_dimension_check_writes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stores = read_table(spark, folder, "stores")
    # A made-up store in a neighborhood that does not exist.
    bad = stores.unionByName(
        spark.createDataFrame([(999, "X", "Nowhere Store", "Atlantis", Decimal("0.2"))], schemas.STORES)
    )
    out = tempfile.mkdtemp(prefix="dims-")
    with pytest.raises(ingest.DimensionCheckError, match="stores.neighborhood = 'Atlantis'"):
        ingest.load_dimensions(
            spark,
            read_table(spark, folder, "consumers"),
            bad,
            read_table(spark, folder, "products"),
            read_table(spark, folder, "neighborhoods"),
            out,
        )
    assert os.listdir(out) == []


def test_empty_logs_give_empty_reports_with_schemas(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in schemas.TABLES:
        df = read_table(spark, source, name)
        if name in ("order_log", "budget_log"):
            df = df.limit(0)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="reports-")
    counts = {r.report_name: r.row_count for r in jobs.build_reports(spark, folder, out).collect()}
    assert counts == {name: 0 for name in saved_reports.REPORT_NAMES}
    for name, df in saved_reports.read_reports(spark, out).items():
        assert df.schema == saved_reports.REPORT_SCHEMAS[name]


def test_saved_reports_read_back_equal(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="reports-")
    jobs.build_reports(spark, folder, out).collect()
    from quoteflow.plans import batch

    saved = saved_reports.read_report(spark, out, "store_info")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, batch.store_info(spark, folder).collect()))


def test_daily_appends_are_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="batches-")
    first = jobs.append_budget_batches(spark, folder, out).count()
    raw = read_table(spark, folder, "budget_log")
    # Re-running every day, as after a stop, must not add a second copy.
    again = ingest.append_budget_batches(spark, raw, f"{out}/budgets", f"{out}/quarantine").count()
    assert first == again == ingest.valid_budgets(raw).count()


def test_rows_for_an_old_day_are_appended_once(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "budget_log")
    out = tempfile.mkdtemp(prefix="batches-")
    for part in (raw.where("id % 3 > 0"), raw, raw):
        got = ingest.append_budget_batches(spark, part, f"{out}/budgets", f"{out}/quarantine")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ingest.valid_budgets(part).collect()))
    assert spark.read.parquet(f"{out}/quarantine").count() == ingest.torn_budgets(raw).count() > 0


def test_merge_twice_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, folder, "order_log")
    out = tempfile.mkdtemp(prefix="merge-")
    early = raw.where(raw.registration_time < dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc))
    ingest.valid_orders(early).write.parquet(f"{out}/orders")
    once = ingest.merge_order_batch(spark, raw, f"{out}/orders", f"{out}/quarantine", "a").count()
    torn = spark.read.parquet(f"{out}/quarantine").count()
    twice = ingest.merge_order_batch(spark, raw, f"{out}/orders", f"{out}/quarantine", "a").count()
    assert once == twice == ingest.valid_orders(raw).count()
    assert torn == spark.read.parquet(f"{out}/quarantine").count() == ingest.torn_orders(raw).count() > 0


def test_text_reports_read_back_equal(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    parquet_dir, text_dir = tempfile.mkdtemp(prefix="reports-"), tempfile.mkdtemp(prefix="reports-")
    jobs.build_reports(spark, folder, parquet_dir).collect()
    jobs.build_reports(spark, folder, text_dir, fmt="csv").collect()
    for name in saved_reports.REPORT_NAMES:
        text = saved_reports.read_report(spark, text_dir, name, "csv")
        assert text.schema == saved_reports.REPORT_SCHEMAS[name]
        parquet = saved_reports.read_report(spark, parquet_dir, name)
        assert sorted(map(tuple, text.collect())) == sorted(map(tuple, parquet.collect()))


def test_text_reports_keep_odd_text_exactly(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    # Made-up region names with everything that text files tend to spoil.
    names = ["a,b", 'say "x"', "back\\slash\\", " outer ", "", None, "two\nlines", "São João", "tail\\\"", '"']
    df = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "region string, order_count long")
    saved_reports.write_reports({"regions_most_orders_last_hour": df}, folder, "csv")
    back = saved_reports.read_report(spark, folder, "regions_most_orders_last_hour", "csv").collect()
    assert {r.order_count: r.region for r in back} == dict(enumerate(names))


def test_text_report_rows_in_one_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = jobs.saved_reports_text_roundtrip(spark, folder).collect()
    for name, report in jobs.compute_reports(spark, folder).items():
        rows = [tuple(r[c] for c in report.columns) for r in got if r.report_name == name]
        assert sorted(rows) == sorted(map(tuple, report.collect()))


def test_every_line_is_an_order_or_has_a_problem(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    good = "10,2,3,4,2024-03-04 10:00:00.123456"
    # Made-up damage: cut, joined and scrambled lines.
    broken = {
        "10,2,3": "field_count",
        good + good: "field_count",
        "": "field_count",
        "10,,3,4,2024-03-04 10:00:00.123456": "empty_field",
        "10,2,3,4,": "empty_field",
        ",,x,,": "empty_field",
        "10,2,3,4x,2024-03-04 10:00:00.123456": "bad_value",
        "10,2,3,99999999999,2024-03-04 10:00:00.123456": "bad_value",
        "10,2,3,4,yesterday": "bad_value",
    }
    for i, lines in enumerate(([good, *broken], [good, "10,2,3"])):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as f:
            f.write("\n".join([",".join(schemas.UNKEYED_ORDER_LOG.fieldNames()), *lines]) + "\n")
    out = tempfile.mkdtemp(prefix="checked-")
    found = jobs.quarantine_broken_lines(spark, folder, out).collect()
    assert sorted(map(tuple, found)) == sorted([*broken.items(), ("10,2,3", "field_count")])
    t = dt.datetime(2024, 3, 4, 10, 0, 0, 123456)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/orders").collect()] == 2 * [(10, 2, 3, 4, t)]
