"""Streaming jobs give the batch results whatever the micro-batch split, across a stop and restart."""

import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from quoteflow.operators.validity import valid_orders
from quoteflow.sources.tables import read_table


def split_log(folder, name, parts):
    """Copy table ``name`` into ``parts`` files, in row order, written one after another."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    target = tempfile.mkdtemp(prefix=f"{name}-parts-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:05d}.parquet")
        paths.append((path, table.slice(i * size, size)))
    return target, paths


def split_by_time(folder, name, boundaries):
    """Copy table ``name`` into one file per time range ``(b[i-1], b[i]]``, the last range open."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()
    target = tempfile.mkdtemp(prefix=f"{name}-ranges-")
    paths, lower = [], None
    for i, upper in enumerate(list(boundaries) + [None]):
        t = table["registration_time"]
        keep = pd.Series(True, index=table.index)
        if lower is not None:
            keep &= t > lower
        if upper is not None:
            keep &= t <= upper
        paths.append((os.path.join(target, f"part-{i:05d}.parquet"), table[keep]))
        lower = upper
    return target, paths


def publish(paths):
    for path, chunk in paths:
        if isinstance(chunk, pd.DataFrame):
            chunk.to_parquet(path, index=False)
        else:
            pq.write_table(chunk, path)
        time.sleep(0.05)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def growing_folder(small, log):
    """A table folder whose ``log`` holds half its rows, and a function that adds the rest."""
    folder = tempfile.mkdtemp(prefix="growing-")
    for name in os.listdir(small):
        if name != f"{log}.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    os.mkdir(os.path.join(folder, f"{log}.parquet"))
    _, parts = split_log(small, log, 2)
    parts = [(os.path.join(folder, f"{log}.parquet", os.path.basename(path)), chunk) for path, chunk in parts]
    publish(parts[:1])
    return folder, lambda: publish(parts[1:])


def test_a_replayed_part_counts_once(spark, monkeypatch):
    from quoteflow.streaming import merged

    monkeypatch.setattr(merged, "MOST_PARTS", 2)
    total = lambda parts: parts.groupBy("k").sum("n").withColumnRenamed("sum(n)", "n")
    result = merged.MergedResult(spark, tempfile.mkdtemp(prefix="replayed-"), "k string, n long", total)
    assert result.read().count() == 0
    for batch in range(7):
        for _ in range(2):
            result.add(spark.createDataFrame([("a", 1), (f"b{batch}", 10)], "k string, n long"), batch)
    assert dict(map(tuple, result.read().collect())) == {"a": 7} | {f"b{i}": 10 for i in range(7)}
