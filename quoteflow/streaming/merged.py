"""A result kept as a few mergeable parts, however many micro-batches add to it.

Each micro-batch writes one part.  Once there are many, the next part takes them
all in.  A row written last names the parts that count, so readers switch from
the old parts to the new one at once, and a micro-batch that comes again replaces
what it wrote.  Folders are reused in rotation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.streaming.stock import read_if_written

# Parts that are read side by side before the next one takes them in.
MOST_PARTS = 16
ROTATION = 2 * MOST_PARTS


class MergedResult:
    """Parts below ``path`` with columns ``schema``; ``merge`` brings rows of several parts together."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _parts(self, before: int | None = None) -> list[int]:
        steps = read_if_written(self.spark, f"{self.path}/steps", "batch long, parts array<long>")
        if before is not None:
            steps = steps.where(F.col("batch") < before)
        last = steps.orderBy(F.desc("batch")).first()
        return list(last["parts"]) if last else []

    def _read(self, parts: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/slot={p % ROTATION}" for p in parts])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add the part of a micro-batch; adding it again changes nothing."""
        parts = self._parts(batch)
        part = parts[-1] + 1 if parts else 0
        if len(parts) >= MOST_PARTS:
            rows, parts = self.merge(self._read(parts).unionByName(rows)), []
        rows.write.mode("overwrite").parquet(f"{self.path}/parts/slot={part % ROTATION}")
        step = self.spark.createDataFrame([(batch, [*parts, part])], "batch long, parts array<long>")
        step.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/steps/slot={batch % ROTATION}")

    def read(self) -> DataFrame:
        parts = self._parts()
        return self.merge(self._read(parts)) if parts else self.spark.createDataFrame([], self.schema)
