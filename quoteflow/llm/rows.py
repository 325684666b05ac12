"""Choosing rows of a table whose ids may be null or repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.workspace import new_work_dir

KEY = "_row_key"


def with_row_keys(documents: DataFrame) -> DataFrame:
    """The documents with a column ``_row_key`` that no two rows share.

    A key is the row's id, then its place in the Parquet files it is read from,
    so it stays the same however often the table is read.  Keys are in the order of the ids, null ids last.
    Documents that do not come from Parquet files are written to the shared checkpoint folder first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *place).alias(KEY)
    try:
        return documents.select("*", key)
    except AnalysisException:
        folder = new_work_dir(documents.sparkSession, "documents")
        documents.write.parquet(f"{folder}/rows")
        return documents.sparkSession.read.parquet(f"{folder}/rows").select("*", key)


def choose_rows(documents: DataFrame, choose: Callable[[DataFrame], DataFrame], how: str = "left_semi") -> DataFrame:
    """The rows whose key is among the ``doc_id`` values that ``choose`` returns, or with ``left_anti`` the others.

    ``choose`` is given the documents with their keys as ``doc_id``.
    """
    keyed = with_row_keys(documents)
    chosen = choose(keyed.withColumn("doc_id", F.col(KEY)).drop(KEY))
    return keyed.join(chosen.select(F.col("doc_id").alias(KEY)), KEY, how).select(documents.columns)
