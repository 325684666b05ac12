"""Exact duplicates: documents whose texts are equal once white space is removed.

Documents are grouped by a 128-bit hash of the normalised text.  The bytes
inside each group are then compared: Spark counts the different texts behind
each hash, and where a hash has several, its documents are grouped by the text
itself.  Both steps combine copies before they shuffle, so a text that a third
of all rows repeat costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.workspace import new_work_dir


def normalised(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def exact_duplicates(documents: DataFrame, fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For each document, the copy that stays.

    Columns: ``doc_id``, ``keep_id`` (the document that stays: the one with the
    most characters before normalisation, then the smallest id), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text).  A null text equals an
    empty one.  Repeated ``doc_id`` values each have their row and count in
    ``group_size``.  Ids that are null come last among ties.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", normalised(F.col("text")).alias("normal"))
    texts = texts.withColumn("hash", fingerprint(F.col("normal")))
    hashed = texts.select(
        "doc_id", "hash", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.sha2("normal", 256).alias("text_sha256")
    )
    folder = new_work_dir(spark, "exact-duplicates")
    hashed.write.parquet(f"{folder}/hashed")
    hashed = spark.read.parquet(f"{folder}/hashed")

    # The bytes behind each hash: more than one text means a collision.
    texts.select("hash", "normal").distinct().groupBy("hash").count().where("count > 1").select("hash").write.parquet(
        f"{folder}/collisions"
    )
    collisions = spark.read.parquet(f"{folder}/collisions")
    if collisions.isEmpty():
        hashed = hashed.withColumn("variant", F.lit(""))
    else:
        known = collisions.withColumn("collides", F.lit(True))
        hashed = texts.join(known, "hash", "left").select(
            "doc_id",
            "hash",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            F.sha2("normal", 256).alias("text_sha256"),
            F.when(F.col("collides"), F.col("normal")).otherwise("").alias("variant"),
        )

    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = hashed.groupBy("hash", "variant").agg(first.alias("first"), F.count("*").alias("group_size"))
    return hashed.join(groups, ["hash", "variant"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
        "text_sha256",
    )
