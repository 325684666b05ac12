"""Turns a table of documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last keep the columns of the input.  Every row is decided on by itself: ids may
be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.bpe import encode_texts
from quoteflow.llm.decontaminate import without_benchmark
from quoteflow.llm.exact_duplicates import exact_duplicates
from quoteflow.llm.language import UNDETERMINED, fit_language_network, identify_languages
from quoteflow.llm.near_duplicates import near_duplicates
from quoteflow.llm.queries import table, tokenizer_file
from quoteflow.llm.rows import choose_rows
from quoteflow.workspace import new_work_dir

#: Documents whose predicted language is less likely than this are in no language the corpus knows.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that fit none of the corpus's languages."""
    network = fit_language_network(docs)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return choose_rows(docs, lambda rows: identify_languages(rows, network).where(known))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    return choose_rows(docs, lambda rows: exact_duplicates(rows).where("kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return choose_rows(docs, lambda rows: near_duplicates(rows).where("doc_id = component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("decontamination", no_benchmark_items),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the token ids."""
    docs = table(spark, sf_dir, "documents")
    out = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
