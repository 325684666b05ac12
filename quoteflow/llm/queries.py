"""The operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (
    bpe,
    decontaminate,
    exact_duplicates,
    hard_negatives,
    language,
    license_rules,
    ngram_model,
    personal_data,
    repeated_passages,
    token_alignment,
    token_files,
)
from quoteflow.llm import near_duplicates as near
from quoteflow.workspace import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which accuracy can be measured.
    """
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.fit_language_network(documents.where(~held_out))
    found = language.identify_languages(documents, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over runs of three words."""
    return near.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and read them back: where each document lies, and its checksum."""
    files = new_work_dir(spark, "token-files")
    index = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files)
    return token_files.read_token_checksums(index, files)


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model learned from six sevenths of them; ``held_out`` marks the others."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = ngram_model.train_ngram_model(documents.where(~held_out))
    scores = ngram_model.score_texts(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in documents."""
    return license_rules.find_licences(table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes or more that earlier documents have are removed."""
    cut = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts as one of the next label."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common each link is."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.linked_id_counts(table(spark, folder, "documents"), *files)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the patterns find, and the places of all of it."""
    documents = table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_personal_data_tagger(documents))
    usual = F.filter("spans", lambda s: s["by_pattern"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(written(usual), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
