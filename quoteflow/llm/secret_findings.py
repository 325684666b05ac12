"""Secret scanning with a random forest that removes false findings.

Long runs of letters and digits are candidates.  Each is described by its
length, its characters and how often their kind changes, how much of it
dictionary words cover, where the text comes from, and the words before it.  A
random forest trained on labelled findings decides which candidates are
secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import text_blocks
from quoteflow.workspace import new_work_dir, ship_library

CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-]{16,}={0,2}")
#: Words that name a secret, and words that mark an example.
NAMES = re.compile(rb"token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer", re.IGNORECASE)
EXAMPLES = re.compile(rb"example|sample|dummy|placeholder|changeme|your|xxxx|test|fake|1234567", re.IGNORECASE)
#: How far before a candidate neighbouring words are looked at, in bytes.
NEARBY = 40
FEATURES = [
    "length", "digits", "capitals", "symbols", "changes", "entropy", "dictionary", "named", "assigned", "quoted", "example_value", "example_nearby", "example_path",
]


def kind_of(byte: int) -> int:
    return 0 if 97 <= byte <= 122 else 1 if 65 <= byte <= 90 else 2 if 48 <= byte <= 57 else 3


def describe(value: bytes, before: bytes, path: bytes, dictionary: frozenset[str]) -> list[float]:
    """The features of one candidate, in the order of FEATURES."""
    size, kinds = len(value), [kind_of(b) for b in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    covered, at, text = 0, 0, value.decode("ascii").lower()
    while at < size:
        word = next((n for n in range(12, 3, -1) if text[at : at + n] in dictionary and at + n <= size), 0)
        covered, at = covered + word, at + (word or 1)
    return [
        float(size), kinds.count(2) / size, kinds.count(1) / size, kinds.count(3) / size, changes / size, entropy, covered / size,
        float(bool(NAMES.search(before))), float(bool(re.search(rb"[=:]\s*[\"']?$", before))), float(before[-1:] in (b'"', b"'")),
        float(bool(EXAMPLES.search(value))), float(bool(EXAMPLES.search(before))), float(bool(EXAMPLES.search(path))),
    ]


def common_words(documents: DataFrame, words: int = 20_000) -> frozenset[str]:
    """A dictionary: the lower-case words of four letters or more that occur most often in all texts, and more than twice."""
    each = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("([a-z]{4,12})"), 1)).alias("word"))
    return frozenset(r["word"] for r in each.groupBy("word").count().where("count > 2").orderBy(F.desc("count"), "word").limit(words).collect())


def find_candidates(documents: DataFrame, dictionary: frozenset[str], path: str | None = None) -> DataFrame:
    """``doc_id``, ``start`` (byte in the text), ``value`` and ``features`` of every candidate.

    Candidates have 16 characters or more, and a digit or a capital after the
    first character.  ``path`` names a column that tells where a text comes
    from.  Null texts have none.
    """
    ship_library(documents.sparkSession)
    known = documents.sparkSession.sparkContext.broadcast(dictionary)

    def find(batches):
        for batch, data, offsets in text_blocks(batches):
            rows, starts, values, features = [], [], [], []
            paths = batch.column("path").to_pylist()
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for match in CANDIDATE.finditer(text):
                    value = match[0]
                    if value[1:].islower() and not any(48 <= b <= 57 for b in value):
                        continue
                    before = text[max(0, match.start() - NEARBY) : match.start()]
                    rows.append(i)
                    starts.append(match.start())
                    values.append(value.decode("ascii"))
                    features.append(describe(value, before, (paths[i] or "").encode(), known.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(values, pa.string()), pa.array(features, pa.list_(pa.float64()))],
                ["doc_id", "start", "value", "features"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    return documents.select("doc_id", "text", where.alias("path")).mapInArrow(find, f"doc_id {kind}, start long, value string, features array<double>")


def train_secret_forest(labelled: DataFrame, trees: int = 20) -> RandomForestClassificationModel | None:
    """Train on all rows, with ``features`` and ``label`` (1 for a secret, 0 for a false finding).

    Returns None unless both labels occur.
    """
    if {r["label"] for r in labelled.select("label").distinct().collect()} < {0, 1}:
        return None
    rows = labelled.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    # A fitted model holds on to its session, which cannot always be sent to executors; one read from files does not.
    path = f"{new_work_dir(labelled.sparkSession, 'secret-forest')}/model"
    RandomForestClassifier(numTrees=trees, maxDepth=6, seed=3).fit(rows).save(path)
    return RandomForestClassificationModel.load(path)


def find_secrets(candidates: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``probability``; without a forest, all of them."""
    if forest is None:
        return candidates.select("doc_id", "start", "value", F.lit(None).cast("double").alias("probability"))
    scored = forest.transform(candidates.withColumn("features", array_to_vector("features")))
    return scored.where("prediction = 1").select("doc_id", "start", "value", vector_to_array("probability")[1].alias("probability"))
