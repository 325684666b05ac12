"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; the
highest response of each filter feeds a softmax over the languages.  A filter
is stored as one weight per position and byte value, so applying it is a table
lookup.  The network is trained with numpy on a bounded sample and applied to
every window of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import text_blocks
from quoteflow.workspace import ship_library

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class ByteNetwork:
    """Multi-width byte filters, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {f"filter{w}": rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.weights["out"] = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of one width at each position: (windows, positions, filters)."""
        table, positions = self.weights[f"filter{width}"], windows.shape[1] - width + 1
        total = table[0].take(windows[:, :positions], axis=0, mode="clip")
        for k in range(1, width):
            total += table[k].take(windows[:, k : k + positions], axis=0, mode="clip")
        return total

    def probabilities(self, windows: np.ndarray, at_once: int = 32) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), at_once):
            part = windows[i : i + at_once]
            pooled = np.concatenate([self.responses(part, w).max(axis=1) for w in WIDTHS], axis=1)
            out[i : i + at_once] = _softmax(np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"])
        return out

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        rows, filters = np.arange(len(windows))[:, None], np.arange(FILTERS)
        best = {w: self.responses(windows, w) for w in WIDTHS}
        where = {w: r.argmax(axis=1) for w, r in best.items()}
        pooled = np.concatenate([r.max(axis=1) for r in best.values()], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(windows)), targets] -= 1
        error /= len(windows)
        back = (error @ self.weights["out"].T) * (pooled > 0)
        grads = {"out": active.T @ error, "bias": error.sum(axis=0)}
        for i, w in enumerate(WIDTHS):
            grad = np.zeros_like(self.weights[f"filter{w}"])
            for k in range(w):
                np.add.at(grad[k], (windows[rows, where[w] + k], filters), back[:, i * FILTERS : (i + 1) * FILTERS])
            grads[f"filter{w}"] = grad
        return grads

    def train(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches; half of the windows are shortened, as short texts will be."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i : i + batch]
                part = windows[rows].copy()
                for j in range(0, len(part), 2):
                    part[j, rng.integers(8, WINDOW) :] = 0
                step += 1
                for k, g in self.gradients(part, targets[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / scale


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the text of each window, and the bytes in it; the last of a text is padded with zeros."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    filled = np.minimum(sizes[owner] - nth * WINDOW, WINDOW)
    windows = np.zeros((len(owner), WINDOW), np.uint8)
    windows[np.arange(WINDOW) < filled[:, None]] = _LOWER[data]
    return windows, owner, filled


def fit_language_network(labelled: DataFrame, texts_per_language: int = 1500, windows_per_text: int = 4) -> ByteNetwork | None:
    """Train on rows with ``doc_id``, ``text`` and a non-null ``lang``.

    About ``texts_per_language`` texts of each language are drawn by a hash of
    their id, and up to ``windows_per_text`` windows from anywhere in each are
    sent to the driver; this bounds the training data whatever the table's
    size.  Returns None when there is nothing to learn from.
    """
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, texts_per_language / count).otherwise(share)
    # Texts without an id are drawn by the text; nulls do not change a hash.
    key = ["doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))]
    drawn = rows.where(F.pmod(F.xxhash64(*key, F.lit("draw")), F.lit(1_000_000)) < share * 1_000_000)
    windows = [
        F.substring("text", (1 + F.pmod(F.xxhash64(*key, F.lit(i)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)).cast("int"), F.lit(WINDOW))
        for i in range(windows_per_text)
    ]
    sample = drawn.select("doc_id", "lang", F.explode(F.array_distinct(F.array(*windows))).alias("text")).collect()
    sample.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    languages = sorted(counts)
    data = np.zeros((len(sample), WINDOW), np.uint8)
    for i, row in enumerate(sample):
        piece = np.frombuffer(row["text"].encode()[:WINDOW], np.uint8)
        data[i, : len(piece)] = _LOWER[piece]
    network = ByteNetwork(languages)
    network.train(data, np.array([languages.index(r["lang"]) for r in sample], int))
    return network


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    The score is the mean probability of the predicted language over the text's
    windows, weighted by their bytes.  Texts that are null or have no letter
    get ``und`` with score 0, as do all texts when there is no network.
    """
    ship_library(documents.sparkSession)
    rows = documents.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if network is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array([*network.languages, UNDETERMINED], object)

    def predict(batches):
        for batch, data, offsets in text_blocks(batches, max_bytes=1 << 20):
            windows, owner, filled = cut_windows(data, offsets)
            total = np.zeros((len(batch), len(network.languages)))
            if len(windows):
                # Texts without bytes have no window; the others' windows lie next to each other.
                edges = np.flatnonzero(np.diff(owner, prepend=-1))
                weighted = network.probabilities(windows) * filled[:, None]
                total[owner[edges]] = np.add.reduceat(weighted, edges, axis=0, dtype=np.float64)
            mean = total / np.maximum(np.diff(offsets), 1)[:, None]
            best = np.where(np.diff(offsets) > 0, mean.argmax(axis=1), len(network.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(mean.max(axis=1), 1.0))],
                ["doc_id", "lang_pred", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
