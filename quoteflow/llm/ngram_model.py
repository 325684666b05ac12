"""A bigram language model in compact, memory-mapped tries.

The first level of a trie holds the words, the second the words seen after each
of them.  Both are Elias-Fano sequences: the low bits of the sorted entries are
stored as they are, the high bits in unary, about two bits an entry.  An entry
of the second level is the rank of its context followed by 32 bits of the next
word's hash, so looking up a word after its context is a search for one number.
Frequencies are quantised to a byte.  Contexts are dealt over many files by
their hash; each is built by one task and mapped by the tasks that score texts.

Probabilities are smoothed by absolute discounting: what the discount takes
from the pairs seen goes to the words in proportion to their own frequency.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import sum_runs, text_blocks, word_hashes
from quoteflow.llm.files import read_arrays, write_arrays
from quoteflow.workspace import new_work_dir, ship_library

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x0123456789ABCDEF)
LOW32 = np.uint64(0xFFFFFFFF)


def encode_sequence(values: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Elias-Fano form of sorted distinct values below ``2 ** bits``."""
    low_bits = min(32, max(0, bits - int(np.ceil(np.log2(max(len(values), 1)))) - 1))
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    buckets = int(high[-1]) + 2 if len(values) else 1
    ones = np.zeros(-(-(len(values) + buckets + 1) // 64) * 64, np.uint8)
    ones[high + np.arange(len(values))] = 1
    words = np.packbits(ones, bitorder="little").view(np.uint64)
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
    low = values & np.uint64((1 << low_bits) - 1)
    return {
        "low": low.astype(np.uint16 if low_bits <= 16 else np.uint32),
        "high": words,
        "zeros": zeros,
        "shape": np.array([low_bits, buckets, len(values)]),
    }


def _bucket_start(sequence: dict[str, np.ndarray], bucket: np.ndarray) -> np.ndarray:
    """How many entries have high bits below ``bucket``: the ones before that bucket's zero in the unary code."""
    nth = np.maximum(bucket - 1, 0)
    word = np.searchsorted(sequence["zeros"], nth, "right") - 1
    left = (nth - sequence["zeros"][word]).astype(np.int64)
    bits = ~sequence["high"][word]
    place = np.zeros(len(bucket), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        zeros = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        skip = left >= zeros
        left -= np.where(skip, zeros, 0)
        place += np.where(skip, width, 0)
        bits = np.where(skip, bits >> np.uint64(width), bits)
    return np.where(bucket > 0, word * 64 + place - nth, 0)


def find(sequence: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Rank of each wanted value, or -1: the first entry of its bucket that is not below it must equal it."""
    low_bits, buckets, size = map(int, sequence["shape"])
    found = np.full(len(wanted), -1, np.int64)
    bucket = (wanted >> np.uint64(low_bits)).astype(np.int64)
    rows = np.flatnonzero(bucket < buckets - 1)
    start, stop = _bucket_start(sequence, bucket[rows]), _bucket_start(sequence, bucket[rows] + 1)
    target = (wanted[rows] & np.uint64((1 << low_bits) - 1)).astype(sequence["low"].dtype)
    while len(rows):
        # Halve the rest of every bucket.
        rows, start, stop, target = (a[start < stop] for a in (rows, start, stop, target))
        middle = (start + stop) // 2
        value = sequence["low"][middle]
        found[rows[value == target]] = middle[value == target]
        start, stop = np.where(value < target, middle + 1, start), np.where(value < target, stop, np.where(value == target, start, middle))
    return found


def quantise(counts: np.ndarray) -> np.ndarray:
    """A byte for each count: exact up to 100, then in steps of a sixth."""
    return np.where(counts <= 100, counts, np.minimum(100 + np.round(np.log(np.maximum(counts, 100) / 100) * 6.5), 255)).astype(np.uint8)


COUNTS = np.concatenate([np.arange(101), 100 * np.exp(np.arange(1, 156) / 6.5)])


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, each text followed by END, and the offsets between texts."""
    words, ends = word_hashes(data, offsets)
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's context and 32 bits of its own hash."""
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64), (tokens >> np.uint64(16) & LOW32).astype(np.uint32)


def _unique_pairs(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((words, contexts))
    contexts, words, counts = contexts[order], words[order], counts[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])
    first = np.flatnonzero(fresh)
    return contexts[first], words[first], np.add.reduceat(counts, first) if len(first) else counts


class NgramModel:
    """The files of a trained model and its totals."""

    def __init__(self, folder: str, files: dict[int, str], shards: int, tokens: int, distinct: int, discount: float):
        self.folder, self.files, self.shards = folder, files, shards
        self.tokens, self.distinct, self.discount = tokens, distinct, discount


def train_ngram_model(documents: DataFrame, shards: int | None = None) -> NgramModel:
    """Count every pair of neighbouring words of all texts and write the tries to the shared checkpoint folder.

    ``shards`` is the number of files, a power of two; by default it follows the
    session's number of shuffle partitions.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shards = shards or 1 << int(np.ceil(np.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    folder = new_work_dir(spark, "ngram-model")
    shift = np.uint64(64 - int(np.log2(shards)))

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, words = map(np.concatenate, zip(*parts, strict=True))
        contexts, words, counts = _unique_pairs(contexts, words, np.ones(len(words), np.int64))
        owner = (contexts >> shift).astype(np.int64) if shards > 1 else np.zeros(len(contexts), np.int64)
        edges = np.searchsorted(owner, np.arange(shards + 1))
        used = [s for s in range(shards) if edges[s] < edges[s + 1]]
        columns = [[a[edges[s] : edges[s + 1]].tobytes() for s in used] for a in (contexts, words, counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["shard", "contexts", "words", "counts"])

    def count(batches):
        parts, held = [], 0
        for _, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            tokens, _ = token_stream(data, offsets)
            parts.append(_pairs(tokens))
            held += len(tokens)
            if held > 4_000_000:
                yield packed(parts)
                parts, held = [], 0
        if parts:
            yield packed(parts)

    def build(groups: pa.Table) -> pa.Table:
        columns = [
            np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in groups.column(name)])
            for name, kind in (("contexts", np.uint64), ("words", np.uint32), ("counts", np.uint32))
        ]
        contexts, words, counts = _unique_pairs(columns[0], columns[1], columns[2].astype(np.int64))
        first = np.flatnonzero(np.diff(contexts, prepend=contexts[0] ^ np.uint64(1)))
        edges = np.append(first, len(contexts))
        rank = np.repeat(np.arange(len(first)), np.diff(edges)).astype(np.uint64)
        arrays = {"count": sum_runs(counts, edges), "types": np.diff(edges), "pair": quantise(counts)}
        # 52 bits of a context's hash below the shard's own tell it from the others.
        for level, values, bits in (("word", _context_key(contexts[first], shards), 52), ("next", rank << np.uint64(32) | words, 32 + max(1, int(len(first)).bit_length()))):
            arrays |= {f"{level}.{k}": v for k, v in encode_sequence(values, bits).items()}
        name = write_arrays(folder, arrays)
        totals = [len(first), int(arrays["count"].sum()), int((counts == 1).sum()), int((counts == 2).sum())]
        described = {k: [v] for k, v in zip(("distinct", "tokens", "once", "twice"), totals, strict=True)}
        return pa.table({"shard": groups.column("shard").slice(0, 1), "file": [name]} | described)

    pairs = documents.select("text").mapInArrow(count, "shard int, contexts binary, words binary, counts binary")
    built = pairs.groupBy("shard").applyInArrow(build, "shard int, file string, distinct long, tokens long, once long, twice long").collect()
    total = {k: sum(r[k] for r in built) for k in ("distinct", "tokens", "once", "twice")}
    discount = total["once"] / max(total["once"] + 2 * total["twice"], 1)
    return NgramModel(folder, {r["shard"]: r["file"] for r in built}, shards, total["tokens"], total["distinct"], min(max(discount, 0.1), 0.99))


def _context_key(contexts: np.ndarray, shards: int) -> np.ndarray:
    return (contexts << np.uint64(int(np.log2(shards)))) >> np.uint64(12)


@functools.lru_cache(maxsize=256)
def _open(folder: str, name: str) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray], dict[str, np.ndarray]]:
    arrays = read_arrays(folder, name)
    levels = [{k.split(".")[1]: v for k, v in arrays.items() if k.startswith(f"{level}.")} for level in ("word", "next")]
    return arrays, *levels


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probabilities of every text.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (from the words'
    frequencies alone, one added to each) and ``score`` (the model's).  A null
    text counts as empty: it has only its end.
    """
    ship_library(documents.sparkSession)
    total = model.tokens + model.distinct + 1

    def look_up(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each token, and its probability after the token before it."""
        contexts, words = _pairs(tokens)
        count, pair = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        context_count, types = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        for own, keys in ((True, tokens), (False, contexts)):
            shard = (keys >> np.uint64(64 - int(np.log2(model.shards)))).astype(np.int64) if model.shards > 1 else np.zeros(len(keys), np.int64)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(model.shards + 1))
            for s, name in model.files.items():
                rows = order[edges[s] : edges[s + 1]]
                if not len(rows):
                    continue
                arrays, word_level, next_level = _open(model.folder, name)
                unique, which = np.unique(_context_key(keys[rows], model.shards), return_inverse=True)
                rank = find(word_level, unique)[which]
                rows, rank = rows[rank >= 0], rank[rank >= 0]
                if own:
                    count[rows] = arrays["count"][rank]
                    continue
                context_count[rows], types[rows] = arrays["count"][rank], arrays["types"][rank]
                entry = find(next_level, rank.astype(np.uint64) << np.uint64(32) | words[rows])
                pair[rows[entry >= 0]] = COUNTS[arrays["pair"][entry[entry >= 0]]]
        base = (count + 1) / total
        seen = np.maximum(context_count, 1)
        smoothed = np.maximum(pair - model.discount, 0) / seen + np.where(context_count > 0, model.discount * types / seen, 1) * base
        return count, np.minimum(smoothed, 1)

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            tokens, ends = token_stream(data, offsets)
            count, likely = look_up(tokens)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(ends)),
                    pa.array(sum_runs((count > 0).astype(np.int64), ends)),
                    pa.array(np.full(len(batch), model.tokens, np.int64)),
                    pa.array(np.add.reduceat(np.log10((count + 1) / total), ends[:-1])),
                    pa.array(np.add.reduceat(np.log10(likely), ends[:-1])),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
