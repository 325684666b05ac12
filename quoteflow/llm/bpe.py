"""Byte-pair encoding and decoding by dynamic programming over prefixes.

In a valid encoding every two neighbouring tokens are *compatible*: encoding
their joined bytes gives the same two tokens.  It follows that each prefix of a
word has exactly one possible last token.  An automaton over the vocabulary
lists the tokens that end at each byte; the one compatible with the last token
of the remaining prefix is stored, and following these entries back from the
end gives the same ids as running the merges.

Texts are cut into pieces that encode alike in any context.  Each different
piece is encoded once and kept in a bounded cache of the Python worker.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quoteflow.llm.arrays import flat_text, gather_runs, mix, place_codes, text_blocks
from quoteflow.workspace import ship_library

#: How byte-level vocabularies of this family split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = 1 << 40


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with a byte-level BPE file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("expected a byte-level tokenizer without normalizer and prefix space")
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # token: left half, right half, rank of their merge
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if token in self.halves or any(len(self.token_bytes[t]) > 1 and t not in self.halves for t in pair):
                raise ValueError("expected merges in learned order, one for each token")
            self.rank[pair], self.halves[token] = rank, (*pair, rank)
        self.compatible: dict[tuple[int, int], bool] = {}

        usable = {i for token, i in vocab.items() if len(token) == 1}
        for token, (left, right, rank) in self.halves.items():
            if left in usable and right in usable and self.first_merge_across(left, right) == rank:
                usable.add(token)
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(self.token_bytes[i].decode("latin-1"), (i, len(self.token_bytes[i])))
        self.automaton.make_automaton()

    def first_merge_across(self, left: int, right: int) -> int:
        """Rank of the first merge that would join an end of ``left`` with a start of ``right``; NEVER if none does."""
        first, end, end_until = NEVER, left, NEVER
        while True:
            start, start_until = right, NEVER
            while True:
                rank = self.rank.get((end, start), NEVER)
                # Among equal merges the leftmost goes first.
                if rank < end_until and rank <= start_until and rank < first:
                    first = rank
                if start not in self.halves:
                    break
                start, _, start_until = self.halves[start]
            if end not in self.halves:
                return first
            _, end, end_until = self.halves[end]

    def encode_word(self, word: bytes) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        compatible = self.compatible
        for end, found in self.automaton.iter(word.decode("latin-1")):
            end += 1
            if last[end] is not None:
                continue
            before = end - found[1]
            if before:
                pair = (last[before][0], found[0])
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > 400_000:
                        compatible.clear()
                    fits = compatible[pair] = self.first_merge_across(*pair) == NEVER
                if not fits:
                    continue
            last[end] = found
        ids, end = [], len(word)
        while end:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.encode_word(word.encode())
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(self.token_bytes[i] for i in ids).decode("utf-8", "replace")


class PieceCache:
    """Ids of text pieces, kept by a 64-bit hash of their bytes; forgets everything when it is full."""

    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces ``data[start:end]`` in turn, and the number of ids of each."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        sizes = ends - starts
        place = gather_runs(np.zeros(len(sizes), np.int64), sizes)
        coded = self.codes[data[gather_runs(starts, sizes)]] * place_codes(int(sizes.max()))[place]
        hashes = mix(np.add.reduceat(coded, np.cumsum(sizes) - sizes))
        unique, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(unique) > self.limit:
            self.forget()
        at = np.searchsorted(self.keys, unique)
        new = np.ones(len(unique), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != unique[inside]
        if new.any():
            pick = sample[new]
            made = self.encode([data[a:b].tobytes().decode() for a, b in zip(starts[pick], ends[pick], strict=True)])
            counts = np.fromiter(map(len, made), np.int64, len(made))
            flat = np.fromiter((i for ids in made for i in ids), np.int32, int(counts.sum()))
            self.keys = np.insert(self.keys, at[new], unique[new])
            self.place = np.insert(self.place, at[new], np.arange(len(made)) + len(self.starts) - 1)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, flat])
            at = np.searchsorted(self.keys, unique)
        found = self.place[at][which]
        counts = self.starts[found + 1] - self.starts[found]
        return self.ids[gather_runs(self.starts[found], counts)], counts


_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_PRINTED = (np.arange(256) > 0x20) & (np.arange(256) < 0x80)
_PLAIN_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) < 0xE0)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and at white space after a character that is surely none.

    A run of white space stays with the word after it, so words split alike in a piece and in the whole text.
    """
    cut = np.zeros(len(data), bool)
    cut[1:] = _SPACE[data[1:]] & _PRINTED[data[:-1]]
    cut[2:] |= _SPACE[data[2:]] & (data[1:-1] >= 0x80) & _PLAIN_LEAD[data[:-2]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[BytePairEncoder, PieceCache, pa.Array, pa.Array]:
    encoder = BytePairEncoder(definition)
    numbers = pa.array([f"{i}," for i in range(len(encoder.token_bytes))], pa.large_string())
    return (
        encoder,
        PieceCache(lambda pieces: [encoder.encode(p) for p in pieces]),
        numbers,
        pa.array(encoder.token_bytes, pa.large_binary()),
    )


def encoded_blocks(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with the ids of their texts and the offsets between texts."""
    cache = _encoder(definition)[1]
    for batch, data, offsets in text_blocks(batches):
        starts = piece_starts(data, offsets)
        ids, counts = cache.lookup(data, starts, np.append(starts[1:], len(data)))
        ends = np.concatenate([[0], np.cumsum(counts)])
        yield batch, ids, ends[np.searchsorted(starts, offsets)]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (an array) of every row; ``tokenizer`` is the path of a byte-level BPE file.

    Null and empty texts have no ids.  The strings of special tokens in a text
    become those tokens, as in the ``tokenizers`` library.
    """
    ship_library(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches):
        for batch, ids, offsets in encoded_blocks(batches, definition.value):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), lists], ["doc_id", "n_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; bytes that are no valid UTF-8 become U+FFFD, null ids a null text."""
    ship_library(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def decode(batches):
        encoder = _encoder(definition.value)[0]
        for batch in batches:
            texts = [None if ids is None else encoder.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (decimal, joined by commas) and of the text decoded from them.

    Digests let two encoders be compared over a whole corpus without keeping the ids.
    """
    ship_library(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def digest(batches):
        for batch, ids, offsets in encoded_blocks(batches, definition.value):
            _, _, numbers, token_bytes = _encoder(definition.value)
            listed, listed_at = flat_text(numbers.take(pa.array(ids)))
            decoded, decoded_at = flat_text(token_bytes.take(pa.array(ids)))
            ids_sha, text_sha = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                # Without the comma after the last id.
                ids_sha.append(hashlib.sha256(listed[listed_at[a] : max(listed_at[a], listed_at[b] - 1)]).hexdigest())
                text = decoded[decoded_at[a] : decoded_at[b]].tobytes().decode("utf-8", "replace")
                text_sha.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
