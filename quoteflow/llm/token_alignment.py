"""Alignment of two tokenizers' tokens over the same text.

Every token covers a range of bytes.  An as-of merge finds, for each token's
first byte, the other tokenizer's token that covers it; both directions
together give all pairs of tokens that share a byte.  Where tokens of both
sides end at one byte, the text falls into groups that can be exchanged for
each other.  How many documents link two ids, and with which id a token is
linked most, is counted over the whole corpus.

The first tokenizer is a byte-level BPE file, the second a sentencepiece model.
The second puts a space before each text, so the first is given one as well.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import binary_rows, flat_text, sum_runs, text_blocks
from quoteflow.llm.bpe import byte_characters, piece_starts
from quoteflow.llm.files import read_arrays, write_arrays
from quoteflow.workspace import new_work_dir, ship_library

#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 32
#: Different pieces of text whose ids a Python worker keeps, and the bytes of the longest.
KEPT_PIECES, LONGEST_KEPT = 400_000, 64
#: Pairs in one file of counts.
FILE_PAIRS = 1 << 20


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        # One task uses one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_padding()
        self.first.no_truncation()
        self.second = SentencePieceProcessor(model_proto=pieces)
        to_byte = byte_characters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(to_byte[c] for c in token if c in to_byte)
        size = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(size)]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.bytes = pa.array(spelled, pa.large_binary()), pa.array(second, pa.large_binary())

        self.known: dict[bytes, list[int]] = {}

    def encode_first(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as UTF-8 bytes, and the number of ids of each.

        Texts are cut into pieces that encode alike in any context.  Short pieces are kept, as most of them come again.
        """
        starts = piece_starts(data, offsets)
        whole = data.tobytes()
        pieces = [whole[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(whole)])]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        encoded = self.first.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        self.known.update(zip(new, (e.ids for e in encoded), strict=True))
        found = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        ends = _offsets(sizes)
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int64, int(ends[-1]))
        return ids, np.diff(ends[np.searchsorted(starts, offsets)])

    def encode_second(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the number of ids of each."""
        encoded = self.second.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(itertools.chain.from_iterable(encoded), np.int64, int(counts.sum())), counts


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


@dataclass
class Aligned:
    """The tokens of a block of texts, one text after the other, and how they overlap."""

    ids: tuple[np.ndarray, np.ndarray]
    #: Number of tokens of each text.
    counts: tuple[np.ndarray, np.ndarray]
    #: For each token, its group; groups are numbered through the block.
    groups: tuple[np.ndarray, np.ndarray]
    #: Number of groups of each text.
    group_counts: np.ndarray
    #: Positions of linked tokens on both sides, in text order, and the number of links of each text.
    links: tuple[np.ndarray, np.ndarray]
    link_counts: np.ndarray


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each token, the other side's token that covers its first byte."""
    return pd.merge_asof(tokens, others, on="start", by="text", suffixes=("", "_other"))


def align(tokenizers: Tokenizers, texts: list[str | None]) -> Aligned:
    """Align the tokens of some texts; a text of which a side does not give back all bytes has no tokens."""
    sides = []
    wanted, wanted_at = flat_text(pa.array([" " + t if t else "" for t in texts], pa.large_string()))
    whole = np.diff(wanted_at) > 0
    both = tokenizers.encode_first(wanted, wanted_at), tokenizers.encode_second([t or "" for t in texts])
    for (ids, counts), spelled in zip(both, tokenizers.bytes, strict=True):
        data, ends = flat_text(spelled.take(pa.array(ids)))
        at = ends[_offsets(counts)]
        whole = whole & (np.diff(at) == np.diff(wanted_at))
        if np.array_equal(at, wanted_at):
            differing = np.flatnonzero(data != wanted)
            whole[np.searchsorted(at, differing, "right") - 1] = False
        else:
            for i in np.flatnonzero(whole):
                whole[i] = np.array_equal(data[at[i] : at[i + 1]], wanted[wanted_at[i] : wanted_at[i + 1]])
        sides.append((ids, counts, np.diff(ends)))
    kept = []
    for ids, counts, sizes in sides:
        keep = np.repeat(whole, counts)
        kept.append((ids[keep], np.where(whole, counts, 0), sizes[keep]))
    # Both sides now cover the same bytes, so running sums give positions that rise through the whole block.
    ends = [np.cumsum(sizes) for _, _, sizes in kept]
    frames = [
        pd.DataFrame({"start": end - sizes, "text": np.repeat(np.arange(len(texts)), counts), "at": np.arange(len(end))})
        for end, (_, counts, sizes) in zip(ends, kept, strict=True)
    ]
    down, up = _covering(frames[0], frames[1]), _covering(frames[1], frames[0])
    # Tokens that start together are found from both sides.
    up = up[frames[0]["start"].to_numpy()[up["at_other"].to_numpy()] < up["start"].to_numpy()]
    first = np.concatenate([down["at"], up["at_other"]]).astype(np.int64)
    second = np.concatenate([down["at_other"], up["at"]]).astype(np.int64)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]

    shared = np.intersect1d(*ends, assume_unique=True)
    return Aligned(
        (kept[0][0], kept[1][0]),
        (kept[0][1], kept[1][1]),
        tuple(np.searchsorted(shared, end) for end in ends),
        np.bincount(frames[0]["text"].to_numpy()[np.searchsorted(ends[0], shared)], minlength=len(texts)),
        (first, second),
        np.bincount(frames[0]["text"].to_numpy()[first], minlength=len(texts)),
    )


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _aligned_batches(documents: DataFrame, byte_level: str, pieces: str):
    """A function that aligns record batches of ``documents`` in blocks of whole texts."""
    ship_library(documents.sparkSession)
    files = documents.sparkSession.sparkContext.broadcast((_read(byte_level), _read(pieces)))

    def blocks(batches) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 20):
            yield batch, align(_tokenizers(*files.value), batch.column("text").to_pylist())

    return blocks


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """For every row ``doc_id``, both sides' ids, the ends of the groups in them, and all links.

    ``group_ends`` has, for each group, the number of tokens of each side up to
    its end; ``links`` has pairs of token positions that share a byte.  Texts
    that are null or empty, or whose bytes a tokenizer does not give back
    unchanged, have no tokens.
    """
    blocks = _aligned_batches(documents, byte_level, pieces)

    def rows(batches):
        for batch, found in blocks(batches):
            at = [_offsets(c) for c in found.counts]
            lists = [pa.ListArray.from_arrays(a.astype(np.int32), pa.array(i.astype(np.int32))) for a, i in zip(at, found.ids, strict=True)]
            groups, links = _offsets(found.group_counts), _offsets(found.link_counts)
            owner = np.repeat(np.arange(len(batch)), found.group_counts)
            ends = [np.searchsorted(g, np.arange(groups[-1]), "right") - a[owner] for g, a in zip(found.groups, at, strict=True)]
            linked = np.repeat(np.arange(len(batch)), found.link_counts)
            pairs = [p - a[linked] for p, a in zip(found.links, at, strict=True)]
            for offsets, (first, second) in ((groups, ends), (links, pairs)):
                both = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32))], ["first", "second"])
                lists.append(pa.ListArray.from_arrays(offsets.astype(np.int32), both))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "first_ids", "second_ids", "group_ends", "links"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    pair = "array<struct<first: int, second: int>>"
    schema = f"doc_id {kind}, first_ids array<int>, second_ids array<int>, group_ends {pair}, links {pair}"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


@functools.lru_cache(maxsize=1)
def _spelled_ids(size: int) -> list[str]:
    """Every id after each of the separators comma, semicolon and bar."""
    return [f"{separator}{i}" for separator in ",;|" for i in range(size)]


def group_digests(found: Aligned, size: int) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    parts = []
    for side, (ids, groups) in enumerate(zip(found.ids, found.groups, strict=True)):
        leads = np.diff(groups, prepend=-1) != 0
        parts.append((2 * groups + side, ids + size * np.where(leads, 2 if side else 1, 0)))
    order = np.argsort(np.concatenate([parts[0][0], parts[1][0]]), kind="stable")
    spelled = _spelled_ids(size)
    words = [spelled[i] for i in np.concatenate([parts[0][1], parts[1][1]])[order].tolist()]
    at = _offsets(found.counts[0] + found.counts[1]).tolist()
    return [hashlib.sha256("".join(words[a:b])[1:].encode()).hexdigest() if a < b else "" for a, b in itertools.pairwise(at)]


def _count_pairs(pairs: DataFrame, folder: str) -> tuple[list[str], np.ndarray]:
    """Count in how many documents each pair is linked, from a column ``pairs`` with each document's different pairs.

    Pairs of one document only are not stored; returns the files of the others,
    in order, and the highest count of each id of the first tokenizer.
    """

    def count(batches):
        for batch in batches:
            data, _ = flat_text(batch.column("pairs"))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(data.view(np.int64), return_counts=True))), ["pair", "n"])

    counts = pairs.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts = pairs.sparkSession.read.schema("pair long, n long").parquet(f"{folder}/counts")
    # One row for each id of a vocabulary.
    tops = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("n").alias("n")).collect()
    highest = np.zeros(max((r["id"] for r in tops), default=0) + 1, np.int64)
    for row in tops:
        highest[row["id"]] = row["n"]

    def store(batches):
        held: list[pa.RecordBatch] = []

        def flush():
            table = pa.Table.from_batches(held)
            held.clear()
            name = write_arrays(folder, {"pair": table["pair"].to_numpy(), "n": table["n"].to_numpy()})
            yield pa.RecordBatch.from_pydict({"first": table["pair"][:1].combine_chunks(), "file": [name]})

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= FILE_PAIRS:
                yield from flush()
        if held:
            yield from flush()

    files = counts.where("n > 1").repartitionByRange("pair").sortWithinPartitions("pair").mapInArrow(store, "first long, file string")
    return [r["file"] for r in sorted(files.collect())], highest


def linked_id_counts(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """For every row, the size of its alignment and how its links compare with the whole corpus.

    ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their first id), ``count_sum`` (over
    all links) and ``groups_sha256``.  The count of a link is the number of rows
    in which its two ids are linked.  Texts without tokens have zeros and an
    empty digest.
    """
    spark = documents.sparkSession
    blocks = _aligned_batches(documents, byte_level, pieces)
    folder = new_work_dir(spark, "token-alignment")
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches):
        for batch, found in blocks(batches):
            size = 1 + int(max(ids.max(initial=0) for ids in found.ids))
            codes = found.ids[0][found.links[0]] * PAIR + found.ids[1][found.links[1]]
            owner = np.repeat(np.arange(len(batch)), found.link_counts)
            order = np.lexsort((codes, owner))
            codes = codes[order]
            new = np.flatnonzero((np.diff(codes, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            times = np.diff(new, append=len(codes)).astype(np.int32)
            at = np.searchsorted(owner[new], np.arange(len(batch) + 1))
            numbers = [*found.counts, found.group_counts, found.link_counts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), *(pa.array(n.astype(np.int64)) for n in numbers),
                    pa.array(group_digests(found, max(size, 1 << 16)), pa.string()), binary_rows(codes[new], at), binary_rows(times, at),
                ],
                ["doc_id", *sizes, "groups_sha256", "pairs", "times"],
            )

    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in sizes)}, groups_sha256 string, pairs binary, times binary"
    # Kept, so that texts are encoded once; the counts need all of them before any row is finished.
    documents.select("doc_id", "text").mapInArrow(measure, schema).write.option("compression", "zstd").parquet(f"{folder}/documents")
    measured = spark.read.schema(schema).parquet(f"{folder}/documents")
    files, highest = _count_pairs(measured, folder)

    def compare(batches):
        stored = [read_arrays(folder, name) for name in files]
        for batch in batches:
            data, at = flat_text(batch.column("pairs"))
            codes, times = data.view(np.int64), flat_text(batch.column("times"))[0].view(np.int32).astype(np.int64)
            different, which = np.unique(codes, return_inverse=True)
            counts = np.ones(len(different), np.int64)
            for part in stored:
                a, b = np.searchsorted(different, [part["pair"][0], part["pair"][-1] + 1])
                place = np.searchsorted(part["pair"], different[a:b])
                known = part["pair"][place] == different[a:b]
                counts[a:b][known] = part["n"][place[known]]
            best = (counts == highest[different // PAIR])[which]
            numbers = [sum_runs(values, at // 8) for values in (times * best, times * counts[which])]
            columns = [batch.column(c) for c in ["doc_id", *sizes]] + [pa.array(n) for n in numbers] + [batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *sizes, "n_best", "count_sum", "groups_sha256"])

    result = f"doc_id {kind}, {', '.join(f'{c} long' for c in [*sizes, 'n_best', 'count_sum'])}, groups_sha256 string"
    return measured.mapInArrow(compare, result)
