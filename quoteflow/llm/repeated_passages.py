"""Remove passages that an earlier document already has, down to the byte.

A byte goes when it lies in a run of ``length`` bytes that also starts in a
document with a smaller id.  Comparing every suffix of a corpus with every
other would move many times its size, so suffixes are first dealt by content:
each run of ``length`` bytes contains an *anchor*, the part of it with the
smallest hash, and equal runs have equal anchors.  Only the surroundings of
anchors that occur more than once are compared.

They are compared in a family of suffix arrays of growing size.  Documents
arrive in the order of their ids; each new batch gets an array of its suffixes,
cut to ``length`` bytes and ordered by a 64-bit fingerprint of them, and is
scanned against the arrays that exist.  Arrays of similar size are merged, so
there are only logarithmically many, and a suffix that repeats is kept once.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import flat_text, gather_runs, mix, text_blocks
from quoteflow.llm.files import read_arrays, write_arrays
from quoteflow.workspace import new_work_dir, ship_library

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
#: Bits of an anchor's hash that are kept; anchors that share them by chance are compared for nothing.
ANCHOR_BITS = 39


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on; the last positions, with fewer bytes, have none."""
    power, size = _CODES[data], 1
    total, done = None, 0
    while size <= length:
        if length & size:
            part = power[done:] if done else power
            total = part if total is None else total[: len(part)] * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if size * 2 <= length:
            power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2
    return mix(total[: max(len(data) - length + 1, 0)])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all runs of ``length`` bytes inside texts, grouped by anchor.

    Returns the anchor's hash, the first run's start, the number of runs, and
    the text, for each group of neighbouring runs with one anchor.
    """
    part = 2 * length // 5
    starts = gather_runs(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(starts):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    hashes = run_hashes(data, part)
    # The smallest 32 bits of a hash; among equals, the leftmost.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - part + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    return hashes[anchors[first]], starts[first], np.diff(first, append=len(starts)), text[first]


class SuffixFamily:
    """Sorted arrays of suffix fingerprints with the smallest document of each."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Which suffixes occur in a smaller document; adds them all.  Documents never decrease from call to call."""
        order = np.lexsort((documents, suffixes))
        ordered = suffixes[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        unique, earliest = ordered[first], documents[order][first]
        new = np.ones(len(unique), bool)
        for keys, owners in self.levels:
            at = np.minimum(np.searchsorted(keys, unique), len(keys) - 1)
            same = keys[at] == unique
            earliest = np.where(same, np.minimum(earliest, owners[at]), earliest)
            new &= ~same
        repeated = np.empty(len(suffixes), bool)
        repeated[order] = np.repeat(earliest, np.diff(first, append=len(ordered))) < documents[order]
        if new.any():
            self.levels.append((unique[new], earliest[new]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (keys, owners), (more, theirs) = self.levels[-2:]
            keys, owners = np.concatenate([keys, more]), np.concatenate([owners, theirs])
            order = np.argsort(keys, kind="stable")
            self.levels[-2:] = [(keys[order], owners[order])]
        return repeated


@functools.lru_cache(maxsize=256)
def _repeated_anchors(folder: str, name: str) -> np.ndarray:
    return read_arrays(folder, name)["anchors"]


def remove_repeated_passages(documents: DataFrame, length: int = 50, shards: int = 64) -> DataFrame:
    """Each document without the passages that documents with smaller ids have.

    Columns: ``doc_id``, ``text`` (the bytes that are left, as they may end
    inside a character), ``n_bytes`` (of the whole text), ``n_removed`` and
    ``spans`` (start and end of every removed run).  Null texts count as empty;
    rows whose ``doc_id`` is null keep their text and are compared with nothing.
    ``shards`` is the number of files that list repeated anchors.
    """
    spark = documents.sparkSession
    ship_library(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered = documents.where("doc_id IS NOT NULL")
    folder = new_work_dir(spark, "repeated-passages")

    def list_anchors(batches):
        for batch in batches:
            found = [find_anchors(data, offsets, length)[0] for _, data, offsets in text_blocks([batch], max_bytes=1 << 20)]
            anchors, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]) >> np.uint64(64 - ANCHOR_BITS), return_counts=True)
            edges = np.searchsorted(anchors, np.arange(shards + 1) * (1 << ANCHOR_BITS) // shards)
            # The lowest bit tells whether the anchor is repeated already.  Five bytes hold an anchor and this bit.
            packed = (anchors << np.uint64(1) | (counts > 1).astype(np.uint64)).view(np.uint8).reshape(-1, 8)[:, :5]
            parts = [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), pa.array(parts, pa.binary())], ["shard", "anchors"])

    def keep_repeated(group: pa.Table) -> pa.Table:
        packed = np.concatenate([np.frombuffer(v.as_buffer(), np.uint8) for v in group.column("anchors")]).reshape(-1, 5)
        anchors = np.sort(np.pad(packed, ((0, 0), (0, 3))).view(np.uint64).ravel())
        plain = anchors >> np.uint64(1)
        again = (anchors & np.uint64(1)).astype(bool)
        again[1:] |= plain[1:] == plain[:-1]
        return pa.table({"shard": group.column("shard").slice(0, 1), "file": [write_arrays(folder, {"anchors": np.unique(plain[again])})]})

    listed = numbered.select("text").mapInArrow(list_anchors, "shard int, anchors binary")
    files = {r["shard"]: r["file"] for r in listed.groupBy("shard").applyInArrow(keep_repeated, "shard int, file string").collect()}

    def surroundings(batches):
        for batch, data, offsets in text_blocks(batches, max_bytes=1 << 20):
            anchors, starts, runs, text = find_anchors(data, offsets, length)
            anchors = anchors >> np.uint64(64 - ANCHOR_BITS)
            order = np.argsort(anchors)
            edges = np.searchsorted(anchors[order], np.arange(shards + 1) * (1 << ANCHOR_BITS) // shards)
            wanted = np.zeros(len(anchors), bool)
            for s, name in files.items():
                rows, known = order[edges[s] : edges[s + 1]], _repeated_anchors(folder, name)
                if len(rows) and len(known):
                    wanted[rows] = known[np.minimum(np.searchsorted(known, anchors[rows]), len(known) - 1)] == anchors[rows]
            anchors, starts, runs, text = (a[wanted] for a in (anchors, starts, runs, text))
            sizes = runs + length - 1
            # Texts that repeat a word over and over have many equal pieces; one row serves them all.
            codes = _CODES[data[gather_runs(starts, sizes)]]
            powers = np.cumprod(np.full(int(sizes.max()) if len(sizes) else 0, _BASE, np.uint64))
            content = np.add.reduceat(codes * powers[gather_runs(sizes * 0, sizes)], np.cumsum(sizes) - sizes) if len(sizes) else codes
            key = mix(mix(content + sizes.astype(np.uint64)) + text.astype(np.uint64))
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            # Back in the order of the texts, in which rows compress better.
            order = np.argsort(first)
            first, which = first[order], np.argsort(order)[which]
            where = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(first)))]).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(where), pa.array((starts - offsets[text])[np.argsort(which, kind="stable")]))
            anchors, starts, sizes, text = (a[first] for a in (anchors, starts, sizes, text))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[gather_runs(starts, sizes)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array((anchors & np.uint64(0xFFFFF)).astype(np.int32)), batch.column("doc_id").take(pa.array(text)), places, pieces],
                ["anchor", "doc_id", "places", "bytes"],
            )

    def scan(batches):
        family = SuffixFamily()
        for batch in batches:
            data, offsets = flat_text(batch.column("bytes"))
            runs = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(batch)), runs)
            at = gather_runs(offsets[:-1], runs)
            suffixes = run_hashes(data, length)[at] if len(at) else np.zeros(0, np.uint64)
            repeated = family.add(suffixes, batch.column("doc_id").to_numpy()[owner])
            # Neighbouring repeated suffixes of one piece make one span.
            inside = np.flatnonzero(repeated)
            fresh = np.ones(len(inside), bool)
            fresh[1:] = (np.diff(inside) != 1) | (owner[inside][1:] != owner[inside][:-1])
            first, last = inside[fresh], inside[np.append(np.flatnonzero(fresh)[1:] - 1, len(inside) - 1)] if len(inside) else inside
            begin = at[first] - offsets[owner[first]]
            rows = batch.select(["doc_id", "places"]).take(pa.array(owner[first]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(begin), pa.array(begin + last - first + length)], ["doc_id", "places", "begin", "end"]
            )

    # Smaller partitions than usual: a task keeps every different suffix it has seen.
    partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = numbered.mapInArrow(surroundings, "anchor int, doc_id long, places array<long>, bytes binary")
    spans = pieces.repartition(partitions, "anchor").sortWithinPartitions("doc_id").mapInArrow(
        scan, "doc_id long, places array<long>, begin long, end long"
    )
    spans = spans.select("doc_id", F.explode("places").alias("place"), "begin", "end")
    # A span travels as one number, its start above its end: a text has fewer than 2^31 bytes.
    span = F.shiftleft(F.col("place") + F.col("begin"), 32).bitwiseOR(F.col("place") + F.col("end"))
    spans = spans.select("doc_id", span.alias("span")).groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("found"))

    def cut(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            left, removed, merged = [], [], []
            for i, found in enumerate(batch.column("found").to_pylist()):
                text, runs = data[offsets[i] : offsets[i + 1]].tobytes(), []
                for span in found or []:
                    start, end = span >> 32, span & 0xFFFFFFFF
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                kept = [text[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(text)], strict=True)]
                left.append(b"".join(kept))
                removed.append(len(text) - len(left[-1]))
                merged.append([{"start": a, "end": b} for a, b in runs])
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(left, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(merged, span_type)],
                ["doc_id", "text", "n_bytes", "n_removed", "spans"],
            )

    return documents.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, text binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
    )
