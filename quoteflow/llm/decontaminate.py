"""Benchmark decontamination: find benchmark items, also slightly edited ones, inside documents.

A window of a document matches an item when few word edits turn one into the
other.  A random walk over both texts (the CGK embedding) maps a small edit
distance to a small Hamming distance: both walks read the same coin for the
same word and step, so they fall into line again after an edit.  Repeated
sampling of a few steps then serves as a hash: a window and an item that agree
in one sample become candidates, and their edit distance is computed exactly.

The longer two texts are, the less often their walks stay in step.  Items are
therefore searched for in sections of at most SECTION words.  When an item is
edited by some share of its words, one section at least is edited by no more
than that share of its own, so where a section is found, the whole item is
compared with the text around it.

Windows as long as a section start at every word.  One edit changes two pairs of
neighbouring words at most, so before the walks, windows that share too few
pairs with the sections of their length are passed over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import byte_codes, mix, text_blocks, word_hashes
from quoteflow.llm.rows import choose_rows
from quoteflow.workspace import ship_library

#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
WORD_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))
SLOTS = 1 << 20
#: Most words of an item that are searched for as one.
SECTION = 20


class ItemIndex:
    """Benchmark items hashed by samples of their random walks."""

    def __init__(self, ids: list, texts: list[str], edit_share: float, repeats: int, sampled: int):
        self.edit_share, self.repeats = edit_share, repeats
        column = pa.array(texts, pa.large_string())
        blocks = list(text_blocks([pa.RecordBatch.from_arrays([column], ["text"])], max_bytes=1 << 40))
        words, ends = word_hashes(*blocks[0][1:], WORD_CODES) if blocks else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, ends[:-1], ends[1:], strict=True) if b > a]
        #: Item, first word in it, and words of each section.
        self.sections = []
        for i, (_, w) in enumerate(self.items):
            cuts = np.linspace(0, len(w), -(-len(w) // SECTION) + 1).astype(int).tolist()
            self.sections += [(i, a, w[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        rng = np.random.default_rng(5)
        self.groups = []
        sizes = np.array([len(w) for *_, w in self.sections], np.int64)
        shortest = 1
        while len(sizes) and shortest <= sizes.max():
            longest = max(shortest, int(shortest * 1.3))
            group = np.flatnonzero((sizes >= shortest) & (sizes <= longest))
            if len(group):
                least = int(sizes[group].min())
                known = np.zeros(SLOTS, bool)
                for i in group:
                    known[self.pair_slots(self.sections[i][2])[:-1]] = True
                # A walk moves half a word a step on average.
                steps = [np.sort(rng.choice(max(2 * least - 2, 1), min(sampled, max(2 * least - 2, 1)), replace=False)) for _ in range(repeats)]
                # One row for each section, with room for walks that run past its end.
                rows = np.zeros((len(group), int(sizes[group].max()) + 2 * least), np.uint64)
                for row, i in zip(rows, group, strict=True):
                    row[: sizes[i]] = self.sections[i][2]
                tables = []
                for r in range(repeats):
                    keys = self.walk(rows.ravel(), np.arange(len(group)) * rows.shape[1], steps[r], r)
                    order = np.argsort(keys, kind="stable")
                    tables.append((keys[order], group[order]))
                self.groups.append((least, int(sizes[group].max()), known, steps, tables))
            shortest = longest + 1

    @staticmethod
    def pair_slots(words: np.ndarray) -> np.ndarray:
        """A number below SLOTS for each word and the one after it."""
        after = np.append(words[1:], np.uint64(0))
        return ((words * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(44)).astype(np.int64)

    @staticmethod
    def walk(words: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
        """Hash of the words that walks from ``starts`` read at the sampled steps."""
        at, key = starts.copy(), np.full(len(starts), seed, np.uint64)
        padded = np.append(words, np.uint64(0))
        wanted = set(steps.tolist())
        for step in range(int(steps[-1]) + 1):
            word = padded[np.minimum(at, len(words))]
            if step in wanted:
                key = mix(key ^ word)
            coin = (word ^ np.uint64(seed * 7919 + step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            at += ((coin ^ (coin >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(np.int64)
        return key

    def matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, first word, edits)`` for every item found in every text."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        total = len(words)
        text_end = np.repeat(ends[1:], np.diff(ends))
        slots = self.pair_slots(words)
        for least, most, known, steps, tables in self.groups:
            shared = np.concatenate([[0], np.cumsum(known[slots])])
            starts = np.arange(total)
            # The last word of a window begins no pair of it.
            within = np.maximum(np.minimum(starts + most + int(self.edit_share * most), text_end) - 1, starts)
            needed = min(size - 1 - 2 * int(self.edit_share * size) for size in range(least, most + 1))
            starts = starts[shared[within] - shared[:-1] >= needed]
            tried: Counter[tuple[int, int]] = Counter()
            for r in range(self.repeats):
                if not len(starts):
                    break
                keys, sections = tables[r]
                found = self.walk(words, starts, steps[r], r)
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                hit = np.flatnonzero(high > low)
                tried.update((int(starts[h]), int(sections[j])) for h in hit for j in range(low[h], high[h]))
            # The windows on which most samples agree come first; one match of an item in a text is enough.
            for start, section in sorted(tried, key=lambda pair: (-tried[pair], pair)):
                text = int(np.searchsorted(ends, start, "right")) - 1
                item, before, part = self.sections[section]
                if (text, item) in best:
                    continue
                limit = int(self.edit_share * len(part))
                if prefix_edits(part, words[start : min(start + len(part) + limit, int(ends[text + 1]))])[0] > limit:
                    continue
                wanted = self.items[item][1]
                limit = int(self.edit_share * len(wanted))
                first = max(start - before - limit, int(ends[text]))
                edits, place = least_edits(wanted, words[first : min(start - before + len(wanted) + limit, int(ends[text + 1]))])
                if edits <= limit:
                    best[text, item] = (edits, first + place - int(ends[text]))
        for (text, item), (edits, start) in sorted(best.items()):
            yield text, item, start, edits


def prefix_edits(item: np.ndarray, window: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Fewest word insertions, deletions and replacements that turn ``item`` into a prefix of ``window``, and its length.

    With ``anywhere``, the words may also begin later in the window; the second number is then where they end.
    Of several ends, the one nearest to the item's own length is taken.
    """
    if len(window) >= len(item) and (item == window[: len(item)]).all():
        return 0, len(item)
    places = np.arange(len(window) + 1)
    row = np.zeros_like(places) if anywhere else places
    for i, word in enumerate(item, 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (window != word))
        # Insertions: the least of all earlier cells plus the distance from them.
        row = np.minimum.accumulate(np.concatenate([[i], step]) - places) + places
    ends = np.flatnonzero(row == row.min())
    return int(row.min()), int(ends[np.abs(ends - len(item)).argmin()])


def least_edits(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some run of words of ``window``, and where that run begins."""
    edits, end = prefix_edits(item, window, anywhere=True)
    return edits, end - prefix_edits(item[::-1], window[:end][::-1])[1]


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    repeats: int = 32,
    sampled: int = 4,
    items_at_once: int = 20_000,
) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it.

    Columns: ``doc_id``, ``item_id``, ``start_word`` (where it begins),
    ``edits`` and ``item_words``.  An item occurs when at most ``edit_share`` of
    its number of words must be edited; case and punctuation do not count.
    The search samples: copies without edits are always found, and of items
    edited close to ``edit_share`` about one in a hundred is missed at the
    default ``repeats``, whatever their length.
    Null texts, and items without words, match nothing.  The benchmark is
    searched for in blocks of ``items_at_once`` items, so only a bounded part
    of it is held in memory at once.
    """
    spark = documents.sparkSession
    ship_library(spark)
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, start_word long, edits int, item_words int"
    result = spark.createDataFrame([], schema)
    block: list = []

    def search(items: list) -> DataFrame:
        index = spark.sparkContext.broadcast(
            ItemIndex([r["item_id"] for r in items], [r["text"] for r in items], edit_share, repeats, sampled)
        )

        def find(batches):
            for batch, data, offsets in text_blocks(batches, max_bytes=2 << 20):
                found = list(index.value.matches(*word_hashes(data, offsets, WORD_CODES)))
                texts, items, starts, edits = zip(*found, strict=True) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(texts, pa.int64())),
                        pa.array([index.value.items[i][0] for i in items], pa.int64() if item_type == "bigint" else None),
                        pa.array(starts, pa.int64()),
                        pa.array(edits, pa.int32()),
                        pa.array([len(index.value.items[i][1]) for i in items], pa.int32()),
                    ],
                    ["doc_id", "item_id", "start_word", "edits", "item_words"],
                )

        return documents.select("doc_id", "text").mapInArrow(find, schema)

    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == items_at_once:
            result, block = result.union(search(block)), []
    return result.union(search(block)) if block else result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs."""
    return choose_rows(documents, lambda rows: benchmark_matches(rows, benchmark).select("doc_id").distinct(), "left_anti")
