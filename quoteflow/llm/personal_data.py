"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what is written in the usual way.  A sequence tagger adds what is
written otherwise, such as ``name (at) host dot org`` or a phone number without
its plus sign.  It learns from the spans that the patterns find in the texts
themselves: each is shown as it is, rewritten in other notations, and replaced
by numbers that are no personal data.

The tagger reads overlapping windows.  Where their spans disagree, the one that
lies deepest inside its window wins, over the whole text.  A tagged span must
still hold a possible address or number, which needs a digit, an ``@`` or a
bracketed ``at`` or ``dot`` in it; windows without any are not read.
"""

from __future__ import annotations

import bisect
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.arrays import text_blocks
from quoteflow.llm.span_tagger import PADDING, WINDOW, SpanTagger, character_codes, tagged_spans
from quoteflow.workspace import ship_library

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
STEP = WINDOW // 2
#: Spans of each kind that the tagger learns from.
EXAMPLES = 200
#: How often each of them is shown in another notation, and replaced by something else.
REWRITTEN, REPLACED = 3, 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_AT = re.compile(r"\s*[\[({]\s*at\s*[\])}]\s*|\s+at\s+|\s*@\s*", re.IGNORECASE)
_DOT = re.compile(r"\s*[\[({]\s*dot\s*[\])}]\s*|\s+dot\s+|\s*\.\s*", re.IGNORECASE)
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SIGN = re.compile(r"[0-9@]|[\[({]\s?(?:at|dot)\s?[\])}]|\sdot\s", re.IGNORECASE)


def _digits(text: str) -> str:
    return _NO_DIGIT.sub("", text)


def is_card_number(digits: str) -> bool:
    """14 to 19 digits with a valid Luhn check digit."""
    if not 14 <= len(digits) <= 19:
        return False
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_address(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything written in the usual way, in text order."""
    spans = []
    free = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            free = host.end()
            spans.append((start, EMAIL, free))
    spans += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if _is_address(m[0].split("."))]
    spans += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text) if is_card_number(_digits(m[0]))]
    spans += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def is_possible(kind: int, text: str) -> bool:
    """Whether a tagged span holds an address or number of its kind, in any notation."""
    if not _SIGN.search(text):
        return False
    if kind == EMAIL:
        return _EMAIL.fullmatch(_DOT.sub(".", _AT.sub("@", text))) is not None
    if kind == IP:
        return _is_address(re.findall("[0-9]+", text))
    return is_card_number(_digits(text)) if kind == CARD else 10 <= len(_digits(text)) <= 15


# ---- learning ------------------------------------------------------------------------


def rewrite(kind: int, text: str, rng: random.Random) -> str:
    """The same address or number in a notation that the patterns do not know."""
    if kind == EMAIL:
        name, host = text.split("@")
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), (" [at] ", " [dot] "), (" @ ", "."), ("(at)", ".")])
        return name + at + host.replace(".", dot)
    if kind == IP:
        return text.replace(".", rng.choice(["[.]", " . ", "(.)", "-"]))
    digits = _digits(text)
    if kind == CARD:
        return rng.choice([".", "/", "_", "  ", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    country = rng.choice(["", "", "00" + digits[:-10] + " ", digits[:-10] + "-"])
    return country + rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}"]).format(area, first, last)


def something_else(rng: random.Random) -> str:
    """A number that is no personal data: a date, an amount, a version, a hash, an order number."""
    number = lambda size: "".join(rng.choices("0123456789", k=size))
    return rng.choice(
        [
            f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)} 1{number(1)}:{rng.randint(10, 59)}:{rng.randint(10, 59)}",
            f"{rng.randint(1, 999)},{number(3)},{number(3)}.{number(2)}",
            f"v{rng.randint(0, 20)}.{rng.randint(0, 20)}.{rng.randint(0, 300)}",
            "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 32, 40]))),
            number(rng.choice([1, 2, 4, 6, 8, 11, 13, 16, 20])),
            f"{rng.randint(1, 31)}.{rng.randint(1, 12)}.20{number(2)}",
            f"at {number(2)} dot {number(1)}",
        ]
    )


def training_windows(examples: list[tuple[int, str, str, str]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of windows made from examples: a span's kind, the text before it, its text, the text after it."""
    rng = random.Random(seed)
    codes, tags = [], []
    for kind, before, span, after in examples:
        shown = [(kind, span)] + [(kind, rewrite(kind, span, rng)) for _ in range(REWRITTEN)] + [(None, something_else(rng)) for _ in range(REPLACED)]
        for label, text in shown:
            lead = before[len(before) - rng.randint(0, min(len(before), max(0, WINDOW - len(text)))) :]
            spans = find_patterns(lead) + ([(len(lead), label, len(lead) + len(text))] if label is not None else [])
            spans += [(s + len(lead) + len(text), k, e + len(lead) + len(text)) for s, k, e in find_patterns(after)]
            window = character_codes(lead + text + after)[:WINDOW]
            row = np.zeros(WINDOW, np.int64)
            for start, k, end in spans:
                row[start:end] = 2 + 2 * k
                row[start : start + 1] = 1 + 2 * k
            codes.append(np.pad(window, (0, WINDOW - len(window)), constant_values=PADDING))
            tags.append(row)
    return np.array(codes), np.array(tags)


def fit_personal_data_tagger(documents: DataFrame, examples: int = EXAMPLES) -> SpanTagger | None:
    """Train on spans that the patterns find in ``documents``, at most ``examples`` of each kind.

    They are drawn by a hash of their text and surroundings, and one task trains
    on them.  Returns None when the patterns find nothing.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def surroundings(batches):
        for batch, _, _ in text_blocks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                for start, kind, end in find_patterns(text) if text and _SIGN.search(text) else ():
                    if end - start <= WINDOW:
                        rows.append((kind, text[max(0, start - WINDOW) : start], text[start:end], text[end : end + WINDOW]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int32(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["kind", "before", "span", "after"])

    found = documents.select("text").mapInArrow(surroundings, "kind int, before string, span string, after string")
    drawn = Window.partitionBy("kind").orderBy(F.xxhash64("before", "span", "after"), "before", "span", "after")
    sample = sorted(map(tuple, found.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= examples).drop("n").collect()))
    if not sample:
        return None

    def train(batches):
        tagger = SpanTagger(len(KINDS))
        tagger.train(*training_windows(sample))
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"tagger": [tagger.to_bytes()] * len(batch)})

    return SpanTagger.from_bytes(spark.range(0, 1, 1, 1).mapInArrow(train, "tagger binary").first()[0])


# ---- finding -------------------------------------------------------------------------


def _windows(codes: list[np.ndarray], signs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows that hold a sign: their characters, their texts and where they start."""
    padded = [np.append(c, np.full(WINDOW, PADDING, np.uint8)) for c in codes]
    offsets = np.cumsum([0, *map(len, padded)])
    starts = [np.unique(np.maximum(np.concatenate([s // STEP, s // STEP - 1]), 0)) * STEP for s in signs]
    owner = np.repeat(np.arange(len(codes)), list(map(len, starts)))
    starts = np.concatenate(starts)
    return np.concatenate(padded)[(offsets[owner] + starts)[:, None] + np.arange(WINDOW)], owner, starts


def reconcile(found: list[tuple[int, int, int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans from all windows of a text that exclude each other, deepest inside their window first, and leave ``taken`` alone.

    ``found`` has each span's depth, start, kind and end.
    """
    kept = []
    edges: list[tuple[int, int]] = []
    for start, end in sorted(taken):
        if edges and start < edges[-1][1]:
            edges[-1] = (edges[-1][0], max(end, edges[-1][1]))
        else:
            edges.append((start, end))
    for _, start, kind, end in sorted(set(found), key=lambda f: (-f[0], *f[1:])):
        at = bisect.bisect_left(edges, (end,))
        if at == 0 or edges[at - 1][1] <= start:
            edges.insert(at, (start, end))
            kept.append((start, kind, end))
    return sorted(kept)


def tag_texts(tagger: SpanTagger, texts: list[str], taken: list[list[tuple[int, int, int]]], at_once: int = 512) -> Iterator[list[tuple[int, int, int]]]:
    """The spans that the tagger adds to those already ``taken`` in each text."""
    codes, signs, owners = [], [], []
    for i, text in enumerate(texts):
        places = np.array([m.start() for m in _SIGN.finditer(text)], np.int64)
        if len(places):
            codes.append(character_codes(text))
            signs.append(places)
            owners.append(i)
    found: list[list] = [[] for _ in texts]
    if codes:
        windows, owner, starts = _windows(codes, signs)
        for first in range(0, len(windows), at_once):
            for row, kind, start, end in tagged_spans(tagger.decode(windows[first : first + at_once])):
                text, base = owners[owner[first + row]], int(starts[first + row])
                if is_possible(kind, texts[text][base + start : base + end]):
                    found[text].append((min(start, WINDOW - end), base + start, kind, base + end))
    for spans, known in zip(found, taken, strict=True):
        yield reconcile(spans, [(s, e) for s, _, e in known])


def find_personal_data(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` for every row.

    A span has ``start`` and ``end`` in characters, its ``kind`` and its number in
    ``KINDS``, and ``by_pattern``, which is false for those that the tagger adds.
    Spans are in text order.  Spans of the patterns may overlap if their kinds
    differ; added ones overlap no other.  Null and empty texts have none.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def find(batches):
        for batch, _, offsets in text_blocks(batches, max_bytes=1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            usual = [find_patterns(t) if _SIGN.search(t) else [] for t in texts]
            added = tag_texts(tagger, texts, usual) if tagger else ([] for _ in texts)
            spans = []
            for known, new in zip(usual, added, strict=True):
                both = [(*s, True) for s in known] + [(*s, False) for s in new]
                spans.append([{"start": s, "kind_number": k, "end": e, "kind": KINDS[k], "by_pattern": p} for s, k, e, p in sorted(both)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    span = "struct<start: int, kind_number: int, end: int, kind: string, by_pattern: boolean>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans array<{span}>")


SPAN = pa.struct([("start", pa.int32()), ("kind_number", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_pattern", pa.bool_())])
