"""Personal data: patterns against their plain form, the tagger on held-out texts.  All names, numbers and addresses are made up."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteflow.llm import personal_data
from quoteflow.llm.personal_data import (
    CARD, EMAIL, IP, KINDS, PHONE, find_patterns, find_personal_data, fit_personal_data_tagger, is_card_number, reconcile, rewrite, training_windows,
)
from quoteflow.llm.span_tagger import SpanTagger, tagged_spans

SCHEMA = "doc_id long, text string, spans string, kind int"
PLAIN = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([\x20-]?[0-9])+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == IP:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == CARD:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == EMAIL or 10 <= len(digits) <= 15


def plain_patterns(text):
    return sorted((m.start(), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0]))


@settings(max_examples=400, deadline=None)
@given(st.text("a.@-+0 1259(é", max_size=40) | st.lists(st.sampled_from(["a@b.c", "@", ".d", "1.2.3.4", "0004.", "4111 1111-1111 1111", "+1 (555) 555-5555", "é", " "])).map("".join))
def test_patterns_equal_their_plain_form(text):
    assert find_patterns(text) == plain_patterns(text)


def test_long_runs_are_cheap():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "999." * 60_000, "+1(" * 60_000, "a@b" * 60_000):
        assert find_patterns(text) == []


def made_up_card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if is_card_number(digits + c))


def made_up_span(kind, rng):
    if kind == EMAIL:
        return f"{rng.choice(['ana', 'b.lee', 'kim_7', 'info'])}{rng.randint(1, 99)}@{rng.choice(['mail', 'post', 'web'])}{rng.randint(1, 9)}.example.{rng.choice(['com', 'org'])}"
    if kind == IP:
        return ".".join(str(rng.randint(1, 255)) for _ in range(4))
    return made_up_card(rng) if kind == CARD else f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"


def words(rng, count):
    return " ".join(rng.choices(["the", "a", "Order", "was", "sent", "dot", "at", "und", "für", "casa,", "ready.", "No", "12 boxes", "in 2024,"], k=count))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [f"{words(rng, rng.randint(3, 30))} {made_up_span(i % 4, rng)} {words(rng, 12)}" for i in range(480)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(None, None, None, None)]
    return fit_personal_data_tagger(spark.createDataFrame(rows, SCHEMA).repartition(3), examples=100)


def test_tagger_finds_other_notations_in_held_out_texts(spark, tagger):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(400):
        kind, lead = i % 4, words(rng, rng.randint(0, 60))
        span = rewrite(kind, made_up_span(kind, rng), rng)
        lead = lead + " " if lead else lead
        rows.append((i, f"{lead}{span} {words(rng, 20)}", None, None))
        want[i] = (len(lead), KINDS[kind], len(lead) + len(span))
    plain = [(1000 + i, words(rng, 80), None, None) for i in range(200)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows + plain, SCHEMA), tagger).collect()}
    hits = sum([(s["start"], s["kind"], s["end"]) for s in found[i]] == [w] for i, w in want.items())
    assert hits / len(want) > 0.85
    assert sum(bool(found[i]) for i, *_ in plain) <= 2


def test_patterns_stay_and_odd_rows_have_no_spans(spark, tagger):
    rng = random.Random(3)
    texts = [None, "", " ", "🙂 " + made_up_span(EMAIL, rng), "x" * 30_000 + " " + made_up_span(CARD, rng) + " y" * 30_000, " ".join(made_up_span(i % 4, rng) for i in range(300))]
    texts += [texts[3]] * 2
    rows = find_personal_data(spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), tagger).collect()
    assert len(rows) == len(texts)
    for with_tagger in (rows, find_personal_data(spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), None).collect()):
        for row, text in zip(with_tagger, texts, strict=True):
            assert [(s["start"], s["kind_number"], s["end"]) for s in row["spans"] if s["by_pattern"]] == plain_patterns(text or "")
            added = [s for s in row["spans"] if not s["by_pattern"]]
            assert all(a["end"] <= b["start"] or b["end"] <= a["start"] for a in added for b in row["spans"] if a is not b)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_personal_data_tagger(empty) is None
    assert find_personal_data(empty, None).count() == 0


def test_windows_are_reconciled_over_the_whole_text():
    found = [(3, 100, CARD, 110), (40, 96, CARD, 115), (40, 96, CARD, 115), (5, 200, PHONE, 212), (9, 300, IP, 310)]
    assert reconcile(found, [(205, 207), (10, 20)]) == [(96, CARD, 115), (300, IP, 310)]


def test_decoding_finds_the_best_tag_sequence():
    import itertools

    tagger = SpanTagger(1)
    windows = np.random.default_rng(0).integers(0, 60, (5, 6)).astype(np.uint8)
    scores, moves = tagger.scores(windows), tagger.moves()
    for row, tags in zip(scores, tagger.decode(windows), strict=True):
        allowed = [p for p in itertools.product(range(3), repeat=6) if p[0] != 2 and all(tagger.possible[a, b] for a, b in itertools.pairwise(p))]
        best = max(allowed, key=lambda p: sum(row[i, t] for i, t in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p)))
        assert tuple(tags) == best
    assert list(tagged_spans(np.array([[0, 1, 2, 1, 0, 0], [1, 2, 2, 2, 2, 2]]))) == [(0, 0, 1, 3), (0, 0, 3, 4), (1, 0, 0, 6)]


def test_training_windows_mark_every_span():
    rng = random.Random(4)
    examples = [(k, "call 10.1.2.3 or ", made_up_span(k, rng), " now") for k in range(4)]
    windows, tags = training_windows(examples)
    assert windows.shape == tags.shape == (4 * (1 + personal_data.REWRITTEN + personal_data.REPLACED), 96)
    assert {kind for _, kind, _, _ in tagged_spans(tags)} == set(range(4))
