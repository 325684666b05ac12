"""Token alignment against a plain comparison of all token pairs."""

import hashlib
import os
import random
from collections import Counter

import pytest

from quoteflow.llm import token_alignment
from quoteflow.llm.token_alignment import Tokenizers, align_tokens, linked_id_counts

ODD = [None, "", " ", "a", "two  spaces\tand\ttabs\r\n", "naïve é é 中文 🙂👍🏽", "x</s><unk><|endoftext|>y <0x41>", "▁ mark▁s", " 　", "same text", "same text"]
SCHEMA = "doc_id long, text string, n_a string, pairs int"


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(5)
    words = ["the", "thing", " of", "Ünïcode", "12345", "x,y", "aaaaaaaaaaaaaaaa", "\n\n", "don't", "中文字"]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)] + ["word " * 40_000]


def plain_alignment(tokenizers, text):
    """Ids of both sides, groups and links of one text, comparing neighbours byte by byte."""
    sides = []
    encoded = tokenizers.first.encode(" " + text, add_special_tokens=False).ids, tokenizers.second.encode(text)
    for ids, spelled in zip(encoded, tokenizers.bytes, strict=True):
        tokens, at = [], 0
        for i in ids:
            tokens.append((at, at := at + len(spelled[i].as_py()), i))
        if b"".join(spelled[i].as_py() for i in ids) != (" " + text).encode():
            return [], [], [], []
        sides.append(tokens)
    first, second = sides
    links, low = [], 0
    for i, (start, end, _) in enumerate(first):
        while second[low][1] <= start:
            low += 1
        j = low
        while j < len(second) and second[j][0] < end:
            links.append((i, j))
            j += 1
    ends = sorted({t[1] for t in first} & {t[1] for t in second})
    groups = [(sum(t[1] <= e for t in first), sum(t[1] <= e for t in second)) for e in ends] if len(text) < 5000 else None
    return [t[2] for t in first], [t[2] for t in second], groups, links


@pytest.fixture(scope="module")
def wanted():
    tokenizers = Tokenizers(*[open(f, "rb").read() for f in files()])
    return [plain_alignment(tokenizers, t) if t else ([], [], [], []) for t in texts()]


def documents(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts())], SCHEMA)


def test_alignment_equals_a_plain_comparison(spark, wanted):
    rows = align_tokens(documents(spark).repartition(3), *files()).orderBy("doc_id").collect()
    for row, (first, second, groups, links) in zip(rows, wanted, strict=True):
        assert (row["first_ids"], row["second_ids"]) == (first, second)
        assert [tuple(link) for link in row["links"]] == links
        assert groups is None or [tuple(g) for g in row["group_ends"]] == groups
    assert sum(bool(w[0]) for w in wanted) > 35


def test_counts_cover_all_documents(spark, wanted, monkeypatch):
    monkeypatch.setattr(token_alignment, "FILE_PAIRS", 20)
    counts = Counter(pair for a, b, _, links in wanted for pair in {(a[i], b[j]) for i, j in links})
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = linked_id_counts(documents(spark).repartition(4), *files()).orderBy("doc_id").collect()
    for row, (first, second, groups, links) in zip(rows, wanted, strict=True):
        found = [counts[first[i], second[j]] for i, j in links]
        best = sum(n == highest[first[i]] for n, (i, _) in zip(found, links, strict=True))
        assert (row["n_a"], row["n_b"], row["n_links"], row["n_best"], row["count_sum"]) == (len(first), len(second), len(links), best, sum(found))
        if groups is None:
            continue
        assert row["n_groups"] == len(groups)
        starts = [(0, 0), *groups]
        text = ";".join(
            ",".join(map(str, first[a:c])) + "|" + ",".join(map(str, second[b:d])) for (a, b), (c, d) in zip(starts, groups)
        )
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if first else "")


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert linked_id_counts(empty, *files()).count() == align_tokens(empty, *files()).count() == 0
