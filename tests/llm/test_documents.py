"""Exact and near duplicates, language, decontamination and encoding on small tables made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.bpe import decode_ids, encode_texts, encoding_digests
from quoteflow.llm.components import connected_components
from quoteflow.llm.decontaminate import benchmark_matches, without_benchmark
from quoteflow.llm.exact_duplicates import exact_duplicates
from quoteflow.llm.language import fit_language_network, identify_languages
from quoteflow.llm.near_duplicates import _describe_sets, _neighbours, near_duplicates

SCHEMA = "doc_id long, text string, lang string, keep_id long, n long"
SPACE = re.compile(r"[\x20\x09-\x0D]")


def table(spark, texts, langs=None):
    """Documents numbered from 0, with further columns whose names clash with the operators' own."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    words = ["the", "A", "naïve", "x  y", "中文", "<|endoftext|>", "I'll", "3.14", "\n\n", "\t", "🙂", "é"]
    long_text = " ".join(rng.choice(words) for _ in range(30_000))
    mixed = ["".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n"]) for _ in range(12)) for _ in range(60)]
    return [None, "", " ", "\n \t", "a", "a b", "A  b", long_text, long_text, *mixed]


def check_copies(spark, texts, **options):
    rows = {r["doc_id"]: r for r in exact_duplicates(table(spark, texts), **options).collect()}
    assert len(rows) == len(texts)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(SPACE.sub("", text or ""), []).append(i)
    for normal, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, hashlib.sha256(normal.encode()).hexdigest())


def test_exact_duplicates_keep_the_longest_original(spark, odd_texts):
    check_copies(spark, odd_texts)


def test_exact_duplicates_compare_texts_whose_hashes_collide(spark):
    check_copies(spark, ["ab", "b a", "a b", "cd", "c\td", None, "abc"], fingerprint=lambda text: F.length(text).cast("string"))


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        words = [w for w in SPACE.split("".join(c.lower() if c.isascii() else c for c in text or "")) if w]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 100)])
def test_near_duplicates_equal_brute_force(spark, odd_texts, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [t for t in odd_texts if t is None or len(t) < 10_000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(4, 120))
        for edits in (0, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    got = sorted(map(tuple, near_duplicates(table(spark, texts), size, percent).collect()))
    assert got == brute_components(texts, size, percent)


def test_near_duplicates_of_a_large_loose_group(spark):
    """Copies of one text with so many edits that most pairs of copies are not linked."""
    rng = random.Random(9)
    base = [f"b{i}" for i in range(90)]
    texts = []
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(90), rng.randint(1, 4)):
            words[place] = f"e{rng.randrange(40)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=90)) for _ in range(40)]
    got = sorted(map(tuple, near_duplicates(table(spark, texts), 3, 90).collect()))
    assert got == quick_components(texts, 3, 90)


def test_neighbours_too_unlike_are_not_paired(spark):
    """Texts that share three fifths of their words often meet in the sort, but cannot be linked."""
    texts = [" ".join([f"b{i}" for i in range(60)] + [f"t{n}w{i}" for i in range(40)]) for n in range(200)]
    sets = _describe_sets(table(spark, texts), 5)
    assert _neighbours(sets, 80).count() == 0


def quick_components(texts, size, percent):
    """As ``brute_components``, for texts of ``size`` or more words in lower case."""
    sets = [{tuple(w[i : i + size]) for i in range(len(w) - size + 1)} for w in (t.split() for t in texts)]
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    root = list(range(len(texts)))
    for start in range(len(texts)):
        waiting = [start] if root[start] == start else []
        while waiting:
            for j in near[waiting.pop()]:
                if root[j] > start:
                    root[j] = start
                    waiting.append(j)
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_long_words_of_a_regular_pattern_are_told_apart(spark):
    """A Thue-Morse word and its complement, whose polynomial hashes modulo 2^64 are equal."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    assert [r["component_id"] for r in near_duplicates(table(spark, texts)).orderBy("doc_id").collect()] == [0, 1]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = [r["ids"] for r in encode_texts(table(spark, texts), path).orderBy("doc_id").collect()]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7), (70, 70)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    # Two made-up languages with their own syllables.
    make = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ver", "ung", "ein"]}
    pairs = [(" ".join("".join(rng.choices(make[lang], k=3)) for _ in range(rng.randint(3, 200))), lang) for lang in ("aa", "bb") * 60]
    texts, langs = map(list, zip(*pairs, strict=True))
    network = fit_language_network(table(spark, texts[:90], langs[:90]))
    found = identify_languages(table(spark, [*texts[90:], None, "", "12 !?"]), network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == [*langs[90:], "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert fit_language_network(table(spark, ["a"])) is None
    assert identify_languages(table(spark, ["a"]), None).first()["lang_pred"] == "und"


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "bcdfgh" for b in ("ana", "olo", "iri", "ucu", "ede", "asta", "orm", "ix")]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (14, 30, 55)]
    filler = lambda: " ".join(rng.choices(vocabulary, k=80))
    edited = items[1].split()
    edited[10] = "other"
    del edited[20]
    texts = [filler(), f"{filler()} {items[0].upper()}! {filler()}", " ".join([filler(), *edited]), items[2], None, "", " ".join(items[2].split()[:20])]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "?!")], "item_id long, text string")
    documents = table(spark, texts)
    for at_once in (20_000, 2):
        found = benchmark_matches(documents, benchmark, items_at_once=at_once).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["item_id"], r["start_word"], r["edits"]) for r in found] == [(1, 0, 80, 0), (2, 1, 80, 2), (3, 2, 0, 0)]
    clean = without_benchmark(documents, benchmark)
    assert clean.columns == documents.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [0, 4, 5, 6]
    assert benchmark_matches(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [30, 60, 150, 400])
def test_benchmark_items_of_any_length_are_found_with_many_edits(spark, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [rng.choices(vocabulary, k=size) for _ in range(40)]
    texts = []
    for item in items:
        words = list(item)
        for _ in range(size * 19 // 100):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        texts.append(" ".join(rng.choices(vocabulary, k=50) + words + rng.choices(vocabulary, k=50)))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = benchmark_matches(table(spark, texts), benchmark).collect()
    assert all(r["doc_id"] == r["item_id"] and abs(r["start_word"] - 50) <= size // 5 for r in found)
    assert len(found) >= 39


def test_encoding_equals_the_tokenizers_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    documents = table(spark, odd_texts)
    encoded = encode_texts(documents, path)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    assert [r["ids"] for r in encoded.orderBy("doc_id").collect()] == want
    assert [r["text"] for r in decode_ids(encoded, path).orderBy("doc_id").collect()] == [t or "" for t in odd_texts]
    digests = encoding_digests(documents, path).orderBy("doc_id").collect()
    for row, text, ids in zip(digests, odd_texts, want, strict=True):
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    results = [exact_duplicates(empty), near_duplicates(empty), identify_languages(empty, None), benchmark_matches(empty, items), encode_texts(empty, path)]
    assert [r.count() for r in results] == [0] * len(results)
