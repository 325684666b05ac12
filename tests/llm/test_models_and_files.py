"""Token files, the bigram model, licences and secrets on small tables made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.license_rules import SENTENCES, apply_rules, find_licences
from quoteflow.llm.ngram_model import encode_sequence, find, score_texts, train_ngram_model
from quoteflow.llm.secret_findings import FEATURES, common_words, find_candidates, find_secrets, train_secret_forest
from quoteflow.llm.token_files import TokenFile, read_token_checksums, write_token_files

ODD = [None, "", " \n", "One", "one  two\tTHREE <|endoftext|>x", "naïve é é 中文 🙂", "I'll 3.14!", "a" * 3000, "same text", "same text"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], "doc_id long, text string, start long, file string")


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices(["the", "Of", "thing", "x,y", "é"], k=rng.randint(0, 400))) for _ in range(60)]
    folder = str(tmp_path)
    index = write_token_files(table(spark, texts).orderBy("text"), path, folder, length=16, sequences=4)
    rows = read_token_checksums(index, folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = index.where("doc_id = 4").first()
    assert TokenFile(folder, some["file"]).ids(some["place"], some["n_tokens"])[-1] == 2
    assert write_token_files(table(spark, []), path, f"{folder}/empty").count() == 0


def test_elias_fano_sequences_find_their_members():
    rng = np.random.default_rng(1)
    for size, bits in ((0, 8), (1, 8), (200, 9), (5000, 52), (300, 40)):
        values = np.unique(rng.integers(0, 1 << bits, size, dtype=np.uint64))
        others = rng.integers(0, 1 << bits, 500, dtype=np.uint64)
        wanted = np.concatenate([values, others, np.array([0, (1 << bits) - 1], np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert find(encode_sequence(values, bits), wanted).tolist() == [place.get(int(v), -1) for v in wanted]


@pytest.mark.parametrize("shards", [1, 8])
def test_bigram_scores_equal_plain_counting(spark, shards):
    rng = random.Random(5)
    texts = [None, "", *(" ".join(rng.choices("the of And and thing é x".split(), [9, 5, 2, 2, 1, 1, 1], k=rng.randint(1, 60))) for _ in range(60))]
    tokens = [[*(re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a"))), "<end>"] for t in texts]
    pairs = Counter(p for t in tokens for p in zip(["<end>", *t], t, strict=False))
    count, types = Counter(w for t in tokens for w in t), Counter(a for a, _ in pairs)
    once, twice = (sum(n == k for n in pairs.values()) for k in (1, 2))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.99)
    total, distinct = sum(count.values()), len(count)
    model = train_ngram_model(table(spark, texts), shards)
    assert (model.tokens, model.distinct) == (total, distinct)

    def base(word):
        return (count[word] + 1) / (total + distinct + 1)

    def likely(before, word):
        if not count[before]:
            return base(word)
        return max(pairs[before, word] - discount, 0) / count[before] + discount * types[before] / count[before] * base(word)

    # The probabilities of all words, and of one unknown word, add up to one.
    assert math.isclose(sum(likely("the", w) for w in [*count, "unseen"]), 1)
    new = [*texts[:20], "unseen words of the", "THE"]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "<end>"] for t in new]
    for row, words in zip(score_texts(table(spark, new), model).orderBy("doc_id").collect(), tokens, strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in count for w in words), total)
        assert math.isclose(row["base_score"], sum(math.log10(base(w)) for w in words))
        want = sum(math.log10(likely(a, b)) for a, b in zip(["<end>", *words], words, strict=False))
        # Counts above 100 are rounded by up to a twelfth.
        assert math.isclose(row["score"], want, rel_tol=0.03)


def test_a_model_of_no_texts_scores_all_words_as_unknown(spark):
    row = score_texts(table(spark, ["one two"]), train_ngram_model(table(spark, []), 4)).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)


def test_licences_are_found_by_ordered_sentences(spark):
    texts = [
        None,
        "",
        "text. Licensed under the Apache License, Version 2.0. (the License);\n you may not use this file except in compliance with the License",
        "LICENSED!! UNDER!! CC!! BY-NC!! 4.0!! and Released under the\nMIT   License.",
        "Licensed under the Apache License of another kind; licensed under",
        "Licensed under the Apache License,",
        "Version 2.0",
    ]
    rows = find_licences(table(spark, texts)).orderBy("doc_id", "first_word").collect()
    assert [(r["doc_id"], r["licence"], r["first_word"], len(r["sentences"])) for r in rows] == [
        (2, "Apache-2.0", 1, 2),
        (3, "CC-BY-NC-4.0", 0, 1),
        (3, "MIT", 8, 1),
    ]
    assert apply_rules([(0, "a"), (5, "b"), (9, "a")], [("AB", ["a", "b"]), ("A", ["a"])]) == [(0, "AB", ["a", "b"]), (9, "A", ["a"])]
    with pytest.raises(ValueError, match="four|4"):
        find_licences(table(spark, texts), {"short": "two words"}, [])


def test_every_known_sentence_and_spdx_line_names_a_licence(spark):
    grant = "you can redistribute it and/or modify it under the terms of the GNU"
    texts = {
        f"{grant} General Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0"],
        f"{grant} General Public License as published by the Free Software Foundation; version 2 of the License.": ["GPL-2.0-only"],
        f"{grant} Affero General Public License as published, either version 3 of the License": ["AGPL-3.0-or-later"],
        f"{grant} Lesser General Public License.": ["LGPL"],
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR MIT\nand more": ["GPL-2.0+", "MIT"],
        "SPDX-License-Identifier: ": [],
    }
    rows = find_licences(table(spark, [*texts, *SENTENCES.values()])).collect()
    for i, want in enumerate(texts.values()):
        assert sorted(r["licence"] for r in rows if r["doc_id"] == i) == want
    assert {r["doc_id"] for r in rows} >= set(range(len(texts), len(texts) + len(SENTENCES)))


def test_secrets_are_told_from_placeholders(spark):
    rng = random.Random(8)
    # All values are made up.
    make = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    real = [f'words before token = "{make()}" and after' for _ in range(60)]
    false = [f'use token = "your-token-{i}-goes-here" or build {make()}' for i in range(60)]
    texts = [x for pair in zip(real, false, strict=True) for x in pair] + [None, "", "averyveryverylongword"]
    found = find_candidates(table(spark, texts), frozenset({"token", "your", "goes", "here"}))
    assert found.where("doc_id >= 120").count() == 0
    assert len(found.first()["features"]) == len(FEATURES)
    labelled = found.where("doc_id < 80").selectExpr("*", "int(doc_id % 2 = 0) AS label")
    secrets = find_secrets(found.where("doc_id >= 80"), train_secret_forest(labelled)).collect()
    assert sorted(r["doc_id"] for r in secrets) == list(range(80, 120, 2))
    assert train_secret_forest(labelled.where("label = 1")) is None
    assert find_secrets(found.limit(3), None).count() == 3


def test_the_dictionary_counts_words_of_all_texts(spark):
    """Three of 9,000 made-up texts hold a rare word, which counts like any other."""
    texts = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 3000 = 7, 'Seldom seen', 'often seen') AS text")
    assert common_words(texts) == {"seldom", "often", "seen"}


def test_a_forest_works_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    # Made-up findings: secrets have high values.
    findings = spark.range(40).selectExpr(
        "id AS doc_id", "0L AS start", "'x' AS value", f"array_repeat(double(id), {len(FEATURES)}) AS features", "int(id >= 20) AS label"
    )
    assert find_secrets(findings, train_secret_forest(findings)).count() == 20
