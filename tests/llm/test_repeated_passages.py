"""Removal of repeated passages against a brute-force version, on texts made up for the test."""

import random

import pytest

from quoteflow.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, length):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        runs = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = set()
        for i, run in enumerate(runs):
            if run in seen:
                gone.update(range(i, i + length))
        seen.update(runs)
        starts = [i for i in sorted(gone) if i - 1 not in gone]
        result.append((bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), starts))
    return result


@pytest.mark.parametrize("length", [50, 21])
def test_removed_bytes_equal_brute_force(spark, length):
    rng = random.Random(length)
    make = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [make(n) for n in (length - 1, length, length + 1, 3 * length, 400)]
    texts = [None, "", "a" * 300, "a" * 200 + "b", make(length), "ab" * 100]
    for _ in range(80):
        texts.append("".join(rng.choice([make(rng.randint(0, 90)), rng.choice(shared), rng.choice(shared)[5:]]) for _ in range(6)))
    texts += texts[-3:]
    documents = spark.createDataFrame([(i, t, i, None) for i, t in enumerate(texts)], "doc_id long, text string, start long, spans string")
    rows = remove_repeated_passages(documents.repartition(5), length).orderBy("doc_id").collect()
    got = [(bytes(r["text"]), r["n_bytes"], r["n_removed"], [s["start"] for s in r["spans"]]) for r in rows]
    assert got == brute_force(texts, length)


def test_rows_without_id_keep_their_text(spark):
    rows = remove_repeated_passages(spark.createDataFrame([(None, "x" * 99), (1, "x" * 99), (2, "x" * 99)], "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows.collect()) == [(0, 0), (1, 0), (2, 99)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spans_are_gathered_as_plain_numbers(spark):
    """A span of two fields takes four times the room in the shuffle."""
    documents = spark.createDataFrame([(1, "x" * 99), (2, "x" * 99)], "doc_id long, text string")
    plan = remove_repeated_passages(documents)._jdf.queryExecution().optimizedPlan().toString()
    gathered = [line for line in plan.splitlines() if "collect_list" in line]
    assert gathered and not any("struct" in line for line in gathered)
