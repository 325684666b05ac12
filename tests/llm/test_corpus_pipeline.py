"""The stages of the corpus pipeline on rows whose ids are null or repeated; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

LETTERS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ver", "ung", "ein"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=4)) for _ in range(n))


@pytest.fixture(scope="module", params=["files", "rows"])
def run_stage(request, spark, tmp_path_factory):
    """Runs a stage on ``(doc_id, text)`` rows, read from files or not, and returns the sorted rows that are left."""
    folder = str(tmp_path_factory.mktemp("stages"))
    rng = random.Random(9)
    item = words(rng, "aa", 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def run(number, rows):
        docs = spark.createDataFrame([(i, t, "aa" if "a" in (t or "") else "bb") for i, t in rows], "doc_id long, text string, lang string")
        if request.param == "files":
            path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        left = corpus_pipeline.STAGES[number][1](spark, docs, folder)
        return sorted(((r["doc_id"], r["text"]) for r in left.select("doc_id", "text").collect()), key=repr)

    run.item = item
    return run


def test_rows_are_decided_on_by_themselves(run_stage):
    rng = random.Random(3)
    a, b, c = (words(rng, lang, 60) for lang in ("aa", "bb", "aa"))
    more = [(100 + i, words(rng, ("aa", "bb")[i % 2], 60)) for i in range(60)]
    rows = [(None, a), (None, b), (7, c), (7, "12 !?"), (None, "?")]
    assert run_stage(0, rows + more) == sorted([*rows[:3], *more], key=repr)

    copies = [(None, a), (None, a), (5, b), (5, b), (None, b), (5, c)]
    assert run_stage(1, copies) == sorted([(None, a), (5, b), (5, c)], key=repr)
    edited = [(None, a), (None, a + " more"), (5, b), (5, b + " more"), (None, b), (5, c), (None, None)]
    left = run_stage(2, edited)
    assert len(left) == 4 and {(5, c), (None, None)} < set(left)

    leaked = f"{b} {run_stage.item}"
    assert run_stage(3, [(None, a), (None, leaked), (5, leaked), (5, c)]) == sorted([(None, a), (5, c)], key=repr)
