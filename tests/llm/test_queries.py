"""The jobs over a folder of tables, on the smallest folder."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from quoteflow.llm import queries
from quoteflow.llm.personal_data import KINDS, find_patterns


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(zip(*pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict().values(), strict=True))


def test_personal_data_digests_name_every_pattern_match(spark, folder, texts):
    rows = queries.personal_data_found(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_patterns(texts[row["doc_id"]] or "")
        written = [f"{KINDS[k]}:{s}:{e}" for s, k, e in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(written) <= set(row["spans"].split(","))
    assert any(row["n_card"] for row in rows)


def test_every_document_has_one_alignment(spark, folder, texts):
    rows = queries.aligned_tokens(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        assert row["n_best"] <= row["n_links"] <= row["count_sum"]
        assert row["n_groups"] <= min(row["n_a"], row["n_b"])
        assert max(row["n_a"], row["n_b"]) <= row["n_links"]


def test_hard_negatives_keep_their_order(spark, folder):
    rows = queries.hard_negatives_of_anchors(spark, folder).orderBy("anchor_id", "positive_id", "rank").collect()
    for a, b in zip(rows, rows[1:]):
        assert b["rank"] == (a["rank"] + 1 if a[:2] == b[:2] else 1)
        assert a[:2] != b[:2] or (-a["negative_score"], a["negative_id"]) < (-b["negative_score"], b["negative_id"])
    assert all(r["anchor_id"] % 100 == 0 and 80 * r["positive_score"] <= 100 * r["negative_score"] <= 100 * r["positive_score"] for r in rows)
