"""The registered corpus queries on odd and empty tables: columns, digests and one row for every document."""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from eventstats.llm import queries

OF_DOCUMENTS = ["substring_deduplication", "near_duplicate_groups", "exact_duplicate_groups", "quality_scores",
                "line_deduplication", "personal_data_spans"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd():
    rows = pq.read_table(os.path.join(data_dir("odd"), "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.mark.parametrize("name", OF_DOCUMENTS)
def test_every_document_has_its_row(spark, odd, name):
    found = getattr(queries, name)(spark, data_dir("odd")).collect()
    assert sorted(r.doc_id for r in found) == sorted(odd)
    for r in found:
        text = odd[r.doc_id]
        if name == "near_duplicate_groups":
            assert re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id
        elif name == "exact_duplicate_groups":
            assert r.text_sha256 == sha(text) and r.kept == (r.keep_id == r.doc_id)
        elif name == "substring_deduplication" and not r.n_removed:
            assert r.kept_sha256 == sha(" ".join(re.findall(r"[^\x20\x09-\x0D]+", text)))
        elif name == "line_deduplication" and not r.n_dropped:
            assert r.kept_sha256 == sha(text) and r.n_lines == text.count("\n") + 1


def test_packed_and_counted_tokens_agree(spark, odd):
    pieces = queries.packed_sequences(spark, data_dir("odd")).collect()
    lengths = {p.doc_id: p.doc_tokens for p in pieces}
    assert set(lengths) == set(odd) and sum(p.length for p in pieces) == sum(lengths.values())
    totals = queries.context_limit_totals(spark, data_dir("odd")).collect()
    assert {r.tokens_total for r in totals} == {sum(lengths.values()) - len(odd)}  # without end marks
    turns = queries.source_mixture(spark, data_dir("odd")).collect()
    assert {r.doc_id: r.tokens for r in turns} == lengths


def test_empty_tables_give_no_rows(spark, scratch):
    for name in ("documents", "labels", "embeddings"):
        table = queries.read_table(spark, data_dir("odd"), name)
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for name in [*OF_DOCUMENTS, "context_limit_totals", "packed_sequences", "source_mixture", "nearest_vectors"]:
        assert getattr(queries, name)(spark, scratch).count() == 0, name
