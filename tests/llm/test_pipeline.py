"""The corpus pipeline as a whole, over a small table with copies, and over odd and empty ones."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from eventstats.llm import curve_packing, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str, docs: list[tuple]) -> None:
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(d[0], int("!!" not in (d[1] or ""))) for d in docs if d[0] is not None and d[0] % 3 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def made_up_documents() -> list[tuple]:
    """Prose of invented words in a large and a small source, and junk, which the labels mark."""
    chance = random.Random(9)
    words = ["".join(chance.choices("aeioulmnrst", k=chance.randint(2, 8))) for _ in range(3000)]
    prose = [" ".join(chance.choices(words, k=chance.randint(150, 400))) + f".\nline {i} of its own" for i in range(600)]
    junk = ["!! " + " ".join(chance.choices(["$$", "buy", "!!", "###"], k=200)) for _ in range(90)]
    return [(i, t, "x", "small" if i % 4 == 0 else "large", len(t)) for i, t in enumerate(prose + junk)]


def test_no_sequence_holds_a_document_twice(spark, scratch):
    docs = made_up_documents()
    write_tables(spark, scratch, docs)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    held, turns = defaultdict(list), defaultdict(int)
    for p in pieces:
        held[p.sequence_id].append((p.doc_id, p.start))
        turns[p.doc_id] += p.start == 0
    assert set(turns) == {d[0] for d in docs if "!!" not in d[1]}
    assert sum(n == 2 for n in turns.values()) > 100 and max(turns.values()) == 2
    assert all(len(x) == len(set(x)) for x in held.values())


def test_odd_and_empty_tables_pass_every_stage(spark, tmp_path_factory):
    odd = [(None, None, None, None, None), (1, "", None, None, None), (1, "", None, None, None), (2, "one", "x", "s", 3),
           (3, "word " * 30_000, "x", "s", 150_000), (4, None, "x", None, None)]
    for docs in (odd, []):
        folder = str(tmp_path_factory.mktemp("tables"))
        write_tables(spark, folder, docs)
        frame = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, frame, folder).columns == frame.columns
        assert (corpus_pipeline.run(spark, folder).count() > 0) == bool(docs)


@pytest.mark.parametrize("apart", [False, True])
def test_repeated_rows_are_all_packed(spark, apart):
    docs = spark.createDataFrame([(i % 40, f"text {i % 40} " * 50) for i in range(100)], "doc_id long, text string")
    pieces = curve_packing.pack_documents(spark, docs, tokens.default_tokenizer(), 512, apart).collect()
    assert sum(p.start == 0 for p in pieces) == 100
