"""Token counts, packing, mixing, quality and search against plain versions and round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from eventstats.llm import (curve_packing, maxscore_search, quality_ranking, queries, temperature_mixing, token_lengths,
                            tokens)


@pytest.fixture(scope="module")
def encoder():
    return tokens.WordEncoder(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts of very different length, with a null, repeats and clashing column names."""
    chance = random.Random(8)
    texts = [" ".join("".join(chance.choices("abcdeé.", k=5)) for _ in range(chance.choice([0, 1, 30, 900]))) for _ in range(60)]
    rows = [(i, t, f"s{i % 3 if i % 7 else 3}", "x") for i, t in enumerate([*texts, None, texts[-1] + "!", "word " * 9000])]
    rows += [rows[5], (None, "no id", None, "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(4)


def plain_ids(encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_tokenizers_ids(encoder):
    chance = random.Random(1)
    texts = ["".join(chance.choice("aZbÉİΣσ's'll. ,!?\n\t̸́ ½²5<>=_|字-ß\x1c") for _ in range(chance.randint(0, 14)))
             for _ in range(6000)]
    alone = [encoder.encode([t.encode()])[0] for t in texts[:3000]]
    together = encoder.encode([t.encode() for t in texts[3000:]])
    for text, ids in zip(texts, alone + together):
        assert np.frombuffer(ids, "<u2").tolist() == plain_ids(encoder, text), repr(text)


def test_special_tokens_in_texts_are_recognised(spark):
    """Texts made up for this test that quote the tokenizer's special tokens."""
    fresh = Tokenizer.from_file(tokens.default_tokenizer())
    texts = ["end of it <|endoftext|> next", "A<|endoftext|>B.", "(<|startoftext|><|endoftext|>)!!", "<|ENDOFTEXT|> <|endoftext |>",
             "É<|endoftext|>字.", "<|endoftext|>", "<|endoftext|>,"]
    expected = [fresh.encode(t, add_special_tokens=False).ids for t in texts]
    encoded = tokens.WordEncoder(tokens.default_tokenizer()).encode([t.encode() for t in texts])
    assert [np.frombuffer(x, "<u2").tolist() for x in encoded] == expected
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist()
             for p in curve_packing.pack_documents(spark, docs, tokens.default_tokenizer()).collect()}
    assert found == {i: [*ids, tokens.END_OF_TEXT] for i, ids in enumerate(expected)}


def test_context_totals_match_a_plain_count(spark, documents, encoder):
    rows, docs = documents
    lengths = [len(plain_ids(encoder, r[1])) for r in rows]
    found = token_lengths.context_totals(token_lengths.length_histogram(docs, tokens.default_tokenizer())).collect()
    assert sorted(r.context_limit for r in found) == sorted(set(lengths))
    for r in found:
        kept = sum(min(n, r.context_limit) for n in lengths)
        assert (r.n_docs, r.docs_longer) == (lengths.count(r.context_limit), sum(n > r.context_limit for n in lengths))
        assert (r.tokens_total, r.tokens_kept, r.tokens_cut) == (sum(lengths), kept, sum(lengths) - kept)
        assert r.quantile == pytest.approx(sum(n <= r.context_limit for n in lengths) / len(lengths))


def test_pieces_give_the_documents_back(spark, documents, encoder):
    rows, docs = documents
    pieces = curve_packing.pack_documents(spark, docs, tokens.default_tokenizer(), 256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        ends = np.cumsum([0, *[n for _, n in sorted(parts)]])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    packed = sum(p.length for p in pieces)
    assert 256 * len(sequences) <= 1.02 * packed + 256  # little padding, also where the rows are few
    for doc_id, text, *_ in rows:
        if doc_id != 5:  # two equal rows
            assert np.frombuffer(b"".join(x for _, x in sorted(texts[doc_id])), "<u4").tolist() == [*plain_ids(encoder, text), 2]


def test_hilbert_neighbours_differ_by_one_step():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_mixture_meets_its_limit_and_loses_nothing(spark, documents):
    rows, docs = documents
    for block in (temperature_mixing.BLOCK_TOKENS, 500):
        turns = temperature_mixing.mixed(spark, docs, max_repeats=3.0).select("source", "tokens", "pass", "row.*").collect()
        assert {(r.doc_id, r.text) for r in turns} == {(r[0], r[1]) for r in rows}
        once, taken = defaultdict(int), defaultdict(int)
        for r in turns:
            taken[r.source if hasattr(r, "source") else r[0]] += r.tokens
            once[r[0]] += r.tokens * (r["pass"] == 0)
        repeats = {s: taken[s] / once[s] for s in once}
        largest = max(once, key=once.get)
        assert repeats[largest] == 1 and max(repeats.values()) <= 3.6


def test_sources_weigh_by_tokens_in_every_script(spark):
    """Made-up sources: one in Chinese, without white space, and one in English with more words but fewer tokens."""
    texts = [("zh", "观鸟的人很多。" * 100)] * 5 + [("en", "many people watch birds " * 25)] * 5
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    turns = temperature_mixing.mixed(spark, docs).collect()
    fresh = Tokenizer.from_file(tokens.default_tokenizer())
    assert {(r.row.doc_id, r.tokens) for r in turns} == {
        (i, len(fresh.encode(t, add_special_tokens=False).ids) + 1) for i, (_, t) in enumerate(texts)}
    passes = [r.source for r in turns]
    assert passes.count("zh") == 5 and passes.count("en") == 10


def test_mixture_reaches_an_entropy(spark):
    sources = spark.createDataFrame([("a", 700), ("b", 200), ("c", 100)], "source string, tokens long")
    for target in (0.9, 1.05):
        assert temperature_mixing.find_mixture(sources, 1e9, target).entropy == pytest.approx(target, abs=1e-4)
    assert temperature_mixing.find_mixture(sources, 2.0).repeats == pytest.approx(2.0, abs=1e-4)


def test_quality_on_the_held_out_fold(spark):
    folder = data_dir("sf0.01")
    found = queries.quality_scores(spark, folder).join(queries.read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found.doc_id]).all()
    unseen = found[found.held_out]
    assert len(unseen) > 50 and (unseen.predicted == unseen.quality).mean() > 0.97
    assert found.score.between(0, 1).all() and (found.predicted == (found.score >= 0.3)).all()


def test_quality_tells_words_from_noise(spark):
    """Good documents of the held-out fold go in most cases once their letters are shuffled."""
    folder = data_dir("sf0.01")
    docs, labels = (queries.read_table(spark, folder, t) for t in ("documents", "labels"))
    model = queries.fit_quality(spark, docs, folder)
    good = docs.join(labels.where(queries.held_out() & (queries.F.col("quality") == 1)), "doc_id").select("doc_id", "text").collect()
    noise = spark.createDataFrame([(r.doc_id, quality_ranking.shuffled(r.text.encode()).decode()) for r in good], "doc_id long, text string")
    assert len(good) > 50 and quality_ranking.scored(noise, model).where("predicted = 1").count() < 0.1 * len(good)


def test_familiarity_is_the_mean_over_each_text():
    texts = ["ab", "", "The cat sat", "x", "the CAT sat\nthe 12 cats", "é"]
    known = np.random.default_rng(1).random((2, quality_ranking.GRAMS)).astype(np.float32)
    together = quality_ranking.familiarity(pa.array(texts), known)
    for text, row in zip(texts, together):
        assert row == pytest.approx(quality_ranking.familiarity(pa.array([text]), known)[0])
    assert (together[1] == 0).all()


def test_quality_is_learned_from_every_label(spark):
    """Of many labelled texts, invented for this test, a single one has the letters that mark a poor document."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "if(id = 7, '#### ####', 'plain words') AS text")
    for poor in (7, 11_007):
        moved = docs.selectExpr(f"if(doc_id = 7, {poor}, if(doc_id = {poor}, 7, doc_id)) AS doc_id", "text")
        model = quality_ranking.train(moved, moved.selectExpr("doc_id", f"int(doc_id <> {poor}) AS quality"))
        found = quality_ranking.scored(moved, model)
        assert [r.doc_id for r in found.where("predicted = 0").collect()] == [poor]


def test_quality_without_labels_keeps_everything(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_ranking.train(documents[1], none)
    assert quality_ranking.scored(documents[1], model).where("predicted = 1").count() == len(documents[0])


def test_search_equals_brute_force(spark):
    """Random vectors with ties, repeats, a null, a short one and non-finite components."""
    chance = np.random.default_rng(4)
    vectors = [(i, chance.integers(-3, 4, 12).astype(float).tolist()) for i in range(700)]
    vectors += [(700, None), (750, [float("nan")] + [1.0] * 11), (751, [None] + [1.0] * 11), (752, [float("inf")] * 12),
                (800, vectors[0][1]), (None, vectors[1][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = maxscore_search.integer_vectors(table, 2)
    found = defaultdict(list)
    for r in maxscore_search.top_matches(spark, whole, whole.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    valid = {i: np.floor(np.array(v) * 2).astype(int) for i, v in vectors if i is not None and (i < 700 or i == 800)}
    for q in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:5]
        assert found.pop(q) == [(i, -s) for s, i in best]
    assert not found
    assert maxscore_search.top_matches(spark, whole.limit(0), whole, 5).count() == 0


@pytest.mark.parametrize("size, kind", [(200, float), (2**28, float), (2**53, np.int64)])
def test_a_shard_multiplies_floats_and_keeps_scores_exact(size, kind):
    """Scores that a float would round are whole numbers too."""
    chance = np.random.default_rng(6)
    ids, terms = chance.permutation(900), chance.integers(-size, size + 1, (900, 20))
    terms[0] = size
    shard = maxscore_search.Shard(ids, terms)
    assert shard.columns.dtype == kind
    for asked in range(0, 900, 90):
        query = terms[asked] if size < 2**53 else terms[asked] // 2**48  # scores fit 64 bits
        want = sorted((-int(s), int(i)) for i, s in zip(ids, terms @ query) if i != ids[asked])[:5]
        found, scores = shard.best(int(ids[asked]), query, 5)
        assert [(-s, i) for i, s in zip(found.tolist(), scores.tolist())] == want


def test_search_with_repeated_rows_and_ids_of_several_vectors(spark):
    """Every id's best vector counts, and each query still gets k different ids."""
    chance = np.random.default_rng(5)
    rows = [(i % 300, chance.integers(-9, 10, 8).tolist()) for i in range(400)]  # ids below 100 have two vectors
    table = spark.createDataFrame(rows + rows[:50] * 3, "vec_id long, terms array<long>")
    found = defaultdict(list)
    for r in maxscore_search.top_matches(spark, table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        best = defaultdict(lambda: -10**9)
        for i, v in rows:
            best[i] = max([best[i], *[int(np.dot(v, w)) for j, w in rows if j == q]])
        assert found.pop(q) == sorted(((i, s) for i, s in best.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert not found
