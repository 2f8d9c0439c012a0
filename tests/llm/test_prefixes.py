"""Prefix trees of conversations, repeated stretches and containment fingerprints against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventstats.llm import periodic_runs, prefix_trie, scaled_sketch

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by walking every conversation: what ``prefix_trie`` returns, as rows."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def ordered(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for c, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None),
                                          key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[c].append((role or "", text or ""))
    return found


def test_trie_equals_a_plain_walk(spark):
    """Made-up chats with shared beginnings, copies, nulls, ties and a very long one; some ids have no turns."""
    chance = random.Random(3)
    rows = [(c * 7 - 50, t, "user" if t % 2 == 0 else "assistant", chance.choice(["é", "yes", "no no", ""]), "x")
            for c in range(90) for t in range(chance.choice([1, 2, 3, 5]))]
    rows += [(c, t, "user", f"same {t}", "x") for c in range(1000, 1060) for t in range(3)]
    rows += [(5, t, "user", "on and on", "x") for t in range(150)]
    rows += [(None, 0, "user", "lost", "x"), (6, None, None, "first", "x"), (6, 0, "user", None, "x"), (6, 0, "a", "tie", "x"),
             (6, 0, "a", "tie", "x"), rows[3]]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    members = spark.createDataFrame([(6,), (77,), (77,), (78,), (None,)], "conv_id long")
    conversations = ordered(rows) | {77: [], 78: []}
    found = prefix_trie.prefix_trie(spark, table, members)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = list(map(tuple, found.collect()))
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_trie_of_hardly_anything(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(spark, none).count() == 0
    alone = prefix_trie.prefix_trie(spark, none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Longest stretches with a period, tried one period after the other."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            part = words[start:start + length]
            if length >= max(6, 4 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(count: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [chance.choice("abc"[:chance.randint(1, 3)]) for _ in range(chance.randint(0, 60))]
        part = [chance.choice("abcdé") for _ in range(chance.randint(1, 9))] * chance.randint(1, 8)
        texts.append(chance.choice([" ", "\n", " \t"]).join(words[:chance.randint(0, 60)] + part + words[:5]))
    return texts


def test_runs_equal_a_plain_search():
    texts = repetitive_texts(3000, 1)
    for at in range(0, len(texts), 5):
        owner, found = periodic_runs.runs_of(pa.array(texts[at:at + 5]))
        for i, text in enumerate(texts[at:at + 5]):
            assert [tuple(r) for r in found[owner == i].tolist()] == plain_runs(text.split()), text


def test_documents_keep_the_first_period_of_each_run(spark):
    texts = [*repetitive_texts(60, 2), None, "", " \n", "to " * 50_000, "é" * 9000, " ".join(map(str, range(3000)))]
    rows = [(i, t, "s", i) for i, t in enumerate(texts)] + [(None, texts[0], "s", 1), (3, texts[3], "s", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, other long").repartition(3)
    found = periodic_runs.without_repeats(docs).select(
        "*", periodic_runs.strongest(periodic_runs.F.col("runs")).alias("best")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r.doc_id if r.doc_id is not None else 0] or "").split()
        runs = plain_runs(words) if len(words) < 50_000 else [(0, 50_000, 1)] * (words[0] == "to")
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (r.best and tuple(r.best)) == best
    assert periodic_runs.without_repeats(docs.limit(0)).count() == 0


def plain_shingles(text: str | None) -> set[tuple]:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_tell_how_much_a_text_contains(spark):
    """Made-up texts: parts of very different length, copies, texts without words and with few."""
    chance = random.Random(6)
    long = " ".join(chance.choices([f"w{i}" for i in range(5000)], k=40_000))
    words = long.split()
    pairs = [(long, " ".join(words[:n])) for n in (3000, 8000, 20_000)]
    pairs += [(long, " ".join(words[i:i + n] + words[:n])) for i, n in ((9000, 2000), (100, 5000))]
    pairs += [(" ".join(words[:n]), " ".join(words[:n - n // 4] + words[-n // 4:])) for n in (30, 36, 400, 5000)]
    pairs += [(long, long + " "), ("", None), ("a b", " a\tb"), ("a b", "a c"), ("", "a"), ("é" * 9000, "é" * 9000), (long, "other " * 90)]
    docs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string").repartition(3)
    prints = docs.select("i", *[scaled_sketch.fingerprint_of(docs[c]).alias(c) for c in "ab"])
    found = prints.select("i", "a", "b", scaled_sketch.likeness_of(prints.a, prints.b).alias("like"),
                          scaled_sketch.merged_of(prints.a, prints.b).alias("both")).orderBy("i").collect()
    for r, (a, b) in zip(found, pairs):
        one, other = plain_shingles(a), plain_shingles(b)
        exact = 1.0 if one == other else len(one & other) / max(1, min(len(one), len(other)))
        small = min(len(one), len(other)) <= scaled_sketch.LEAST and max(len(one), len(other)) < scaled_sketch.LEAST
        assert r.like == pytest.approx(exact, abs=1e-9 if small else 0.13), (r.i, exact, r.like)
        assert (r.a == r.b) == (one == other)
        joined = np.union1d(np.frombuffer(r.a, ">u8"), np.frombuffer(r.b, ">u8"))
        assert set(np.frombuffer(r.both, ">u8")) <= set(joined) and len(r.both) >= 8 * min(len(joined), scaled_sketch.LEAST)
    # a fingerprint merged from parts is that of the whole: all shingles of ``long`` lie in one of two halves
    halves = [" ".join(words[:20_004]), " ".join(words[20_000:])]
    a, b, whole = scaled_sketch.fingerprints(pa.array([*halves, long]))
    assert scaled_sketch.merged(a, b) == whole
