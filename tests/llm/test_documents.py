"""Operators on documents against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest
import xxhash

import corpus_pipeline
from eventstats.llm import block_naming, line_dedup, personal_data, simhash_links, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, count int"


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, shared passages and lines, empty, null and long ones, odd white space, clashing columns."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdéA", k=chance.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passage, line = prose(70), "A line that is Shared by many"
    texts = [prose(chance.randint(1, 160)) for _ in range(40)]
    texts += [t[:200] + " " + passage + "\n" + prose(30) for t in texts[:12]]
    texts += texts[:10] + [passage, passage + " x", "  " + line + "\t\n" + prose(9), line.upper() + "\n\nshort\nshort"]
    texts += [None, "", " \n\t", "one", "to " * 300, "to " * 250 + "end", prose(9000), "é" * 5000, "é" * 5000, "  \x85x"]
    return [(i * 3, t, None, "s", None, "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up_documents()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_of_repeated_windows_go(spark, documents):
    rows, docs = documents
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), doc_id)
    found = {r.doc_id: r for r in substring_dedup.without_repeated_spans(spark, docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        w = words_of(text)
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < doc_id for j in range(i, i + 50)}
        assert found[doc_id].text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(w), len(gone))


def test_lines_stay_in_their_first_document(spark, documents):
    rows, docs = documents
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    key = lambda x: lower(x.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(doc_id)
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark, docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        assert (found[doc_id].text, found[doc_id].n_lines, found[doc_id].n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))


def test_slots_are_minimal_and_perfect():
    import numpy as np
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype("<u8")
    assert sorted(line_dedup.SlotIndex.of(keys).slots(keys).tolist()) == list(range(5000))


def test_equal_texts_share_the_largest_id(spark, documents):
    rows, docs = documents
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    found = {r.doc_id: tuple(r)[1:] for r in block_naming.exact_duplicates(spark, docs).collect()}
    assert found == {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest())
                     for t, g in groups.items() for d in g}


def plain_fingerprint(text: str | None) -> int:
    w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, documents):
    rows, docs = documents
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, component[a] = changed or least < component[a], min(least, component[a])
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_links.near_duplicates(spark, docs).collect()}
    assert found == {d: (prints[d], component[d]) for d in prints}


def test_long_lists_are_compared_in_blocks(spark):
    """Chains of fingerprints one to four bits apart, so that links lead from member to member."""
    chance = random.Random(2)
    prints = [chance.getrandbits(63)]
    for _ in range(150):
        prints.append(prints[-1] ^ sum(1 << b for b in chance.sample(range(63), chance.randint(1, 4))))
    prints = list(dict.fromkeys(prints + [chance.getrandbits(63) for _ in range(30)]))
    classes = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    for block in (3, 20_000):
        links = simhash_links.near_links(classes, 4, block)
        from eventstats.llm.graph import components
        found = {r.node: r.component for r in components(spark, links).collect()}
        assert all(found.get(i) == 0 for i in range(1, 151)) and not any(found.get(i) for i in range(151, len(prints)))


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_spans(spark):
    """The addresses, numbers and accounts below are made up for this test."""
    texts = ["é mail a@b.co, x.y@z.example.org.c_d@e.fg", "999.1.1.1 then 1.2.3.4.5.6.7.8 and 0010.0.0.1", None, "",
             "card 4111 1111 1111 1111 or 4111111111111112, 4111-1111-1111-1111-5", "+1 (830) 555-5433 +12 +4 9 (0)30 1234567 8 9 10 11",
             "call 030 555 1234 now, not 030 555 1234", "a" * 100_000, "1 " * 60_000, "a@b.cd " * 3000,
             "IBAN GB82 WEST 1234 5698 7654 32 and GB82WEST12345698765433"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.span_summary(personal_data.personal_data(docs)).collect()}
    count = lambda v: sum(c.isdigit() for c in v)
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= count(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= count(v) <= 15)]
    for i, text in enumerate(texts):
        if i == 7:
            assert found[i].spans == ""  # the plain pattern takes quadratic time here
            continue
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p, ok in plain for m in re.finditer(p, text or "") if ok(m[0])]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), i
        assert found[i].spans.startswith(",".join(spans))
    assert found[10].spans.split(",")[-1] == "iban:5:32" and found[6].spans == "local_phone:5:17,local_phone:27:39"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for made in (substring_dedup.without_repeated_spans(spark, docs), line_dedup.without_repeated_lines(spark, docs),
                 block_naming.exact_duplicates(spark, docs), simhash_links.near_duplicates(spark, docs),
                 personal_data.personal_data(docs)):
        assert made.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    removed = [(r.doc_id, r.n_removed) for r in substring_dedup.without_repeated_spans(spark, docs).collect()]
    assert sorted(removed, key=str) == [(4, 0), (4, 0), (9, 60), (None, 0)]
    lines = [(r.doc_id, r.n_dropped) for r in line_dedup.without_repeated_lines(spark, docs).collect()]
    assert sorted(lines, key=str) == [(4, 0), (4, 0), (9, 1), (None, 0)]
    exact = [(r.doc_id, r.keep_id, r.group_size) for r in block_naming.exact_duplicates(spark, docs).collect()]
    assert sorted(exact, key=str) == [(4, 9, 4), (4, 9, 4), (9, 9, 4), (None, 9, 4)]
    near = [(r.doc_id, r.component_id) for r in simhash_links.near_duplicates(spark, docs).collect()]
    assert sorted(near, key=str) == [(4, 4), (4, 4), (9, 4), (None, 4)]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up texts: two of them share a doc_id, one is a near copy of an earlier document, one row comes twice."""
    first, clean, other = (" ".join(f"{c}{i}" for i in range(300)) for c in "abc")
    rows = [(1, first, "x"), (5, first + " end", "x"), (5, clean, "x"), (7, clean, "y"), (8, other, "x"), (8, other, "x"),
            (None, other, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)
    groups = {(r.doc_id, r.component_id) for r in simhash_links.near_duplicates(spark, docs.where("doc_id < 8")).collect()}
    assert groups == {(1, 1), (5, 1), (5, 5), (7, 5)}


def test_personal_data_takes_linear_time_and_looks_at_both_sides(spark):
    """Made-up addresses and numbers: many in one text, and words after a number."""
    texts = [f"{'a1@b.cd ' * 40_000}", "reach 030 555 1234 by phone", "030 555 1234", "mail a@b.cd", "a@b.cd is my mail", "a@b.cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    start = time.time()
    found = {r.doc_id: r for r in personal_data.span_summary(personal_data.personal_data(docs)).collect()}
    assert time.time() - start < 20 and found[0].n_email == 40_000
    assert found[1].spans == "local_phone:6:18" and found[2].spans == ""
    assert [found[i].scores for i in (1, 3, 4, 5)] == ["0.6", "1.0", "1.0", "0.7"]
