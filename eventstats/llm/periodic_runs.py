"""Stretches of a text that repeat one short sequence of words over and over.

A run of period q has every word equal to the one q words on. Its first suffix
and the one q words later then share all of the run but q words. Suffixes are
ordered so that those with long common beginnings lie together, and joined into
sets in the order of falling common length. Each set keeps its positions in
order: when two positions become neighbours at a distance no larger than what
they share, a run starts at the first of them.

Only words whose next few words come again in the same text take part, which is
where runs of the wanted length can lie; ordinary prose has hardly any.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstats.llm.batches import as_bytes, carried, slices
from eventstats.llm.substring_dedup import RollingHash, hashed_words

LEAST_WORDS, LEAST_PERIODS = 6, 4
BASE = 0x9FB21C651E98DF25
RUNS = "array<struct<start: long, length: long, period: long>>"


def least_shared() -> int:
    """How many words the start of any run shares with the place one period later, at least."""
    return min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(1, LEAST_WORDS + 1))


def _repeated_texts(rolled: RollingHash, first: np.ndarray, words: int) -> np.ndarray:
    """Which texts hold some ``words`` words in a row twice."""
    whole = np.maximum(np.diff(first) - words + 1, 0)
    text = np.repeat(np.arange(len(whole)), whole)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole) + first[:-1][text]
    keys = (rolled.of(starts, starts + words) >> np.uint64(20)) ^ (text.astype(np.uint64) << np.uint64(44))
    keys = np.sort(keys)  # two keys may be equal by chance: that costs time, no run
    found = np.zeros(len(whole), bool)
    found[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)).astype(np.int64) % max(1, len(whole))] = True
    return found


def suffix_order(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The start words of all suffixes, those with long common beginnings together.

    ``ends`` has, for each word, where its text ends. Classes of suffixes that
    share their first k words are split by the next k until each has one member.
    """
    rank, shared = np.zeros(len(words), np.int64), 0
    left = np.lexsort((words, ends))
    keys = np.stack([ends[left], words[left].view(np.int64)])
    while len(left):
        new = np.ones(len(left), bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        older = np.zeros(len(left), bool)
        older[0] = True
        if shared:
            older[1:] = keys[0, 1:] != keys[0, :-1]
        at = np.arange(len(left))
        step = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(older, at, 0))
        rank[left] = rank[left] + step
        alone = new & np.append(new[1:], True)
        left, shared = left[~alone], max(1, 2 * shared)
        after = left + shared
        inside = after < ends[left]
        keys = np.stack([rank[left], np.where(inside, rank[np.minimum(after, len(rank) - 1)] + 1, 0)])
        order = np.lexsort(keys[::-1])
        left, keys = left[order], keys[:, order]
    whole = np.empty(len(words), np.int64)
    whole[rank] = np.arange(len(words))
    return whole


def shared_words(rolled: RollingHash, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``other`` have in common, ``most`` at most."""
    found = np.zeros(len(one), np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = found + step <= most
        a, b, known = one[longer] + found[longer], other[longer] + found[longer], np.flatnonzero(longer)
        same = rolled.of(a, a + step) == rolled.of(b, b + step)
        found[known[same]] += step
    return found


def neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours at a distance no larger than the words they share: (first, second, shared).

    ``shared`` holds the words in common of each suffix and the next in ``order``.
    A set is a stretch of the order; its ends lead to its sorted positions.
    """
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    sets: dict[int, list[int]] = {}  # by the first and by the last place of the stretch
    begins: dict[int, int] = {}
    finish: dict[int, int] = {}
    for link, common, a, b in zip(links.tolist(), shared[links].tolist(), order[links].tolist(), order[links + 1].tolist()):
        begin, end = begins.pop(link, link), finish.pop(link + 1, link + 1)
        large, small = sets.pop(begin, None) or [a], sets.pop(link + 1, None) or [b]
        if len(large) < len(small):
            large, small = small, large
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            if at and position - large[at - 1] <= common:
                yield large[at - 1], position, common
            if at + 1 < len(large) and large[at + 1] - position <= common:
                yield position, large[at + 1], common
        sets[begin], begins[end], finish[begin] = large, begin, end


def runs_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of the texts of a column: their texts, and (start, length, period) by text, start and period."""
    words, first = hashed_words(column)
    rolled, least = RollingHash(words, BASE), least_shared()
    busy = _repeated_texts(rolled, first, least)
    sizes = np.diff(first)
    text = np.repeat(np.flatnonzero(busy), sizes[busy])
    own = np.repeat(busy, sizes)
    words, place = words[own], np.arange(len(own))[own] - first[text]
    if not len(words):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    rolled = RollingHash(words, BASE)
    ends = np.arange(len(words)) - place + sizes[text]
    order = suffix_order(words, ends)
    one, other = order[:-1], order[1:]
    most = np.where(text[one] == text[other], np.minimum(ends[one] - one, ends[other] - other), 0)
    shared = shared_words(rolled, one, other, most)
    found = np.array(list(neighbours(order, shared, least)), np.int64).reshape(-1, 3)
    found = found[np.lexsort(found.T[::-1])]
    last = np.append((found[1:, :2] != found[:-1, :2]).any(axis=1), True)[:len(found)]
    found = found[last]  # two members of a set that grows are met again, with fewer words shared
    start, period, length = found[:, 0], found[:, 1] - found[:, 0], found[:, 2] + found[:, 1] - found[:, 0]
    begins = (place[start] == 0) | (words[start - 1] != words[start - 1 + period])
    long = begins & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    found = np.stack([place[start], length, period], axis=1)[long]
    ordered = np.lexsort((found[:, 2], found[:, 0], text[start[long]]))
    return text[start[long]][ordered], found[ordered]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with the words of each run after its first period removed: doc_id, text, n_words, runs, other.

    ``runs`` lists every run as (start, length, period) in words from 0, by start
    and period: the longest stretches of at least LEAST_WORDS words and
    LEAST_PERIODS periods, each with its smallest period. The kept words are
    joined by one space. A null or empty text has no words; repeated rows and rows
    without doc_id are each treated alone. ``other`` holds the remaining columns.
    """
    rows = carried(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, column in slices(batches):
            owner, found = runs_of(column)
            at = np.searchsorted(owner, np.arange(len(column) + 1))
            texts, sizes = [], []
            for text, a, b in zip(as_bytes(column), at.tolist(), at[1:].tolist()):
                words = text.split()
                sizes.append(len(words))
                if a < b:
                    start, length, period = found[a:b].T
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                    words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
                texts.append(b" ".join(words))
            items = pa.StructArray.from_arrays([pa.array(x) for x in found.T.copy()], ["start", "length", "period"])
            yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                                   pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), items),
                                   part.column("other")], ["doc_id", "text", "n_words", "runs", "other"])

    kind = rows.schema["other"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id long, text string, n_words long, runs {RUNS}, other {kind}")


def strongest(runs: Column) -> Column:
    """The run with the most periods, of equals the first; null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
