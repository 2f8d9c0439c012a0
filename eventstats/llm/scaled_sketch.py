"""Document fingerprints that tell how much of one text another contains, also where their lengths differ a lot.

Every run of five words is hashed. A fingerprint keeps all hashes below a fixed
share of their range, so its size follows the text's and two fingerprints can be
merged or compared over the range that both cover. A text with few hashes below
the share also keeps its smallest ones, up to ``LEAST``, so short texts aren't
left without any.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventstats.llm.batches import slices
from eventstats.llm.substring_dedup import RollingHash, hashed_words

SHINGLE_WORDS = 5
SHARE = 8  # one hash in so many is kept
LIMIT = np.uint64((1 << 64) // SHARE)
LEAST = 32
BASE, SPREAD = 0xC2B2AE3D27D4EB4F, np.uint64(0xFF51AFD7ED558CCD)


def spread(x: np.ndarray) -> np.ndarray:
    """Hashes whose values fill their range evenly."""
    x = (x ^ x >> np.uint64(33)) * SPREAD
    return x ^ x >> np.uint64(33)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of the texts in a row, and the text it belongs to; a shorter text is one shingle."""
    hashes, first = hashed_words(column)
    sizes = np.diff(first)
    counts = np.maximum(sizes - words + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text]
    ends = np.minimum(starts + words, first[1:][text])
    return spread(RollingHash(hashes, BASE).of(starts, ends)), text


def _distinct(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different hashes, ascending."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def fingerprints(column: pa.Array, words: int = SHINGLE_WORDS) -> list[bytes]:
    """Each text's fingerprint: its kept hashes as ascending big-endian numbers of eight bytes."""
    hashes, text = shingle_hashes(column, words)
    low, owner = _distinct(hashes[hashes < LIMIT], text[hashes < LIMIT])
    few = np.bincount(owner, minlength=len(column)) < LEAST
    every, of_few = _distinct(hashes[few[text]], text[few[text]])
    rank = np.arange(len(of_few)) - np.searchsorted(of_few, of_few)
    values = np.concatenate([low[~few[owner]], every[rank < LEAST]])
    owner = np.concatenate([owner[~few[owner]], of_few[rank < LEAST]])
    order = np.argsort(owner, kind="stable")
    raw = values[order].astype(">u8").tobytes()
    ends = (8 * np.cumsum(np.bincount(owner, minlength=len(column)))).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


def _reach(values: np.ndarray) -> int:
    """Below which value a fingerprint has all hashes of its text."""
    if len(values) < LEAST:
        return 1 << 64
    return max(int(LIMIT), int(values[-1]) + 1)


def merged(one: bytes, other: bytes) -> bytes:
    """The fingerprint of two texts' shingles together."""
    values = np.union1d(np.frombuffer(one, ">u8"), np.frombuffer(other, ">u8"))
    return values[:max(LEAST, int(np.searchsorted(values, LIMIT)))].astype(">u8").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The share of the smaller text's shingles that the other has too, over the range that both fingerprints cover.

    Equal fingerprints give 1; a text without words is like no other.
    """
    if one == other:
        return 1.0
    a, b = np.frombuffer(one, ">u8").astype(np.uint64), np.frombuffer(other, ">u8").astype(np.uint64)
    reach = min(_reach(a), _reach(b))
    if reach < 1 << 64:
        a, b = a[a < np.uint64(reach)], b[b < np.uint64(reach)]
    least = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / least if least else 0.0


def _of_pairs(work: Callable[[bytes, bytes], object], kind: pa.DataType) -> Callable[[pa.Array, pa.Array], pa.Array]:
    return lambda a, b: pa.array([work(x or b"", y or b"") for x, y in zip(a.to_pylist(), b.to_pylist())], kind)


def fingerprint_of(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of every text, as binary. A null text counts as empty; a text without words has an empty one."""

    def run(column: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch([column], ["text"])])
        return pa.array([x for _, part in parts for x in fingerprints(part, words)], pa.binary())

    return F.arrow_udf(run, "binary")(text.cast("string"))


def likeness_of(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns, from 0 to 1; a null counts as the fingerprint of an empty text."""
    return F.arrow_udf(_of_pairs(likeness, pa.float64()), "double")(one, other)


def merged_of(one: Column, other: Column) -> Column:
    """``merged`` for two fingerprint columns; a null counts as the fingerprint of an empty text."""
    return F.arrow_udf(_of_pairs(merged, pa.binary()), "binary")(one, other)
