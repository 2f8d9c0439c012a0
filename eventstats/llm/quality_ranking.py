"""Document quality learned from preference pairs (Bradley-Terry).

Labelled documents give pairs in which one is preferred to the other. Logistic
loss on the differences of their features fits weights, so that a document's
score is its strength in such comparisons. Besides shares and repeats, features
tell how familiar the document's letter triples and words are from preferred
documents; each of these is also preferred to itself with its letters shuffled,
so that text without words of any language ranks low. A quantile of the scores,
the share of poor and of most shuffled documents, sets the threshold; scores are
then scaled so that the threshold lies at ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstats.llm.batches import as_bytes, carried, raw_bytes, slices, stored
from eventstats.llm.substring_dedup import hashed_words

THRESHOLD = 0.3
BLOCK_DOCUMENTS = 2048  # labelled documents that are compared with each other
PAIRINGS = 8  # comparisons of a document with others of its block
STEPS = 25
BINS = 1024  # of strengths, for a difference of one
GRAMS = 1 << 16  # buckets of letter triples, and of words
FEW_GRAMS = 16
SLICE_BYTES = 1 << 18  # of text at once: hashing words takes some fifty times as much memory
NOISE_KEPT = 0.05  # share of shuffled documents that may pass, so that unusual but good ones do
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:'\"()-?",
           b"!", b"|", b"#$%&*@<>=^~_{}[]\\/+`", bytes(range(128, 256))]


def class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)
    for number, members in enumerate(CLASSES):
        table[list(members)] = number
    return table


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of character classes, repeated words and lines, word length, size."""
    table, rows = class_table(), np.zeros((len(texts), 2 * len(CLASSES) + 7))
    for row, text in zip(rows, texts):
        words, lines = text.split(), text.split(b"\n")
        n = max(1, len(words))
        shares = np.bincount(table[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 1)[:-1] / max(1, len(text))
        repeats = sum(map(eq, words, words[1:])) / n
        row[:len(CLASSES)] = shares
        row[len(CLASSES):2 * len(CLASSES)] = np.sqrt(shares)
        row[2 * len(CLASSES):] = [repeats, np.sqrt(repeats), len(set(words)) / n, len(text) / n / 10, np.log1p(len(words)),
                                  np.log1p(len(words)) ** 2 / 10, 1 - len(set(lines)) / len(lines)]
    return rows


def lower_bytes() -> np.ndarray:
    """Each byte as triples see it: letters in lower case, all white space alike, all digits alike."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[[*range(9, 14)]] = 32
    table[48:58] = 48
    return table


def grams(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the letter triples and of the words of the texts in a row, each with the offsets of the texts."""
    data, at = raw_bytes(column)
    low = lower_bytes()[data]
    triples = np.zeros(len(data), np.uint32)  # a text's first two bytes end no triple of its own; they count as one bucket
    triples[2:] = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    for first in (0, 1):
        triples[np.minimum(at[:-1] + first, max(0, len(data) - 1))[np.diff(at) > first]] = 0
    words, first = hashed_words(column)
    return [(triples, at), ((words >> np.uint64(48)).astype(np.uint32), first)]


def familiarity(column: pa.Array, known: np.ndarray) -> np.ndarray:
    """One row per text: the mean weight in ``known`` (2 x GRAMS) of its letter triples and of its words.

    A text of few of them says little, so its mean is drawn towards zero.
    """
    found = []
    for weights, (buckets, at) in zip(known, grams(column)):
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        found.append((sums[at[1:]] - sums[at[:-1]]) / (np.diff(at) + FEW_GRAMS))
    return np.stack(found, axis=1)


def weights_of(counts: np.ndarray) -> np.ndarray:
    """How common each bucket is, as a logarithm, for 2 x GRAMS counts; zero is the mean over the counted texts."""
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    common = np.clip(np.log(share * GRAMS), -4, 4)
    return (common - (share * common).sum(axis=1, keepdims=True)).astype(np.float32)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def shuffled(text: bytes) -> bytes:
    """The text with its letters in another order, everything else in place."""
    chars = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    places = np.flatnonzero(letters()[chars])
    chars[places] = np.random.default_rng(len(text)).permutation(chars[places])
    return chars.tobytes().decode("utf-32-le").encode()


def total(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``work`` gives for each block's matrix: quality, features, features with shuffled letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, width, data in zip(*(batch.column(c) for c in ("block", "width", "data"))):
                matrix = np.frombuffer(data.as_buffer(), np.float32).reshape(-1, width.as_py()).astype(float)
                yield pa.record_batch([pa.array([block.as_py()]), pa.array([work(matrix)], pa.list_(pa.float64()))], ["block", "sums"])

    # a few hundred numbers for each block; added in the same order whatever order the tasks end in
    found = blocks.mapInArrow(run, "block long, sums array<double>").toPandas().sort_values("block")
    return np.sum(found["sums"].tolist(), axis=0)


def fit(blocks: DataFrame, width: int, penalty: float = 1e-4) -> dict[str, np.ndarray]:
    """Weights by Newton steps on the logistic loss of feature differences, and the scale of the scores.

    Every labelled document is compared: with documents of the other kind in its
    block, or with their mean where the block has none, and a preferred one also
    with itself after its letters were shuffled.
    """

    def moments(matrix: np.ndarray) -> np.ndarray:
        good, rows = matrix[:, 0] == 1, matrix[:, 1:width + 1]
        return np.concatenate([[good.sum(), (~good).sum()], rows[good].sum(axis=0), rows[~good].sum(axis=0), (rows ** 2).sum(axis=0)])

    sums = total(blocks, moments)
    weights = np.zeros(width)
    if not np.ndim(sums) or not sums[0] or not sums[1]:  # nothing to compare: every document gets the same score, above the threshold
        return {"centre": weights, "spread": weights + 1, "weights": weights, "threshold": np.float64(-1.0)}
    n_good, n_poor = sums[:2]
    good_sum, poor_sum, squares = sums[2:].reshape(3, width)
    centre = (good_sum + poor_sum) / (n_good + n_poor)
    spread = np.sqrt(np.maximum(0, squares / (n_good + n_poor) - centre ** 2)) + 1e-6
    means = [((x / n - centre) / spread)[None] for x, n in ((good_sum, n_good), (poor_sum, n_poor))]

    def scaled(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        good = matrix[:, 0] == 1
        rows, noise = ((x - centre) / spread for x in (matrix[:, 1:width + 1], matrix[good, width + 1:]))
        return rows[good], rows[~good], noise

    def slopes(matrix: np.ndarray) -> np.ndarray:
        good, poor, noise = scaled(matrix)
        better, worse = (x if len(x) else mean for x, mean in zip((good, poor), means))
        at = np.arange(max(len(better), len(worse)))
        differences = np.concatenate([good - noise, *[better[at % len(better)] - worse[(at + k) % len(worse)] for k in range(PAIRINGS)]])
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences
        return np.concatenate([[len(differences)], differences.T @ lost, curve.ravel()])

    for _ in range(STEPS):
        sums = total(blocks, slopes)
        slope, curve = sums[1:width + 1] / sums[0], sums[width + 1:].reshape(width, width) / sums[0]
        step = np.linalg.solve(curve + penalty * np.eye(width), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, data in zip(batch.column("width"), batch.column("data")):
                found = np.concatenate(scaled(np.frombuffer(data.as_buffer(), np.float32).reshape(-1, size.as_py()).astype(float))) @ weights
                bins, n = np.unique(np.round(np.clip(found, -1000, 1000) * BINS).astype(np.int64), return_counts=True)
                yield pa.record_batch([pa.array(bins), pa.array(n)], ["bin", "n"])

    # at most 2000 * BINS rows
    counts = blocks.mapInArrow(strengths, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas().sort_values("bin")
    ends, kept = counts["n"].cumsum().to_numpy(), n_good * (1 + NOISE_KEPT)
    place = (ends[-1] - 1) * (1 - kept / ends[-1])
    around = np.searchsorted(ends, [np.floor(place), np.ceil(place)], "right")
    return {"centre": centre, "spread": spread, "weights": weights, "threshold": counts["bin"].to_numpy()[around].mean() / BINS}


def scores(rows: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Scores from 0 to 1; strengths at the model's threshold get THRESHOLD."""
    strengths = (rows - model["centre"]) / model["spread"] @ model["weights"] - model["threshold"]
    return 1 / (1 + np.exp(-np.clip(strengths, -50, 50)) * (1 / THRESHOLD - 1))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the labelled documents: doc_id, text, quality.

    The labels of 64 neighbouring ids are packed into one row, so that those of
    many documents are small enough to be sent to the texts.
    """
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    packed = stored(docs.sparkSession, chosen.groupBy(F.shiftright("doc_id", 6).alias("ids")).agg(
        *[F.bit_or(F.when(F.col("quality") == k, bit)).alias(f"is_{k}") for k in (0, 1)]))
    rows = carried(docs).select("doc_id", "text", F.shiftright("doc_id", 6).alias("ids")).join(packed, "ids")
    kinds = F.array_compact(F.array(*[F.when(F.col(f"is_{k}").bitwiseAND(bit) != 0, k) for k in (0, 1)]))
    return rows.select("doc_id", "text", F.explode(kinds).alias("quality"))


def train(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit on every document with a quality label; ``labels``: doc_id, quality."""
    labelled = with_labels(docs, labels).withColumn("half", (F.xxhash64("doc_id") % 2 == 0).cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in slices(batches, size=SLICE_BYTES):
            half, good = (np.array(part.column(c)) for c in ("half", "quality"))
            for side in (0, 1):
                mine = text.filter(pa.array((half == side) & (good == 1)))
                for kind, (buckets, _) in enumerate(grams(mine)):
                    counts = np.bincount(buckets, minlength=GRAMS)
                    there = np.flatnonzero(counts)
                    yield pa.record_batch([pa.array((side * 2 + kind) * GRAMS + there), pa.array(counts[there])], ["bucket", "n"])

    # at most four times GRAMS rows
    sums = labelled.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(4 * GRAMS)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    counts = counts.reshape(2, 2, GRAMS)
    # a document must not be familiar from itself, so each half is judged by the words of the other
    known = [weights_of(counts[1]), weights_of(counts[0])]

    width = features([b""]).shape[1] + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in slices(batches, size=SLICE_BYTES):
            half, good, ids = (np.array(part.column(c)) for c in ("half", "quality", "doc_id"))
            for side in (0, 1):
                mine, kind = text.filter(pa.array(half == side)), good[half == side]
                noise = pa.array([shuffled(x) if k == 1 else b"" for x, k in zip(as_bytes(mine), kind)], pa.binary())
                rows = np.hstack([kind[:, None], *[all_features(x, known[side]) for x in (mine, noise)]]).astype(np.float32)
                yield pa.record_batch([pa.array(ids[half == side]), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "data"])

    def block(rows: pa.Table) -> pa.Table:
        data = b"".join(sorted(rows["data"].to_pylist()))  # the same block whatever order the tasks end in
        return pa.table({"block": rows["block"][:1], "width": pa.array([2 * width + 1]), "data": pa.array([data], pa.binary())})

    n_blocks = labels.count() // BLOCK_DOCUMENTS + 1
    found = labelled.mapInArrow(run, "doc_id long, data binary").select(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n_blocks)).cast("long").alias("block"), "data")
    blocks = stored(docs.sparkSession, found.groupBy("block").applyInArrow(block, "block long, width long, data binary"))
    return fit(blocks, width) | {"known": weights_of(counts.sum(axis=0))}


def all_features(column: pa.Array, known: np.ndarray) -> np.ndarray:
    """Everything that a score rests on, one row per text."""
    return np.hstack([features(as_bytes(column)), familiarity(column, known)])


def scored(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Every row of ``docs`` with its score: doc_id, text, other, score, predicted (1 at THRESHOLD or above).

    A null text is scored as an empty one. Only the text counts; the remaining
    columns of ``docs`` travel in ``other``.
    """
    rows = carried(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in slices(batches, size=SLICE_BYTES):
            found = scores(all_features(text, model["known"]), model)
            columns = [part.column(c) for c in ("doc_id", "text", "other")]
            yield pa.record_batch([*columns, pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                                  ["doc_id", "text", "other", "score", "predicted"])

    kind = rows.schema["other"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id long, text string, other {kind}, score double, predicted int")
