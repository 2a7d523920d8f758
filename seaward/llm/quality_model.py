"""Quality scores: kernel ridge regression over document statistics, then calibration.

Random Fourier features stand in for a Gaussian kernel, so the model is linear and its normal
equations are sums over documents.  Each partition adds up its part, and parts are added in
groups before the driver solves one small system.  Isotonic regression on labels that the
solution hasn't seen turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.hashing import joined, text_blocks, word_hashes
from seaward.llm.labelled import held_out, remainder, training_labels
from seaward.llm.tables import kept, read_text_table

THRESHOLD = 0.7
FEATURES, WIDTH, RIDGE, SEED = 256, 1.5, 1e-3, 11
PARTS = 16
STEPS = 1000  # distinct raw scores that calibration tells apart

# Character classes, by byte; what is left is lower-case letters and other characters.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:", "!?", "#*$%&|<>", "'\"()[]{}/\\-_=+@^~`")
_CLASS = np.full(256, len(CLASSES) + 1, dtype=np.int64)
_CLASS[:128] = len(CLASSES)
for _k, _chars in enumerate(CLASSES):
    _CLASS[[ord(_c) for _c in _chars]] = _k
N_CLASSES = len(CLASSES) + 2
STATISTICS = N_CLASSES + 6


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of character classes, length, and how much repeats."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(n), sizes)
    counts = np.bincount(text * N_CLASSES + _CLASS[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    words, rows = word_hashes(data, offsets)
    pairs = joined(words, 2)
    out = np.zeros((n, STATISTICS))
    # Square roots spread out small shares, in which junk and prose differ most.
    out[:, :N_CLASSES] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    n_words = np.diff(rows)
    out[:, N_CLASSES] = np.log1p(n_words) / 8
    out[:, N_CLASSES + 1] = np.log1p(sizes / np.maximum(n_words, 1)) / 4
    ends = np.flatnonzero(data == ord("\n"))
    for i in range(n):
        a, b = int(rows[i]), int(rows[i + 1])
        if a == b:
            continue
        _, each = np.unique(words[a:b], return_counts=True)
        out[i, N_CLASSES + 2] = len(each) / (b - a)
        out[i, N_CLASSES + 3] = np.sqrt(each.max() / (b - a))
        out[i, N_CLASSES + 4] = len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1.0
        lines = bytes(data[offsets[i] : offsets[i + 1]]).split(b"\n")
        out[i, N_CLASSES + 5] = len(set(lines)) / len(lines)
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [r.astype(np.float32).tobytes() for _, data, offsets in text_blocks(batch.column("text")) for r in statistics(data, offsets)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "measured"])


def fourier(measured: pa.Array) -> np.ndarray:
    """Random Fourier features of stored statistics: inner products approximate
    ``exp(-|x - y|^2 * WIDTH^2 * 2)``; a constant comes last."""
    rng = np.random.default_rng(SEED)
    directions, shifts = rng.normal(0, 2 * WIDTH, (STATISTICS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.frombuffer(b"".join(measured.to_pylist()), np.float32).reshape(-1, STATISTICS).astype(float)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + shifts), np.ones((len(x), 1))])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's part of the normal equations: Z'Z with Z'y as the last column."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        for start in range(0, len(batch), 2048):
            some = batch.slice(start, 2048)
            z = fourier(some.column("measured"))
            total += z.T @ np.column_stack([z, some.column("y").to_numpy()])
    if total.any():
        yield pa.record_batch([[total.tobytes()]], names=["part"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch.column("part").to_pylist():
            total = np.frombuffer(part) + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch([[total.tobytes()]], names=["part"])


def isotonic(x: np.ndarray, positive: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function closest to the observed rates: neighbours that
    fall are pooled.  ``x`` ascends; ``positive`` of ``n`` observations there are 1."""
    pools: list[list[float]] = []
    for at, p, k in zip(x, positive, n):
        pools.append([at * k, p, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    # One observation of either kind is added, or a pool would be certain.
    return np.array([a / k for a, _, k in pools]), np.array([(p + 0.5) / (k + 1) for _, p, k in pools])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the probability of quality label 1.

    Scores use the text alone.  All labels except the held-out quarter are learnt from: two
    thirds fit the model, one third calibrates it.  Null texts are empty; an empty text has
    a score like any other.  Repeated rows score alike.  Without labels, every score is 0.5.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = kept(docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {id_type}, measured binary"), "text-statistics")
    labelled = measured.join(training_labels(labels, "quality"), "doc_id")
    calibrates = remainder(F.col("doc_id"), 4) == 3
    parts = labelled.where(~calibrates).select("measured", "y").mapInArrow(_summed, "part binary")
    parts = parts.repartition(PARTS).mapInArrow(_added, "part binary").collect()
    if not parts:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    total = np.sum([np.frombuffer(r.part) for r in parts], axis=0).reshape(FEATURES + 1, FEATURES + 2)
    n = total[-1, -2]
    solution = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [fourier(batch.column("measured").slice(i, 2048)) @ solution for i in range(0, len(batch), 2048)]
            yield pa.record_batch([batch.column(column), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=[column, "raw"])

    seen = labelled.where(calibrates).select("y", "measured").mapInArrow(lambda b: raw(b, "y"), "y double, raw double")
    step = F.round(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * (STEPS / 2))
    rates = sorted(seen.groupBy(step.alias("x")).agg(F.sum("y"), F.count("*")).collect())
    x, y = isotonic(*np.array(rates, dtype=float).T) if rates else (np.array([0.0, STEPS / 2]), np.array([0.0, 1.0]))

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in raw(batches, "doc_id"):
            scores = np.interp(batch.column("raw").to_numpy() * (STEPS / 2), x, y)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return measured.mapInArrow(calibrated, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, judged by its text alone."""
    scores = score_quality(read_text_table(spark, tables_dir), read_text_table(spark, tables_dir, "labels"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
