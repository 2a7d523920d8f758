"""Toxicity by multiple-instance learning: labels mark documents, sentences carry the cause.

Each sentence gets a probability from the words in it; a document is toxic unless all its
sentences are harmless (noisy-or).  Training maximises the likelihood of document labels, and
the gradient reaches the sentences that explain them.  The same scores then locate them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.hashing import SPACE, span_hashes, text_blocks, word_bounds
from seaward.llm.labelled import held_out, training_labels
from seaward.llm.tables import read_text_table

THRESHOLD = 0.3
# At most so many labelled documents are learnt from, picked by a hash of their ids.
TRAINING_DOCUMENTS = 8_000
LEAST_DOCUMENTS = 3  # that a feature must occur in to get a weight

# Words are runs of letters and digits; ASCII punctuation separates them.
BETWEEN = SPACE.copy()
BETWEEN[[c for c in range(128) if not chr(c).isalnum()]] = True
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


# A word counts as such and by its first bytes, which inflected and compound forms share.
PREFIXES = (4, 5)
FEATURES = 1 + len(PREFIXES)


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its feature hashes and its sentence; first sentence of each text; start and
    end byte of each sentence's words.  A word that repeats the one before is left out."""
    starts, ends, rows = word_bounds(data, offsets, BETWEEN)
    forms = [span_hashes(data, starts, ends)] + [span_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in PREFIXES]
    features = np.column_stack(forms).astype(np.uint32)
    before = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = before[starts[1:]] != before[starts[:-1]]
    new[rows[:-1][rows[:-1] < len(starts)]] = True
    first, sentence = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    fresh = new.copy()
    fresh[1:] |= features[1:, 0] != features[:-1, 0]
    return features[fresh], sentence[fresh], np.searchsorted(first, rows), starts[first], ends[last]


def _chances(weights: np.ndarray, bias: float, places: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """Probability of each of ``n`` sentences, given the places of its features' weights."""
    return 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weights[places], n), -30, 30)))


def _any(chances: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Noisy-or of each text's sentences; 0 without any."""
    sums = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(chances, 1 - 1e-12)))))
    return -np.expm1(np.minimum(0.0, sums[rows[1:]] - sums[rows[:-1]]))


def _worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text as bytes, and how many of its words each sentence has."""
    for batch in batches:
        features, sizes = [], []
        for _, data, offsets in text_blocks(batch.column("text")):
            all_features, sentence, rows, _, _ = _sentences(data, offsets)
            each = np.bincount(sentence, minlength=rows[-1])
            bounds = np.concatenate(([0], np.cumsum(each)))
            for a, b in zip(rows[:-1], rows[1:]):
                features.append(all_features[bounds[a] : bounds[b]].tobytes())
                sizes.append(each[a:b].astype(np.int32).tobytes())
        yield pa.record_batch([batch.column("y"), pa.array(features, pa.binary()), pa.array(sizes, pa.binary())], names=["y", "features", "sizes"])


def train(y: np.ndarray, features: list[np.ndarray], sizes: list[np.ndarray], rounds: int = 80, penalty: float = 0.15):
    """(sorted features, weights, bias); the weight after the last belongs to unknown features.

    Raises the likelihood of the document labels by steps scaled to each weight's curvature.
    A penalty on absolute weights keeps features at 0 whose labels may be chance; after some
    rounds, only those near to or above it stay in play.
    """
    n_docs = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate([*features, np.zeros(0, np.uint32)])
    seen = np.unique((flat.astype(np.uint64) << np.uint64(32)) | n_docs.astype(np.uint64)) >> np.uint64(32)
    known, in_docs = np.unique(seen.astype(np.uint32), return_counts=True)
    known = known[in_docs >= LEAST_DOCUMENTS]
    weights, bias = np.zeros(len(known) + 1), -6.0
    if not len(flat):
        return known, weights, -30.0
    at = place(known, flat).astype(np.int32)
    rows = np.concatenate(([0], np.cumsum([len(s) for s in sizes])))
    n = rows[-1]
    sentence = np.repeat(np.arange(n, dtype=np.int32), np.concatenate(sizes) * FEATURES)
    toxic = np.repeat(y > 0, np.diff(rows))
    for k in range(rounds):
        chances = _chances(weights, bias, at, sentence, n)
        score = np.repeat(np.maximum(_any(chances, rows), 1e-9), np.diff(rows))
        # In a toxic document, each sentence answers for its share of the label.
        slope = np.where(toxic, chances * (1 - score) / score, -chances)
        bend = np.where(toxic, chances / score, chances) * (1 - chances)
        gradient = np.bincount(at, slope[sentence], len(weights))
        curve = np.bincount(at, bend[sentence], len(weights)) + 0.5
        moved = weights + 0.5 * gradient / curve
        weights = np.clip(np.sign(moved) * np.maximum(np.abs(moved) - 0.5 * penalty / curve, 0.0), -10, 10)
        weights[-1] = 0.0
        bias += 0.5 * slope.sum() / (bend.sum() + 0.5)
        if k in (10, 20, 40):
            in_play = ((weights != 0) | (np.abs(gradient) > 0.7 * penalty))[at]
            at, sentence = at[in_play], sentence[in_play]
    return known[weights[:-1] != 0], np.append(weights[weights != 0], 0.0), bias


def place(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Index of each feature among the sorted known ones, or their number if it isn't there."""
    if not len(known):
        return np.zeros(len(features), np.int64)
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.where(known[at] == features, at, len(known))


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    table = pa.Table.from_batches(all_batches)
    read = lambda name, kind: [np.frombuffer(b, kind) for b in table.column(name).to_pylist()]
    known, weights, bias = train(table.column("y").to_numpy(), read("features", np.uint32), read("sizes", np.int32))
    yield pa.record_batch([[known.tobytes()], [weights.tobytes()], [float(bias)]], names=["known", "weights", "bias"])


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """The sentence model learnt from the ``toxic`` labels of up to ``most`` documents.

    The sample is bounded, so one task trains on it and the model fits a broadcast.  Without
    any usable label the model finds nothing toxic.
    """
    sample = training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "y")
    worded = chosen.mapInArrow(_worded, "y double, features binary, sizes binary").repartition(1)
    row = worded.mapInArrow(_trained, "known binary, weights binary, bias double").first()
    if row is None:
        return np.zeros(0, np.uint32), np.zeros(1), -30.0
    return np.frombuffer(row.known, np.uint32), np.frombuffer(row.weights), row.bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], least: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc_id, score and the offending sentences.

    ``sentences`` lists (start, end, score) of each sentence whose own score reaches
    ``least``, in code points of the text, end exclusive, from the first to the last word.
    Null and empty texts score 0; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = shared.value
        for batch in batches:
            scores, found = [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                features, sentence, rows, starts, ends = _sentences(data, offsets)
                chances = _chances(weights, bias, place(known, features.ravel()), np.repeat(sentence, FEATURES), rows[-1])
                scores.append(_any(chances, rows))
                begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                text_at = begun[offsets]
                found.extend([] for _ in range(len(offsets) - 1))
                for s in np.flatnonzero(chances >= least):
                    row = int(np.searchsorted(rows, s, side="right")) - 1
                    found[row - len(offsets) + 1].append(
                        {"start": int(begun[starts[s]] - text_at[row]), "end": int(begun[ends[s]] - text_at[row]), "score": float(chances[s])}
                    )
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(found, kind)],
                names=["doc_id", "score", "sentences"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double, sentences array<struct<start:int,end:int,score:double>>"
    )


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``least`` or more; rows without a doc_id stay."""
    rejected = score_toxicity(docs, fit(docs, labels), least).where(F.col("score") >= least).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document and the number of sentences that cause it."""
    docs = read_text_table(spark, tables_dir)
    scores = score_toxicity(docs, fit(docs, read_text_table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences",
    )
