"""Base scores and counts of the language model against plain counting."""

from collections import Counter
from math import isclose, log10
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from seaward.llm import recurrent
from seaward.llm.language_model import score_texts


def test_counts_and_base_scores_match_plain_counting(spark):
    texts = [None, "", " \n", "One two\tTWO", "three É é", "one " * 300, "unseen words here", "two three"] + ["one two three four"] * 20
    rows = [(i, text, i % 7 != 6, "extra") for i, text in enumerate(texts)] + [(3, texts[3], True, "extra")]
    lowered = lambda text: [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), None]
    seen = Counter(token for _, text, learns, _ in rows if learns for token in lowered(text))
    n, v = seen.total(), len(seen)
    expected = sorted(
        (i, learns, len(tokens := lowered(text)), sum(t in seen for t in tokens), sum(log10((seen[t] + 1) / (n + v + 1)) for t in tokens))
        for i, text, learns, _ in rows
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean, n_tokens string")
    found = sorted(score_texts(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.learns, r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(*e[:4], n) for e in expected]
    assert all(isclose(r.base_score, e[4], rel_tol=1e-9) and r.score < 0 for r, e in zip(found, expected))


def test_empty_table_has_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("learns", F.lit(True))
    assert score_texts(docs).isEmpty()
    unlearnt = spark.createDataFrame([(1, "some words", False)], "doc_id long, text string, learns boolean")
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(unlearnt).collect()] == [(3, 0, 0)]


def test_sequences_are_learnt_from_every_document(spark):
    """Word order that only the last thousand documents show, in any order by hash, is learnt."""
    ids = [r.id for r in spark.range(4_000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "north east south west " * 50 if k >= 3_000 else "", True) for k, i in enumerate(ids)]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"))
    row = scores.where(F.col("doc_id") == ids[-1]).first()
    assert row.n_tokens == 201 and row.score > 0.5 * row.base_score


def test_training_reads_every_word_once():
    for n in (1, 47, 49, 1000, 4801):
        stream = np.arange(n) % 50
        seen = []
        window = recurrent._window
        with patch.object(recurrent, "_window", lambda m, s, read, following: (seen.append(np.stack([read, following], -1).reshape(-1, 2)), window(m, s, read, following))[1]):
            assert recurrent.train(recurrent.new_model(50, np.random.default_rng(1)), [stream], 7) == n
        pairs = np.concatenate(seen)
        assert sorted(map(tuple, pairs)) == sorted(zip([7, *stream[:-1]], stream))


def plain_loss(parameters, first, state, texts, start):
    """Mean negative log probability of equally long texts side by side, word by word; also each text's sum."""
    inputs, hidden, classes, class_bias, words, word_bias = parameters
    size, h, sums = words.shape[1], recurrent.HIDDEN, np.zeros(len(texts))
    softmax = lambda x: np.exp(x - x.max()) / np.exp(x - x.max()).sum()
    for i, text in enumerate(texts):
        s, last = state[i], first[i] if first is not None else start
        for word in text:
            given, own = inputs[last], s @ hidden
            update, reset = (1 / (1 + np.exp(-(given[a : a + h] + own[a : a + h]))) for a in (0, h))
            s = update * s + (1 - update) * np.tanh(given[2 * h :] + reset * own[2 * h :])
            c, last = word // size, word
            sums[i] -= np.log(softmax(s @ classes + class_bias)[c]) + np.log(softmax(words[c] @ s + word_bias[c])[word % size])
    return sums.sum() / sum(map(len, texts)), sums


def test_gradients_and_probabilities_match_plain_steps():
    rng = np.random.default_rng(5)
    for vocabulary in (12, 17):  # the last class of 17 words has only one
        model = recurrent.new_model(vocabulary, rng)
        for p in model.parameters():
            p += rng.normal(0, 0.3, p.shape).astype(np.float32)
        words = rng.integers(0, vocabulary, (6, 5))
        words[2] = vocabulary - 1
        state = rng.normal(0, 0.5, (5, recurrent.HIDDEN))
        exact = [p.astype(np.float64) for p in model.parameters()]
        _, gradients = recurrent._window(model, state.T.astype(np.float32), words[:-1], words[1:])
        for p, g in zip(exact, gradients):
            for at in rng.choice(p.size, min(p.size, 25), replace=False):
                place, found = np.unravel_index(at, p.shape), []
                for change in (1e-5, -2e-5):
                    p[place] += change
                    found.append(plain_loss(exact, words[0], state, words[1:].T, None)[0])
                p[place] += 1e-5
                assert isclose((found[0] - found[1]) / 2e-5, g[place], rel_tol=1e-3, abs_tol=1e-5)
        texts = [words[:n, i] for i, n in enumerate((6, 0, 3, 1, 6))]
        scores = recurrent.score(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 3)
        assert np.allclose(-scores, plain_loss(exact, None, np.zeros_like(state), texts, 3)[1], rtol=1e-4)
