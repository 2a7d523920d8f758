"""Quality rules against a plain recount, and both classifiers on documents kept aside."""

import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from seaward.llm.quality_model import score_quality
from seaward.llm.quality_rules import distance, judge
from seaward.llm.toxicity import fit, score_toxicity

PROSE = "the harbour was quiet and a ship came in with that load of grain for it is said to be late".split()


def prose(draw, n):
    return " ".join(draw.choice(PROSE) + draw.choice(["", "", "", ",", "."]) for _ in range(n))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_counts_match_a_plain_recount(spark):
    draw = random.Random(7)
    texts = [None, "", " \n\t ", "two words", "a b c a b c a b c", "line one\nline one\n \n \nline  one", "#*$ %&| <> é 漢字\x0b\x0cx", "same " * 400, "x" * 5000]
    texts += [prose(draw, n) for n in (49, 50, 51, 400, 20_000)] + [prose(draw, 30) + " " + "spam egg ham " * k for k in (3, 9, 12, 40)]
    texts += ["\n".join(draw.choice(["up", "down", "", " "]) for _ in range(200))]
    rows = [(i, text, draw.choice(["en", None, "xx"]), b"own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, lang string, n_words binary")
    wanted = {}
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(windows) < 2000 else None
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated and len(repeated))
    found = judge(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        n, chars, symbols, lines, repeated = wanted[r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (n, chars, symbols, lines), r.doc_id
        if repeated is not None:
            assert r.n_repeat_words == (repeated or 0), r.doc_id
        assert r.base_failed == (n < 50 or 100 * r.n_repeat_words > 50 * n)
        assert not (r.base_failed and r.kept)
    assert judge(docs.limit(0)).isEmpty()


def test_text_unlike_its_language_is_dropped(spark):
    # Made-up documents: prose, and one of capitals and digits without a common word.
    draw = random.Random(8)
    rows = [(i, prose(draw, 300), "en") for i in range(60)] + [(99, " ".join(f"Q{draw.randint(0, 10**6)}X" for _ in range(300)), "en")]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, k in kept.items() if not k] == [99]


def test_distance_is_that_of_jensen_and_shannon(spark):
    p, q = [3.0, 0.0, 5.0, 2.0], [1.0, 1.0, 0.0, 8.0]
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v)
    a, b = [v / sum(p) for v in p], [v / sum(q) for v in q]
    wanted = math.sqrt(entropy([(x + y) / 2 for x, y in zip(a, b)]) - (entropy(a) + entropy(b)) / 2)
    row = spark.createDataFrame([(p, q)], "p array<double>, q array<double>").select(
        distance(F.col("p"), F.col("q")), distance(F.col("p"), F.col("p")), distance(F.col("p"), F.lit([0.0] * 3 + [1.0]))).first()
    assert row[0] == pytest.approx(wanted) and row[1] == pytest.approx(0, abs=1e-7) and 0 < row[2] < 1


def test_quality_is_learnt_from_labels_that_arent_held_out(spark):
    # Made-up documents: prose is good, strings of symbols and digits are not.
    draw = random.Random(9)
    junk = lambda n: " ".join("".join(draw.choices("#$%&0123456789XQ", k=draw.randint(1, 9))) for _ in range(n))
    good = {i: i % 3 != 0 for i in range(900)}
    texts = [(i, prose(draw, draw.randint(30, 200)) if y else junk(draw.randint(30, 200)), b"own") for i, y in good.items()]
    docs = spark.createDataFrame([*texts, texts[5], (2000, None, None), (2001, "", None), (None, "no number", None)], "doc_id long, text string, score binary")
    label = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labels = [(i, int(y), 0) for i, y in good.items()] + [(5, int(good[5]), 0), (None, 1, 1), (7, None, None)]
    scores = score_quality(docs, label(labels)).collect()
    assert len(scores) == 904 and all(0 <= r.score <= 1 for r in scores)
    aside = [(r.score >= 0.7) == good[r.doc_id] for r in scores if r.doc_id in good and held_out(r.doc_id)]
    assert len(aside) > 150 and sum(aside) >= 0.97 * len(aside)
    turned = [(i, 1 - y if i is not None and y is not None and held_out(i) else y, t) for i, y, t in labels]
    again = {r.doc_id: r.score for r in score_quality(docs, label(turned)).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score, abs=1e-9) for r in scores)
    assert {r.score for r in score_quality(docs, label([])).collect()} == {0.5}
    assert score_quality(docs.limit(0), label(labels)).isEmpty()


def test_toxic_sentences_are_found_from_labels_of_documents(spark):
    # Made-up insults; each toxic document has one such sentence among harmless ones.
    draw = random.Random(10)
    insults = ["You are a filthy grobnik.", "Shut up you worthless grobnik!", "Every filthy snurf should vanish."]
    toxic = {i: i % 4 == 0 for i in range(1200)}
    sentence = lambda: " ".join(draw.choice(PROSE) for _ in range(8)).capitalize() + "."
    texts = []
    for i, bad in toxic.items():
        parts = [sentence() for _ in range(draw.randint(3, 9))]
        if bad:
            parts.insert(draw.randrange(len(parts)), draw.choice(insults))
        texts.append((i, "É " + " ".join(parts), b"own"))
    docs = spark.createDataFrame([*texts, texts[4], (5000, None, None), (5001, "", None), (5002, sentence() * 3000 + " " + insults[0], None)], "doc_id long, text string, sentences binary")
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, bad in toxic.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    rows = score_toxicity(docs, fit(docs, labels)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 1204 and found[5000].score == found[5001].score == 0
    aside = [i for i in toxic if held_out(i)]
    assert sum((found[i].score >= 0.3) == toxic[i] for i in aside) >= 0.97 * len(aside)
    bare = [insult[:-1] for insult in insults]
    exact = lambda row, text: [text[s.start : s.end] for s in row.sentences]
    located = [any(part.removeprefix("É ") in bare for part in exact(found[i], text)) for i, text, _ in texts if toxic[i] and held_out(i)]
    assert sum(located) >= 0.9 * len(located)
    none = score_toxicity(docs, fit(docs, labels.limit(0))).agg(F.max("score")).first()[0]
    assert none < 0.01 and score_toxicity(docs.limit(0), fit(docs, labels)).isEmpty()
