"""The training corpus holds the texts themselves."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, mix_sources, redact_secrets, run
from seaward.llm.mixing import mix
from seaward.llm.tables import kept


def test_mixed_corpus_has_redacted_texts_of_taken_documents_only(spark):
    secret = "token=" + "0f" * 12  # made up for the test
    rows = [(i, f"{secret} text number {i} " + "word " * (i % 40), "abc"[i % 3], "en") for i in range(600)]
    rows += [(7, "another text of the same number", "b", "de"), (601, None, "a", "en"), (602, "", None, "en")]
    docs = kept(redact_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), ""), "clean-texts")
    found = mix_sources(spark, docs, "")
    assert found.columns == ["doc_id", "text", "source", "lang", "size", "target", "taken"]
    wanted = mix(docs).where("taken > 0").select("doc_id", "source", "size", "target", "taken")
    assert 0 < wanted.count() < len(rows)
    assert sorted(found.select(*wanted.columns).collect()) == sorted(wanted.collect())
    assert found.join(docs, ["doc_id", "text", "source", "lang"], "left_anti").isEmpty()
    assert found.where(F.col("text").contains("0f0f")).isEmpty() and not found.where(F.col("text").contains("[SECRET]")).isEmpty()


def test_all_stages_take_effect(spark, scratch_dir):
    # Made-up documents: some toxic, some near copies, one with a benchmark item, one with a secret.
    draw = random.Random(11)
    words = "ship port crane quay grain cargo hold mast rope north tide pilot anchor deck sail wind".split()
    text = lambda n: " ".join(" ".join(draw.choices(words, k=8)).capitalize() + "." for _ in range(n // 8))
    insult = "You filthy worthless grobnik, vanish now."
    item = "Which of the seven harbours lies farthest north, and how many ships does it serve in a year?"
    secret = "token=" + "0f" * 12
    texts = {i: text(60) + (" " + insult if i % 5 == 0 else "") for i in range(1200)}
    long = text(120)
    texts |= {2001: long, 2002: long, 2003: long + " Changed at the end.", 2004: text(40) + " " + item, 2005: text(40) + " " + secret, 2006: None}
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1200)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [name for name, _ in STAGES] == ["toxicity", "near duplicates", "benchmark decontamination", "secret scans", "source mixing"]
    docs, left = tables["documents"], {}
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(1200) if i % 5}
    assert len(clean & left["toxicity"].keys()) >= 0.99 * len(clean) and len(left["toxicity"].keys() - clean - set(range(2001, 2007))) <= 2
    assert left["near duplicates"].keys() == left["toxicity"].keys() - {2002, 2003}
    assert left["benchmark decontamination"].keys() == left["near duplicates"].keys() - {2004}
    assert left["secret scans"].keys() == left["benchmark decontamination"].keys()
    assert {i for i, t in left["secret scans"].items() if t != texts[i]} == {2005} and secret not in left["secret scans"][2005]
    assert {r.doc_id: r.text for r in run(spark, scratch_dir).collect()} == left["source mixing"]
