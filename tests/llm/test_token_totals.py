"""Token totals after any changes equal a recount of what is there."""

import os
from collections import defaultdict

import tiktoken
from pyspark.sql import functions as F

from seaward.llm.token_totals import PATTERN, VERSION, commit, count_tokens, read_ranks, signed_changes, totals


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch_dir):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{VERSION}.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["one two", "", None, "Zwölf Boxkämpfer!", "word " * 50_000, "one two", "gone soon"]
    rows = [(i, "abc"[i % 3] if i else None, "en" if i % 2 else None, text, b"own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, source string, lang string, text string, tokens binary")
    sizes = count_tokens(docs, ["text"])
    assert sizes.columns == docs.columns
    none = F.lit(None).cast("long")
    change = lambda rows, old, new: signed_changes(rows.select("source", "lang", old.alias("old_tokens"), new.alias("new_tokens")))
    text = F.col("text")
    batches = [change(sizes, none, text + 7), change(sizes, text + 7, text), change(sizes.where("doc_id = 6"), text, none), change(sizes.limit(0), none, text)]
    for number, batch in enumerate(batches):
        commit(scratch_dir, number, batch)
    commit(scratch_dir, 1, batches[1])

    wanted = defaultdict(lambda: [0, 0])
    for _, source, lang, text, _ in [*rows[:6], rows[1]]:
        wanted[source, lang, VERSION][0] += 1
        wanted[source, lang, VERSION][1] += len(encoding.encode_ordinary(text or ""))
    found = {(r.source, r.lang, r.tokenizer): [r.documents, r.tokens] for r in totals(spark, scratch_dir).collect()}
    assert found == dict(wanted)
