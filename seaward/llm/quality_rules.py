"""Quality rules: repetition limits and divergence from a language's usual text.

A text's mix of character classes and of common words is compared with that of its language
in the corpus by Jensen-Shannon distance.  Both comparisons wait for enough text to judge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.columns import SPACES, bind, count_of, words
from seaward.llm.tables import kept, read_text_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Common words of each language; texts in other languages are judged by all of them.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}
# Character classes; all other characters form one more.
SYMBOLS = "#*$%&|<>"
CLASSES = (SPACES, SYMBOLS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?\"'()[]{}/\\-_=+@^~`")
# Farthest that a text may be from its language, and the characters and words it needs first.
CLASS_DISTANCE, CLASS_LEAST = 0.2, 600
WORD_DISTANCE, WORD_LEAST = 0.25, 100


def repeated_words(word_list: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text, first ones included.

    Windows are compared by a 64-bit hash.  The repeated hashes are the equal neighbours in
    sorted order; where they are many, windows find theirs by sorting instead of by search.
    """
    hashes = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )
    twice = lambda h: F.array_distinct(bind(F.sort_array(h), lambda s: F.filter(s, lambda x, i: F.get(s, i - 1) == x)))

    def searched(h: Column, found: Column) -> Column:
        return F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(found, x), i)), lambda i: i.isNotNull())

    def sorted_out(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, j)["h"] == F.get(s, i)["h"], F.lit(False))
        return bind(pairs, lambda s: F.array_sort(
            F.transform(F.filter(s, lambda x, i: same(s, i, i - 1) | same(s, i, i + 1)), lambda x: x["i"])
        ))

    def cover(state: Column, i: Column) -> Column:
        return F.struct((i + 3).alias("end"), (state["n"] + i + 3 - F.greatest(i, state["end"])).alias("n"))

    covered = lambda places: F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover, lambda s: s["n"].cast("long"))
    return bind(bind(word_list, hashes), lambda h: bind(twice(h), lambda found: F.when(F.size(found) == 0, F.lit(0).cast("long")).otherwise(
        covered(F.when(F.size(found) <= 100, searched(h, found)).otherwise(sorted_out(h)))
    )))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts or shares."""
    total = lambda x: F.greatest(F.aggregate(x, F.lit(0.0), lambda a, b: a + b), F.lit(1e-12))
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)

    def shares(t: Column) -> Column:
        halves = F.zip_with(p, q, lambda a, b: bind(
            F.struct((a / t["p"]).alias("a"), (b / t["q"]).alias("b")),
            lambda s: 0.5 * part(s["a"], (s["a"] + s["b"]) / 2) + 0.5 * part(s["b"], (s["a"] + s["b"]) / 2),
        ))
        return F.sqrt(F.greatest(F.aggregate(halves, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))

    return bind(F.struct(total(p).alias("p"), total(q).alias("q")), shares)


def measure(docs: DataFrame, common: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """doc_id, lang, the base counts and both histograms of each row.  Null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    every = list(dict.fromkeys(w for own in common.values() for w in own))
    lists = F.lit(None).cast("array<string>")
    for lang, own in common.items():
        lists = F.when(F.col("lang") == lang, F.array(*[F.lit(w) for w in own])).otherwise(lists)
    lists = F.coalesce(lists, F.array(*[F.lit(w) for w in every]))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    # Every character of a class becomes its first one, which is then quickly counted.
    classed = F.translate(text, "".join(CLASSES), "".join(own[0] * len(own) for own in CLASSES))

    def from_words(w: Column) -> Column:
        found = F.transform(lists, lambda c: (F.size(w) - F.size(F.array_remove(w, c))).cast("double"))
        return F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"), found.alias("common"))

    rows = docs.select(
        "doc_id", "lang",
        F.length(text).cast("long").alias("n_chars"),
        bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        bind(classed, lambda t: F.array(*[count_of(t, own[0]).cast("double") for own in CLASSES])).alias("classes"),
        bind(words(text), from_words).alias("w"),
    )
    rest = lambda total, own: F.greatest(total - F.aggregate(own, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    return rows.select(
        "doc_id", "lang", "n_chars", "w.n_words", (F.col("n_chars") - F.get("classes", F.lit(0)).cast("long")).alias("word_chars"),
        F.get("classes", F.lit(1)).cast("long").alias("n_symbols"), "n_dup_lines", "w.n_repeat_words",
        F.concat("classes", F.array(rest(F.col("n_chars"), F.col("classes")))).alias("classes"),
        F.concat("w.common", F.array(rest(F.col("w.n_words"), F.col("w.common")))).alias("common"),
    )


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its counts, ``base_failed``, both distances and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words and those where more than half
    of the words stand in repeated 3-word windows.  A language's reference is the mean
    of all its texts that pass, each counting alike, so long ones don't outweigh the rest; rows
    without ``lang`` are a language of their own.  A distance is null where a text is too
    short for it.  Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = kept(measure(docs).withColumn("base_failed", failed), "text-measures")
    n_bins = max(len({w for own in COMMON_WORDS.values() for w in own}), len(CLASSES)) + 1
    mean = lambda column, total, name: F.array_compact(
        F.array(*[F.avg(F.try_divide(F.get(column, F.lit(i)), F.col(total))) for i in range(n_bins)])
    ).alias(name)
    usual = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang")).agg(
        mean("classes", "n_chars", "usual_classes"), mean("common", "n_words", "usual_common")
    )
    judged = measured.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "class_distance", F.when(F.col("n_chars") >= CLASS_LEAST, distance(F.col("classes"), F.col("usual_classes")))
    ).withColumn("word_distance", F.when(F.col("n_words") >= WORD_LEAST, distance(F.col("common"), F.col("usual_common"))))
    near = lambda column, most: F.coalesce(F.col(column) <= most, F.lit(True))
    return judged.withColumn(
        "kept", ~F.col("base_failed") & near("class_distance", CLASS_DISTANCE) & near("word_distance", WORD_DISTANCE)
    ).drop("_lang", "classes", "common", "usual_classes", "usual_common")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document and whether the rules keep it."""
    return judge(read_text_table(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
