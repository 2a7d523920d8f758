"""Secret scans: fixed credential forms plus strings too random to be words.

Strings of code characters that hold a digit are candidates, and so are strings of letters in
mixed case.  A window slides over each;
character counts and the entropy sum are updated for the character that enters and the one
that leaves, and windows above their character class's threshold mark the secret.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.columns import bind
from seaward.llm.tables import read_text_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "array<struct<start:int,kind:int,end:int>>"

# Named settings (password = ...): the value must have 6 characters or more.
ASSIGN = (
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
    r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Character classes of candidates: hexadecimal digits, and the characters of base64 and
# its URL-safe form.  A threshold is in bits per character of a window.
HEX_DIGITS = "0123456789abcdef"
CODE_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
HEX_BITS = 2.8
CODE_BITS = 3.7
# Narrower classes of code characters repeat more by chance, so random strings of them have less
# entropy: capitals among digits, as in base32 (a word with a number behind it is none), and
# letters alone.
CAPITALS, CAPITAL_BITS = r"^(?![A-Z]+[0-9]+=*$)[A-Z0-9]+=*$", 3.3
LETTERS, LETTER_BITS = r"^[A-Za-z]+=*$", 3.5
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{%(window)d,}"
    r"|(?=[a-z]*+[A-Z])(?=[A-Z]*+[a-z])[A-Za-z]{%(window)d,}+={0,2}+(?![A-Za-z0-9+/_=-]))"
)

# Candidates that are no secrets: documentation examples, digits with separators, counting
# sequences, UUIDs, and paths or identifiers made of words, joined by separators or by capitals
# (lastly with abbreviations among them).  Groups repeat possessively, which takes no stack.
ALLOWED = (
    r"(?i)example|placeholder|changeme",
    r"^[0-9/_=+-]+$",
    r"(?i)0123456789|abcdefghij",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^[A-Za-z]++(?:[/_=-]++(?:[A-Za-z]++|[0-9]{1,4}+))++$",
    r"^[a-z]*+(?:[A-Z][a-z]++)++=*$",
    r"^[A-Z]?[a-z]*+(?:[A-Z]++[a-z]{3,}+)*+[A-Z]*=*$",
)


def matches(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost, non-overlapping matches whose ``value_group`` has at least
    ``least`` characters.

    Positions follow from the lengths of the matches and of the text between them.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.when(F.length(part["value"]) >= max(least, 1), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    spans = F.aggregate(parts, start, step, lambda s: s["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def random_part(candidate: Column, alphabet: str, window: int, bits: float | Column) -> Column:
    """``(first, last)``: from the first character of the first window with at least
    ``bits`` bits of entropy a character to the end of the last such window; nulls when
    there is none.

    With ``c`` the count of each character in a window of ``n``, the entropy is
    ``log2(n) - sum(c * log2(c)) / n``; a step changes two of the summands.
    """
    table = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return bind(places, lambda codes: _random_codes(codes, len(alphabet), table, window, bits))


def _random_codes(codes: Column, n_codes: int, table: Column, window: int, bits: float | Column) -> Column:
    """``random_part`` of a string given by the places of its characters in the alphabet."""
    place = lambda i: F.get(codes, i - 1)

    def step(state: Column, i: Column) -> Column:
        def slide(ends: Column) -> Column:
            enters, leaves = ends["enters"], ends["leaves"]
            old = F.get(state["counts"], enters)
            leaving = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
            total = state["sum"] + F.get(table, old + 1) - F.get(table, old)
            total = total + F.coalesce(F.get(table, leaving - 1) - F.get(table, leaving), F.lit(0.0))
            counts = F.transform(
                state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int")
            )
            random = (i >= window) & (math.log2(window) - total / window >= bits)
            return F.struct(
                counts.alias("counts"),
                total.alias("sum"),
                F.when(random, F.coalesce(state["first"], i - window)).otherwise(state["first"]).alias("first"),
                F.when(random, i).otherwise(state["last"]).alias("last"),
            )

        leaves = F.when(i > window, place(i - window)).otherwise(-1)
        return bind(F.struct(place(i).alias("enters"), leaves.alias("leaves")), slide)

    none = F.lit(None).cast("int")
    start = F.struct(
        F.array_repeat(F.lit(0), n_codes).alias("counts"), F.lit(0.0).alias("sum"),
        none.alias("first"), none.alias("last"),
    )
    ends = lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, ends)


def random_strings(text: Column, window: int = 20, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of candidates with a window above the threshold of their character class,
    without those that match a pattern of ``allowed``."""
    pattern = CANDIDATE % {"window": window}
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    spans = matches(text, pattern, KINDS.index("entropy"))

    def random(pair: Column) -> Column:
        hit, span = pair["hit"], pair["span"]
        listed = F.lit(False)
        for p in allowed:
            listed = listed | F.regexp_like(hit, F.lit(p))
        low = F.lower(hit)
        bits = F.when(F.regexp_like(hit, F.lit(CAPITALS)), CAPITAL_BITS).when(F.regexp_like(hit, F.lit(LETTERS)), LETTER_BITS).otherwise(CODE_BITS)
        part = F.when(listed, F.lit(None)).when(
            F.regexp_like(low, F.lit("^[0-9a-f]+$")), random_part(low, HEX_DIGITS, window, HEX_BITS)
        ).otherwise(bind(bits, lambda least: random_part(hit, CODE_CHARS, window, least)))
        return bind(part, lambda p: F.struct(
            (span["start"] + p["first"]).alias("start"), span["kind"].alias("kind"), (span["start"] + p["last"]).alias("end")
        ))

    pairs = F.arrays_zip(hits.alias("hit"), spans.alias("span"))
    found = F.filter(F.transform(pairs, random), lambda s: s["start"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), found.cast(SPAN)).otherwise(F.array().cast(SPAN))


def secret_spans(text: Column, window: int = 20, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets of a text, as a struct of ``base``, the fixed forms, and ``all``, which adds
    the random strings that touch none of these."""
    base = F.array_sort(F.concat(
        matches(text, ASSIGN, 0, 1, ASSIGN_LEAST), matches(text, ACCESS, 1), matches(text, HEX, 2)
    ))

    def both(found: Column) -> Column:
        touches = lambda a: F.exists(found["base"], lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"]))
        added = F.filter(found["random"], lambda a: ~touches(a))
        return F.struct(found["base"].alias("base"), F.array_sort(F.concat(found["base"], added)).alias("all"))

    return bind(F.struct(base.alias("base"), random_strings(text, window, allowed).alias("random")), both)


def find_secrets(docs: DataFrame, window: int = 20, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secret_base`` and ``secret_spans`` added (replacing columns of these names).

    Both are arrays of (start, kind, end) in code points, end exclusive, ordered by start,
    then by ``KINDS``, which ``kind`` indexes.  The base has the fixed forms; all spans add
    the random strings.  A null or empty text has none.  Rows are independent, so repeated
    rows get the same spans.  Time grows with the length of a text, also if it is one string.
    """
    spans = secret_spans(F.coalesce(F.col("text"), F.lit("")), window, allowed)
    found = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("secret_base", "secret_spans")]
    return found.select(*own, F.col("spans.base").alias("secret_base"), F.col("spans.all").alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones by one.
    Other columns, whatever their names, and texts without secrets stay as they are."""
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(text)
    spans = secret_spans(F.coalesce(F.col("text"), F.lit("")))["all"]
    found = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")
    )))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each fixed form its text holds, and where all lie."""
    count = lambda kind: F.size(F.filter("secret_base", lambda s: s["kind"] == kind)).cast("long")
    found = find_secrets(read_text_table(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed("secret_base"), 256).alias("base_sha256"), _listed("secret_spans").alias("spans"),
    )
