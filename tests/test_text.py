"""Text expressions against Python's own string handling."""

from __future__ import annotations

from pyspark.sql import functions as F

from seaward.functions.text import clean_reply, keyword_hub, normalize_form, strip_ws

SAMPLES = [
    "  Singapore  ", " Busan​", "Port   Klang", "\tTOKYO\n", "　x ",
    "\x1cfs\x1f", "Sin​gapore", "", "   ", "```json\n{\"a\": 1}\n```", "```JSON {} ```",
    "json", "no fence", " line ",
]


def test_strip_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for s in SAMPLES]


def test_reply_cleanup_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r[0] for r in df.select(clean_reply(F.col("s"))).collect()]
    assert got == [s.strip().strip("`json").strip() for s in SAMPLES]


def test_normal_form(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES[:7]], "s string")
    got = [r[0] for r in df.select(normalize_form(F.col("s"))).collect()]
    assert got == ["singapore", "busan", "port klang", "tokyo", "x", "fs", "sin​gapore"]


def test_keyword_priority(spark):
    rows = ["tokyo and singapore", "Mumbai", "Tōkyō", "Busan New Port", "HAMBURG!"]
    df = spark.createDataFrame([(s,) for s in rows], "s string")
    got = [r[0] for r in df.select(keyword_hub(F.col("s"), ["Singapore", "Tokyo", "Busan", "Hamburg"])).collect()]
    assert got == ["Singapore", "Unknown", "Unknown", "Busan", "Hamburg"]
