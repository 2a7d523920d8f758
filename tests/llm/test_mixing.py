"""The mix against hand-made tables and a plain apportionment by highest quotients."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from seaward.llm.mixing import apportion, mix, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def by_quotients(weights, seats):
    got = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


def test_apportion_gives_the_highest_quotients(spark):
    draw = random.Random(4)
    for n, seats in ((1, 5), (7, 3), (9, 100), (12, 257)):
        weights = [draw.uniform(0.1, 100) for _ in range(n)]
        rows = spark.createDataFrame([(1, i, w, seats) for i, w in enumerate(weights)], "g int, i int, w double, n long")
        quotas = {r.i: r.quota for r in apportion(rows, ["g"], "w", "n").collect()}
        assert [quotas[i] for i in range(n)] == by_quotients(weights, seats)


def test_apportion_without_weight_gives_nothing(spark):
    rows = spark.createDataFrame([(1, 0.0, 4), (2, None, 4)], "i int, w double, n long").withColumn("g", F.lit(1))
    assert [r.quota for r in apportion(rows, ["g"], "w", "n").collect()] == [0, 0]


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # c stops at 3; a and b share the other 198 as 1 to 2; the null source has nothing to give.
    assert targets == {"a": 66.0, "b": 132.0, "c": 3.0, None: 0.0}


def test_mix_comes_near_targets_and_repeats(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(["w"] * draw.choice([1, 5, 40, 300])), draw.choice(["a", "a", "a", "b", None]), "x") for i in range(600)]
    rows += [(600, None, "a", "x"), (601, " \n\t", "empty", "x"), (602, "word " * 9000, "b", None), (1, "w w", "a", "x"), (1, "w w", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mix(docs, block_words=8, shard_words=500).collect()
    again = mix(docs.repartition(5), block_words=8, shard_words=500).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len(rows)
    taken, target = defaultdict(int), {}
    for r in first:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    for source in target:
        assert abs(taken[source] - target[source]) <= 0.05 * target[source] + 8


def test_mix_of_an_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
