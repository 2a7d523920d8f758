"""Mixing sources to target weights.

The mix is cut into blocks of equally many words.  Sainte-Laguë apportionment gives each
source a whole number of blocks by highest quotients, and each shard of a source its part
of these.  Inside a shard, documents stand in a seeded order and the quota is read off from
the front, starting over where it exceeds the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaward.llm.columns import words
from seaward.llm.tables import kept, read_text_table

WEIGHT_CYCLE = (1, 2, 3)


def apportion(shares: DataFrame, group: Sequence[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the seats of each row by Sainte-Laguë's method within its group.

    ``seats`` holds the group's number of seats, on every row of it.  Rounding every exact
    share to the next whole number already is a Sainte-Laguë result, though for a number of
    seats that may be off by up to half the rows; the missing seats go to the highest next
    quotients ``weight / (2 * quota + 1)``, surplus ones leave from the lowest last
    quotients.  So the work follows the number of rows, not of seats.  Rows of zero or null
    weight get no seat.  Columns of ``shares`` other than these are carried along; its rows
    must differ.
    """
    whole = Window.partitionBy(*group)
    w = F.coalesce(F.col(weight), F.lit(0)).cast("double")
    rows = (
        shares.withColumn("_w", w)
        .withColumn("_part", F.when(F.sum("_w").over(whole) > 0, F.col("_w") / F.sum("_w").over(whole)).otherwise(0.0))
        .withColumn("_base", F.floor(F.col("_part") * F.col(seats) + 0.5))
        .withColumn("_open", F.when(F.sum("_w").over(whole) > 0, F.col(seats) - F.sum("_base").over(whole)).otherwise(0))
        # No row gains or loses more seats than this on the way to the exact number.
        .withColumn("_most", F.ceil(F.col("_part") * (F.abs("_open") + F.count("*").over(whole))) + 1)
    )
    k = F.col("_k")
    quotient = (
        F.when(F.col("_w") <= 0, None)
        .when(F.col("_open") > 0, -F.col("_w") / (2 * (F.col("_base") + k) + 1))
        .when((F.col("_open") < 0) & (k < F.col("_base")), F.col("_w") / (2 * (F.col("_base") - k) - 1))
    )
    others = [c for c in shares.columns]
    ranked = Window.partitionBy(*group).orderBy(F.col("_q").asc_nulls_last(), *[F.col(c) for c in others], "_k")
    moved = (
        rows.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_most"))))
        .withColumn("_q", quotient)
        .withColumn("_moved", (F.col("_q").isNotNull() & (F.row_number().over(ranked) <= F.abs("_open"))).cast("long"))
    )
    return moved.groupBy(*others, "_base", "_open").agg(F.sum("_moved").alias("_moved")).select(
        *others, (F.col("_base") + F.signum("_open").cast("long") * F.col("_moved")).cast("long").alias("quota")
    )


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHT_CYCLE, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of (source, source_size): the words the mix wants of each.

    Sources in code point order, null last, take the weights in turn and share all words by
    them.  No target exceeds ``most_repeats`` times its source; what it leaves is shared by
    weight among the rest.  With sources ordered by ``limit / weight``, the level at which
    the others share is the highest one that any of them would see.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(x)) for x in weights]), turn))
        .withColumn("_limit", limit)
        .withColumn("_level", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHT_CYCLE,
    most_repeats: int = 3,
    block_words: int = 32,
    shard_words: int = 250_000,
    seed: int = 17,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Per document: doc_id, source, the ``carried`` columns, size, source_size, target and taken.

    ``size`` counts the words of the text (null or empty: 0) and ``taken`` the words that the
    mix takes of it, repeats counted, at most ``most_repeats`` times its size.  A source's
    documents are dealt by hash to shards of about ``shard_words`` words, so a source with
    a third of all rows is ordered by many tasks.  Each row counts as a document of its own,
    repeated rows too; null is a source like any other.  The same rows and seed give the
    same mix, however the table is partitioned.
    """
    sized = kept(docs.select("doc_id", "source", *carried, F.size(words(F.col("text"))).cast("long").alias("size")), "mixing-sizes")
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")), weights, most_repeats
    )
    # Rows without words count too, or a source of empty texts would be a single shard.
    n_shards = F.ceil((F.col("source_size") + 10 * F.col("n_rows")) / shard_words)
    total = F.sum("source_size").over(Window.partitionBy())
    quotas = apportion(
        sources.withColumn("n_shards", n_shards).withColumn("blocks", F.round(total / block_words).cast("long")).withColumn("everything", F.lit(1)),
        ["everything"], "target", "blocks",
    ).select(F.col("source").alias("_source"), "source_size", "target", "n_shards", F.col("quota").alias("source_blocks"))

    dealt = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", *carried, "size", "source_size", "target", "source_blocks",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_shards")).alias("shard"),
    )
    shards = apportion(
        dealt.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size")),
        ["source"], "shard_size", "source_blocks",
    ).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats).alias("wanted"),
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    return joined.select("doc_id", "source", *carried, "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    """Words of a document inside the first ``wanted`` words of its shard's endless repetition."""
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("wanted") / F.col("shard_size"))).otherwise(0)
    rest = F.col("wanted") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_end") - F.col("size"))))
    return (rounds * F.col("size") + part).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes words of: all columns of ``docs``, size, target and taken.

    Own columns of these three names give way to the results.  Rows are numbered and stored first, so that repeated ones each get their own share; only
    numbers and sizes are sorted, and the texts meet their shares at the end.
    """
    own = docs.select(F.struct(*[c for c in docs.columns if c not in ("size", "target", "taken")]).alias("row"))
    rows = kept(own.withColumn("number", F.monotonically_increasing_id()), "mixing-texts")
    sizes = rows.select("number", "row.doc_id", "row.source", "row.text")
    taken = mix(sizes, carried=["number"]).where("taken > 0").select("number", "size", "target", "taken")
    return rows.join(taken, "number").select("row.*", "size", "target", "taken")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole documents table: how many words it takes of every document."""
    return mix(read_text_table(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")
