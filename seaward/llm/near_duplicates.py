"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of bins.  Every round hashes all shingles of a text into bins;
a bin keeps the smallest value of the earliest round that reached it, and in the second half
of the rounds every shingle meets one given bin, so none stays empty.  Two sketches agree in
each bin with a probability equal to the texts' Jaccard similarity.  Sketches that agree in
all rows of a band make a candidate, and whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.components import connected, forest
from seaward.llm.hashing import STEP, mixed, shingle_sets, text_blocks
from seaward.llm.tables import kept, read_text_table

SHINGLE_WORDS = 5
PERCENT = 75
# With 4 rows a band, a pair at similarity 0.75 misses all of 32 bands once in 190,000.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
# Sketches of a pair at 0.75 agree in 96 of 128 bins on average, with a deviation below 5.
LEAST_EQUAL = 72
BLOCK_ROWS = 512

_LOW = np.uint64(16)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The similarity sketch of a non-empty set of hashes."""
    out = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    empty, done = out[0], 0
    at_once = max(1, 8 * bins // len(items))
    while done < bins and (out == empty).any():
        rounds = np.arange(done, min(bins, done + at_once), dtype=np.uint64)[:, None]
        drawn = mixed(items[None, :] ^ mixed((rounds + np.uint64(1)) * STEP))
        np.minimum.at(out, (drawn % np.uint64(bins)).ravel(), ((rounds << np.uint64(48)) | (drawn >> _LOW)).ravel())
        done += len(rounds)
    for b in np.flatnonzero(out == empty):
        drawn = mixed(items ^ mixed(np.array([bins + b + 1], dtype=np.uint64) * STEP))
        out[b] = (np.uint64(bins + int(b)) << np.uint64(48)) | (drawn.min() >> _LOW)
    return out


def set_key(items: np.ndarray) -> bytes:
    """A name for a shingle set: texts with equal sets share it."""
    return blake2b(items.tobytes(), digest_size=16).digest()


_SKETCHED = "doc_id {id}, n_shingles long, key binary, bands array<long>, sketch binary"


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_seed = mixed(np.arange(1, BANDS + 1, dtype=np.uint64) * STEP)
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for _, data, offsets in text_blocks(batch.column("text")):
            for items in shingle_sets(data, offsets, SHINGLE_WORDS):
                sizes.append(len(items))
                if not len(items):
                    keys.append(None), bands.append(None), sketches.append(None)
                    continue
                own = sketch(items)
                value = band_seed
                for column in own.reshape(BANDS, ROWS).T:
                    value = mixed(value * STEP + column)
                keys.append(set_key(items)), bands.append(value.view(np.int64)), sketches.append(mixed(own).astype(np.uint8).tobytes())
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "key", "bands", "sketch"],
        )


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among pairs of texts, as the names of their shingle sets."""
    for batch in batches:
        sides = [
            [items for _, data, offsets in text_blocks(batch.column(side)) for items in shingle_sets(data, offsets, SHINGLE_WORDS)]
            for side in ("text_a", "text_b")
        ]
        found = [
            (set_key(a), set_key(b))
            for a, b in zip(*sides)
            if 100 * (both := len(np.intersect1d(a, b, assume_unique=True))) >= PERCENT * (len(a) + len(b) - both) and both
        ]
        yield pa.record_batch([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], names=["a", "b"])


def _led(ids: pa.ChunkedArray, least: np.ndarray) -> pa.Table:
    """The links of a forest: one row at most for each member, however many pairs there are."""
    moved = np.flatnonzero(least != np.arange(len(least)))
    return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(least[moved]))})


def _close(table: pa.Table) -> pa.Table:
    """Ties members of different components in a block of a bucket whose sketches are close."""
    component = np.unique(np.array(table.column("component").to_pylist(), dtype=object), return_inverse=True)[1]
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    n = table.column("n_shingles").to_numpy()
    a, b = [], []
    for i in range(len(n)):
        others = np.flatnonzero((component != component[i]) & (100 * np.minimum(n, n[i]) >= PERCENT * np.maximum(n, n[i])))
        near = others[(sketches[others] == sketches[i]).sum(axis=1) >= LEAST_EQUAL]
        a.append(np.full(len(near), i)), b.append(near)
    return _led(table.column("id"), forest(len(n), np.concatenate(a), np.concatenate(b)))


def _linked(table: pa.Table) -> pa.Table:
    """The links among all texts of a block by their whole shingle sets.

    Shared shingles become columns of a 0/1 matrix; its product with itself counts what each
    two texts have in common.
    """
    sets = [items for _, data, offsets in text_blocks(table.column("text")) for items in shingle_sets(data, offsets, SHINGLE_WORDS)]
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n))
    for start in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((n, 4096), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    a, b = np.nonzero(np.triu((100 * common >= PERCENT * (sizes[:, None] + sizes - common)) & (common > 0), 1))
    return _led(table.column("id"), forest(n, a, b))


def _in_blocks(members: DataFrame, group: str, n: str) -> DataFrame:
    """Copies of a group's members such that each two meet in one (group, i, j), none of which
    has more than about two blocks of rows."""
    n_blocks = F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    spread = members.withColumn("_own", block).withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return spread.withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other")).drop("_own", "_other", n).groupBy(group, "i", "j")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two texts are linked when their sets of 5-word shingles (A-Z taken as a-z) have a Jaccard
    similarity of 0.75 or more; a text of one to four words has its whole sequence as the
    only shingle, and one without words is linked with nothing.  ``component_id`` is the
    smallest doc_id that links lead to, ``kept`` marks the rows that bear it themselves.
    Repeated rows get the same result each.

    Texts with equal sets count as one from the start, so thousands of copies cost no more
    than two.  In each bucket of a band, all texts are first compared with one of them.
    Where a bucket still spans several components, sketches tell which of its members are
    close across them; these form clusters, in which all texts are compared in blocks of
    bounded size.  No step puts out more links than it has texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    documents = docs.select("doc_id", "text")
    rows = kept(documents.mapInArrow(_sketched, _SKETCHED.format(id=id_type)), "sketches")
    texts = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    # A short number stands for each text from here on.
    texts = kept(texts.withColumn("id", F.monotonically_increasing_id()), "distinct-texts")
    members = texts.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    # Most texts are alone in their buckets; only the others are looked at again.
    shared = kept(members.join(buckets, "band"), "shared-buckets")

    numbers = texts.select("id", "doc")
    pairs = shared.where("id <> lead").select("id", "lead").distinct().join(numbers.toDF("id", "a"), "id").join(numbers.toDF("lead", "b"), "lead")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    candidates = kept(documents.join(wanted, "doc_id", "left_semi"), "candidate-texts")
    links = _numbered(_links(candidates, pairs), texts)
    groups = connected(links)

    own = F.coalesce("component", "id")
    placed = shared.join(groups, F.col("id") == F.col("node"), "left").select("id", "band", "n", own.alias("component"))
    mixed_buckets = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
    left_over = placed.join(mixed_buckets, "band").join(texts.select("id", "n_shingles", "sketch"), "id")
    left_over = left_over.select("id", "component", "n_shingles", "sketch", "band", "n")
    close = kept(_in_blocks(left_over, "band", "n").applyInArrow(_close, "a long, b long"), "close")
    if not close.isEmpty():
        clusters = kept(connected(close).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")
        sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
        members = clusters.join(sizes, "cluster").join(numbers.withColumnRenamed("doc", "doc_id"), "id")
        in_clusters = candidates.join(members, "doc_id").select("id", "cluster", "n", "text")
        more = _in_blocks(in_clusters, "cluster", "n").applyInArrow(_linked, "a long, b long")
        groups = connected(groups.toDF("a", "b").union(more))

    placed = texts.select("key", "id", "doc").join(groups, F.col("id") == F.col("node"), "left")
    placed = placed.select("key", "doc", F.coalesce("component", "id").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = placed.join(smallest, "component").select("key", "component_id")
    columns = ["doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    alone = rows.where("key IS NULL").withColumn("component_id", F.col("doc_id"))
    return rows.where("key IS NOT NULL").select("doc_id", "n_shingles", "key").join(named, "key").select(*columns).union(alone.select(*columns))


def _links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole texts are linked, by name of their sets."""
    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(a, "a").join(b, "b").select("text_a", "text_b").mapInArrow(_verified, "a binary, b binary").distinct()


def _numbered(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Links by the numbers of the texts instead of the names of their sets."""
    names = texts.select("key", "id")
    return kept(links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")), "verified")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the smallest doc_id.
    Of rows that repeat this doc_id, one stays; texts without words all do."""
    groups = kept(near_duplicate_groups(docs), "near-duplicates")
    rest = groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
    single = docs.join(rest.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(rest.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_text_table(spark, tables_dir))
