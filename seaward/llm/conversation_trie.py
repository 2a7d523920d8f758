"""The prefix trie of all conversations: what they share from their first turn on.

Prompts that begin alike can share computed states, and the trie tells how much.  Equal
conversations are counted once from the start.  The rest is dealt into shards of whole subtrees.
In a shard, each (position, turn) has a bitmap of the conversations with this turn there; the
bitmap of a node and those of the turns behind it intersect in the nodes below.  Subtrees are
cut so deep that none holds very many conversations, and the few nodes above the cuts add up
what the shards found.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward.llm.hashing import STEP, mixed
from seaward.llm.tables import kept

# Different conversations in a subtree that one task may walk, and in a shard on average.
SHARD = 4096
# Ids of conversations that make up one piece of a node's list.
LISTED = 4096

TURNS = "array<struct<x:long,y:long,chars:int>>"
PLACED = "conv_id long, a long, b long, turns array<struct<turn:long,chars:int,a:long,b:long>>"
NODE = "top boolean, a long, b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, chars long, above array<struct<a:long,b:long>>"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from a row for each turn: its turns in order, each as a 128-bit hash of
    role and text, and the length of the text.

    A null ``turn`` comes first; equal ones are ordered by role and text.  A null role or text
    is empty.  Rows without conv_id are left out, repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = lambda seed: F.xxhash64(F.lit(seed), "role", "text")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.struct(F.row_number().over(order).alias("at"), hashed(1).alias("x"), hashed(2).alias("y"), F.length("text").alias("chars")).alias("t")
    )
    in_order = F.array_sort(F.collect_list("t"))
    return placed.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["x"], t["y"], t["chars"])).cast(TURNS).alias("turns"))


def _prefixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names every prefix of each conversation by sums of hashes of (position, turn)."""
    for batch in batches:
        column = batch.column("turns")
        sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        turns, starts = column.flatten(), ends - sizes
        place = (np.arange(len(turns)) - np.repeat(starts, sizes) + 1).astype(np.uint64) * STEP
        names = []
        for lane in ("x", "y"):
            hashes = turns.field(lane).to_numpy().view(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + place))])
            names.append(((sums[1:] - np.repeat(sums[starts], sizes)).view(np.int64), (sums[ends] - sums[starts]).view(np.int64)))
        (a, whole_a), (b, whole_b) = names
        named = pa.StructArray.from_arrays([turns.field("x"), turns.field("chars"), pa.array(a), pa.array(b)], names=["turn", "chars", "a", "b"])
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        yield pa.record_batch(
            [batch.column("conv_id"), pa.array(whole_a), pa.array(whole_b), pa.ListArray.from_arrays(offsets, named)],
            names=["conv_id", "a", "b", "turns"],
        )


def _walked(table: pa.Table) -> pa.Table:
    """The nodes of a shard's subtrees, and what these add to the nodes above them."""
    table = table.sort_by("conv_id").combine_chunks()
    conv, weight, cut = (table.column(c).to_pylist() for c in ("conv_id", "n", "cut"))
    column = table.column("turns").combine_chunks()
    sizes = column.value_lengths().to_pylist()
    turns = column.flatten()
    turn, chars, a, b = (turns.field(c).to_pylist() for c in ("turn", "chars", "a", "b"))
    starts = np.concatenate([[0], np.cumsum(sizes)]).tolist()

    # Bit i stands for the i-th conversation; the smallest id has the lowest bit.
    having: dict[tuple[int, int], int] = {}
    ending: dict[int, int] = {}
    roots: dict[tuple[int, int], int] = {}
    digits = [0] * max(weight).bit_length()
    for i, size in enumerate(sizes):
        bit = 1 << i
        for at in range(cut[i], size):
            key = (at, turn[starts[i] + at])
            having[key] = having.get(key, 0) | bit
        ending[size] = ending.get(size, 0) | bit
        if size >= cut[i]:
            at = starts[i] + cut[i] - 1
            roots[a[at], b[at]] = roots.get((a[at], b[at]), 0) | bit
        for k in range(len(digits)):
            if weight[i] >> k & 1:
                digits[k] |= bit
    lowest = lambda bits: (bits & -bits).bit_length() - 1
    # Copies are counted by the binary digits of their numbers, a bitmap for each digit.
    count = lambda bits: sum((bits & digit).bit_count() << k for k, digit in enumerate(digits))

    nodes: list[list] = []  # parent's place, first member, depth, members, children, leaves, saved
    todo = [(bits, cut[lowest(bits)], -1) for bits in roots.values()]
    while todo:
        bits, depth, parent = todo.pop()
        first, me = lowest(bits), len(nodes)
        n = count(bits)
        nodes.append([parent, first, depth, n, 0, 0, (n - 1) * chars[starts[first] + depth - 1]])
        rest = bits & ~ending.get(depth, 0)
        while rest:
            below = rest & having[depth, turn[starts[lowest(rest)] + depth]]
            rest ^= below
            nodes[me][4] += 1
            todo.append((below, depth + 1, me))

    above: dict[tuple[int, int], list] = {}  # depth, first conversation, members, children, leaves, saved, text length, names above

    def add_above(i: int, depth: int, n: int, leaves: int, saved: int, child: bool) -> None:
        names = [(0, 0), *zip(a[starts[i] : starts[i] + depth], b[starts[i] : starts[i] + depth])]
        for d, name in enumerate(names):
            if name not in above:
                above[name] = [d, conv[i], 0, 0, 0, 0, chars[starts[i] + d - 1] if d else 0, names[:d]]
            top = above[name]
            top[1] = min(top[1], conv[i])
            for k, x in enumerate((n, child and d == depth, leaves, saved), 2):
                top[k] += x

    for node in reversed(nodes):
        parent, first, depth, n, children, leaves, saved = node
        node[5] = leaves = leaves if children else 1
        if parent >= 0:
            nodes[parent][5] += leaves
            nodes[parent][6] += saved
        else:
            add_above(first, depth - 1, n, leaves, saved, True)
    for i, size in enumerate(sizes):
        if size < cut[i]:
            add_above(i, size, weight[i], 0, 0, False)

    rows = []
    for parent, first, depth, n, children, leaves, saved in nodes:
        at = starts[first] + depth - 1
        over = None if parent >= 0 else [(a[at - 1], b[at - 1]) if depth > 1 else (0, 0)]
        rows.append((False, a[at], b[at], depth, conv[first], conv[nodes[parent][1]] if parent >= 0 else None, n, children, leaves, saved, chars[at], over))
    for name, (depth, first, n, children, leaves, saved, length, names) in above.items():
        rows.append((True, *name, depth, first, None, n, children, leaves, saved, length, names))
    pair = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    kinds = [pa.bool_(), *[pa.int64()] * 10, pair]
    columns = list(zip(*rows))
    columns[-1] = [x and [{"a": p, "b": q} for p, q in x] for x in columns[-1]]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in NODE.split(", ")])


def prefix_trie(conversations: DataFrame, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and which conversations end in which node.

    ``conversations`` has conv_id and ``turns`` as ``conversation_turns`` makes them; null turns
    are none.  A node is a sequence of first turns that some conversation starts with; the
    root is the empty one.  Columns of the nodes: ``a`` and ``b`` name the node; conv_id, the
    smallest conversation that starts so; depth; parent_conv_id, that of the node above (root:
    null); n_convs, conversations that start so; n_children; n_leaves, childless nodes in the
    subtree; saved_chars, what sharing saves in the subtree: of each node the length of its
    last text for all its conversations but one.

    The second table has a row (a, b, conv_id) for each conversation.  Ids must differ.  An
    empty table has no nodes.  Extra columns are ignored.  A conversation's turns take 28 bytes
    each in one row, whatever the length of their texts.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS)).alias("turns")
    placed = kept(conversations.select("conv_id", turns).mapInArrow(_prefixed, PLACED), "prefixes")
    different = kept(placed.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")), "different-conversations")

    # Prefixes of more conversations than a task should walk lie above the cuts.
    prefixes = different.select("a", "b", F.explode("turns").alias("t")).select("a", "b", F.col("t.a").alias("p"), F.col("t.b").alias("q"))
    large = prefixes.groupBy("p", "q").agg(F.count("*").alias("n")).where(F.col("n") > shard).select("p", "q")
    cuts = prefixes.join(large, ["p", "q"]).groupBy("a", "b").agg(F.count("*").alias("cut"))
    cut = (F.coalesce("cut", F.lit(0)) + 1).cast("int")
    root = F.coalesce(F.get("turns", F.col("cut") - 1), F.get("turns", F.size("turns") - 1))
    shards = max(1, -(-different.count() // shard))
    dealt = different.join(cuts, ["a", "b"], "left").withColumn("cut", cut).select(
        "conv_id", "n", "cut", "turns", F.pmod(F.xxhash64(root["a"], root["b"]), F.lit(shards)).alias("shard"))
    found = kept(dealt.groupBy("shard").applyInArrow(_walked, NODE), "subtrees")

    first = lambda c: F.any_value(c).alias(c)
    total = lambda c: F.sum(c).alias(c)
    parts = found.where("top").groupBy("a", "b").agg(
        first("depth"), F.min("conv_id").alias("conv_id"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_chars")), first("chars"), first("above"))
    parts = kept(parts, "top-parts")
    # Top nodes also count in the nodes above them.
    itself = F.array(F.struct("a", "b"))
    own = parts.select("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.posexplode(F.concat("above", itself)).alias("d", "over"))
    own = own.groupBy("over.a", "over.b").agg(F.sum("saved").alias("own_saved"), F.count_if(F.col("d") == F.col("depth") - 1).alias("own_children"))
    tops = parts.join(own, ["a", "b"]).withColumns({
        "n_children": F.col("n_children") + F.col("own_children"), "saved_chars": F.col("saved_chars") + F.col("own_saved")})
    tops = tops.withColumn("n_leaves", F.when(F.col("n_children") == 0, F.lit(1)).otherwise(F.col("n_leaves")).cast("long"))

    columns = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    inner = found.where("NOT top AND parent_conv_id IS NOT NULL").select(*columns)
    over = F.element_at("above", -1)
    outer = [c for c in columns if c != "parent_conv_id"]
    hanging = found.where("NOT top AND parent_conv_id IS NULL").select(*outer, over.alias("over")).unionByName(
        tops.select(*outer, F.when(F.size("above") > 0, over).alias("over")))
    parents = parts.select(F.struct("a", "b").alias("over"), F.col("conv_id").alias("parent_conv_id"))
    return inner.unionByName(hanging.join(parents, "over", "left").select(*columns)), placed.select("a", "b", "conv_id")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same name, holding no more than a batch."""
    name, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) != name:
                if name:
                    done.append((*name, digest.hexdigest()))
                name, digest = (a, b), sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "digest"])
    if name:
        yield pa.record_batch([pa.array([x], k) for x, k in zip((*name, digest.hexdigest()), (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "digest"])


def list_digests(ends: DataFrame) -> DataFrame:
    """(a, b, digest): the SHA-256 of each node's conversation ids, ascending and joined by
    commas.  Lists of any length are joined in pieces and read piece by piece."""
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")))
    pieces = ends.groupBy("a", "b", F.floor(F.col("conv_id") / LISTED).alias("piece")).agg(ids.alias("ids"))
    in_order = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return in_order.select("a", "b", "ids").mapInArrow(_digested, "a long, b long, digest string")
