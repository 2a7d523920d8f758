"""The conversation trie against a plain dictionary of all prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from seaward.llm.conversation_trie import TURNS, conversation_turns, list_digests, prefix_trie

ROWS = "conv_id long, turn long, role string, text string, a string"


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved,
                 sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else None))
    return out


def found(conversations, shard):
    nodes, ends = prefix_trie(conversations, shard)
    rows = nodes.join(list_digests(ends), ["a", "b"], "left").drop("a", "b").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_trie_matches_all_prefixes(spark, shard):
    # Made-up chat turns of one word, so that many conversations start alike.
    draw = random.Random(shard)
    rows, wanted = [], {}
    for conv_id in range(0, 9000, 60):
        turns = [(draw.choice(["user", "assistant", None]), draw.choice(["", "hi", "hello", None])) for _ in range(draw.choice([1, 2, 3, 5, 9]))]
        turns = wanted[draw.choice(list(wanted))] if wanted and draw.random() < 0.3 else tuple((r or "", t or "") for r, t in turns)
        wanted[conv_id] = turns
        rows += [(conv_id, at or None, role or None, text or None, "own") for at, (role, text) in enumerate(turns)]
    wanted[7] = wanted[8] = tuple(("user", "é" * (k % 3)) for k in range(300))
    rows += [(c, k, *turn, None) for c in (7, 8) for k, turn in enumerate(wanted[7])]
    draw.shuffle(rows)
    conversations = conversation_turns(spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "")], ROWS))
    assert found(conversations, shard) == brute_force(wanted)


def test_turnless_repeated_and_missing_conversations(spark):
    turns = [(1, 5, "user", "b", ""), (1, 5, "user", "a", ""), (1, 5, "user", "a", ""), (1, None, "user", "z", "")]
    ordered = conversation_turns(spark.createDataFrame(turns, ROWS))
    none = spark.createDataFrame([(2, None), (3, [])], f"conv_id long, turns {TURNS}")
    wanted = {1: (("user", "z"), ("user", "a"), ("user", "a"), ("user", "b")), 2: (), 3: ()}
    assert found(ordered.union(none), 4096) == brute_force(wanted)
    assert found(none, 1) == {(2, 0, None, 2, 0, 1, 0, sha256(b"2,3").hexdigest())}
    assert prefix_trie(none.limit(0))[0].count() == 0
