"""Near duplicates, repeated passages and benchmark items against brute force."""

import hashlib
import random
from collections import defaultdict

from seaward.llm import components
from seaward.llm.components import connected
from seaward.llm.contamination import Pattern, find_items
from seaward.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from seaward.llm.repeated_passages import cut_repeats

DOCS = "doc_id long, text string"


def made_up_texts(seed):
    draw = random.Random(seed)
    prose = lambda n: [draw.choice("alpha beta gamma delta Épsilon zeta eta theta iota".split()) + str(draw.randint(0, 40)) for _ in range(n)]
    texts = [None, "", " \n", "one", "ONE", "two words", "x" * 400, "the " * 300, "The " * 290]
    passage = " ".join(prose(70))
    for _ in range(12):
        base = prose(draw.choice([3, 8, 60, 150]))
        for edits in (0, 0, 1, 2, 4, 7, 12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "new" + str(draw.randint(0, 10**6))
            texts.append(" ".join(copy) + (" " + passage if draw.random() < 0.2 else ""))
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts(1)
    sets = []
    for text in texts:
        words = (text or "").replace("É", "\0").lower().replace("\0", "É").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[x] == x for x in least):
            break
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), least[i], least[i] == i) for i in range(len(texts))
    }
    twice = docs.union(docs.where("doc_id = 3"))
    assert sorted(r.doc_id for r in without_near_duplicates(twice).collect()) == [i for i in range(len(texts)) if least[i] == i]


def test_repeated_passages_match_all_strings(spark):
    texts = made_up_texts(2)
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                covered.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        wanted[i] = hashlib.sha256(bytes(b for p, b in enumerate(data) if p not in covered)).hexdigest()
    rows = cut_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)).collect()
    assert {r.doc_id: hashlib.sha256(r.rest).hexdigest() for r in rows} == wanted


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(draw.randint(200, 260), draw.randint(200, 260)) for _ in range(40)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b), near[b].add(a)
    wanted = {}
    for node in sorted(n for n in near if near[n] - {n}):
        todo = [node]
        while todo:
            if (x := todo.pop()) not in wanted:
                wanted[x] = node
                todo.extend(near[x])
    assert {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()} == wanted


def test_a_long_chain_takes_few_steps_and_blocks_join_up(spark, monkeypatch):
    steps, kept = [], components.kept
    monkeypatch.setattr(components, "kept", lambda df, step: steps.append(step) or kept(df, step))
    nodes = list(range(300))
    random.Random(5).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(400, 401), (401, 400)], "a long, b long").repartition(8)
    wanted = sorted([(n, 0) for n in range(300)] + [(400, 400), (401, 400)])
    assert sorted(map(tuple, connected(links).collect())) == wanted
    assert len(steps) <= 2
    monkeypatch.setattr(components, "BLOCK_LINKS", 60)
    assert sorted(map(tuple, connected(links).collect())) == wanted


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(4)
    for _ in range(150):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 80)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 60)))
        column = list(range(len(item) + 1))
        best = column[-1]
        for c in text:
            last, column[0] = column[0], 0
            for i, d in enumerate(item, 1):
                last, column[i] = column[i], min(last + (c != d), column[i] + 1, column[i - 1] + 1)
            best = min(best, column[-1])
        assert Pattern(item).best(text)[0] == best


def test_items_are_found_with_edits(spark):
    # Made-up benchmark items and documents that hold them, changed or not.
    item = "Which of the seven harbours lies farthest north, and how many ships does it serve in a year?"
    changed = item.upper().replace("SEVEN", "SEVN").replace("SHIPS", "SHIPPS")
    docs = [(1, f"Intro. {item} Outro."), (2, f"é {changed}"), (3, "Which of the seven harbours is it?"), (4, None), (5, ""), (6, "say tiny item now"), (7, "tiny items")]
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "?!")], "item_id long, text string")
    found = find_items(spark.createDataFrame(docs, DOCS), items).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (2, 1, 2), (6, 2, 0)}
    assert find_items(spark.createDataFrame(docs, DOCS), items.limit(0)).count() == 0
