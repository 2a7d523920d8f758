"""Benchmark decontamination: documents that hold a test item, edits allowed.

A passage within ``k`` edits of an item leaves at least one of any ``k + 1`` pieces of the item
untouched.  One automaton finds exact hits of all pieces; around each hit, Myers' bit-parallel
algorithm measures the distance of the best match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.tables import read_text_table

WORD = re.compile(r"[^\W_]+")
CHARS_PER_EDIT = 14  # an item may differ in one character out of so many
SHORT = 20  # items with fewer characters must match exactly, as whole words
BLOCK_CHARS = 4_000_000  # items searched for at a time


def plain(text: str) -> str:
    """Lower-case words with single spaces around them; punctuation doesn't count."""
    return " " + " ".join(WORD.findall(text.lower())) + " "


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` cut into ``edits + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """An item prepared for Myers' algorithm: for each character, a bit at each place of it."""

    def __init__(self, item: str):
        self.size = len(item)
        self.places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(item):
            self.places[c] |= 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """Fewest edits between the item and any part of ``text``, and where that part ends.

        The differences between neighbouring cells of the distance table's column are kept as
        two bit vectors, rises and falls, so one step handles the whole column.
        """
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        rise, fall, edits = full, 0, self.size
        found, end = self.size, 0
        for j, c in enumerate(text, 1):
            same = self.places.get(c, 0)
            diagonal = (((same & rise) + rise) ^ rise) | same | fall
            across_up, across_down = fall | (full & ~(diagonal | rise)), rise & diagonal
            edits += bool(across_up & top) - bool(across_down & top)
            across_up, across_down = (across_up << 1) & full, (across_down << 1) & full
            same |= fall
            rise, fall = across_down | (full & ~(same | across_up)), across_up & same
            if edits < found:
                found, end = edits, j
        return found, end


class Items:
    """A block of test items with the automaton of their pieces."""

    def __init__(self, rows: list[tuple[object, str]]):
        self.ids = [item_id for item_id, _ in rows]
        self.texts = [text if len(text) < SHORT else text.strip() for _, text in rows]
        self.edits = [0 if len(t) < SHORT else len(t) // CHARS_PER_EDIT for t in self.texts]
        self.patterns: dict[int, Pattern] = {}
        places = defaultdict(list)
        for i, text in enumerate(self.texts):
            for at, piece in pieces(text, self.edits[i]):
                places[piece].append((i, at, len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Item number -> (edits, start, end) of its best match in a plain text."""
        starts = defaultdict(set)
        for last, found in self.automaton.iter(text):
            for i, at, size in found:
                starts[i].add(last + 1 - size - at)
        out = {}
        for i, begins in starts.items():
            size, most = len(self.texts[i]), self.edits[i]
            checked = None
            for begin in sorted(begins):
                # A window also covers starts that are up to ``most`` characters later.
                if checked is not None and begin <= checked + most:
                    continue
                checked = begin
                low, high = max(0, begin - most), begin + size + 2 * most
                if i in out and out[i][0] == 0:
                    break
                if text.startswith(self.texts[i], begin if begin >= 0 else len(text)):
                    edits, end = 0, begin + size - low
                else:
                    if i not in self.patterns:
                        self.patterns[i] = Pattern(self.texts[i])
                    edits, end = self.patterns[i].best(text[low:high])
                if edits <= most and (i not in out or edits < out[i][0]):
                    out[i] = (edits, max(0, low + end - size), low + end)
        return out


def word_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The part of the original text whose words cover ``start`` to ``end`` of its plain form."""
    at, first, last = 1, None, 0
    for word in WORD.finditer(text):
        size = len(word[0].lower())
        if at + size > start and at < end:
            first, last = word.start() if first is None else first, word.end()
        at += size + 1
    return first or 0, last


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, edits, start, end): each test item in each document that holds it.

    Case and punctuation are ignored; one character out of 14 may be inserted, deleted or
    replaced.  ``start`` and ``end`` bound the passage with the fewest edits in the text.  Items
    of fewer than 20 characters must occur exactly, as whole words; those without words and
    null or empty documents match nothing.  Repeated documents are reported once each.

    All items are searched for, in blocks of bounded size, each in one pass over the
    documents; a benchmark of ordinary size is a single block.
    """
    spark = docs.sparkSession
    types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    schema = f"{types}, edits int, start int, end int"

    def searched(rows: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(rows)
        kinds = [items.schema["item_id"].dataType.simpleString()]

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Items(shared.value)
            item_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(kinds[0])
            for batch in batches:
                at, out = [], []
                for i, text in enumerate(batch.column("text")):
                    text = text.as_py()
                    for item, (edits, start, end) in (block.search(plain(text)) if text else {}).items():
                        at.append(i), out.append((block.ids[item], edits, *word_span(text, start, end)))
                columns = list(zip(*out)) or [()] * 4
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0], item_type), *[pa.array(c, pa.int32()) for c in columns[1:]]],
                    names=["doc_id", "item_id", "edits", "start", "end"],
                )

        return docs.select("doc_id", "text").mapInArrow(found, schema)

    result, block, size = None, [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if not (text := plain(text)).strip():
            continue
        if block and size + len(text) > BLOCK_CHARS:
            result = searched(block) if result is None else result.union(searched(block))
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        result = searched(block) if result is None else result.union(searched(block))
    return spark.createDataFrame([], schema) if result is None else result


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; rows without a doc_id stay."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents, with its document and place."""
    return find_items(read_text_table(spark, tables_dir), read_text_table(spark, tables_dir, "benchmark"))
