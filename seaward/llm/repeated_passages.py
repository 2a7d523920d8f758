"""Removal of passages that occur earlier in the corpus, byte for byte.

Equal 100-byte strings are found in small buckets, each sorted by itself.  What brings them
together is the 32-byte part with the smallest hash inside a string, its anchor: equal strings
have equal anchors at equal places.  Consecutive strings mostly share one, so only anchors are
counted over the whole corpus, and text around the repeated ones alone is sent to the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.hashing import mixed, powers, span_hashes, text_blocks
from seaward.llm.tables import read_text_table

LENGTH, PART = 100, 32
BUCKET_BYTES = 4 << 20  # text per bucket
_PLACE = np.uint64((1 << 28) - 1)
# Unlike words, passages are compared as they are, upper case included.
_BYTES = mixed(np.arange(1001, 1257, dtype=np.uint64))


def part_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up, out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: its hash and place, the first and last start of
    the run, and the text they are in.  Strings never cross texts."""
    hashes = part_hashes(data, PART)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64))
    # The place in the low bits makes the leftmost of equal parts the smallest.
    least, width, wanted = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - PART + 1
    while width < wanted:
        shift = min(width, wanted - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    place = (least[:n] & _PLACE).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + LENGTH <= offsets[text + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    ok = inside[first]
    first, last = first[ok], last[ok]
    return hashes[place[first]], place[first], first, last, text[first]


def _bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """Anchors have small hashes by choice, so these are mixed again to spread evenly."""
    return ((mixed(hashes ^ _PLACE) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    full, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    cut = {k: pa.array([v[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary()) for k, v in columns.items()}
    return pa.record_batch({"bucket": pa.array(full, pa.int64())} | cut)


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """The places of anchors that occur twice or more, by document."""
    _, at, times = np.unique(_read(table, "hash", np.uint64), return_inverse=True, return_counts=True)
    again = times[at] > 1
    doc, place = _read(table, "doc", np.int64)[again], _read(table, "place", np.int32)[again]
    order = np.argsort(doc, kind="stable")
    docs, starts = np.unique(doc[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    return pa.table({"doc_id": docs, "places": pa.array([place[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def _later(table: pa.Table) -> pa.Table:
    """Spans covered by strings that also start earlier, among all strings of a bucket."""
    doc = _read(table, "doc", np.int64)
    start, count = (_read(table, c, np.int32).astype(np.int64) for c in ("start", "count"))
    data = _read(table, "around", np.uint8)
    begins = np.concatenate(([0], np.cumsum(count + LENGTH - 1)))[:-1]
    run = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    hashes = part_hashes(data, LENGTH)[begins[run] + step]
    order = np.lexsort((start[run] + step, doc[run], hashes))
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    run, step = run[again], step[again]
    # Strings of a run start within 69 bytes of each other, so what they cover has no gap.
    runs, first = np.unique(run, return_index=True)
    last = np.append(first[1:], len(run)) - 1
    found = np.column_stack([doc[runs], start[runs] + step[first], start[runs] + step[last] + LENGTH])
    found = np.vstack([found, _read(table, "sure", np.int64).reshape(-1, 3)])
    return pa.table({name: found[:, i] for i, name in enumerate(("doc_id", "start", "end"))})


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans; touching ones are one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts, ends)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, start, end): spans of UTF-8 bytes that 100-byte strings cover which also
    start earlier, in a smaller doc_id or further ahead in the same text.  Spans may overlap.

    ``doc_id`` must be a whole number.  Texts of fewer than 100 bytes, null ones too, have none.
    """
    texts = _texts(docs)
    documents = texts.where("octet_length(text) >= 100 AND doc_id IS NOT NULL")
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-n_bytes // BUCKET_BYTES))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for row, data, offsets in text_blocks(batch.column("text")):
                hashes, place, _, _, text = anchors(data, offsets)
                found.append((hashes, ids[row + text], place - offsets[text]))
            if found:
                hashes, doc, place = (np.concatenate(x) for x in zip(*found))
                yield _packed(_bucket(hashes, n_buckets), {"hash": hashes, "doc": doc, "place": place.astype(np.int32)})

    packed = documents.mapInArrow(counted, "bucket long, hash binary, doc binary, place binary")
    places = packed.groupBy("bucket").applyInArrow(_repeated_anchors, "doc_id long, places binary")
    places = places.groupBy("doc_id").agg(F.collect_list("places").alias("places"))

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            ids, repeated = batch.column("doc_id").to_numpy(), batch.column("places")
            for row, data, offsets in text_blocks(batch.column("text")):
                known = [np.frombuffer(b"".join(repeated[row + i].as_py()), np.int32) + offsets[i] for i in range(len(offsets) - 1)]
                hashes, place, first, last, text = anchors(data, offsets)
                again = np.isin(place, np.concatenate(known))
                hashes, first, last, text = hashes[again], first[again], last[again], text[again]
                doc, at, count = ids[row + text].astype(np.int64), first - offsets[text], last - first + 1
                # Of runs with the same bytes, all but the first are repeats already here.
                same = span_hashes(data, first, last + LENGTH, _BYTES)
                order = np.lexsort((at, doc, same))
                later = np.zeros(len(order), dtype=bool)
                later[order[1:]] = same[order[1:]] == same[order[:-1]]
                bucket = _bucket(hashes, n_buckets)
                order = np.argsort(bucket, kind="stable")
                full, starts = np.unique(bucket[order], return_index=True)
                for b, all_some in zip(full, np.split(order, starts[1:])):
                    some, sure = all_some[~later[all_some]], all_some[later[all_some]]
                    around = b"".join(data[first[i] : last[i] + LENGTH].tobytes() for i in some)
                    known_spans = np.column_stack([doc[sure], at[sure], at[sure] + count[sure] + LENGTH - 1])
                    yield pa.record_batch(
                        [[b], [doc[some].tobytes()], *[[c[some].astype(np.int32).tobytes()] for c in (at, count)], [around], [known_spans.tobytes()]],
                        names=["bucket", "doc", "start", "count", "around", "sure"],
                    )

    # An outer join, as the one that cuts the texts: Spark then shuffles them once for both.
    around = texts.join(places, "doc_id", "left").mapInArrow(surrounded, "bucket long, doc binary, start binary, count binary, around binary, sure binary")
    return around.groupBy("bucket").applyInArrow(_later, "doc_id long, start long, end long")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, the removed ``spans`` and ``rest``, the bytes left.

    All strings are judged on the texts as given, not on what is left of them.  ``rest`` may
    start or end inside a character.  Rows that repeat a doc_id share their spans.
    """
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    rows = _texts(docs).join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, rests = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = (text.as_py() or "").encode()
                own = merged(*zip(*((s["start"], min(s["end"], len(data))) for s in found.as_py()))) if found.is_valid else []
                bounds = [0, *(x for span in own for x in span), len(data)]
                sizes.append(len(data)), spans.append([{"start": a, "end": b} for a, b in own])
                rests.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(rests, pa.binary())],
                                  names=["doc_id", "n_bytes", "spans", "rest"])

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, rest binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(read_text_table(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )
