"""Language-model scores of whole documents, learnt from the corpus itself.

Word counts come from all training documents.  A recurrent model, learnt from the same ones,
predicts frequent words and when any other word follows; such a word then gets its share by
its count.  So every word of the corpus has a probability, seen or not.

Counts move between tasks as sorted arrays of word hashes, cut into buckets by hash.  Words
with a large share of the corpus never meet in one bucket: their counts are few and go to
every task, which scores them on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.hashing import text_blocks, word_hashes
from seaward.llm.labelled import remainder
from seaward.llm.recurrent import Model, new_model, score, train
from seaward.llm.tables import kept, read_text_table

END = np.uint64(0x5EA7A2D0E4D0F7E1)  # the token after a text's last word
VOCABULARY = 1024  # most frequent words that the recurrent model tells apart; all others are one more
OTHER = VOCABULARY
# Words with at least this share of all training tokens are sent to every task; there can't
# be more of them than its inverse.
FREQUENT = 1 / 50_000
ROUNDS = 2  # times that the recurrent model reads all training documents
BUCKET_BYTES = 16 << 20  # text per bucket of word hashes
STREAM_WORDS = 1_400_000  # words that the recurrent model reads at a time, side by side


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and each text's offsets into these."""
    words, rows = word_hashes(data, offsets)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _slices(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bounds of the buckets in sorted hashes."""
    edges = [(k << 64) // n_buckets for k in range(1, n_buckets)]
    return np.concatenate(([0], np.searchsorted(hashes, np.array(edges, dtype=np.uint64)), [len(hashes)]))


def _merged(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return known, np.bincount(at, np.concatenate(counts), len(known)).astype(np.int64)


def word_counts(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Rows (bucket, hashes, counts) of packed, sorted word hashes with their counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(data, offsets)[0], return_counts=True) for _, data, offsets in text_blocks(batch.column("text"))]
            if not found:
                continue
            hashes, counts = _merged(*zip(*found))
            ends = _slices(hashes, n_buckets)
            full = np.flatnonzero(np.diff(ends))
            cut = lambda x: [x[ends[k] : ends[k + 1]].tobytes() for k in full]
            yield pa.record_batch([pa.array(full, pa.int64()), pa.array(cut(hashes), pa.binary()), pa.array(cut(counts.astype(np.uint32)), pa.binary())],
                                  names=["bucket", "hashes", "counts"])

    def added(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(b, kind) for b in table.column(name).to_pylist()]
        hashes, counts = _merged(read("hashes", np.uint64), read("counts", np.uint32))
        return pa.table({"bucket": [key[0].as_py()], "hashes": [hashes.tobytes()], "counts": [counts.tobytes()],
                         "n_tokens": [int(counts.sum())], "n_words": [len(hashes)]})

    packed = docs.select("text").mapInArrow(counted, "bucket long, hashes binary, counts binary")
    return packed.groupBy("bucket").applyInArrow(added, "bucket long, hashes binary, counts binary, n_tokens long, n_words long")


def _frequent_words(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words found ``least`` times or more, most frequent first."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, c in zip(batch.column("hashes").to_pylist(), batch.column("counts").to_pylist()):
                count = np.frombuffer(c, np.int64)
                often = count >= least
                yield pa.record_batch([np.frombuffer(h, np.uint64)[often].view(np.int64), count[often]], names=["hash", "n"])

    rows = counts.select("hashes", "counts").mapInArrow(chosen, "hash long, n long").toPandas()
    hashes, n = rows["hash"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.lexsort((hashes, -n))
    return hashes[order], n[order]


class Lexicon:
    """The frequent words, to look up hashes in."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts, self.ranks = hashes[order], counts[order], order

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank by frequency (-1: not frequent) and count of each word."""
        if not len(self.hashes):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, self.ranks[at], -1), np.where(known, self.counts[at], 0)

    def ids(self, ranks: np.ndarray) -> np.ndarray:
        return np.where((ranks >= 0) & (ranks < VOCABULARY), ranks, OTHER).astype(np.uint16)


def _streams(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[np.ndarray]:
    """Word ids of whole texts, many at a time.  Texts are hashed in small blocks, as their
    hashes take far more memory than the ids."""
    waiting, n = [], 0
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            waiting.append(lexicon.ids(lexicon.find(tokens(data, offsets)[0])[0]))
            n += len(waiting[-1])
            if n >= STREAM_WORDS:
                yield np.concatenate(waiting)
                waiting, n = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _scores(model: Model, blocks: list[tuple[np.ndarray, np.ndarray]], start: int) -> np.ndarray:
    """Log10 probabilities of the texts of several (ids, bounds), scored side by side."""
    if not blocks:
        return np.zeros(0)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in blocks]))])
    return score(model, np.concatenate([ids for ids, _ in blocks]), bounds, start) / np.log(10)


def _trained(docs: DataFrame, lexicon: Lexicon, start: int, n_tasks: int) -> Model:
    """The recurrent model, learnt from all texts of ``docs``.

    In each round every task improves the common model on its own texts; the mean of the
    results, weighted by the words read, is the next common model.
    """
    model = new_model(VOCABULARY + 1, np.random.default_rng(3))
    texts = docs.select("text").coalesce(n_tasks)
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast((lexicon, model))

        def improved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, common = shared.value
            own = Model(*[p.copy() for p in common.parameters()])
            if n := train(own, _streams(batches, lexicon), start):
                total = np.concatenate([p.ravel() for p in own.parameters()]).astype(np.float64) * n
                yield pa.record_batch([[n], [total.tobytes()]], names=["n", "total"])

        def added(a: tuple | None, b: tuple | None) -> tuple | None:
            if a is None or b is None:
                return b if a is None else a
            return a[0] + b[0], (np.frombuffer(a[1]) + np.frombuffer(b[1])).tobytes()

        sums = texts.mapInArrow(improved, "n long, total binary").rdd.map(tuple).treeAggregate(None, added, added)
        if sums is None:  # nothing to learn from
            return model
        ends = np.cumsum([p.size for p in model.parameters()])[:-1]
        mean = np.split((np.frombuffer(sums[1]) / sums[0]).astype(np.float32), ends)
        model = Model(*[m.reshape(p.shape) for m, p in zip(mean, model.parameters())])
    return model


def score_texts(docs: DataFrame, learns: str = "learns") -> DataFrame:
    """Per row of ``docs``: doc_id, ``learns``, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the whole text.  ``base_score`` uses the add-one counts
    of words in the rows where the boolean column ``learns`` is true, ``score`` the language
    model.  Words are lower-cased (A-Z); each text ends with an end token, so a null or empty
    text has one token.  Every row is scored by itself, repeated rows too; long texts are read
    to their end.  The recurrent model tells the most frequent words apart; any other word has
    the probability of such a word there, times its share among them by add-one counts.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-n_bytes // BUCKET_BYTES))
    learnt = docs.where(F.col(learns))
    counts = kept(word_counts(learnt, n_buckets), "word-counts")
    n, v = (x or 0 for x in counts.agg(F.sum("n_tokens"), F.sum("n_words")).first())
    hashes, often = _frequent_words(counts, max(1.0, n * FREQUENT))
    lexicon = Lexicon(hashes, often)
    start = int(lexicon.ids(lexicon.find(np.array([END]))[0])[0])
    model = _trained(learnt, lexicon, start, n_buckets)
    shared = spark.sparkContext.broadcast((lexicon, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and rows with the rare words of each bucket."""
        lexicon, model = shared.value
        following = TaskContext.get().partitionId() << 40
        for batch in batches:
            first, following = following, following + len(batch)
            own, rare_words, rare_rows, chances, waiting = [], [], [], [], []
            for row, data, offsets in text_blocks(batch.column("text")):
                words, bounds = tokens(data, offsets)
                ranks, count = lexicon.find(words)
                ids = lexicon.ids(ranks)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                total = lambda x: np.bincount(text, x, len(bounds) - 1)
                share = np.log10(count + 1.0)
                own.append(np.column_stack([
                    np.diff(bounds), total(count > 0), total(share), total(share * (ids == OTHER)), total(ids == OTHER),
                ]))
                waiting.append((ids, bounds))
                if sum(len(x) for x, _ in waiting) >= STREAM_WORDS:
                    chances.append(_scores(model, waiting, start))
                    waiting = []
                rare = ranks < 0
                rare_words.append(words[rare]), rare_rows.append(text[rare] + row)
            if not own:
                continue
            sums = np.column_stack([np.vstack(own), np.concatenate([*chances, _scores(model, waiting, start)])])
            names = ["row", "doc_id", "learns", "sums", "bucket", "hashes", "rows"]
            yield pa.record_batch([
                pa.array(first + np.arange(len(batch)), pa.int64()), batch.column("doc_id"), batch.column(learns),
                pa.array(list(sums), pa.list_(pa.float64())), *[pa.nulls(len(batch), t) for t in (pa.int64(), pa.binary(), pa.binary())],
            ], names=names)
            words, rows = np.concatenate(rare_words), np.concatenate(rare_rows)
            order = np.argsort(words, kind="stable")
            words, rows = words[order], rows[order].astype(np.uint32)
            ends = _slices(words, n_buckets)
            full = np.flatnonzero(np.diff(ends))
            cut = lambda x: pa.array([x[ends[k] : ends[k + 1]].tobytes() for k in full], pa.binary())
            yield pa.record_batch([
                pa.array(np.full(len(full), first), pa.int64()), pa.nulls(len(full), batch.schema.field("doc_id").type), pa.nulls(len(full), pa.bool_()),
                pa.nulls(len(full), pa.list_(pa.float64())), pa.array(full, pa.int64()), cut(words), cut(rows),
            ], names=names)

    schema = f"row long, doc_id {id_type}, learns boolean, sums array<double>, bucket long, hashes binary, rows binary"
    both = kept(docs.select("doc_id", learns, "text").mapInArrow(scored, schema), "text-scores")

    def looked_up(rare: pa.Table, counts: pa.Table) -> pa.Table:
        lexicon = Lexicon(*(np.frombuffer(counts.column(c)[0].as_py(), t) for c, t in (("hashes", np.uint64), ("counts", np.int64)))) if len(counts) else Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        parts = []
        for h, r in zip(*(rare.column(c).to_pylist() for c in ("hashes", "rows"))):
            count = lexicon.find(np.frombuffer(h, np.uint64))[1]
            texts, at = np.unique(np.frombuffer(r, np.uint32), return_inverse=True)
            parts.append([texts.tobytes(), np.bincount(at, count > 0).tobytes(), np.bincount(at, np.log10(count + 1.0)).tobytes()])
        packed = [pa.array(c, pa.binary()) for c in (zip(*parts) if parts else [[]] * 3)]
        return pa.table([rare.column("row").cast(pa.int64()), *packed], names=["first", "rows", "known", "share"])

    def added(key: tuple, table: pa.Table) -> pa.Table:
        """Sums over the buckets for each text of one batch."""
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        texts, at = np.unique(read("rows", np.uint32), return_inverse=True)
        total = lambda name: np.bincount(at, read(name, np.float64), len(texts))
        return pa.table({"row": key[0].as_py() + texts.astype(np.int64), "known": total("known"), "share": total("share")})

    # Results stay packed until they are summed: each text has rare words in nearly every bucket.
    rare = both.where("bucket IS NOT NULL").select("bucket", "row", "hashes", "rows")
    found = rare.groupBy("bucket").cogroup(counts.select("bucket", "hashes", "counts").groupBy("bucket")).applyInArrow(
        looked_up, "first long, rows binary, known binary, share binary"
    )
    found = found.groupBy("first").applyInArrow(added, "row long, known double, share double")
    in_vocabulary = int(often[:VOCABULARY].sum())
    # Words outside the vocabulary share what is left by their add-one counts.
    n_other, v_other = n - in_vocabulary, v - min(len(often), VOCABULARY)
    known, share = F.coalesce("known", F.lit(0.0)), F.coalesce("share", F.lit(0.0))
    at = lambda i: F.get("sums", F.lit(i))
    return both.where("bucket IS NULL").join(found, "row", "left").select(
        "doc_id", F.col("learns").alias(learns), at(0).cast("long").alias("n_tokens"), (at(1) + known).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (at(2) + share - at(0) * float(np.log10(n + v + 1))).alias("base_score"),
        (at(5) + at(3) + share - at(4) * float(np.log10(n_other + v_other + 1))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a seventh of them is held out of training."""
    aside = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    docs = read_text_table(spark, tables_dir).select("doc_id", "text", (~aside).alias("learns"))
    scores = score_texts(docs)
    return scores.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
