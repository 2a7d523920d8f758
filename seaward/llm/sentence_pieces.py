"""Encoding texts with a SentencePiece merge model and decoding them again.

Merging pairs of symbols by score gives every prefix of a text one encoding, and that
encoding is the one of a shorter prefix plus one piece.  So a table of each prefix's last
piece is enough: an automaton finds the pieces that end at a position, and the only valid one
is that which can stand behind the last piece of the prefix before it.  Ids are then read off
backwards.  Time grows with the length of the text, however long it is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.tables import read_text_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank inside pieces
# Encoded words that a worker remembers; beyond this number it starts over.
REMEMBERED = 200_000
NEVER = float("inf")


class Pieces:
    """The pieces of a merge model, and which of them can stand side by side.

    Pieces that merging never ends in are left out.  Models with user-defined pieces are not
    supported, as these are cut out before merging.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
        self.ids = {processor.id_to_piece(i): i for i in range(processor.get_piece_size()) if not special(i)}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Earlier merges have smaller ranks, equal scores equal ones.
        ranks = {score: rank for rank, score in enumerate(sorted({processor.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {piece: ranks[processor.get_score(i)] for piece, i in self.ids.items()}
        # What stands at the right and left end of a piece while it grows from single
        # characters, each with the rank of the merge that takes it up.
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.left: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1:
                self.right[piece] = self.left[piece] = [(piece, NEVER)]
                continue
            for k in range(1, len(piece)):
                a, b = piece[:k], piece[k:]
                if a in self.right and b in self.right and self.meet(a, b):
                    self.right[piece] = self._grown(self.right[b], piece)
                    self.left[piece] = self._grown(self.left[a], piece)
                    break
        self.automaton = ahocorasick.Automaton()
        for piece in self.right:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Words can be encoded one by one if no piece goes on behind one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.right)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _grown(self, end: list[tuple[str, float]], piece: str) -> list[tuple[str, float]]:
        return [*end[:-1], (end[-1][0], self.rank[piece]), (piece, NEVER)]

    def meet(self, a: str, b: str) -> bool:
        """Whether merging the text ``a + b`` comes to a point where it consists of a and b.

        Both sides grow in the order of their merges; the two fail to meet if the symbols at
        the border are merged with each other before that.  Of equal ranks, the leftmost
        merge comes first.
        """
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_grows), (y, y_grows) = right[i], left[j]
            if x_grows == y_grows == NEVER:
                return True
            across = self.rank.get(x + y, NEVER)
            if across < x_grows and across <= y_grows:
                return False
            if x_grows <= y_grows:
                i += 1
            else:
                j += 1

    def _fit(self, a: str, b: str) -> bool:
        fit = self.fitting.get((a, b))
        if fit is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            fit = self.fitting[a, b] = a + b not in self.ids and self.meet(a, b)
        return fit

    def encoded(self, text: str) -> list[int]:
        """The ids of a normalised text: its prefix table, read backwards."""
        last: list[str | None] = [None] * (len(text) + 1)
        done = 0
        for end, piece in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - len(piece)
                before = last[start]
                # Characters without a piece, and the start of the text, merge with nothing.
                if before is None or self._fit(before, piece):
                    last[end] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None:
                ids.extend(self.bytes[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        return ids[::-1]

    def packed(self, text: str) -> bytes:
        """All ids of a text, begin and end included, in four bytes each."""
        parts, known = [], self.known
        for word in self.words.findall(self.processor.normalize(text)):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = np.array(self.encoded(word), "<u4").tobytes()
                if len(word) <= 64:
                    known[word] = ids
            parts.append(ids)
        ends = np.array([self.processor.bos_id(), self.processor.eos_id()], "<u4").tobytes()
        return ends[:4] + b"".join(parts) + ends[4:]


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The pieces of a model, built once in each worker."""
    return Pieces(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id and ``ids``, the whole text's token ids with begin and end,
    packed as little-endian 32-bit numbers, as training data is stored.

    The ids are those that the sentencepiece library gives without sampling.  A null text is
    an empty one, which has just begin and end.  Rows are independent: repeated rows get the
    same ids each, and no row is dropped.  A long text takes time and memory in proportion to
    its length.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(shared.value)
        for batch in batches:
            ids = [table.packed(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: what the library makes of the ids.  Null ids
    give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pieces(shared.value).processor.decode
        for batch in batches:
            texts = [None if ids is None else decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {id_type}, ids binary, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its number of token ids, and SHA-256 digests of these and of the text
    decoded from them."""
    model = read_model(model_path)
    texts = decode_ids(encode_texts(read_text_table(spark, tables_dir), model), model)
    return texts.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
