"""BPE over characters with byte fallback, exact by backtracking.

A text is read from left to right, always trying the longest vocabulary piece
first.  A piece may follow another only if BPE, run anew on the text of the
two, gives these two again; then the whole sequence is what BPE gives.  When
no piece fits, the last one is taken back and a shorter one tried; positions
that led nowhere are marked, so that none is tried twice.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import bound_batches, read_table

#: Stands for a space in the pieces; one is put before every text.
SPACE = "▁"
#: A run of spaces with what follows it up to the next space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words, parts of words and neighbours that a worker remembers, 100 to 200 bytes each.
REMEMBERED = 400_000
#: Longer words are not remembered.
LONG_WORD = 64

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceVocabulary:
    """The pieces of a model file, with what a worker has learned about them."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        self.byte_ids = [-1] * 256
        #: What each id adds to a decoded text, and the ids that start with a space.
        self.output: list[bytes] = []
        self.spaced: set[int] = set()
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif reader.is_control(i):
                self.output.append(b"")
            elif reader.is_unknown(i):
                self.output.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.cost[piece] = i, -reader.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
                if piece[0] == SPACE:
                    self.spaced.add(i)
        #: Characters that stand side by side in some piece; no merge crosses any other border.
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.words_apart = not any(b == SPACE != a for a, b in self.joined)
        # Pieces are compared by number.  A character of a piece counts as one
        # itself, as its bytes can stand for it.
        letters = {c for piece in self.ids for c in piece}
        self.pieces = [*self.ids, *sorted(letters - self.ids.keys())]
        self.lengths = [len(piece) for piece in self.pieces]
        numbers = {piece: number for number, piece in enumerate(self.pieces)}
        #: The longest other piece that each piece starts with, or -1.
        self.shorter = [
            next((numbers[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in numbers), -1) for p in self.pieces
        ]
        self.matches = ahocorasick.Automaton()
        for piece, number in numbers.items():
            self.matches.add_word(piece, number)
        self.matches.make_automaton()
        self._packed = [self._ids_of(piece) for piece in self.pieces]
        self._fits: dict[int, bool] = {}
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _ids_of(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return np.array([known] if known is not None else [self.byte_ids[b] for b in piece.encode()], np.int32).tobytes()

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: join the cheapest neighbours, the leftmost of equals, again and again."""
        parts, cost, never = list(text), self.cost.get, float("inf")
        costs = [cost(a + b, never) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < never:
            at = costs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], never)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], never)
        return parts

    def _remerged(self, pair: int) -> bool:
        """Whether BPE on the text of two neighbours gives these two again.

        The numbers are packed into ``pair``, the left one plus 1; 0 means that
        the right one starts the text.
        """
        left, right = pair >> 32, self.pieces[pair & 0xFFFFFFFF]
        parts = [self.pieces[left - 1], right] if left else [right]
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        fits = self._fits[pair] = self.merged("".join(parts)) == parts
        return fits

    def backtrack(self, text: str) -> list[int]:
        """The numbers of the pieces that BPE gives for ``text``.

        Every character of the text must occur in the vocabulary.
        """
        lengths, shorter, known, remerged = self.lengths, self.shorter, self._fits.get, self._remerged
        size = len(text)
        longest = [-1] * (size + 1)
        for last, number in self.matches.iter(text):
            longest[last - lengths[number] + 1] = number
        failed = bytearray(size // 8 + 1)
        found: list[int] = []
        at, piece, before = 0, longest[0], 0
        while at < size:
            end = at + lengths[piece]
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = known(before | piece)
                if remerged(before | piece) if fits is None else fits:
                    found.append(piece)
                    at, before, piece = end, piece + 1 << 32, longest[end]
                    continue
            piece = shorter[piece]
            while piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= lengths[last]
                before = found[-1] + 1 << 32 if found else 0
                piece = shorter[last]
        return found

    def _part(self, part: str) -> bytes:
        if len(part) == 1:
            return self._ids_of(part)
        ids = b"".join(map(self._packed.__getitem__, self.backtrack(part)))
        return _remember(self._parts, part, ids)

    def _word(self, word: str) -> bytes:
        joined, parts, start = self.joined, [], 0
        for at, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in joined:
                parts.append(word[start:at])
                start = at
        parts.append(word[start:])
        known, part = self._parts.get, self._part
        return _remember(self._words, word, b"".join([known(p) or part(p) for p in parts]))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; an empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        words = WORD.findall(text) if self.words_apart else [text]
        known, word = self._words.get, self._word
        return np.frombuffer(b"".join([known(w) or word(w) for w in words]), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the space put before it.

        Bytes that form no character become one replacement character each.
        """
        data = b"".join(map(self.output.__getitem__, ids))
        first = next((i for i in ids if self.output[i]), None)
        return data[first in self.spaced :].decode("utf-8", "each_byte")


def _remember(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
    if len(text) <= LONG_WORD:
        if len(known) >= REMEMBERED:
            known.clear()
        known[text] = ids
    return ids


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class PieceTokenizer:
    """Encoding and decoding of columns, with a model file sent to the workers."""

    def __init__(self, spark: SparkSession, model_file: str):
        bound_batches(spark)
        with open(model_file, "rb") as file:
            self._model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """A struct of the ``ids`` of a text and the ``text`` that they decode to.

        A null or empty text has no ids and decodes to an empty text.
        """
        model = self._model

        def encoded(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(model.value)
            ids = [vocabulary.encode(t.as_py() or "") for t in texts]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            decoded = pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.string())
            return pa.StructArray.from_arrays([lists, decoded], ["ids", "text"])

        return F.arrow_udf(encoded, "struct<ids: array<int>, text: string>")(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; null gives an empty text."""
        model = self._model

        def decoded(lists: pa.Array) -> pa.Array:
            decode = _vocabulary(model.value).decode
            return pa.array([decode(x or []) for x in lists.to_pylist()], pa.string())

        return F.arrow_udf(decoded, "string")(ids)


def encode_pieces(docs: DataFrame, model_file: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` and ``piece_text`` (the text the ids give back).

    Every row stays, repeated ones and those without an id too, and all other
    columns stay as they are; input columns with these two names are replaced.
    """
    encoded = docs.withColumn("_encoded", PieceTokenizer(docs.sparkSession, model_file).encode(F.col(text_col)))
    return encoded.withColumns({"piece_ids": F.col("_encoded.ids"), "piece_text": F.col("_encoded.text")}).drop("_encoded")


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, default_piece_model()).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece_text", 256).alias("decoded_sha256"),
    )
