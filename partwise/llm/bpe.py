"""Byte-level BPE: exact encoding and decoding over byte prefixes.

A piece of text has one BPE encoding, and so has each of its prefixes.  It is
enough to store, for every prefix, the last token of its encoding: a token may
end a prefix when BPE keeps it apart from the token before it.  Appending
bytes extends the table, and after an edit only the prefixes near it change.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import bound_batches, read_table

#: How the rank files' tokenizers cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and pieces whose tokens a worker remembers, about 200 bytes each.
REMEMBERED = 400_000
#: Lengths of the prefixes whose tables a worker remembers, longest first; more lengths cost memory and gain little.
SHARED_PREFIXES = (6,)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PrefixEncoding:
    """The tokens of one growing piece: ``last[i]`` ends the first i bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        start = len(self.data)
        self.data += data
        self._fill(range(start + 1, len(self.data) + 1))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace ``data[start:end]`` and return how many prefixes were redone.

        A prefix depends on no more than one token length of bytes and last
        tokens before it, so once that many in a row come out as before, the
        rest of the old table holds.
        """
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, same = old[: start + 1], 0
        for at in range(start + 1, len(self.data) + 1):
            self._fill((at,))
            kept = at > start + len(new) and self.last[at] == old[at - shift]
            same = same + 1 if kept else 0
            if same >= self.vocabulary.longest:
                self.last += old[at - shift + 1 :]
                return at - start
        return len(self.data) - start

    def _fill(self, ends: Iterable[int]) -> None:
        """Find the last token of the prefixes that end at ``ends``, one after the other."""
        data, last, words = self.data, self.last, self.vocabulary
        rank, lengths, apart, known = words.ranks.get, words.lengths.get, words.stays_apart, words.apart.get
        for end in ends:
            for length in lengths(data[end - 3 if end > 3 else 0 : end], (2, 1)):
                start = end - length
                token = rank(data[start:end]) if start >= 0 else None
                if token is None:
                    continue
                if start == 0 or known(last[start] << 32 | token) or apart(last[start], token):
                    last.append(token)
                    break

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Vocabulary:
    """Tokens of a rank file, with what a worker has learned about them."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        endings = defaultdict(set)
        for token in self.ranks:
            endings[token[-3:]].add(len(token))
        #: Lengths, longest first, of the tokens that end in the same three bytes.
        self.lengths = {end: tuple(sorted(found | {1, 2}, reverse=True)) for end, found in endings.items()}
        self.pieces_of = regex.compile(pattern).findall
        self.apart: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._pieces: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}
        self._tables: dict[bytes, array] = {}

    def merged(self, data: bytes, leave: int = 1) -> list[bytes]:
        """BPE by its definition: merge the lowest-ranked pair, again and again.

        Stops early when only ``leave`` parts are left.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > leave:
            ranked = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens that the last merge joined into this one."""
        if token not in self._halves:
            left, right = self.merged(self.tokens[token], leave=2)
            self._halves[token] = self.ranks[left], self.ranks[right]
        return self._halves[token]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side, remembered by their pair."""
        pair = left << 32 | right
        if pair not in self.apart:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            self.apart[pair] = self._stays_apart(left, right)
        return self.apart[pair]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether BPE of the two tokens' bytes gives these two tokens again.

        Merges happen in the order of their ranks, and from left to right among
        equals.  Undo them from the last on: as long as the parts at the border
        would never have merged before the merge just undone, nothing crosses.
        """
        tokens, before = self.tokens, len(self.ranks)
        while True:
            across = self.ranks.get(tokens[left] + tokens[right])
            if across is not None and across < before:
                return False
            left_made = left if len(tokens[left]) > 1 else -1
            right_made = right if len(tokens[right]) > 1 else -1
            if left_made == right_made == -1:
                return True
            if left_made > right_made:
                before, left = left, self._last_merge(left)[1]
            else:
                before, right = right + 1, self._last_merge(right)[0]

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return _remember(self._pieces, piece, array("i", [whole]).tobytes())
        encoding = PrefixEncoding(self)
        for cut in SHARED_PREFIXES:  # many pieces begin alike: append to what is known
            if data[:cut] in self._tables:
                encoding.data, encoding.last = data[:cut], self._tables[data[:cut]].tolist()
                break
        known = len(encoding.data)
        encoding.append(data[known:])
        if len(self._tables) >= REMEMBERED:
            self._tables.clear()
        for cut in SHARED_PREFIXES:
            if known < cut <= len(data):
                self._tables[data[:cut]] = array("i", encoding.last[: cut + 1])
        return _remember(self._pieces, piece, array("i", encoding.tokens()).tobytes())

    def _chunk(self, chunk: str) -> bytes | None:
        if chunk[:1] == " " and not chunk[1:2].strip():
            return None
        known, piece = self._pieces.get, self._piece
        return _remember(self._chunks, chunk, b"".join([known(p) or piece(p) for p in self.pieces_of(chunk)]))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text, each match of the split pattern by itself.

        The pattern always cuts before a space that a visible character
        follows.  So most texts can be cut there first, into chunks that are
        seen again and again; a text with other white space after a space is
        matched as a whole.
        """
        known, found = self._chunks.get, None
        if text and "\0" not in text:
            chunks = text.replace(" ", "\0 ").split("\0")
            found = list(map(known, chunks))
            if None in found:
                found = [ids if ids is not None else known(c) or self._chunk(c) for ids, c in zip(found, chunks)]
        if found is None or None in found:
            known, piece = self._pieces.get, self._piece
            found = [known(p) or piece(p) for p in self.pieces_of(text)]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _remember(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
    if len(known) >= REMEMBERED:
        known.clear()
    if len(text) <= 64:
        known[text] = ids
    return ids


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


class Tokenizer:
    """BPE encoding and decoding of columns, with a rank file sent to the workers."""

    def __init__(self, spark: SparkSession, rank_file: str):
        bound_batches(spark)
        with open(rank_file, "rb") as file:
            self._content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """A struct of the ``ids`` of a text and the ``bytes`` they decode to.

        A null or empty text has no ids.  Ids are decoded where they are made,
        so that long lists need not travel to a worker again.
        """
        content = self._content

        def encoded(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(content.value)
            ids = [vocabulary.encode(t.as_py() or "") for t in texts]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            decoded = pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.binary())
            return pa.StructArray.from_arrays([lists, decoded], ["ids", "bytes"])

        return F.arrow_udf(encoded, "struct<ids: array<int>, bytes: binary>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null gives no bytes."""
        content = self._content

        def decoded(lists: pa.Array) -> pa.Array:
            decode = _vocabulary(content.value).decode
            return pa.array([decode(x or []) for x in lists.to_pylist()], pa.binary())

        return F.arrow_udf(decoded, "binary")(ids)


def encode_documents(docs: DataFrame, rank_file: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` (the bytes the ids give back).

    All rows and other columns stay as they are; input columns with these two
    names are replaced.
    """
    encoded = docs.withColumn("_encoded", Tokenizer(docs.sparkSession, rank_file).encode(F.col(text_col)))
    return encoded.withColumns({"token_ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.bytes")}).drop("_encoded")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, default_rank_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
