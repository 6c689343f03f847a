"""How the tokens of two tokenizers cover the same texts.

Both tokenizers cut a text into tokens at byte offsets.  Where both cut, a
group of tokens ends; tokens whose bytes overlap are linked.  Texts are first
grouped by their full text, so that each distinct one is tokenized and aligned
once, whatever the number of its copies; counts over the corpus weigh each
text by that number.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partwise.llm.bpe import SPLIT_PATTERN
from partwise.llm.common import bound_batches, checkpointed, read_table, small_batches
from partwise.session import scratch_path

#: A single space between visible characters: both tokenizers always cut before it.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Words whose alignment a worker remembers, about 400 bytes each.
REMEMBERED = 300_000
LONG_WORD = 64
#: Up to so many distinct token pairs, about 40 bytes each, are sent to every executor; more are joined by a shuffle.
SENT_PAIRS = 2_000_000

ALIGNED = (
    "text_key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_byte_vocabulary(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file whose ids follow the order of its merges."""
    alphabet = byte_alphabet()
    return {bytes(map(alphabet.__getitem__, t)): i for t, i in json.loads(content)["model"]["vocab"].items() if alphabet.keys() >= set(t)}


def _piece_bytes(reader: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = reader.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if reader.is_byte(i) else piece.replace("▁", " ").encode()


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for some in ids for i in some), np.int64)


class Aligner:
    """Aligns texts word by word and remembers the words of a worker."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        ranks = read_byte_vocabulary(byte_file)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = [_piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        self.length_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.length_a[list(self.bytes_a)] = [len(t) for t in self.bytes_a.values()]
        self.length_b = np.array([len(t) for t in self.bytes_b])
        #: For each word the counts of its tokens, its links and its groups; None if tokens don't give it back.
        self.words: dict[str, tuple[int, bytes, str] | None] = {}

    def split(self, text: str) -> list[str]:
        """Parts of a text that no token crosses, without the space before each."""
        words = text.split(" ")
        if all(w and not w[0].isspace() for w in words):
            return words
        return CUT.split(text)

    def learn(self, texts: Iterable[list[str]]) -> list[str]:
        """Align the words not seen yet, all at once, and return those too long to keep."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = list({w for words in texts for w in words if w not in self.words})
        tokens_a, tokens_b = [self.a.encode_ordinary(" " + w) for w in new], self.b.encode(new, num_threads=1) if new else []
        whole = []
        for word, a, b in zip(new, tokens_a, tokens_b):
            data = f" {word}".encode()
            same = data == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
            whole.append(same)
            if not same:
                self.words[word] = None
        good = [at for at, same in enumerate(whole) if same]
        if good:
            self._align([new[i] for i in good], [tokens_a[i] for i in good], [tokens_b[i] for i in good])
        return [w for w in new if len(w) > LONG_WORD]

    def _align(self, words: list[str], tokens_a: list[list[int]], tokens_b: list[list[int]]) -> None:
        a, b = _flat(tokens_a), _flat(tokens_b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Between two neighbouring cuts lie bytes of one token of each side: a link.
        cuts = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        links = (a[at_a] << 32 | b[at_b]).tobytes()
        both = (ends_a[at_a] == cuts) & (ends_b[at_b] == cuts)
        names_a, names_b, groups, i, j = list(map(str, a)), list(map(str, b)), [], 0, 0
        for to_a, to_b in zip((at_a[both] + 1).tolist(), (at_b[both] + 1).tolist()):
            groups.append(f"{','.join(names_a[i:to_a])}|{','.join(names_b[j:to_b])}")
            i, j = to_a, to_b
        counts_a, counts_b = list(map(len, tokens_a)), list(map(len, tokens_b))
        word_ends = ends_a[np.cumsum(counts_a) - 1]
        link_ends = (np.searchsorted(cuts, word_ends) + 1).tolist()
        group_ends = np.searchsorted(cuts[both], word_ends, side="right").tolist()
        link = group = 0
        for word, n_a, n_b, to_link, to_group in zip(words, counts_a, counts_b, link_ends, group_ends):
            self.words[word] = n_a << 32 | n_b, links[link * 8 : to_link * 8], ";".join(groups[group:to_group])
            link, group = to_link, to_group

    def align(self, words: list[str]) -> tuple[int, int, np.ndarray, str] | None:
        """Numbers of tokens of both sides, links and groups of a text whose words are known."""
        found = list(map(self.words.__getitem__, words))
        if None in found:
            return None
        counts, links, groups = zip(*found)
        total = sum(counts)
        return total >> 32, total & 0xFFFFFFFF, np.frombuffer(b"".join(links), np.int64), ";".join(groups)


@lru_cache(maxsize=1)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_distinct_texts(docs: DataFrame, byte_file: str, piece_file: str, *, text_col: str = "text") -> DataFrame:
    """One row for each distinct text that both tokenizers give back whole.

    ``links`` holds each pair of linked tokens once, with how often the text
    has it; ``copies`` counts the rows that hold the text.  Null and empty
    texts have no row.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*(file.value for file in files))
        for batch in small_batches(batches):
            texts = list(map(aligner.split, batch.column("text").to_pylist()))
            long_words = aligner.learn(texts)
            rows, pairs, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for at, words in enumerate(texts):
                found = aligner.align(words)
                if found:
                    n_a, n_b, links, groups = found
                    pair, n = np.unique(links, return_counts=True)
                    pairs.append(pair)
                    times.append(n)
                    rows.append((at, n_a, n_b, groups.count(";") + 1, len(links), groups))
            for word in long_words:
                del aligner.words[word]
            at, n_a, n_b, n_groups, n_links, groups = zip(*rows) if rows else ((),) * 6
            pair, n = np.concatenate(pairs), np.concatenate(times)
            fields = [(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), n.astype(np.int32)]
            ends = pa.array(np.cumsum([0, *map(len, pairs[1:])]), pa.int32())
            chosen = batch.take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [
                    chosen.column("text_key"),
                    chosen.column("copies"),
                    *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, fields)), ["a", "b", "n"])),
                ],
                ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    distinct = docs.select(F.col(text_col).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(F.sha2("text", 256).alias("text_key"), "copies", "text").mapInArrow(aligned, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each token pair, and whether it is the most frequent of its ``b``.

    A pair is as frequent as others in a tie.  All pairs of one ``b`` meet in
    a task: no more than the first tokenizer has tokens.
    """
    pairs = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_documents(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    *,
    text_col: str = "text",
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """``docs`` with the alignment of their texts.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (ids as
    ``a1,a2|b1;a3|b2``, changed by ``keep_groups`` before they are stored);
    ``n_best``, the links whose pair is the most frequent of its ``b``; and
    ``count_sum``, the sum of the pairs' counts over all links.

    Every row stays, repeated ones and those without an id too.  Null and
    empty texts, and texts that a tokenizer doesn't give back whole, have
    zeros and null groups.  Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-alignment")
    found = align_distinct_texts(docs, byte_file, piece_file, text_col=text_col)
    found.withColumn("groups", keep_groups(F.col("groups"))).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    pairs = checkpointed(count_pairs(aligned))
    if pairs.count() <= SENT_PAIRS:
        pairs = F.broadcast(pairs)
    sums = (
        aligned.select("text_key", F.inline("links"))
        .join(pairs, ["a", "b"])
        .groupBy("text_key")
        .agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
    )
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measured = aligned.join(sums, "text_key").select("text_key", F.struct(*numbers, "groups").alias("_aligned"))
    joined = docs.withColumn("_key", F.sha2(text_col, 256)).join(
        measured.withColumnRenamed("text_key", "_key"), "_key", "left"
    )
    added = {name: F.coalesce(F.col(f"_aligned.{name}"), F.lit(0)).cast("long") for name in numbers}
    return joined.withColumns(added | {"groups": F.col("_aligned.groups")}).drop("_key", "_aligned")


def default_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def alignment_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of two tokenizers' agreement on every document, with a digest of the token groups."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_documents(docs, *default_files(), keep_groups=lambda groups: F.sha2(groups, 256))
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("doc_id", *measures, F.coalesce("groups", F.lit("")).alias("groups_sha256"))
