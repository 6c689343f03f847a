"""Language-model scores from n-gram counts held in a Bloom filter.

A log-frequency Bloom filter stores how often an n-gram occurs without storing
the n-gram: one with a count of c is entered under each of the levels 1 to
log2(c) + 1.  Asking for level after level until one is missing gives the count
back to within a factor of two.

The filter grows with the text, so it is cut into segments by the n-grams'
hashes.  Texts send their n-grams to the segments and get the counts back; no
worker ever holds more than one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import as_bytes, checkpointed, read_table, small_batches

#: Bits and probes per entry of the filter.
BITS_PER_ENTRY, PROBES = 10, 5
#: Bytes of text whose n-grams one filter segment gathers, about.
SEGMENT_TEXT = 16 << 20
#: Tokens counted at once in a task, and words whose hashes it remembers.
TOKENS_AT_ONCE, REMEMBERED = 1_500_000, 500_000
#: How much the word's own frequency weighs against what followed the word before.
SMOOTHING = 20.0
END = np.uint64(0x9E3779B97F4A7C15)
_known: dict[bytes, int] = {}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, an end after each text, and where texts start."""
    hashes, starts, n = [], [], 0
    for data in as_bytes(texts):
        words = data.lower().split()
        found = list(map(_known.get, words))
        if None in found:
            if len(_known) > REMEMBERED:
                _known.clear()
            found = [h if h is not None else _known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for h, w in zip(found, words)]
        hashes += [np.array(found, dtype=np.uint64), [END]]
        starts.append(n)
        n += len(words) + 1
    return np.concatenate([np.empty(0, np.uint64), *hashes]).astype(np.uint64), np.array(starts, dtype=np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; a text starts after an end."""
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return _mixed(_before(tokens) * np.uint64(3) + tokens)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and which of them each value is."""
    coded = pa.array(values).dictionary_encode()
    hashes = coded.dictionary.to_numpy()
    order = np.argsort(hashes)
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return hashes[order], place[coded.indices.to_numpy()]


def _segments(hashes: np.ndarray, segment_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - segment_bits)).astype(np.int64)


def _concerned(segment_bits: int, *hashes: np.ndarray) -> np.ndarray:
    """The segments that any of the hashes of ``_distinct`` belong to, in order.

    A chunk has no row for other segments, so however many there are, there
    are never more rows than distinct n-grams.
    """
    found = [_segments(h, segment_bits) for h in hashes]
    return np.unique(np.concatenate([f[np.flatnonzero(np.diff(f, prepend=-1))] for f in found]))


def _by_segment(
    hashes: np.ndarray, segment_bits: int, concerned: np.ndarray, *columns: np.ndarray, pack=np.ndarray.tobytes
) -> list[pa.Array]:
    """Cut columns that go with the hashes of ``_distinct`` into one value per segment concerned."""
    ends = np.searchsorted(_segments(hashes, segment_bits), concerned[1:])
    return [pa.array([pack(part) for part in np.split(c, ends)], pa.binary()) for c in columns]


def _short(pairs: np.ndarray, segment_bits: int) -> np.ndarray:
    """The 32 bits after the segment's: within one they tell pairs apart better than the filter does."""
    return (pairs << np.uint64(segment_bits) >> np.uint64(32)).astype("<u4")


def _planes(values: np.ndarray) -> bytes:
    """32-bit values, compressed with bytes of equal weight together."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes) -> np.ndarray:
    plain = pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()
    return np.ascontiguousarray(np.frombuffer(plain, dtype=np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _steps(keys: np.ndarray) -> bytes:
    """Ordered keys as the steps between them, which are small."""
    return _planes(np.diff(keys, prepend=keys.dtype.type(0)))


def _from_steps(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """The keys of all values of a column, and how many each value holds."""
    parts = [np.cumsum(_from_planes(data), dtype=np.uint32) for data in column.to_pylist()]
    return np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.uint64), [len(p) for p in parts]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _probes(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for each n-gram's entry at a level start, and how far apart they are."""
    start = _mixed(grams + np.uint64(level * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
    return start, _mixed(start) | np.uint64(1)


def _place(probe: np.ndarray, bits: int) -> np.ndarray:
    """Scale the upper half of a 64-bit value to a place below ``bits``."""
    return (probe >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Tokens of many texts at once, the number in each text, and the texts' first column."""
    held, sizes, firsts, n = [], [], [], 0
    for batch in small_batches(batches):
        tokens, starts = _tokens(batch.column(batch.num_columns - 1))
        held.append(tokens)
        sizes.append(np.diff([*starts, len(tokens)]))
        firsts.append(batch.column(0))
        n += len(tokens)
        if n >= TOKENS_AT_ONCE:
            yield np.concatenate(held), np.concatenate(sizes), pa.concat_arrays(firsts)
            held, sizes, firsts, n = [], [], [], 0
    if n:
        yield np.concatenate(held), np.concatenate(sizes), pa.concat_arrays(firsts)


COUNTED = "segment long, words binary, word_counts binary, pairs binary, pair_counts binary"


def _count(segment_bits: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count words and pairs of words, packed by the segment they belong to."""
        for tokens, _, _ in _chunks(batches):
            words, word_at = _distinct(tokens)
            pairs, pair_at = _distinct(_pairs(tokens))
            concerned = _concerned(segment_bits, words, pairs)
            columns = _by_segment(words, segment_bits, concerned, words, np.bincount(word_at).astype("<u4"))
            columns += _by_segment(pairs, segment_bits, concerned, _short(pairs, segment_bits), pack=_steps)
            columns += _by_segment(pairs, segment_bits, concerned, np.bincount(pair_at).astype("<u4"))
            yield pa.record_batch([pa.array(concerned), *columns], names=_names(COUNTED))

    return counted


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1


SEGMENT = "segment long, bits binary, words binary, counts binary, tokens long, distinct long"


def _build(table: pa.Table) -> pa.Table:
    """Add up the counts of one segment and enter all of them into its part of the filter."""
    counts = lambda column: _unpacked(table.column(column), "<u4").astype(np.int64)
    words, word_counts = _add_up(_unpacked(table.column("words"), "<u8"), counts("word_counts"))
    pairs, pair_counts = _add_up(_from_steps(table.column("pairs"))[0], counts("pair_counts"))
    grams, levels = np.concatenate([_mixed(words), pairs]), _levels(np.concatenate([word_counts, pair_counts]))
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 64 + 1) * 64, dtype=np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        start, step = _probes(grams[levels >= level], level)
        for k in range(PROBES):
            bits[_place(start + np.uint64(k) * step, len(bits))] = 1
    packed = np.packbits(bits, bitorder="little").tobytes()
    row = [table.column("segment")[0].as_py(), packed, words.tobytes(), word_counts.tobytes(), int(word_counts.sum()), len(words)]
    return pa.table([[value] for value in row], names=_names(SEGMENT))


def _levels_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The last level that each n-gram has in a segment's part of the filter, 0 for none."""
    level, left = np.zeros(len(grams), dtype=np.uint8), np.arange(len(grams))
    for asked in range(1, 60):
        start, step = _probes(grams[left], asked)
        for _ in range(PROBES):
            at = _place(start, len(bits) * 8)
            found = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
            left, start, step = left[found], start[found] + step[found], step[found]
        if not len(left):
            break
        level[left] = asked
    return level


def _middle(levels: np.ndarray) -> np.ndarray:
    """About how often n-grams with these last levels occur."""
    return np.where(levels > 0, 1.4 * 2.0 ** (levels.astype(np.int64) - 1) - 0.4, 0.0)


@dataclass(frozen=True)
class NgramFilter:
    """A filter in segments, each with the exact counts of its words, and the corpus totals."""

    segments: DataFrame
    segment_bits: int
    tokens: int
    distinct: int


def train_ngram_filter(docs: DataFrame, *, text_col: str = "text") -> NgramFilter:
    """Count the words and word pairs of ``docs``, and build the filter.

    Every word and pair is entered, however many there are.  Counts cover all
    rows; null texts count as empty, that is one end.  The model of an empty
    table knows nothing.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segment_bits = max(6, (size // SEGMENT_TEXT).bit_length())
    segments = checkpointed(texts.mapInArrow(_count(segment_bits), COUNTED).groupBy("segment").applyInArrow(_build, SEGMENT))
    tokens, distinct = segments.agg(F.sum("tokens"), F.sum("distinct")).first()
    return NgramFilter(segments, segment_bits, tokens or 0, distinct or 0)


#: A question to a segment, its answer, or the texts that a chunk's answers are for.
MESSAGE = "chunk long, segment long, words binary, counts binary, pairs binary, ids array<long>, sizes array<long>"


def _ask(segment_bits: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each chunk's distinct words and pairs to their segments, and its texts past them."""
        schema = pa.schema(
            [("chunk", pa.int64()), ("segment", pa.int64()), *((c, pa.binary()) for c in ("words", "counts", "pairs"))]
            + [(c, pa.list_(pa.int64())) for c in ("ids", "sizes")]
        )
        first = TaskContext.get().partitionId() << 32
        for chunk, (tokens, sizes, ids) in enumerate(_chunks(batches), first):
            words, at = _distinct(tokens)
            pairs, _ = _distinct(_pairs(tokens))
            concerned = _concerned(segment_bits, words, pairs)
            n = len(concerned)
            [asked_words] = _by_segment(words, segment_bits, concerned, words)
            [asked_pairs] = _by_segment(pairs, segment_bits, concerned, _short(pairs, segment_bits), pack=_steps)
            none = lambda kind: pa.nulls(n, kind)
            yield pa.record_batch(
                [pa.array([chunk] * n), pa.array(concerned), asked_words, none(pa.binary()), asked_pairs, *[none(pa.list_(pa.int64()))] * 2],
                schema=schema,
            )
            # Frequent words get small numbers, which take less space.
            by_frequency = np.argsort(-np.bincount(at))
            number = np.empty_like(by_frequency)
            number[by_frequency] = np.arange(len(number))
            texts = [chunk, -1 - chunk, _planes(number[at]), None, _planes(by_frequency), ids.to_pylist(), sizes.tolist()]
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(texts, schema)], schema=schema)

    return asked


def _answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """Give exact counts of words, and levels of words and pairs, to each chunk that asks."""
    if not asked.num_rows or asked.column("segment")[0].as_py() < 0:
        return asked
    words, word_sizes = _unpacked(asked.column("words"), "<u8"), [len(v) // 8 for v in asked.column("words").to_pylist()]
    pairs, pair_sizes = _from_steps(asked.column("pairs"))
    counts, levels = np.zeros(len(words), dtype=np.int64), np.zeros(len(words) + len(pairs), dtype=np.uint8)
    if segment.num_rows:
        known, known_counts = _unpacked(segment.column("words"), "<u8"), _unpacked(segment.column("counts"), "<i8")
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            counts = np.where(known[at] == words, known_counts[at], 0)
        levels = _levels_in(_unpacked(segment.column("bits"), "u1"), np.concatenate([_mixed(words), pairs]))
    cut = lambda values, sizes: np.split(values, np.cumsum(sizes)[:-1])
    both = zip(cut(levels[: len(words)], word_sizes), cut(levels[len(words) :], pair_sizes))
    answers = {
        "counts": pa.array([c.tobytes() for c in cut(counts, word_sizes)], pa.binary()),
        "pairs": pa.array([w.tobytes() + p.tobytes() for w, p in both], pa.binary()),
    }
    return pa.table({name: answers.get(name, asked.column(name)) for name in asked.column_names})


SCORED = "id long, n_tokens long, n_known long, base_score double, score double"


def _score(total: int):
    def scored(table: pa.Table) -> pa.Table:
        """Put a chunk's answers together and score its texts."""
        texts, *answers = table.sort_by("segment").to_pylist()
        words = np.frombuffer(b"".join(a["words"] for a in answers), dtype="<u8")
        exact = np.frombuffer(b"".join(a["counts"] for a in answers), dtype="<i8")
        sizes = [len(a["words"]) // 8 for a in answers]
        known = _middle(np.frombuffer(b"".join(a["pairs"][:n] for a, n in zip(answers, sizes)), dtype="u1"))
        found = _middle(np.frombuffer(b"".join(a["pairs"][n:] for a, n in zip(answers, sizes)), dtype="u1"))
        at = _from_planes(texts["pairs"])[_from_planes(texts["words"])]
        own = known[at]
        before = np.concatenate([known[words == END], own[:-1]])
        together = np.minimum(found[_distinct(_pairs(words[at]))[1]], np.minimum(own, before))
        alone = (own + 1) / (total + 1)
        starts = np.cumsum([0, *texts["sizes"][:-1]])
        sums = lambda values: np.add.reduceat(values, starts)
        columns = [
            pa.array(texts["ids"], pa.int64()),
            pa.array(texts["sizes"], pa.int64()),
            sums((exact > 0).astype(np.int64)[at]),
            sums((np.log10(exact + 1.0) - np.log10(total + 1.0))[at]),
            sums(np.log10((together + SMOOTHING * alone) / (before + SMOOTHING))),
        ]
        return pa.table(columns, names=_names(SCORED))

    return scored


def score_texts(docs: DataFrame, model: NgramFilter, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by the model, and by exact add-one word frequencies.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    of the vocabulary), ``train_tokens``, ``base_score`` and ``score`` (both
    log10 of the text's probability), one row per input row.  A null or empty
    text is one end.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = texts.mapInArrow(_ask(model.segment_bits), MESSAGE)
    answered = asked.groupBy("segment").cogroup(model.segments.groupBy("segment")).applyInArrow(_answer, MESSAGE)
    scored = answered.groupBy("chunk").applyInArrow(_score(model.tokens + model.distinct), SCORED)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; the model learns from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, train_ngram_filter(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
