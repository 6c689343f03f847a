"""Document fingerprints from quartiles of hashed byte triplets.

Similar texts have similar triplet counts.  Each of 128 buckets is coded by the
quartile its count falls into, so a digest is short, does not depend on the
length of the text, and two digests can be compared bucket by bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partwise.llm.common import checkpointed, read_table, small_batches

BUCKETS = 128
#: Distances from the first byte to the other two of a triplet, with odd hash factors.
TRIPLETS = (((1, 2), 0x9E3779B1), ((1, 3), 0x85EBCA77), ((2, 4), 0xC2B2AE3D))
#: Differences of unrelated texts add up to about this; more counts as this.
MOST_DIFFERENT = 160


def digest(data: bytes) -> str:
    """66 hex digits: two for the length, 64 for the quartiles of the buckets."""
    b, counts = np.frombuffer(data, dtype=np.uint8).astype(np.uint32), np.zeros(BUCKETS, dtype=np.int64)
    for (second, third), factor in TRIPLETS:
        n = len(b) - third
        if n > 0:
            mixed = (b[:n] << 16 | b[second : second + n] << 8 | b[third:]) * np.uint32(factor)
            counts += np.bincount(mixed >> 25, minlength=BUCKETS)
    ordered = np.sort(counts)
    codes = sum((counts > ordered[BUCKETS * k // 4 - 1]).astype(np.uint8) for k in (1, 2, 3))
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 for differences as large as between unrelated texts."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (one, other))
    quartiles = [np.stack([x[1:] >> s & 3 for s in (0, 2, 4, 6)]).astype(np.int16) for x in (a, b)]
    difference = int(np.abs(quartiles[0] - quartiles[1]).sum()) + min(16, abs(int(a[0]) - int(b[0])))
    return 1 - min(difference, MOST_DIFFERENT) / MOST_DIFFERENT


COMPARED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(text: str, own: str, following: str, next_digest: str) -> tuple:
    """A text against itself with its second half taken from the next text's start."""
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[:half]).encode()
    edited_digest = digest(edited)
    return (
        len(text),
        hashlib.sha256(edited).hexdigest(),
        own,
        edited_digest,
        likeness(own, edited_digest),
        likeness(own, next_digest),
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in an ordered partition.

    The first and the last text also come out as such, because their other
    neighbour is in another partition.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "part", "end", "text"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    part, before = TaskContext.get().partitionId(), None
    blank = (None,) * 6

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in small_batches(batches):
        rows = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = digest(text.encode())
            if before is None:
                rows.append((id_, *blank, part, "first", text))
            else:
                rows.append((before[0], *_compare(before[1], before[2], text, own), part, None, None))
            before = id_, text, own
        if rows:
            yield packed(rows)
    if before is not None:
        yield packed([(before[0], *blank, part, "last", before[1])])


def _compare_columns(texts: pa.Array, following: pa.Array) -> pa.Array:
    names = [field.split()[0] for field in COMPARED.split(", ")]
    rows = [_compare(a, digest(a.encode()), b, digest(b.encode())) for a, b in zip(texts.to_pylist(), following.to_pylist())]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
    return pa.StructArray.from_arrays(columns, names)


def compare_neighbours(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and compare it with an edit of it and with the next text.

    The next text is that of the next id in ascending order, and the first one
    after the last.  The edited text has its last half (rounded down) replaced
    by as many characters from the start of the next text, or all it has.

    Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, one row per
    input row.  Null texts count as empty.  Rows without an id come first, and
    rows that repeat an id are in the order of their texts.  A single document
    is its own next one.

    Texts are shuffled once, into ranges of ids, and compared in order there;
    only the texts at the borders of the ranges are joined across.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    walked = checkpointed(ordered.mapInArrow(_walk, f"id long, {COMPARED}, part int, end string, text string"))
    first = walked.where("end = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    parts = first.select(F.col("next_part").alias("part"))  # one row per range
    after = F.lead("part").over(Window.orderBy("part"))
    around = F.min("part").over(Window.partitionBy())
    border = walked.where("end = 'last'").select("id", "part", "text")
    compare = F.arrow_udf(_compare_columns, f"struct<{COMPARED.replace(' ', ': ').replace(',: ', ', ')}>")
    joined = (
        border.join(parts.select("part", F.coalesce(after, around).alias("next_part")), "part")
        .join(first, "next_part")
        .select("id", compare("text", "following").alias("compared"))
        .select("id", "compared.*")
    )
    return walked.where("end is null").drop("part", "end", "text").union(joined).withColumnRenamed("id", id_col)


def neighbour_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return compare_neighbours(read_table(spark, data_dir, "documents"))
