"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by a generalised pigeonhole rule.  The bits are cut
into parts, and each part gets its own threshold.  When the thresholds plus
one add up to the allowed distance plus one, two fingerprints within that
distance agree up to the threshold in at least one part, so it is enough to
look up each part's near values and verify what is found.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import LAST_ID, as_bytes, checkpointed, read_table
from partwise.operators.components import connected_components

SEED, BITS = 42, 64
#: Fingerprints with one value in a part, beyond which they are linked by shared neighbours instead of pairs.
CROWD = 1000


def fingerprint_of(data: bytes, shingle_words: int) -> int:
    """The majority of each bit over the hashes of all word shingles."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype="<u8")
    # Sums of up to 128 rows fit into bytes, which numpy adds fastest.
    bits = np.zeros((-(-n // 128) * 128, BITS), dtype=np.uint8)
    bits[:n] = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = bits.reshape(-1, 128, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a signed long; texts without words have 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(data, shingle_words) for data in as_bytes(texts)], pa.int64())

    return hashed(text)


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set."""

    def counted(batches):
        both = np.zeros((BITS, BITS + 1), dtype=np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both[:, :BITS] += np.rint(bits.T @ bits).astype(np.int64)
            both[0, BITS] += len(bits)
        at = np.flatnonzero(both)
        yield pa.record_batch([pa.array(at), pa.array(both.reshape(-1)[at])], names=["at", "n"])

    cells = prints.select("fp").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS + 1), dtype=np.int64)
    for at, n in cells.collect():  # at most 64 x 64 + 1 rows
        both.reshape(-1)[at] = n
    return int(both[0, BITS]), both[:, :BITS]


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Cut the bits into parts and give each a threshold, at the least cost.

    The bits are put in a row with correlated ones side by side, so that they
    fall into the same part.  A dynamic program over the row then chooses where
    to cut and which threshold each part gets.  The cost of a part is the rows
    that look up its values and the candidate pairs expected from them, where
    neighbouring bits count as correlated.
    """
    ones = np.diag(both) / max(n, 1)
    p11 = both / max(n, 1)
    p10, p01 = ones[:, None] - p11, ones[None, :] - p11
    p00 = 1 - p11 - p10 - p01
    same = p11**2 + p10**2 + p01**2 + p00**2  # two fingerprints agree in both bits
    agree = np.clip(ones**2 + (1 - ones) ** 2, 1e-9, 1)
    tie = np.abs(same - np.outer(agree, agree))
    row = [0]
    while len(row) < BITS:
        row.append(max(set(range(BITS)) - set(row), key=lambda bit: (tie[row[-1], bit], -bit)))
    need = distance + 1
    best = {(0, 0): (0.0, None)}
    for start in range(BITS):
        for have in range(need + 1):
            if (start, have) not in best:
                continue
            before = best[start, have][0]
            # chance[k, a]: k bits differ so far; a = 1 when the latest agrees
            chance = np.zeros((distance + 1, 2))
            for end in range(start + 1, BITS + 1):
                bit = row[end - 1]
                if end == start + 1:
                    chance[0, 1] = agree[bit]
                    if distance:
                        chance[1, 0] = 1 - agree[bit]
                else:
                    past, both_agree = row[end - 2], same[row[end - 2], bit]
                    stay = np.clip(both_agree / agree[past], 0, 1)
                    turn = np.clip((agree[bit] - both_agree) / max(1 - agree[past], 1e-9), 0, 1)
                    agreed = chance[:, 1] * stay + chance[:, 0] * turn
                    differs = chance.sum(axis=1) - agreed
                    chance = np.stack([np.concatenate([[0], differs[:-1]]), agreed], axis=1)
                near = chance.sum(axis=1).cumsum()
                for threshold in range(min(need - have, distance + 1)):
                    lookups = sum(comb(end - start, k) for k in range(threshold + 1))
                    cost = before + n * (1 + lookups) + 0.5 * n * n * near[threshold]
                    key = (end, have + threshold + 1)
                    if key not in best or cost < best[key][0]:
                        best[key] = (cost, (start, have))
    parts, key = [], (BITS, need)
    while best[key][1] is not None:
        start, have = best[key][1]
        parts.append((sorted(row[start : key[0]]), key[1] - have - 1))
        key = (start, have)
    return parts[::-1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits, most: int) -> Column:
    """Masks that flip up to ``most`` of the bits."""
    masks = [_signed(c) for k in range(most + 1) for c in combinations(bits, k)]
    return F.from_json(F.lit(str(masks)), "array<long>")


def links(prints: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits.

    ``prints`` has distinct values in ``fp``.  Every two of them that are near
    enough end up linked directly or through others that are as near to each
    other.  Where more than ``crowd`` share a value in a part, listing their
    pairs would grow with the square of the crowd.  They meet instead at every
    value a few flips away: two fingerprints are near exactly when some value
    is within half the distance of one and the rest of the other.
    """
    n, both = bit_agreement(prints)
    stored, asked = [], []
    for k, (bits, threshold) in enumerate(plan_parts(n, both, distance)):
        value = F.col("fp").bitwiseAND(F.lit(_signed(bits)))
        stored.append(prints.select(F.lit(k).alias("part"), value.alias("value"), F.col("fp").alias("a")))
        flip = F.explode(_flips(bits, threshold)).alias("flip")
        near = prints.select("fp", value.alias("own"), flip)
        asked.append(
            near.select(F.lit(k).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("value"), F.col("fp").alias("b"))
        )
    union = lambda frames: frames[0] if len(frames) == 1 else union([frames[0].union(frames[1]), *frames[2:]])
    stored, asked = union(stored), union(asked)
    crowded = checkpointed(stored.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value"))
    found = []
    if not crowded.isEmpty():
        crowd_prints = (
            asked.join(crowded, ["part", "value"], "left_semi").select(F.col("b").alias("fp"))
        ).distinct()
        stored = stored.join(crowded, ["part", "value"], "left_anti")
        found.append(_crowd_links(checkpointed(crowd_prints), distance))
    pairs = stored.join(asked, ["part", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )
    return union([pairs.select("a", "b"), *found])


def _crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    meet = lambda most: prints.select("fp", F.explode(_flips(range(BITS), most)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at")
    )
    hubs = meet(distance // 2).groupBy("at").agg(F.min("fp").alias("a"))
    return meet(distance - distance // 2).join(hubs, "at").select("a", F.col("fp").alias("b")).where("a != b").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, distance: int, crowd: int) -> DataFrame:
    """Each row's id, fingerprint, the root of its component and the smallest id there."""
    id_ = F.col(id_col).cast("long")
    hashed = checkpointed(
        docs.select(
            F.coalesce(id_, F.lit(LAST_ID)).alias("owner"),
            F.xxhash64(text_col).alias("version"),
            fingerprint(F.col(text_col), shingle_words).alias("fp"),
        )
    )
    prints = checkpointed(hashed.groupBy("fp").agg(F.min("owner").alias("owner")))
    roots = connected_components(links(prints.select("fp"), distance, crowd))
    rooted = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "owner", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("owner").alias("component"))
    return hashed.join(rooted.join(least, "root").select("fp", "root", "component"), "fp")


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    crowd: int = CROWD,
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Returns ``id_col``, ``fp`` (the fingerprint as a signed long) and
    ``component`` (the smallest id reachable over links of at most
    ``distance`` bits), one row per input row.  Texts without words, null ones
    too, share fingerprint 0.  Rows without an id take part, but name no
    component: one of such rows alone has none.  Other columns are ignored.
    """
    known = lambda name: F.when(F.col(name) != LAST_ID, F.col(name))
    grouped = _grouped(docs, id_col, text_col, shingle_words, distance, crowd)
    return grouped.select(known("owner").alias(id_col), "fp", known("component").alias("component"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    crowd: int = CROWD,
) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    Groups are those of ``near_duplicates``.  Rows without an id come last, and
    rows that repeat id and text count once.  All columns stay.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, distance, crowd)
    kept = (
        grouped.where(F.col("owner") == F.col("component"))
        .groupBy("root", "owner")
        .agg(F.min("version").alias("version"))
        .select("owner", "version")
        .distinct()
    )
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text_col).alias("version"),
        F.struct("*").alias("row"),
    )
    return rows.join(kept, ["owner", "version"]).dropDuplicates(["owner", "version"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
