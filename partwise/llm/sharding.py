"""Pack documents into shards of near equal size, copies of a text together."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import checkpointed, number_within, read_table

#: Bytes that each record adds to its text in a shard.
RECORD_BYTES = 16
#: Size classes per doubling: a class is at most 1/1024 larger than its groups.
CLASS_BITS = 10
#: How far a group of copies may exceed a fair share of the bytes before it is split.
OVERFULL = 1.05


@dataclass
class _Node:
    key: tuple[int, int]
    weight: float
    left: _Node | None = None
    right: _Node | None = None


class BinTree:
    """Open bins in a balanced search tree (a treap) by remaining capacity."""

    def __init__(self, seed: int = 7):
        self._root: _Node | None = None
        self._random = random.Random(seed)

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low: _Node | None, high: _Node | None) -> _Node | None:
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high

    def add(self, remaining: int, number: int) -> None:
        low, high = self._split(self._root, (remaining, number))
        self._root = self._merge(self._merge(low, _Node((remaining, number), self._random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin that still has room for ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first.left:
            first = first.left
        _, rest = self._split(high, (first.key[0], first.key[1] + 1))
        self._root = self._merge(low, rest)
        return first.key


def best_fit_decreasing(classes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Best-fit-decreasing packing of ``(size, count)`` classes, largest first.

    After an item enters the tightest bin, that bin stays the tightest for the
    next item of the same size, so equal items are placed in runs.  Returns
    runs ``(size, first, end, bin)``, where first and end number the items of
    one size, and the number of bins opened.
    """
    tree, runs, bins = BinTree(), [], 0
    for size, count in sorted(classes, reverse=True):
        placed = 0
        while placed < count:
            found = tree.take_tightest(size)
            if found is None:
                found, bins = (capacity, bins), bins + 1
            remaining, number = found
            n = min(count - placed, max(1, remaining // size))
            runs.append((size, placed, placed + n, number))
            placed += n
            tree.add(max(0, remaining - n * size), number)
    return runs, bins


def smallest_capacity(classes: list[tuple[int, int]], shards: int, steps: int = 16) -> list[tuple[int, int, int, int]]:
    """The runs of the smallest capacity found at which ``shards`` bins suffice.

    Items larger than a fair share get bins of their own first, or they would
    set the size of all others.
    """
    rest, alone = dict(classes), []
    total = sum(size * count for size, count in classes)
    taken: Counter = Counter()
    while len(alone) < shards - 1 and rest and (size := max(rest)) * (shards - len(alone)) > total:
        alone.append((size, taken[size], taken[size] + 1, len(alone)))
        taken[size] += 1
        rest[size] -= 1
        total -= size
        if not rest[size]:
            del rest[size]
    if not rest:
        return alone
    left = shards - len(alone)
    low = max(-(-total // left), max(rest))
    high, best = low, None
    while best is None:
        runs, bins = best_fit_decreasing(list(rest.items()), high)
        if bins <= left:
            best = runs
        else:
            low, high = high, high + max(1, high // 64)
    for _ in range(steps):
        if high - low <= max(1, high // 20_000):
            break
        middle = (low + high) // 2
        runs, bins = best_fit_decreasing(list(rest.items()), middle)
        if bins <= left:
            best, high = runs, middle
        else:
            low = middle
    return alone + [(size, first + taken[size], end + taken[size], bin + len(alone)) for size, first, end, bin in best]


def pack_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard (0 to ``shards`` - 1) and a slot in it.

    Documents with equal texts form a group, and groups are packed whole by
    best-fit-decreasing at the smallest capacity at which the shards suffice.
    A document larger than a fair share has a shard to itself.  Only a group of
    copies that exceeds a fair share by more than ``OVERFULL`` is split, into
    parts of about half a shard.  The packing itself works on sizes: groups are counted by size
    class on the cluster, and at most about 1,024 classes per doubling of the
    size (a few ten thousand rows for any input) are packed by the caller's
    process.  Each group then finds its shard by its number within its class.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus a fixed record overhead),
    ``text_crc32``, ``shard`` and ``slot`` (0 upwards without gaps in each
    shard), one row per input row.  Null and empty texts are one group of
    empty texts; null ids and repeated rows are kept; other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        )
    )
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    limit = max(1, total // shards)
    # Fewer than `shards` groups can each exceed a whole shard.
    oversized = groups.where(F.col("bytes") > limit * OVERFULL).select(
        "digest", F.ceil(F.col("bytes") * 2 / limit).cast("int").alias("parts")
    )
    parted = (
        sized.join(F.broadcast(oversized), "digest", "left")
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).cast("int"))
        .drop("parts")
    )
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2("bytes")) - CLASS_BITS)).cast("long")
    units = (
        parted.groupBy("digest", "part")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("class", (F.ceil(F.col("bytes") / step) * step).cast("long"))
    )
    units = number_within(units, "class", ["digest", "part"], "number", cells=16)
    classes = [(r["class"], r["n"]) for r in units.groupBy("class").agg(F.count("*").alias("n")).collect()]
    runs = docs.sparkSession.createDataFrame(
        smallest_capacity(classes, shards), "class long, first long, end long, shard int"
    )
    # At most one run per class and one more per bin that fills up.
    placed = (
        units.join(F.broadcast(runs), "class")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
        .select("digest", "part", "shard")
    )
    packed = parted.join(placed, ["digest", "part"])
    return number_within(packed, "shard", ["id", "digest"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    packed = pack_shards(read_table(spark, data_dir, "documents"), 40)
    return packed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
