from __future__ import annotations

import random
from collections import Counter, defaultdict

from partwise.llm.sharding import best_fit_decreasing, pack_shards

from .conftest import table


def naive_best_fit(sizes, capacity):
    """One item after the other into the fullest bin with room."""
    bins = []
    for size in sorted(sizes, reverse=True):
        fits = [(left, k) for k, left in enumerate(bins) if left >= size]
        if fits:
            bins[min(fits)[1]] -= size
        else:
            bins.append(capacity - size)
    return sorted(bins)


def test_runs_pack_like_single_items():
    random.seed(4)
    for _ in range(50):
        sizes = [random.randint(1, 60) for _ in range(random.randint(1, 80))]
        runs, bins = best_fit_decreasing(list(Counter(sizes).items()), 100)
        left = [100] * bins
        for size, first, end, number in runs:
            left[number] -= size * (end - first)
        assert sorted(left) == naive_best_fit(sizes, 100)


def test_shards_are_near_equal_and_keep_copies_together(spark):
    random.seed(2)
    rows = [(i, "w" * random.randint(0, 900)) for i in range(1500)]
    packed = pack_shards(table(spark, rows), 7).collect()
    sizes, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for doc_id, size, _, shard, slot in packed:
        assert size == len(texts[doc_id]) + 16
        sizes[shard] += size
        slots[shard].append(slot)
        shard_of[texts[doc_id]].add(shard)
    assert set(sizes) == set(range(7))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "the same text") for i in range(600)] + [(600 + i, f"text number {i}") for i in range(600)]
    sizes = Counter()
    for row in pack_shards(table(spark, rows), 6).collect():
        sizes[row["shard"]] += row["size"]
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_a_large_document_has_a_shard_to_itself_and_the_others_stay_equal(spark):
    random.seed(3)
    rows = [(0, "w" * 30_000), (1, "x" * 20_000)] + [(i, f"{i} " + "y" * random.randint(50, 200)) for i in range(2, 800)]
    rows += [(900 + i, "z" * 1_000) for i in range(11)]  # copies that slightly exceed a fair share
    sizes, shard_of = Counter(), defaultdict(set)
    texts = dict(rows)
    for row in pack_shards(table(spark, rows), 14).collect():
        sizes[row["shard"]] += row["size"]
        shard_of[texts[row["doc_id"]]].add(row["shard"])
    assert set(sizes) == set(range(14))
    assert sizes[shard_of["w" * 30_000].pop()] == 30_016 and sizes[shard_of["x" * 20_000].pop()] == 20_016
    others = sorted(sizes.values())[:-2]
    assert others[-1] < 1.15 * others[0]
    assert len(shard_of["z" * 1_000]) == 1


def test_all_shards_of_a_small_corpus_are_used(spark, small_dir):
    packed = pack_shards(spark.read.parquet(f"{small_dir}/documents.parquet"), 40).collect()
    assert {row["shard"] for row in packed} == set(range(40))
