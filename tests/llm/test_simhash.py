from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from partwise.llm import simhash
from partwise.operators.components import connected_components

from .conftest import table


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for words in ("", "One", "one two", "a b c d e a b c", " x\ty \x0b z É w"):
        split = words.encode().lower().split()
        shingles = [b" ".join(split[i : i + 3]) for i in range(max(1, len(split) - 2))] if split else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(words.encode(), 3) % 2**64 == wanted


def roots(values, distance):
    """Components over all pairs."""
    root = dict(zip(values, values))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if a < b and ((a ^ b) % 2**64).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


@pytest.mark.parametrize("crowd", [1000, 3])
def test_links_join_exactly_the_near_fingerprints(spark, crowd):
    random.seed(8)
    values = {0}
    for _ in range(40):
        value = random.getrandbits(64)
        for _ in range(random.choice([1, 1, 2, 12])):
            values.add(value)
            for _ in range(random.randint(1, 4)):
                value ^= 1 << random.randrange(64)
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, crowd)
    found = {v: v for v in signed} | {r.node: r.root for r in connected_components(links).collect()}
    assert found == roots(signed, 3)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_thresholds_cover_the_distance(distance):
    random.seed(distance)
    bits = np.random.default_rng(1).random((500, 64)) < 0.5
    both = bits.T.astype(int) @ bits.astype(int)
    for n in (10, 10_000, 10**9):
        parts = simhash.plan_parts(n, both * max(1, n // 500), distance)
        assert sum(t + 1 for _, t in parts) == distance + 1
        assert sorted(b for bits, _ in parts for b in bits) == list(range(64))


def test_one_document_of_each_group_stays(spark):
    words = [f"word{k}" for k in range(400)]
    near = [*words[:-1], "other"]
    rows = [(5, " ".join(words)), (3, " ".join(words)), (3, " ".join(words)), (9, " ".join(near)), (1, "quite another text"), (None, ""), (8, None)]
    kept = simhash.drop_near_duplicates(table(spark, rows), distance=6)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]
