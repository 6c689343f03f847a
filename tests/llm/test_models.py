"""The trained operators, on held-out rows and against plain computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa

from partwise.llm import bucket_digest, ngram_filter, personal_data, quality_rules

from .conftest import table


def test_personal_data_patterns():
    # Addresses and numbers are made up for the test.
    places = {
        "x@y.z": [("email", 0, 5)],
        "a@b @c.d@e.f": [("email", 5, 12)],
        "to: a.b@c.d.": [("email", 4, 11)],
        "1.2.3.4.5": [("ip", 0, 7)],
        "300.1.1.1 or 0001.2.3.4": [("ip", 13, 23)],
        "4111 1111-1111 1111, 4111111111111112": [("card", 0, 19)],
        "9 4111111111111111": [],
        "+1 (555) 010-9999 +12": [("phone", 0, 17)],
    }
    assert {text: personal_data.pattern_spans(text) for text in places} == places
    assert personal_data.pattern_spans("") == personal_data.pattern_spans("no signs here") == []
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_patterns_match_their_definition_on_random_texts():
    def defined(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found += [("ip", *m.span())] if max(map(int, m[0].split("."))) <= 255 else []
        for kind, pattern, least, most in [("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)]:
            for m in re.finditer(pattern, text):
                digits = [int(d) for d in m[0] if d.isdigit()]
                doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
                if least <= len(digits) <= most and (kind == "phone" or sum(doubled) % 10 == 0):
                    found.append((kind, *m.span()))
        return personal_data.in_order(found)

    random.seed(9)
    for _ in range(20_000):
        text = "".join(random.choice("0123456789123456789..@@ab-+ ()%é") for _ in range(random.randint(0, 40)))
        assert personal_data.pattern_spans(text) == defined(text)


def test_the_tagger_finds_addresses_and_numbers_written_in_other_ways(spark):
    random.seed(10)
    # Made-up addresses and numbers.
    rows = []
    for i in range(500):
        words = ["".join(random.choice("etaoinshr") for _ in range(5)) for _ in range(30)]
        words[7] = f"{words[7]}.{i}@mail.example.com"
        words[19] = f"+1 ({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}"
        rows.append((i, " ".join(words)))
    docs = table(spark, [*rows[:400], (900, "no sign " * 10_000 + "then a@b.example")])
    tagger, choose, wanted, found = personal_data.train_on_documents(docs), random.Random(2), 0, 0
    for _, text in rows[400:]:
        changed, spans = personal_data.rewritten(text, personal_data.pattern_spans(text), choose)
        missed = set(spans) - set(personal_data.pattern_spans(changed))
        wanted += len(missed)
        found += len(missed & set(personal_data.tagged_spans(tagger, [changed])[0]))
    assert wanted > 50 and found > 0.8 * wanted
    assert personal_data.train_on_documents(table(spark, [(1, "no sign"), (2, None)])) is None


def test_the_tagger_finds_held_out_spans():
    random.seed(6)
    word = lambda: "".join(random.choice("etaoinshr") for _ in range(random.randint(2, 8)))
    number = lambda n: "".join(random.choice("0123456789") for _ in range(n))

    def example():
        # Made-up text with made-up addresses and numbers.
        parts, spans, at = [], [], 0
        for _ in range(60):
            kind = random.choice(["", "", "", "", "email", "card", "phone", "year"])
            made = {"email": f"{word()}.{number(2)}@mail.example.com", "card": number(16), "phone": f"+1 ({number(3)}) 555-{number(4)}", "year": number(4)}
            part = made.get(kind) or word()
            if kind in personal_data.KINDS:
                spans.append((kind, at, at + len(part)))
            parts.append(part)
            at += len(part) + 1
        return " ".join(parts), spans

    tagger = personal_data.train_tagger([example() for _ in range(60)], epochs=6)
    held_out = [example() for _ in range(20)]
    found = personal_data.tagged_spans(tagger, [text for text, _ in held_out])
    right = sum(len(set(f) & set(spans)) for f, (_, spans) in zip(found, held_out))
    assert right > 0.85 * sum(len(spans) for _, spans in held_out)
    assert right > 0.85 * sum(map(len, found))


def test_spans_longer_than_a_window_are_joined():
    class Runs:
        """Tags each run of the characters 1 and x as an address."""

        def decode(self, classes):
            inside = np.isin(classes, personal_data.classes_of("1x"))
            begins = inside & ~np.vstack([inside[:1], inside[:-1]])
            return np.where(begins, 1, np.where(inside, 2, 0))

    for length in (40, 60, 96, 150, 400):
        # Made-up text; only its first sign is a digit.
        text = "." * 70 + "1" + "x" * (length - 1) + "." * 130
        assert personal_data.tagged_spans(Runs(), [text]) == [[("email", 70, 70 + length)]]


def test_rules_as_columns_equal_rules_as_arrays(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.01/labels.parquet")
    rules = quality_rules.train_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    assert rules.rules and len(rules.describe()) == len(rules.rules)
    scored = quality_rules.score_quality(docs, rules).join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = scored.select("text", "quality", "score").collect()
    right = sum((score >= 0.5) == quality for _, quality, score in rows)
    assert right > 0.93 * len(rows)
    for text, _, score in rows[:40]:
        values = quality_rules.statistics_of(text.encode())
        total = rules.intercept + sum(
            w for w, limits in rules.rules if all((values[k] > bound) == above for k, above, bound in limits)
        )
        assert math.isclose(score, 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_word_frequencies_are_exact_and_the_filter_is_close(spark, monkeypatch):
    monkeypatch.setattr(ngram_filter, "TOKENS_AT_ONCE", 500)
    random.seed(7)
    words = [f"W{int(random.paretovariate(0.6)) % 900}" for _ in range(6000)]
    rows = [(k, " ".join(words[k * 20 : k * 20 + 20])) for k in range(300)] + [(900, "unseen Unseen"), (901, None)]
    docs = table(spark, rows)
    model = ngram_filter.train_ngram_filter(docs.where("doc_id < 250"))
    counts = Counter(w.lower() for w in words[:5000]) | {"": 250}
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    texts = dict(rows)
    follows = Counter()
    for _, text in rows[:250]:
        follows.update(pairwise(["", *text.lower().split(), ""]))
    level = lambda count: 1.4 * 2 ** math.floor(math.log2(count)) - 0.4 if count else 0
    right = 0
    for row in ngram_filter.score_texts(docs, model).collect():
        tokens = [*(texts[row.doc_id] or "").lower().split(), ""]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + distinct + 1)) for t in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        score = 0
        for before, token in pairwise(["", *tokens]):
            own, first = level(counts.get(token, 0)), level(counts.get(before, 0))
            together = min(level(follows[before, token]), own, first)
            score += math.log10((together + 20 * (own + 1) / (total + distinct + 1)) / (first + 20))
        right += math.isclose(row.score, score, rel_tol=1e-9)
        assert row.score < 0
    # The filter takes a few n-grams for more frequent ones.
    assert right > 0.7 * len(rows)
    pairs = Counter()
    for _, text in rows[:250]:
        tokens, _ = ngram_filter._tokens(pa.array([text]))
        pairs.update(ngram_filter._pairs(tokens).tolist())
    grams = np.array(list(pairs), dtype=np.uint64)
    ratio = filter_counts(model, grams) / np.array(list(pairs.values()))
    assert ratio.min() >= 0.5 and np.quantile(ratio, 0.95) <= 2


def test_scores_do_not_depend_on_the_number_of_segments(spark, monkeypatch):
    rows = [(k, f"common w{k % 7} w{k} end{k % 3}") for k in range(120)] + [(500, None), (501, "unseen")]
    docs = table(spark, rows)
    scores = {}
    for size in (16 << 20, 2):
        monkeypatch.setattr(ngram_filter, "SEGMENT_TEXT", size)
        model = ngram_filter.train_ngram_filter(docs.where("doc_id < 100"))
        scores[model.segment_bits] = {r.doc_id: r for r in ngram_filter.score_texts(docs, model).collect()}
        # Most segments get no n-gram, and so no row.
        assert model.segments.count() <= min(1 << model.segment_bits, 600)
    few, many = scores[6], scores[max(scores)]
    assert max(scores) >= 10 and few.keys() == many.keys() == {k for k, _ in rows}
    for k, row in few.items():
        assert (row.n_tokens, row.n_known) == (many[k].n_tokens, many[k].n_known)
        assert math.isclose(row.base_score, many[k].base_score, rel_tol=1e-12)
    assert sum(math.isclose(row.score, many[k].score, rel_tol=1e-9) for k, row in few.items()) > 0.8 * len(rows)


def filter_counts(model, pairs):
    """About how often each pair of words occurs, by the segments of the filter."""
    found, segments = np.zeros(len(pairs)), pairs >> np.uint64(64 - model.segment_bits)
    for row in model.segments.collect():
        own = segments == row.segment
        keys = ngram_filter._short(pairs[own], model.segment_bits).astype(np.uint64)
        found[own] = ngram_filter._middle(ngram_filter._levels_in(np.frombuffer(row.bits, dtype=np.uint8), keys))
    return found


def test_the_filter_grows_until_every_pair_is_in_it():
    # More distinct pairs in one segment than a share of a filter of 32 MiB could hold.
    n = 600_000
    pairs, counts = np.arange(n, dtype="<u4") * np.uint32(7001), np.ones(n, dtype="<u4")
    row = [0, b"", b"", ngram_filter._steps(pairs), counts.tobytes()]
    segment = ngram_filter._build(pa.table([[v] for v in row], names=ngram_filter._names(ngram_filter.COUNTED)))
    bits = np.frombuffer(segment.column("bits")[0].as_py(), dtype=np.uint8)
    assert (ngram_filter._levels_in(bits, pairs.astype(np.uint64)) >= 1).all()
    others = np.arange(n, dtype=np.uint64) * np.uint64(7001) + np.uint64(1)
    assert (ngram_filter._levels_in(bits, others) >= 1).mean() < 0.02


def test_neighbours_are_compared_in_order_of_ids(spark):
    random.seed(9)
    rows = [(k * 3, " ".join(random.choice(["stone", "river", "été", "cloud", "iron"]) for _ in range(random.randint(0, 40)))) for k in range(200)]
    shuffled = random.sample(rows, len(rows))
    result = {r.doc_id: r for r in bucket_digest.compare_neighbours(table(spark, shuffled).repartition(5)).collect()}
    for k, (doc_id, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row, own, other = result[doc_id], bucket_digest.digest(text.encode()), bucket_digest.digest(edited.encode())
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), own, other)
        assert row.near_edited == bucket_digest.likeness(own, other)
        assert row.near_next == bucket_digest.likeness(own, bucket_digest.digest(following.encode()))
        assert 0 <= row.near_next <= 1
