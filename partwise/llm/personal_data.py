"""Find personal data: by patterns, and by a tagger that has learned their looks.

Patterns are exact but strict.  A character tagger adds what people write in
other ways: phone numbers without a plus sign, and addresses with "(at)".  It
learns from the spans found by pattern, rewritten in these ways.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import read_table
from partwise.llm.tagger import Tagger, classes_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Written for an @ to keep programs from finding an address.
AT = re.compile(r" ?[(\[]at[)\]] ?", re.IGNORECASE)
#: No kind of personal data does without a digit or an @, written out or not.
SIGN = re.compile(r"[0-9@]|[(\[][Aa][Tt][)\]]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile("[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters in a window of the tagger, and how far windows lie apart.
WINDOW, STRIDE = 96, 48
#: Windows tagged at once, about 3 kB each per character class and step.
WINDOWS_AT_ONCE = 1024


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans by pattern, leftmost and not overlapping within a kind.

    An address starts where its run of local characters starts; going back
    from each @ keeps long runs without one from being tried again and again.
    """
    found, taken = [], 0
    if not SIGN.search(text):
        return found
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            taken = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def is_plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be of its kind at all."""
    digits = digits_of(text)
    if kind == "email":
        name, _, host = AT.sub("@", text).partition("@")
        return bool(name) and "." in host.strip(".") and "@" not in host
    if kind == "ip":
        return text.count(".") == 3 and 4 <= len(digits) <= 12
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def rewritten(text: str, spans: list[Span], choose: random.Random) -> tuple[str, list[Span]]:
    """The text with about half of its addresses and phone numbers written in other ways, and the new spans."""
    parts, found, end, length = [], [], 0, 0
    for kind, start, stop in spans:
        if start < end:  # spans of different kinds can overlap
            continue
        span = text[start:stop]
        if kind == "email" and choose.random() < 0.5:
            span = span.replace("@", choose.choice([" (at) ", "(at)", " [at] ", "[at]"]))
        elif kind == "phone" and choose.random() < 0.5:
            span = choose.choice(["", "00"]) + span[1:]
        parts += [text[end:start], span]
        length += start - end
        found.append((kind, length, length + len(span)))
        length, end = length + len(span), stop
    return "".join([*parts, text[end:]]), found


def windows_of(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @."""
    starts = {k * STRIDE for m in SIGN.finditer(text) for k in (m.start() // STRIDE - 1, m.start() // STRIDE)}
    return sorted(s for s in starts if s >= 0)


def _window(classes: np.ndarray, start: int) -> np.ndarray:
    part = classes[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)))


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    Every place lies in two windows.  Spans found whole are counted over all
    windows of a text, and of overlapping ones the most often found, then the
    longest, stays.  A span that no window holds whole is joined from its
    parts, for which windows are followed as far as it goes.
    """
    places = [(n, start) for n, text in enumerate(texts) for start in windows_of(text)]
    votes: list[Counter] = [Counter() for _ in texts]
    parts: list[list[tuple[str, int, int, bool, bool]]] = [[] for _ in texts]
    classes = {n: classes_of(texts[n]) for n in {n for n, _ in places}}
    seen, at = set(places), 0
    while at < len(places):
        part = places[at : at + WINDOWS_AT_ONCE]
        at += len(part)
        tags = tagger.decode(np.stack([_window(classes[n], s) for n, s in part], axis=1))
        for k in np.flatnonzero(tags.any(axis=0)).tolist():
            n, offset = part[k]
            row = [*tags[:, k].tolist(), 0]
            start = None
            for i, tag in enumerate(row):
                if start is not None and tag != row[start] + row[start] % 2:
                    before, after = start == 0 and offset > 0, i == WINDOW and offset + WINDOW < len(texts[n])
                    span = KINDS[(row[start] - 1) // 2], offset + start, min(offset + i, len(texts[n]))
                    if before or after:
                        parts[n].append((*span, before, after))
                        further = {(n, offset - STRIDE)} if before else set()
                        further |= {(n, offset + STRIDE)} if after else set()
                        places += sorted(further - seen)
                        seen |= further
                    else:
                        votes[n][span] += 1
                    start = None
                if start is None and (tag % 2 or (tag and i == 0 and offset > 0)):
                    start = i
    return [_with_joined(_reconciled(v), p) for v, p in zip(votes, parts)]


def _with_joined(whole: list[Span], parts: list[tuple[str, int, int, bool, bool]]) -> list[Span]:
    """Add spans joined from parts of one kind that meet or overlap, where no whole span is."""
    joined: list[tuple[str, int, int, bool, bool]] = []
    for kind, start, end, before, after in sorted(parts):
        last = joined[-1] if joined else None
        if last and last[0] == kind and last[4] and before and start <= last[2]:
            joined[-1] = (kind, last[1], max(end, last[2]), last[3], after if end >= last[2] else last[4])
        else:
            joined.append((kind, start, end, before, after))
    added = Counter((kind, start, end) for kind, start, end, before, after in joined if not before and not after)
    free = [s for s in _reconciled(added) if all(s[2] <= start or end <= s[1] for _, start, end in whole)]
    return in_order(whole + free)


def _reconciled(votes: Counter) -> list[Span]:
    kept: list[Span] = []
    for span in sorted(votes, key=lambda s: (-votes[s], s[1] - s[2], s[1])):
        if all(span[2] <= start or end <= span[1] for _, start, end in kept):
            kept.append(span)
    return in_order(kept)


def train_tagger(examples: list[tuple[str, list[Span]]], *, max_windows: int = 3000, epochs: int = 8) -> Tagger:
    """Train on texts with labelled spans; tag 2k + 1 begins kind k, 2k + 2 goes on."""
    tagger, chars, tags = Tagger(2 * len(KINDS) + 1), [], []
    for text, spans in examples:
        classes, wanted = classes_of(text), np.zeros(len(text), dtype=np.int64)
        for kind, start, end in spans:
            wanted[start:end] = 2 * KINDS.index(kind) + 2
            wanted[start] -= 1
        for start in windows_of(text):
            chars.append(_window(classes, start))
            tags.append(_window(wanted, start))
    if chars:
        chosen = np.random.default_rng(1).permutation(len(chars))[:max_windows]
        tagger.train(np.stack(chars, axis=1)[:, chosen], np.stack(tags, axis=1)[:, chosen], epochs=epochs)
    return tagger


def train_on_documents(docs: DataFrame, *, text_col: str = "text", max_docs: int = 1500, max_chars: int = 20_000) -> Tagger | None:
    """Train on a bounded sample of the distinct texts that can hold personal data; None if there are none.

    About ``max_docs`` texts are used, chosen by a hash before any leaves its
    task.  A text longer than ``max_chars`` gives that many characters from
    its first digit or @ on.  Spans are labelled by pattern, and some are then
    written in other ways.
    """
    pattern, text = F.lit(SIGN.pattern), F.col(text_col)
    signed = docs.where(F.rlike(text, pattern)).select(F.xxhash64(text).alias("hash"), text.alias("text"))
    distinct = signed.agg(F.approx_count_distinct("hash")).first()[0]
    share = min(1.0, 1.1 * max_docs / max(distinct, 1))
    passage = F.substr("text", F.greatest(F.regexp_instr("text", pattern) - WINDOW, F.lit(1)), F.lit(max_chars))
    chosen = (
        signed.where(F.col("hash") <= min(int(share * 2**64) - 2**63, 2**63 - 1))
        .groupBy("hash")
        .agg(F.min(passage).alias("text"))
        .collect()
    )
    choose, texts = random.Random(1), [r["text"] for r in sorted(chosen)]
    return train_tagger([rewritten(t, pattern_spans(t), choose) for t in texts]) if texts else None


def find_personal_data(docs: DataFrame, tagger: Tagger | None, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal``, an array of (kind, start, end, tagged).

    Places are counted in characters, the end exclusive.  Spans by pattern are
    always there; a tagged one is added when it overlaps none of them and is
    plausible; without a tagger there are none.  A null or empty text has no
    spans.  An input column named ``personal`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def found(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        signed = [n for n, text in enumerate(texts) if SIGN.search(text)]
        rows: list[list[dict]] = [[] for _ in texts]
        spans = tagged_spans(model.value, [texts[n] for n in signed]) if model.value else [[] for _ in signed]
        for n, tagged in zip(signed, spans):
            base = pattern_spans(texts[n])
            added = [
                s
                for s in tagged
                if is_plausible(s[0], texts[n][s[1] : s[2]]) and all(s[2] <= b[1] or b[2] <= s[1] for b in base)
            ]
            extra = set(added)
            rows[n] = [{"kind": k, "start": a, "end": b, "tagged": (k, a, b) in extra} for k, a, b in in_order(base + added)]
        kind = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("tagged", pa.bool_())]
        return pa.array(rows, pa.list_(pa.struct(kind)))

    spans = F.arrow_udf(found, "array<struct<kind: string, start: long, end: long, tagged: boolean>>")
    return docs.withColumn("personal", spans(F.col(text_col)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by pattern, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_on_documents(docs)).drop("text")
    found = found.withColumn("base", F.filter("personal", lambda s: ~s["tagged"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("personal")).alias("spans")
    )
