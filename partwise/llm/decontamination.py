"""Find and remove passages of test items (benchmarks) in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import as_bytes, other_columns, read_table, with_text

#: Words are runs of digits, letters and anything beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: The same for UTF-8 bytes: A-Z lower-cased, every other separator a space.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Item words in one automaton, about 1 kB each in a worker.
WORDS_PER_AUTOMATON = 200_000


def words_of(data: bytes) -> list[bytes]:
    return data.translate(TO_WORDS).split()


class ItemAutomaton:
    """A suffix automaton of the words of many items.

    After each word of a document it knows the longest run of words ending
    there that occurs in an item.  A run of ``window`` words, or a whole item
    of fewer words, is a match.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.window, self.words = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[set[str | None]] = [set()]
        self.whole: dict[int, set[str | None]] = {}
        self.shortest = window
        sequences = []
        for name, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in words_of(text)]
            last = 0
            for word in ids:
                last = self._extend(last, word)
            if ids:
                sequences.append((name, ids))
                self.shortest = min(self.shortest, len(ids))
        for name, ids in sequences:
            state = 0
            for word in ids:
                state = self.next[state][word]
                above = state
                while above > 0 and name not in self.owners[above]:
                    self.owners[above].add(name)
                    above = self.link[above]
            if len(ids) < window:
                self.whole.setdefault(state, set()).add(name)

    def _state(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for the run that ``parent`` and ``word`` make, and no longer run."""
        found = self.next[parent][word]
        if self.length[found] == self.length[parent] + 1:
            return found
        copy = self._state(self.length[parent] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = copy
        while parent >= 0 and self.next[parent].get(word) == found:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, end, items) of every match, by its end."""
        ids = np.array([-1, *map(self.words.get, words, [-1] * len(words)), -1])
        # Unknown words reset the automaton, so only longer known runs matter.
        edges = np.flatnonzero(np.diff(ids >= 0))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                yield from self._run(ids[start + 1 : end + 1].tolist(), start)

    def _run(self, ids: list[int], offset: int) -> Iterator[tuple[int, int, set[str | None]]]:
        state = size = 0
        for at, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size < self.shortest:
                continue
            if size >= self.window:
                above = state
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                yield at - size, at, self.owners[above]
            above = state
            while self.whole and above > 0:
                if self.length[above] <= size and above in self.whole:
                    yield at - self.length[above], at, self.whole[above]
                above = self.link[above]


def _without(text: str, spans: list[tuple[int, int]]) -> tuple[int, str]:
    """The number of words in the spans, and the text without them."""
    hit = sorted({at for start, end in spans for at in range(start, end)})
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for n, word in enumerate(hit):
        if n == 0 or hit[n - 1] != word - 1:
            kept.append(text[at : places[word][0]])
        at = places[word][1]
    return len(hit), "".join([*kept, text[at:]])


def _cut(automata: list[Broadcast[ItemAutomaton]], text: Column) -> Column:
    """Number of words, words cut, ids of the items that match, and the text left where any word was cut.

    One function finds and cuts, so that a task needs a single Python worker.
    """

    @F.arrow_udf("struct<n_words: long, n_hit: long, items: array<string>, text: string>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for data in as_bytes(texts):
            words, spans, items = words_of(data), [], set()
            for automaton in automata:
                own = []
                for start, end, owners in automaton.value.matches(words):
                    items |= owners
                    while own and start <= own[-1][1]:
                        start = min(start, own.pop()[0])
                    own.append((start, end))
                spans += own
            n_hit, left = _without(data.decode(), spans) if spans else (0, None)
            rows.append({"n_words": len(words), "n_hit": n_hit, "items": sorted(items - {None}), "text": left})
        kind = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("text", pa.string())]
        return pa.array(rows, pa.struct(kind))

    return cut(text)


def remove_test_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Cut passages shared with test items out of the documents' texts.

    A passage is cut when it repeats ``window`` words of an item in a row (the
    length limit), or all of an item that has fewer words (full coverage).

    Returns the columns of ``docs`` with the cleaned text, and ``n_words``,
    ``n_hit`` (words cut) and ``items`` (ids of the items found, as strings in
    order, each once); input columns of these names are replaced.  Null and
    empty texts have no words; items without words match nothing, and an item
    without an id is cut but not listed.  Without items or documents nothing
    is cut.

    Items are read in blocks of bounded size, one automaton each, and the
    documents are read once.  The caller's process and every worker hold all
    automata, about 1 kB for each word of the items, so keep the items to a few
    million words.
    """
    named = items.select(F.col(item_id_col).cast("string"), F.coalesce(item_text_col, F.lit("")))
    blocks, held = [[]], 0
    for name, text in named.toLocalIterator():
        if held >= WORDS_PER_AUTOMATON:
            blocks, held = [*blocks, []], 0
        blocks[-1].append((name, text.encode()))
        held += len(words_of(blocks[-1][-1][1]))
    automata = [docs.sparkSession.sparkContext.broadcast(ItemAutomaton(b, window)) for b in blocks]
    rows = docs.select(F.col(text_col).alias("text"), other_columns(docs, text_col).alias("rest"))
    rows = rows.withColumn("cut", _cut(automata, F.col("text"))).select(
        "rest",
        "cut.n_words",
        "cut.n_hit",
        F.when(F.col("cut.n_hit") > 0, F.col("cut.text")).otherwise(F.col("text")).alias("cleaned"),
        "cut.items",
    )
    return with_text(rows, docs.columns, text_col, "cleaned", "rest", n_words="n_words", n_hit="n_hit", items="items")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and which items."""
    cleaned = remove_test_items(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
