from __future__ import annotations

import random
import re

from partwise.llm.decontamination import ItemAutomaton, remove_test_items, words_of

from .conftest import table


def test_matches_equal_a_search_for_every_window():
    random.seed(5)
    for round_ in range(400):
        draw = lambda n: " ".join(random.choice("abc") for _ in range(n)).encode()
        items = [(str(k), draw(random.randint(0, 7))) for k in range(4)]
        text, window = draw(random.randint(0, 40)), 4
        hit, names, words = set(), set(), words_of(text)
        for name, item in items:
            own = words_of(item)
            size = min(window, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(name)
        found_hit, found_names = set(), set()
        for start, end, owners in ItemAutomaton(items, window).matches(words):
            found_hit |= set(range(start, end))
            found_names |= owners
        assert (found_hit, found_names) == (hit, names), round_


def test_passages_are_cut_and_the_rest_stays(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(5, f"{passage} eleven"), (12, "A Short item!"), (12, "A Short item!")], "item_id long, text string")
    docs = table(
        spark,
        [
            (1, f"Before, {passage.upper().replace(' ', ', ')}; after."),
            (2, passage.replace("ten", "10")),
            (3, "this is a short ITEM, isn't it"),
        ],
    )
    result = remove_test_items(docs, items).orderBy("doc_id")
    rows = result.select("text", "n_words", "n_hit", "items").collect()
    assert tuple(rows[0]) == ("Before, ; after.", 12, 10, ["5"])
    assert (rows[1]["n_hit"], rows[1]["items"]) == (0, [])
    assert re.sub(" +", " ", rows[2]["text"]) == "this is , isn't it" and rows[2]["items"] == ["12"]
