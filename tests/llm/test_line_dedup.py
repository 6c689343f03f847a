from __future__ import annotations

from collections import defaultdict

from partwise.llm.line_dedup import drop_repeated_lines

from .conftest import ODD_TEXTS, table


def expected(rows):
    """The rule, line by line."""
    last = 2**63 - 1
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})
    owners = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(last if i is None else i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = last if i is None else i
        kept = [x for x in lines if len(key(x)) < 10 or len(owners[key(x)]) < 2 or min(owners[key(x)]) == own]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_lines_stay_only_in_the_first_document(spark):
    rows = [
        *ODD_TEXTS,
        (20, "own line number one\nOWN LINE NUMBER ONE\nnine char"),
        (21, "  own line number one \nnine char\nown line number one"),
        (22, "ÉÉÉÉÉÉÉÉÉÉ\nléger détour"),
        (23, "éééééééééé\nLéGER DéTOUR\n\n"),
    ]
    result = drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, result.collect()), key=str) == expected(rows)
