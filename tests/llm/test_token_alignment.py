from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from partwise.llm import token_alignment
from partwise.llm.token_alignment import align_documents, byte_alphabet, default_files

from .conftest import NAMES, ODD_TEXTS, table

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def public():
    """Tokens of both public libraries, each as its id and its bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    byte_file, piece_file = default_files()
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    alphabet = byte_alphabet()

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False)
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        return (
            [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
            [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces],
        )

    return tokens


def spans(tokens):
    end = 0
    for i, data in tokens:
        yield i, end, end + len(data)
        end += len(data)


def expected(texts, public):
    """The measures by comparing every token of one side with every token of the other."""
    links, counts, groups = [], Counter(), []
    for text in texts:
        a, b = public(text) if text else ([], [])
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            links.append([]), groups.append((0, 0, 0, None))
            continue
        spans_a, spans_b = list(spans(a)), list(spans(b))
        links.append([(i, j) for i, s, e in spans_a for j, t, f in spans_b if s < f and t < e])
        counts.update(links[-1])
        cuts = sorted({e for *_, e in spans_a} & {e for *_, e in spans_b})
        named = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= cut) for side in (spans_a, spans_b))
            for start, cut in zip([0, *cuts], cuts)
        ]
        groups.append((len(a), len(b), len(named), ";".join(named)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (a, b, n, len(own), text, sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))
        for own, (a, b, n, text) in zip(links, groups)
    ]


def random_texts():
    random.seed(8)
    letters = "ab   \n\t\r\x1c\xa0'streé(){};:-=漢🙂\0é́.,012"
    texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 40))) for _ in range(1500)]
    return [*texts, *texts[:200], "<|endoftext|> and <s>", "▁ stands for a space", " ", "   x", "a  ", "x" * 70 + " b"]


@pytest.mark.parametrize("sent", [token_alignment.SENT_PAIRS, 0])
def test_measures_match_a_comparison_of_all_tokens(spark, public, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    texts = random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = align_documents(docs, *default_files()).select("doc_id", *MEASURES).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == expected(texts, public)


def test_odd_rows_and_other_columns_stay(spark, public):
    rows = align_documents(table(spark, ODD_TEXTS), *default_files())
    assert [c for c in NAMES if c not in rows.columns] == []
    found = sorted((str(r["doc_id"]), r["text"] or "", *(r[m] for m in MEASURES)) for r in rows.fillna("", ["groups"]).collect())
    measures = expected([t for _, t in ODD_TEXTS], public)
    assert found == sorted((str(i), t or "", *m[:4], m[4] or "", *m[5:]) for (i, t), m in zip(ODD_TEXTS, measures))
    assert rows.where("doc_id = 1").first()["owner"] == "a"


def test_an_empty_table_stays_empty(spark):
    assert align_documents(table(spark, []), *default_files()).collect() == []
