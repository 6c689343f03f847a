from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from partwise.llm.piece_bpe import PieceTokenizer, PieceVocabulary, default_piece_model, encode_pieces

from .conftest import NAMES, ODD_TEXTS, table


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_piece_model(), "rb") as file:
        return PieceVocabulary(file.read())


@pytest.fixture(scope="module")
def public():
    return sentencepiece.SentencePieceProcessor(model_file=default_piece_model())


def test_random_texts_encode_and_decode_like_the_public_library(vocabulary, public):
    random.seed(1)
    letters = "ab  \n\t\r▁  'streé(){};//::--==\xa0漢字🙂\0é́.,0123"
    for _ in range(20_000):
        text = "".join(random.choice(letters) for _ in range(random.randint(0, 16)))
        ids = vocabulary.encode(text).tolist()
        assert ids == public.encode(text)
        assert vocabulary.decode(ids) == public.decode(ids)


def test_long_words_encode_like_the_public_library(vocabulary, public):
    random.seed(2)
    for _ in range(200):
        text = "".join(random.choice("etaoinshrdlu") for _ in range(500))
        assert vocabulary.encode(text).tolist() == public.encode(text)


def test_any_ids_decode_like_the_public_library(vocabulary, public):
    random.seed(3)
    for _ in range(5_000):
        ids = [random.randrange(random.choice((262, 32_000))) for _ in range(8)]
        assert vocabulary.decode(ids) == public.decode(ids)


def test_backtracking_gives_what_merging_gives(vocabulary):
    random.seed(4)
    for _ in range(2_000):
        text = "▁" + "".join(random.choice("aeinst▁") for _ in range(12))
        assert [vocabulary.pieces[n] for n in vocabulary.backtrack(text)] == vocabulary.merged(text)


def test_documents_decode_to_their_texts(spark, public):
    encoded = encode_pieces(table(spark, ODD_TEXTS), default_piece_model())
    assert [c for c in NAMES if c not in encoded.columns] == []
    again = PieceTokenizer(spark, default_piece_model()).decode(F.col("piece_ids"))
    rows = encoded.select("doc_id", "text", "piece_ids", "piece_text", again).collect()
    assert sorted((r[0] for r in rows), key=str) == sorted((i for i, _ in ODD_TEXTS), key=str)
    for _, text, ids, decoded, later in rows:
        assert ids == public.encode(text or "")
        assert decoded == later == (text or "")


def test_an_empty_table_stays_empty(spark):
    assert encode_pieces(table(spark, []), default_piece_model()).collect() == []
