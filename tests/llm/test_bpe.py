from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from partwise.llm.bpe import SPLIT_PATTERN, PrefixEncoding, Tokenizer, Vocabulary, default_rank_file, encode_documents

from .conftest import ODD_TEXTS, table


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_rank_file(), "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def public(vocabulary):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_encode_like_the_public_library(vocabulary, public):
    random.seed(1)
    letters = "ab \n\t\r\x0b\x1c\x85  'stréLL9½²Ⅷ漢!_-\0é́🙂"
    for _ in range(20_000):
        text = "".join(random.choice(letters) for _ in range(random.randint(0, 14)))
        assert vocabulary.encode(text).tolist() == public.encode_ordinary(text)


def test_edits_and_appends_give_the_table_of_the_new_text(vocabulary):
    random.seed(3)
    for _ in range(300):
        data = "".join(random.choice("etaoinshrdlu") for _ in range(120)).encode()
        edited = PrefixEncoding(vocabulary, data)
        at = random.randrange(len(data))
        redone = edited.replace(at, min(len(data), at + 3), b"xyz"[: random.randint(0, 3)])
        edited.append(b"ing")
        assert edited.last == PrefixEncoding(vocabulary, edited.data).last
        assert [vocabulary.tokens[t] for t in edited.tokens()] == vocabulary.merged(edited.data)
        assert redone <= 120


def test_documents_decode_to_their_texts(spark, public):
    encoded = encode_documents(table(spark, ODD_TEXTS), default_rank_file())
    again = Tokenizer(spark, default_rank_file()).decode(F.col("token_ids"))
    for text, ids, decoded, later in encoded.select("text", "token_ids", "decoded", again).collect():
        assert ids == public.encode_ordinary(text or "")
        assert bytes(decoded) == bytes(later) == (text or "").encode()
