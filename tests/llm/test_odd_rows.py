"""Every operator keeps odd rows and clashing columns, and accepts empty tables."""

from __future__ import annotations

import pytest

from partwise.llm import (
    bpe,
    bucket_digest,
    decontamination,
    line_dedup,
    ngram_filter,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    web_archive,
)

from .conftest import NAMES, ODD_TEXTS


def benchmark(docs):
    rows = [(1, "first text with its own words here"), (1, "first text with its own words here"), (None, "quite another one"), (2, None)]
    return docs.sparkSession.createDataFrame(rows, "item_id long, text string")


def labels(docs):
    rows = [(1, 1), (2, 0), (None, 1), (7, None), (7, 1), (99, 0)]
    return docs.sparkSession.createDataFrame(rows, "doc_id long, quality int")


def archive(docs, scratch_dir):
    web_archive.write_archive(docs, f"{scratch_dir}/archive", id_col="doc_id", url_col="source", payload_col="text")
    return web_archive.read_archive(docs.sparkSession, f"{scratch_dir}/archive")


OPERATORS = {
    "lines": lambda d, _: line_dedup.drop_repeated_lines(d),
    "shards": lambda d, _: sharding.pack_shards(d, 3),
    "personal": lambda d, _: personal_data.find_personal_data(d, personal_data.train_on_documents(d)),
    "tokens": lambda d, _: bpe.encode_documents(d, bpe.default_rank_file()),
    "quality": lambda d, _: quality_rules.score_quality(d, quality_rules.train_quality_rules(d, labels(d))),
    "neighbours": lambda d, _: bucket_digest.compare_neighbours(d),
    "language model": lambda d, _: ngram_filter.score_texts(d, ngram_filter.train_ngram_filter(d)),
    "archive": archive,
    "near duplicates": lambda d, _: simhash.near_duplicates(d),
    "benchmark": lambda d, _: decontamination.remove_test_items(d, benchmark(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_stay(odd_docs, scratch_dir, name):
    result = OPERATORS[name](odd_docs, scratch_dir)
    ids = [r[0] for r in result.collect()]
    assert sorted(ids, key=str) == sorted((i for i, _ in ODD_TEXTS), key=str)


@pytest.mark.parametrize("name", ["lines", "tokens", "quality", "personal", "benchmark"])
def test_other_columns_stay(odd_docs, scratch_dir, name):
    result = OPERATORS[name](odd_docs, scratch_dir)
    assert [c for c in NAMES if c not in result.columns] == []
    row = result.where("doc_id = 1").first()
    assert (row["owner"], row["version"], row["rest"], row["row"]) == ("a", None, "c", None)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(no_docs, scratch_dir, name):
    assert OPERATORS[name](no_docs, scratch_dir).collect() == []
