from __future__ import annotations

import corpus_pipeline
import pytest

from .conftest import NAMES

@pytest.fixture
def folder(spark, scratch_dir, odd_docs):
    odd_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, "second text, quite another one"), (None, None)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet"
    )
    return scratch_dir


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_accepts_odd_and_no_rows(spark, folder, odd_docs, no_docs, name, stage):
    kept = stage(spark, odd_docs, folder)
    if (name, stage) != corpus_pipeline.STAGES[-1]:
        assert kept.columns == odd_docs.columns
    names = [c for c in NAMES if c not in ("doc_id", "text", "n_chars")]
    assert {tuple(r[c] for c in names) for r in kept.collect()} <= {tuple(odd_docs.first()[c] for c in names)}
    assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in odd_docs.collect()}
    assert stage(spark, no_docs, folder).collect() == []


def test_stages_take_effect_one_after_the_other(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(r.round_trip for r in rows.values())
    assert 1 in rows and 2 in rows and rows[2].n_tokens < 8
    assert len([i for i in (3, 4, 5) if i in rows]) == 1
