"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept, and its own
result is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.bpe import default_rank_file, encode_documents
from partwise.llm.common import other_columns, read_table
from partwise.llm.decontamination import remove_test_items
from partwise.llm.line_dedup import drop_repeated_lines
from partwise.llm.quality_rules import score_quality, train_quality_rules
from partwise.llm.simhash import drop_near_duplicates
from partwise.session import scratch_path


DOCUMENT = ("doc_id", "text")


def _applied(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of the ids and texts, with all other columns of ``docs`` beside it.

    These travel in one column, so that none is lost to a result of the same
    name.
    """
    apart = docs.select(*DOCUMENT, other_columns(docs, *DOCUMENT).alias("_others"))
    return operator(apart)


def _values(docs: DataFrame) -> dict[str, Column]:
    """Where a result of :func:`_applied` has the columns of ``docs``."""
    return {c: (F.col(c) if c in DOCUMENT else F.col(f"_others.`{c}`")).alias(c) for c in docs.columns}


def _with_new_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result of :func:`_applied`, with the length of the new text."""
    values = _values(docs)
    if "n_chars" in values:
        values["n_chars"] = F.length("text").cast("long").alias("n_chars")
    return changed.select(*values.values())


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, judged by the labelled ones.

    Null and empty texts are scored as empty ones, and equal texts alike; all
    columns keep their values.
    """
    rules = train_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    kept = _applied(docs, lambda d: score_quality(d, rules)).where("score >= 0.5")
    return kept.select(*_values(docs).values())


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave a line that several documents hold only in the first of them.

    Every row stays, repeated ones too, if only with an empty text; null texts
    become empty.  ``n_chars`` follows the text, and other columns keep their
    values.
    """
    return _with_new_text(_applied(docs, drop_repeated_lines), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and empty texts are near duplicates of each other.  Of repeated rows
    one stays, and all columns keep their values.
    """
    return drop_near_duplicates(docs)


def cut_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents.

    Every row stays, if only with an empty text.  ``n_chars`` follows the
    text, and other columns keep their values.
    """
    items = read_table(spark, sf_dir, "benchmark")
    return _with_new_text(_applied(docs, lambda d: remove_test_items(d, items)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text.

    Null and empty texts have no ids.  All other columns stay but for those
    named ``token_ids``, ``n_tokens`` and ``round_trip``, which the results
    replace.
    """
    encoded = _applied(docs, lambda d: encode_documents(d, default_rank_file()))
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    added = {"token_ids", "n_tokens", "round_trip", "text"}
    return encoded.select(
        *[value for c, value in _values(docs).items() if c not in added],
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        same.alias("round_trip"),
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_test_items),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs, path = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
