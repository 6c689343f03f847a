"""Drop lines that many documents share, such as licences and page furniture."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import LAST_ID, as_bytes, other_columns, read_table, with_text

def line_key(line: bytes) -> bytes:
    """What makes two lines the same: ASCII case and white space around them don't count."""
    return line.strip().lower()


def _long_lines(text: Column, min_length: int) -> Column:
    """Place and 128-bit hash of every line whose key has ``min_length`` characters."""

    @F.arrow_udf("array<struct<at: int, h1: long, h2: long>>")
    def hashed(texts: pa.Array) -> pa.Array:
        places, digests, ends = [], [], [0]
        for data in as_bytes(texts):
            for at, line in enumerate(data.split(b"\n")):
                key = line_key(line)
                if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                    places.append(at)
                    digests.append(xxhash.xxh3_128_digest(key))
            ends.append(len(places))
        h = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
        columns = [pa.array(places, pa.int32()), pa.array(h[:, 0].copy()), pa.array(h[:, 1].copy())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["at", "h1", "h2"]))

    return hashed(text)


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines at the given places, the others in their order."""
    n_lines, n_dropped, kept = [], [], []
    for text, places in zip(texts, dropped.to_pylist()):
        text = text.as_py() or ""
        n_lines.append(text.count("\n") + 1)
        n_dropped.append(len(places or ()))
        if places:
            gone = set(places)
            text = "\n".join([line for at, line in enumerate(text.split("\n")) if at not in gone])
        kept.append(text)
    columns = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_lines", "n_dropped", "text"])


def drop_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more, except in the first.

    Lines are compared by ``line_key``; keys under ``min_length`` characters
    never count as repeated.  The document with the smallest id keeps its
    lines, also those it repeats itself.

    Returns the columns of ``docs`` with the remaining lines as text, and
    ``n_lines`` (before) and ``n_dropped``; input columns of these two names
    are replaced.  A null text is one empty line.  Rows that repeat an id are
    one document.  Rows without an id count together as one document with the
    largest id.  An empty table gives an empty table.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"),
        other_columns(docs, text_col).alias("rest"),
    )
    lines = rows.select("owner", "version", F.inline(_long_lines(F.col("text"), min_length)))
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("owner").alias("n_docs"), F.min("owner").alias("first"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", F.col("h2").alias("other_h2"), "first")
    )
    # Joining on one hash and comparing the other makes Spark shuffle both
    # sides anew, so adaptive execution can split a line that is everywhere.
    dropped = (
        lines.join(repeated, "h1")
        .where((F.col("h2").bitwiseXOR(F.col("other_h2")) == 0) & (F.col("owner") != F.col("first")))
        .groupBy("owner", "version")
        .agg(F.collect_set("at").alias("dropped"))
    )
    without_lines = F.arrow_udf(_without_lines, "struct<n_lines: long, n_dropped: long, text: string>")
    cleaned = rows.join(dropped, ["owner", "version"], "left").select(
        "rest", without_lines("text", "dropped").alias("kept")
    )
    flat = cleaned.select("rest", "kept.*")
    return with_text(flat, docs.columns, text_col, "text", "rest", n_lines="n_lines", n_dropped="n_dropped")


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
