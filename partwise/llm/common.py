"""Small pieces shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import partwise
from partwise.session import checkpoint_root

#: Spark's limit on the bytes of rows that go to a Python worker at once.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
#: Stands for a missing id where ids are compared: the largest of all.
LAST_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of files) of a corpus folder.

    Python workers get this package's location, so that a job also runs from a
    plain source folder that only the caller has on its path.
    """
    package = os.path.dirname(os.path.abspath(partwise.__file__))
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(package))
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Let texts travel to Python workers in batches of a few megabytes.

    Spark fills batches of up to 64 MB, and an executor holds several copies of
    each.  A size that the session has set itself stays.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Unlike a cache or a local checkpoint, the files survive lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def other_columns(df: DataFrame, *used: str) -> Column:
    """Every column but ``used`` as one struct, so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return F.struct(*(rest or [F.lit(0).alias("none")]))


def with_text(rows: DataFrame, columns: Sequence[str], text_col: str, text: str, packed: str, **added: str) -> DataFrame:
    """Undo ``other_columns``: the original columns in order, with a new text.

    ``added`` maps further output names to columns of ``rows``; an input
    column of the same name gives way to them.
    """
    kept = [
        F.col(text).alias(c) if c == text_col else F.col(f"{packed}.`{c}`").alias(c) for c in columns if c not in added
    ]
    return rows.select(*kept, *(F.col(c).alias(name) for name, c in added.items()))


def number_within(rows: DataFrame, group: str, order: Sequence[str], name: str, cells: int = 256) -> DataFrame:
    """Add ``name``: a number from 0 without gaps inside each ``group``.

    A window over a whole group would put a hot group into one task.  Rows are
    numbered inside small cells (a hash of the order columns) instead, and a
    sum over the cell sizes gives each cell its first number.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    sizes = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_cell")) - F.col("_size")
    starts = sizes.select(group, "_cell", before.alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, [group, "_cell"])
        .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_cell", "_inside", "_start")
    )


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a task holds results for few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null gives no bytes."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""
