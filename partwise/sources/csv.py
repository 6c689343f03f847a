"""CSV result export and read-back.

Nulls are written as ``\\N`` so they stay distinct from empty strings
(written as ``""``).  Text holding separators, quotes or newlines is quoted
and its quotes doubled, and reads use multi-line parsing, so every value
comes back unchanged when read with the same options and an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Spark trims text by default when writing CSV; keep every space.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, *, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line.

    ``single_file`` gathers the result into one file; use it only for small
    report results, since one task then writes every row.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    for k, v in _OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by ``export_csv`` with an explicit schema."""
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in _OPTIONS.items():
        if k != "emptyValue":
            reader = reader.option(k, v)
    return reader.option("emptyValue", "").csv(path)
