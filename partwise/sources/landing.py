"""Landing files: reading them, describing their schema and checking them.

Schema reports come from the Parquet footers of all files (no data is scanned,
and Spark's tasks read and merge the footers); file counts
come from Spark's distributed file listing of the ``binaryFile`` source with
the content column pruned, so nothing is read but directory metadata.
"""

from __future__ import annotations

import posixpath
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.schemas import PEOPLE_RAW_SCHEMA

# Files whose footers are read at the same time.
FOOTERS_AT_ONCE = 16


def read_landing(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a landing Parquet file or folder; the schema comes from the footers unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str, bool]]:
    """(position, name, simple type, nullable) for each field, in order."""
    return [
        (i, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(schema.fields, start=1)
    ]


def merged_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema over all files at ``path``: a column found in any of them is there."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def file_schemas(spark: SparkSession, path: str) -> dict[str, T.StructType]:
    """The schema of each data file at ``path``, by the file's path.

    Spark reads the footers, several files at a time; no data is scanned.
    """
    files = [r["path"] for r in list_data_files(spark, path).select("path").collect()]

    def schema(file: str) -> T.StructType:
        alone = posixpath.basename(file) == posixpath.basename(path)
        reader = spark.read if alone else spark.read.option("basePath", path)
        return reader.parquet(file).schema

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(zip(files, pool.map(schema, files)))


def schema_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of the files at ``path``: position, name, type, nullability."""
    return spark.createDataFrame(
        schema_rows(merged_schema(spark, path)),
        "position int, column_name string, data_type string, nullable boolean",
    )


def compare_schema(found: T.StructType, expected: T.StructType) -> list[tuple]:
    """(column_name, expected_type, found_type, status) for every column found or expected.

    Expected columns come first in their order, then extra columns in file order.
    """
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    expected_types = {f.name: f.dataType.simpleString() for f in expected.fields}
    rows = []
    for name, etype in expected_types.items():
        ftype = found_types.get(name)
        if ftype is None:
            status = "missing"
        elif ftype == etype:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, etype, ftype, status))
    for name, ftype in found_types.items():
        if name not in expected_types:
            rows.append((name, None, ftype, "extra"))
    return rows


def differing_files(schemas: dict[str, T.StructType], expected: T.StructType) -> list[tuple]:
    """(file, column_name, expected_type, found_type, status) for every column that is not as expected."""
    return [
        (file, *row) for file, found in sorted(schemas.items()) for row in compare_schema(found, expected) if row[3] != "ok"
    ]


SCHEMA_STATUS = "column_name string, expected_type string, found_type string, status string"


def schema_by_file(spark: SparkSession, path: str, expected: T.StructType = PEOPLE_RAW_SCHEMA) -> DataFrame:
    """Which files at ``path`` lack an expected column, have it in another type, or have others."""
    rows = differing_files(file_schemas(spark, path), expected)
    return spark.createDataFrame(rows, f"file string, {SCHEMA_STATUS}")


def validate_landing_schema(
    spark: SparkSession,
    path: str,
    expected: T.StructType = PEOPLE_RAW_SCHEMA,
) -> DataFrame:
    """Compare the schema of every file at ``path`` with ``expected``, a row for each column.

    A column is only ``ok`` if it is so in all files; otherwise the row tells
    what is wrong in the first file where something is.
    """
    schemas = file_schemas(spark, path)
    merged = {row[0]: row for row in compare_schema(expected if schemas else T.StructType(), expected)}
    for _, *row in reversed(differing_files(schemas, expected)):
        merged[row[0]] = tuple(row)
    return spark.createDataFrame(list(merged.values()), SCHEMA_STATUS)


class SchemaMismatch(ValueError):
    """Raised when landing files do not have the expected schema."""


def require_schema(spark: SparkSession, path: str, expected: T.StructType = PEOPLE_RAW_SCHEMA) -> None:
    """Stop before loading when a column is missing, extra or of another type in any file."""
    bad = differing_files(file_schemas(spark, path), expected)
    if bad:
        raise SchemaMismatch(f"landing files differ from the expected schema: {bad[:20]}")


def list_data_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Data files under ``path`` (recursively) with their size and modification time.

    Hidden and bookkeeping files (names starting with ``.`` or ``_``) are
    skipped, as every Spark file source skips them.  A missing location
    raises ``AnalysisException``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Data files of one landing table: path from its parent folder on, size and time of change."""
    folder = posixpath.dirname(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path.rstrip("/"))).rstrip("/") + "/"
    start = F.instr("path", folder) + F.lit(len(folder))
    return list_data_files(spark, path).select(
        F.substr("path", start).alias("path"),
        F.col("length").alias("size_bytes"),
        F.date_trunc("second", "modificationTime").alias("modified_at"),
    )


def count_data_files(spark: SparkSession, path: str, glob: str | None = None) -> int:
    """Number of data files at ``path``; 0 when the location is missing or empty."""
    try:
        return list_data_files(spark, path, glob).count()
    except AnalysisException:
        return 0


def source_check(spark: SparkSession, path: str, glob: str | None = None, minimum: int = 1) -> DataFrame:
    """Preflight row: does the input a job really reads hold at least ``minimum`` data files?"""
    observed = count_data_files(spark, path, glob)
    return spark.createDataFrame(
        [("source_files", observed, minimum, observed >= minimum)],
        "check string, observed bigint, threshold bigint, passed boolean",
    )


def file_row_inventory(df: DataFrame, file_col: str = "source_file", time_col: str = "captured_at") -> DataFrame:
    """Rows and capture-time range per landing file named in the data."""
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_captured_at"),
        F.max(time_col).alias("last_captured_at"),
    )
