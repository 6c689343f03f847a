"""Streaming ingest jobs over a folder of landing Parquet files.

Every job takes the landing folder, an optional file-name glob, an output
folder and a checkpoint folder.  ``run`` starts the query with an
``availableNow`` trigger: it processes every file present, in as many
micro-batches as ``max_files_per_trigger`` makes, and stops.  Running it
again later picks up only the files that arrived since.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from partwise.functions.amounts import mean_half_up, sum_cents
from partwise.operators.cleaning import clean_people, invalid_reason, quarantine_people
from partwise.operators.profiles import row_digest
from partwise.plans.people import create_current_table, merge_newest
from partwise.schemas import PEOPLE_RAW_SCHEMA, SALARY_STATS_KEYS, STAFF_SCHEMA
from partwise.streaming.sinks import read_appended, read_current, versioned_writer, write_batch, write_columns


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes its output and keeps its progress."""

    output: str
    checkpoint: str

    @property
    def columns(self) -> str:
        """An empty table with the columns of an appended output, there before its first row."""
        return f"{self.output.rstrip('/')}-columns"

    @staticmethod
    def under(root: str) -> "StreamPaths":
        return StreamPaths(posixpath.join(root, "output"), posixpath.join(root, "checkpoint"))


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = PEOPLE_RAW_SCHEMA,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 8 << 30,
) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, with a declared schema.

    ``glob`` names files in the folder, or tables that are folders of files
    themselves.  A micro-batch takes files of about ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        # A stream takes a single file only as the match of a pattern.
        pattern = glob if set(glob) & set("*?[{") else f"{glob[:-1]}[{glob[-1]}]"
        folder = f"{folder.rstrip('/')}/{pattern}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _append_files(df: DataFrame, paths: StreamPaths, name: str) -> None:
    write_columns(df, paths.columns)
    query = (
        df.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .option("compression", "snappy")
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def _update_batches(df: DataFrame, paths: StreamPaths, name: str) -> None:
    write_columns(df, paths.output)
    query = (
        df.writeStream.foreachBatch(versioned_writer(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("update")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


# --- appends ------------------------------------------------------------------------------


def clean_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Append every clean row of the stream to the output folder exactly once."""
    _append_files(clean_people(stream), paths, "clean_people")


def read_clean(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rows committed so far (the file sink's log decides what is visible)."""
    empty = read_appended(spark, paths.columns)
    try:
        return spark.read.schema(empty.schema).parquet(paths.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def distinct_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Append each distinct row once, however far apart its copies arrive.

    The state store of the checkpoint keeps a digest of 32 bytes for every
    distinct row seen, so copies in later batches or after a restart are
    recognised.
    """
    marked = stream.withColumn("_digest", F.unhex(row_digest(stream)))
    _append_files(marked.dropDuplicates(["_digest"]).drop("_digest"), paths, "distinct_rows")


def quarantine_stream(stream: DataFrame, clean: StreamPaths, quarantine_root: str) -> None:
    """Route each micro-batch: clean rows to one folder, failing rows with a reason to another.

    Both outputs of a batch go to folders named after the batch id and are
    replaced if the batch is replayed, so each row lands in exactly one
    sink exactly once.
    """

    def route(df: DataFrame, batch_id: int) -> None:
        tagged = df.withColumn("_reason", invalid_reason()).persist()
        try:
            write_batch(clean_people(tagged.filter(F.col("_reason").isNull()).drop("_reason")), clean.output, batch_id)
            write_batch(quarantine_people(tagged.filter(F.col("_reason").isNotNull()).drop("_reason")), quarantine_root, batch_id)
        finally:
            tagged.unpersist()

    write_columns(clean_people(stream), clean.output)
    write_columns(quarantine_people(stream), quarantine_root)
    query = (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", clean.checkpoint)
        .queryName("quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, root)


# --- stateful aggregates -------------------------------------------------------------------


def salary_stats_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Keep salary statistics per country, gender and tier; state holds exact cent sums."""
    agg = clean_people(stream).groupBy(*SALARY_STATS_KEYS).agg(
        F.count(F.lit(1)).alias("employee_count"),
        sum_cents("salary").alias("cents"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )
    _update_batches(agg, paths, "salary_stats")


def read_salary_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_current(spark, paths.output, SALARY_STATS_KEYS)
    return cur.select(
        *SALARY_STATS_KEYS,
        "employee_count",
        mean_half_up(F.col("cents"), F.col("employee_count")).alias("avg_salary"),
        "max_salary",
        "min_salary",
    )


def capture_day(ts: str = "captured_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_captures_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Rows per UTC capture day, grouped by event time; late rows still update their day.

    No watermark is set, so no row is ever dropped as late; the state is one
    counter per calendar day.
    """
    agg = stream.groupBy(capture_day().alias("capture_day")).agg(F.count(F.lit(1)).alias("row_count"))
    _update_batches(agg, paths, "daily_captures")


def read_daily_captures(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.output, ["capture_day"])


def monthly_headcount_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Staff rows per (year, month), updated after each batch."""
    agg = stream.groupBy("year", "month").agg(F.count(F.lit(1)).alias("cnt"))
    _update_batches(agg, paths, "monthly_headcount")


def read_monthly_headcount(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.output, ["year", "month"]).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def file_inventory_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Rows and capture-time range per landing file, as files arrive."""
    agg = stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )
    _update_batches(agg, paths, "file_inventory")


def read_file_inventory(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.output, ["source_file"])


def country_counts_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Clean rows per country, updated after each batch."""
    agg = clean_people(stream).groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))
    _update_batches(agg, paths, "country_counts")


def read_country_shares(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every country's rows and share of all clean rows so far."""
    total = F.sum("row_count").over(Window.partitionBy())
    return read_current(spark, paths.output, ["country"]).withColumn("share", F.col("row_count") / total)


# --- upsert ---------------------------------------------------------------------------------


def latest_by_id_stream(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each micro-batch into a current table keyed by id, newest version winning.

    The merge keeps a row only if no newer version exists, so a version
    arriving after a newer one never replaces it, and replaying a batch
    after a restart leaves the table unchanged.
    """
    create_current_table(spark, table)

    def merge(df: DataFrame, batch_id: int) -> None:
        merge_newest(df.sparkSession, df, table)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName("latest_by_id")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


STAFF_STREAM_SCHEMA = STAFF_SCHEMA
