"""Data profiles and quality reports over person and staff records.

All reports are single-pass grouped aggregates (partial aggregation before
the shuffle), so a hot country or file costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.functions.text import canonical_text, landing_date, upper_full

# Reference SQL for DuckDB over the views ``people_raw`` and ``staff_monthly``.

GENDER_SPELLING_SQL = """
SELECT gender AS gender_raw, upper(gender) AS gender_clean, count(*) AS row_count
FROM people_raw GROUP BY gender
"""

COUNTRY_ROW_SHARES_SQL = """
SELECT country, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM people_raw
WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
GROUP BY country
ORDER BY row_count DESC, country ASC
"""

COUNTRY_VARIANT_SQL = """
WITH counts AS (
    SELECT country, lower(trim(country)) AS canonical, count(*) AS row_count
    FROM people_raw WHERE country IS NOT NULL GROUP BY country
), shared AS (
    SELECT canonical FROM counts WHERE canonical <> '' GROUP BY canonical HAVING count(*) >= 2
)
SELECT canonical, country, row_count FROM counts WHERE canonical IN (SELECT canonical FROM shared)
"""

LATE_ROWS_SQL = """
WITH dated AS (
    SELECT source_file, captured_at,
           try_strptime(regexp_extract(source_file, 'batch-([0-9]{8})', 1), '%Y%m%d')::DATE AS landing_date
    FROM people_raw
)
SELECT source_file, landing_date, count(*) AS row_count,
       CASE WHEN landing_date IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE captured_at < (landing_date - INTERVAL 1 DAY)::TIMESTAMPTZ) END AS late_rows
FROM dated GROUP BY source_file, landing_date
"""

DUPLICATE_ROWS_SQL = """
SELECT id, source_file, captured_at, count(*) AS copies
FROM people_raw
GROUP BY id, first_name, last_name, email, gender, ip_address, cc, country, birthdate,
         salary, title, comments, source_file, captured_at
HAVING count(*) > 1
"""

STAFF_TENURE_SQL = """
WITH months AS (
    SELECT DISTINCT id, year * 12 + month - 1 AS m FROM staff_monthly
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
)
SELECT id,
       CAST(min(m) // 12 AS INTEGER) AS first_year, CAST(min(m) % 12 + 1 AS INTEGER) AS first_month,
       CAST(max(m) // 12 AS INTEGER) AS last_year, CAST(max(m) % 12 + 1 AS INTEGER) AS last_month,
       count(*) AS months_on_staff,
       max(m) - min(m) + 1 - count(*) AS gap_months
FROM months GROUP BY id
"""

DISTINCT_STAFF_PER_MONTH_SQL = """
SELECT year, month, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM staff_monthly GROUP BY year, month
"""

MISSING_MONTHS_SQL = """
WITH valid AS (
    SELECT year * 12 + month - 1 AS m FROM staff_monthly
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
), every AS (
    SELECT unnest(range((SELECT min(m) FROM valid), (SELECT max(m) FROM valid) + 1)) AS m
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM every WHERE m NOT IN (SELECT m FROM valid)
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls and exact empty strings per column, from one aggregation pass.

    NaN is not null; whitespace-only text is not empty; non-text columns
    have no empty values.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"e_{f.name}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n_{f.name}").alias("null_count"),
            (F.col(f"e_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias(
                "empty_count"
            ),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "row_count", "e.null_count", "e.empty_count"
    )


def gender_spelling(df: DataFrame, column: str = "gender") -> DataFrame:
    """Each raw spelling with its cleaned (upper-cased) value and row count."""
    return (
        df.groupBy(F.col(column).alias("gender_raw"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("gender_raw", upper_full("gender_raw").alias("gender_clean"), "row_count")
    )


def row_shares(df: DataFrame, key: str = "country") -> DataFrame:
    """Rows per key and their share of all rows, largest first.

    The total comes from a window over the already aggregated keys, so only
    one row per key reaches the single ordering task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(key, "row_count", (F.col("row_count") / total).alias("share")).orderBy(
        F.col("row_count").desc(), F.col(key).asc_nulls_first()
    )


def spelling_variants(df: DataFrame, column: str = "country") -> DataFrame:
    """Raw values that share a canonical form (trimmed, lower-cased) with another value.

    Values are counted first, so the canonical grouping sees one row per
    distinct raw value.
    """
    counts = df.groupBy(F.col(column).alias("country")).agg(F.count(F.lit(1)).alias("row_count"))
    canon = counts.withColumn("canonical", canonical_text("country")).filter(
        F.col("canonical").isNotNull() & (F.col("canonical") != "")
    )
    shared = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("_variants")).filter("_variants >= 2")
    return canon.join(shared, "canonical", "left_semi").select("canonical", "country", "row_count")


def late_rows_by_file(
    df: DataFrame,
    file_col: str = "source_file",
    time_col: str = "captured_at",
    grace_days: int = 1,
) -> DataFrame:
    """Per landing file: its landing date and rows captured before the grace cut-off.

    The cut-off is 00:00 UTC of ``grace_days`` before the landing date; both
    sides are compared as UTC epoch seconds, independent of session time zone.
    """
    dated = df.withColumn("landing_date", landing_date(file_col))
    cutoff = (F.unix_date(F.col("landing_date")) - grace_days) * F.lit(86400)
    return dated.groupBy(file_col, "landing_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.when(
            F.first(F.col("landing_date").isNotNull()),
            F.count_if(F.unix_seconds(time_col) < cutoff),
        ).alias("late_rows"),
    )


def row_digest(df: DataFrame) -> Column:
    """A 256-bit digest of every column, equal for rows that grouping treats as equal.

    Values are written as text led by its length, so that no two rows run
    together alike; -0.0 becomes 0.0, and every NaN reads the same.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Rows are equal when every column is equal; null equals null and NaN
    equals NaN.  One pass groups digests of the rows, so long texts are not
    shuffled and copies are combined within each task first.
    """
    return (
        df.groupBy("id", "source_file", "captured_at", row_digest(df).alias("_digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("_digest")
    )


def distinct_per_group(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Rows and exact distinct ids per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(id_col).alias("distinct_ids"),
    )


def missing_months(df: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    """Calendar months between the first and last valid month that have no rows.

    Valid months have a non-null year and a month from 1 to 12.  The month
    range is generated from the observed bounds (a few hundred rows at most)
    and anti-joined with the distinct months present.
    """
    valid = df.filter(F.col(year).isNotNull() & F.col(month).between(1, 12)).select(
        (F.col(year) * 12 + F.col(month) - 1).alias("m")
    )
    present = valid.distinct()
    bounds = valid.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("m"))
    gaps = every.join(present, "m", "left_anti")
    return gaps.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("month"),
    )


def staff_tenure(df: DataFrame, id_col: str = "id", year: str = "year", month: str = "month") -> DataFrame:
    """Per employee: first and last snapshot month, months on staff and missing months between.

    Only valid months count (non-null year, month 1 to 12); a month
    repeated in several rows counts once.  One grouped aggregate with exact
    distinct months per id.
    """
    m = (F.col(year) * 12 + F.col(month) - 1).alias("_m")
    valid = df.filter(F.col(year).isNotNull() & F.col(month).between(1, 12)).select(id_col, m)
    agg = valid.groupBy(id_col).agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count_distinct("_m").alias("months_on_staff")
    )
    return agg.select(
        id_col,
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.pmod("_first", F.lit(12)) + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.pmod("_last", F.lit(12)) + 1).cast("int").alias("last_month"),
        "months_on_staff",
        (F.col("_last") - F.col("_first") + 1 - F.col("months_on_staff")).cast("bigint").alias("gap_months"),
    )
