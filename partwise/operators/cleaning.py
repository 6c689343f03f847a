"""Cleaning person records and setting invalid ones aside.

A record is usable when it names a country and carries a finite salary.
Cleaning keeps every usable row (repeats included), rounds the salary,
bands it into a tier, upper-cases gender and removes sensitive columns.
All of it is built-in column expressions, so the scan, filter and projection
fuse into one code-generated stage and the null filters reach the Parquet
reader as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.amounts import is_finite, round_half_up, to_amount
from partwise.functions.bands import SALARY_BOUNDS, SALARY_LABELS, band
from partwise.functions.text import upper_full
from partwise.schemas import SENSITIVE_COLUMNS

# Cleaned person records over the landing view ``people_raw``, for DuckDB.
# Rounding goes through each double's shortest decimal text, half away from zero.
CLEAN_PEOPLE_SQL = """
SELECT id, first_name, last_name, email, upper(gender) AS gender, country, birthdate,
       CAST(round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS salary,
       title, source_file, captured_at,
       CASE WHEN round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) < 50000 THEN 'Low'
            WHEN round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) < 100000 THEN 'Mid'
            ELSE 'High' END AS salary_tier
FROM people_raw
WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
"""

# Rows failing validation, with the first failing rule as reason.
QUARANTINE_SQL = """
SELECT *, CASE WHEN country IS NULL THEN 'missing_country'
               WHEN salary IS NULL THEN 'missing_salary'
               ELSE 'salary_not_finite' END AS reason
FROM people_raw
WHERE country IS NULL OR salary IS NULL OR NOT isfinite(salary)
"""

# Quarantine reasons, in the order the rules are tried.
MISSING_COUNTRY = "missing_country"
MISSING_SALARY = "missing_salary"
SALARY_NOT_FINITE = "salary_not_finite"


def require_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which every named column is not null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def valid_person(country: str = "country", salary: str = "salary") -> Column:
    """The condition a person record must meet to be cleaned."""
    amount = to_amount(salary)
    return F.col(country).isNotNull() & F.col(salary).isNotNull() & is_finite(amount)


def invalid_reason(country: str = "country", salary: str = "salary") -> Column:
    """Why a record fails validation (the first failing rule), or null."""
    amount = to_amount(salary)
    return (
        F.when(F.col(country).isNull(), F.lit(MISSING_COUNTRY))
        .when(F.col(salary).isNull(), F.lit(MISSING_SALARY))
        .when(~is_finite(amount), F.lit(SALARY_NOT_FINITE))
    )


def clean_people(
    df: DataFrame,
    *,
    bounds: Sequence[float] = SALARY_BOUNDS,
    labels: Sequence[str] = SALARY_LABELS,
    drop: Sequence[str] = SENSITIVE_COLUMNS,
) -> DataFrame:
    """Clean raw person records.

    Drops rows lacking a country or a finite salary, rounds salary half away
    from zero to two places, adds ``salary_tier`` from the rounded salary,
    upper-cases ``gender`` and removes the sensitive columns.  Country is kept
    exactly as written; nothing is deduplicated.
    """
    rounded = round_half_up(to_amount("salary"), 2)
    return (
        df.filter(valid_person())
        .withColumns(
            {
                "salary": rounded,
                "gender": upper_full("gender"),
            }
        )
        .withColumn("salary_tier", band("salary", bounds, labels))
        .drop(*[c for c in drop if c in df.columns])
    )


def quarantine_people(df: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with a ``reason`` column."""
    return df.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
