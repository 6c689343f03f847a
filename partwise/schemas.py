"""Schemas of the HR landing data and the tables built from it."""

from pyspark.sql import types as T

# Person records as they land: every column nullable.
PEOPLE_RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

PEOPLE_COLUMNS = [f.name for f in PEOPLE_RAW_SCHEMA.fields]

# Columns removed from person records before they leave the landing zone.
SENSITIVE_COLUMNS = ["ip_address", "cc", "comments"]

# Monthly staff snapshots; year and month become partition keys.
STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

STAFF_COLUMNS = [f.name for f in STAFF_SCHEMA.fields]

# Salary statistics per (country, gender, salary_tier).
SALARY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("salary_tier", T.StringType()),
        T.StructField("employee_count", T.LongType()),
        T.StructField("avg_salary", T.DoubleType()),
        T.StructField("max_salary", T.DoubleType()),
        T.StructField("min_salary", T.DoubleType()),
    ]
)

SALARY_STATS_COLUMNS = [f.name for f in SALARY_STATS_SCHEMA.fields]
SALARY_STATS_KEYS = ["country", "gender", "salary_tier"]

CHECK_SCHEMA = "check string, observed bigint, threshold bigint, passed boolean"


def key_last(schema: T.StructType, key: str) -> T.StructType:
    """The schema with ``key`` moved to the end, as a partitioned table orders it."""
    return T.StructType([f for f in schema.fields if f.name != key] + [schema[key]])
