"""Approximate statistics with stated error bounds, and sampled estimates.

Distinct counts use theta sketches, whose size is bounded per group, so a hot
group costs no more memory than a middling one.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
the result is always a value of the data, and its rank error is at most
``row_count / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.amounts import mean_half_up, sum_cents

# Size of the distinct-count sketches: 2^14 hashes, a relative error of about 0.8%.
SKETCH_LOG_ENTRIES = 14
# Rank accuracy of the quantile summaries (rank error <= n / accuracy).
QUANTILE_ACCURACY = 1000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], id_col: str = "id", *, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Exact row count and estimated distinct non-null ids per group, in one pass.

    A sketch holds up to ``2 ** log_entries`` hashes; a group with fewer
    distinct ids than that is counted exactly.
    """
    sketch = F.theta_sketch_agg(id_col, log_entries)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("approx_distinct_ids"),
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float] = (0.25, 0.5, 0.9, 0.99),
    names: Sequence[str] = ("p25", "p50", "p90", "p99"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select(*keys, "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_salary_stats(
    clean: DataFrame,
    fraction: float,
    seed: int,
    keys: Sequence[str] = ("country", "gender", "salary_tier"),
    amount: str = "salary",
) -> DataFrame:
    """Salary statistics per group estimated from a Bernoulli sample of rows.

    ``sampled_rows`` is the number of sampled rows in the group,
    ``estimated_count`` scales it by ``1 / fraction``; mean, maximum and
    minimum are those of the sampled rounded salaries.  Groups without a
    sampled row do not appear.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = clean.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            sum_cents(amount).alias("_cents"),
            F.max(amount).alias("max_salary"),
            F.min(amount).alias("min_salary"),
        )
        .select(
            *keys,
            "sampled_rows",
            F.round(F.col("sampled_rows") / F.lit(fraction)).cast("bigint").alias("estimated_count"),
            mean_half_up(F.col("_cents"), F.col("sampled_rows")).alias("avg_salary"),
            "max_salary",
            "min_salary",
        )
    )
