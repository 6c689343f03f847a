"""Physical plans: filters and columns reach the Parquet scan, top-k stays a
per-task top-k, aggregation is partial before the shuffle, and no Python
code runs in the hot path."""

from __future__ import annotations

from partwise import runs
from partwise.plans import salary


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salary_stats_scan_is_pruned_and_filtered(spark, small_dir):
    stats = salary.compute_salary_stats(runs.people(spark, small_dir))
    plan = plan_of(stats)
    assert "PushedFilters: [IsNotNull(country), IsNotNull(salary)" in plan
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for column in ("country", "gender", "salary"):
        assert column in read_schema
    for column in ("comments", "email", "ip_address", "first_name"):
        assert column not in read_schema
    assert "partial_count" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_k_is_take_ordered(spark, small_dir):
    plan = plan_of(runs.top_salary_groups(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_profiles_stay_in_the_jvm(spark, small_dir):
    for job in (runs.null_profile_people, runs.country_variant_report, runs.late_rows_by_file,
                runs.duplicate_rows_report, runs.approx_salary_quantiles):
        plan = plan_of(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
