"""Per-run and per-cohort rollups of the sample report.

Each rollup is a single `groupBy().agg()` with conditional aggregates, so
Spark computes partial aggregates map-side and shuffles one row per group
and task, whatever the size of the hottest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_NAMING, NamingRules
from cnvwatch.functions.qc import failure_rate, is_cnv_pass, round_half_even_2

# The report's numeric columns, averaged by every rollup in this order.
MEAN_COLUMNS = [
    "x10", "x20", "x50", "x100", "mean_coverage", "cnv_calls",
    "stdev", "mad", "iqr", "bivar", "mad_iqr_bivar_sum",
]
RUN_STATS_COLUMNS = [
    "platform", "panel", "run_id",
    "x10", "x20", "x50", "x100", "mean_coverage", "avg_cnv_calls",
    "stdev", "mad", "iqr", "bivar", "mad_iqr_bivar_sum",
    "num_samples", "num_samples_passing_cnv_qc", "avg_cnv_calls_in_passing_samples", "cnv_failure_rate",
]
SUMMARY_COLUMNS = ["platform", "panel", "group_name", *MEAN_COLUMNS, "num_samples_passing_exome_qc"]


def run_stats(report: DataFrame, naming: NamingRules = DEFAULT_NAMING, keys: list[str] | None = None) -> DataFrame:
    """One row per run having report rows: metric means, counts, passing-call mean, failure rate.

    Means skip NULLs; repeated rows count each time. The passing-call mean is
    rounded to 2 decimals half to even and is 0 when no row passes. Every
    NULL left at the end becomes 0, as with x100 of an all-deep run.
    """
    keys = keys or ["platform", "panel", "run_id"]
    passing = is_cnv_pass(F.col("cnv_qc"), naming)
    stats = report.groupBy(*keys).agg(
        *[F.avg(c).alias("avg_cnv_calls" if c == "cnv_calls" else c) for c in MEAN_COLUMNS],
        F.count(F.lit(1)).alias("num_samples"),
        F.count_if(passing).alias("num_samples_passing_cnv_qc"),
        F.avg(F.when(passing, F.col("cnv_calls"))).alias("passing_calls"),
    )
    means = RUN_STATS_COLUMNS[3:14]
    out = stats.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in means],
        "num_samples",
        "num_samples_passing_cnv_qc",
        F.coalesce(round_half_even_2(F.col("passing_calls")), F.lit(0.0)).alias("avg_cnv_calls_in_passing_samples"),
        F.coalesce(
            failure_rate(F.col("num_samples_passing_cnv_qc"), F.col("num_samples")), F.lit(0.0)
        ).alias("cnv_failure_rate"),
    )
    return out


def cohort_summary(coverage_passing: DataFrame) -> DataFrame:
    """One 'Total' row per cohort over coverage-passing clinical rows: means (NULL when no value) and count.

    A cohort without such rows has no row at all.
    """
    return coverage_passing.groupBy("platform", "panel").agg(
        *[F.avg(c).alias(c) for c in MEAN_COLUMNS],
        F.count(F.lit(1)).alias("num_samples_passing_exome_qc"),
    ).select("platform", "panel", F.lit("Total").alias("group_name"), *MEAN_COLUMNS, "num_samples_passing_exome_qc")
