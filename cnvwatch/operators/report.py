"""The sample report: CNV rows joined to graded coverage records, and its standard slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_NAMING, NamingRules
from cnvwatch.functions.qc import dispersion_sum, is_clinical, is_cnv_pass

REPORT_COLUMNS = [
    "platform", "panel", "run_id", "sample",
    "x10", "x20", "x50", "x100", "mean_coverage",
    "exome_qc_old", "exome_qc_updated",
    "cnv_qc", "cnv_calls", "stdev", "mad", "iqr", "bivar", "mad_iqr_bivar_sum",
]


def sample_report(cnv_samples: DataFrame, graded: DataFrame, match: str = "sample") -> DataFrame:
    """Pair CNV rows with graded coverage records of the same cohort and sample.

    match='sample' ignores the coverage record's run, as the report always
    has: a sample with rows and coverage in k runs then gives k*k rows.
    match='run' pairs only records of the same run. Rows without a partner on
    either side are dropped; repeated pairs stay.
    """
    if match not in ("sample", "run"):
        raise ValueError("match must be 'sample' or 'run'")
    keys = ["platform", "panel", "sample"] + (["run_id"] if match == "run" else [])
    coverage = graded.select(
        "platform", "panel",
        *(["run_id"] if match == "run" else []),
        F.col("sample_key").alias("sample"),
        "x10", "x20", "x50", "x100", "mean_coverage",
        "exome_qc_old", F.col("coverage_qc").alias("exome_qc_updated"),
    )
    cnv = cnv_samples.select("platform", "panel", "run_id", "sample", "cnv_qc", "cnv_calls", "stdev", "mad", "iqr", "bivar")
    joined = cnv.join(coverage, keys)
    return joined.withColumn(
        "mad_iqr_bivar_sum", dispersion_sum(F.col("mad"), F.col("iqr"), F.col("bivar"))
    ).select(*REPORT_COLUMNS)


def clinical_samples(report: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Report rows of clinical samples: research accessions (containing 'RD') left out."""
    return report.where(is_clinical(F.col("sample"), naming))


def cnv_passing_samples(report: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Report rows whose CNV status is exactly 'PASS'."""
    return report.where(is_cnv_pass(F.col("cnv_qc"), naming))


def coverage_passing_samples(report: DataFrame) -> DataFrame:
    """Report rows passing the current coverage grade, whatever their CNV status."""
    return report.where(F.col("exome_qc_updated") == "PASS")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that `new` has more often than `old` ('added') and the other way round ('removed'), each as often as it does.

    Whole rows are compared, null equal to null. Taking the removed rows from
    `old` and adding the added ones gives `new`.
    """
    both = old.withColumn("more", F.lit(-1)).union(new.select(old.columns).withColumn("more", F.lit(1)))
    changed = both.groupBy(*old.columns).agg(F.sum("more").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return changed.select(change.alias("change"), *old.columns, F.explode(F.expr("sequence(1L, abs(more))")).alias("time")).drop("time")
