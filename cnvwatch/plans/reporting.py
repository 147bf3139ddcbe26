"""Jobs that return the report's tables and the views derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_ROOT
from cnvwatch.operators import monitoring, report, trends
from cnvwatch.operators.predictor import cnv_failure_predictor as train_and_score
from cnvwatch.plans.report import QcReport
from cnvwatch.sources.archive import Archive


def all_samples(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """The sample report: CNV rows paired with graded coverage records by cohort and sample."""
    return QcReport.load(spark, data_dir, prefix, root).all_samples


def all_samples_by_run(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """The sample report with coverage matched within the same run."""
    return QcReport.load(spark, data_dir, prefix, root).all_samples_by_run


def clinical_samples(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """The sample report without research samples."""
    return QcReport.load(spark, data_dir, prefix, root).clinical_samples


def cnv_passing_samples(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Report rows whose CNV status is exactly PASS."""
    return report.cnv_passing_samples(QcReport.load(spark, data_dir, prefix, root).all_samples)


def coverage_passing_samples(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Clinical report rows passing the current coverage grade."""
    return report.coverage_passing_samples(QcReport.load(spark, data_dir, prefix, root).clinical_samples)


def run_stats_all(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per-run rollup of all report rows."""
    return QcReport.load(spark, data_dir, prefix, root).run_stats_all


def run_stats_clinical(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per-run rollup of clinical report rows, with the CNV failure rate of each run."""
    return QcReport.load(spark, data_dir, prefix, root).run_stats_clinical


def cohort_summary(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """One Total row per cohort over clinical rows passing the coverage grade."""
    return QcReport.load(spark, data_dir, prefix, root).summary


def regression_fit(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Least-squares trends of run noise against failure rate and passing-sample call load."""
    return QcReport.load(spark, data_dir, prefix, root).regression_fit


def regression_band(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """95% bootstrap band around each trend on 100 even x steps."""
    return QcReport.load(spark, data_dir, prefix, root).regression_band()


def trimmed_regression_fit(spark: SparkSession, data_dir: str, prefix: str = "",
                           root: str = DEFAULT_ROOT) -> DataFrame:
    """Outlier-robust trend of run noise against failure rate, refitted until no large residual remains."""
    return trends.trimmed_regression_fit(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def report_changes(spark: SparkSession, data_dir: str, since: datetime | str = "2023-06-30", prefix: str = "",
                   root: str = DEFAULT_ROOT) -> DataFrame:
    """Rows that deliveries landed after `since` (UTC) added to the sample report or removed from it.

    A corrected result gives a removed and an added row, so a lab can find the
    results that it has issued and must correct.
    """
    archive = Archive.load(spark, data_dir, root)
    old, new = QcReport(archive.landed_by(since), prefix), QcReport(archive, prefix)
    return report.row_changes(old.all_samples, new.all_samples)


def report_as_of(spark: SparkSession, data_dir: str, as_of: datetime | str = "2023-06-30 00:00:00",
                 prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Clinical run statistics as they stood at `as_of` (UTC), from deliveries landed by then."""
    archive = Archive.load(spark, data_dir, root).landed_by(as_of)
    return QcReport(archive, prefix).run_stats_clinical


def runs_without_cnv_pass(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Runs in which no clinical sample passed CNV QC."""
    return monitoring.runs_without_cnv_pass(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def top_noisy_runs(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, the five runs with the highest clinical mean noise."""
    return monitoring.top_noisy_runs(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def approx_metric_quantiles(spark: SparkSession, data_dir: str, prefix: str = "",
                            root: str = DEFAULT_ROOT) -> DataFrame:
    """Per run, approximate 10th/50th/90th percentiles of mean coverage and of the noise sum."""
    return monitoring.approx_metric_quantiles(QcReport.load(spark, data_dir, prefix, root).all_samples)


def coverage_pass_rate_by_run(spark: SparkSession, data_dir: str, prefix: str = "",
                              root: str = DEFAULT_ROOT) -> DataFrame:
    """Per run, report rows passing the current and the older coverage grade and their disagreement."""
    return monitoring.coverage_pass_rate_by_run(QcReport.load(spark, data_dir, prefix, root).all_samples)


def coverage_pass_rate_drift(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, runs whose coverage pass rate drops against the preceding runs."""
    report = QcReport.load(spark, data_dir, prefix, root)
    return monitoring.coverage_pass_rate_drift(monitoring.coverage_pass_rate_by_run(report.all_samples_by_run))


def cnv_coverage_concordance(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, CNV status against coverage grade over the run-matched report."""
    return monitoring.cnv_coverage_concordance(QcReport.load(spark, data_dir, prefix, root).all_samples_by_run)


def instrument_failure_rates(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Clinical CNV failure rate per sequencing instrument."""
    return monitoring.instrument_failure_rates(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def monthly_cohort_trend(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Monthly clinical failure rate and mean noise per cohort."""
    return monitoring.monthly_cohort_trend(QcReport.load(spark, data_dir, prefix, root).clinical_samples)


def cohort_failure_rollup(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Clinical failure counts by cohort, platform, panel and overall."""
    return monitoring.cohort_failure_rollup(QcReport.load(spark, data_dir, prefix, root).clinical_samples)


def rolling_run_failure_rate(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, the clinical failure rate over each run and its four predecessors."""
    return monitoring.rolling_run_failure_rate(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def run_outliers(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Runs whose clinical noise or coverage lies beyond three standard deviations of their cohort."""
    return monitoring.run_outliers(QcReport.load(spark, data_dir, prefix, root).run_stats_clinical)


def metric_correlations(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, correlations of coverage metrics with the noise sum and call count."""
    return monitoring.metric_correlations(QcReport.load(spark, data_dir, prefix, root).all_samples)


def sample_latest_result(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort and accession, the run-matched report row of its latest run."""
    return monitoring.sample_latest_result(QcReport.load(spark, data_dir, prefix, root).all_samples_by_run)


def join_fanout_audit(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, rows the sample-only match adds over the run match."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return monitoring.join_fanout_audit(r.archive.layouts, r.all_samples, r.all_samples_by_run)


def report_dropouts(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """CNV rows and coverage records without a partner in the report's join."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return monitoring.report_dropouts(r.cnv_samples, r.graded_coverage)


def cnv_failure_predictor(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Probability of CNV QC failure predicted from coverage metrics, for every run-matched report row."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return train_and_score(r.cnv_samples, r.graded_coverage)
