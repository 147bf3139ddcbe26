"""The QC report as one lazy plan over the archive.

`QcReport` wires the scans, the CNV and coverage tables, the sample report,
the rollups and the trends together. Each table is built once per report
object and shared by everything that uses it, so one Spark plan can feed all
outputs. Only the samples' files and coverage records are computed at once; all else waits until a table
is read or written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cnvwatch.config import (
    DEFAULT_COVERAGE_RULE,
    DEFAULT_LEGACY_RULE,
    DEFAULT_NAMING,
    DEFAULT_ROOT,
    CoverageRule,
    LegacyCoverageRule,
    NamingRules,
)
from cnvwatch.operators import coverage as cov
from cnvwatch.operators import cnv, report, rollups, trends
from cnvwatch.session import materialize, spread
from cnvwatch.sources import catalog
from cnvwatch.sources.archive import Archive


class QcReport:
    """Every table of the QC report for all cohorts and the runs named with `prefix`."""

    def __init__(
        self,
        archive: Archive,
        prefix: str = "",
        naming: NamingRules = DEFAULT_NAMING,
        coverage_rule: CoverageRule = DEFAULT_COVERAGE_RULE,
        legacy_rule: LegacyCoverageRule = DEFAULT_LEGACY_RULE,
        salt_buckets: int = 16,
        bed_counts: DataFrame | None = None,
    ) -> None:
        # Files of other runs are left out before their deliveries are compared.
        self.archive = archive.of_runs(prefix)
        self.prefix = prefix
        self.naming = naming
        self.coverage_rule = coverage_rule
        self.legacy_rule = legacy_rule
        self.salt_buckets = salt_buckets
        # Current call counts per BED file, when maintained outside the batch plan (by a stream).
        self.bed_counts = bed_counts

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT, **kw) -> QcReport:
        return cls(Archive.load(spark, data_dir, root), prefix, **kw)

    # ------------------------------------------------------------ catalog

    @cached_property
    def runs(self) -> DataFrame:
        return catalog.discover_runs(self.archive, self.prefix)

    @cached_property
    def samples(self) -> DataFrame:
        """Every sample folder, controls included."""
        return catalog.discover_samples(self.archive, self.prefix, self.naming)

    @cached_property
    def sample_files(self) -> DataFrame:
        """Non-control sample folders with their expected QC files."""
        return catalog.folder_contents(self.archive, catalog.exclude_controls(self.samples), self.naming).drop(
            "is_empty"
        )

    # ------------------------------------------------------------ CNV side

    @cached_property
    def cnv_samples(self) -> DataFrame:
        """One row per non-control sample folder: status, noise metrics, call count."""
        table = cnv.cnv_sample_table(self.sample_files, self.archive, bed_counts=self.bed_counts)
        return table.drop("sample_dir")

    @cached_property
    def cnv_calls(self) -> DataFrame:
        return cnv.read_cnv_calls(self.sample_files, self.archive, self.salt_buckets)

    # ------------------------------------------------------------ coverage side

    @cached_property
    def coverage_records(self) -> DataFrame:
        return cov.read_coverage(self.sample_files, self.archive)

    @cached_property
    def filled_coverage(self) -> DataFrame:
        # The CNV side starts from the same files as the coverage side; the listing is searched once.
        # Parsing costs time, not bytes, so the few bytes of the files' names are dealt to all tasks.
        self.sample_files = materialize(spread(self.sample_files, "sample_dir"))
        # Filling reads the records twice; they are parsed and written once.
        self.coverage_records = materialize(self.coverage_records)
        return cov.fill_coverage(self.coverage_records)

    @cached_property
    def graded_coverage(self) -> DataFrame:
        graded = cov.legacy_coverage_qc(cov.coverage_qc(self.filled_coverage, self.coverage_rule), self.legacy_rule)
        return cov.normalize_coverage_sample(graded, self.naming)

    @cached_property
    def coverage_stats(self) -> DataFrame:
        """Graded coverage table as written per run: document sample names kept."""
        cols = [c for c in cov.RECORD_COLUMNS if c != "file_path"] + ["coverage_qc"]
        return cov.coverage_qc(self.filled_coverage, self.coverage_rule).select(*cols)

    # ------------------------------------------------------------ report

    @cached_property
    def all_samples(self) -> DataFrame:
        graded = self.graded_coverage
        return report.sample_report(self.cnv_samples, graded, match="sample")

    @cached_property
    def all_samples_by_run(self) -> DataFrame:
        graded = self.graded_coverage
        return report.sample_report(self.cnv_samples, graded, match="run")

    @cached_property
    def clinical_samples(self) -> DataFrame:
        return report.clinical_samples(self.all_samples, self.naming)

    @cached_property
    def run_stats_all(self) -> DataFrame:
        return rollups.run_stats(self.all_samples, self.naming)

    @cached_property
    def run_stats_clinical(self) -> DataFrame:
        return rollups.run_stats(self.clinical_samples, self.naming)

    @cached_property
    def summary(self) -> DataFrame:
        return rollups.cohort_summary(report.coverage_passing_samples(self.clinical_samples))

    # ------------------------------------------------------------ trends

    @cached_property
    def trend_points(self) -> DataFrame:
        return trends.trend_points(self.run_stats_clinical)

    @cached_property
    def regression_fit(self) -> DataFrame:
        return trends.regression_fit(self.trend_points)

    def regression_band(self, n_boot: int = 1000, grid: int = 100, ci: float = 95.0, seed: int = 42) -> DataFrame:
        return trends.regression_band(self.trend_points, n_boot, grid, ci, seed)

    def datasets(self) -> dict[str, DataFrame]:
        """The seven report datasets by name."""
        return {
            "all_samples": self.all_samples,
            "clinical_samples": self.clinical_samples,
            "run_stats_all": self.run_stats_all,
            "run_stats_clinical": self.run_stats_clinical,
            "cohort_summary": self.summary,
            "regression_fit": self.regression_fit,
            "regression_band": self.regression_band(),
        }
