"""Jobs that keep QC tables current from the feeds read as streams or applied in batches.

The stream jobs process every delivery that has landed (trigger availableNow)
with checkpointed progress below the session's shared folder, then return the
maintained table; run again, they resume and apply only new deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnvwatch.config import DEFAULT_ROOT
from cnvwatch.operators import cnv, validation
from cnvwatch.plans.report import QcReport
from cnvwatch.session import job_dir
from cnvwatch.sources.archive import Archive
from cnvwatch.streaming import feeds, incremental


def stream_call_counts(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per-sample call counts kept current from BED lines read as a stream."""
    counts = feeds.stream_bed_call_counts(spark, data_dir)
    r = QcReport.load(spark, data_dir, root=root)
    return cnv.cnv_call_counts(r.sample_files, r.archive, bed_counts=counts)


def _streamed_archive(spark: SparkSession, data_dir: str, root: str, kinds: tuple[str, ...]) -> Archive:
    archive = Archive.load(spark, data_dir, root)
    bodies = feeds.stream_checked_bodies(spark, data_dir, kinds)
    replaced = {f"{kind}_files": table.select("file_path", "landed_at", "content") for kind, table in bodies.items()}
    return archive.with_feeds(**replaced)


def stream_cnv_samples(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The CNV sample table kept current from the status, metrics and BED feeds read as streams."""
    archive = _streamed_archive(spark, data_dir, root, ("status", "metrics"))
    return QcReport(archive, bed_counts=feeds.stream_bed_call_counts(spark, data_dir)).cnv_samples


def stream_validation_issues(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """File problems kept current from the status, metrics and coverage feeds read as streams.

    Bodies are checked once, when they arrive. Bad ones are kept in folders of
    their own (`bad=true`) until a clean delivery of the same path replaces them.
    """
    bodies = feeds.stream_checked_bodies(spark, data_dir)
    return validation.issue_rows(validation.checked_files(QcReport.load(spark, data_dir, root=root).sample_files, bodies))


def stream_run_failure_rates(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per-run clinical CNV failure rate kept current from all four feeds read as streams."""
    archive = _streamed_archive(spark, data_dir, root, ("status", "metrics", "coverage"))
    stats = QcReport(archive, bed_counts=feeds.stream_bed_call_counts(spark, data_dir)).run_stats_clinical
    return stats.select("platform", "panel", "run_id", "num_samples", "num_samples_passing_cnv_qc",
                        "cnv_failure_rate")


def upsert_cnv_samples(spark: SparkSession, data_dir: str, batches: int = 3, root: str = DEFAULT_ROOT) -> DataFrame:
    """The CNV sample table maintained by merging the feeds in `batches` batches."""
    base = Archive.load(spark, data_dir, root)
    state = job_dir(spark, "upsert_cnv_samples", data_dir, str(batches))
    listed = incremental.ListedFolders(base)
    table = None
    for batch in incremental.split_feeds(base, batches):
        table = incremental.upsert_cnv_samples(spark, base, batch, state, listed)
    return table


def incremental_run_stats(spark: SparkSession, data_dir: str, batches: int = 3, root: str = DEFAULT_ROOT) -> DataFrame:
    """Clinical run statistics maintained by applying the feeds in `batches` batches."""
    base = Archive.load(spark, data_dir, root)
    state = job_dir(spark, "incremental_run_stats", data_dir, str(batches))
    listed = incremental.ListedFolders(base)
    table = None
    for batch in incremental.split_feeds(base, batches):
        table = incremental.incremental_run_stats(spark, base, batch, state, listed)
    return table
