"""Incremental maintenance of the CNV sample table and the clinical run statistics.

Deliveries are applied in batches of any size and order. Each batch is first
merged into state tables that hold the current body of every path (for BED
files, a bitmap of every delivery's call lines); merging is
idempotent, so a replayed or reordered batch changes nothing. Then only the
sample folders (or runs) the batch touches are recomputed and swapped into the
stored table. All tables are cut into buckets, and a batch rewrites only those that
hold its rows. A batch is known by the deliveries it holds, and applied batches
are logged, so a restart skips what was done and nothing else.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.functions.text import parent_dir
from cnvwatch.operators import cnv
from cnvwatch.operators.coverage import graded_coverage, normalize_coverage_sample, read_coverage
from cnvwatch.operators.report import clinical_samples, sample_report
from cnvwatch.operators.rollups import RUN_STATS_COLUMNS, run_stats
from cnvwatch.plans.report import QcReport
from cnvwatch.session import list_names, materialize, spread
from cnvwatch.sources.archive import BODY_FEED_SCHEMA, Archive
from cnvwatch.sources.landing import current_bodies
from cnvwatch.streaming.buckets import BucketedTable
from cnvwatch.streaming.feeds import CallCounts

CNV_TABLE_SCHEMA = ("platform string, panel string, run_id string, sample string, cnv_qc string, stdev double, "
                    "mad double, iqr double, bivar double, cnv_calls bigint, last_landed_at timestamp")
RUN_STATS_SCHEMA = ", ".join(
    f"{c} {'string' if c in ('platform', 'panel', 'run_id') else 'bigint' if c.startswith('num_') else 'double'}"
    for c in RUN_STATS_COLUMNS
)
SAMPLE_KEY = ["platform", "panel", "run_id", "sample"]
RUN_KEY = SAMPLE_KEY[:3]
BODY_FEEDS = ("status_files", "metrics_files", "coverage_files")


class DeliveryState:
    """Current bodies and BED call counts merged from every applied batch, under `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.bodies = {t: BucketedTable(spark, f"{self.dir}/{t}", BODY_FEED_SCHEMA, ["file_path"]) for t in BODY_FEEDS}
        self.calls = CallCounts(spark, f"{self.dir}/bed_calls")

    def applied(self) -> set[str]:
        return {n[len("batch="):] for n in list_names(self.spark, f"{self.dir}/applied") if n.startswith("batch=")}

    def mark_applied(self, batch_id: str) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(
            f"{self.dir}/applied/batch={batch_id}")

    def merge(self, batch: dict[str, DataFrame], files: dict[str, DataFrame], version: int) -> None:
        """Merge the deliveries of a batch, whose `delivered_files` are given."""
        for table in BODY_FEEDS:
            if table in batch:
                new = batch[table].select("file_path", "landed_at", "content")
                self.bodies[table].merge(new, version, lambda stored, more: current_bodies(stored.unionByName(more)), files[table])
        if "bed_lines" in batch:
            self.calls.merge(batch["bed_lines"], version, files["bed_lines"])

    def archive(self, base: Archive) -> Archive:
        """`base` with its body feeds replaced by the current bodies."""
        return base.with_feeds(**{t: self.bodies[t].read() for t in BODY_FEEDS})


class ListedFolders:
    """The sample folders of an archive's listing; it is searched when a batch first needs them."""

    def __init__(self, base: Archive) -> None:
        self.base = base

    @cached_property
    def files(self) -> DataFrame:
        """Non-control sample folders with their expected QC files, dealt to all tasks as parsing takes time, not bytes."""
        return materialize(spread(QcReport(self.base).sample_files, "sample_dir"))


def delivered_files(batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The files of each feed of a batch, with the number of their rows and two sums over these, whatever their order.

    They tell which batch it is and what it touches, so that its rows are read only here and when they are merged.
    """
    files = {}
    for table, df in batch.items():
        body = ["line_no", "line"] if table == "bed_lines" else ["content"]
        row = F.xxhash64("file_path", "landed_at", *body)
        sums = [F.count("*").alias("n"), F.bit_xor(row).alias("mix"), F.sum(F.pmod(row, F.lit(1 << 31))).alias("total")]
        files[table] = materialize(df.groupBy("file_path").agg(*sums))
    return files


def touched_folders(files: dict[str, DataFrame]) -> DataFrame:
    """Sample folders holding a delivered file."""
    paths = None
    for df in files.values():
        p = df.select("file_path")
        paths = p if paths is None else paths.unionByName(p)
    return paths.select(parent_dir(F.col("file_path")).alias("sample_dir")).distinct()


def batch_identity(files: dict[str, DataFrame]) -> str:
    """An id for the deliveries of a batch, from its `delivered_files`."""
    parts = []
    for table, df in sorted(files.items()):
        n, mix, total = df.agg(F.coalesce(F.sum("n"), F.lit(0)), F.bit_xor("mix"), F.sum("total")).first()
        parts.append(f"{table}:{n}:{mix}:{total}")
    return hashlib.sha256(";".join(parts).encode()).hexdigest()[:32]


def upsert_cnv_samples(
    spark: SparkSession, base: Archive, batch: dict[str, DataFrame], state_dir: str, listed: ListedFolders | None = None,
) -> DataFrame:
    """Apply one batch of deliveries and return the maintained CNV sample table.

    `base` supplies the listing and the layouts; its feeds are ignored. `listed` is
    as in `incremental_run_stats`.
    """
    state = DeliveryState(spark, state_dir)
    table = BucketedTable(spark, f"{state_dir}/cnv_samples", CNV_TABLE_SCHEMA, SAMPLE_KEY)
    files = delivered_files(batch)
    batch_id = batch_identity(files)
    if batch_id in state.applied():
        return table.read()
    version = table.next_version()
    # Coverage files belong to sample folders, but the table shows nothing of what they hold.
    state.merge({name: feed for name, feed in batch.items() if name != "coverage_files"}, files, version)
    report = QcReport(state.archive(base), bed_counts=state.calls.current())
    folders = (listed or ListedFolders(base)).files
    if version:
        folders = folders.join(touched_folders(files), "sample_dir", "left_semi")
    fresh = cnv.cnv_sample_table(folders, report.archive, with_landed=True, bed_counts=report.bed_counts).drop("sample_dir")
    table.merge(materialize(fresh), version, lambda stored, new: stored.join(new, SAMPLE_KEY, "left_anti").unionByName(new))
    state.mark_applied(batch_id)
    return table.read()


def incremental_run_stats(
    spark: SparkSession, base: Archive, batch: dict[str, DataFrame], state_dir: str, listed: ListedFolders | None = None,
) -> DataFrame:
    """Apply one batch of deliveries and return the maintained clinical run statistics.

    Only runs touched by the batch are recomputed: runs of folders holding a
    delivered file and, as coverage pairs by sample within a cohort, every run of
    the cohort with a sample that these runs' coverage records name, before or
    after the batch. (One record can change how its whole run is filled up.)
    `listed`, made from `base` and given with every batch, has the listing searched
    once for all of them.
    """
    state = DeliveryState(spark, state_dir)
    table = BucketedTable(spark, f"{state_dir}/run_stats_clinical", RUN_STATS_SCHEMA, RUN_KEY, buckets=8)
    files = delivered_files(batch)
    batch_id = batch_identity(files)
    if batch_id in state.applied():
        return table.read()
    version = table.next_version()
    state.merge(batch, files, version)
    report = QcReport(state.archive(base), bed_counts=state.calls.current())
    report.sample_files = folders = (listed or ListedFolders(base)).files
    # Filling reads the records twice; they are parsed and written once.
    graded = graded_coverage(materialize(report.coverage_records), report.coverage_rule, report.legacy_rule, report.naming)
    touched = folders.join(touched_folders(files), "sample_dir", "left_semi")
    runs = touched.select(*RUN_KEY).distinct()
    if version and "coverage_files" in batch:
        # Files that the batch doesn't hold have the same records before and after.
        replaced = state.bodies["coverage_files"].read(version).join(files["coverage_files"], "file_path", "left_semi")
        known = normalize_coverage_sample(read_coverage(folders, base.with_feeds(coverage_files=replaced)), report.naming)
        names = [*RUN_KEY, F.col("sample_key").alias("sample")]
        named = known.select(*names).unionByName(graded.select(*names)).join(runs, RUN_KEY, "left_semi")
        runs = runs.unionByName(folders.join(named, ["platform", "panel", "sample"], "left_semi").select(*RUN_KEY)).distinct()
    if not version:
        runs = folders.select(*RUN_KEY).distinct()
    runs = materialize(runs)
    cnv_rows = report.cnv_samples.join(runs, RUN_KEY, "left_semi")
    fresh = run_stats(clinical_samples(sample_report(cnv_rows, graded), report.naming), report.naming)
    # A run that no longer has clinical samples comes without statistics, and leaves the table.
    changed = materialize(runs.join(fresh.select(*RUN_STATS_COLUMNS).withColumn("found", F.lit(True)), RUN_KEY, "left"))
    table.merge(changed, version, lambda stored, new: stored.join(new, RUN_KEY, "left_anti").unionByName(new.where("found").drop("found")))
    state.mark_applied(batch_id)
    return table.read()


def split_feeds(archive: Archive, parts: int, seed: int = 5) -> list[dict[str, DataFrame]]:
    """Cut the four feeds into `parts` batches by a hash of each row's identity.

    BED lines of one file land in different batches, as they may in practice.
    """
    feeds = {
        "status_files": (archive.status_files, ["file_path", "landed_at"]),
        "metrics_files": (archive.metrics_files, ["file_path", "landed_at"]),
        "coverage_files": (archive.coverage_files, ["file_path", "landed_at"]),
        "bed_lines": (archive.bed_lines, ["file_path", "landed_at", "line_no"]),
    }
    batches = []
    for i in range(parts):
        batch = {}
        for name, (df, ident) in feeds.items():
            bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ident]), F.lit(parts))
            batch[name] = df.where(bucket == i)
        batches.append(batch)
    return batches

