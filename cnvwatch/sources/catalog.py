"""Finding runs, sample folders and their QC files in the archive listing.

The listing (`tree_entries`) is the source of truth for what exists: a sample
exists because its folder does, even when empty, and a file exists only when
the listing holds it as a file. Every step here is a filter, a regex
extraction or a join on the listing, so discovery scales with the listing and
never touches the file bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_NAMING, NamingRules
from cnvwatch.functions.qc import accession, is_control
from cnvwatch.sources.archive import Archive
from cnvwatch.sources.layout import cohort_layouts

RUN_KEY = ["platform", "panel", "run_id"]
SAMPLE_KEY = ["platform", "panel", "run_id", "sample"]


#: Levels from the root to a project folder ({platform}/{run_id}/{aligned_dir}/{project_dir}) and to the sample folders in it.
PROJECT_LEVEL, SAMPLE_LEVEL = 4, 5
LEVEL_NAMES = ["platform", "run_id", "aligned_dir", "project_dir", "folder"]


def _under_root(archive: Archive) -> F.Column:
    # A prefix test Parquet can evaluate on row-group statistics.
    return F.col("entry_path").startswith(archive.root + "/")


def _placed(archive: Archive, level: int) -> DataFrame:
    """Listing entries at or below a level under the root, with the names of the levels down to it."""
    names = F.split(F.substring("entry_path", len(archive.root) + 2, 1 << 30), "/", -1)
    entries = archive.tree.where(_under_root(archive)).withColumn("names", names)
    named = (F.size("names") >= level) & ~F.array_contains(F.slice("names", 1, level), "")
    return entries.where(named).select("*", *[F.get("names", F.lit(i)).alias(LEVEL_NAMES[i]) for i in range(level)])


def discover_runs(archive: Archive, prefix: str = "") -> DataFrame:
    """Runs of every cohort: run folders named with `prefix` that hold the cohort's project folder.

    A run holding two panels' project folders appears once per panel; a project
    folder named after another platform's layout does not join that cohort.
    """
    folders = _placed(archive, PROJECT_LEVEL).where(F.col("is_dir") & (F.size("names") == PROJECT_LEVEL))
    projects = folders.withColumnRenamed("entry_path", "project_path").where(F.col("run_id").startswith(prefix))
    return projects.join(cohort_layouts(archive.layouts), ["platform", "aligned_dir", "project_dir"]).select(
        "platform", "panel", "run_id", "project_path"
    )


def discover_samples(archive: Archive, prefix: str = "", naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Every sample folder directly under a discovered project folder, controls flagged.

    Plain files named like sample folders are not samples; empty folders are.
    """
    folders = (
        _placed(archive, SAMPLE_LEVEL)
        .where(F.col("is_dir") & (F.size("names") == SAMPLE_LEVEL))
        .where(F.col("folder").startswith(naming.sample_dir_prefix) & F.col("run_id").startswith(prefix))
        .withColumnRenamed("entry_path", "sample_dir")
        .join(cohort_layouts(archive.layouts), ["platform", "aligned_dir", "project_dir"])
    )
    runs = discover_runs(archive, prefix).select(*RUN_KEY)
    sample = accession(F.col("folder"), naming)
    return folders.join(runs, RUN_KEY, "left_semi").select(
        "sample_dir", "platform", "panel", "run_id",
        sample.alias("sample"),
        is_control(sample, naming).alias("is_control"),
    )


def exclude_controls(samples: DataFrame) -> DataFrame:
    """Sample folders that are not negative controls."""
    return samples.where(~F.col("is_control")).drop("is_control")


def folder_entries(archive: Archive, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Every listing entry below a sample folder: sample_dir, entry name, is_dir, direct child flag."""
    below = _placed(archive, SAMPLE_LEVEL).where(F.col("folder").startswith(naming.sample_dir_prefix) & (F.size("names") > SAMPLE_LEVEL))
    sample_dir = F.substring_index("entry_path", "/", archive.root.count("/") + SAMPLE_LEVEL + 1)
    name = F.array_join(F.slice("names", SAMPLE_LEVEL + 1, 1 << 30), "/")
    entries = below.select(sample_dir.alias("sample_dir"), name.alias("name"), "is_dir", (F.size("names") == SAMPLE_LEVEL + 1).alias("direct"))
    return entries.where("name != ''")


def folder_contents(archive: Archive, samples: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """For each sample folder: the four expected QC paths, whether each is listed, and whether it is empty.

    One join of the folders with the entries below them, then one aggregation
    keyed by the folder, which reuses the join's partitioning.
    """
    suffixes = cohort_layouts(archive.layouts).select("platform", "panel", "coverage_suffix")
    entries = folder_entries(archive, naming)
    is_file = F.col("direct") & ~F.col("is_dir")

    def listed(suffix: F.Column) -> F.Column:
        return F.coalesce(F.bool_or(is_file & (F.col("name") == F.concat(F.col("sample"), suffix))), F.lit(False))

    keys = [c for c in samples.columns] + ["coverage_suffix"]
    grouped = (
        samples.join(suffixes, ["platform", "panel"])
        .join(entries, "sample_dir", "left")
        .groupBy(*keys)
        .agg(
            listed(F.lit(".cnv.qc")).alias("has_qc"),
            listed(F.lit(".metrics")).alias("has_metrics"),
            listed(F.lit(".cnv.bed")).alias("has_bed"),
            listed(F.col("coverage_suffix")).alias("has_coverage"),
            F.count("name").alias("entries"),
        )
    )
    base = F.concat(F.col("sample_dir"), F.lit("/"), F.col("sample"))
    return grouped.select(
        *samples.columns,
        F.concat(base, F.lit(".cnv.qc")).alias("qc_path"), "has_qc",
        F.concat(base, F.lit(".metrics")).alias("metrics_path"), "has_metrics",
        F.concat(base, F.lit(".cnv.bed")).alias("bed_path"), "has_bed",
        F.concat(base, F.col("coverage_suffix")).alias("coverage_path"), "has_coverage",
        (F.col("entries") == 0).alias("is_empty"),
    )


def sample_files(archive: Archive, prefix: str = "", naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Non-control sample folders with their four expected QC file paths and presence flags."""
    samples = exclude_controls(discover_samples(archive, prefix, naming))
    return folder_contents(archive, samples, naming).drop("is_empty")


def empty_sample_dirs(archive: Archive, prefix: str = "", naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Sample folders of every cohort, controls included, with no entry at any depth below them."""
    samples = discover_samples(archive, prefix, naming)
    below = folder_entries(archive, naming).select("sample_dir")
    return samples.join(below, "sample_dir", "left_anti")
