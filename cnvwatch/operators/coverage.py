"""Coverage-side tables: parsed records, run-level zero fill and the two grades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.config import (
    DEFAULT_COVERAGE_RULE,
    DEFAULT_LEGACY_RULE,
    DEFAULT_NAMING,
    CoverageRule,
    LegacyCoverageRule,
    NamingRules,
)
from cnvwatch.functions.qc import coverage_grade, coverage_sample_key, legacy_coverage_grade
from cnvwatch.sources.archive import Archive
from cnvwatch.sources.landing import current_bodies
from cnvwatch.sources.parsers import (
    COMMON_METRICS,
    COVERAGE_METRICS,
    DEEP_METRICS,
    STANDARD_METRICS,
    coverage_documents,
    coverage_fields,
)

RUN_KEY = ["platform", "panel", "run_id"]
RECORD_COLUMNS = [*RUN_KEY, "file_path", "sample", "is_deep", *COVERAGE_METRICS]


def coverage_bodies(files: DataFrame, archive: Archive) -> DataFrame:
    """platform, panel, run_id, file_path, content of every listed, delivered coverage file."""
    bodies = current_bodies(archive.coverage_files).select("file_path", "content")
    return (
        files.where("has_coverage")
        .select(*RUN_KEY, F.col("coverage_path").alias("file_path"))
        .join(bodies, "file_path")
    )


def read_coverage(files: DataFrame, archive: Archive) -> DataFrame:
    """One row per coverage record, profile applied, values not yet filled.

    The sample name is the document's own text, not the folder's.
    """
    records = coverage_bodies(files, archive).select(
        *RUN_KEY, "file_path", F.explode(coverage_documents("content")).alias("record")
    )
    return records.select(*RUN_KEY, "file_path", *coverage_fields("record"))


def normalize_coverage_sample(records: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Adds sample_key, the sample name with the trim markers removed."""
    return records.withColumn("sample_key", coverage_sample_key(F.col("sample"), naming))


def fill_coverage(records: DataFrame) -> DataFrame:
    """Missing values become 0 within a run, only in the columns the run's profiles use.

    Common columns are always filled. Deep columns are filled when the run has
    a deep record, standard columns when it has a standard one; so a deep
    record in a mixed run gets x100 = 0 while an all-deep run keeps x100 NULL.
    The per-run profile flags are one row per run, aggregated map-side and
    joined back (broadcast at run time when small), so a run with very many
    samples does not gather into one task.
    """
    flags = records.groupBy(*RUN_KEY).agg(
        F.bool_or("is_deep").alias("run_has_deep"),
        F.bool_or(~F.col("is_deep")).alias("run_has_standard"),
    )
    joined = records.join(flags, RUN_KEY)
    filled = {}
    for c in COMMON_METRICS:
        filled[c] = f"coalesce(`{c}`, 0D)"
    for c in DEEP_METRICS:
        filled[c] = f"CASE WHEN run_has_deep THEN coalesce(`{c}`, 0D) ELSE `{c}` END"
    for c in STANDARD_METRICS:
        filled[c] = f"CASE WHEN run_has_standard THEN coalesce(`{c}`, 0D) ELSE `{c}` END"
    return joined.select(*[F.expr(filled[c]).alias(c) if c in filled else F.col(c) for c in records.columns])


def coverage_qc(filled: DataFrame, rule: CoverageRule = DEFAULT_COVERAGE_RULE) -> DataFrame:
    """Adds coverage_qc, the current five-threshold grade."""
    grade = coverage_grade(F.col("mean_qs"), F.col("q30"), F.col("x10"), F.col("x20"), F.col("mean_coverage"), rule)
    return filled.withColumn("coverage_qc", grade)


def legacy_coverage_qc(filled: DataFrame, rule: LegacyCoverageRule = DEFAULT_LEGACY_RULE) -> DataFrame:
    """Adds exome_qc_old, the older three-threshold grade."""
    grade = legacy_coverage_grade(F.col("x10"), F.col("x20"), F.col("mean_coverage"), rule)
    return filled.withColumn("exome_qc_old", grade)


def graded_coverage(
    records: DataFrame,
    rule: CoverageRule = DEFAULT_COVERAGE_RULE,
    legacy: LegacyCoverageRule = DEFAULT_LEGACY_RULE,
    naming: NamingRules = DEFAULT_NAMING,
) -> DataFrame:
    """Filled records with sample_key and both grades (coverage_qc and exome_qc_old)."""
    filled = fill_coverage(records)
    return normalize_coverage_sample(legacy_coverage_qc(coverage_qc(filled, rule), legacy), naming)
