"""CNV-side tables: status, noise metrics, calls and the per-sample CNV table.

Inputs are the sample-folder table from `sources.catalog.folder_contents`
(or `sample_files`) and the archive's delivery feeds. A file counts only when
the listing holds it and a delivery of it exists; its body is the current
delivery.

A sample folder names the paths of its expected files, and the CNV table is
assembled by joins on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.sources.archive import Archive
from cnvwatch.sources.landing import (
    current_bed_lines,
    current_bodies,
)
from cnvwatch.sources.parsers import call_fields, call_parts, is_call_line, metrics_fields, metrics_parts, qc_status

SAMPLE_KEY = ["platform", "panel", "run_id", "sample"]
CNV_SAMPLE_COLUMNS = SAMPLE_KEY + ["cnv_qc", "stdev", "mad", "iqr", "bivar", "cnv_calls"]


def call_counts_by_file(bed: DataFrame) -> DataFrame:
    """file_path, landed_at and call count of the current delivery of every BED file.

    Lines are counted per delivery first, so the heavy file is reduced to one row
    by partial aggregation, and read once; a delivery without call lines counts 0.
    """
    lines = bed.select("file_path", "landed_at", "line_no", is_call_line("line").alias("is_call"))
    distinct = lines.groupBy("file_path", "landed_at", "line_no").agg(F.max("is_call").alias("is_call"))
    per_delivery = distinct.groupBy("file_path", "landed_at").agg(F.count_if("is_call").alias("cnv_calls"))
    newest = per_delivery.where("landed_at is not null").groupBy("file_path")
    return newest.agg(F.max("landed_at").alias("landed_at"), F.max_by("cnv_calls", "landed_at").alias("cnv_calls"))


def read_qc_status(files: DataFrame, archive: Archive) -> DataFrame:
    """CNV status of every sample whose listed status file has a delivery."""
    status = current_bodies(archive.status_files).select(
        F.col("file_path").alias("qc_path"), qc_status("content").alias("cnv_qc")
    )
    return files.where("has_qc").join(status, "qc_path").select(*SAMPLE_KEY, "cnv_qc")


def read_cnv_metrics(files: DataFrame, archive: Archive) -> DataFrame:
    """stdev, mad, iqr and bivar of every sample whose listed metrics file has a delivery."""
    metrics = current_bodies(archive.metrics_files).withColumn("parts", metrics_parts("content")).select(
        F.col("file_path").alias("metrics_path"), *metrics_fields("parts")
    )
    return files.where("has_metrics").join(metrics, "metrics_path").select(
        *SAMPLE_KEY, "stdev", "mad", "iqr", "bivar"
    )


def cnv_call_counts(files: DataFrame, archive: Archive, bed_counts: DataFrame | None = None) -> DataFrame:
    """Call count of every sample with a listed BED file; 0 when it was never delivered.

    `bed_counts` (file_path, landed_at, cnv_calls of current deliveries) may be
    given when it is maintained elsewhere, for instance by a stream.
    """
    counts = (bed_counts if bed_counts is not None else call_counts_by_file(archive.bed_lines)).select(
        F.col("file_path").alias("bed_path"), "cnv_calls"
    )
    return files.where("has_bed").join(counts, "bed_path", "left").select(
        *SAMPLE_KEY, F.coalesce(F.col("cnv_calls"), F.lit(0)).cast("bigint").alias("cnv_calls")
    )


def read_cnv_calls(files: DataFrame, archive: Archive, salt_buckets: int = 16) -> DataFrame:
    """Every call line of the current delivery of each listed BED file, typed.

    A line is a call once its trailing CR and any '#' comment are cut off and
    something other than white space remains; an uncommented header line is a
    call with NULL numbers.
    """
    owners = files.where("has_bed").select(F.col("bed_path").alias("file_path"), *SAMPLE_KEY)
    lines = current_bed_lines(archive.bed_lines, owners, salt_buckets).where(is_call_line("line"))
    return lines.withColumn("parts", call_parts("line")).select(*SAMPLE_KEY, "line_no", *call_fields("parts"))


def cnv_sample_table(
    folders: DataFrame, archive: Archive, with_landed: bool = False, bed_counts: DataFrame | None = None,
) -> DataFrame:
    """One row per sample folder with CNV status, noise metrics and call count.

    Status and metrics are NULL when their file is not listed or never
    delivered; calls are 0 without a listed, delivered BED file. Extra columns
    of `folders` (sample_dir, is_control) are kept. With `with_landed`, the
    row also carries last_landed_at, the newest current delivery among its
    present files. `bed_counts` is as in `cnv_call_counts`.
    """
    # Folders name the paths that they expect, so other files find no partner.
    status = current_bodies(archive.status_files).select(
        F.col("file_path").alias("qc_path"), qc_status("content").alias("cnv_qc"), F.col("landed_at").alias("qc_landed")
    )
    bodies = current_bodies(archive.metrics_files).withColumn("parts", metrics_parts("content"))
    metrics = bodies.select(F.col("file_path").alias("metrics_path"), *metrics_fields("parts"), F.col("landed_at").alias("metrics_landed"))
    per_file = bed_counts if bed_counts is not None else call_counts_by_file(archive.bed_lines)
    counts = per_file.select(F.col("file_path").alias("bed_path"), F.col("cnv_calls").alias("bed_calls"), F.col("landed_at").alias("bed_landed"))
    joined = folders.join(status, "qc_path", "left").join(metrics, "metrics_path", "left").join(counts, "bed_path", "left")
    qc_ok, met_ok, bed_ok = F.col("has_qc"), F.col("has_metrics"), F.col("has_bed")
    extra = [c for c in folders.columns if c in ("sample_dir", "is_control")]
    cols = [
        *extra,
        *SAMPLE_KEY,
        F.when(qc_ok, F.col("cnv_qc")).alias("cnv_qc"),
        *[F.when(met_ok, F.col(m)).alias(m) for m in ("stdev", "mad", "iqr", "bivar")],
        F.coalesce(F.when(bed_ok, F.col("bed_calls")), F.lit(0)).cast("bigint").alias("cnv_calls"),
    ]
    if with_landed:
        cols.append(
            F.greatest(
                F.when(qc_ok, F.col("qc_landed")),
                F.when(met_ok, F.col("metrics_landed")),
                F.when(bed_ok, F.col("bed_landed")),
            ).alias("last_landed_at")
        )
    return joined.select(*cols)
