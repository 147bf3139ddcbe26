"""Audits of the delivery feeds: re-deliveries, late deliveries, status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.functions.qc import run_date
from cnvwatch.operators.skew import salted_join
from cnvwatch.sources.archive import Archive
from cnvwatch.sources.landing import BODY_KINDS, FILE_KINDS, distinct_bed_lines
from cnvwatch.sources.parsers import qc_status


def delivery_bodies(feed: DataFrame) -> DataFrame:
    """One row per path and distinct delivery; a delivery holding several bodies keeps the greatest."""
    return feed.groupBy("file_path", "landed_at").agg(F.max("content").alias("content"))


def _body_redeliveries(feed: DataFrame) -> DataFrame:
    return (
        delivery_bodies(feed).groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min_by("content", "landed_at").alias("first_body"),
            F.max_by("content", "landed_at").alias("last_body"),
        )
        .where(F.col("deliveries") >= 2)
        .select("file_path", "deliveries", "first_landed_at", "last_landed_at",
                (F.col("first_body") != F.col("last_body")).alias("body_changed"))
    )


def _bed_redeliveries(bed: DataFrame, salt_buckets: int) -> DataFrame:
    """Compare the first and last delivery of each re-delivered BED file as sets of (line_no, line).

    Lines of the two deliveries are tagged, then grouped by (path, line_no,
    line): a pair present in only one of them means the body changed. No
    file's lines are ever gathered in one place.
    """
    lines = distinct_bed_lines(bed)
    span = (
        lines.select("file_path", "landed_at").distinct()
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"))
        .where(F.col("deliveries") >= 2)
    )
    ends = span.select("file_path", F.col("first_landed_at").alias("landed_at"), F.lit(1).alias("side")).unionByName(
        span.select("file_path", F.col("last_landed_at").alias("landed_at"), F.lit(2).alias("side"))
    )
    tagged = salted_join(lines, ends, ["file_path", "landed_at"], F.col("line_no"), salt_buckets)
    differing = (
        tagged.groupBy("file_path", "line_no", "line").agg(F.sum("side").alias("sides"))
        .where(F.col("sides") != 3)
        .select("file_path").distinct()
        .withColumn("body_changed", F.lit(True))
    )
    return span.join(differing, "file_path", "left").select(
        "file_path", "deliveries", "first_landed_at", "last_landed_at",
        F.coalesce(F.col("body_changed"), F.lit(False)).alias("body_changed"),
    )


def redelivered_files(archive: Archive, salt_buckets: int = 16) -> DataFrame:
    """Files delivered at two or more distinct instants, and whether the last body differs from the first."""
    parts = [
        _body_redeliveries(archive.feed(kind)).select(F.lit(kind).alias("file_kind"), "*") for kind in BODY_KINDS
    ]
    parts.append(_bed_redeliveries(archive.bed_lines, salt_buckets).select(F.lit("bed").alias("file_kind"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_deliveries(archive: Archive) -> DataFrame:
    """file_kind, file_path and first landed_at over the four feeds."""
    parts = [
        archive.feed(kind).groupBy("file_path").agg(F.min("landed_at").alias("first_landed_at"))
        .select(F.lit(kind).alias("file_kind"), "file_path", "first_landed_at")
        for kind in FILE_KINDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_deliveries(archive: Archive, max_days: float = 7.0) -> DataFrame:
    """Files whose first delivery landed more than `max_days` after the run date in their path."""
    pat = r"^\Q" + archive.root + r"\E/([^/]+)/([^/]+)/"
    first = first_deliveries(archive).where(F.col("file_path").rlike(pat))
    dated = first.select(
        "file_kind", "file_path",
        F.regexp_extract("file_path", pat, 1).alias("platform"),
        F.regexp_extract("file_path", pat, 2).alias("run_id"),
        "first_landed_at",
    ).withColumn("run_date", run_date(F.col("run_id"))).where(F.col("run_date").isNotNull())
    micros = F.unix_micros("first_landed_at") - F.unix_date("run_date").cast("bigint") * F.lit(86_400_000_000)
    return dated.withColumn("delay_days", micros / F.lit(86_400_000_000.0)).where(
        F.col("delay_days") > max_days
    ).select("file_kind", "file_path", "platform", "run_id", "run_date", "first_landed_at", "delay_days")


def status_change_history(status_files: DataFrame) -> DataFrame:
    """Every delivery of re-delivered status files, numbered, with its status and whether it changed.

    The window is per path, and a path has only a few deliveries.
    """
    bodies = delivery_bodies(status_files)
    per_path = Window.partitionBy("file_path")
    in_order = per_path.orderBy("landed_at")
    numbered = (
        bodies.withColumn("deliveries", F.count(F.lit(1)).over(per_path))
        .where(F.col("deliveries") >= 2)
        .withColumn("delivery_no", F.row_number().over(in_order).cast("bigint"))
        .withColumn("cnv_qc", qc_status("content"))
    )
    previous = F.lag("cnv_qc").over(in_order)
    return numbered.select(
        "file_path", "delivery_no", "landed_at", "cnv_qc",
        F.when(F.col("delivery_no") == 1, F.lit(False)).otherwise(~F.col("cnv_qc").eqNullSafe(previous)).alias(
            "changed"
        ),
    )
