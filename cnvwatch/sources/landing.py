"""Current file bodies from the delivery feeds.

A path may be delivered many times: re-analysis sends a newer body, and some
deliveries are duplicated exactly. The current body of a path is its delivery
with the greatest `landed_at` (ties broken by the greatest body in binary
order). Every function here is an aggregation with map-side partial
aggregation, so one path with very many deliveries or lines never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.operators.skew import SALT, salted_join
from cnvwatch.sources.archive import Archive

BODY_KINDS = ("status", "metrics", "coverage")
FILE_KINDS = ("status", "metrics", "coverage", "bed")


def current_bodies(feed: DataFrame) -> DataFrame:
    """file_path, landed_at, content of the current delivery of every path of a body feed."""
    latest = F.max(F.struct("landed_at", "content")).alias("cur")
    return feed.groupBy("file_path").agg(latest).select(
        "file_path", F.col("cur.landed_at").alias("landed_at"), F.col("cur.content").alias("content")
    )


def distinct_bed_lines(bed: DataFrame) -> DataFrame:
    """BED lines with exact repeats of (file_path, landed_at, line_no) collapsed.

    The shuffle is keyed by all three columns, so the lines of one huge file
    spread over every task.
    """
    return bed.dropDuplicates(["file_path", "landed_at", "line_no"])


def current_bed_deliveries(bed: DataFrame) -> DataFrame:
    """file_path and landed_at of the current delivery of every BED file."""
    return bed.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def current_bed_lines(bed: DataFrame, files: DataFrame | None = None, salt_buckets: int = 16) -> DataFrame:
    """Distinct lines of the current delivery of every BED file.

    `files`, when given, is a table keyed by file_path whose other columns are
    attached to each line (for instance the sample a file belongs to); files
    not in it are dropped. The join is salted by line number because one file
    may hold a large share of all lines.
    """
    current = current_bed_deliveries(bed)
    if files is not None:
        current = current.join(files, "file_path")
    # Old deliveries go before repeats are removed. Repeats are equal in every column, so they
    # share a bucket; while it is a column, they are removed where the join has put them.
    return salted_join(bed, current, ["file_path", "landed_at"], F.col("line_no"), salt_buckets, keep_salt=True).distinct().drop(SALT)


def with_listing(summaries: DataFrame, archive: Archive) -> DataFrame:
    """Landed files with `listed`, whether the archive's listing holds their path as a file."""
    listed = archive.tree.where(~F.col("is_dir")).select(F.col("entry_path").alias("file_path"), F.lit(True).alias("listed"))
    return summaries.join(listed, "file_path", "left").select(
        "file_kind", "file_path", "current_landed_at", "deliveries", F.coalesce("listed", F.lit(False)).alias("listed"), "body_bytes"
    )
