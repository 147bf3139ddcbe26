"""The four delivery feeds, landed as current bodies.

Each feed is read as a stream, so a run sees only files that no earlier run has
read, and a run that stopped is taken up where it was. Deliveries may come late, in any order, in
pieces and more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.sources.landing import BODY_KINDS
from cnvwatch.streaming.buckets import BucketedTable
from cnvwatch.streaming.feeds import CurrentBodies, finish, follow

FILES_SCHEMA = "file_path string, landed_at timestamp, deliveries array<timestamp>"
LINES_SCHEMA = "file_path string, landed_at timestamp, line_no bigint, line string"
LINE = ["file_path", "landed_at", "line_no"]


def merged_deliveries(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Every path's newest delivery and the times of all of them."""
    new = batch.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"), F.collect_set("landed_at").alias("deliveries"))
    both = stored.union(new).groupBy("file_path")
    return both.agg(F.max("landed_at").alias("landed_at"), F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries"))


class LandedFiles:
    """Current bodies of status, metrics and coverage files, and current lines of BED files, below `state_dir`.

    Lines are spread by path and number, so one very long file lies in many parts.
    """

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str) -> None:
        self.spark, self.source, self.dir = spark, source_dir, state_dir.rstrip("/")
        self.bodies = {kind: CurrentBodies(spark, source_dir, kind, f"{self.dir}/{kind}") for kind in BODY_KINDS}
        self.bed_files = BucketedTable(spark, f"{self.dir}/bed/files", FILES_SCHEMA, ["file_path"])
        self.bed_lines = BucketedTable(spark, f"{self.dir}/bed/current", LINES_SCHEMA, ["file_path", "line_no"])

    def _merge_lines(self, batch: DataFrame, epoch: int) -> None:
        self.bed_files.merge(batch, epoch, merged_deliveries)
        current = self.bed_files.read(epoch + 1).select("file_path", "landed_at")

        def combine(stored: DataFrame, lines: DataFrame) -> DataFrame:
            return stored.union(lines.select(stored.columns)).join(current, ["file_path", "landed_at"], "left_semi").dropDuplicates(LINE)

        self.bed_lines.merge(batch, epoch, combine)

    def apply_new(self) -> None:
        """Merge all deliveries that no earlier call has read."""
        queries = [bodies.start() for bodies in self.bodies.values()]
        queries.append(follow(self.spark, self.source, "bed_lines", self._merge_lines, f"{self.dir}/bed/checkpoint"))
        finish(*queries)

    def current_lines(self) -> DataFrame:
        """The lines of each BED file's current delivery. Parts that it didn't touch may still hold older ones."""
        current = self.bed_files.read().select("file_path", "landed_at")
        return self.bed_lines.read().join(current, ["file_path", "landed_at"], "left_semi")

    def summary(self) -> DataFrame:
        """(`file_kind`, `file_path`, `current_landed_at`, `deliveries`, `body_bytes`) of every path; a BED line counts its end."""
        columns = ["file_path", F.col("landed_at").alias("current_landed_at"), F.size("deliveries").cast("bigint").alias("deliveries")]
        parts = [
            bodies.table.read().select(F.lit(kind).alias("file_kind"), *columns, F.octet_length("content").cast("bigint").alias("body_bytes"))
            for kind, bodies in self.bodies.items()
        ]
        sizes = self.current_lines().groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).cast("bigint").alias("body_bytes"))
        parts.append(self.bed_files.read().join(sizes, "file_path").select(F.lit("bed").alias("file_kind"), *columns, "body_bytes"))
        return reduce(DataFrame.union, parts)
