"""Keeping QC tables current from the delivery feeds read as streams.

Each feed is an append-only stream of Parquet files. Two streaming queries
maintain the state every QC table needs:

* body feeds (status, metrics, coverage): each micro-batch is merged into a
  table holding the current body of every path (greatest landed_at, then
  greatest body), so a re-delivery replaces the older body whenever it lands.
  Bodies are checked on arrival and bad ones are kept apart;
* BED lines: each delivery has a bitmap of the numbers of its call lines, so
  repeated lines count once, one huge file is counted in parallel and its rows may
  arrive in any order and in any batch. A line takes one bit.

Merges go through `foreachBatch` into tables with versions: batch N writes
version N from the versions below N, so a batch replayed after a failure
rewrites the same version and the result never holds a delivery twice. Progress
is checkpointed, so a stopped query resumes where it left off. No watermark is
set: a delivery is applied however late it lands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cnvwatch.operators.validation import BODY_ISSUES
from cnvwatch.session import is_folder, job_dir
from cnvwatch.sources.archive import FEED_TABLES, TABLE_SCHEMAS
from cnvwatch.sources.parsers import is_call_line
from cnvwatch.streaming.buckets import BucketedTable

BODIES_SCHEMA = ("file_path string, landed_at timestamp, content string, issues array<struct<issue: string, detail: string>>, "
                 "deliveries array<timestamp>, bad boolean")
CALLS_SCHEMA = "file_path string, landed_at timestamp, stretch bigint, calls binary"


def feed_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The feed `table` as a stream of the Parquet files `{table}.parquet`, `{table}.parquet/*` or `{table}/*`.

    All files that are new make one batch. Each batch rewrites the buckets it
    touches, mostly all, so many batches would write the table many times.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    src = source_dir.rstrip("/")
    for folder in (f"{src}/{table}", f"{src}/{table}.parquet"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(src)


def follow(spark: SparkSession, source_dir: str, table: str, merge: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Start a query that hands every delivery that has landed, and that none before it has seen, to `merge`."""
    writer = feed_stream(spark, source_dir, table).writeStream.foreachBatch(merge)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries that run side by side; fail if one did."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class CurrentBodies:
    """The current body of every path of a body feed, with its issues; bad bodies lie in folders of their own."""

    def __init__(self, spark: SparkSession, source_dir: str, kind: str, state_dir: str) -> None:
        self.spark, self.source, self.kind, self.dir = spark, source_dir, kind, state_dir
        self.table = BucketedTable(spark, f"{state_dir}/current", BODIES_SCHEMA, ["file_path"], apart=("bad",))

    def _combine(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        latest = F.max(F.struct("landed_at", "content")).alias("latest")
        new = batch.groupBy("file_path").agg(latest, F.collect_set("landed_at").alias("deliveries")).select("file_path", "latest.*", "deliveries")
        both = stored.drop("bad").unionByName(new.withColumn("issues", BODY_ISSUES[self.kind]("content")))
        merged = both.groupBy("file_path").agg(
            F.max(F.struct("landed_at", "content", "issues")).alias("latest"),
            F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries"),
        )
        return merged.select("file_path", "latest.*", "deliveries").withColumn("bad", F.size("issues") > 0)

    def start(self) -> StreamingQuery:
        """Start merging the deliveries that have landed since the last time."""
        return follow(self.spark, self.source, FEED_TABLES[self.kind], lambda batch, epoch: self.table.merge(batch, epoch, self._combine), f"{self.dir}/checkpoint")


def stream_checked_bodies(spark: SparkSession, source_dir: str, kinds: tuple[str, ...] = tuple(BODY_ISSUES)) -> dict[str, DataFrame]:
    """Process every delivery of the body feeds that has landed and return the current bodies of each kind, with their issues."""
    kept = {kind: CurrentBodies(spark, source_dir, kind, job_dir(spark, f"stream_{FEED_TABLES[kind]}", source_dir)) for kind in kinds}
    finish(*[bodies.start() for bodies in kept.values()])
    return {kind: bodies.table.read() for kind, bodies in kept.items()}


class CallCounts:
    """Call counts of BED files, kept as a bitmap of the call lines of each delivery."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BucketedTable(spark, path, CALLS_SCHEMA, ["file_path"])

    @staticmethod
    def _combine(stored: DataFrame, lines: DataFrame) -> DataFrame:
        stretch = ["file_path", "landed_at", "stretch"]
        # Lines that are no calls set no bit, but their delivery still counts as one.
        call = F.when(is_call_line("line"), F.bitmap_bit_position("line_no"))
        new = lines.withColumns({"stretch": F.bitmap_bucket_number("line_no"), "call": call}).groupBy(*stretch).agg(F.bitmap_construct_agg("call").alias("calls"))
        return stored.unionByName(new).groupBy(*stretch).agg(F.bitmap_or_agg("calls").alias("calls"))

    def merge(self, lines: DataFrame, version: int, files: DataFrame | None = None) -> None:
        """Merge BED lines; `files`, a table of their files, is as `keys` in `BucketedTable.merge`."""
        self.table.merge(lines, version, self._combine, files)

    def current(self) -> DataFrame:
        """(`file_path`, `landed_at`, `cnv_calls`) of each file's current delivery."""
        counted = self.table.read().groupBy("file_path", "landed_at").agg(F.sum(F.bitmap_count("calls")).alias("cnv_calls"))
        latest = counted.groupBy("file_path").agg(F.max(F.struct("landed_at", "cnv_calls")).alias("latest"))
        return latest.select("file_path", "latest.*")


def stream_bed_call_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Process every BED line that has landed; return call counts of each file's current delivery.

    Result columns: file_path, landed_at (current delivery), cnv_calls.
    """
    state = state_dir or job_dir(spark, "stream_bed_lines", source_dir)
    counts = CallCounts(spark, f"{state}/calls")
    finish(follow(spark, source_dir, "bed_lines", counts.merge, f"{state}/checkpoint"))
    return counts.current()
