"""Recurrent CNV regions: overlapping calls of one cohort, chromosome and type merged.

Merging intervals is a prefix scan in start order: a call opens a new region
when it starts at or after the largest end seen before it. A window over a
whole (cohort, chromosome, type) group would run that scan in one task, and
one group, or one place in it, may hold a large share of all calls. So the scan is split in two
levels: calls are cut into chunks of successive starts with about as many calls
each, each chunk is scanned on its own, and the chunks are stitched together by a
second, tiny scan over per-chunk summaries (largest end, last region opened).
A region is known by its start, so no call has to be numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.functions.qc import strip_chr
from cnvwatch.operators.ranges import cut_by_data

GROUP = ["platform", "panel", "chrom", "type"]


def recurrent_cnv_regions(calls: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row per merged region: its span, number of calls and of distinct (run, sample) pairs.

    Calls need start < end (both non-null) and are half-open [start, end);
    two calls are linked when they share a base. Repeated call lines count
    each time.
    """
    kept = calls.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") < F.col("end")))
    kept = kept.withColumn("chrom", strip_chr(F.col("chromosome"), any_case=True))
    # Rows without a chromosome or type form a group too. With a key that is never null, the
    # join below finds the calls where the windows have put them.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(k)), F.lit("")).alias(k) for k in GROUP]
    kept = kept.select(*keys, "run_id", "sample", "line_no", "start", "end")
    cut = cut_by_data(kept, GROUP, ["start", "end", "run_id", "sample", "line_no"], chunks).withColumnRenamed("range_no", "chunk")

    # Each call with the start of its region, as far as the calls of its chunk tell.
    in_chunk = Window.partitionBy(*GROUP, "chunk").orderBy("start")
    earlier_end = F.max("end").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    scanned = cut.select(*GROUP, "chunk", "run_id", "sample", "start", "end", earlier_end.alias("earlier_end"))
    opened = F.when(_opens("start", "earlier_end"), F.col("start"))
    local = scanned.withColumn("local_start", F.max(opened).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))

    # What earlier chunks of the group hand on: their largest end, and the start of the last region they open.
    earlier = Window.partitionBy(*GROUP).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summaries = local.groupBy(*GROUP, "chunk").agg(F.max("end").alias("chunk_end"), F.max("local_start").alias("last_start"))
    carried = summaries.withColumn("carry_end", F.max("chunk_end").over(earlier))
    last_opened = F.when(_opens("last_start", "carry_end"), F.col("last_start"))
    carried = carried.select(*GROUP, "chunk", "carry_end", F.max(last_opened).over(earlier).alias("carry_start"))

    region_start = F.when(_opens("local_start", "carry_end"), F.col("local_start")).otherwise(F.col("carry_start"))
    regions = local.join(carried, [*GROUP, "chunk"]).groupBy(*GROUP, region_start.alias("region_start")).agg(
        F.max("end").alias("region_end"),
        F.count(F.lit(1)).alias("num_calls"),
        F.count_distinct("run_id", "sample").alias("num_samples"),
    )
    return regions.withColumns({k: F.when(F.col(k) != "", F.substring(k, 2, 1 << 30)) for k in GROUP})


def _opens(start: str, earlier_end: str) -> F.Column:
    """Whether a call that starts here opens a region: no earlier call reaches beyond its start."""
    return F.col(earlier_end).isNull() | (F.col(start) >= F.col(earlier_end))
