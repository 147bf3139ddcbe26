"""Running totals over sorted rows of a group that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.session import materialize


def cut_by_data(df: DataFrame, group: list[str], order: list[str], ranges: int | None = None) -> DataFrame:
    """`df` with `range_no`: successive ranges of the rows, sorted by group and order, that hold about as many rows each.

    Spark samples the rows to place the cuts, so a place where very many meet is
    cut more finely. A running total is then one within each range, plus the
    total of the group's earlier ranges, which are few. The rows are written once,
    so that every later step sees the same cuts.
    """
    by = [*group, *order]
    ranged = df.repartitionByRange(*by) if ranges is None else df.repartitionByRange(ranges, *by)
    return materialize(ranged.withColumn("range_no", F.spark_partition_id()))
