"""Top-k per group without gathering a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread: list[str] | None = None,
          buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under `order`, numbered 1..k in `rank_col`.

    When `spread` columns are given, rows are first ranked within
    (group, hash bucket of spread) and only each bucket's first k survive, so
    the final per-group ranking sees at most k * buckets rows however large
    the group is. `order` must be a total order for the result to be stable.
    """
    if spread:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
        local = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("local_rank", F.row_number().over(local)).where(F.col("local_rank") <= k).drop(
            "local_rank"
        )
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
