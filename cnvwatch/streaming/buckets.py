"""Tables that batches are merged into, rewriting only the parts that a batch touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.session import list_names, path_exists

#: Every so many versions all buckets are written, so that readers need not look further back.
WHOLE_EVERY = 64


class BucketedTable:
    """A table cut into buckets by a hash of its key.

    Version n, in the folder `v=<n>`, holds the buckets that the n-th merge
    changed; a reader takes each bucket from the newest complete version that has
    it. A merge starts from the versions below its own, so one that is repeated after a
    failure gives the same table. Versions older than the newest whole one are no
    longer read and may be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], buckets: int = 64, apart: tuple[str, ...] = ()) -> None:
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        #: Columns whose values are written to folders of their own within a bucket.
        self.apart = apart

    def _complete(self) -> list[int]:
        """Versions that were written to their end, newest first."""
        versions = sorted((n for n in list_names(self.spark, self.path) if n.startswith("v=")), reverse=True)
        return [int(name[2:]) for name in versions if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def next_version(self) -> int:
        """The version after the newest complete one; 0 for a table that doesn't exist yet."""
        return max(self._complete(), default=-1) + 1

    def _newest(self, before: int | None) -> dict[int, str]:
        """The folder of each bucket."""
        versions = sorted((n for n in list_names(self.spark, self.path) if n.startswith("v=")), reverse=True)
        newest: dict[int, str] = {}
        for name in versions:
            if len(newest) == self.buckets:
                break
            if (before is None or int(name[2:]) < before) and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                for part in list_names(self.spark, f"{self.path}/{name}"):
                    if part.startswith("bucket="):
                        newest.setdefault(int(part[7:]), f"{self.path}/{name}/{part}")
        return newest

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table, or some buckets of it, as it is or as it was before a version."""
        folders = [folder for bucket, folder in sorted(self._newest(before).items()) if buckets is None or bucket in buckets]
        none = self.spark.createDataFrame([], self.schema)
        if not folders:
            return none
        # Folder names below the base path would add columns of their own.
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(none.columns)

    def merge(
        self, batch: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame], keys: DataFrame | None = None,
    ) -> None:
        """Write `combine(stored, batch)` as a version, where `stored` are the rows of the buckets that the batch touches.

        `keys`, a table of the batch's keys, spares reading the batch to find these buckets.
        """
        keyed = batch if keys is None else keys
        touched = [row["bucket"] for row in keyed.select(self.bucket.alias("bucket")).distinct().collect()]
        if version % WHOLE_EVERY == WHOLE_EVERY - 1:
            touched = list(range(self.buckets))
        merged = combine(self.read(version, touched), batch).withColumn("bucket", self.bucket)
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket", *self.apart).parquet(f"{self.path}/v={version:012d}")
