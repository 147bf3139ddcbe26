"""Draws documents that resemble a target collection, by importance resampling.

Words and runs of words are features, hashed into buckets. A bucket's gain is the
logarithm of how much more often the target has it than the documents do, and a
document weighs the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement, in proportion to the
weights' exponentials. The noise is a hash of the document's key, so a draw can
be repeated.

Exact ranks come from parallel sorting by regular sampling. Every partition is
sorted where it lies. Rows at regular distances in these runs give splitters,
which cut all runs into segments of nearly equal size. The counts of the segments
before it give each one its first rank, so only segments that reach into the draw
are exchanged and merged.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.llm.batches import map_columns, written
from cnvwatch.llm.words import word_stretches

#: Segments at most. Their square bounds the sampled rows that the driver sorts.
MOST_SEGMENTS = 500


def features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to `longest` words."""
    n_words, found, before = 0, [np.zeros(0, "uint32")], []
    for part in word_stretches(text):
        n_words += len(part)
        words = before + part
        hashes = [crc32(word) for word in words]
        for length in range(1, longest + 1):
            if length > 1:
                hashes = [crc32(b" " + word, run) for run, word in zip(hashes, words[length - 1 :], strict=False)]
            # Runs that end in an earlier stretch have been counted there.
            found.append(np.array(hashes[max(0, len(before) - length + 1) :], "uint32") % np.uint32(buckets))
        before = words[max(0, len(words) - longest + 1) :]
    return n_words, np.concatenate(found)


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts each bucket has. Tasks send their totals, one number for each bucket."""

    def run(batches):
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                total += np.bincount(features(value.as_py(), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["bucket", "n"])

    counted = texts.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, "int64")
    for row in counted.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of each bucket's share in the target to its share in the documents."""
    target_all, documents_all = float(target.sum() + len(target)), float(documents.sum() + len(documents))
    return np.floor(1000 * np.log((target + 1.0) * documents_all / ((documents + 1.0) * target_all))).astype("int64")


def with_ranks(rows: DataFrame, drawn_percent: int) -> DataFrame:
    """Rows (`id`, `score`, `takes_part`, ...) with `rank`, from 1, for the share of highest scores among those that take part.

    Ties go to the smaller id, then to the row written first; rows without an id come last.
    """
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("place")]
    local = rows.sortWithinPartitions(F.desc("takes_part"), *order[:2])
    # The number of the run stands above bit 33 of `place`, the row's position in the run below.
    runs = written(local.withColumn("place", F.monotonically_increasing_id()))
    candidates = runs.where("takes_part")
    n = candidates.count()
    drawn = n * drawn_percent // 100
    segments = min(MOST_SEGMENTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    step = max(1, n // segments**2)
    position = F.col("place").bitwiseAND((1 << 33) - 1)
    keys = [("score", "descending"), ("id", "ascending"), ("place", "ascending")]
    names = [name for name, _ in keys]
    samples = candidates.where((position + 1) % step == 0).select(names).toArrow()
    samples = samples.take(pc.sort_indices(samples, keys, null_placement="at_end"))
    apart = max(1, len(samples) // segments)
    splitters = samples.take(np.arange(apart, len(samples), apart))

    def cut(batches):
        for batch in batches:
            both = pa.concat_tables([pa.Table.from_batches([batch.select(names)]).cast(splitters.schema), splitters])
            merged = pc.sort_indices(both, keys, null_placement="at_end").to_numpy()
            segment = np.empty(len(merged), "int32")
            segment[merged] = np.cumsum(merged >= batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[: batch.num_rows])], [*batch.schema.names, "segment"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema)
    cut_runs = written(runs.mapInArrow(cut, f"{kinds}, segment int"))
    sizes = dict(cut_runs.where("takes_part").groupBy("segment").count().collect())
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(len(splitters) + 1)])[:-1]
    last = int(np.searchsorted(before, drawn)) - 1
    reaches = F.col("takes_part") & (F.col("segment") <= last)
    merged = cut_runs.where(reaches).withColumn("rank", F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
    rank = F.col("rank") + F.get(F.lit([int(b) for b in before]), F.col("segment")).cast("bigint")
    merged = merged.withColumn("rank", F.when(rank <= drawn, rank))
    others = cut_runs.where(~reaches).withColumn("rank", F.lit(None).cast("bigint"))
    return merged.union(others).drop("place", "segment", "takes_part")


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    drawn_percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Every row's `key` with `n_features`, `weight`, `score` and `rank`, which is null for rows that aren't drawn.

    Drawn are `drawn_percent` of the documents that have `least_words`, those of
    the highest scores; ties go to the smaller key. Both tables have their texts in
    the column `text`. Null and empty texts have no features and weight 0. Rows without a
    key take part as if it were empty and come last among ties. Repeated rows
    are repeated and ranked each. Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    def start():
        def weigh(text: bytes | None) -> tuple[int, int, int]:
            n_words, found = features(text, longest, buckets)
            return n_words, len(found), int(gains[found].sum()) // max(1, len(found))

        return lambda texts: list(map(weigh, texts))

    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    results = {name: ("bigint", pa.int64()) for name in ("n_words", "n_features", "weight")}
    weighed = map_columns(rows, ["text"], ["id"], results, start, as_bytes=True)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))
    ranked = with_ranks(scored.withColumn("takes_part", F.col("n_words") >= least_words).drop("n_words"), drawn_percent)
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")
