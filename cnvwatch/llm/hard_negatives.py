"""Hard negatives for contrastive training, by a vertical scan of vectors.

For an anchor and each of its positives (its best rows of the same label), hard
negatives are rows of other labels that score close below the positive. Scores
are inner products, summed up dimension by dimension over columns of vectors. Each
anchor reads the columns in the order of its own largest components. What the
unread dimensions can still add lies between bounds that come from each column's
least and greatest value. Rows that can no longer enter a result leave the
candidates, so few rows are read to the end.

Anchors and vectors are dealt out in blocks; every block of anchors meets every
block of vectors in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.llm.batches import values_of, written

#: Dimensions that are read between two looks at the bounds.
STEP = 8
#: Rows of a block of vectors: as many as make a task for each shuffle partition, between these bounds.
LEAST_ROWS, MOST_ROWS = 2_000, 100_000
#: Anchors of a block at most.
MOST_ANCHORS = 20_000
#: Stands for no bound; scores stay below.
UNBOUNDED = 1 << 62


class Columns:
    """A block of vectors of one length, dimension by dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.values = ids, np.ascontiguousarray(vectors.T)
        self.least, self.greatest = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
        """For each window (least score, greatest score), the (id, score) of its `count` highest scores among the allowed rows."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        # What the dimensions from each place of the order on add at least and at most.
        rest_least, rest_most = (np.append(bound[::-1].cumsum()[::-1], 0) for bound in (ends.min(axis=0), ends.max(axis=0)))
        rows = np.flatnonzero(allowed)
        scores = np.zeros(len(rows), "int64")
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            scores += anchor[read] @ self.values[np.ix_(read, rows)]
            done = min(at + STEP, len(order))
            least, most = scores + rest_least[done], scores + rest_most[done]
            needed = np.zeros(len(rows), bool)
            for low, high in windows:
                inside = least[(least >= low) & (most <= high)]
                if len(inside) > count:
                    low = max(low, np.partition(inside, len(inside) - count)[len(inside) - count])
                needed |= (most >= low) & (least <= high)
            rows, scores = rows[needed], scores[needed]
        ids, found = self.ids[rows], []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((ids[inside], -scores[inside]))[:count]]
            found.append(list(zip(ids[first].tolist(), scores[first].tolist(), strict=True)))
        return found


def _blocks(rows: int, least: int, most: int, wanted: int) -> int:
    """The number of blocks for so many rows: `wanted`, unless blocks then have too few or too many rows."""
    return max(1, -(-rows // most), min(wanted, rows // least))


def _search(anchors: DataFrame, vectors: DataFrame, n_anchor_blocks: int, n_blocks: int, same_label: bool, count: int) -> DataFrame:
    """The best rows of each anchor and window: (`anchor`, `anchor_id`, `window`, `id`, `score`, `rank`)."""
    anchors = anchors.withColumns({"anchor_block": F.pmod("row", F.lit(n_anchor_blocks)), "block": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))})
    vectors = vectors.withColumns({"block": F.pmod("row", F.lit(n_blocks)), "anchor_block": F.explode(F.sequence(F.lit(0), F.lit(n_anchor_blocks - 1)))})
    meeting = [F.size("vector").alias("length"), F.col("anchor_block").cast("int"), F.col("block").cast("int")]

    def scan(asked: pa.Table, block: pa.Table) -> pa.Table:
        hits = []
        if asked.num_rows and block.num_rows:
            asked, block = asked.combine_chunks().to_batches()[0], block.combine_chunks().to_batches()[0]
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy(zero_copy_only=False)
            columns = Columns(ids, np.stack(values_of(block["vector"])))
            rows = zip(*(asked[c].to_pylist() for c in ("row", "id", "label", "windows")), values_of(asked["vector"]), strict=True)
            for row, own, label, windows, vector in rows:
                allowed = (labels == label) & (ids != own) if same_label else labels != label
                windows = [(w["low"], w["high"]) for w in windows]
                for place, found in enumerate(columns.best(vector, allowed, windows, count)):
                    hits += [(row, own, place, other, score) for other, score in found]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        made = [pa.array([hit[i] for hit in hits], kind) for i, kind in enumerate(kinds)]
        return pa.Table.from_arrays(made, ["anchor", "anchor_id", "window", "id", "score"])

    pairs = anchors.groupBy(*meeting).cogroup(vectors.groupBy(*meeting))
    found = pairs.applyInArrow(scan, "anchor bigint, anchor_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`) for each anchor.

    An anchor's positives are its best `positives` rows of the same label. For each
    of them come the best `negatives` rows of other labels that score between
    `low_percent` and `high_percent` of it. A score is the inner product of the components times `scale`,
    rounded down to whole numbers; ties go to the smaller key.

    Rows take no part if key, label or vector is null or a component is null or not
    finite. Rows with an anchor's key are its own and not among its positives.
    Vectors meet those of their own length. A repeated anchor has its results
    repeated, and other repeated rows count each. Scores must stay below 2^62.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        rows = rows.where("id is not null and label is not null and size(vector) > 0").where(finite)
        rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
        return written(rows.withColumn("row", F.monotonically_increasing_id()))

    vectors, anchors = usable(vectors), usable(anchors)
    wanted = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(anchors.count(), 1, MOST_ANCHORS, 1), _blocks(vectors.count(), LEAST_ROWS, MOST_ROWS, wanted)

    def window(low, high):
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = anchors.withColumn("windows", F.array(window(F.lit(-UNBOUNDED), F.lit(UNBOUNDED))))
    best = written(_search(everything, vectors, *blocks, True, positives).select("anchor", "id", "score", "rank"))

    def share(percent: int):
        """That share of the score, rounded down to a whole number."""
        return F.expr(f"(score * {percent} - pmod(score * {percent}, 100)) div 100")

    low, high = -share(-low_percent), share(high_percent)
    ranked = F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), window(low, high).alias("window"))
    kept = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(ranked)).alias("positives"))
    asked = anchors.join(kept, "row").withColumn("windows", F.col("positives.window"))
    found = _search(asked.drop("positives"), vectors, *blocks, False, negatives)
    named = best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
