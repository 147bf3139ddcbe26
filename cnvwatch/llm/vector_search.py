"""Nearest vectors by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns each
unit vector, and its hash is the signed axis that it then lies nearest to. Each
table has a rotation of its own. A query looks into its nearest axes in every
table, and the vectors found there are ranked by their exact distance.

Every batch of vectors is a segment of the index with all tables. Queries meet
the segments in blocks, and each segment gives its best few for each query.
Queries that find fewer than asked for are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.llm.batches import values_of, written

TABLES = 24
#: Axes that a query looks into in each table.
PROBES = 8


#: Distances that an exact comparison holds in memory at the same time.
AT_ONCE = 1 << 20


class Rotations:
    """The tables' pseudo-random rotations of vectors of one length."""

    def __init__(self, length: int, tables: int) -> None:
        self.width = 1 << max(1, (length - 1).bit_length())
        self.signs = np.random.default_rng(length).choice([-1.0, 1.0], (tables, 3, self.width))

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The vectors turned, followed by their opposites: one column for each signed axis."""
        turned = np.zeros((len(vectors), self.width))
        turned[:, : vectors.shape[1]] = vectors
        for signs in self.signs[table]:
            turned *= signs
            step = 1
            while step < self.width:
                pairs = turned.reshape(len(vectors), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), -1)
                step *= 2
        return np.concatenate([turned, -turned], axis=1)


def usable(vectors: list[np.ndarray | None]) -> np.ndarray:
    """Which vectors have a direction: neither null, empty nor zero, and all components finite."""
    return np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in vectors], bool)


def nearest_in_segment(ids: np.ndarray, vectors: np.ndarray, queries: list[tuple[int, int, np.ndarray]], best: int, tables: int, probes: int) -> Iterator[tuple[int, int, float]]:
    """(query number, vector id, distance) of the best candidates of each query among the segment's vectors."""
    rotations = Rotations(vectors.shape[1], tables)
    asked = np.stack([q for _, _, q in queries])
    members, looked = [], []
    for table in range(tables):
        axes = rotations.turned(vectors, table).argmax(axis=1)
        order = np.argsort(axes, kind="stable")
        members.append(np.split(order, np.searchsorted(axes[order], np.arange(1, 2 * rotations.width))))
        turned = rotations.turned(asked, table)
        looked.append(np.argpartition(-turned, min(probes, turned.shape[1]) - 1, axis=1)[:, :probes])
    for at, (number, own, query) in enumerate(queries):
        candidate = np.zeros(len(ids), bool)
        for table in range(tables):
            for axis in looked[table][at]:
                candidate[members[table][axis]] = True
        candidate &= ids != own
        found = np.flatnonzero(candidate)
        distances = np.sqrt(np.square(vectors[found] - query).sum(axis=1))
        for i in np.lexsort((ids[found], distances))[:best]:
            yield number, int(ids[found[i]]), float(distances[i])


def nearest_of_all(ids: np.ndarray, vectors: np.ndarray, queries: list[tuple[int, int, np.ndarray]], best: int) -> Iterator[tuple[int, int, float]]:
    """(query number, vector id, distance) of the segment's nearest vectors of each query."""
    squares = np.square(vectors).sum(axis=1)
    step = max(1, AT_ONCE // len(ids))
    for at in range(0, len(queries), step):
        part = queries[at : at + step]
        asked = np.stack([q for _, _, q in part])
        own_squares = np.square(asked).sum(axis=1)
        rough = squares - 2 * (asked @ vectors.T) + own_squares[:, None]
        for (number, own, query), row, square in zip(part, rough, own_squares, strict=True):
            row[ids == own] = np.inf
            # Products round differently from differences, so all that may be among the best are measured again.
            limit = np.partition(row, best - 1)[best - 1] if best < len(row) else np.inf
            found = np.flatnonzero((row <= limit + 1e-9 * (square + squares)) & (ids != own))
            distances = np.sqrt(np.square(vectors[found] - query).sum(axis=1))
            for i in np.lexsort((ids[found], distances))[:best]:
                yield number, int(ids[found[i]]), float(distances[i])


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    best: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    block: int = 20_000,
) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): the `best` nearest vectors found for each query, by Euclidean distance.

    Ties go to the smaller key. Rows with a query's key are that query's own and
    not among its results. Vectors that are null, empty or zero, or have null or
    non-finite components, take no part, nor do rows without a key; a query meets
    vectors of its own length. Repeated rows count as often as they occur.

    Queries go to the executors in blocks of at most `block`, each in a pass of
    its own over the vectors. Those for which the index holds fewer than `best`
    go there once more, to be compared with all vectors.
    """
    context = vectors.sparkSession.sparkContext
    wanted = queries.select(F.col(f"`{key}`").cast("bigint"), F.col(f"`{vector}`").cast("array<double>")).where(F.col(f"`{key}`").isNotNull())
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v")).where("id is not null")

    def blocks() -> Iterator[list]:
        part, number = [], 0
        for own, values in wanted.toLocalIterator():
            query = None if values is None else np.array(values, "float64")
            if usable([query])[0]:
                part.append((number, own, query))
                number += 1
            if len(part) == block:
                yield part
                part = []
        yield part

    def search(part: list, nearest: Callable[..., Iterator[tuple[int, int, float]]]) -> DataFrame:
        """The best vectors of each query, with `n`, how many they are."""
        shared = context.broadcast(part)

        def run(batches):
            for batch in batches:
                ids, values = batch.column(0).to_numpy(), values_of(batch.column(1))
                good = np.flatnonzero(usable(values))
                lengths = np.array([len(values[i]) for i in good])
                hits = []
                for length in np.unique(lengths):
                    asked = [q for q in shared.value if len(q[2]) == length]
                    own = good[lengths == length]
                    if asked:
                        hits += nearest(ids[own], np.stack([values[i] for i in own]), asked, best)
                names = {number: own for number, own, _ in shared.value}
                columns = [[h[0] for h in hits], [names[h[0]] for h in hits], [h[1] for h in hits], [h[2] for h in hits]]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["number", "query_id", "vec_id", "score"])

        found = rows.mapInArrow(run, "number bigint, query_id bigint, vec_id bigint, score double")
        of_query = Window.partitionBy("number")
        ranked = found.withColumn("rank", F.row_number().over(of_query.orderBy("score", "vec_id"))).where(F.col("rank") <= best)
        return ranked.withColumn("n", F.count("*").over(of_query))

    results = []
    for part in blocks():
        found = written(search(part, partial(nearest_in_segment, tables=tables, probes=probes))).where(F.col("n") == best)
        results.append(found)
        complete = {r["number"] for r in found.select("number").distinct().collect()}
        short = [query for query in part if query[0] not in complete]
        if short:
            results.append(search(short, nearest_of_all))
    return reduce(DataFrame.union, results).select("query_id", "rank", "vec_id", "score")
