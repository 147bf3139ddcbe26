"""Python functions on columns of a DataFrame, batch by batch inside Spark tasks, and written intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cnvwatch.session import shared_root

#: Rows of a batch that are Python objects at the same time.
AT_ONCE = 500


_kept: dict[tuple, object] = {}
_asked_for: set[tuple] = set()


def kept_by_worker(make: Callable, *args):
    """`make(*args)`, such as search tables, which a worker keeps as long as its next tasks ask for it too."""
    key = (make, *args)
    if key not in _kept:
        _kept[key] = make(*args)
    _asked_for.add(key)
    return _kept[key]


def started(start: Callable[[], Callable]) -> Callable:
    """What `start` returns. Workers outlive jobs, so what earlier tasks kept goes unless it is asked for again."""
    _asked_for.clear()
    apply = start()
    for key in _kept.keys() - _asked_for:
        del _kept[key]
    return apply


def values_of(column: pa.Array) -> list:
    """The column's values as Python objects; lists of numbers come as numpy arrays, with NaN for null floats."""
    if not pa.types.is_list(column.type) or column.type.value_type not in (pa.int32(), pa.int64(), pa.float32(), pa.float64()):
        return column.to_pylist()
    flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return [flat[a:b] if valid else None for a, b, valid in zip(ends, ends[1:], column.is_valid().to_pylist(), strict=False)]


def map_columns(
    df: DataFrame,
    columns: list[str],
    keep: list[str],
    results: dict[str, tuple[str, pa.DataType]],
    start: Callable[[], Callable[..., list]],
    as_bytes: bool = False,
) -> DataFrame:
    """The `keep` columns of `df` and, beside them, what a function makes of the values of `columns`.

    `start` runs once in each task and returns a function that takes one list of
    values for each of `columns` (None for null) and returns as many tuples.
    `results` names the tuple's members with their Spark and Arrow types. With
    `as_bytes`, strings arrive as UTF-8 bytes. Tasks hold one Arrow batch at a time,
    and Python objects for AT_ONCE of its rows. A column that is both kept and used is
    in the batch once.
    """
    names = list(results)
    types = [kind for _, kind in results.values()]
    sent = [*keep, *[c for c in columns if c not in keep]]
    places = [sent.index(c) for c in columns]

    def run(batches):
        apply = started(start)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                rows = batch.slice(at, AT_ONCE)
                values = [rows.column(place) for place in places]
                if as_bytes:
                    values = [v.cast(pa.binary()) if pa.types.is_string(v.type) else v for v in values]
                found = apply(*map(values_of, values))
                made = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], *made], keep + names)

    chosen = df.select(*[F.col(f"`{c}`") for c in sent])
    made = [StructField(name, DataType.fromDDL(kind)) for name, (kind, _) in results.items()]
    return chosen.mapInArrow(run, StructType(chosen.schema.fields[: len(keep)] + made))


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """`df`, which should be cheap to read again, marked for broadcast if it has no more than `most_rows` (narrow) rows."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def written(df: DataFrame) -> DataFrame:
    """`df`, written as Parquet to the shared checkpoint folder and read again.

    What follows no longer depends on the steps before, reads only the columns
    that it uses, and can broadcast the table if its files are small.
    """
    folder = f"{shared_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
