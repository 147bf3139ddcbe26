"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt_bucket"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    salt: Column,
    buckets: int = 16,
    how: str = "inner",
    keep_salt: bool = False,
) -> DataFrame:
    """Equi-join `big` with `small` where a few keys of `big` may be very hot.

    Each row of `big` goes to bucket pmod(salt, buckets), and every row of
    `small` is copied into all buckets, so the rows of one hot key are spread
    over `buckets` tasks instead of one. `small` should be the side with one
    row (or few rows) per key; it grows `buckets`-fold. `how` is 'inner' or
    'left' (keeping every row of `big`). With `keep_salt`, the bucket stays as
    the column `SALT`, so that a grouping by it and the keys needs no shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins, got " + how)
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(salt), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    joined = salted_big.join(salted_small, [*on, SALT], how)
    return joined if keep_salt else joined.drop(SALT)
