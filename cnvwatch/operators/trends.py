"""Trend lines of run noise over the per-run statistics, with bootstrap bands.

A trend has one point per run, so its input is bounded by the number of runs
in a cohort, not by the number of samples. The least-squares fits are Spark
aggregates (`regr_slope`, `regr_intercept`); the bootstrap draws replicates
deterministically from a hash of (seed, replicate, draw), so a band is
reproducible and independent of partitioning.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.session import materialize

# The grouped fit below runs in Python workers; shipping this module by value
# lets it run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COHORT = ["platform", "panel"]
TREND_KEY = ["platform", "panel", "x_name"]
# The two trends of run noise: against the failure rate and against the call load of passing samples.
TREND_X = ("cnv_failure_rate", "avg_cnv_calls_in_passing_samples")
TREND_Y = "mad_iqr_bivar_sum"


def trend_points(run_stats: DataFrame, x_names: tuple[str, ...] = TREND_X, y_name: str = TREND_Y) -> DataFrame:
    """platform, panel, x_name, run_id, x, y: one point per run and trend."""
    pairs = F.array(*[F.struct(F.lit(n).alias("x_name"), F.col(n).cast("double").alias("x")) for n in x_names])
    return run_stats.select(
        *COHORT, "run_id", F.col(y_name).cast("double").alias("y"), F.explode(pairs).alias("p")
    ).select(*COHORT, "p.x_name", "run_id", "p.x", "y")


def regression_fit(points: DataFrame) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per trend.

    slope and intercept are NULL when the points have fewer than two distinct x.
    """
    fits = points.groupBy(*TREND_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
    )
    varied = F.col("x_min") < F.col("x_max")
    return fits.select(
        *TREND_KEY, "n",
        F.when(varied, F.col("slope")).alias("slope"),
        F.when(varied, F.col("intercept")).alias("intercept"),
        "x_min", "x_max",
    )


def regression_band(
    points: DataFrame,
    n_boot: int = 1000,
    grid: int = 100,
    ci: float = 95.0,
    seed: int = 42,
) -> DataFrame:
    """Percentile bootstrap band around each fitted trend on an even grid of x values.

    Replicate b draws n points with replacement; draw j takes the point whose
    index (in run order) is a hash of (seed, b, j) modulo n. Replicates whose
    drawn x are all equal are dropped. lower and upper are the (100 - ci) / 2
    and (100 + ci) / 2 percentiles of the replicate lines at each grid x.

    Each trend's points travel as one array in run order (one entry per run,
    so bounded by the runs of a cohort); every replicate gathers its draws
    from that array and folds them in draw order, which keeps reruns
    bit-identical without shuffling individual draws.
    """
    # One point per run: tiny, and read by every branch below.
    points = materialize(points)
    fitted = regression_fit(points).where(F.col("slope").isNotNull())
    arrays = points.groupBy(*TREND_KEY).agg(
        F.array_sort(F.collect_list(F.struct("run_id", "x", "y"))).alias("pts")
    )
    steps = grid - 1 if grid > 1 else 1
    x_min, x_max = F.col("x_min"), F.col("x_max")
    grid_x = F.transform(
        F.sequence(F.lit(0), F.lit(grid - 1)), lambda g: x_min + g * (x_max - x_min) / F.lit(steps)
    )
    pts, n, b = F.col("pts"), F.col("n"), F.col("b")
    drawn = F.transform(
        F.sequence(F.lit(0), n - 1), lambda j: pts[F.pmod(F.xxhash64(F.lit(seed), b, j), n)]
    )
    replicates = (
        fitted.join(arrays, TREND_KEY)
        .select(*TREND_KEY, "n", "pts", grid_x.alias("grid_x"),
                F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("b"))
        # Replicates cost CPU, not bytes: spread them over an explicit number
        # of partitions, which adaptive execution does not coalesce.
        .repartition(_partitions(points), *TREND_KEY, "b")
        .select(*TREND_KEY, "grid_x", drawn.alias("pts"))
    )
    fits = _ordered_fit(replicates, [*TREND_KEY, "grid_x"]).where("varied")
    lo, hi = (100.0 - ci) / 200.0, (100.0 + ci) / 200.0
    band = (
        fits.select(
            *TREND_KEY,
            F.posexplode(F.transform("grid_x", lambda x: F.col("b_intercept") + F.col("b_slope") * x)).alias(
                "grid_index", "pred"),
        )
        .groupBy(*TREND_KEY, "grid_index")
        .agg(F.percentile("pred", [lo, hi]).alias("q"))
    )
    lines = fitted.select(*TREND_KEY, "slope", "intercept",
                          F.posexplode(grid_x).alias("grid_index", "x"))
    return lines.join(band, [*TREND_KEY, "grid_index"]).select(
        *TREND_KEY,
        F.col("grid_index").cast("int").alias("grid_index"),
        "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ordered_fit(reps: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares slope and intercept of the points in `pts`, summed in array order.

    The means are computed in one projection and the centred sums in the next,
    so each array is folded a fixed number of times (linear in its length)
    rather than once per element.
    """
    zero = F.lit(0.0)
    first = F.aggregate(
        F.col("pts"),
        F.struct(zero.alias("n"), zero.alias("sx"), zero.alias("sy")),
        lambda acc, p: F.struct(
            (acc["n"] + F.lit(1.0)).alias("n"),
            (acc["sx"] + p["x"]).alias("sx"),
            (acc["sy"] + p["y"]).alias("sy"),
        ),
    )
    xs = F.transform(F.col("pts"), lambda p: p["x"])
    means = reps.select(
        *keys, "pts", first.alias("m"), (F.array_min(xs) < F.array_max(xs)).alias("varied")
    ).select(*keys, "pts", "varied", (F.col("m.sx") / F.col("m.n")).alias("mx"),
             (F.col("m.sy") / F.col("m.n")).alias("my"))
    mx, my = F.col("mx"), F.col("my")
    second = F.aggregate(
        F.col("pts"),
        F.struct(zero.alias("sxx"), zero.alias("sxy")),
        lambda acc, p: F.struct(
            (acc["sxx"] + (p["x"] - mx) * (p["x"] - mx)).alias("sxx"),
            (acc["sxy"] + (p["x"] - mx) * (p["y"] - my)).alias("sxy"),
        ),
    )
    slope = F.try_divide(F.col("s.sxy"), F.col("s.sxx"))
    return means.select(*keys, "mx", "my", "varied", second.alias("s")).select(
        *keys,
        slope.alias("b_slope"),
        (my - slope * mx).alias("b_intercept"),
        "varied",
    )


TRIMMED_SCHEMA = "platform string, panel string, slope double, intercept double, n_kept bigint, n_dropped bigint, rounds bigint"


def _trimmed_fit(pdf: pd.DataFrame, limit: float) -> pd.DataFrame:
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    keep = np.ones(len(x), dtype=bool)
    slope = intercept = None
    rounds = 0
    while True:
        xs, ys = x[keep], y[keep]
        if len(np.unique(xs)) < 2:
            slope = intercept = None
            break
        dx = xs - xs.mean()
        slope = float((dx * (ys - ys.mean())).sum() / (dx * dx).sum())
        intercept = float(ys.mean() - slope * xs.mean())
        rounds += 1
        resid = ys - (intercept + slope * xs)
        s = float(np.sqrt(np.mean(resid * resid)))
        if s == 0.0:
            break
        drop = np.abs(resid) > limit * s
        if not drop.any() or keep.sum() - drop.sum() < 3:
            break
        idx = np.flatnonzero(keep)
        keep[idx[drop]] = False
    return pd.DataFrame([{
        "platform": pdf["platform"].iloc[0],
        "panel": pdf["panel"].iloc[0],
        "slope": slope,
        "intercept": intercept,
        "n_kept": int(keep.sum()),
        "n_dropped": int((~keep).sum()),
        "rounds": rounds,
    }])


def trimmed_regression_fit(run_stats: DataFrame, x_name: str = TREND_X[0], y_name: str = TREND_Y,
                           limit: float = 3.0) -> DataFrame:
    """Least-squares trend refitted after dropping runs whose residual exceeds `limit` RMS residuals.

    Stops when nothing is dropped, when the RMS residual is 0, when fewer than
    three runs would remain (then nothing is dropped) or when fewer than two
    distinct x remain (then slope and intercept are NULL). One group per
    cohort, holding one point per run.
    """
    points = run_stats.select(*COHORT, F.col(x_name).cast("double").alias("x"), F.col(y_name).cast("double").alias("y"))
    return points.groupBy(*COHORT).applyInPandas(lambda pdf: _trimmed_fit(pdf, limit), TRIMMED_SCHEMA)
