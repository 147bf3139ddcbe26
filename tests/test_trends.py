"""Trend fits and bootstrap bands checked against plain numpy on points the test builds."""

from __future__ import annotations

import numpy as np
import pytest

from cnvwatch.operators import trends

POINT_SCHEMA = "platform string, panel string, x_name string, run_id string, x double, y double"


def _points(spark):
    rng = np.random.default_rng(7)
    rows = []
    # A noisy upward trend with a repeated x value and one far outlier.
    xs = np.concatenate([rng.uniform(0.0, 0.6, 28), [0.3, 0.3]])
    for i, x in enumerate(xs):
        y = 0.5 + 1.2 * x + rng.normal(0.0, 0.1) + (2.0 if i == 5 else 0.0)
        rows.append(("Nextseq", "Exome", "cnv_failure_rate", f"2201{i:02d}_A", float(x), float(y)))
    # Three runs with the same x: no line can be fitted, so no band rows.
    for i in range(3):
        rows.append(("Novaseq", "Exome", "cnv_failure_rate", f"2202{i:02d}_B", 0.25, 0.4 + 0.1 * i))
    # Two runs: most replicates draw one run twice and are dropped.
    rows.append(("Nextseq", "LynchHRD", "cnv_failure_rate", "220301_C", 0.1, 0.7))
    rows.append(("Nextseq", "LynchHRD", "cnv_failure_rate", "220302_C", 0.4, 1.0))
    return spark.createDataFrame(rows, POINT_SCHEMA)


def _numpy_band(x, y, grid_x, n_boot, seed=11):
    rng = np.random.default_rng(seed)
    n = len(x)
    preds = []
    for _ in range(n_boot):
        pick = rng.integers(0, n, n)
        bx, by = x[pick], y[pick]
        if bx.min() == bx.max():
            continue
        slope, intercept = np.polyfit(bx, by, 1)
        preds.append(intercept + slope * grid_x)
    preds = np.array(preds)
    return np.percentile(preds, 2.5, axis=0), np.percentile(preds, 97.5, axis=0)


def test_band_matches_a_large_numpy_bootstrap(spark):
    points = _points(spark)
    band = trends.regression_band(points).toPandas()
    assert set(band["panel"]) == {"Exome", "LynchHRD"}
    assert set(band["platform"]) == {"Nextseq"}
    pdf = points.toPandas()
    sub = pdf[(pdf["platform"] == "Nextseq") & (pdf["panel"] == "Exome")]
    x, y = sub["x"].to_numpy(), sub["y"].to_numpy()
    got = band[band["panel"] == "Exome"].sort_values("grid_index")
    assert list(got["grid_index"]) == list(range(100))
    grid_x = x.min() + np.arange(100) * (x.max() - x.min()) / 99
    assert got["x"].to_numpy() == pytest.approx(grid_x, rel=1e-12, abs=1e-12)
    slope, intercept = np.polyfit(x, y, 1)
    assert got["fit"].to_numpy() == pytest.approx(intercept + slope * grid_x, rel=1e-9, abs=1e-9)
    lo, hi = _numpy_band(x, y, grid_x, 20000)
    tol = 0.15 * (hi - lo) + 1e-9
    assert np.all(np.abs(got["lower"].to_numpy() - lo) <= tol)
    assert np.all(np.abs(got["upper"].to_numpy() - hi) <= tol)
    assert np.all(got["lower"].to_numpy() <= got["upper"].to_numpy())


def test_band_is_the_same_for_the_same_seed_and_any_partitioning(spark):
    points = _points(spark)
    first = trends.regression_band(points, n_boot=300).toPandas()
    again = trends.regression_band(points.repartition(5), n_boot=300).toPandas()
    key = ["platform", "panel", "x_name", "grid_index"]
    first = first.sort_values(key).reset_index(drop=True)
    again = again.sort_values(key).reset_index(drop=True)
    assert first.equals(again)
    other = trends.regression_band(points, n_boot=300, seed=43).toPandas().sort_values(key).reset_index(drop=True)
    assert not first["lower"].equals(other["lower"])


def test_two_point_band_keeps_only_replicates_with_both_points(spark):
    band = trends.regression_band(_points(spark)).toPandas()
    two = band[band["panel"] == "LynchHRD"]
    # Every kept replicate draws both runs, so its line is the exact fit.
    assert two["lower"].to_numpy() == pytest.approx(two["fit"].to_numpy(), abs=1e-12)
    assert two["upper"].to_numpy() == pytest.approx(two["fit"].to_numpy(), abs=1e-12)
