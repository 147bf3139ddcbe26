"""Run monitoring operators checked against plain Python on rows the test builds."""

from __future__ import annotations

import pytest

from cnvwatch.operators import monitoring

PER_RUN_SCHEMA = ("platform string, panel string, run_id string, num_rows bigint, num_coverage_pass bigint, "
                  "num_legacy_pass bigint, num_disagree bigint, coverage_pass_rate double")


def _per_run(spark, rows):
    full = [(p, q, r, n, k, k, 0, k / n) for p, q, r, n, k in rows]
    return spark.createDataFrame(full, PER_RUN_SCHEMA)


def _drift_by_hand(rows, window, min_drop):
    out = {}
    cohorts = {}
    for p, q, r, n, k in rows:
        cohorts.setdefault((p, q), []).append((r, n, k))
    for (p, q), runs in cohorts.items():
        runs.sort()
        for i, (r, n, k) in enumerate(runs):
            prev = runs[max(0, i - window):i]
            if not prev:
                continue
            base = sum(x[2] for x in prev) / sum(x[1] for x in prev)
            if base - k / n >= min_drop:
                out[(p, q, r)] = base - k / n
    return out


def test_coverage_pass_rate_drift_matches_a_hand_computation(spark):
    rows = [
        # Steady cohort, then a run where most samples fail coverage, then recovery.
        ("Nextseq", "Exome", "220101_NB1_0001", 10, 9),
        ("Nextseq", "Exome", "220108_NB1_0002", 10, 10),
        ("Nextseq", "Exome", "220115_NB1_0003", 8, 7),
        ("Nextseq", "Exome", "220122_NB1_0004", 10, 2),
        ("Nextseq", "Exome", "220129_NB1_0005", 12, 11),
        ("Nextseq", "Exome", "220205_NB1_0006", 9, 1),
        ("Nextseq", "Exome", "220212_NB1_0007", 10, 10),
        ("Nextseq", "Exome", "220219_NB1_0008", 4, 0),
        # A cohort with a single run has no baseline.
        ("Novaseq", "LynchHRD", "220301_NV1_0001", 5, 0),
        # A small drop that stays under the threshold.
        ("Novaseq", "Exome", "220401_NV2_0001", 10, 10),
        ("Novaseq", "Exome", "220408_NV2_0002", 10, 9),
    ]
    got = monitoring.coverage_pass_rate_drift(_per_run(spark, rows), window_runs=3, min_drop=0.2).collect()
    expected = _drift_by_hand(rows, 3, 0.2)
    assert {(r["platform"], r["panel"], r["run_id"]) for r in got} == set(expected)
    for r in got:
        assert r["rate_drop"] == pytest.approx(expected[(r["platform"], r["panel"], r["run_id"])])
        assert r["baseline_pass_rate"] - r["coverage_pass_rate"] == pytest.approx(r["rate_drop"])
