"""Report views and calibrations against values worked out by hand or by brute force. All values are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from conftest import ArchiveBuilder, bed_body, coverage_body, metrics_body, status_body

from cnvwatch.operators import monitoring, trends
from cnvwatch.operators.coverage import coverage_bodies, fill_coverage
from cnvwatch.operators.regions import recurrent_cnv_regions
from cnvwatch.plans.report import QcReport

COHORT = ("Nextseq", "LynchHRD")
DEEP = {"X150": 90, "X500": None, "X1000": None, "yield": 5}
GOOD = (36, 90, 99, 98, 97, 60, 200)


def add(b, run, accession, status="PASS", coverage=GOOD, noise=(0.1, 0.1, 0.2, 0.1), calls=2, **extra):
    folder = b.sample_dir(*COHORT, run, f"Sample_{accession}")
    b.deliver("status", f"{folder}/{accession}.cnv.qc", status_body(status))
    b.deliver("metrics", f"{folder}/{accession}.metrics", metrics_body(accession, *noise))
    b.deliver("bed", f"{folder}/{accession}.cnv.bed", bed_body(calls))
    if coverage:
        b.deliver("coverage", f"{folder}/{accession}.coverage.json", coverage_body(accession, *coverage, **extra))
    return folder


@pytest.fixture(scope="module")
def archive(spark):
    """Run A is all deep, run B mixed; CP1 is in both. CP5 has no coverage, and CP6's record names no folder."""
    b = ArchiveBuilder()
    add(b, "220501_A", "CP1", **DEEP)
    add(b, "220501_A", "CP2", "FAIL", (36, 70, 99, 98, 97, 60, 200), **DEEP)
    add(b, "220502_B", "CP1", "FAIL", (36, 90, 97, 98, None, 60, 60))
    add(b, "220502_B", "CP4", **DEEP)
    add(b, "220502_B", "CP5", coverage=None)
    folder = b.sample_dir(*COHORT, "220502_B", "Sample_CP6")
    b.deliver("coverage", f"{folder}/CP6.coverage.json", coverage_body("CP66", *GOOD))
    b.listed(f"{folder}/CP6.metrics")
    b.listed(f"{folder}/other.metrics")
    b.sample_dir(*COHORT, "220502_B", "Sample_NEG1")
    b.listed(b.project(*COHORT, "220502_B") + "/Sample_file")
    return b.archive(spark)


@pytest.fixture(scope="module")
def qc(archive):
    return QcReport(archive)


def test_latest_results_fan_out_and_dropouts(qc):
    latest = {r["sample"]: (r["runs"], r["run_id"], r["cnv_qc"], r["mean_coverage"]) for r in monitoring.sample_latest_result(qc.all_samples_by_run).collect()}
    assert latest == {"CP1": (2, "220502_B", "FAIL", 60), "CP2": (1, "220501_A", "FAIL", 200), "CP4": (1, "220502_B", "PASS", 200)}
    # Matched by sample alone, both runs of CP1 pair with both of its records.
    assert (qc.all_samples.count(), qc.all_samples_by_run.count()) == (6, 4)
    fan_out = monitoring.join_fanout_audit(qc.archive.layouts, qc.all_samples, qc.all_samples_by_run).collect()
    assert {tuple(r)[2:] for r in fan_out if tuple(r)[:2] == COHORT} == {(6, 4, 2)}
    assert {tuple(r)[2:] for r in fan_out if tuple(r)[:2] != COHORT} == {(0, 0, 0)}
    dropped = {(r["side"], r["run_id"], r["sample"]) for r in monitoring.report_dropouts(qc.cnv_samples, qc.graded_coverage).collect()}
    assert dropped == {("cnv", "220502_B", "CP5"), ("cnv", "220502_B", "CP6"), ("coverage", "220502_B", "CP66")}
    concordance = monitoring.cnv_coverage_concordance(qc.all_samples_by_run).collect()
    assert [tuple(r)[2:] for r in concordance] == [(4, 2, 0, 0, 2, 1.0)]


def trimmed(points):
    kept, rounds = list(points), 0
    while True:
        x, y = np.array(kept).T
        if len(set(x)) < 2:
            return None, None, len(kept), len(points) - len(kept), rounds
        rounds += 1
        slope, intercept = np.polyfit(x, y, 1)
        residual = np.abs(y - intercept - slope * x)
        s = math.sqrt((residual**2).mean())
        left = [p for p, r in zip(kept, residual, strict=True) if r <= 3 * s]
        if s < 1e-12 or len(left) == len(kept) or len(left) < 3:
            return slope, intercept, len(kept), len(points) - len(kept), rounds
        kept = left


def test_trimmed_fit_drops_outliers_round_by_round(spark):
    rng = random.Random(1)
    points = [(i / 40, 1 + i / 20 + rng.gauss(0, 0.01)) for i in range(40)] + [(0.5, 9.0), (0.25, 2.6)]
    rows = [("P", "A", f"r{i:03d}", x, y) for i, (x, y) in enumerate(points)] + [("P", "B", "r1", 0.5, 1.0), ("P", "B", "r2", 0.5, 2.0)]
    stats = spark.createDataFrame(rows, "platform string, panel string, run_id string, cnv_failure_rate double, mad_iqr_bivar_sum double")
    got = {r["panel"]: tuple(r)[2:] for r in trends.trimmed_regression_fit(stats).collect()}
    assert got["A"] == pytest.approx(trimmed(points))
    assert got["A"][3] == 2
    assert got["B"] == trimmed([(0.5, 1.0), (0.5, 2.0)]) == (None, None, 2, 0, 0)


@pytest.mark.parametrize("ranges", [None, 7])
def test_noise_threshold_equals_trying_every_value(spark, ranges):
    rng = random.Random(4)
    rows = [("P", p, "r", f"s{i}", rng.choice(["PASS", "PASS", "FAIL", "pass", None]), rng.choice([None, rng.randrange(60)]), 0.0, 1.0) for p in "AB" for i in range(300)]
    rows += [("P", "C", "r", "s", "PASS", 1, 0.0, 1.0)]
    rows = [(*r[:5], None if r[5] is None else float(r[5] + 20 * (r[4] == "FAIL")), *r[6:]) for r in rows]
    table = spark.createDataFrame(rows, "platform string, panel string, run_id string, sample string, cnv_qc string, mad double, iqr double, bivar double")
    got = {r["panel"]: tuple(r)[2:] for r in monitoring.noise_threshold_calibration(table, ranges=ranges).collect()}
    want = {}
    for panel in "AB":
        passed, failed = ([r[5] + 1 for r in rows if r[1] == panel and r[4] == s and r[5] is not None] for s in ("PASS", "FAIL"))
        tried = []
        for t in sorted({*passed, *failed}):
            sensitivity, specificity = sum(v > t for v in failed) / len(failed), sum(v <= t for v in passed) / len(passed)
            tried.append((sensitivity + specificity - 1, -t, sensitivity, specificity))
        youden, t, sensitivity, specificity = max(tried)
        want[panel] = pytest.approx((-t, youden, sensitivity, specificity, len(passed), len(failed)))
    assert got == want


@pytest.mark.parametrize("chunks", [None, 9])
def test_regions_equal_merging_calls_one_by_one(spark, chunks):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        start = rng.choice([0, 40, 5000]) + rng.randrange(rng.choice([3, 3000]))
        rows.append(("P", "A", "r", f"s{rng.randrange(30)}", i, rng.choice(["chr1", "1"]), start, start + rng.choice([0, 1, 5, 30]), rng.choice(["DEL", None])))
    calls = spark.createDataFrame(rows, "platform string, panel string, run_id string, sample string, line_no bigint, chromosome string, start bigint, end bigint, type string")
    want = []
    for kind in ("DEL", None):
        merged = []
        for start, end, sample in sorted((r[6], r[7], r[3]) for r in rows if r[8] == kind and r[6] < r[7]):
            if not merged or start >= merged[-1][1]:
                merged.append([start, end, 0, set()])
            merged[-1][1] = max(merged[-1][1], end)
            merged[-1][2] += 1
            merged[-1][3].add(sample)
        want += [(str(kind), a, b, n, len(s)) for a, b, n, s in merged]
    got = recurrent_cnv_regions(calls, chunks).collect()
    assert sorted((str(r["type"]), r["region_start"], r["region_end"], r["num_calls"], r["num_samples"]) for r in got) == sorted(want)


def test_regions_join_calls_where_the_scan_has_put_them(spark):
    call = "platform string, panel string, run_id string, sample string, line_no bigint, chromosome string, start bigint, end bigint, type string"
    twice = [("P", "A", "r", "s1", 1, "chr1", 10, 20, "DEL")] * 2
    odd = [(None, "A", "r", "s1", 1, None, 10, 20, ""), (None, "A", "r", None, 2, None, 15, 30, ""), (None, "A", "r", "s2", 3, None, 40, None, ""), ("P", "A", "r", "s1", 4, "", 10, 20, None)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        regions = recurrent_cnv_regions(spark.createDataFrame(twice + odd, call), 3)
        # Calls are dealt by chunk for the scan and for its summaries, and by region for the result.
        plan = regions._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 6
        assert sorted(map(tuple, regions.collect()), key=str) == [
            ("P", "A", "", None, 10, 20, 1, 1), ("P", "A", "1", "DEL", 10, 20, 2, 1), (None, "A", None, "", 10, 30, 2, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert recurrent_cnv_regions(spark.createDataFrame([], call)).count() == 0


def test_correlations_use_the_rows_where_both_values_are_present(spark):
    rng = random.Random(9)
    xs, ys = ("x10", "x20", "x50"), ("noise", "calls")
    rows = [("A", "P", *[rng.choice([None, rng.random()]) for _ in xs[:2]], 0.1, rng.random(), rng.randrange(9)) for _ in range(50)]
    rows += [("B", "P", 1.0, None, 3.0, 0.5, 7), ("B", "P", 2.0, None, 1.0, 0.7, None), ("B", "P", 4.0, 1.0, None, 1.1, None)]
    report = spark.createDataFrame(rows, "platform string, panel string, x10 double, x20 double, x50 double, noise double, calls int").repartition(5)
    found = {(r["platform"], r["x_name"], r["y_name"]): (r["n"], r["r"]) for r in monitoring.metric_correlations(report, xs, ys).collect()}
    assert len(found) == 12
    for (platform, x, y), (n, r) in found.items():
        at = 2 + xs.index(x), 5 + ys.index(y)
        both = np.array([[row[i] for i in at] for row in rows if row[0] == platform and None not in [row[i] for i in at]], float)
        assert n == len(both)
        if len(both) < 2 or x == "x50" and platform == "A":
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-12)
