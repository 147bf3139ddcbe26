"""The whole report on a small hand-computed archive.

The archive (all values invented for the test) holds four Nextseq Exome runs;
expected figures were worked out by hand from the report's rules.
"""

from __future__ import annotations

import pytest
from conftest import ArchiveBuilder, bed_body, coverage_body, metrics_body, status_body

from cnvwatch import QcReport

# sample, run, status, (stdev, mad, iqr, bivar), calls (None = no BED file), coverage (None = no file)
GOLDEN = [
    ("S01", "220501_A", "PASS", (0.25, 0.125, 0.25, 0.125), 4, (35, 90, 99, 98, 90, 60, 100)),
    ("S02", "220501_A", "PASS", (0.25, 0.125, 0.25, 0.125), 7, (30, 75, 98, 97, 80, 40, 70)),
    ("S03", "220501_A", "FAIL", (0.5, 0.5, 0.75, 0.25), 40, (34, 88, 96, 92, 60, 20, 55)),
    ("RD04", "220501_A", "PASS", (0.25, 0.25, 0.25, 0.25), 9, (35, 90, 99, 98, 90, 60, 110)),
    ("NEG05", "220501_A", "FAIL", (2, 2, 2, 2), 0, (10, 10, 0, 0, 0, 0, 1)),
    ("S06", "220508_B", "FAIL", (0.75, 0.5, 1, 0.5), 60, (33, 85, 99, 98, 70, 10, 45)),
    ("S07", "220508_B", "FAIL", (0.5, 0.5, 0.75, 0.25), 50, (35, 90, 99, 98, 88, 50, 90)),
    ("S08", "220515_C", "PASS", (0.25, 0.125, 0.125, 0.25), None, (36, 92, 100, 99, 95, 70, 120)),
    ("neg09", "220515_C", "PASS", (0.25, 0.25, 0.25, 0.25), 3, (35, None, 99, 98, 90, 60, 100)),
    ("S10", "220515_C", "PASS", (0.25, 0.25, 0.25, 0.25), 5, None),
    ("S11", "220601_D", "PASS", (0.25, 0.25, 0.25, 0.25), 5, (35, 90, 99, 98, 90, 60, 100)),
]


@pytest.fixture(scope="module")
def golden(spark):
    b = ArchiveBuilder()
    for acc, run, status, (sd, mad, iqr, bivar), calls, cov in GOLDEN:
        d = b.sample_dir("Nextseq", "Exome", run, "Sample_" + acc)
        b.deliver("status", f"{d}/{acc}.cnv.qc", status_body(status))
        b.deliver("metrics", f"{d}/{acc}.metrics", metrics_body(acc, sd, mad, iqr, bivar))
        if calls is not None:
            b.deliver("bed", f"{d}/{acc}.cnv.bed", bed_body(calls))
        if cov is not None:
            b.deliver("coverage", f"{d}/{acc}.coverage.json", coverage_body(acc, *cov))
    return QcReport(b.archive(spark), prefix="2205")


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_cnv_samples_keep_every_non_control_folder(golden):
    rows = rows_by(golden.cnv_samples, "sample")
    assert set(rows) == {(s,) for s in ["S01", "S02", "S03", "RD04", "S06", "S07", "S08", "neg09", "S10"]}
    assert rows[("S08",)]["cnv_calls"] == 0
    assert rows[("S03",)]["cnv_calls"] == 40
    assert rows[("S03",)]["cnv_qc"] == "FAIL"
    assert rows[("S06",)]["stdev"] == 0.75


def test_all_samples(golden):
    rows = rows_by(golden.all_samples, "sample")
    expected = {
        "S01": ("PASS", "PASS", 4, 0.5), "S02": ("PASS", "PASS", 7, 0.5), "S03": ("PASS", "FAIL", 40, 1.5),
        "RD04": ("PASS", "PASS", 9, 0.75), "S06": ("FAIL", "FAIL", 60, 2.0), "S07": ("PASS", "PASS", 50, 1.5),
        "S08": ("PASS", "PASS", 0, 0.5), "neg09": ("PASS", "FAIL", 3, 0.75),
    }
    assert set(rows) == {(s,) for s in expected}
    for s, (old, new, calls, noise) in expected.items():
        r = rows[(s,)]
        assert (r["exome_qc_old"], r["exome_qc_updated"], r["cnv_calls"]) == (old, new, calls), s
        assert r["mad_iqr_bivar_sum"] == pytest.approx(noise)
    assert list(golden.all_samples.columns) == [
        "platform", "panel", "run_id", "sample", "x10", "x20", "x50", "x100", "mean_coverage",
        "exome_qc_old", "exome_qc_updated", "cnv_qc", "cnv_calls", "stdev", "mad", "iqr", "bivar",
        "mad_iqr_bivar_sum",
    ]


@pytest.mark.parametrize("scope,run,n,passing,avg_calls,avg_pass,fail,noise", [
    ("all", "220501_A", 4, 3, 15, 6.67, 0.25, 0.8125),
    ("all", "220508_B", 2, 0, 55, 0, 1, 1.75),
    ("all", "220515_C", 2, 2, 1.5, 1.5, 0, 0.625),
    ("clinical", "220501_A", 3, 2, 17, 5.5, 1 / 3, 2.5 / 3),
    ("clinical", "220508_B", 2, 0, 55, 0, 1, 1.75),
    ("clinical", "220515_C", 2, 2, 1.5, 1.5, 0, 0.625),
])
def test_run_stats(golden, scope, run, n, passing, avg_calls, avg_pass, fail, noise):
    df = golden.run_stats_all if scope == "all" else golden.run_stats_clinical
    r = rows_by(df, "run_id")[(run,)]
    assert r["num_samples"] == n
    assert r["num_samples_passing_cnv_qc"] == passing
    assert r["avg_cnv_calls"] == pytest.approx(avg_calls)
    assert r["avg_cnv_calls_in_passing_samples"] == pytest.approx(avg_pass)
    assert r["cnv_failure_rate"] == pytest.approx(fail)
    assert r["mad_iqr_bivar_sum"] == pytest.approx(noise)


def test_run_outside_prefix_is_left_out(golden):
    assert "220601_D" not in {r["run_id"] for r in golden.run_stats_all.collect()}


def test_summary(golden):
    rows = golden.summary.collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["group_name"] == "Total"
    assert r["num_samples_passing_exome_qc"] == 4
    for col, value in {"x10": 99, "x20": 98, "x50": 88.25, "x100": 55, "mean_coverage": 95, "cnv_calls": 15.25,
                       "stdev": 0.3125, "mad": 0.21875, "iqr": 0.34375, "bivar": 0.1875,
                       "mad_iqr_bivar_sum": 0.75}.items():
        assert r[col] == pytest.approx(value), col


def test_regression_fit(golden):
    fits = rows_by(golden.regression_fit, "x_name")
    a = fits[("cnv_failure_rate",)]
    assert a["n"] == 3
    assert a["slope"] == pytest.approx(1.160714, abs=1e-6)
    assert a["intercept"] == pytest.approx(0.553571, abs=1e-6)
    b = fits[("avg_cnv_calls_in_passing_samples",)]
    assert b["slope"] == pytest.approx(-0.121564, abs=1e-6)
    assert b["intercept"] == pytest.approx(1.353093, abs=1e-6)


def test_regression_band_is_reproducible_and_ordered(golden):
    band = golden.regression_band(n_boot=200)
    rows = band.collect()
    assert len(rows) == 200
    assert all(r["lower"] <= r["upper"] for r in rows)
    again = {(r["x_name"], r["grid_index"]): (r["lower"], r["upper"]) for r in golden.regression_band(n_boot=200).collect()}
    assert again == {(r["x_name"], r["grid_index"]): (r["lower"], r["upper"]) for r in rows}


def test_match_by_run_does_not_multiply_resequenced_samples(spark):
    b = ArchiveBuilder()
    for run in ("220501_X", "220502_Y"):
        d = b.sample_dir("Nextseq", "Exome", run, "Sample_A1")
        b.deliver("status", f"{d}/A1.cnv.qc", status_body("PASS"))
        b.deliver("metrics", f"{d}/A1.metrics", metrics_body("A1", 0.1, 0.1, 0.1, 0.1))
        b.deliver("bed", f"{d}/A1.cnv.bed", bed_body(2))
        b.deliver("coverage", f"{d}/A1.coverage.json", coverage_body("A1", 35, 90, 99, 98, 90, 60, 100))
    r = QcReport(b.archive(spark))
    assert r.all_samples.count() == 4
    assert r.all_samples_by_run.count() == 2
