"""What the jobs write, and results that must not depend on the session or on odd bodies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cnvwatch.operators.deliveries import late_deliveries
from cnvwatch.operators.predictor import cnv_failure_predictor
from cnvwatch.operators.validation import  checked_files
from cnvwatch.plans.report import QcReport
from cnvwatch.sources.parsers import coverage_documents, coverage_fields
from conftest import ArchiveBuilder, status_body


def test_chosen_cohorts(spark):
    b = ArchiveBuilder()
    for panel in ("Exome", "LynchHRD"):
        b.sample_dir("Nextseq", panel, "210104_A_1", "Sample_CP1")
    report = QcReport(b.archive(spark).of_cohorts([("Nextseq", "LynchHRD")]))
    assert [r["panel"] for r in report.cnv_samples.collect()] == ["LynchHRD"]


def test_coverage_bodies_are_one_json_value_and_the_last_of_repeated_keys_counts(spark):
    bodies = ['{"sample": "A"} junk', '["{\\"sample\\": \\"B\\"}"]', '{"sample": "C", "X10": 1, "X10": 99}', '{"sample": "D"}, {"sample": "E"}']
    found = spark.createDataFrame([(x,) for x in bodies], "v string").select(F.explode(coverage_documents("v")).alias("m"))
    assert [(r["sample"], r["x10"]) for r in found.select(*coverage_fields("m")).collect()] == [("C", 99.0)]


def test_days_begin_at_midnight_utc_in_any_session(spark):
    b = ArchiveBuilder()
    folder = b.sample_dir("Nextseq", "Exome", "220501_A_1", "Sample_CP1")
    b.deliver("status", f"{folder}/CP1.cnv.qc", status_body("PASS"))
    archive, results = b.archive(spark), []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            late = [r["delay_days"] for r in late_deliveries(archive).collect()]
            results.append((late, archive.landed_by("2022-06-01 11:59:59").status_files.count()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
    assert len(results[0][0]) == 1


def test_samples_without_a_status_are_scored(spark):
    features = "specificity double, mean_qs double, perfect_index double, q30 double, x10 double, x20 double, x50 double, mean_coverage double"
    key = ("Nextseq", "Exome", "210104_A_1")
    graded = spark.createDataFrame(
        [(*key, f"S{i}", 80.0, 36.0, 96.0, 90.0 - i % 7, 99.0, 98.0 - i % 3, 97.0 - 20 * (i % 2), 200.0) for i in range(40)],
        f"platform string, panel string, run_id string, sample_key string, {features}",
    )
    status = [(*key, f"S{i}", "FAIL" if i % 2 else "PASS") for i in range(38)] + [(*key, "S38", None)]
    cnv = spark.createDataFrame(status, "platform string, panel string, run_id string, sample string, cnv_qc string")
    scored = {r["sample"]: r for r in cnv_failure_predictor(cnv, graded).collect()}
    assert len(scored) == 40
    assert {s: (scored[s]["split"], scored[s]["predicted_fail"]) for s in ("S38", "S39")} == {"S38": ("new", False), "S39": ("new", True)}
