"""Edge cases of the file parsers and name rules, evaluated as Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cnvwatch.functions import coverage_sample_key, is_clinical, is_control, round_half_even_2
from cnvwatch.sources.parsers import (
    call_fields,
    call_parts,
    coverage_documents,
    coverage_fields,
    is_call_line,
    metrics_fields,
    metrics_parts,
    qc_status,
)


def one_col(spark, values, expr, dtype="string", by_name=False):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v" if by_name else F.col("v"))).collect()]


@pytest.mark.parametrize("body,expected", [
    ("#QC PASS\n", "PASS"),
    ("#QC FAIL\n#QC PASS\n", "PASS"),
    ("#QC PASS\n#QC_REASON low_depth\n", "low_depth"),
    ("#QC  PASS\n", ""),
    ("#QC\tPASS\n", None),
    ("#SAMPLE\tx\n", ""),
    ("", ""),
    ("#QC pass\r\n", "pass"),
    ("#QC PASS   \n\n", "PASS"),
    ("#QC PASS\r#NOTE x\r", "PASS"),
])
def test_qc_status(spark, body, expected):
    assert one_col(spark, [body], qc_status, by_name=True) == [expected]


@pytest.mark.parametrize("body,expected", [
    ("sample\tsegments\tstdev\tmad\tiqr\tbivar\nS\t1\t0.25\t0.125\t0.25\t0.125\n", [0.25, 0.125, 0.25, 0.125]),
    ("sample\ta\nS\t1\t0.1\tNA\tnan\t1e-2\r\n", [0.1, None, None, 0.01]),
    ("sample\tsegments\tstdev\tmad\tiqr\tbivar\n", [None, None, None, None]),
    ("S\t1\t1\t2\t3\t4\nT\t1\t9\t9\t9\t9\n", [1.0, 2.0, 3.0, 4.0]),
    ("S\t1\t1\t2\n", [1.0, 2.0, None, None]),
    ("S\t1\t1\t2\t3\t4\t5\n", [1.0, 2.0, 3.0, 4.0]),
    ("S\t1\tinf\t-Infinity\t1e999\t.5\n", [None, None, None, 0.5]),
])
def test_metrics(spark, body, expected):
    df = spark.createDataFrame([(body,)], "v string").select(metrics_parts("v").alias("p")).select(*metrics_fields("p"))
    assert list(df.collect()[0]) == expected


@pytest.mark.parametrize("line,is_call", [
    ("chr1\t1\t2\tDEL\tA\t0.5\t1\tdepth", True),
    ("#Chromosome\tstart", False),
    ("Chromosome\tstart\tend", True),
    ("", False),
    ("   \t ", False),
    ("\t# indented comment", False),
    ("chr1\t1\t2\tDEL # note", True),
    ("\r", False),
])
def test_call_lines(spark, line, is_call):
    assert one_col(spark, [line], is_call_line, by_name=True) == [is_call]


def test_call_fields_typed(spark):
    df = spark.createDataFrame([("chr7\t100\t250\tDUP\tG1,G2\t1.5\t3\tsplit\r",), ("1\tx\t2",)], "v string")
    rows = df.select(call_parts("v").alias("p")).select(*call_fields("p")).collect()
    assert tuple(rows[0]) == ("chr7", 100, 250, "DUP", "G1,G2", 1.5, 3.0, "split")
    assert tuple(rows[1]) == ("1", None, 2, None, None, None, None, None)


def test_coverage_documents_and_profiles(spark):
    bodies = [
        '{"sample": "A.trim", "X10": 99, "X20": "98", "X100": 50, "mean_QS": NaN}',
        '[{"sample": "B", "X1000": null, "X100": 40, "X150": 90}, 5, {"sample": "C"}]',
        '{"sample": "T',
        "",
        "[]",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "v string")
    recs = df.select(F.explode(coverage_documents("v")).alias("m")).select(*coverage_fields("m"))
    rows = {r["sample"]: r.asDict() for r in recs.collect()}
    assert set(rows) == {"A.trim", "B", "C"}
    assert rows["A.trim"]["x20"] == 98.0 and rows["A.trim"]["x100"] == 50.0 and rows["A.trim"]["mean_qs"] is None
    assert rows["B"]["is_deep"] is True and rows["B"]["x100"] is None and rows["B"]["x150"] == 90.0
    assert rows["C"]["is_deep"] is False and rows["C"]["x10"] is None


@pytest.mark.parametrize("sample,key", [
    ("A.trim", "A"), ("A_trim", "A"), ("A_trimmed", "Amed"), ("trimA", "trimA"), ("A.TRIM", "A.TRIM"), (None, None),
])
def test_coverage_sample_key(spark, sample, key):
    assert one_col(spark, [sample], coverage_sample_key) == [key]


def test_name_rules(spark):
    names = ["xNEGx", "Neg1", "neg1", "HRD1", "rd1", "NTC2"]
    assert one_col(spark, names, is_control) == [True, True, False, False, False, False]
    assert one_col(spark, names, is_clinical) == [True, True, True, False, True, True]


def test_round_half_even(spark):
    assert one_col(spark, [0.125, 0.545, 0.575, 6.666666], round_half_even_2, "double") == [0.12, 0.55, 0.57, 6.67]
