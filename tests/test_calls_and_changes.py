"""Call frequencies, gene look-ups, report changes and misnamed files, with results counted by hand or by brute force."""

from __future__ import annotations

import glob
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import ArchiveBuilder, coverage_body, later, status_body
from cnvwatch.operators.report import row_changes
from cnvwatch.plans.report import QcReport

CALLS = "platform string, panel string, run_id string, sample string, line_no bigint, chromosome string, start bigint, end bigint, type string"


def shares(a, b):
    return 2 * (min(a[1], b[1]) - max(a[0], b[0])) >= max(a[1] - a[0], b[1] - b[0])


def test_midpoints_and_lengths_decide_a_match():
    rng = np.random.default_rng(0)
    for a, m, b, n in rng.integers(1, 60, (3000, 4)):
        one, other = (a, a + m), (b, b + n)
        middle = all(2 * y[0] <= x[0] + x[1] <= 2 * y[1] for x, y in ((one, other), (other, one)))
        assert shares(one, other) == (middle and m <= 2 * n and n <= 2 * m)


def archive_with_changes():
    b = ArchiveBuilder()
    for accession in ("CP1", "CP2", "CP3"):
        folder = b.sample_dir("Nextseq", "Exome", "210104_A_1", f"Sample_{accession}")
        b.deliver("status", f"{folder}/{accession}.cnv.qc", status_body("PASS"))
        b.deliver("coverage", f"{folder}/{accession}.coverage.json", coverage_body(accession, 36, 90, 99, 98, 97, 60, 200), later(5 if accession == "CP3" else 0))
    b.deliver("status", f"{b.sample_dir('Nextseq', 'Exome', '210104_A_1', 'Sample_CP2')}/CP2.cnv.qc", status_body("FAIL"), later(3))
    return b


def test_changes_of_the_report(spark):
    archive = archive_with_changes().archive(spark)
    old, new = (QcReport(a).all_samples for a in (archive.landed_by("2022-06-02"), archive))
    changes = row_changes(old, new).collect()
    assert sorted((r["change"], r["sample"], r["cnv_qc"]) for r in changes) == [("added", "CP2", "FAIL"), ("added", "CP3", "PASS"), ("removed", "CP2", "PASS")]
    rng = random.Random(1)
    bags = [[(rng.choice([None, 1, 2]), rng.choice(["a", None])) for _ in range(n)] for n in (40, 55)]
    frames = [spark.createDataFrame(bag, "x int, y string") for bag in bags]
    signed = Counter(bags[0])
    found = row_changes(*frames).collect()
    for change, *row in found:
        signed[tuple(row)] += 1 if change == "added" else -1
    assert signed == Counter(bags[1])
    assert len({tuple(r[1:]) for r in found}) == len(set(map(tuple, found)))
