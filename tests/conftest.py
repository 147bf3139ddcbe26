"""Shared fixtures: one local Spark session and builders for small archives."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from cnvwatch.sources.archive import BED_FEED_SCHEMA, BODY_FEED_SCHEMA, LAYOUT_SCHEMA, TREE_SCHEMA, Archive

ROOT = "/vault/ngs"
LAYOUTS = [
    ("Nextseq", "Exome", "Aligned_Exome_SGX", "Project_71_Exome", ".coverage.json"),
    ("Novaseq", "Exome", "Aligned_Exome_SGX", "Project_371_Exome", ".coverage.json"),
    ("Nextseq", "Neuropathy", "Aligned_Panel_5501_SGX", "Project_5501_Neuropathy", ".trim.coverage.json"),
    ("Novaseq", "Neuropathy", "Aligned_Panel_5501_SGX", "Project_5501_Neuropathy", ".trim.coverage.json"),
    ("Nextseq", "LynchHRD", "Aligned_Panel_162_SGX", "Project_162_lynchHRD", ".coverage.json"),
    ("Novaseq", "LynchHRD", "Aligned_Panel_162_SGX", "Project_162_lynchHRD", ".coverage.json"),
]
LAYOUT_BY_COHORT = {(p, q): (a, d, s) for p, q, a, d, s in LAYOUTS}
T0 = datetime(2022, 6, 1, 12, 0, 0)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cnvwatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cnvwatch-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cnvwatch-run-")


def tables_dir(scale: str) -> str:
    """Folder of the archive tables at a scale, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


class ArchiveBuilder:
    """Builds a small archive: folders, listed files and their deliveries."""

    def __init__(self) -> None:
        self.tree: list[tuple] = []
        self.paths: set[str] = set()
        self.feeds: dict[str, list[tuple]] = {"status": [], "metrics": [], "coverage": [], "bed": []}

    def _add_dir(self, path: str) -> None:
        if path not in self.paths:
            self.paths.add(path)
            self.tree.append((path, True, None, T0))

    def listed(self, path: str, size: int = 10) -> None:
        """List a plain file (and its parent folders)."""
        parts = path.split("/")
        for i in range(4, len(parts)):
            self._add_dir("/".join(parts[:i]))
        if path not in self.paths:
            self.paths.add(path)
            self.tree.append((path, False, size, T0))

    def project(self, platform: str, panel: str, run_id: str) -> str:
        aligned, project, _ = LAYOUT_BY_COHORT[(platform, panel)]
        path = f"{ROOT}/{platform}/{run_id}/{aligned}/{project}"
        for i in range(4, len(path.split("/")) + 1):
            self._add_dir("/".join(path.split("/")[:i]))
        return path

    def sample_dir(self, platform: str, panel: str, run_id: str, folder: str) -> str:
        path = self.project(platform, panel, run_id) + "/" + folder
        self._add_dir(path)
        return path

    def deliver(self, kind: str, path: str, body, landed: datetime = T0, list_it: bool = True) -> None:
        if list_it:
            self.listed(path)
        if kind == "bed":
            for i, line in enumerate(body, start=1):
                self.feeds["bed"].append((path, landed, i, line))
        else:
            self.feeds[kind].append((path, landed, body))

    def archive(self, spark: SparkSession) -> Archive:
        frames = {
            "panel_layouts": spark.createDataFrame(LAYOUTS, LAYOUT_SCHEMA),
            "tree_entries": spark.createDataFrame(self.tree, TREE_SCHEMA),
            "status_files": spark.createDataFrame(self.feeds["status"], BODY_FEED_SCHEMA),
            "metrics_files": spark.createDataFrame(self.feeds["metrics"], BODY_FEED_SCHEMA),
            "coverage_files": spark.createDataFrame(self.feeds["coverage"], BODY_FEED_SCHEMA),
            "bed_lines": spark.createDataFrame(self.feeds["bed"], BED_FEED_SCHEMA),
        }
        return Archive.from_tables(frames, root=ROOT)


def status_body(status: str) -> str:
    return f"##format=cnv-status 3.1\n#SEGMENTS\t77\n#QC {status}\n"


def metrics_body(acc: str, stdev, mad, iqr, bivar) -> str:
    return f"sample\tsegments\tstdev\tmad\tiqr\tbivar\n{acc}\t120\t{stdev}\t{mad}\t{iqr}\t{bivar}\n"


def bed_body(n_calls: int, seed: int = 0) -> list[str]:
    lines = ["#Chromosome\tstart\tend\ttype\tgenes\tcoverage ratio\tcopy number\tmethod"]
    for i in range(n_calls):
        start = 1000 * (i + 1) + seed
        lines.append(f"chr{1 + i % 3}\t{start}\t{start + 500}\tDEL\tG{i % 4},G{(i + 1) % 4}\t0.5\t1\tdepth")
    return lines


def coverage_body(sample: str, mean_qs, q30, x10, x20, x50, x100, mean_coverage, **extra) -> str:
    doc = {"sample": sample, "specificity": 80, "mean_QS": mean_qs, "perfect_index": 96, "q30": q30,
           "X10": x10, "X20": x20, "X50": x50, "X100": x100, "pcr_dup_rate": 8, "mean_coverage": mean_coverage}
    doc.update(extra)
    return json.dumps(doc)


def later(days: float) -> datetime:
    return T0 + timedelta(days=days)
