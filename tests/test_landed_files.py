"""Feeds landed in several runs: each run reads only new files, and the tables equal those of a single run."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from conftest import ArchiveBuilder, coverage_body
from cnvwatch.plans.report import QcReport
from cnvwatch.streaming.buckets import BucketedTable

TABLES = ("status_files", "metrics_files", "coverage_files", "bed_lines")


def land(archive, folder, part):
    """Add the deliveries as one more file of each feed; the listing and layouts are replaced."""
    for table in TABLES:
        getattr(archive, table).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    archive.tree.write.mode("overwrite").parquet(f"{folder}/tree_entries.parquet")
    archive.layouts.write.mode("overwrite").parquet(f"{folder}/panel_layouts.parquet")


def expected(deliveries, listed):
    """The summary worked out delivery by delivery."""
    bodies, lines = defaultdict(dict), defaultdict(dict)
    for kind, rows in deliveries.items():
        for path, landed, *body in rows:
            if kind == "bed":
                lines[path].setdefault(landed, {})[body[0]] = body[1]
            else:
                bodies[kind, path][landed] = max(body[0].encode(), bodies[kind, path].get(landed, b""))
    rows = {(kind, path): (max(found), len(found), path in listed, len(found[max(found)])) for (kind, path), found in bodies.items()}
    for path, found in lines.items():
        rows["bed", path] = (max(found), len(found), path in listed, sum(len(line.encode()) + 1 for line in found[max(found)].values()))
    return rows


def test_a_merge_rewrites_only_its_buckets_and_can_be_repeated(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k int, n int", ["k"], buckets=8)
    rows = spark.range(100).selectExpr("cast(id as int) k", "1 n")
    for version, batch in enumerate([rows, rows.where("k = 7"), rows.where("k = 7")]):
        for _ in range(2):
            table.merge(batch, version, lambda old, new: old.union(new).groupBy("k").agg({"n": "sum"}).selectExpr("k", "cast(`sum(n)` as int) n"))
    assert {r["k"]: r["n"] for r in table.read().collect()} == {k: 3 if k == 7 else 1 for k in range(100)}
    assert table.read(1).where("n > 1").count() == 0
    assert [len([n for n in os.listdir(f"{scratch}/t/v={v:012d}") if n.startswith("bucket")]) for v in range(3)] == [8, 1, 1]


def test_coverage_files_are_scanned_once_for_the_filled_table(spark, scratch):
    b = ArchiveBuilder()
    folder = b.sample_dir("Nextseq", "Exome", "210104_A_1", "Sample_CP1")
    b.deliver("coverage", f"{folder}/CP1.coverage.json", coverage_body("CP1", 36, 90, 99, 98, 97, 60, 200))
    land(b.archive(spark), f"{scratch}/feeds", 0)
    plan = QcReport.load(spark, f"{scratch}/feeds").coverage_stats._jdf.queryExecution().toString()
    assert "from_json" not in plan
