"""Tables kept up to date by deliveries agree with the batch result, whatever arrives when."""

from __future__ import annotations

import glob
import hashlib

from pyspark.sql import functions as F

from cnvwatch.plans.report import QcReport
from cnvwatch.sources.archive import BODY_FEED_SCHEMA
from cnvwatch.sources.landing import current_bodies
from cnvwatch.streaming.buckets import BucketedTable
from cnvwatch.streaming.incremental import batch_identity, delivered_files, incremental_run_stats, upsert_cnv_samples
from conftest import T0, ArchiveBuilder, bed_body, coverage_body, later, metrics_body, status_body

FEEDS = ("status_files", "metrics_files", "coverage_files", "bed_lines")
RUNS = ("210104_A_1", "210105_A_2")


def batch_of(archive):
    return {name: getattr(archive, name) for name in FEEDS}


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def two_runs():
    """Sample CP1 is in both runs; the first run's records are all deep, so its x100 is unknown."""
    b = ArchiveBuilder()
    for run, accession in ((RUNS[0], "CP1"), (RUNS[0], "CP2"), (RUNS[1], "CP1"), (RUNS[1], "CP3")):
        folder = b.sample_dir("Nextseq", "LynchHRD", run, f"Sample_{accession}")
        deep = {"X150": 90, "X500": 50, "X1000": 10, "yield": 5} if run == RUNS[0] else {}
        b.deliver("status", f"{folder}/{accession}.cnv.qc", status_body("PASS"))
        b.deliver("metrics", f"{folder}/{accession}.metrics", metrics_body(accession, 0.1, 0.1, 0.2, 0.1))
        b.deliver("bed", f"{folder}/{accession}.cnv.bed", bed_body(2))
        b.deliver("coverage", f"{folder}/{accession}.coverage.json", coverage_body(accession, 36, 90, 99, 98, 97, 60, 200, **deep))
    return b


def next_delivery(b, kind, run, accession, suffix, body):
    folder = b.sample_dir("Nextseq", "LynchHRD", run, f"Sample_{accession}")
    more = ArchiveBuilder()
    more.deliver(kind, f"{folder}/{accession}{suffix}", body, later(3), list_it=False)
    b.deliver(kind, f"{folder}/{accession}{suffix}", body, later(3))
    return more


def test_new_delivery_after_the_first_run_changes_the_sample_table(spark, scratch):
    b = two_runs()
    upsert_cnv_samples(spark, b.archive(spark), batch_of(b.archive(spark)), scratch)
    more = next_delivery(b, "status", RUNS[0], "CP2", ".cnv.qc", status_body("FAIL"))
    for _ in range(2):  # the second time, the same deliveries come again
        table = upsert_cnv_samples(spark, b.archive(spark), batch_of(more.archive(spark)), scratch)
        assert {r["sample"]: r["cnv_qc"] for r in table.where(f"run_id = '{RUNS[0]}'").collect()} == {"CP1": "PASS", "CP2": "FAIL"}
    assert table.count() == 4


def test_run_statistics_follow_changed_fill_and_names_in_documents(spark, scratch):
    b = two_runs()
    incremental_run_stats(spark, b.archive(spark), batch_of(b.archive(spark)), scratch)
    deliveries = [
        # A standard record makes the run's deep records count X100 as 0.
        ("CP2", coverage_body("CP2", 36, 90, 99, 98, 97, 60, 200)),
        # A document that names another sample than its folder.
        ("CP2", coverage_body("CP3", 36, 90, 99, 98, 97, 44, 200)),
    ]
    for accession, body in deliveries:
        more = next_delivery(b, "coverage", RUNS[0], accession, ".coverage.json", body)
        table = incremental_run_stats(spark, b.archive(spark), batch_of(more.archive(spark)), scratch)
        assert rows(table) == rows(QcReport(b.archive(spark)).run_stats_clinical)


def test_a_run_loses_the_record_that_an_earlier_delivery_of_another_run_gave_it(spark, scratch):
    b = two_runs()
    next_delivery(b, "coverage", RUNS[0], "CP2", ".coverage.json", coverage_body("CP3", 36, 90, 99, 98, 97, 44, 200))
    incremental_run_stats(spark, b.archive(spark), batch_of(b.archive(spark)), scratch)
    folder = b.sample_dir("Nextseq", "LynchHRD", RUNS[0], "Sample_CP2")
    more = ArchiveBuilder()
    for build in (b, more):
        build.deliver("coverage", f"{folder}/CP2.coverage.json", coverage_body("CP2", 36, 90, 99, 98, 97, 44, 200), later(4), list_it=False)
    table = incremental_run_stats(spark, b.archive(spark), batch_of(more.archive(spark)), scratch)
    assert rows(table) == rows(QcReport(b.archive(spark)).run_stats_clinical)


def test_a_batch_is_known_by_all_its_rows(spark):
    def row(path, content):
        return path, T0, content

    feeds = [[row("a", "x"), row("a", "x"), row("b", None), row(None, "y")], [row("a", "x"), row("b", None), row(None, "y")], []]
    known = []
    for feed in feeds:
        df = spark.createDataFrame(feed, BODY_FEED_SCHEMA)
        ids = {batch_identity(delivered_files({"status_files": d})) for d in (df, df.orderBy(F.desc("file_path")))}
        sums = df.agg(F.count("*"), F.expr("bit_xor(xxhash64(file_path, landed_at, content))"), F.expr("sum(pmod(xxhash64(file_path, landed_at, content), 2147483648L))")).first()
        assert ids == {hashlib.sha256(":".join(map(str, ["status_files", *sums])).encode()).hexdigest()[:32]}
        known += ids
    assert len(set(known)) == 3


def test_a_replayed_merge_starts_from_the_version_before(spark, scratch):
    b = two_runs()
    feed = b.archive(spark).status_files
    table = BucketedTable(spark, f"{scratch}/bodies", "file_path string, landed_at timestamp, content string", ["file_path"], buckets=4)
    for version, following in ((0, 1), (1, 2), (1, 2)):
        table.merge(feed, version, lambda stored, new: current_bodies(stored.unionByName(new)))
        assert (table.read().count(), table.next_version()) == (4, following)


def test_a_batch_rewrites_only_the_parts_that_it_touches(spark, scratch):
    b = two_runs()
    upsert_cnv_samples(spark, b.archive(spark), batch_of(b.archive(spark)), scratch)
    more = next_delivery(b, "status", RUNS[0], "CP2", ".cnv.qc", status_body("FAIL"))
    upsert_cnv_samples(spark, b.archive(spark), batch_of(more.archive(spark)), scratch)
    for table, written in (("status_files", 1), ("metrics_files", 0), ("bed_calls", 0), ("cnv_samples", 1)):
        versions = sorted(glob.glob(f"{scratch}/{table}/v=*"))
        assert len(versions) == 2
        assert len(glob.glob(f"{versions[1]}/bucket=*")) == written
