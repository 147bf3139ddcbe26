"""Steps that many jobs share are done once: feeds are read, lines shuffled and tables joined no more often than needed."""

from __future__ import annotations

import pyarrow as pa
from conftest import T0, ArchiveBuilder, bed_body, coverage_body, metrics_body, status_body
from pyspark.sql import functions as F

from cnvwatch.operators import cnv, predictor
from cnvwatch.plans import streams
from cnvwatch.plans.report import QcReport
from cnvwatch.sources import catalog, landing
from cnvwatch.sources.archive import BODY_FEED_SCHEMA, TABLE_SCHEMAS
from cnvwatch.streaming import feeds, incremental


def _archive(spark):
    build = ArchiveBuilder()
    for i in range(3):
        folder = build.sample_dir("Nextseq", "Exome", "220501_NB1_0001_A", f"Sample_S{i}")
        build.deliver("status", f"{folder}/S{i}.cnv.qc", status_body("PASS"))
        build.deliver("metrics", f"{folder}/S{i}.metrics", metrics_body(f"S{i}", 0.1, 0.1, 0.1, 0.1))
        build.deliver("coverage", f"{folder}/S{i}.coverage.json", coverage_body(f"S{i}", 35, 90, 99, 98, 90, 80, 120))
        build.deliver("bed", f"{folder}/S{i}.cnv.bed", bed_body(3 + i))
    return build.archive(spark)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_new_files_of_a_feed_make_one_batch(spark, scratch):
    rows = [(f"/a/{i}.cnv.qc", T0, "#QC PASS") for i in range(70)]
    spark.createDataFrame(rows, BODY_FEED_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/status_files.parquet")
    batches = []
    feeds.finish(feeds.follow(spark, scratch, "status_files", lambda batch, epoch: batches.append(batch.count()), f"{scratch}/checkpoint"))
    assert batches == [70]


def test_a_report_for_a_prefix_leaves_out_files_of_other_runs(spark):
    build = ArchiveBuilder()
    for run in ("220501_A", "220601_B"):
        folder = build.sample_dir("Nextseq", "Exome", run, "Sample_220501")
        build.deliver("status", f"{folder}/220501.cnv.qc", status_body("PASS"))
        build.deliver("bed", f"{folder}/220501.cnv.bed", bed_body(3))
    archive = build.archive(spark)
    found = QcReport(archive, prefix="2205").archive
    for table, path in ((found.status_files, "file_path"), (found.bed_lines, "file_path"), (found.tree, "entry_path")):
        paths = [r[path] for r in table.select(path).collect()]
        assert paths and all("/220501_A" in p for p in paths)
    assert QcReport(archive).archive.status_files.count() == 2


def test_calls_are_counted_in_one_pass_over_the_lines(spark):
    counts = cnv.call_counts_by_file(_archive(spark).bed_lines)
    assert "Join" not in _plan(counts)
    assert sorted(r["cnv_calls"] for r in counts.collect()) == [3, 4, 5]


def test_repeated_bed_lines_are_removed_where_the_join_put_them(spark):
    archive = _archive(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = landing.current_bed_lines(archive.bed_lines.union(archive.bed_lines))
        assert "Exchange" not in _plan(lines).split("SortMergeJoin")[0]
        assert lines.count() == archive.bed_lines.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_failure_model_scores_rows_that_were_joined_once(spark):
    key = "platform string, panel string, run_id string"
    samples = [("Nextseq", "Exome", "R", f"S{i}", "PASS" if i % 3 else "FAIL") for i in range(60)]
    graded = [("Nextseq", "Exome", "R", f"S{i}", *[float(i % 3 + j) for j in range(8)]) for i in range(60)]
    features = ", ".join(f"{name} double" for name in predictor.FEATURES)
    scored = predictor.cnv_failure_predictor(
        spark.createDataFrame(samples, f"{key}, sample string, cnv_qc string"), spark.createDataFrame(graded, f"{key}, sample_key string, {features}"))
    assert "Join" not in _plan(scored)
    assert all(r["predicted_fail"] == (r["cnv_qc"] == "FAIL") for r in scored.collect())


def test_a_batch_searches_the_listing_once(spark, scratch, monkeypatch):
    searched = []
    contents = catalog.folder_contents
    monkeypatch.setattr(catalog, "folder_contents", lambda *a, **k: searched.append(1) or contents(*a, **k))
    archive = _archive(spark)
    stats = incremental.incremental_run_stats(spark, archive, incremental.split_feeds(archive, 1)[0], scratch)
    assert len(searched) == 1
    assert [r["num_samples"] for r in stats.collect()] == [3]


def test_batches_of_one_listing_share_its_search(spark, scratch, monkeypatch):
    searched = []
    contents = catalog.folder_contents
    monkeypatch.setattr(catalog, "folder_contents", lambda *a, **k: searched.append(1) or contents(*a, **k))
    archive = _archive(spark)
    for table in TABLE_SCHEMAS:
        frame = {"panel_layouts": archive.layouts, "tree_entries": archive.tree}.get(table) or getattr(archive, table)
        frame.write.parquet(f"{scratch}/{table}.parquet")
    stats = streams.incremental_run_stats(spark, scratch, batches=2, root=archive.root)
    assert len(searched) == 1
    assert [r["num_samples"] for r in stats.collect()] == [3]
    table = streams.upsert_cnv_samples(spark, scratch, batches=2, root=archive.root)
    assert len(searched) == 2
    assert sorted(r["cnv_calls"] for r in table.collect()) == [3, 4, 5]


def test_rows_of_a_batch_are_read_once_to_know_them_and_once_to_merge_them(spark, scratch):
    archive = _archive(spark)
    batch = incremental.split_feeds(archive, 1)[0]
    rows = sum(df.count() for df in batch.values())
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda path: read.add(1) or True, "boolean")
    incremental.incremental_run_stats(spark, archive, {table: df.where(seen("file_path")) for table, df in batch.items()}, scratch)
    assert read.value == 2 * rows
