"""Monitoring views over the sample report and the run statistics.

Run-level views work on `run_stats` (one row per run, small by nature);
sample-level views are single grouped aggregates over the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_NAMING, NamingRules
from cnvwatch.functions.qc import dispersion_sum, failure_rate, is_cnv_pass
from cnvwatch.operators.ranges import cut_by_data
from cnvwatch.operators.ranking import top_k

COHORT = ["platform", "panel"]
RUN_KEY = ["platform", "panel", "run_id"]


def runs_without_cnv_pass(run_stats: DataFrame) -> DataFrame:
    """Runs where no row passed CNV QC."""
    return run_stats.where(F.col("num_samples_passing_cnv_qc") == 0).select(*RUN_KEY, "num_samples", "mad_iqr_bivar_sum")


def top_noisy_runs(run_stats: DataFrame, k: int = 5) -> DataFrame:
    """Per cohort, the k runs with the highest mean dispersion sum (ties by run_id)."""
    ranked = top_k(run_stats, COHORT, [F.desc("mad_iqr_bivar_sum"), F.asc("run_id")], k)
    return ranked.select(*COHORT, "rank", "run_id", "mad_iqr_bivar_sum", "cnv_failure_rate")


def top_samples_by_calls(cnv_samples: DataFrame, k: int = 10) -> DataFrame:
    """Per cohort, the k sample folders with the most calls (then run_id, sample ascending)."""
    ranked = top_k(cnv_samples, COHORT, [F.desc("cnv_calls"), F.asc("run_id"), F.asc("sample")], k,
                   spread=["run_id", "sample"])
    return ranked.select(*COHORT, "rank", "run_id", "sample", "cnv_calls")


def approx_metric_quantiles(report: DataFrame, metrics: tuple[str, ...] = ("mean_coverage", "mad_iqr_bivar_sum"),
                            accuracy: int = 10_000) -> DataFrame:
    """Per run and metric: non-null count and approximate 10th, 50th and 90th percentiles (a mergeable sketch)."""
    values = report.select(*RUN_KEY, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
    ])).alias("m")).select(*RUN_KEY, "m.metric", "m.v").where(F.col("v").isNotNull())
    q = values.groupBy(*RUN_KEY, "metric").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return q.select(*RUN_KEY, "metric", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def coverage_pass_rate_by_run(report: DataFrame) -> DataFrame:
    """Per run: rows passing the current and the older coverage grade, and rows where they disagree."""
    cur = F.col("exome_qc_updated") == "PASS"
    old = F.col("exome_qc_old") == "PASS"
    per_run = report.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(cur).alias("num_coverage_pass"),
        F.count_if(old).alias("num_legacy_pass"),
        F.count_if(old & (F.col("exome_qc_updated") == "FAIL")).alias("num_disagree"),
    )
    return per_run.withColumn("coverage_pass_rate", F.col("num_coverage_pass") / F.col("num_rows"))


def coverage_pass_rate_drift(per_run: DataFrame, window_runs: int = 5, min_drop: float = 0.2) -> DataFrame:
    """Runs whose coverage pass rate falls against the runs just before them in the same cohort.

    `per_run` is the output of `coverage_pass_rate_by_run`. In run id order,
    each run is compared with the pooled pass rate (passes over rows) of up to
    `window_runs` preceding runs of its cohort; a run is listed when its own
    rate is lower by at least `min_drop`. The first run of a cohort has no
    baseline and is never listed. The window holds one row per run, so a
    cohort's work is bounded by its number of runs, not by its samples.
    """
    order = Window.partitionBy(*COHORT).orderBy("run_id")
    before = order.rowsBetween(-window_runs, -1)
    compared = per_run.select(
        *RUN_KEY,
        "num_rows",
        "coverage_pass_rate",
        F.sum("num_rows").over(before).alias("baseline_rows"),
        (F.sum("num_coverage_pass").over(before) / F.sum("num_rows").over(before)).alias("baseline_pass_rate"),
    ).withColumn("rate_drop", F.col("baseline_pass_rate") - F.col("coverage_pass_rate"))
    return compared.where(F.col("rate_drop") >= F.lit(min_drop))


def cnv_coverage_concordance(report: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Per cohort: two-by-two counts of CNV pass/fail against current coverage pass/fail, and agreement."""
    cnv_ok = is_cnv_pass(F.col("cnv_qc"), naming)
    cov_ok = F.coalesce(F.col("exome_qc_updated") == "PASS", F.lit(False))
    per = report.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cnv_ok & cov_ok).alias("cnv_pass_cov_pass"),
        F.count_if(cnv_ok & ~cov_ok).alias("cnv_pass_cov_fail"),
        F.count_if(~cnv_ok & cov_ok).alias("cnv_fail_cov_pass"),
        F.count_if(~cnv_ok & ~cov_ok).alias("cnv_fail_cov_fail"),
    )
    return per.withColumn(
        "agreement", (F.col("cnv_pass_cov_pass") + F.col("cnv_fail_cov_fail")) / F.col("rows")
    )


def instrument_failure_rates(run_stats: DataFrame) -> DataFrame:
    """Per cohort and instrument (second '_' piece of the run id): runs, samples, passes, failure rate."""
    instrument = F.when(F.col("run_id").contains("_"), F.get(F.split("run_id", "_", -1), 1))
    per = run_stats.withColumn("instrument", instrument).groupBy(*COHORT, "instrument").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("num_samples").cast("bigint").alias("num_samples"),
        F.sum("num_samples_passing_cnv_qc").cast("bigint").alias("num_passing"),
    )
    return per.withColumn("failure_rate", failure_rate(F.col("num_passing"), F.col("num_samples")))


def monthly_cohort_trend(clinical: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Per cohort and run month (from the YYMMDD run id): runs, rows, passes, failure rate, mean noise."""
    month = F.concat(F.lit("20"), F.substring("run_id", 1, 2), F.lit("-"), F.substring("run_id", 3, 2))
    per = clinical.withColumn("run_month", month).groupBy(*COHORT, "run_month").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("num_samples"),
        F.count_if(is_cnv_pass(F.col("cnv_qc"), naming)).alias("num_passing"),
        F.avg("mad_iqr_bivar_sum").alias("mean_mad_iqr_bivar_sum"),
    )
    return per.select(*COHORT, "run_month", "runs", "num_samples", "num_passing",
                      failure_rate(F.col("num_passing"), F.col("num_samples")).alias("failure_rate"),
                      "mean_mad_iqr_bivar_sum")


def cohort_failure_rollup(clinical: DataFrame, naming: NamingRules = DEFAULT_NAMING) -> DataFrame:
    """Clinical failure counts by cohort, by platform, by panel and overall (a cube over platform, panel)."""
    per = clinical.cube("platform", "panel").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("num_samples"),
        F.count_if(is_cnv_pass(F.col("cnv_qc"), naming)).alias("num_passing"),
    )
    level = (F.when(F.col("gid") == 0, "cohort").when(F.col("gid") == 1, "platform")
             .when(F.col("gid") == 2, "panel").otherwise("all"))
    return per.select(level.alias("level"), "platform", "panel", "num_samples", "num_passing",
                      failure_rate(F.col("num_passing"), F.col("num_samples")).alias("failure_rate"))


def rolling_run_failure_rate(run_stats: DataFrame, window_runs: int = 5) -> DataFrame:
    """Per cohort, in run id order: failure rate over each run and up to `window_runs - 1` runs before it."""
    order = Window.partitionBy(*COHORT).orderBy("run_id")
    frame = order.rowsBetween(-(window_runs - 1), 0)
    failed = F.col("num_samples") - F.col("num_samples_passing_cnv_qc")
    return run_stats.select(
        *RUN_KEY,
        F.row_number().over(order).cast("bigint").alias("run_order"),
        (F.sum(failed).over(frame) / F.sum("num_samples").over(frame)).alias("rolling_failure_rate"),
    )


def run_outliers(run_stats: DataFrame, metrics: tuple[str, ...] = ("mad_iqr_bivar_sum", "mean_coverage"),
                 z_limit: float = 3.0) -> DataFrame:
    """Runs whose value lies more than `z_limit` population standard deviations from the cohort mean over runs."""
    values = run_stats.select(*RUN_KEY, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select(*RUN_KEY, "m.metric", "m.value")
    cohort = values.groupBy(*COHORT, "metric").agg(
        F.avg("value").alias("cohort_mean"), F.stddev_pop("value").alias("cohort_std")
    )
    scored = values.join(cohort, [*COHORT, "metric"]).where(F.col("cohort_std") > 0).withColumn(
        "z", (F.col("value") - F.col("cohort_mean")) / F.col("cohort_std")
    )
    return scored.where(F.abs("z") > z_limit).select(*RUN_KEY, "metric", "value", "cohort_mean", "cohort_std", "z")


def metric_correlations(report: DataFrame, xs: tuple[str, ...] = ("x10", "x20", "x50", "x100", "mean_coverage"),
                        ys: tuple[str, ...] = ("mad_iqr_bivar_sum", "cnv_calls")) -> DataFrame:
    """Per cohort, Pearson r of each coverage metric with the noise sum and the call count.

    r is NULL with fewer than two complete pairs or when either column is constant.
    """
    def correlation(x: str, y: str) -> Column:
        # These sums take only rows where both values are present.
        n, cov, of_x, of_y = (f(F.col(y).cast("double"), F.col(x).cast("double")) for f in (F.regr_count, F.regr_sxy, F.regr_sxx, F.regr_syy))
        r = F.when((of_x > 0) & (of_y > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / (F.sqrt(of_x) * F.sqrt(of_y)))))
        return F.struct(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), n.alias("n"), r.alias("r"))

    of_cohort = report.groupBy(*COHORT).agg(F.array(*[correlation(x, y) for x in xs for y in ys]).alias("pairs"))
    return of_cohort.select(*COHORT, F.inline("pairs"))


def sample_latest_result(by_run: DataFrame) -> DataFrame:
    """Per cohort and accession: the report row of the latest run (greatest run id).

    Within that run the row with the greatest mean_coverage, then x10, wins
    (NULLs last). One aggregation with a max over an ordered struct.
    """
    key = F.struct(
        F.col("run_id"),
        F.col("mean_coverage").isNotNull().alias("c_known"), F.col("mean_coverage"),
        F.col("x10").isNotNull().alias("x_known"), F.col("x10"),
        F.col("cnv_qc"), F.col("exome_qc_updated"), F.col("cnv_calls"), F.col("mad_iqr_bivar_sum"),
    )
    best = by_run.groupBy(*COHORT, "sample").agg(
        F.count_distinct("run_id").alias("runs"), F.max(key).alias("b")
    )
    return best.select(*COHORT, "sample", "runs", "b.run_id", "b.cnv_qc", "b.exome_qc_updated", "b.cnv_calls",
                       "b.mean_coverage", "b.mad_iqr_bivar_sum")


def join_fanout_audit(layouts: DataFrame, by_sample: DataFrame, by_run: DataFrame) -> DataFrame:
    """Per cohort: rows of the sample-matched and run-matched reports and the difference."""
    a = by_sample.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("rows_by_sample"))
    b = by_run.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("rows_by_run"))
    out = layouts.select(*COHORT).join(a, COHORT, "left").join(b, COHORT, "left").select(
        *COHORT,
        F.coalesce(F.col("rows_by_sample"), F.lit(0)).alias("rows_by_sample"),
        F.coalesce(F.col("rows_by_run"), F.lit(0)).alias("rows_by_run"),
    )
    return out.withColumn("extra_rows", F.col("rows_by_sample") - F.col("rows_by_run"))


def report_dropouts(cnv_samples: DataFrame, keyed_records: DataFrame) -> DataFrame:
    """CNV rows and coverage records the report's sample match drops for want of a partner."""
    cov_keys = keyed_records.select(*COHORT, F.col("sample_key").alias("sample")).where(F.col("sample").isNotNull())
    cnv_keys = cnv_samples.select(*COHORT, F.col("sample").alias("sample_key"))
    cnv_side = cnv_samples.join(cov_keys.distinct(), [*COHORT, "sample"], "left_anti").select(
        F.lit("cnv").alias("side"), *COHORT, "run_id", "sample", F.lit(None).cast("string").alias("file_path")
    )
    cov_side = keyed_records.join(cnv_keys.distinct(), [*COHORT, "sample_key"], "left_anti").select(
        F.lit("coverage").alias("side"), *COHORT, "run_id", F.col("sample_key").alias("sample"), "file_path"
    )
    return cnv_side.unionByName(cov_side)


def oversized_bed_files(counts: DataFrame, factor: float = 10.0, min_calls: int = 100) -> DataFrame:
    """Samples with at least `min_calls` calls and more than `factor` times their cohort's median.

    The exact median is kept as a value-to-count map per cohort, so its size
    is the number of distinct call counts, not of samples.
    """
    cohort = counts.groupBy(*COHORT).agg(
        F.percentile("cnv_calls", 0.5).alias("median_calls"), F.sum("cnv_calls").alias("total_calls")
    )
    flagged = counts.join(cohort, COHORT).where(
        (F.col("cnv_calls") >= min_calls) & (F.col("cnv_calls") > F.col("median_calls") * factor)
        & (F.col("total_calls") > 0)
    )
    return flagged.select(*RUN_KEY, "sample", "cnv_calls", "median_calls",
                          (F.col("cnv_calls") / F.col("total_calls")).alias("share"))


def noise_threshold_calibration(cnv_samples: DataFrame, naming: NamingRules = DEFAULT_NAMING, ranges: int | None = None) -> DataFrame:
    """Per cohort, the noise-sum cut-off t maximising Youden's J for the rule 'FAIL when noise > t'.

    Rows are first reduced to one per distinct noise value with pass and fail
    counts; cumulative counts over those values give sensitivity and
    specificity of every candidate t. They are summed up within ranges of values,
    since a cohort has almost as many values as rows. Ties go to the smallest t.
    """
    labelled = cnv_samples.where(F.col("cnv_qc").isin(naming.pass_status, "FAIL")).withColumn(
        "noise", dispersion_sum(F.col("mad"), F.col("iqr"), F.col("bivar"))
    ).where(F.col("noise").isNotNull())
    is_pass = F.col("cnv_qc") == naming.pass_status
    per_value = labelled.groupBy(*COHORT, "noise").agg(
        F.count_if(is_pass).alias("n_p"), F.count_if(~is_pass).alias("n_f")
    )
    per_value = cut_by_data(per_value, COHORT, ["noise"], ranges)
    upto = Window.partitionBy(*COHORT, "range_no").orderBy("noise").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each cohort and range.
    whole = Window.partitionBy(*COHORT)
    earlier = whole.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_value.groupBy(*COHORT, "range_no").agg(F.sum("n_p").alias("p"), F.sum("n_f").alias("f")).select(
        *COHORT, "range_no",
        F.coalesce(F.sum("p").over(earlier), F.lit(0)).alias("pass_before"),
        F.coalesce(F.sum("f").over(earlier), F.lit(0)).alias("fail_before"),
        F.sum("p").over(whole).alias("n_pass"),
        F.sum("f").over(whole).alias("n_fail"),
    )
    scored = (
        per_value
        .withColumn("pass_here", F.sum("n_p").over(upto))
        .withColumn("fail_here", F.sum("n_f").over(upto))
        .join(totals, [*COHORT, "range_no"])
        .withColumn("pass_le", F.col("pass_before") + F.col("pass_here"))
        .withColumn("fail_le", F.col("fail_before") + F.col("fail_here"))
        .where((F.col("n_pass") > 0) & (F.col("n_fail") > 0))
        .withColumn("sensitivity", (F.col("n_fail") - F.col("fail_le")) / F.col("n_fail"))
        .withColumn("specificity", F.col("pass_le") / F.col("n_pass"))
        .withColumn("youden", F.col("sensitivity") + F.col("specificity") - 1.0)
    )
    best = top_k(scored, COHORT, [F.desc("youden"), F.asc("noise")], 1, spread=["noise"])
    return best.select(*COHORT, F.col("noise").alias("threshold"), "youden", "sensitivity", "specificity",
                       F.col("n_pass").cast("bigint").alias("n_pass"), F.col("n_fail").cast("bigint").alias("n_fail"))
