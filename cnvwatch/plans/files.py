"""Jobs over the file feeds: parsed QC files, landing summaries, delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_ROOT
from cnvwatch.operators import audits, cnv, deliveries, monitoring
from cnvwatch.operators import coverage as cov
from cnvwatch.plans.discovery import CATALOG_CTES
from cnvwatch.plans.report import QcReport
from cnvwatch.sources import catalog
from cnvwatch.sources.archive import Archive


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once and whether the last body differs from the first."""
    return deliveries.redelivered_files(Archive.load(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str, max_days: float = 7.0, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files whose first delivery landed more than `max_days` after their run's date."""
    return deliveries.late_deliveries(Archive.load(spark, data_dir, root), max_days)


def status_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """CNV status of every delivery of each re-delivered status file, and whether it changed."""
    return deliveries.status_change_history(Archive.load(spark, data_dir).status_files)


def mislabelled_files(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Metrics and coverage files that name another sample than their folder."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return audits.mislabelled_files(r.sample_files, r.archive, r.naming)


def controls_summary(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Status, noise metrics and call count of every negative-control folder, computed as for samples."""
    r = QcReport.load(spark, data_dir, prefix, root)
    controls = r.samples.where("is_control").drop("is_control")
    folders = catalog.folder_contents(r.archive, controls, r.naming)
    return cnv.cnv_sample_table(folders, r.archive)


def read_qc_status(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """CNV status of every sample with a listed, delivered status file."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return cnv.read_qc_status(r.sample_files, r.archive)


def read_cnv_metrics(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Four noise metrics of every sample with a listed, delivered metrics file."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return cnv.read_cnv_metrics(r.sample_files, r.archive)


def read_cnv_calls(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Typed CNV calls of every listed BED file's current delivery."""
    return QcReport.load(spark, data_dir, prefix, root).cnv_calls


def cnv_call_counts(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Calls per sample with a listed BED file (0 when never delivered)."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return cnv.cnv_call_counts(r.sample_files, r.archive)


def qc_status_values(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, every distinct CNV status text read, with sample counts."""
    r = QcReport.load(spark, data_dir, prefix, root)
    status = cnv.read_qc_status(r.sample_files, r.archive)
    return status.groupBy("platform", "panel", "cnv_qc").agg(F.count(F.lit(1)).alias("samples")).withColumn(
        "is_pass", F.coalesce(F.col("cnv_qc") == r.naming.pass_status, F.lit(False))
    )


def oversized_bed_files(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Samples whose BED file holds far more calls than their cohort's median."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return monitoring.oversized_bed_files(cnv.cnv_call_counts(r.sample_files, r.archive))


def noise_threshold_calibration(spark: SparkSession, data_dir: str, prefix: str = "",
                                root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort, the noise-sum cut-off that best separates failed from passed CNV samples."""
    return monitoring.noise_threshold_calibration(QcReport.load(spark, data_dir, prefix, root).cnv_samples)


def read_coverage(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Parsed coverage records, profile applied, not filled."""
    return QcReport.load(spark, data_dir, prefix, root).coverage_records


def normalize_coverage_sample(spark: SparkSession, data_dir: str, prefix: str = "",
                              root: str = DEFAULT_ROOT) -> DataFrame:
    """Join key of each coverage record: the document's sample name without trim markers."""
    records = QcReport.load(spark, data_dir, prefix, root).coverage_records
    return cov.normalize_coverage_sample(records).select(
        "platform", "panel", "run_id", "file_path", "sample", "sample_key"
    )


def fill_coverage(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Coverage records zero-filled within each run in the columns its profiles use."""
    return QcReport.load(spark, data_dir, prefix, root).filled_coverage


def coverage_qc(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Current five-threshold coverage grade of every filled record."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return cov.coverage_qc(r.filled_coverage, r.coverage_rule).select(
        "platform", "panel", "run_id", "file_path", "sample", "is_deep",
        "mean_qs", "q30", "x10", "x20", "mean_coverage", "coverage_qc",
    )


def legacy_coverage_qc(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Older three-threshold coverage grade of every filled record."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return cov.legacy_coverage_qc(r.filled_coverage, r.legacy_rule).select(
        "platform", "panel", "run_id", "file_path", "sample", "x10", "x20", "mean_coverage", "exome_qc_old",
    )


def coverage_key_inventory(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort and top-level key of coverage documents: how often it appears and is null."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return audits.coverage_key_inventory(audits.raw_coverage_records(cov.coverage_bodies(r.sample_files, r.archive)))


def coverage_profile_mix(spark: SparkSession, data_dir: str, prefix: str = "", root: str = DEFAULT_ROOT) -> DataFrame:
    """Per run: standard and deep record counts and what X100 becomes for the deep ones."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return audits.coverage_profile_mix(audits.raw_coverage_records(cov.coverage_bodies(r.sample_files, r.archive)))


def coverage_failure_reasons(spark: SparkSession, data_dir: str, prefix: str = "",
                             root: str = DEFAULT_ROOT) -> DataFrame:
    """Per cohort and coverage criterion: records failing it, and failing it alone."""
    r = QcReport.load(spark, data_dir, prefix, root)
    return audits.coverage_failure_reasons(r.filled_coverage, r.coverage_rule)


# Reference SQL (DuckDB) for the CNV-side jobs, built on the catalog statement.
CNV_CTES = CATALOG_CTES + r""",
current_status AS (
  SELECT file_path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, content DESC) AS rn
    FROM status_files) WHERE rn = 1
),
current_metrics AS (
  SELECT file_path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, content DESC) AS rn
    FROM metrics_files) WHERE rn = 1
),
status_lines AS (
  SELECT file_path,
         list_filter(CASE WHEN content = '' THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END,
                     lambda x: starts_with(x, '#QC')) AS qc
  FROM current_status
),
status AS (
  SELECT file_path,
         CASE WHEN len(qc) = 0 THEN ''
              ELSE string_split(regexp_replace(qc[-1], '^\s+|\s+$', '', 'g'), ' ')[2] END AS cnv_qc
  FROM status_lines
),
metric_fields AS (
  SELECT file_path,
         string_split(regexp_replace(list_filter(
             CASE WHEN content = '' THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END,
             lambda x: NOT starts_with(x, 'sample'))[1], '^\s+|\s+$', '', 'g'), chr(9)) AS f
  FROM current_metrics
),
metrics AS (
  SELECT file_path,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS stdev,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS mad,
         CASE WHEN regexp_full_match(trim(f[5]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS iqr,
         CASE WHEN regexp_full_match(trim(f[6]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS bivar
  FROM metric_fields
),
bed_current AS (SELECT file_path, max(landed_at) AS landed_at FROM bed_lines GROUP BY file_path),
bed_calls AS (
  SELECT b.file_path, CAST(count(DISTINCT b.line_no) AS BIGINT) AS cnv_calls
  FROM bed_lines b JOIN bed_current c ON b.file_path = c.file_path AND b.landed_at = c.landed_at
  WHERE regexp_matches(regexp_replace(regexp_replace(b.line, '\r$', ''), '(?s)#.*', ''), '\S')
  GROUP BY b.file_path
),
bed_counts AS (
  SELECT c.file_path, coalesce(k.cnv_calls, 0) AS cnv_calls
  FROM bed_current c LEFT JOIN bed_calls k ON c.file_path = k.file_path
)
"""

READ_QC_STATUS_SQL = CNV_CTES + """
SELECT f.platform, f.panel, f.run_id, f.sample, s.cnv_qc
FROM flagged_files f JOIN status s ON s.file_path = f.qc_path WHERE f.has_qc
"""

READ_CNV_METRICS_SQL = CNV_CTES + """
SELECT f.platform, f.panel, f.run_id, f.sample, m.stdev, m.mad, m.iqr, m.bivar
FROM flagged_files f JOIN metrics m ON m.file_path = f.metrics_path WHERE f.has_metrics
"""

CNV_CALL_COUNTS_SQL = CNV_CTES + """
SELECT f.platform, f.panel, f.run_id, f.sample, coalesce(b.cnv_calls, 0) AS cnv_calls
FROM flagged_files f LEFT JOIN bed_counts b ON b.file_path = f.bed_path WHERE f.has_bed
"""

BUILD_CNV_SAMPLES_SQL = CNV_CTES + """
SELECT f.platform, f.panel, f.run_id, f.sample,
       CASE WHEN f.has_qc THEN s.cnv_qc END AS cnv_qc,
       CASE WHEN f.has_metrics THEN m.stdev END AS stdev,
       CASE WHEN f.has_metrics THEN m.mad END AS mad,
       CASE WHEN f.has_metrics THEN m.iqr END AS iqr,
       CASE WHEN f.has_metrics THEN m.bivar END AS bivar,
       CASE WHEN f.has_bed THEN coalesce(b.cnv_calls, 0) ELSE 0 END AS cnv_calls
FROM flagged_files f
LEFT JOIN status s ON s.file_path = f.qc_path
LEFT JOIN metrics m ON m.file_path = f.metrics_path
LEFT JOIN bed_counts b ON b.file_path = f.bed_path
"""

QC_STATUS_VALUES_SQL = "SELECT platform, panel, cnv_qc, CAST(count(*) AS BIGINT) AS samples, " \
    "coalesce(cnv_qc = 'PASS', false) AS is_pass FROM (" + READ_QC_STATUS_SQL + ") GROUP BY ALL"


def _duck_strip(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def _duck_integer(text: str) -> str:
    s = _duck_strip(text)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?\\d+') THEN TRY_CAST({s} AS BIGINT) END"


def _duck_decimal(text: str) -> str:
    s = _duck_strip(text)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")


READ_CNV_CALLS_SQL = CNV_CTES + r""",
bed_distinct AS (SELECT DISTINCT file_path, landed_at, line_no, line FROM bed_lines),
call_text AS (
  SELECT f.platform, f.panel, f.run_id, f.sample, b.line_no,
         regexp_replace(regexp_replace(b.line, '\r$', ''), '(?s)#.*', '') AS t
  FROM flagged_files f
  JOIN bed_current c ON c.file_path = f.bed_path
  JOIN bed_distinct b ON b.file_path = c.file_path AND b.landed_at = c.landed_at
  WHERE f.has_bed
),
call_parts AS (
  SELECT platform, panel, run_id, sample, line_no, string_split(t, chr(9)) AS p
  FROM call_text WHERE regexp_matches(t, '\S')
)
SELECT platform, panel, run_id, sample, line_no, p[1] AS chromosome,
       """ + _duck_integer("p[2]") + """ AS start,
       """ + _duck_integer("p[3]") + """ AS "end",
       p[4] AS type, p[5] AS genes,
       """ + _duck_decimal("p[6]") + """ AS coverage_ratio,
       """ + _duck_decimal("p[7]") + """ AS copy_number,
       p[8] AS method
FROM call_parts
"""

CONTROLS_SUMMARY_SQL = CNV_CTES + """,
control_files AS (
  SELECT sample_dir, platform, panel, run_id, sample,
         sample_dir || '/' || sample || '.cnv.qc' AS qc_path,
         sample_dir || '/' || sample || '.metrics' AS metrics_path,
         sample_dir || '/' || sample || '.cnv.bed' AS bed_path
  FROM samples WHERE is_control
),
flagged_controls AS (
  SELECT c.*,
         qc_path IN (SELECT entry_path FROM listed_files) AS has_qc,
         metrics_path IN (SELECT entry_path FROM listed_files) AS has_metrics,
         bed_path IN (SELECT entry_path FROM listed_files) AS has_bed
  FROM control_files c
)
SELECT f.sample_dir, f.platform, f.panel, f.run_id, f.sample,
       CASE WHEN f.has_qc THEN s.cnv_qc END AS cnv_qc,
       CASE WHEN f.has_metrics THEN m.stdev END AS stdev,
       CASE WHEN f.has_metrics THEN m.mad END AS mad,
       CASE WHEN f.has_metrics THEN m.iqr END AS iqr,
       CASE WHEN f.has_metrics THEN m.bivar END AS bivar,
       CASE WHEN f.has_bed THEN coalesce(b.cnv_calls, 0) ELSE 0 END AS cnv_calls
FROM flagged_controls f
LEFT JOIN status s ON s.file_path = f.qc_path
LEFT JOIN metrics m ON m.file_path = f.metrics_path
LEFT JOIN bed_counts b ON b.file_path = f.bed_path
"""

OVERSIZED_BED_FILES_SQL = """
WITH counts AS (""" + CNV_CALL_COUNTS_SQL + """),
cohorts AS (
  SELECT platform, panel, quantile_cont(cnv_calls, 0.5) AS median_calls, sum(cnv_calls) AS total_calls
  FROM counts GROUP BY platform, panel
)
SELECT c.platform, c.panel, c.run_id, c.sample, c.cnv_calls, k.median_calls,
       c.cnv_calls / k.total_calls AS share
FROM counts c JOIN cohorts k ON c.platform = k.platform AND c.panel = k.panel
WHERE c.cnv_calls >= 100 AND c.cnv_calls > 10 * k.median_calls
"""

# The four feeds as (file_kind, file_path, landed_at) deliveries, exactly repeated rows once.
DELIVERIES_CTES = r"""
WITH deliveries AS (
  SELECT DISTINCT 'status' AS file_kind, file_path, CAST(landed_at AS TIMESTAMP) AS landed_at FROM status_files
  UNION ALL SELECT DISTINCT 'metrics', file_path, CAST(landed_at AS TIMESTAMP) FROM metrics_files
  UNION ALL SELECT DISTINCT 'coverage', file_path, CAST(landed_at AS TIMESTAMP) FROM coverage_files
  UNION ALL SELECT DISTINCT 'bed', file_path, CAST(landed_at AS TIMESTAMP) FROM bed_lines
),
bodies AS (
  SELECT 'status' AS file_kind, file_path, CAST(landed_at AS TIMESTAMP) AS landed_at,
         max(content) AS body, NULL AS lines FROM status_files GROUP BY ALL
  UNION ALL SELECT 'metrics', file_path, CAST(landed_at AS TIMESTAMP), max(content), NULL
  FROM metrics_files GROUP BY ALL
  UNION ALL SELECT 'coverage', file_path, CAST(landed_at AS TIMESTAMP), max(content), NULL
  FROM coverage_files GROUP BY ALL
  UNION ALL SELECT 'bed', file_path, landed_at, NULL, list(struct_pack(n := line_no, l := line) ORDER BY line_no, line)
  FROM (SELECT DISTINCT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at, line_no, line FROM bed_lines)
  GROUP BY ALL
),
per_path AS (
  SELECT file_kind, file_path, CAST(count(*) AS BIGINT) AS deliveries,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM deliveries GROUP BY file_kind, file_path
)
"""

REDELIVERED_FILES_SQL = DELIVERIES_CTES + """
SELECT p.file_kind, p.file_path, p.deliveries, p.first_landed_at, p.last_landed_at,
       (f.body IS DISTINCT FROM l.body) OR (f.lines IS DISTINCT FROM l.lines) AS body_changed
FROM per_path p
JOIN bodies f ON f.file_kind = p.file_kind AND f.file_path = p.file_path AND f.landed_at = p.first_landed_at
JOIN bodies l ON l.file_kind = p.file_kind AND l.file_path = p.file_path AND l.landed_at = p.last_landed_at
WHERE p.deliveries >= 2
"""

LATE_DELIVERIES_SQL = DELIVERIES_CTES + r""",
dated AS (
  SELECT file_kind, file_path, first_landed_at,
         regexp_extract(file_path, '^/vault/ngs/([^/]+)/([^/]+)/', 1) AS platform,
         regexp_extract(file_path, '^/vault/ngs/([^/]+)/([^/]+)/', 2) AS run_id
  FROM per_path WHERE regexp_matches(file_path, '^/vault/ngs/[^/]+/[^/]+/')
),
with_date AS (
  SELECT *, CASE WHEN regexp_full_match(substr(run_id, 1, 6), '\d{6}')
                 THEN CAST(try_strptime('20' || substr(run_id, 1, 6), '%Y%m%d') AS DATE) END AS run_date
  FROM dated
)
SELECT file_kind, file_path, platform, run_id, run_date, first_landed_at,
       (epoch(first_landed_at) - epoch(CAST(run_date AS TIMESTAMP))) / 86400.0 AS delay_days
FROM with_date
WHERE run_date IS NOT NULL AND (epoch(first_landed_at) - epoch(CAST(run_date AS TIMESTAMP))) / 86400.0 > 7
"""

STATUS_CHANGE_HISTORY_SQL = r"""
WITH deliveries AS (
  SELECT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at, max(content) AS content
  FROM status_files GROUP BY ALL
),
redelivered AS (SELECT file_path FROM deliveries GROUP BY file_path HAVING count(*) >= 2),
status_lines AS (
  SELECT d.file_path, d.landed_at,
         list_filter(CASE WHEN content = '' THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END,
                     lambda x: starts_with(x, '#QC')) AS qc
  FROM deliveries d JOIN redelivered r ON d.file_path = r.file_path
),
status AS (
  SELECT file_path, landed_at,
         CASE WHEN len(qc) = 0 THEN ''
              ELSE string_split(regexp_replace(qc[-1], '^\s+|\s+$', '', 'g'), ' ')[2] END AS cnv_qc
  FROM status_lines
)
SELECT file_path, row_number() OVER w AS delivery_no, landed_at, cnv_qc,
       coalesce(row_number() OVER w > 1 AND cnv_qc IS DISTINCT FROM lag(cnv_qc) OVER w, false) AS changed
FROM status
WINDOW w AS (PARTITION BY file_path ORDER BY landed_at)
"""
