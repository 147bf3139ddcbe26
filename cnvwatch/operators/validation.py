"""Validation of QC file bodies: one row per file and problem found.

Problems are data, not exceptions: a bad file is listed (and can be
quarantined) while the report carries on with NULLs for it. `strict` mode
turns the first problem into an error that names the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvwatch.functions.text import DECIMAL_PATTERN, quote_name, sql_literal, strip_sql
from cnvwatch.sources.archive import Archive
from cnvwatch.sources.landing import current_bodies
from cnvwatch.sources.parsers import (
    COMMON_KEYS,
    DEEP_KEYS,
    DEEP_MARKER,
    STANDARD_KEYS,
    TAIL_KEYS,
    json_array_sql,
    json_object_sql,
    metrics_data_line,
    metrics_line_sql,
    qc_lines,
    qc_status,
)

# Keys a record of each profile must carry.
STANDARD_REQUIRED = ["sample"] + [k for k, _ in COMMON_KEYS + STANDARD_KEYS + TAIL_KEYS]
DEEP_REQUIRED = ["sample"] + [k for k, _ in COMMON_KEYS + DEEP_KEYS + TAIL_KEYS]


def _issue(cond: Column, issue: str, detail: Column) -> Column:
    return F.when(cond, F.struct(F.lit(issue).alias("issue"), detail.alias("detail")))


def _found(*issues: Column) -> Column:
    return F.filter(F.array(*issues), lambda i: i.isNotNull())


def status_issues(body: str) -> Column:
    lines = qc_lines(body)
    no_token = F.concat(F.lit("last #QC line has no second word: "), F.try_element_at(lines, F.lit(-1)))
    return _found(
        _issue(F.size(lines) == 0, "status_no_qc_line", F.lit("no line starts with #QC")),
        _issue(qc_status(body).isNull(), "status_no_token", no_token),
    )


def metrics_issues(body: str) -> Column:
    line = metrics_data_line(body)
    fields = f"split({strip_sql(metrics_line_sql(quote_name(body)))}, {sql_literal(chr(9))}, -1)"
    # Each of fields 3-6 must be a decimal number of finite magnitude.
    checks = " AND ".join(
        f"({strip_sql(f'get({fields}, {i})')} RLIKE {sql_literal(DECIMAL_PATTERN)} "
        f"AND abs(try_cast({strip_sql(f'get({fields}, {i})')} AS double)) < double('Infinity'))"
        for i in range(2, 6)
    )
    numeric = F.expr(f"coalesce({checks}, false)")
    return _found(
        _issue(line.isNull(), "metrics_no_data_row", F.lit("no line after the header lines")),
        _issue(line.isNotNull() & ~numeric, "metrics_not_numeric", F.concat(F.lit("fields 3-6 not all finite numbers: "), line)),
    )


def coverage_issues(body: str) -> Column:
    elements = F.expr(json_array_sql(quote_name(body)))
    as_object = F.expr(json_object_sql(quote_name(body)))
    bad_array = F.exists(elements, lambda m: m.isNull())
    good = F.coalesce(F.when(elements.isNotNull(), ~bad_array).otherwise(as_object.isNotNull()), F.lit(False))
    records = F.when(elements.isNotNull(), elements).otherwise(F.array(as_object))

    def missing(m: Column) -> Column:
        deep = F.map_contains_key(m, DEEP_MARKER)
        need = F.when(deep, F.array(*[F.lit(k) for k in DEEP_REQUIRED])).otherwise(
            F.array(*[F.lit(k) for k in STANDARD_REQUIRED])
        )
        return F.filter(need, lambda k: ~F.map_contains_key(m, k))

    lacking = F.array_distinct(F.flatten(F.transform(F.filter(records, lambda m: m.isNotNull()), missing)))
    return _found(
        _issue(~good, "coverage_bad_json", F.lit("body is not a JSON object or array of objects")),
        _issue(good & (F.size(lacking) > 0), "coverage_missing_key", F.concat(F.lit("missing keys: "), F.array_join(lacking, ","))),
    )


#: The problems of a body, named by its column, as an array of (issue, detail), for each kind of file.
BODY_ISSUES = {"status": status_issues, "metrics": metrics_issues, "coverage": coverage_issues}
LISTED = {"status": ("qc_path", "has_qc"), "metrics": ("metrics_path", "has_metrics"), "coverage": ("coverage_path", "has_coverage")}


def checked_bodies(archive: Archive) -> dict[str, DataFrame]:
    """Current bodies (`file_path`, `landed_at`, `content`) of each kind of file, with their `issues`."""
    return {kind: current_bodies(archive.feed(kind)).withColumn("issues", check("content")) for kind, check in BODY_ISSUES.items()}


def checked_files(files: DataFrame, bodies: dict[str, DataFrame]) -> DataFrame:
    """Every listed status, metrics and coverage file of the sample folders `files`, with its body and issues.

    `bodies` is as `checked_bodies` gives it. A file that was never delivered has
    no body, and that as its only issue.
    """
    parts = []
    for kind, (path, flag) in LISTED.items():
        listed = files.where(F.col(flag)).select("platform", "panel", "run_id", "sample", F.col(path).alias("file_path"))
        missing = F.array(F.struct(F.lit("not_delivered").alias("issue"), F.lit(f"listed {kind} file without any delivery").alias("detail")))
        joined = listed.join(bodies[kind].select("file_path", "landed_at", "content", "issues"), "file_path", "left")
        issues = F.when(F.col("landed_at").isNull(), missing).otherwise(F.col("issues"))
        parts.append(joined.select("platform", "panel", "run_id", "sample", "file_path", "landed_at", "content", issues.alias("issues")))
    return reduce(DataFrame.union, parts)


def issue_rows(checked: DataFrame) -> DataFrame:
    """One row for each issue of the files that `checked_files` gives."""
    found = checked.select("platform", "panel", "run_id", "sample", "file_path", F.explode("issues").alias("i"))
    return found.select("platform", "panel", "run_id", "sample", "file_path", "i.issue", "i.detail")


def validate_qc_files(files: DataFrame, archive: Archive) -> DataFrame:
    """Every problem of every listed status, metrics and coverage file of the given sample folders."""
    return issue_rows(checked_files(files, checked_bodies(archive)))


class InvalidQcFile(ValueError):
    """Raised in strict mode for the first file with a problem."""


def raise_on_issues(issues: DataFrame) -> None:
    """Strict mode: fail naming the first bad file (in path order), or return when there is none."""
    first = issues.orderBy("file_path", "issue").select("file_path", "issue", "detail").limit(1).collect()
    if first:
        row = first[0]
        raise InvalidQcFile(f"{row['file_path']}: {row['issue']} ({row['detail']})")
