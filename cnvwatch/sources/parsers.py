"""Parsers of the four QC file formats, as Spark SQL expressions.

Each parser maps a body (or one BED line), named by its column, to typed
columns without any Python on the executors: line splitting, filtering and
JSON decoding are higher-order and JSON functions evaluated in the JVM, and
each parsed value is a single expression handed to Spark at once.

Malformed input never stops a job; it yields NULLs, and the validation job
reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cnvwatch.functions.text import decimal_sql, integer_sql, lines_sql, quote_name, sql_literal, strip_sql

# ---------------------------------------------------------------- status (.cnv.qc)


def qc_lines_sql(body: str) -> str:
    """Lines of a status body that start with '#QC' ('#QC_REASON x' included)."""
    return f"filter({lines_sql(body)}, ln -> startswith(ln, '#QC'))"


def qc_status_sql(body: str) -> str:
    """CNV status: second single-space-separated word of the last '#QC' line, stripped.

    No '#QC' line (or an empty body) gives ''; a '#QC' line without a second
    word (such as '#QC\\tPASS') gives NULL; two spaces after '#QC' give ''.
    """
    lines = qc_lines_sql(body)
    last = strip_sql(f"try_element_at({lines}, -1)")
    return f"(CASE WHEN size({lines}) = 0 THEN '' ELSE get(split({last}, ' ', -1), 1) END)"


def qc_lines(body: str) -> Column:
    return F.expr(qc_lines_sql(quote_name(body)))


def qc_status(body: str) -> Column:
    return F.expr(qc_status_sql(quote_name(body)))


# ---------------------------------------------------------------- metrics (.metrics)

METRIC_FIELDS = ("stdev", "mad", "iqr", "bivar")


def metrics_line_sql(body: str) -> str:
    """First line of a metrics body not starting with 'sample', or NULL when there is none."""
    return f"get(filter({lines_sql(body)}, ln -> NOT startswith(ln, 'sample')), 0)"


def metrics_data_line(body: str) -> Column:
    return F.expr(metrics_line_sql(quote_name(body)))


def metrics_parts(body: str) -> Column:
    """Tab-separated fields of the stripped first data line."""
    return F.expr(f"split({strip_sql(metrics_line_sql(quote_name(body)))}, {sql_literal(chr(9))}, -1)")


def metrics_fields(parts: str) -> list[Column]:
    """stdev, mad, iqr, bivar as finite doubles: the third to sixth of a column of `metrics_parts`."""
    return [F.expr(decimal_sql(f"get({quote_name(parts)}, {i + 2})")).alias(name) for i, name in enumerate(METRIC_FIELDS)]


# ---------------------------------------------------------------- calls (.cnv.bed)

CALL_FIELDS = (
    ("chromosome", "string"),
    ("start", "bigint"),
    ("end", "bigint"),
    ("type", "string"),
    ("genes", "string"),
    ("coverage_ratio", "double"),
    ("copy_number", "double"),
    ("method", "string"),
)


def call_text_sql(line: str) -> str:
    """A BED line without its trailing CR and without everything from the first '#'."""
    return f"regexp_replace(regexp_replace({line}, {sql_literal(chr(13) + r'\z')}, ''), {sql_literal('(?s)#.*')}, '')"


def is_call_line(line: str) -> Column:
    """A line is a call unless it is blank or a comment once comments are cut off: its first visible character isn't '#'."""
    return F.expr(f"{quote_name(line)} RLIKE {sql_literal(r'\A\s*[^\s#]')}")


def call_parts(line: str) -> Column:
    """Tab-separated fields of a BED line."""
    return F.expr(f"split({call_text_sql(quote_name(line))}, {sql_literal(chr(9))}, -1)")


def call_fields(parts: str) -> list[Column]:
    """The eight call fields of a column of `call_parts`, typed; missing or non-numeric fields are NULL."""
    cols = []
    for i, (name, kind) in enumerate(CALL_FIELDS):
        raw = f"get({quote_name(parts)}, {i})"
        if kind == "bigint":
            raw = integer_sql(raw)
        elif kind == "double":
            raw = decimal_sql(raw)
        cols.append(F.expr(raw).alias(name))
    return cols


# ---------------------------------------------------------------- coverage (JSON)

# Keys every coverage record is read with, in document spelling, with their column names.
COMMON_KEYS = (
    ("specificity", "specificity"),
    ("mean_QS", "mean_qs"),
    ("perfect_index", "perfect_index"),
    ("q30", "q30"),
    ("X10", "x10"),
    ("X20", "x20"),
    ("X50", "x50"),
)
# Extra keys of a standard record.
STANDARD_KEYS = (("X100", "x100"), ("pcr_dup_rate", "pcr_dup_rate"))
# Extra keys of a deep record, which is any record carrying the key X1000.
DEEP_KEYS = (("X150", "x150"), ("X500", "x500"), ("X1000", "x1000"), ("yield", "yield"))
# Both profiles end with mean coverage.
TAIL_KEYS = (("mean_coverage", "mean_coverage"),)
DEEP_MARKER = "X1000"

COVERAGE_METRICS = (
    "specificity", "mean_qs", "perfect_index", "q30", "x10", "x20", "x50",
    "x100", "pcr_dup_rate", "x150", "x500", "x1000", "yield", "mean_coverage",
)
COMMON_METRICS = tuple(c for _, c in COMMON_KEYS) + ("mean_coverage",)
STANDARD_METRICS = tuple(c for _, c in STANDARD_KEYS)
DEEP_METRICS = tuple(c for _, c in DEEP_KEYS)


def json_object_sql(body: str) -> str:
    """map<string,string> of a body that is one JSON object and nothing else, or NULL.

    The body is read as the only element of an array, so text after the object
    makes it invalid. Values stay text: numbers keep their JSON spelling, null
    stays NULL. A repeated key is kept as often as it occurs.
    """
    whole = f"from_json(concat('[', {body}, ']'), 'array<map<string,string>>')"
    return f"(CASE WHEN size({whole}) = 1 THEN {whole}[0] END)"


def json_array_sql(body: str) -> str:
    """array<map<string,string>>: the objects of a body that is one JSON array and nothing else, or NULL.

    Elements that are not objects are NULL.
    """
    whole = f"from_json(concat('[', {body}, ']'), 'array<array<map<string,string>>>')"
    mixed = (
        f"transform(try_variant_get(try_parse_json({body}), '$', 'array<variant>'), "
        "e -> CASE WHEN schema_of_variant(e) LIKE 'OBJECT%' THEN from_json(CAST(e AS STRING), 'map<string,string>') END)"
    )
    return f"(CASE WHEN size({whole}) = 1 THEN {whole}[0] ELSE {mixed} END)"


def coverage_documents_sql(body: str) -> str:
    """array<map<string,string>>: the records of a coverage body.

    An object is one record and an array one record per object element; a
    body that is neither (empty, truncated, a bare value, followed by other
    text) gives no record.
    """
    return f"filter(coalesce(array({json_object_sql(body)}), array()) || coalesce({json_array_sql(body)}, array()), m -> m IS NOT NULL)"


def last_value_sql(record: str, key: str) -> str:
    """The value of a key in a map column; of a repeated key, the last."""
    return f"try_element_at(filter(map_entries({record}), e -> e.key = {sql_literal(key)}), -1).value"


def coverage_documents(body: str) -> Column:
    return F.expr(coverage_documents_sql(quote_name(body)))


def coverage_fields(record: str) -> list[Column]:
    """Typed columns of the record held in map column `record`, with the profile applied.

    is_deep is true when the key X1000 is present, even with a null value.
    Deep records keep X150, X500, X1000 and yield; standard records keep X100
    and pcr_dup_rate; the other profile's columns are NULL.
    """
    r = quote_name(record)
    deep = f"map_contains_key({r}, {sql_literal(DEEP_MARKER)})"
    values = {}
    for key, name in COMMON_KEYS + TAIL_KEYS:
        values[name] = decimal_sql(last_value_sql(r, key))
    for key, name in STANDARD_KEYS:
        values[name] = f"CASE WHEN NOT {deep} THEN {decimal_sql(last_value_sql(r, key))} END"
    for key, name in DEEP_KEYS:
        values[name] = f"CASE WHEN {deep} THEN {decimal_sql(last_value_sql(r, key))} END"
    return [
        F.expr(last_value_sql(r, "sample")).alias("sample"),
        F.expr(deep).alias("is_deep"),
        *[F.expr(values[name]).alias(name) for name in COVERAGE_METRICS],
    ]
