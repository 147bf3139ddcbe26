"""Spark SQL expressions for the plain-text files of the archive.

The builders take the SQL text of an input expression (usually a column
name) and return SQL text, so a whole parser becomes one expression that is
handed to Spark at once and runs inside whole-stage code generation; none
calls back into Python. The `Column` wrappers at the end are for callers
that work with column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break is CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"
# One line break at the very end of a body.
FINAL_BREAK = r"(\r\n|\r|\n)\z"
# White space that is stripped (tabs and line breaks included).
SPACE = " \t\n\x0b\f\r"
# A decimal number with an optional exponent, as a whole field.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole-number field.
INTEGER_PATTERN = r"^[+-]?\d+$"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding `text` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lines_sql(body: str) -> str:
    """Lines of a body split at CRLF, CR or LF; text after the last break is a line only when non-empty."""
    return (
        f"CASE WHEN {body} = '' THEN CAST(array() AS array<string>) "
        f"ELSE split(regexp_replace({body}, {sql_literal(FINAL_BREAK)}, ''), {sql_literal(LINE_BREAK)}, -1) END"
    )


def strip_sql(text: str) -> str:
    """Text without leading and trailing white space."""
    return f"trim(BOTH {sql_literal(SPACE)} FROM {text})"


def finite_sql(value: str) -> str:
    """NaN and infinities become NULL, so they never pass a threshold or poison a mean."""
    return f"(CASE WHEN isnan({value}) OR abs({value}) = double('Infinity') THEN NULL ELSE {value} END)"


def decimal_sql(text: str) -> str:
    """Text read as a finite double; anything that is not a decimal number gives NULL."""
    s = strip_sql(text)
    return finite_sql(f"(CASE WHEN {s} RLIKE {sql_literal(DECIMAL_PATTERN)} THEN try_cast({s} AS double) END)")


def integer_sql(text: str) -> str:
    """Text read as a bigint; non-integers and overflows give NULL."""
    s = strip_sql(text)
    return f"(CASE WHEN {s} RLIKE {sql_literal(INTEGER_PATTERN)} THEN try_cast({s} AS bigint) END)"


def body_lines(body: str) -> Column:
    """Lines of the body held in column `body`."""
    return F.expr(lines_sql(quote_name(body)))


def strip_space(text: str) -> Column:
    """Column `text` without surrounding white space."""
    return F.expr(strip_sql(quote_name(text)))


def parse_decimal(text: str) -> Column:
    """Column `text` read as a finite double."""
    return F.expr(decimal_sql(quote_name(text)))


def parse_integer(text: str) -> Column:
    """Column `text` read as a bigint."""
    return F.expr(integer_sql(quote_name(text)))


def finite_or_null(value: str) -> Column:
    """Column `value` with NaN and infinities as NULL."""
    return F.expr(finite_sql(quote_name(value)))


def file_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Path without its last component (no trailing slash)."""
    return path.substr(F.lit(1), F.length(path) - F.length(file_name(path)) - 1)
