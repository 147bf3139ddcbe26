"""Column-level functions: text parsing helpers and QC rules as Spark expressions."""

from cnvwatch.functions.qc import (
    accession,
    coverage_grade,
    coverage_sample_key,
    dispersion_sum,
    failure_rate,
    is_clinical,
    is_cnv_pass,
    is_control,
    legacy_coverage_grade,
    round_half_even_2,
    run_date,
    strip_chr,
)
from cnvwatch.functions.text import (
    body_lines,
    file_name,
    finite_or_null,
    parent_dir,
    parse_decimal,
    parse_integer,
    strip_space,
)

__all__ = [
    "accession", "body_lines", "coverage_grade", "coverage_sample_key", "dispersion_sum",
    "failure_rate", "file_name", "finite_or_null", "is_clinical", "is_cnv_pass", "is_control",
    "legacy_coverage_grade", "parent_dir", "parse_decimal", "parse_integer", "round_half_even_2",
    "run_date", "strip_chr", "strip_space",
]
