"""Column functions for names, grades and the derived QC figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cnvwatch.config import (
    DEFAULT_COVERAGE_RULE,
    DEFAULT_LEGACY_RULE,
    DEFAULT_NAMING,
    CoverageRule,
    LegacyCoverageRule,
    NamingRules,
)


def accession(folder_name: Column, naming: NamingRules = DEFAULT_NAMING) -> Column:
    """Accession of a sample folder: the name with every 'Sample_' removed, dots kept."""
    return F.replace(folder_name, F.lit(naming.sample_dir_prefix), F.lit(""))


def is_control(sample: Column, naming: NamingRules = DEFAULT_NAMING) -> Column:
    """Negative controls carry a control marker anywhere in the accession (case-sensitive)."""
    cond = F.lit(False)
    for marker in naming.control_markers:
        cond = cond | sample.contains(marker)
    return cond


def is_clinical(sample: Column, naming: NamingRules = DEFAULT_NAMING) -> Column:
    """Clinical samples are those whose accession lacks the research marker."""
    return ~sample.contains(naming.research_marker)


def is_cnv_pass(cnv_qc: Column, naming: NamingRules = DEFAULT_NAMING) -> Column:
    """Only the exact status text 'PASS' passes; NULL, '', 'pass' and anything else fail."""
    return F.coalesce(cnv_qc == naming.pass_status, F.lit(False))


def coverage_sample_key(sample: Column, naming: NamingRules = DEFAULT_NAMING) -> Column:
    """Join key of a coverage record: every match of the trim pattern removed, left to right."""
    return F.regexp_replace(sample, naming.trim_pattern, "")


def coverage_grade(
    mean_qs: Column, q30: Column, x10: Column, x20: Column, mean_coverage: Column,
    rule: CoverageRule = DEFAULT_COVERAGE_RULE,
) -> Column:
    """Current coverage grade: 'PASS' when all five bounds are met, else 'FAIL'."""
    ok = (
        (mean_qs >= rule.mean_qs)
        & (q30 >= rule.q30)
        & (x10 >= rule.x10)
        & (x20 >= rule.x20)
        & (mean_coverage >= rule.mean_coverage)
    )
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def legacy_coverage_grade(
    x10: Column, x20: Column, mean_coverage: Column,
    rule: LegacyCoverageRule = DEFAULT_LEGACY_RULE,
) -> Column:
    """Older coverage grade: 'FAIL' when any metric is below its bound, else 'PASS'."""
    bad = (x10 < rule.x10) | (x20 < rule.x20) | (mean_coverage < rule.mean_coverage)
    return F.when(bad, F.lit("FAIL")).otherwise(F.lit("PASS"))


def dispersion_sum(mad: Column, iqr: Column, bivar: Column) -> Column:
    """Copy-ratio noise: (mad + iqr) + bivar, NULL when any term is NULL. stdev is left out."""
    return (mad + iqr) + bivar


def failure_rate(passing: Column, total: Column) -> Column:
    """1 - passing / total, kept in this form so results agree to the last bit."""
    return F.lit(1.0) - F.try_divide(passing.cast("double"), total.cast("double"))


def round_half_even_2(x: Column) -> Column:
    """Round to two decimals as binary doubles do: half to even after scaling by 100."""
    return F.rint(x * 100.0) / 100.0


def strip_chr(chromosome: Column, any_case: bool = False) -> Column:
    """Chromosome name with one leading 'chr' removed, so 'chr7' and '7' agree."""
    return F.regexp_replace(chromosome, "^(?i)chr" if any_case else "^chr", "")


def run_date(run_id: Column) -> Column:
    """Run date from the YYMMDD prefix of a run id (20YY); NULL when it is not a valid date."""
    return F.try_to_date(F.concat(F.lit("20"), F.substring(run_id, 1, 6)), "yyyyMMdd")
