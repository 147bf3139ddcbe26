"""Parameters of the QC rules and of the archive layout.

Every rule the report applies is a value here, so a lab can tune it without
touching the jobs. The defaults are the rules the report has always used.
"""

from __future__ import annotations

from dataclasses import dataclass

# Archive root under which runs live as {root}/{platform}/{run_id}/...
DEFAULT_ROOT = "/vault/ngs"


@dataclass(frozen=True)
class CoverageRule:
    """Current coverage grade: PASS when every metric reaches its bound (bounds inclusive)."""

    mean_qs: float = 30.0
    q30: float = 75.0
    x10: float = 98.0
    x20: float = 97.0
    mean_coverage: float = 70.0


@dataclass(frozen=True)
class LegacyCoverageRule:
    """Older coverage grade: FAIL when any metric lies below its bound.

    The x10 and x20 bounds are fractions although the data are percentages;
    they are kept as they were so the old grade stays comparable over time.
    """

    x10: float = 0.95
    x20: float = 0.9
    mean_coverage: float = 50.0


@dataclass(frozen=True)
class NamingRules:
    """Name conventions of the archive (all case-sensitive substrings or patterns)."""

    # Sample folders whose accession contains one of these are negative controls.
    control_markers: tuple[str, ...] = ("NEG", "Neg")
    # Accessions containing this are research samples, left out of the clinical report.
    research_marker: str = "RD"
    # Regex removed from coverage sample names to get the join key: any character, then 'trim'.
    trim_pattern: str = ".trim"
    # Prefix of sample folder names; every occurrence is removed to get the accession.
    sample_dir_prefix: str = "Sample_"
    # The only CNV status text that counts as a pass.
    pass_status: str = "PASS"


DEFAULT_COVERAGE_RULE = CoverageRule()
DEFAULT_LEGACY_RULE = LegacyCoverageRule()
DEFAULT_NAMING = NamingRules()
