"""Panel layouts: where each platform and panel keeps its samples under a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_layouts(layouts: DataFrame) -> DataFrame:
    """The layout table with a broadcast hint.

    A layout table holds one row per platform and panel (a handful in any
    archive), so broadcasting it to every join is always safe.
    """
    return F.broadcast(layouts.select("platform", "panel", "aligned_dir", "project_dir", "coverage_suffix"))


def resolve_layout(layouts: DataFrame) -> DataFrame:
    """Project folder path under a run and coverage suffix of each cohort."""
    return cohort_layouts(layouts).select(
        "platform",
        "panel",
        F.concat_ws("/", "aligned_dir", "project_dir").alias("project_path"),
        "coverage_suffix",
    )
