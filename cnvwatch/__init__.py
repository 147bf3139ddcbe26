"""cnvwatch: copy-number and coverage quality control of a sequencing archive, on Spark.

The archive is read as tables (a listing of the file tree and delivery feeds
of file bodies); every job is a Spark DataFrame plan over them.
"""

from cnvwatch.plans.report import QcReport
from cnvwatch.sources.archive import Archive

__all__ = ["Archive", "QcReport"]
