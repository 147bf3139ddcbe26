"""The sequencing archive as Spark tables.

An archive is described by six tables: the panel layouts, a listing of the
file tree, and three delivery feeds of file bodies plus one of BED lines.
Everything downstream is a plain DataFrame transformation of these, so the
same jobs run on a landed Parquet copy, on Delta/Hive tables or on streams.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_ROOT

LAYOUT_SCHEMA = "platform string, panel string, aligned_dir string, project_dir string, coverage_suffix string"
TREE_SCHEMA = "entry_path string, is_dir boolean, size_bytes bigint, modified_at timestamp"
BODY_FEED_SCHEMA = "file_path string, landed_at timestamp, content string"
BED_FEED_SCHEMA = "file_path string, landed_at timestamp, line_no bigint, line string"

# Table name of each feed, by file kind.
FEED_TABLES = {
    "status": "status_files",
    "metrics": "metrics_files",
    "coverage": "coverage_files",
    "bed": "bed_lines",
}
TABLE_SCHEMAS = {
    "panel_layouts": LAYOUT_SCHEMA,
    "tree_entries": TREE_SCHEMA,
    "status_files": BODY_FEED_SCHEMA,
    "metrics_files": BODY_FEED_SCHEMA,
    "coverage_files": BODY_FEED_SCHEMA,
    "bed_lines": BED_FEED_SCHEMA,
}


@dataclass(frozen=True)
class Archive:
    """The six input tables of one archive and the root its paths start with."""

    layouts: DataFrame
    tree: DataFrame
    status_files: DataFrame
    metrics_files: DataFrame
    coverage_files: DataFrame
    bed_lines: DataFrame
    root: str = DEFAULT_ROOT

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> Archive:
        """Read the six tables from `{data_dir}/{table}.parquet`."""
        frames = {}
        for table, schema in TABLE_SCHEMAS.items():
            # A declared schema spares the footer reads of schema inference and prunes extra columns.
            frames[table] = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
        return cls.from_tables(frames, root=root)

    @classmethod
    def from_tables(cls, frames: dict[str, DataFrame], root: str = DEFAULT_ROOT) -> Archive:
        """Build an archive from DataFrames named as the tables are."""
        return cls(
            layouts=frames["panel_layouts"],
            tree=frames["tree_entries"],
            status_files=frames["status_files"],
            metrics_files=frames["metrics_files"],
            coverage_files=frames["coverage_files"],
            bed_lines=frames["bed_lines"],
            root=root.rstrip("/"),
        )

    def feed(self, kind: str) -> DataFrame:
        """The delivery feed of one file kind: 'status', 'metrics', 'coverage' or 'bed'."""
        return {
            "status": self.status_files,
            "metrics": self.metrics_files,
            "coverage": self.coverage_files,
            "bed": self.bed_lines,
        }[kind]

    def landed_by(self, as_of: datetime | str) -> Archive:
        """The archive as it stood at `as_of` (UTC unless it names a zone): deliveries landed later are left out.

        The listing and the layouts are kept whole; a listed file whose every
        delivery lands later then counts as not delivered.
        """
        moment = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
        ts = F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)))
        return replace(
            self,
            status_files=self.status_files.where(F.col("landed_at") <= ts),
            metrics_files=self.metrics_files.where(F.col("landed_at") <= ts),
            coverage_files=self.coverage_files.where(F.col("landed_at") <= ts),
            bed_lines=self.bed_lines.where(F.col("landed_at") <= ts),
        )

    def of_cohorts(self, cohorts: list[tuple[str, str]]) -> Archive:
        """The archive with the layouts of the given (platform, panel) pairs alone."""
        chosen = F.struct("platform", "panel").isin([F.struct(F.lit(p), F.lit(q)) for p, q in cohorts])
        return replace(self, layouts=self.layouts.where(chosen))

    def of_runs(self, prefix: str) -> Archive:
        """The archive with only what lies in run folders ({root}/{platform}/{run_id}) named with `prefix`."""
        if not prefix:
            return self

        def within(table: DataFrame, path: str) -> DataFrame:
            run = F.split_part(path, F.lit("/"), F.lit(self.root.count("/") + 3))
            # Most paths hold no such name at all, which takes less time to see than splitting them.
            named = F.col(path).startswith(self.root + "/") & F.col(path).contains("/" + prefix)
            return table.where(named & run.startswith(prefix))

        feeds = {name: within(getattr(self, name), "file_path") for name in FEED_TABLES.values()}
        return replace(self, tree=within(self.tree, "entry_path"), **feeds)

    def with_feeds(self, **feeds: DataFrame) -> Archive:
        """Copy of the archive with some feeds replaced (keys: status_files, ...)."""
        return replace(self, **feeds)
