"""Versioned tables maintained by jobs, stored as one folder of plain files per commit.

Spark's overwrite mode deletes a table before its replacement exists, and append mode duplicates
rows when a job is retried. Writing to a new numbered folder avoids both: a write is committed only
once Spark adds its `_SUCCESS` marker, a job can read the table it replaces, and nothing is ever
deleted. Concurrent writers to the same table are not supported.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.functions.times import DateRanges, in_date_ranges
from thermofleet.session import materialize

_FOLDER = re.compile(r"write=(\d+)_(full|merged|change)_([\w-]*)(?:\.(\d+))?")

# Parquet v2 uses delta encoding for increasing integers and timestamps.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd", "parquet.writer.version": "v2"}}


class Commit(NamedTuple):
    """Metadata for one write: sequence number, kind, label and count of prior failed attempts.

    A `full` commit supersedes all earlier commits; a `merged` commit supersedes earlier changes.
    """

    number: int
    kind: str
    label: str
    attempt: int = 0

    @property
    def folder(self) -> str:
        retry_suffix = f".{self.attempt}" if self.attempt else ""
        return f"write={self.number:09d}_{self.kind}_{self.label}{retry_suffix}"


@dataclass(frozen=True)
class Table:
    """A merge-on-read table consisting of its latest full commit and subsequent changes.

    Writes with a `label` are idempotent across job retries. Written rows are aligned to the
    schema: extra columns are dropped and missing columns are filled with null.

    Attributes:
        key: Upsert key. If set, a change replaces all earlier rows with the same key.
            Otherwise changes are appended.
        dated_by: Timestamp column of an ever-growing table. Files are partitioned by month and
            sorted by time, and compaction merges changes without rewriting older data.
        max_changes: Number of change commits allowed before compaction is triggered.
        listings: Optional cache of commit listings by table path, reused for the rest of a job.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    max_changes: int | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    listings: dict[str, list[Commit]] | None = None

    def writes(self, before: str | None = None) -> list[Commit]:
        """List completed commits, oldest first, up to but excluding the one labelled `before`."""
        cache = {} if self.listings is None else self.listings
        if self.path not in cache:
            cache.setdefault(self.path, _finished_writes(self.spark, self.path))
        commits = cache[self.path]
        labels = [commit.label for commit in commits]
        return commits[: labels.index(before)] if before in labels else commits

    def has(self, label: str | None) -> bool:
        """Check whether a commit with this label has completed."""
        return any(commit.label == label for commit in self.writes())

    def live_writes(self, before: str | None = None) -> list[Commit]:
        """List the commits that have not been superseded."""
        commits = self.writes(before)
        last_full = max(
            (commit.number for commit in commits if commit.kind == "full"), default=0
        )
        last_base = max(
            (commit.number for commit in commits if commit.kind != "change"), default=0
        )
        return [
            c
            for c in commits
            if c.number >= (last_base if c.kind == "change" else last_full)
        ]

    def read(
        self, before: str | None = None, dates: DateRanges | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the commit labelled `before`."""
        return self.read_writes(self.live_writes(before), dates)

    def read_labelled(self, label: str | None) -> DataFrame:
        """Read the commit with this label. The result is empty if it has not completed."""
        return self.read_writes(
            [commit for commit in self.writes() if commit.label == label]
        )

    def read_writes(
        self, commits: Sequence[Commit], dates: DateRanges | None = None
    ) -> DataFrame:
        """Read and merge the given commits, optionally filtering to `dates`."""
        if not commits:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.format(self.format)
            .schema(
                f"{self.schema}, write string" + ", month date" * bool(self.dated_by)
            )
            .options(basePath=self.path, **self.options)
            .load([f"{self.path}/{commit.folder}" for commit in commits])
        )
        if dates is not None:
            df = df.where(
                in_date_ranges(self.dated_by, dates)
                & in_date_ranges("month", dates, monthly=True)
            )
        if self.key and len(commits) > 1:
            recency = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("write"))
            )
            df = df.withColumn("recency", recency).where("recency = 1")
        return df.drop("write", "month", "recency")

    def add(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append or upsert `df` as a change commit, and read back the written rows."""
        written_df = self._write(df, "change", label, ())
        if self.max_changes and len(self.changes()) > self.max_changes:
            self.compact()
        return written_df

    def add_if_any(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Like `add`, but skip the write if `df` is empty."""
        if not self.has(label):
            df = materialize(df)
            if df.isEmpty():
                return self.read_writes([])
        return self.add(df, label)

    def replace(
        self, df: DataFrame, label: str | None = None, order: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back. With `dated_by`, `order` sorts rows in each file."""
        return self._write(df, "full", label, order)

    def changes(self) -> list[Commit]:
        """List the change commits since the last compaction."""
        return [commit for commit in self.live_writes() if commit.kind == "change"]

    def compact(self) -> list[str]:
        """Compact the changes into one commit and return the folders that are safe to expire.

        The latest commit for each label prefix is retained, as it records that its job completed.
        """
        to_merge = self.changes() if self.dated_by else self.live_writes()
        if len(to_merge) > 1:
            self._write(
                self.read_writes(to_merge),
                "merged" if self.dated_by else "full",
                None,
                (),
            )
        commits = self.writes()
        latest_by_prefix = {
            re.match("[a-z]*", c.label)[0]: c for c in commits if c.label
        }
        obsolete = sorted(
            set(commits) - {*self.live_writes(), *latest_by_prefix.values()}
        )
        return [f"{self.path}/{commit.folder}" for commit in obsolete]

    def _write(
        self, df: DataFrame, kind: str, label: str | None, order: Sequence[str]
    ) -> DataFrame:
        history = self.writes()
        if existing := [commit for commit in history if commit.label == label]:
            return self.read_writes(existing)
        commit = Commit(history[-1].number + 1 if history else 1, kind, label or "")
        if not re.fullmatch(r"[\w-]*", commit.label):
            raise ValueError(
                f"A label consists of letters, digits and hyphens, unlike {label!r}"
            )
        while exists(self.spark, f"{self.path}/{commit.folder}"):
            commit = commit._replace(attempt=commit.attempt + 1)
        df, partition_cols = df.to(StructType.fromDDL(self.schema)), self.partition_by
        # Strip column metadata: it is never read back and would be repeated in every file.
        for col_name in [column.name for column in df.schema if column.metadata]:
            df = df.withMetadata(col_name, {})
        if self.dated_by:
            df, partition_cols = df.withColumn(
                "month", _truncate_to_month(self.dated_by)
            ), ["month"]
            df = df.sortWithinPartitions("month", *(order or [self.dated_by]))
        (
            df.write.format(self.format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**{**_FORMAT_OPTIONS.get(self.format, {}), **self.options})
            .partitionBy(*partition_cols)
            .save(f"{self.path}/{commit.folder}")
        )
        if self.listings is not None:
            self.listings[self.path] = [*history, commit]
        return self.read_writes([commit])


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`, on any file system Spark supports."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, using the file system Spark resolves it to."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _truncate_to_month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def _finished_writes(spark: SparkSession, path: str) -> list[Commit]:
    """Return a table's completed commits from a single directory listing.

    The sequence number only advances after a successful commit, so only the highest number and
    numbers with multiple attempts need to be checked for a `_SUCCESS` marker.
    """
    file_system, glob_path = _get_fs_and_path(spark, f"{path}/write=*")
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(glob_path)
    )
    # Fetching the listing as a single string takes one JVM call instead of two per folder.
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    candidates = sorted(
        Commit(int(number), kind, label, int(attempt or 0))
        for number, kind, label, attempt in set(_FOLDER.findall(listing))
    )
    attempt_counts = Counter(commit.number for commit in candidates + candidates[-1:])
    return [
        commit
        for commit in candidates
        if attempt_counts[commit.number] == 1
        or exists(spark, f"{path}/{commit.folder}/_SUCCESS")
    ]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")
