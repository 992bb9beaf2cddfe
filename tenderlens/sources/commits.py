"""Tables with atomic commits, so readers never see in-progress or interrupted writes.

Each table is a directory of numbered Spark outputs. An output becomes visible only once its commit
marker is written, so partial writes are never read. Nothing is ever deleted or overwritten;
``superseded`` lists the directories that a retention job may remove.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens import files
from tenderlens.scale.groups import last_per_key

_MARKER = "_COMMITTED-"
_MARKER_PATH = re.compile(rf"(.*/(\d+)-from-(\d+)-\w+\.(\w+))/{_MARKER}(\d+)")

# Commits per ``shelf-*`` subdirectory, so finding recent commits avoids listing the full history.
SHELF_COMMITS = 64


class Commit(NamedTuple):
    """A completed write covering the commits from ``first`` to ``number``, inclusive."""

    number: int
    first: int
    rows: int
    path: str
    file_format: str

    @property
    def is_merged(self) -> bool:
        """Whether this commit supersedes earlier commits."""
        return self.first < self.number


class CommittedTable:
    """A single-writer table with atomic appends and replacements.

    New commits are written in ``file_format``; existing ones are read in their original format.

    For idempotent streaming writes, pass the batch id as the commit ``number`` and read ``before``
    that number. A replayed batch then sees the same snapshot, and its completed writes are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits (those not superseded by a later one), oldest first."""
        return sorted(self._live(before))

    def superseded(self) -> list[str]:
        """Return the commit directories not needed by readers or by a replay of the last batch."""
        active = self.commits()
        retained = (
            {*active, *self.commits(before=active[-1].number)} if active else set()
        )
        history = self._found_in(f"{self.path}/shelf-*")
        return [commit.path for commit in history if commit not in retained]

    def read(self, before: int | None = None, **options: str) -> DataFrame:
        """Read an immutable snapshot: the latest one, or the one preceding commit ``before``."""
        return self.read_commits(self.commits(before), **options)

    def read_commits(self, commits: Sequence[Commit], **options: str) -> DataFrame:
        """Read the rows written by the given commits."""
        paths = defaultdict(list)
        for commit in commits:
            if commit.rows:
                paths[commit.file_format].append(commit.path)
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(nulls).limit(0)
        dfs = [
            self.spark.read.load(paths[fmt], fmt, self.schema, **options)
            for fmt in paths
        ]
        return reduce(lambda acc, df: acc.union(df), dfs)

    def append(self, rows: DataFrame, number: int | None = None) -> Commit:
        """Append ``rows`` atomically."""
        return self._commit(rows, number, first=None)

    def replace(self, rows: DataFrame, number: int | None = None) -> Commit:
        """Replace the table's contents with ``rows``, which may derive from the table itself."""
        return self._commit(rows, number, first=0)

    def _commit(self, rows: DataFrame, number: int | None, first: int | None) -> Commit:
        latest = next(self._live(None if number is None else number + 1), None)
        if number is None:
            number = latest.number + 1 if latest else 0
        elif latest and latest.number == number:
            return latest
        first = number if first is None else first
        path = self._fresh_path(number, first)
        observation = Observation()
        typed = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        self._write(
            typed.observe(observation, F.count("*").alias("rows")), path, first < number
        )
        files.write_text(self.spark, f"{path}/{_MARKER}{observation.get['rows']}", "")
        return Commit(number, first, observation.get["rows"], path, self.file_format)

    def _write(self, rows: DataFrame, path: str, is_merged: bool) -> None:
        rows.write.save(path, self.file_format)

    def _fresh_path(self, number: int, first: int) -> str:
        subdir = f"{self.path}/shelf-{number - number % SHELF_COMMITS:012d}"
        return (
            f"{subdir}/{number:08d}-from-{first}-{uuid.uuid4().hex}.{self.file_format}"
        )

    def _live(self, before: int | None) -> Iterator[Commit]:
        """Yield active commits, newest first, listing only the subdirectories that contain one."""
        upper_bound = math.inf if before is None else before
        for subdir in reversed(files.glob(self.spark, f"{self.path}/shelf-*")):
            if int(subdir.rpartition("-")[2]) < upper_bound:
                for commit in reversed(self._found_in(subdir)):
                    if commit.number < upper_bound:
                        yield commit
                        upper_bound = commit.first

    def _found_in(self, subdir_glob: str) -> list[Commit]:
        markers = files.glob(self.spark, f"{subdir_glob}/*/{_MARKER}*")
        parsed_markers = (
            match.groups() for match in map(_MARKER_PATH.fullmatch, markers) if match
        )
        return sorted(
            Commit(int(number), int(first), int(row_count), path, file_format)
            for path, number, first, file_format, row_count in parsed_markers
        )


class BatchLog(CommittedTable):
    """A table that a stream appends to in every micro-batch.

    Recent batches are periodically compacted, along with earlier compactions that span no more
    batches than the new one. The number of active commits and of rewrites per row therefore grows
    logarithmically with the number of batches.
    """

    compact_every = 8

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Replaying a batch is a no-op."""
        prior = self.commits(before=batch_id)
        to_compact = []
        if sum(not commit.is_merged for commit in prior) < self.compact_every:
            self.append(rows, batch_id)
            return
        while (
            prior and prior[-1].number - prior[-1].first < batch_id - prior[-1].number
        ):
            to_compact.append(prior.pop())
        combined = rows.unionByName(self.read_commits(to_compact))
        self._commit(self.condense(combined), batch_id, to_compact[-1].first)

    def condense(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return rows


class KeyedTable(BatchLog):
    """A merge-on-read table: upserts write only their own rows; the latest per key is current."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, _batch long")
        self.keys = keys

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.condense(self.read()).drop("_batch")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows``, which must contain at most one row per key."""
        self.add(rows.withColumn("_batch", F.lit(batch_id)), batch_id)

    def condense(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, ["_batch"])
