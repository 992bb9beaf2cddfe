"""Stateful deduplication and per-key history for streams. Neither drops late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.scale.groups import lookup
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.sources.commits import BatchLog, Commit


def deduplicate_stream(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the first batch containing that key.

    Unlike ``dropDuplicates``, this picks the row deterministically and pre-aggregates duplicates
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even on replay,
    so a key is new if and only if all its rows so far share one timestamp. Requires the 'update'
    output mode.
    """
    row = F.struct(*stream.drop(key).columns)
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(row, F.struct(*order_by)).alias("_row"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .filter("_is_new")
        .select(key, "_row.*")
    )


class StreamHistory(BatchLog):
    """A log of a stream's rows that supports lookups by key. Keys must be non-null.

    Compacted commits are sorted by key and stored with per-file min/max key statistics. A lookup
    reads the few uncompacted batches and skips compacted files whose range contains none of the
    requested keys. Unlike a state store, this never collects a hot key's rows in one partition.
    """

    rows_per_file = 100_000

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def recall(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches whose key appears in ``batch_df``."""
        keys = batch_df.select(self.key).distinct()
        commits = [commit for commit in self.commits(before=batch_id) if commit.rows]
        history_df = self.read_commits(
            [commit for commit in commits if not commit.is_merged]
        )
        compacted_commits = [commit for commit in commits if commit.is_merged]
        if compacted_commits and (paths := self._files_around(keys, compacted_commits)):
            history_df = history_df.union(
                self.spark.read.schema(self.schema).parquet(*paths)
            )
        return lookup(history_df, keys, [self.key], "left_semi")

    def condense(self, df: DataFrame) -> DataFrame:
        # Salt with the row hash so that a hot key can be spread across multiple tasks.
        partitioned_df = df.repartitionByRange(self.key, F.xxhash64(*df.columns))
        return partitioned_df.sortWithinPartitions(self.key)

    def _write(self, df: DataFrame, path: str, is_merged: bool) -> None:
        df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(path)
        if is_merged:
            file_col = F.substring_index("_metadata.file_path", "/", -3).alias("file")
            by_file = (
                self.spark.read.schema(self.schema).parquet(path).groupBy(file_col)
            )
            key_ranges = by_file.agg(
                F.min(self.key).alias("low"), F.max(self.key).alias("high")
            )
            key_ranges.write.parquet(f"{path}-ranges")

    def _files_around(self, keys: DataFrame, commits: Sequence[Commit]) -> list[str]:
        """Return the paths of compacted files whose key range contains any of ``keys``.

        Each file's minimum key is sorted together with the lookup keys. A file matches if the
        next lookup key does not exceed its maximum key.
        """
        key_ranges = self.spark.read.parquet(
            *[f"{commit.path}-ranges" for commit in commits]
        )
        combined_df = key_ranges.unionByName(keys.toDF("low"), allowMissingColumns=True)
        flagged_df = combined_df.withColumns(
            {"line": F.lit(0), "is_wanted": F.isnull("file")}
        )
        ordered = OrderedGroups.of(flagged_df, ["line"], ["low", "is_wanted", "file"])
        next_key_df = ordered.with_next(
            "wanted", F.when(F.col("is_wanted"), F.col("low"))
        ).rows
        matching_files = next_key_df.filter(F.col("wanted") <= F.col("high")).select(
            "file"
        )
        return [f"{self.path}/{row.file}" for row in matching_files.collect()]


def append_and_get_history(
    batch_df: DataFrame, batch_id: int, path: str, key: str
) -> DataFrame:
    """Append the batch to the log at ``path`` and return earlier rows with matching keys."""
    history = StreamHistory(batch_df.sparkSession, path, batch_df.schema, key)
    history.add(batch_df, batch_id)
    return history.recall(batch_df, batch_id)
