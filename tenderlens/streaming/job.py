"""Base class for streaming jobs with a file source, a checkpoint and a persisted result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderlens import files, schemas
from tenderlens.workspace import is_single_machine, materialize

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` as Parquet files arrive in an input directory.

    The input directory has one subfolder per entry in ``inputs``. A job can be stopped and
    restarted at any time: every write is keyed by batch ID, so replaying a micro-batch is
    idempotent.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams, one per input, into the stream that feeds ``apply``."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result of all batches processed so far."""

    def start(
        self, input_dir: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, which by default processes the available files and stops.

        With a trigger ``interval`` such as '5 minutes', the query keeps running. ``max_files``
        limits the number of files per micro-batch; files are read in modification time order.
        """
        streams = [
            self._read_inbox(f"{input_dir}/{name}", name, max_files)
            for name in self.inputs
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/stream_checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _limit_state_partitions(self.spark):
            return writer.start()

    def _read_inbox(
        self, path: str, table_name: str, max_files: int | None
    ) -> DataFrame:
        files.make_folder(self.spark, path)
        reader = self.spark.readStream.schema(schemas.TABLES[table_name])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path, recursiveFileLookup=True)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be computed exactly once, even if ``apply`` has nothing to write.
        self.apply(materialize(batch_df), batch_id)


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap state partitions at the core count for queries started in this context.

    Spark never coalesces state store partitions, and each one writes files in every micro-batch.
    """
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    num_cores = spark.sparkContext.defaultParallelism
    if num_partitions <= num_cores or not is_single_machine(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_cores)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_partitions)
