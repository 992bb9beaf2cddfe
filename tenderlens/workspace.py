"""Manage the shared folder that stores intermediate results and, by default, job outputs."""

import logging
import uuid
from datetime import UTC, datetime
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tenderlens import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUPERSEDED = "superseded"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_THRESHOLD_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder and set it up for ``DataFrame.checkpoint``.

    The setting is optional only in local mode, which falls back to the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_single_machine(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    folder = folder.rstrip("/")
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    folder = (
        output_dir
        or f"{resolve_shared_folder(spark)}/tenderlens/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path for ``name``, archiving any existing output under ``superseded``."""
    path = f"{folder}/{name}"
    if files.exists(spark, path):
        files.make_folder(spark, f"{folder}/{SUPERSEDED}")
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        files.move(spark, path, f"{folder}/{SUPERSEDED}/{timestamp}-{name}")
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss.

    Use this for an expensive DataFrame that has multiple consumers.
    """
    resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and joins multiply estimates. The table
    stays in the shared folder, so loops should use ``IntermediateTables`` instead.
    """
    return _write_intermediate(rows, _new_intermediate_path(rows.sparkSession))


class IntermediateTables:
    """Context manager that writes a job's intermediate tables and deletes them on exit.

    DataFrames that depend on a table from ``store`` must not be used outside the block; use
    ``keep`` for results needed afterwards. Both methods clean up shuffle files as soon as the table
    is written, so the job needs disk space for its largest step rather than for all steps combined.

    With ``hash_joins``, adaptive query execution uses a shuffled hash join instead of a sort-merge
    join if no post-shuffle partition on one side exceeds the session's advisory partition size.
    """

    def __init__(self, spark: SparkSession, hash_joins: bool = False) -> None:
        self._spark = spark
        self._folder = _new_intermediate_path(spark)
        self._settings = {_SHUFFLE_CLEANUP_SETTING: "true"}
        if hash_joins:
            self._settings[_HASH_JOIN_THRESHOLD_SETTING] = spark.conf.get(
                _PARTITION_SIZE_SETTING
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        files.remove(self._spark, self._folder)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is deleted when the context exits.

        Filters on the ``partition_by`` column benefit from partition pruning.
        """
        return self._write(rows, f"{self._folder}/{uuid.uuid4().hex}", partition_by)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is retained after the context exits."""
        return self._write(rows, _new_intermediate_path(self._spark))

    def _write(
        self, rows: DataFrame, path: str, partition_by: str | None = None
    ) -> DataFrame:
        conf = self._spark.conf
        original_settings = {key: conf.get(key) for key in self._settings}
        for key, value in self._settings.items():
            conf.set(key, value)
        try:
            return _write_intermediate(rows, path, partition_by)
        finally:
            for key, value in original_settings.items():
                if value != self._settings[key]:
                    conf.set(key, value)


def _new_intermediate_path(spark: SparkSession) -> str:
    resolve_shared_folder(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/step-{uuid.uuid4().hex}"


def _write_intermediate(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
