"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens import schemas
from tenderlens.workspace import prepare_output_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) using its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw vendor records saved by previous runs."""
    return read_table(spark, data_dir, "offer_records")


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>.parquet`` and return a DataFrame that reads it back.

    If ``partition_by`` is set, the data is rebalanced first so that small partitions produce a
    single file and large partitions are written by multiple tasks.
    """
    path = prepare_output_path(df.sparkSession, folder, f"{name}.parquet")
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
