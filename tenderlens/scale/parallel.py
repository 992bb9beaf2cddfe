"""Increase parallelism when a single Spark job or input file would leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tenderlens import files


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has fewer input splits than cores.

    Use this before expensive transformations. Only small file inputs are affected; other inputs,
    including streams, are never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) < num_cores:
        return df
    num_splits = sum(files.count_splits(spark, unquote(path)) for path in paths)
    return df.repartition(num_cores) if num_splits < num_cores else df
