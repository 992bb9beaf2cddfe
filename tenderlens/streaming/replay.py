"""Backfill a streaming job from historical tables before it starts processing live data."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import files
from tenderlens.sources.tables import read_table
from tenderlens.streaming.job import StreamJob


def backfill(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay the job's input tables in batches and return its result.

    Each table is replayed in ID order. The stream restarts from its checkpoint for every batch,
    and an interrupted or completed backfill is safe to rerun.
    """
    spark = job.spark
    input_dir = f"{job.folder}/inbox"
    staging_paths = {name: f"{job.folder}/backfill/{name}" for name in job.inputs}
    for name, path in staging_paths.items():
        if not files.exists(spark, path):
            _stage_deliveries(read_table(spark, data_dir, name), path, num_batches)
        files.make_folder(spark, f"{input_dir}/{name}")
    for index in range(num_batches):
        for name, path in staging_paths.items():
            if files.exists(spark, f"{path}/delivery={index}"):
                files.move(
                    spark,
                    f"{path}/delivery={index}",
                    f"{input_dir}/{name}/backfill-{index}",
                )
        job.start(input_dir).awaitTermination()
    return job.result()


def _stage_deliveries(df: DataFrame, path: str, num_batches: int) -> None:
    """Write ``df`` as similarly sized partitions, split by ranges of its first column (the ID)."""
    id_col = df.columns[0]
    bounds = df.approxQuantile(
        id_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((F.col(id_col) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    temp_path = f"{path}-{uuid.uuid4().hex}"
    df.withColumn("delivery", batch_index).write.parquet(
        temp_path, partitionBy="delivery"
    )
    files.move(df.sparkSession, temp_path, path)
