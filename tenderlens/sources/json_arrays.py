"""Read and write collector files, each a pretty-printed JSON array of listings or records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderlens import schemas
from tenderlens.scale.sequences import with_row_number
from tenderlens.workspace import materialize

_UNREADABLE = "_unreadable"


class LoadResult(NamedTuple):
    """The rows parsed from valid files, and the ``file_path`` of each corrupt file."""

    rows: DataFrame
    unreadable: DataFrame


def read_listing_files(spark: SparkSession, path: str) -> LoadResult:
    """Read listings from a file or directory. Corrupt files are reported and yield no rows."""
    return _read_json_arrays(spark, path, schemas.LISTING_FILE)


def read_record_files(spark: SparkSession, path: str) -> LoadResult:
    """Read raw vendor records, reporting corrupt files, e.g. to resume a collector checkpoint."""
    return _read_json_arrays(spark, path, schemas.RECORD_FILE)


def write_listing_files(
    listings: DataFrame, path: str, listings_per_file: int = 10_000
) -> None:
    """Write JSON array files to a new directory, one per range of ``listings_per_file`` ids."""
    file_number = F.floor(F.col("listing_id") / listings_per_file)
    sorted_listings = F.sort_array(
        F.collect_list(F.struct(*schemas.LISTING_FILE.names))
    )
    json_text = F.to_json(
        sorted_listings, {"pretty": "true", "ignoreNullFields": "false"}
    )
    documents = (
        listings.groupBy(file_number).agg(json_text.alias("value")).select("value")
    )
    documents.write.option("maxRecordsPerFile", 1).text(path)


def _read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> LoadResult:
    read_schema = StructType([*schema, StructField(_UNREADABLE, StringType())])
    raw_df = spark.read.json(
        path, read_schema, multiLine=True, columnNameOfCorruptRecord=_UNREADABLE
    )
    df = materialize(
        raw_df.select(
            *schema.names,
            F.col(_UNREADABLE).isNotNull().alias("is_broken"),
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("in_file"),
        )
    )
    return LoadResult(
        rows=_with_ids(df.filter("NOT is_broken"), schema.names[0]).select(
            schema.names
        ),
        unreadable=df.filter("is_broken").select("file_path").distinct(),
    )


def _with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Fill missing ids in file path and position order, starting after the maximum existing id."""
    max_id, missing_count = df.agg(F.max(id_col), F.count_if(F.isnull(id_col))).first()
    if not missing_count:
        return df
    numbered = with_row_number(
        df.filter(F.isnull(id_col)), ["file_path", "in_file"], "place"
    )
    id_offset = -1 if max_id is None else max_id
    filled = numbered.withColumn(id_col, F.col("place") + id_offset).drop("place")
    return df.filter(F.isnotnull(id_col)).unionByName(filled)
