"""Parse an ``html`` column into raw text columns. This is the tender jobs' only Python stage."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tenderlens.functions import markup

# Serialise the module with the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

STRING_ARRAY = ArrayType(StringType())

# A task emits an output batch after parsing about this much HTML. As Python objects, the extracted
# strings take many times the page's size in memory.
PORTION_BYTES = 1 << 19

# A worker holds several copies of each Arrow input batch, which can be up to 64 MB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


class PageExtractor(NamedTuple):
    """An extraction function applied to every page, and the array type of its output column.

    If ``error_column`` is set, an exception produces an empty array and its message is stored in
    that column. Otherwise the exception fails the job.
    """

    read: Callable[[markup.Page], object]
    data_type: DataType
    error_column: str | None = None


def parse_html(pages: DataFrame, **extractors: PageExtractor) -> DataFrame:
    """Replace ``html`` with one column per extractor, tokenising each page only once.

    A null ``html`` is treated as an empty page. If the Arrow batch size is not configured, it is
    set to ``BATCH_BYTES`` for the whole session, as Spark has no per-operation setting.
    """
    if pages.sparkSession.conf.get(BATCH_SETTING, None) is None:
        pages.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    passthrough_schema = pages.drop("html").schema
    extracted_schema = StructType(
        [
            StructField(name, extractor.data_type)
            for name, extractor in extractors.items()
        ]
    )
    extractor_specs = [
        (name, extractor.read, extractor.error_column)
        for name, extractor in extractors.items()
    ]
    for _, _, error_column in extractor_specs:
        if error_column:
            extracted_schema.add(error_column, StringType())
    arrow_schema = to_arrow_schema(extracted_schema)

    def parse_page(source: str) -> dict:
        page, extracted = None, {}
        for name, extract, error_column in extractor_specs:
            try:
                page = page or markup.Page(source)
                extracted[name] = extract(page)
            except Exception as error:
                if not error_column:
                    raise
                extracted |= {
                    name: [],
                    error_column: str(error) or type(error).__name__,
                }
        return extracted

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = chunk_bytes = 0
            for end, page_bytes in enumerate(
                pc.binary_length(batch.columns[-1]).to_pylist(), 1
            ):
                chunk_bytes += page_bytes or 0
                if chunk_bytes >= PORTION_BYTES or end == len(batch):
                    yield batch.slice(start, end - start)
                    start, chunk_bytes = end, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *passthrough_cols, html = batch.columns
            rows = [
                parse_page((source.as_py() or b"").decode(errors="replace"))
                for source in html
            ]
            extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                [*passthrough_cols, *extracted.columns],
                names=[*passthrough_schema.names, *extracted_schema.names],
            )

    input_df = pages.select(*passthrough_schema.names, F.col("html").cast("binary"))
    return input_df.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *extracted_schema])
    )
