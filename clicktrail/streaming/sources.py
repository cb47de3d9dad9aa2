"""Streaming readers over landed tables: every new file under a table path is new input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktrail.schemas import LANDED_EVENT_SCHEMA as RAW_STREAM_SCHEMA
from clicktrail.sources.tables import table_path

BATCH_BYTES = 64 << 30
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file, a folder or a glob) with a declared schema.

    A micro-batch takes up to ``max_files_per_trigger`` files, or else about ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, max_files_per_trigger=None
) -> DataFrame:
    """Stream a stored table, whether it is stored as one file or as a folder of files."""
    path = table_path(root, name)
    # A stream over a single file needs a pattern; this one matches nothing but the table.
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files_per_trigger)
