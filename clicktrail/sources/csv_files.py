"""CSV folders that survive a write and a read unchanged.

Quotes are escaped by doubling, white space is never trimmed, quoted values may span lines,
and timestamps keep microseconds, so text with commas, quotes, newlines, outer spaces or
non-ASCII characters reads back exactly. An unquoted empty field is null; an empty string is
written quoted, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Replace the CSV folder at ``path`` with ``df``; every file carries a header row.

    Values may span lines, so a file can't be split and one task reads all of it: files are small.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema, failing on bad rows."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
