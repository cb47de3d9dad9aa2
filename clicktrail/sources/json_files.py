"""Daily exports as JSON files: ``<folder>/YYYY-MM-DD.json``, a file or a folder of files.

Each file is one JSON array of events, laid out over any number of lines.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.json_lines import EVENT_SHAPE, flatten_events

DATED = r"(\d{4}-\d{2}-\d{2})\.json"


def export_dates(spark: SparkSession, folder: str) -> list[dt.date]:
    """The dates that have an export in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*.json")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    names = (re.fullmatch(DATED, status.getPath().getName()) for status in found)
    return sorted(dt.date.fromisoformat(name[1]) for name in names if name)


def read_event_files(
    spark: SparkSession, folder: str, dates: Iterable[dt.date | str] | None = None
) -> DataFrame:
    """Events of the chosen dates (default: all) in the raw_events layout, one row per element.

    ``batch_date`` is the date in the name. Only the chosen dates' files are read, dates
    without an export give no rows, and a file that is not valid JSON is an error.
    """
    present = export_dates(spark, folder)
    wanted = present if dates is None else {dt.date.fromisoformat(str(d)) for d in dates}
    paths = [f"{folder}/{d}.json" for d in present if d in wanted]
    # Each field is read as it is; ``flatten_events`` gives it its declared type.
    reader = spark.read.schema(", ".join(f"`{name}` variant" for name in EVENT_SHAPE))
    reader = reader.option("multiLine", True).option("mode", "FAILFAST")
    if not paths:
        elements = spark.createDataFrame([], "_v string, path string").withColumn("_v", F.parse_json("_v"))
    else:
        event = F.to_variant_object(F.struct(*EVENT_SHAPE))
        elements = reader.json(paths).select(event.alias("_v"), F.col("_metadata.file_path").alias("path"))
    day = F.regexp_extract("path", DATED + r"(?:/[^/]*)?$", 1).cast("date")
    parsed = elements.select("_v", F.to_json("_v").alias("body"), F.lit(None).alias("reason"), day.alias("batch_date"))
    return flatten_events(parsed, keep=("batch_date",))
