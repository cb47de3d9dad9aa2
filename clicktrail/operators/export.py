"""Load stage: number the customers and write one sorted CSV folder per customer.

The export is a single distributed write. Rows are range-partitioned on (customer number,
export order), so a customer holding a third of all rows is written by many tasks, each
writing its own ordered slice; file names follow partition order, so reading a customer's
files in name order gives its rows in export order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators.joins import join_on_keys
from clicktrail.operators.ranking import row_numbers
from clicktrail.schemas import EXPORT_COLUMNS, EXPORT_ORDER, FEATURE_SCHEMA
from clicktrail.session import materialize
from clicktrail.sources.csv_files import CSV_OPTIONS

EXPORT_SCHEMA = T.StructType([f for f in FEATURE_SCHEMA.fields if f.name in EXPORT_COLUMNS])
MANIFEST_COLUMNS = ["customer_no", "customer_binary", "n_rows"]


def export_sort_keys():
    """Export order: weekday, hour, then the other exported columns, ascending, nulls last."""
    return [F.asc_nulls_last(c) for c in EXPORT_ORDER]


def number_customers(customers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number distinct customer ids 1, 2, ... in byte order (per group); a null customer is 0."""
    distinct = materialize(customers.select(*group_cols, "customer_binary").distinct(), "customers")
    known = distinct.where(F.col("customer_binary").isNotNull())
    numbered = row_numbers(known, [F.asc("customer_binary")], group_cols, name="_no").select(*group_cols, "customer_binary", F.col("_no").cast("int").alias("customer_no"))
    unknown = distinct.where(F.col("customer_binary").isNull()).select(
        *group_cols, "customer_binary", F.lit(0).cast("int").alias("customer_no")
    )
    return numbered.unionByName(unknown)


def customer_slice(features: DataFrame, customer: str | None) -> DataFrame:
    """One customer's exported rows with their position (from 1) in export order."""
    rows = features.where(F.col("customer_binary").eqNullSafe(F.lit(customer)))
    rows = rows.select(*EXPORT_COLUMNS)
    numbered = row_numbers(rows, export_sort_keys(), name="position")
    return numbered.select("position", *EXPORT_COLUMNS)


def write_customer_export(
    features: DataFrame,
    numbers: DataFrame,
    path: str,
    max_records_per_file: int = 1_000_000,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Write ``path/customer_no=<n>/part-*.csv`` with a header, replacing ``path`` as a whole.

    With ``group_cols`` (for example ``batch_date``) every group has its own customer numbers and
    its own folder above those of its customers. Only folders that get rows are then replaced.

    ``features`` must be a stored table: a row's place in it tells equal rows apart, which may be
    many and are spread over several tasks. A task that runs again finds every row in its place.
    Returns the manifest: customer_no, customer_binary and the rows written for it.
    """
    placed = features.select(*group_cols, *EXPORT_COLUMNS, F.monotonically_increasing_id().alias("_place"))
    numbered = join_on_keys(placed, numbers, ["customer_binary", *group_cols])
    folders = [*group_cols, "customer_no"]
    keys = [*[F.col(c) for c in folders], *export_sort_keys()]
    ordered = numbered.repartitionByRange(*keys, "_place")
    ordered = ordered.sortWithinPartitions(*keys)
    (
        ordered.select(*folders, *EXPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if group_cols else "static")
        .partitionBy(*folders)
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )
    counts = features.groupBy("customer_binary", *group_cols).agg(F.count(F.lit(1)).alias("n_rows"))
    manifest = join_on_keys(numbers, counts, ["customer_binary", *group_cols])
    return manifest.select(*group_cols, *MANIFEST_COLUMNS)


def read_customer_export(spark, path: str) -> DataFrame:
    """Every row an export wrote, with its customer number taken from the folder name."""
    schema = T.StructType([*EXPORT_SCHEMA.fields, T.StructField("customer_no", T.IntegerType())])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", True)
        .option("basePath", path)
        .csv(path)
    )


def export_file_contents(spark, path: str) -> DataFrame:
    """An export read back: each row under its customer number, positioned in export order."""
    rows = read_customer_export(spark, path)
    numbered = row_numbers(rows, export_sort_keys(), ["customer_no"], name="position")
    return numbered.select("customer_no", "position", *EXPORT_COLUMNS)


def _duck_order(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c} NULLS LAST" for c in EXPORT_ORDER)


def _duck_numbers(features_sql: str) -> str:
    return (
        f"numbers AS (SELECT customer_binary, CAST(CASE WHEN customer_binary IS NULL THEN 0 ELSE "
        f"row_number() OVER (PARTITION BY customer_binary IS NULL ORDER BY customer_binary) END "
        f"AS INT) AS customer_no FROM (SELECT DISTINCT customer_binary FROM ({features_sql})))"
    )


def _duck_with_features(features_sql: str, tail: str) -> str:
    return f"WITH {_duck_numbers(features_sql)} {tail}"


def number_customers_sql(features_sql: str) -> str:
    """DuckDB: export numbers of the customers among the rows of ``features_sql``."""
    return _duck_with_features(features_sql, "SELECT customer_binary, customer_no FROM numbers")


def customer_export_sql(features_sql: str) -> str:
    """DuckDB: the export manifest over the rows of ``features_sql``."""
    return _duck_with_features(
        features_sql,
        "SELECT n.customer_no, n.customer_binary, count(*) AS n_rows FROM "
        f"({features_sql}) f JOIN numbers n ON f.customer_binary IS NOT DISTINCT FROM "
        "n.customer_binary GROUP BY ALL",
    )


def export_file_contents_sql(features_sql: str) -> str:
    """DuckDB: every exported row with its customer number and position."""
    cols = ", ".join(f"f.{c}" for c in EXPORT_COLUMNS)
    return _duck_with_features(
        features_sql,
        f"SELECT n.customer_no, row_number() OVER (PARTITION BY n.customer_no ORDER BY "
        f"{_duck_order('f.')}) AS position, {cols} FROM ({features_sql}) f JOIN numbers n ON "
        "f.customer_binary IS NOT DISTINCT FROM n.customer_binary",
    )


def largest_customer_slice_sql(features_sql: str) -> str:
    """DuckDB: the export rows of the customer with the most rows (ties by id, nulls last)."""
    cols = ", ".join(EXPORT_COLUMNS)
    return (
        f"WITH f AS ({features_sql}), top AS (SELECT customer_binary FROM f GROUP BY ALL "
        "ORDER BY count(*) DESC, customer_binary NULLS LAST LIMIT 1) SELECT row_number() OVER "
        f"(ORDER BY {_duck_order()}) AS position, {cols} FROM f WHERE customer_binary IS NOT "
        "DISTINCT FROM (SELECT customer_binary FROM top)"
    )


def batch_manifest_sql(batch_features_sql: str, where: str = "TRUE") -> str:
    """DuckDB: per batch date, each customer's number and exported rows."""
    return (
        f"WITH f AS (SELECT * FROM ({batch_features_sql}) WHERE {where}), numbers AS (SELECT "
        "batch_date, customer_binary, CAST(CASE WHEN customer_binary IS NULL THEN 0 ELSE "
        "row_number() OVER (PARTITION BY batch_date, customer_binary IS NULL ORDER BY "
        "customer_binary) END AS INT) AS customer_no FROM (SELECT DISTINCT batch_date, "
        "customer_binary FROM f)) SELECT n.batch_date, n.customer_no, n.customer_binary, "
        "count(*) AS n_rows FROM f JOIN numbers n ON f.batch_date = n.batch_date AND "
        "f.customer_binary IS NOT DISTINCT FROM n.customer_binary GROUP BY ALL"
    )
