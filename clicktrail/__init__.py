"""Clickstream analytics on Spark: extract, transform and load of daily event batches.

Exported e-commerce events are flattened into a typed table, encoded and aggregated into
per-visitor features, and exported per customer. Every operator is a DataFrame-to-DataFrame
function that Catalyst plans; jobs in :mod:`clicktrail.jobs` wire them to stored tables.
"""

__version__ = "0.1.0"
