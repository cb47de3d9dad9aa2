"""Stage runs over stored tables: the daily run, backfills and per-batch features."""
