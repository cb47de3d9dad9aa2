"""Scalar column expressions: event times, calendar fields, URLs and labels."""

from clicktrail.functions.labels import fill_label, label_columns
from clicktrail.functions.times import calendar_fields, local_time, parse_event_time
from clicktrail.functions.urls import search_term, url_host

__all__ = [
    "calendar_fields",
    "fill_label",
    "label_columns",
    "local_time",
    "parse_event_time",
    "search_term",
    "url_host",
]
