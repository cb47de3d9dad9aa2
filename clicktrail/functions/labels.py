"""Category labels as the vocabulary sees them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.functions.urls import url_host
from clicktrail.schemas import MISSING_LABEL


def fill_label(value: Column) -> Column:
    """A missing label becomes the text ``'0'``, which then ranks like any other label."""
    return F.coalesce(value, F.lit(MISSING_LABEL))


def label_columns(prefix: str = "") -> dict[str, Column]:
    """The four labels of a flat event: device, OS and browser families and referrer host.

    Text is kept exactly, so ``'Other'`` and ``'other '`` are different labels.
    """
    return {
        "device": fill_label(F.col(prefix + "device_family")),
        "os": fill_label(F.col(prefix + "os_family")),
        "browser": fill_label(F.col(prefix + "browser_family")),
        "referral_label": fill_label(url_host(F.col(prefix + "referrer"))),
    }
