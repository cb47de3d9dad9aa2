"""Event time parsing and calendar fields, as JVM-side column expressions.

Clients export dates in several encodings. Every one of them is turned into a single UTC
instant stored as ``TIMESTAMP_NTZ``. The arithmetic never touches the session time zone, so
results do not depend on the machine or on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with seconds, optional fraction, then 'Z' or a '+HH:MM' / '-HH:MM' offset.
ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))\z"
)
# Epoch milliseconds as plain digits.
EPOCH_MILLIS = r"^\d+\z"
# Epoch milliseconds wrapped the way extended JSON writes 64-bit integers.
NUMBER_LONG = r'^\{\s*"\$numberLong"\s*:\s*"(\d+)"\s*\}\z'

EPOCH_TEXT = "1970-01-01 00:00:00"
# The last millisecond that a timestamp, which counts microseconds in 64 bits, can hold.
LAST_MILLI = (2**63 - 1) // 1000


def parse_event_time(text: Column | str) -> Column:
    """UTC instant of an exported date text, or null when the text is not a valid date.

    Accepted: ISO-8601 ``YYYY-MM-DDTHH:MM:SS[.fraction](Z|±HH:MM)``, converted to UTC by its
    offset; digits only, read as epoch milliseconds; ``{"$numberLong": "digits"}`` likewise.
    Impossible fields (month 13, day 00, hour 99) and times that no timestamp can hold give
    null instead of an error. A fraction counts to the microsecond.
    """
    t = F.col(text) if isinstance(text, str) else text
    is_iso = t.rlike(ISO_INSTANT)

    # Once the shape is validated every field sits at a fixed position.
    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    is_utc = t.endswith("Z")  # else the last six characters are the offset
    length = F.least(F.length(t) - F.when(is_utc, 21).otherwise(26), F.lit(6))
    fraction = F.when(F.substring(t, 20, 1) == ".", t.substr(F.lit(21), length)).otherwise("")
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), F.rpad(fraction, 6, "0"))
    wall = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
        seconds.try_cast("decimal(8,6)"),
    )
    off_h, off_m = field(-5, 2), field(-2, 2)
    sign = F.when(F.substring(t, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = F.when(is_utc, F.lit(0)).when(
        (off_h <= 23) & (off_m <= 59), (off_h * 60 + off_m) * sign
    )
    # Seconds must be 00-59: make_timestamp would roll 60 over into the next minute.
    iso_instant = F.when(
        (field(18, 2) <= 59) & offset_minutes.isNotNull(),
        F.timestamp_add("MINUTE", -offset_minutes, wall),
    )
    millis = (
        F.when(t.rlike(EPOCH_MILLIS), t)
        .when(t.rlike(NUMBER_LONG), F.regexp_extract(t, NUMBER_LONG, 1))
        .try_cast("bigint")
    )
    millis = F.when(millis <= LAST_MILLI, millis)
    epoch_instant = F.timestamp_add("MILLISECOND", millis, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))
    return F.when(is_iso, iso_instant).otherwise(epoch_instant)


def local_time(instant: Column, tz: str = "UTC") -> Column:
    """Wall-clock time of a UTC instant in the IANA zone ``tz``, daylight saving applied."""
    if tz.upper() == "UTC":
        return instant
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant)


def calendar_fields(instant: Column, tz: str = "UTC") -> dict[str, Column]:
    """Local ``date``, ``weekday`` (1 = Sunday ... 7 = Saturday) and ``hour`` (0-23).

    All three come from the same local wall-clock time; a null instant gives nulls.
    """
    local = local_time(instant, tz)
    return {
        "date": F.to_date(local),
        "weekday": F.dayofweek(local).cast("int"),
        "hour": F.hour(local).cast("int"),
    }
