"""Timestamp and TTL helpers, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def add_seconds(instant: Column, seconds: Column | int | None) -> Column:
    """Add `seconds` to the timestamp; return null if `seconds` is null."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def period_start(instant: Column, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds` since the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def hour_start(instant: Column) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return period_start(instant, 3600)


def is_live(as_of: Column | datetime, expiry_column: str = "expires_at") -> Column:
    """Return whether the row is visible at `as_of`: it never expires, or expires strictly later."""
    return F.col(expiry_column).isNull() | (F.col(expiry_column) > F.lit(as_of))


def is_retained_after_purge(as_of: Column | datetime) -> Column:
    """Return whether a purge at `as_of` retains the row. A row expiring exactly at `as_of` is retained but not live."""
    return F.col("expires_at").isNull() | (F.col("expires_at") >= F.lit(as_of))
