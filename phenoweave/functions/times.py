"""Time handling: ISO text and whole-second instants.

Clinical times are naive (``timestamp_ntz``) and are read as UTC; the jobs require a UTC
session (see :func:`phenoweave.session.require_utc`). Document times are whole seconds,
truncated toward zero, so a time half a second before 1970 becomes -1 s, not -2 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_MICROS_PER_SECOND = 1_000_000


def iso_text(ts: Column) -> Column:
    """ISO 8601 text with six fractional digits and ``Z``; a date renders at midnight."""
    return F.date_format(ts.cast("timestamp_ntz"), ISO_MICROS)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, truncated toward zero (``div`` truncates)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.call_function("div", micros, F.lit(_MICROS_PER_SECOND)).cast("bigint")


def whole_second(ts: Column) -> Column:
    """The instant of :func:`epoch_seconds` as a ``timestamp``; NULL stays NULL."""
    return F.timestamp_seconds(epoch_seconds(ts))


def time_element(ts: Column) -> Column:
    """A time element ``struct<timestamp>`` holding the whole-second instant, or NULL."""
    return F.when(ts.isNotNull(), F.struct(whole_second(ts).alias("timestamp")))
