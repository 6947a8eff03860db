"""Time expressions; all results are zoneless UTC wall-clock values, whatever
the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_seconds(iso_text: Column) -> Column:
    """ISO-8601 text with an offset (e.g. '...T10:11:12.345Z') to a whole-second
    timestamp_ntz holding the UTC wall clock; the fraction is dropped and text that
    is no time gives null."""
    seconds = F.unix_seconds(F.try_to_timestamp(iso_text))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def search_start_text(run_ts: Column, hours_back: int = 24) -> Column:
    """Search start: run time minus ``hours_back`` hours as
    'yyyy-MM-ddTHH:mm:ss.000Z', fraction of a second dropped."""
    start = F.timestamp_add("HOUR", F.lit(-hours_back), run_ts)
    # Cut from the text form: formatting would pass through the session time zone,
    # in which a wall-clock time may not exist.
    text = start.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit(".000Z"))


def lookback_start(run_date: str, days: int = 1) -> Column:
    """Midnight ``days`` days before the run date, as timestamp_ntz."""
    return F.date_sub(F.lit(run_date).cast("date"), days).cast("timestamp_ntz")


def ntz(value: str) -> Column:
    """A literal 'yyyy-MM-dd HH:mm:ss' wall-clock time."""
    return F.lit(value).cast("timestamp_ntz")
