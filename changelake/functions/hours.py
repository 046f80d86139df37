"""Event-time keys: epoch seconds to lake text, date and hour keys.

The lake files each change under the UTC date (``yyyyMMdd``) and hour
(``HH``) of its event time.  Event times are epoch seconds that must fit a
signed 32-bit integer; anything else has no time and no hour.

Aggregations over epoch seconds group on the integer hour index
(``floor(epoch / 3600)``) and format the date and hour only for the grouped
rows, which keeps string formatting out of the per-row hot path.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
SECONDS_PER_HOUR = 3600

LAKE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyyMMdd"
HOUR_FORMAT = "HH"
RUN_HOUR_FORMAT = "yyyy-MM-dd'T'HH"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_epoch(epoch: Column | str) -> Column:
    """The epoch seconds when they fit a signed 32-bit integer, else null."""
    e = as_col(epoch)
    return F.when(e.between(F.lit(INT32_MIN), F.lit(INT32_MAX)), e)


def in_int32_range(epoch: Column | str) -> Column:
    """Predicate: the epoch is not null and fits a signed 32-bit integer.

    A plain range, so on a stored column it reaches the Parquet scan as
    pushed filters and skips row groups.
    """
    return as_col(epoch).between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def epoch_to_text(epoch: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(F.timestamp_seconds(as_col(epoch)), LAKE_TS_FORMAT)


def date_key(epoch: Column | str) -> Column:
    return F.date_format(F.timestamp_seconds(as_col(epoch)), DATE_FORMAT)


def hour_key(epoch: Column | str) -> Column:
    return F.date_format(F.timestamp_seconds(as_col(epoch)), HOUR_FORMAT)


def hour_index(epoch: Column | str) -> Column:
    """Whole hours since the epoch, rounding down (also for negative times)."""
    return F.floor(as_col(epoch) / F.lit(SECONDS_PER_HOUR)).cast("bigint")


def date_of_hour_index(idx: Column | str) -> Column:
    return date_key(as_col(idx) * F.lit(SECONDS_PER_HOUR))


def hour_of_hour_index(idx: Column | str) -> Column:
    return hour_key(as_col(idx) * F.lit(SECONDS_PER_HOUR))


def hour_index_of_keys(date: Column | str, hour: Column | str) -> Column:
    """Hour index of a lake ``(date, hour)`` pair of text keys."""
    ts = F.try_to_timestamp(F.concat(as_col(date), as_col(hour)), F.lit("yyyyMMddHH"))
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_HOUR)).cast("bigint")


# A readable run argument: yyyy-MM-ddTHH, then its end or a colon and anything else.
RUN_ARGUMENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}(:|\z)"


def previous_hour_start(execution_ts: Column | str) -> Column:
    """Start of the hour ranked by a run, as a timestamp; null if unreadable.

    The run argument is ISO 8601 text.  Only the text before its first colon
    is read, and it must be exactly ``yyyy-MM-ddTHH``; minutes, seconds and
    the UTC offset are ignored.  The ranked hour is one hour earlier.
    """
    argument = as_col(execution_ts)
    start = F.try_to_timestamp(F.substring_index(argument, ":", 1), F.lit(RUN_HOUR_FORMAT))
    return F.when(argument.rlike(RUN_ARGUMENT_PATTERN), start - F.expr("INTERVAL 1 HOUR"))


def previous_hour_keys(spark: SparkSession, execution_ts: str | None) -> tuple[str, str]:
    """The ``(date, hour)`` text keys of the hour ranked by one run.

    Raises ``ValueError`` for an unreadable argument.  Used so a single run's
    hour reaches the scan as literals, for partition pruning.
    """
    start = previous_hour_start(F.lit(execution_ts).cast("string"))
    keys = spark.range(1).select(F.date_format(start, DATE_FORMAT), F.date_format(start, HOUR_FORMAT)).first()
    if keys[0] is None:
        raise ValueError(f"unreadable execution timestamp: {execution_ts!r}")
    return tuple(keys)


def parse_hour_bound(bound: str | None) -> int | None:
    """Hour index of a ``yyyyMMddHH`` range bound, or None for an open end."""
    if bound is None:
        return None
    if not re.fullmatch(r"\d{10}", bound):
        raise ValueError(f"hour bounds are written yyyyMMddHH: {bound!r}")
    start = datetime.strptime(bound, "%Y%m%d%H")
    return int((start - datetime(1970, 1, 1)).total_seconds()) // SECONDS_PER_HOUR


def in_hour_range(date: Column | str, hour: Column | str,
                  start: str | None, end: str | None) -> Column:
    """Predicate: ``date || hour`` lies in the half-open range ``[start, end)``.

    Split into conditions on ``date`` alone plus the concatenation, so a scan
    of a partitioned lake can prune whole date folders.
    """
    d, h = as_col(date), as_col(hour)
    key = F.concat(d, h)
    cond = d.isNotNull() & h.isNotNull()
    if start is not None:
        parse_hour_bound(start)
        cond = cond & (d >= F.lit(start[:8])) & (key >= F.lit(start))
    if end is not None:
        parse_hour_bound(end)
        cond = cond & (d <= F.lit(end[:8])) & (key < F.lit(end))
    return cond
