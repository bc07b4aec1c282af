"""Helpers for wall-clock timestamps.

All timestamps stay in `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestampdiff`
convert through the session time zone and would shift times that fall in its daylight-saving gap.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName, as_column
from thermofleet.functions.numbers import is_blank

# Datetime formats for requests, logs, exports, snapshot labels and the status board.
REQUEST_DATE_FORMAT = "dd-MM-yyyy"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
DISPLAY_TIME_FORMAT = "HH:mm, dd MMM"

# Inclusive (start, end) date ranges, in days since the Unix epoch.
DateRanges = Sequence[tuple[int, int]]


def moment(when: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    if when.tzinfo is not None:
        raise ValueError(f"Expected a local wall-clock time without a zone, not {when}")
    return F.expr(f"TIMESTAMP_NTZ '{when.isoformat()}'")


def parse_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with a space or `T` separator; return null if invalid."""
    return _parse_if_matches(text, r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z")


def parse_minute(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm`; return null if invalid."""
    return _parse_if_matches(text, r"^\d{4}-\d\d-\d\d \d\d:\d\d\z")


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine date and time strings into a timestamp. A blank time defaults to midnight."""
    time_str = F.when(is_blank(time), "00:00:00").otherwise(as_column(time))
    return parse_time(F.concat(date, F.lit(" "), time_str))


def utc_to_local(ts: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), ts)


def floor_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return _floor(ts, "hour")


def tumbling_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour using a tumbling window.

    Cheaper than `floor_hour` on full histories, but drops rows with null timestamps and can be
    used only once per select.
    """
    return F.window(ts, "1 hour").start


def floor_minute(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return _floor(ts, "minute")


def add_hours(start: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add hours to a timestamp or date. Dates are treated as midnight at the start of the day."""
    return as_column(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours)


def clock_hours_between(start: str, end: str) -> Column:
    """Return the hours from `start` to `end`, with both columns truncated to the hour."""
    return F.expr(f"24 * datediff({end}, {start}) + hour({end}) - hour({start})")


def single_date_range(when: datetime) -> DateRanges:
    """Return a date range covering only the date of `when`."""
    epoch_day = (when - datetime(1970, 1, 1)).days
    return [(epoch_day, epoch_day)]


def in_date_ranges(time: str, dates: DateRanges, monthly: bool = False) -> Column:
    """Check whether `time` is in any date range, using literal bounds for predicate pushdown.

    With `monthly`, `time` holds the first day of a month and matches if the month overlaps a range.
    """
    date_sql = "date_from_unix_date({})".format
    predicates = (
        (
            f"{time} BETWEEN trunc({date_sql(start)}, 'month') AND {date_sql(end)}"
            if monthly
            else f"{time} >= {date_sql(start)}::timestamp_ntz AND {time} < {date_sql(end + 1)}::timestamp_ntz"
        )
        for start, end in dates
    )
    return F.expr(" OR ".join(predicates) or "FALSE")


def format_time(ts: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in English via `to_json`, Spark's only formatter needing no time zone."""
    options = {"timestampNTZFormat": pattern, "locale": "en-US"}
    return F.get_json_object(
        F.to_json(F.struct(as_column(ts).alias("ts")), options), "$.ts"
    )


def _parse_if_matches(text: ColumnOrName, regex: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(regex), text.try_cast("timestamp_ntz"))


def _floor(ts: ColumnOrName, unit: str) -> Column:
    origin = moment(datetime.min)
    return origin + (as_column(ts) - origin).cast(f"interval {unit}")
