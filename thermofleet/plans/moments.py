"""Default timestamps for the predefined queries. Jobs always require an explicit timestamp."""

from datetime import datetime, timedelta

# The end of the stored history, and the time by which all landed feeds had been fetched.
HISTORY_END = datetime(2025, 3, 4, 9, 22)
FEEDS_END = datetime(2025, 3, 4, 12, 22)

# Earlier timestamps used by point-in-time queries.
BIAS_EXPLAINED_AT = datetime(2025, 3, 4, 6, 0)
ARCHIVE_LOOKUP_AT = datetime(2025, 3, 1, 12, 0)
LAST_PUBLISHED_AT = datetime(2025, 3, 4, 0, 0)

# The latest forecast origin with actuals for its full horizon, and seven daily origins ending there.
HOLD_OUT_START = HISTORY_END - timedelta(days=2)
BACKTEST_ORIGINS = tuple(
    HOLD_OUT_START - timedelta(days=offset) for offset in range(6, -1, -1)
)

# A refresh while the feeds are still landing, and a calibration shortly after the last one lands.
FEEDS_MIDWAY = datetime(2025, 3, 4, 10, 52)
RECALIBRATED_AT = datetime(2025, 3, 4, 12, 27)
