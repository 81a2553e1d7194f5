"""Default dates for queries over exported tables."""

from datetime import date, datetime

# Discovery of recent uploads stops each listing at the first item published before this time.
RECENT_UPLOADS_SINCE = datetime(2026, 1, 1)

# The first of two model runs reads only data loaded before this time.
FIRST_RUN_AT = datetime(2026, 9, 28)

# Data quality checks use this as the current date.
CHECKED_ON = date(2026, 10, 4)

# Freshness is evaluated hourly over this range.
MONITORING_START = datetime(2026, 9, 1)
MONITORING_END = datetime(2026, 10, 8)

# Snapshots before this date are archived.
ARCHIVE_CUTOFF = date(2026, 9, 22)
