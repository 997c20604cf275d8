"""Default evaluation instants of the reports and loads.

Every job takes ``now``, ``today`` and ``load_date`` as arguments so that a rerun computes the same
answer; these are the defaults used when the caller does not pass its own.
"""

from datetime import date, datetime, timezone

NOW = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
TODAY = date(2025, 12, 31)
LOAD_DATE = date(2026, 1, 1)


def ts_literal(value: datetime) -> str:
    """SQL literal text of an instant in UTC."""
    return value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
