"""The as-of date and timestamp of a run, passed in explicitly to make results reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time


@dataclass(frozen=True)
class Clock:
    """The reference date for age and tenure (`as_of`) and the timestamp for audit columns (`run_time`)."""

    as_of: date
    run_time: datetime

    @classmethod
    def on(cls, day: date) -> Clock:
        """Return a clock fixed at midnight UTC on `day`."""
        return cls(day, datetime.combine(day, time.min, UTC))

    @classmethod
    def now(cls) -> Clock:
        current_time = datetime.now(UTC)
        return cls(current_time.date(), current_time)


# The date of the last accounting close, and the default as-of date for jobs.
REPORTING_DATE = date(2026, 3, 27)
REPORTING_CLOCK = Clock.on(REPORTING_DATE)
