"""Date helpers whose results do not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    months_between,
    pmod,
    quarter,
    struct,
    trunc,
    unix_micros,
    year,
)

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, _MICROS_PER_DAY)
    return date_from_unix_date(
        call_function("div", midnight_micros, lit(_MICROS_PER_DAY)).cast("int")
    )


def months_until(date_col: Column | str, as_of: date) -> Column:
    """Return the months from `date_col` to `as_of`, negative for later dates. Fractions assume a 31-day month."""
    return months_between(lit(as_of), date_col, roundOff=False)


def completed_years(date_col: Column | str, as_of: date) -> Column:
    """Return the number of full years from `date_col` to `as_of`, negative for later dates."""
    return floor(months_until(date_col, as_of) / 12)


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential calendar quarter index. Subtracting two indexes gives a number of quarters."""
    return year(date_col) * 4 + quarter(date_col)


def periods(date_col: str, *grains: str) -> Column:
    """Explode a date into one (`grain`, `period_start`) row per grain: "day", "month" or "year"."""
    period_starts = {
        grain: col(date_col) if grain == "day" else trunc(date_col, grain)
        for grain in grains
    }
    structs = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return inline(array(*structs))
