"""Flight-date parsing and the calendar features derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted flight-date shapes: an ISO date, an ISO timestamp (whose date as
# written is used; the time must be well formed, down to the hour at least, and
# any offset is ignored), and the compact forms of both.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?" + OFFSET
COMPACT_DATE = r"^\d{8}$"
COMPACT_TIMESTAMP = r"^\d{8}T([01]\d|2[0-3])([0-5]\d([0-5]\d(\.\d{1,9})?)?)?" + OFFSET


def strip_space(text: Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_flight_date(text: str | Column) -> Column:
    """Parse flight-date text into a date, or null when it is not a real date.

    Impossible dates such as 2016-02-30 fail the date cast and give null, as
    do empty, null and free text.
    """
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    iso = (
        F.when(t.rlike(ISO_DATE), t)
        .when(t.rlike(ISO_TIMESTAMP), F.substring(t, 1, 10))
        .when(
            t.rlike(COMPACT_DATE) | t.rlike(COMPACT_TIMESTAMP),
            F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)),
        )
    )
    return iso.try_cast("date")


def calendar_columns(date: str | Column, monday: int = 1) -> dict[str, Column]:
    """Day of year, day of month and day of week of a date column.

    Day of week runs from ``monday`` for Monday to ``monday + 6`` for Sunday;
    training and serving both use Monday = 1. All three are null for a null
    date.
    """
    d = F.col(date) if isinstance(date, str) else date
    return {
        "DayOfYear": F.dayofyear(d),
        "DayOfMonth": F.dayofmonth(d),
        "DayOfWeek": (F.weekday(d) + F.lit(monday)).cast("int"),
    }


def with_calendar(
    df: DataFrame, text_col: str = "FlightDate", date_col: str = "FlightDate", monday: int = 1
) -> DataFrame:
    """Parse ``text_col`` into ``date_col`` and add the three calendar fields."""
    out = df.withColumn(date_col, parse_flight_date(text_col))
    return out.withColumns(calendar_columns(date_col, monday))
