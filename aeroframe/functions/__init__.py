"""Column expressions: pure functions of a row, JVM-side and code-generated."""

from aeroframe.functions.calendar import calendar_columns, parse_flight_date, with_calendar
from aeroframe.functions.delay import bucketize_delay, delay_class, delay_label, with_delay_label
from aeroframe.functions.route import route, with_route

__all__ = [
    "bucketize_delay",
    "calendar_columns",
    "delay_class",
    "delay_label",
    "parse_flight_date",
    "route",
    "with_calendar",
    "with_delay_label",
    "with_route",
]
