"""Enrichment of form requests into the messages the scoring stream reads.

``enrich`` is shared by batch publishing, batch scoring, daily predictions,
the regression job and the streaming publisher, so a request gets the same
fields whichever path it takes:

coerce the six form fields -> parse the flight date (rows that do not parse
go to quarantine) -> attach the route distance -> derive the calendar fields
(Monday = 1) -> stamp an id and a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.calendar import calendar_columns, parse_flight_date
from aeroframe.functions.requests import coerce_requests, encode_message, stamp_columns
from aeroframe.operators.lookup import with_distance

ENRICHED_COLUMNS = [
    "UUID",
    "Timestamp",
    "Origin",
    "Dest",
    "Carrier",
    "FlightNum",
    "FlightDate",
    "DayOfYear",
    "DayOfMonth",
    "DayOfWeek",
    "DepDelay",
    "Distance",
]


def parsed_requests(raw: DataFrame) -> DataFrame:
    """Coerced form requests with the parsed ``FlightDate`` (null when it does not parse)."""
    return coerce_requests(raw).withColumn("FlightDate", parse_flight_date("FlightDate_text"))


def enrich(raw: DataFrame, distances: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Coerced, distance- and calendar-enriched, stamped requests.

    ``distances`` is the one-row-per-pair lookup. Rows whose flight date does
    not parse are dropped unless ``keep_unparsed`` (they are quarantined by
    the publishing job). Stamps are random for missing ids, so callers write
    the result once before using it twice.
    """
    parsed = parsed_requests(raw)
    if not keep_unparsed:
        parsed = parsed.where(F.col("FlightDate").isNotNull())
    located = with_distance(parsed, distances)
    stamps = stamp_columns()
    out = located.withColumns(calendar_columns("FlightDate", monday=1)).withColumns(
        {"UUID": stamps["UUID"], "Timestamp": stamps["Timestamp"]}
    )
    return out


def unparsed_requests(raw: DataFrame) -> DataFrame:
    """Form requests whose flight date is missing or does not parse, kept as typed."""
    return raw.where(parse_flight_date("FlightDate").isNull())


def with_message(enriched: DataFrame) -> DataFrame:
    """Enriched rows in publishing order, with the JSON message ``value``."""
    return enriched.select(*ENRICHED_COLUMNS, encode_message().alias("value"))
