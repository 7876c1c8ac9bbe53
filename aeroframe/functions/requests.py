"""Form-request coercion, stamping and message encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.calendar import strip_space
from aeroframe.schemas import PUBLISHED_FIELDS

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Anything else (empty, "n/a", words) is not a number.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# JSON options for request messages: nulls are written, timestamps keep
# microseconds and carry no zone (they are UTC), dates are ISO dates.
MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def parse_decimal(text: str | Column) -> Column:
    """Form text read as a decimal number after trimming; null when it is not one."""
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def coerce_requests(raw: DataFrame) -> DataFrame:
    """Keep the six form fields of each raw request and give them types.

    Codes and the flight number are kept exactly as typed; DepDelay becomes
    a double or null; the flight-date text is kept for later parsing. The
    request id and arrival time are carried through.
    """
    return raw.select(
        F.col("request_id"),
        F.col("submitted_at"),
        parse_decimal("DepDelay").alias("DepDelay"),
        F.col("Carrier"),
        F.col("FlightDate").alias("FlightDate_text"),
        F.col("Dest"),
        F.col("FlightNum"),
        F.col("Origin"),
    )


def stamp_columns(id_col: str = "request_id", time_col: str = "submitted_at") -> dict[str, Column]:
    """Request id and request time, keeping caller-supplied values.

    A missing id becomes a random version-4 UUID and a missing time becomes
    the query's processing time (one value per query). Spark seeds ``uuid()``
    per partition, but a stamped frame must still be written once before it
    is used, so that every reader sees the same ids.
    """
    return {
        "UUID": F.coalesce(F.col(id_col), F.expr("uuid()")),
        "Timestamp": F.coalesce(F.col(time_col), F.current_timestamp()),
        "stamped": F.col(id_col).isNull(),
    }


def stamp_requests(raw: DataFrame) -> DataFrame:
    """Give every form request an id and a time, carrying the form fields unchanged."""
    stamps = stamp_columns()
    return raw.select(
        stamps["UUID"].alias("UUID"),
        stamps["Timestamp"].alias("Timestamp"),
        "DepDelay",
        "Carrier",
        "FlightDate",
        "Dest",
        "FlightNum",
        "Origin",
        stamps["stamped"].alias("stamped"),
    )


def encode_message(fields: list[str] = PUBLISHED_FIELDS) -> Column:
    """One JSON object per request holding ``fields``, with explicit nulls."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]), MESSAGE_JSON_OPTIONS)


def encode_requests(enriched: DataFrame) -> DataFrame:
    """Serialize each enriched request as the message the scoring stream reads."""
    return enriched.select("UUID", encode_message().alias("value"))
