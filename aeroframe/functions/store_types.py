"""Narrowing of response values to the store's column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Store column types of the narrowed response fields.
STORE_TYPES = {
    "DayOfWeek": "tinyint",
    "DayOfMonth": "tinyint",
    "Prediction": "tinyint",
    "DayOfYear": "smallint",
    "DepDelay": "smallint",
}


def to_store_types(responses: DataFrame) -> DataFrame:
    """Narrow delay, prediction and calendar fields to small integers.

    Doubles are truncated toward zero; values outside the target range, NaN
    and null become null (``try_cast`` never raises). FlightDate becomes the
    timestamp of its midnight in the session zone, which jobs pin to UTC.
    """
    out = []
    for name in responses.columns:
        if name in STORE_TYPES:
            out.append(F.col(name).try_cast(STORE_TYPES[name]).alias(name))
        elif name == "FlightDate":
            out.append(F.col(name).cast("timestamp").alias(name))
        else:
            out.append(F.col(name))
    return responses.select(*out)
