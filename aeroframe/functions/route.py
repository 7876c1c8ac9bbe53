"""The route code of a flight or request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Origin and destination joined by a hyphen.

    ``concat`` yields null when either side is null, so a route code is never
    partial (``concat_ws`` would skip the null side and is not used).
    """
    return F.concat(F.col(origin) if isinstance(origin, str) else origin, F.lit("-"),
                    F.col(dest) if isinstance(dest, str) else dest)


def with_route(df: DataFrame, name: str = "Route") -> DataFrame:
    """Add the route code column to every row."""
    return df.withColumn(name, route())
