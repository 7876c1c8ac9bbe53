"""Data profiles of the flight history, each computed in one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.calendar import calendar_columns
from aeroframe.functions.delay import delay_class
from aeroframe.schemas import CATEGORY_COLUMNS, DEFAULT_MAX_BINS, REQUIRED_TRAINING_COLUMNS


def _long_form(wide: DataFrame, names: Sequence[str], column: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into (name, count) rows."""
    return wide.unpivot([], list(names), column, value)


def null_profile(df: DataFrame) -> DataFrame:
    """(column, null_count) for every column that holds at least one null.

    NaN and empty strings are values, not nulls. All columns are counted in a
    single aggregation.
    """
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _long_form(wide, df.columns, "column", "null_count").where(F.col("null_count") > 0)


def bad_value(df: DataFrame, column: str) -> Column:
    """True when a required value is null, or NaN for floating columns."""
    bad = F.col(column).isNull()
    if dict(df.dtypes)[column] in ("double", "float"):
        bad = bad | F.isnan(F.col(column))
    return bad


def validate_training_rows(df: DataFrame, required: Sequence[str] = REQUIRED_TRAINING_COLUMNS) -> DataFrame:
    """(column, bad_rows) per required column, then 'any' and 'usable'.

    'any' counts rows with at least one bad required value and 'usable' the
    rest, so the two add up to all rows.
    """
    bads = [bad_value(df, c) for c in required]
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    wide = df.agg(
        *[F.count_if(b).alias(c) for c, b in zip(required, bads)],
        F.count_if(any_bad).alias("any"),
        F.count_if(~any_bad).alias("usable"),
    )
    return _long_form(wide, [*required, "any", "usable"], "column", "bad_rows")


class UnusableRowsError(ValueError):
    """Training rows fail validation and the job was asked to stop on them."""


def history_audit(df: DataFrame, required: Sequence[str] = REQUIRED_TRAINING_COLUMNS) -> tuple[dict[str, int], dict[str, int]]:
    """Null counts of every column and unusable-row counts, in one aggregation pass.

    Returns ``(nulls, unusable)``: nulls per column (only columns with nulls)
    and the ``validate_training_rows`` counts keyed by column, 'any' and
    'usable'.
    """
    bads = [bad_value(df, c) for c in required]
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    row = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(df.columns)],
        *[F.count_if(b).alias(f"bad_{i}") for i, b in enumerate(bads)],
        F.count_if(any_bad).alias("any"),
        F.count_if(~any_bad).alias("usable"),
    ).first()
    nulls = {c: row[f"null_{i}"] for i, c in enumerate(df.columns) if row[f"null_{i}"] > 0}
    unusable = {c: row[f"bad_{i}"] for i, c in enumerate(required)}
    unusable.update({"any": row["any"], "usable": row["usable"]})
    return nulls, unusable


def calendar_consistency(df: DataFrame) -> DataFrame:
    """Stored calendar fields checked against the ones derived from FlightDate.

    Per stored column: rows checked (both values present), rows that
    disagree, and rows whose stored value is missing while the date is not.
    """
    derived = calendar_columns("FlightDate", monday=1)
    has_date = F.col("FlightDate").isNotNull()
    aggs = []
    names = ["DayOfMonth", "DayOfWeek", "DayOfYear"]
    for c in names:
        stored = F.col(c)
        both = has_date & stored.isNotNull()
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count_if(both).alias("checked"),
                F.count_if(both & (stored != derived[c])).alias("mismatched"),
                F.count_if(has_date & stored.isNull()).alias("missing"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in names])).alias("r")).select("r.*")


def history_delay_classes(df: DataFrame) -> DataFrame:
    """Flights and share of all rows per arrival-delay class (null is a class)."""
    counts = df.groupBy(delay_class("ArrDelay").alias("ArrDelayBucket")).agg(F.count(F.lit(1)).alias("flights"))
    # At most five rows remain, so one window over all of them is cheap.
    total = F.sum("flights").over(Window.partitionBy())
    return counts.withColumn("share", F.try_divide(F.col("flights"), total))


def category_cardinality(vocabulary: DataFrame, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Vocabulary size and needed forest bins per category column, then 'all'.

    ``vocabulary`` has one row per (column, value). One aggregation counts
    every column's values, so a column with no values still gets a row (0).
    """
    sizes = vocabulary.agg(*[F.count_if(F.col("column") == c).alias(c) for c in CATEGORY_COLUMNS])
    largest = F.greatest(*[F.col(c) for c in CATEGORY_COLUMNS])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("values"), (F.col(c) + 1).alias("needed_bins"))
            for c in CATEGORY_COLUMNS]
    rows.append(F.struct(F.lit("all").alias("column"), largest.alias("values"),
                         F.greatest(F.lit(max_bins).cast("bigint"), largest + 1).alias("needed_bins")))
    return sizes.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
