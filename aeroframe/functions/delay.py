"""Arrival-delay classes and the text users see for them."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.schemas import DELAY_LABELS, DELAY_SPLITS


def delay_class(delay: str | Column) -> Column:
    """Delay class 0..3 of a delay in minutes, as a double.

    Classes are left-closed at -15, 0 and 30 minutes, infinities included;
    -0.0 compares equal to 0.0 and so lands in class 2. Null stays null, and a
    NaN delay raises an error, because NaN has no class.
    """
    d = F.col(delay) if isinstance(delay, str) else delay
    return (
        F.when(d.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(d), F.raise_error(F.lit("NaN delay has no delay class")).cast("double"))
        .when(d < DELAY_SPLITS[1], F.lit(0.0))
        .when(d < DELAY_SPLITS[2], F.lit(1.0))
        .when(d < DELAY_SPLITS[3], F.lit(2.0))
        .otherwise(F.lit(3.0))
    )


def label_bucketizer(input_col: str, output_col: str) -> Bucketizer:
    """The saved label rule: a Bucketizer over the delay class edges.

    NaN input makes it fail. Callers add 0.0 to the input first so that -0.0
    becomes 0.0 and lands in class 2.
    """
    return Bucketizer(
        splits=DELAY_SPLITS, inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def bucketize_delay(df: DataFrame, input_col: str = "ArrDelay", output_col: str = "ArrDelayBucket") -> DataFrame:
    """Add the arrival-delay class of every row with the ML Bucketizer."""
    tmp = f"__{input_col}_signless"
    staged = df.withColumn(tmp, F.col(input_col) + F.lit(0.0))
    return label_bucketizer(tmp, output_col).transform(staged).drop(tmp)


def delay_label(prediction: str | Column) -> Column:
    """The text for delay class 0..3; null for null or any other value."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    expr = F.when(p == 0.0, F.lit(DELAY_LABELS[0]))
    for k, text in enumerate(DELAY_LABELS[1:], start=1):
        expr = expr.when(p == float(k), F.lit(text))
    return expr


def with_delay_label(df: DataFrame, prediction_col: str = "Prediction", name: str = "label") -> DataFrame:
    """Add the user-facing text of each row's delay class."""
    return df.withColumn(name, delay_label(prediction_col))
