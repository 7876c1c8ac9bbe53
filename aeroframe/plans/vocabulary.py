"""Category vocabularies: most frequent value first, ties by value.

Vocabularies are computed with DataFrame aggregation (partial counts before
the shuffle, so a dominant value costs one record per map task) and only the
ranked vocabulary, whose size is bounded by the number of distinct codes, is
brought to the driver to build the indexer stage of the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.route import route
from aeroframe.schemas import CATEGORY_COLUMNS


def category_values(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Long form (column, value) of the category columns, adding Route when absent."""
    if "Route" in columns and "Route" not in df.columns:
        df = df.withColumn("Route", route())
    return df.select(*columns).unpivot([], list(columns), "column", "value")


def category_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per distinct non-null value of each category column."""
    return (
        category_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fit_category_index(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Vocabulary of each category column: (column, value, count, index).

    Index 0 is the most frequent value; ties go to the smaller value in
    binary order. Nulls are not in any vocabulary.
    """
    rank = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return category_counts(df, columns).withColumn("index", (F.row_number().over(rank) - 1).cast("int"))


def collect_labels(vocabulary: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> list[list[str]]:
    """The ordered values of each column's vocabulary."""
    rows = vocabulary.select("column", "value", "index").collect()
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        labels[r["column"]].append((r["index"], r["value"]))
    return [[v for _, v in sorted(labels[c])] for c in columns]


def indexer_models(
    labels: list[list[str]], input_cols: Sequence[str], output_cols: Sequence[str]
) -> list[StringIndexerModel]:
    """One indexer stage per column from ranked vocabularies.

    Unseen and null values get that column's vocabulary size. Each column has
    its own single-column stage: the multi-column form gives unseen values
    of every column the largest vocabulary size instead of their own.
    """
    return [
        StringIndexerModel.from_labels(values, inputCol=i, outputCol=o, handleInvalid="keep")
        for values, i, o in zip(labels, input_cols, output_cols)
    ]
