"""Route distance list: loading and the one-distance-per-pair lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.schemas import DISTANCE_SCHEMA


def load_distance_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the distance CSV (with a header) under its fixed schema."""
    return spark.read.schema(DISTANCE_SCHEMA).option("header", True).csv(path)


def read_distances(distances: DataFrame) -> DataFrame:
    """One row per ordered (Origin, Dest) pair with the largest non-null distance.

    Pairs are compared exactly and are directional. Repeated and conflicting
    lines collapse into one row, so joining with the result never multiplies
    rows. The aggregation combines partially before its shuffle.
    """
    return distances.groupBy("Origin", "Dest").agg(F.max("Distance").alias("Distance"))


def distance_key_conflicts(distances: DataFrame) -> DataFrame:
    """Pairs listed with two or more different distances, and the value kept."""
    return (
        distances.groupBy("Origin", "Dest")
        .agg(
            F.sort_array(F.collect_set("Distance")).alias("distances"),
            F.max("Distance").alias("kept"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.size("distances") >= 2)
    )
