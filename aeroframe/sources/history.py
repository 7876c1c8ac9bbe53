"""Flight history: the fixed-schema reader and the partitioned columnar copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA

# Largest number of rows per written file, so a busy month is split into
# several files instead of one oversized file.
MAX_RECORDS_PER_FILE = 5_000_000

JSON_SUFFIXES = (".json", ".jsonl", ".json.bz2", ".jsonl.bz2", ".json.gz", ".jsonl.gz")


PARTITION_COLUMNS = ["Year", "Month"]


def is_partitioned_copy(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the Year/Month-partitioned copy written by ``ingest_history``."""
    return set(PARTITION_COLUMNS) <= set(spark.read.parquet(path).columns)


def read_history(spark: SparkSession, path: str, keep_partitions: bool = False) -> DataFrame:
    """Read flight history with the fixed record schema; types are never inferred.

    JSON Lines (compressed or not) and Parquet are accepted, including the
    Year/Month-partitioned copy; with ``keep_partitions`` its Year and Month
    columns are kept so that filters on them prune whole folders. Fields
    absent from a record or a file are null. In JSON the flight date is
    written as a local midnight with an offset, so it is read as an instant
    and turned into its UTC calendar date (the session zone is UTC).
    """
    if path.endswith(JSON_SUFFIXES):
        as_instant = T.StructType(
            [
                T.StructField(f.name, T.TimestampType()) if f.name == "FlightDate" else f
                for f in HISTORY_SCHEMA.fields
            ]
        )
        raw = spark.read.schema(as_instant).option("mode", "PERMISSIVE").json(path)
        return raw.withColumn("FlightDate", F.to_date("FlightDate")).select(*HISTORY_COLUMNS)
    if keep_partitions and is_partitioned_copy(spark, path):
        return read_ingested_history(spark, path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def on_date(flights: DataFrame, day: str) -> Column:
    """Predicate for flights on ``day``; on the partitioned copy it also names the partition."""
    d = F.lit(day).cast("date")
    cond = F.col("FlightDate") == d
    if set(PARTITION_COLUMNS) <= set(flights.columns):
        cond = cond & (F.col("Year") == F.year(d)) & (F.col("Month") == F.month(d))
    return cond


def with_year_month(history: DataFrame) -> DataFrame:
    """Add Year and Month of the flight date (both null without a date)."""
    return history.withColumns(
        {"Year": F.year("FlightDate"), "Month": F.month("FlightDate")}
    )


def ingest_history(history: DataFrame, out_path: str) -> None:
    """Write a columnar copy of the history partitioned by Year and Month.

    The write is narrow: each task writes the months it holds, with no
    shuffle, so a busy month is spread over many tasks instead of landing in
    one. Rerunning replaces the whole copy instead of adding to it.
    """
    (
        with_year_month(history)
        .write.mode("overwrite")
        .partitionBy("Year", "Month")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(out_path)
    )


def read_ingested_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned copy back with its declared schema."""
    schema = T.StructType(
        HISTORY_SCHEMA.fields
        + [T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(path)
