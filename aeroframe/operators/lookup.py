"""Key lookups: route distances, stored responses and vocabulary membership.

Spark broadcasts a lookup side when its size in bytes is small and shuffles
otherwise. Probing sides are counted per key before joining where only counts
are wanted, so a hot key is collapsed before it is shuffled; where every
probing row needs its answer (poll answers), the join is laid out so that Spark
can split a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.delay import delay_label
from aeroframe.functions.route import route
from aeroframe.schemas import CATEGORY_COLUMNS
from aeroframe.session import new_work_dir


def with_distance(requests: DataFrame, lookup: DataFrame, default: float = 0.0) -> DataFrame:
    """Attach Distance by exact, directional (Origin, Dest); ``default`` when unknown.

    ``lookup`` has one row per pair (see ``read_distances``), so rows are never
    multiplied. A null code never matches. The reverse direction is not tried.
    """
    side = lookup.select("Origin", "Dest", F.col("Distance").alias("__distance"))
    base = requests.drop("Distance") if "Distance" in requests.columns else requests
    joined = base.join(side, ["Origin", "Dest"], "left")
    cols = [c for c in base.columns] + [F.coalesce("__distance", F.lit(default)).alias("Distance")]
    return joined.select(*cols)


def unknown_route_requests(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests per route that has no known distance, and whether its reverse is known."""
    known = lookup.where(F.col("Distance").isNotNull()).select("Origin", "Dest")
    asked = requests.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    counts = asked.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("requests")).join(known, ["Origin", "Dest"], "left_anti")
    reverse = known.select(F.col("Dest").alias("Origin"), F.col("Origin").alias("Dest"), F.lit(True).alias("rev"))
    return counts.join(reverse, ["Origin", "Dest"], "left").select(
        "Origin", "Dest", "requests", F.coalesce("rev", F.lit(False)).alias("reverse_known")
    )


def unseen_category_requests(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Requests per (column, value) that the training vocabulary does not know.

    Comparison is exact, so case and space variants of known codes are unseen.
    Values are counted before the join, so a very frequent one is a single row
    there.
    """
    if "Route" not in requests.columns:
        requests = requests.withColumn("Route", route())
    values = (
        requests.select(*CATEGORY_COLUMNS)
        .unpivot([], CATEGORY_COLUMNS, "column", "value")
        .where(F.col("value").isNotNull())
    )
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(vocabulary.select("column", "value"), ["column", "value"], "left_anti")


def distance_disagreements(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Routes whose flown distances disagree with the distance list used at serving.

    Training reads each flight's own Distance while serving looks it up by
    route, so a disagreement is a training/serving difference. One row per
    directional route with at least one flight (non-null Distance) whose
    distance differs from the list's, or whose route the list lacks:
    flights, disagreeing flights, the list's distance and the flown range.
    """
    side = lookup.select("Origin", "Dest", F.col("Distance").alias("lookup_distance"))
    flown = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Distance").isNotNull())
    counted = flown.groupBy("Origin", "Dest", "Distance").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(side, ["Origin", "Dest"], "left")
    differs = F.col("lookup_distance").isNull() | (F.col("Distance") != F.col("lookup_distance"))
    return (
        joined.groupBy("Origin", "Dest")
        .agg(
            F.sum("n").alias("flights"),
            F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("disagreeing"),
            F.max("lookup_distance").alias("lookup_distance"),
            F.min("Distance").alias("min_flown"),
            F.max("Distance").alias("max_flown"),
        )
        .where(F.col("disagreeing") > 0)
    )


def polled_ids(polls: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Distinct non-null polled ids (the empty string is an id)."""
    return polls.where(F.col(id_col).isNotNull()).select(id_col).distinct()


def request_status(polls: DataFrame, current: DataFrame) -> DataFrame:
    """One row per distinct polled id: 'OK' with the stored prediction, else 'WAIT'."""
    ids = polled_ids(polls)
    stored = current.select(F.col("Identifier").alias("request_id"), "Prediction", F.lit(True).alias("__hit"))
    joined = ids.join(stored, "request_id", "left")
    return joined.select(
        "request_id",
        F.when(F.col("__hit"), F.lit("OK")).otherwise(F.lit("WAIT")).alias("status"),
        "Prediction",
    )


def prediction_lookup(polls: DataFrame, current: DataFrame) -> DataFrame:
    """Answer every poll with status, stored prediction and its label.

    Statuses are resolved once per distinct id and written to the shared
    folder. Read from there, they have no partitioning, so Spark shuffles both
    sides for this join alone and can split the partition of an id that very
    many polls have (adaptive skew join). Null ids count as one such id.
    """
    spark = polls.sparkSession
    status = request_status(polls.where(F.col("request_id") != ""), current)
    path = new_work_dir(spark, "status")
    status.write.parquet(path)
    joined = polls.join(spark.read.schema(status.schema).parquet(path), "request_id", "left")
    return joined.select(
        "poll_id",
        "request_id",
        F.coalesce("status", F.lit("WAIT")).alias("status"),
        "Prediction",
        delay_label("Prediction").alias("label"),
    )


def lookup_responses(polls: DataFrame, current: DataFrame) -> DataFrame:
    """The whole current stored row of every polled id that is stored."""
    ids = polled_ids(polls).withColumnRenamed("request_id", "Identifier")
    return current.join(ids, "Identifier", "left_semi")
