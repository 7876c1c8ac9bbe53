"""Jobs that judge and renew what the prediction service has answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroframe.functions.delay import delay_class
from aeroframe.plans.model import DelayModel
from aeroframe.plans.model_jobs import history, history_model
from aeroframe.plans.store_jobs import current_from_log, feed_store, logged_store, response_log, stored_responses
from aeroframe.session import new_work_dir, shared_dir, spread
from aeroframe.sources import store

FLIGHT_KEY = ["Carrier", "Origin", "Dest", "FlightDate"]


def served_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Current responses per predicted class, by how their flights turned out.

    A response names no flight number, so all flights of its carrier, route
    and date count. If they fall in several delay classes, it is ambiguous.
    Both sides are reduced to one row per flight key (and prediction) before
    the join, so a busy route is no hot key.
    """
    delay = F.col("ArrDelay")
    flown = history(spark, folder).where(delay.isNotNull() & ~F.isnan(delay)).groupBy(*FLIGHT_KEY)
    outcomes = flown.agg(F.min(delay).alias("least"), F.max(delay).alias("most"))
    outcomes = outcomes.select(*FLIGHT_KEY, delay_class("least").alias("lowest"), delay_class("most").alias("highest"))
    answers = current_from_log(response_log(spark, folder)).where(F.col("Prediction").isin(0.0, 1.0, 2.0, 3.0))
    answers = answers.groupBy("Prediction", *FLIGHT_KEY).agg(F.count(F.lit(1)).alias("n"))
    one_class = F.col("lowest") == F.col("highest")
    right = F.col("lowest") == F.col("Prediction")
    kinds = {"responses": F.lit(True), "unmatched": F.col("lowest").isNull(), "ambiguous": ~one_class,
             "correct": one_class & right, "wrong": one_class & ~right}
    counted = answers.join(outcomes, FLIGHT_KEY, "left").groupBy("Prediction").agg(
        *[F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(name) for name, kind in kinds.items()])
    classes = spark.range(4).select(F.col("id").cast("double").alias("Prediction"))
    return classes.join(counted, "Prediction", "left").na.fill(0, list(kinds)).withColumn(
        "accuracy", F.try_divide(F.col("correct"), F.col("correct") + F.col("wrong")))


def response_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how long requests waited for their first stored prediction, in seconds.

    The median and the 95th percentile are waits that occur. They are found in
    two steps, first the full second and then the wait inside it, so no task
    has to sort all waits of a busy day.
    """
    shared_dir(spark)
    answer = F.min_by(F.struct("SearchTimestamp", "written_at"), "batch_id").alias("first")
    firsts = response_log(spark, folder).groupBy("Identifier").agg(answer).select("first.*")
    waits = firsts.where(F.col("SearchTimestamp").isNotNull()).select(
        F.to_date("SearchTimestamp").alias("request_date"),
        (F.unix_micros("written_at") - F.unix_micros("SearchTimestamp")).alias("wait"),
    ).withColumn("second", F.expr("wait div 1000000")).checkpoint()

    day = Window.partitionBy("request_date")
    seconds = waits.groupBy("request_date", "second").agg(F.count(F.lit(1)).alias("n"), F.max("wait").alias("longest"))
    seconds = seconds.select(
        "request_date", "second",
        F.sum("n").over(day.orderBy("second")).alias("upto"), (F.col("upto") - F.col("n")).alias("before"),
        F.sum("n").over(day).alias("requests"), F.max("longest").over(day).alias("longest"),
        F.expr("(requests * 50 + 99) div 100").alias("median_rank"), F.expr("(requests * 95 + 99) div 100").alias("p95_rank"),
    )
    wanted = seconds.where("before < median_rank AND median_rank <= upto OR before < p95_rank AND p95_rank <= upto").drop("upto")
    found = waits.join(wanted, ["request_date", "second"]).groupBy(*wanted.columns, "wait").agg(F.count(F.lit(1)).alias("n"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("request_date", "second").orderBy("wait"))
    per_day = found.withColumn("rank", rank).groupBy("request_date", "requests", "longest").agg(
        F.min(F.when(F.col("rank") >= F.col("median_rank"), F.col("wait"))).alias("median"),
        F.min(F.when(F.col("rank") >= F.col("p95_rank"), F.col("wait"))).alias("p95"),
    )
    return per_day.select("request_date", "requests", (F.col("median") / 1e6).alias("median_wait"),
                          (F.col("p95") / 1e6).alias("p95_wait"), (F.col("longest") / 1e6).alias("longest_wait"))


RESCORED_COLUMNS = ["Identifier", "Origin", "Dest", "Carrier", "FlightDate", "DepDelay", "Distance", "old_Prediction",
                    "Prediction"]


def rescore_store(spark: SparkSession, root: str, model: DelayModel) -> DataFrame:
    """Give every current response in the store ``root`` the prediction of ``model``.

    The new rows keep all other stored values and form the store's next
    revision, which wins over the rows it renews; a response written later
    wins over both. The report is written before the store, because it reads
    the rows as they were.
    """
    current = stored_responses(spark, root)
    revision = 1 + (current.agg(F.max("revision")).first()[0] or 0)
    scored = model.score(spread(current.withColumnRenamed("Prediction", "old_Prediction")))
    report = new_work_dir(spark, "rescored")
    scored.withColumn("revision", F.lit(revision)).write.parquet(report)
    rescored = spark.read.parquet(report)
    # Stream batches count up from 0, rescored ones down from -1.
    responses = logged_store(root)
    number = min([0, responses.newest(spark).first, *responses.batch_numbers(spark)]) - 1
    store.write_batch(rescored.drop("old_Prediction"), responses.batches, number, responses.by)
    return rescored.select(*RESCORED_COLUMNS, (~F.col("old_Prediction").eqNullSafe(F.col("Prediction"))).alias("changed"))


def rescore_stored_responses(spark: SparkSession, folder: str, store_path: str | None = None,
                             model: DelayModel | None = None) -> DataFrame:
    """Bring the store up to date with the response log, score it anew and report each change."""
    root = store_path or new_work_dir(spark, "store")
    feed_store(spark, folder, root)
    return rescore_store(spark, root, model or history_model(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Tests compare each job with it.

ANSWERS_AGAINST_OUTCOMES_SQL = """
WITH current AS (
    SELECT * FROM response_log QUALIFY row_number() OVER (PARTITION BY Identifier ORDER BY batch_id DESC) = 1),
flown AS (
    SELECT Carrier, Origin, Dest, FlightDate,
           CASE WHEN ArrDelay < -15 THEN 0 WHEN ArrDelay < 0 THEN 1 WHEN ArrDelay < 30 THEN 2 ELSE 3 END AS class
    FROM flight_history WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)),
judged AS (
    SELECT r.Identifier, r.Prediction, count(DISTINCT f.class) AS classes, min(f.class) AS class
    FROM current r LEFT JOIN flown f USING (Carrier, Origin, Dest, FlightDate)
    GROUP BY ALL)
SELECT p::DOUBLE AS Prediction, count(Identifier) AS responses, count(*) FILTER (classes = 0) AS unmatched,
       count(*) FILTER (classes > 1) AS ambiguous,
       count(*) FILTER (classes = 1 AND class = Prediction) AS correct,
       count(*) FILTER (classes = 1 AND class <> Prediction) AS wrong,
       CASE WHEN correct + wrong > 0 THEN correct / (correct + wrong) END AS accuracy
FROM range(4) c(p) LEFT JOIN judged ON Prediction = p
GROUP BY p
"""

WAIT_FOR_FIRST_ANSWER_SQL = """
WITH firsts AS (
    SELECT * FROM response_log QUALIFY row_number() OVER (PARTITION BY Identifier ORDER BY batch_id) = 1),
waits AS (
    SELECT SearchTimestamp::DATE AS request_date, (epoch_us(written_at) - epoch_us(SearchTimestamp)) / 1e6 AS wait
    FROM firsts WHERE SearchTimestamp IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY wait) AS rank,
           count(*) OVER (PARTITION BY request_date) AS n
    FROM waits)
SELECT request_date, count(*) AS requests, min(wait) FILTER (rank * 100 >= n * 50) AS median_wait,
       min(wait) FILTER (rank * 100 >= n * 95) AS p95_wait, max(wait) AS longest_wait
FROM ranked GROUP BY request_date
"""
