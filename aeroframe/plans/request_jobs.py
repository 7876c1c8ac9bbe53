"""Jobs over form requests and the route distance list."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.functions import requests as request_functions
from aeroframe.functions.calendar import calendar_columns, parse_flight_date
from aeroframe.functions.delay import delay_label
from aeroframe.functions.route import route
from aeroframe.operators import lookup
from aeroframe.plans import requests as enrichment
from aeroframe.plans.model import DelayModel, usable_rows
from aeroframe.plans.model_jobs import fingerprint, history, history_model
from aeroframe.plans.vocabulary import collect_labels, fit_category_index, indexer_models
from aeroframe.schemas import CATEGORY_COLUMNS, NUMERIC_FEATURES
from aeroframe.session import new_work_dir, read_table, table_exists, table_path, use_utc
from aeroframe.sources import distances as distance_source
from aeroframe.sources.sinks import write_messages


def form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The raw form request table."""
    use_utc(spark)
    return read_table(spark, folder, "form_requests")


def distance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One distance per ordered airport pair."""
    return distance_source.read_distances(read_table(spark, folder, "route_distances"))


def read_distances(spark: SparkSession, folder: str) -> DataFrame:
    """The route distance list as a one-row-per-pair lookup table."""
    return distance_lookup(spark, folder)


def distance_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs listed with different distances, and the value the lookup keeps."""
    return distance_source.distance_key_conflicts(read_table(spark, folder, "route_distances"))


def distance_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose flown distances disagree with the distance list."""
    return lookup.distance_disagreements(history(spark, folder), distance_lookup(spark, folder))


def coerce_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The six form fields of every request, typed."""
    return request_functions.coerce_requests(form_requests(spark, folder))


def with_calendar(spark: SparkSession, folder: str, monday: int = 1) -> DataFrame:
    """Parsed flight date and calendar fields of every request."""
    raw = form_requests(spark, folder)
    parsed = raw.select("request_id", F.col("FlightDate").alias("FlightDate_text"),
                        parse_flight_date("FlightDate").alias("FlightDate"))
    return parsed.withColumns(calendar_columns("FlightDate", monday)).select(
        "request_id", "FlightDate_text", "FlightDate", "DayOfYear", "DayOfMonth", "DayOfWeek")


def with_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Route distance of every request (0.0 when unknown)."""
    raw = form_requests(spark, folder).select("request_id", "Origin", "Dest")
    return lookup.with_distance(raw, distance_lookup(spark, folder)).select("request_id", "Origin", "Dest", "Distance")


def unknown_route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per route without a known distance."""
    return lookup.unknown_route_requests(form_requests(spark, folder), distance_lookup(spark, folder))


def unseen_category_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per category value the training vocabulary does not know."""
    vocabulary = fit_category_index(history(spark, folder))
    return lookup.unseen_category_requests(form_requests(spark, folder), vocabulary)


def apply_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary indexes of every request's carrier, airports and route."""
    labels = collect_labels(fit_category_index(history(spark, folder)))
    indexes = [f"{c}_index" for c in CATEGORY_COLUMNS]
    requests = form_requests(spark, folder).select("request_id", "Carrier", "Origin", "Dest", route().alias("Route"))
    return PipelineModel(indexer_models(labels, CATEGORY_COLUMNS, indexes)).transform(requests)


def stamp_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Stamp every request with an id and a time once, write it, and read it back.

    When ``out_path`` already holds a completed stamped table, it is returned
    as it is: stamps are made once, so a rerun gives the same ids.
    """
    out = out_path or new_work_dir(spark, "stamped")
    if not table_exists(spark, out):
        request_functions.stamp_requests(form_requests(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Enrich, stamp and write requests once, quarantine bad dates, and publish messages.

    Layout under ``run_dir``: ``requests`` (the durable stamped rows),
    ``quarantine`` (rows whose flight date does not parse) and ``topic`` (one
    JSON message per line). A rerun on the same ``run_dir`` reuses the
    durable rows, so ids are stamped once and the topic is rewritten with the
    same messages. Returns the durable rows.
    """
    run = run_dir or new_work_dir(spark, "publish")
    if not table_exists(spark, f"{run}/requests"):
        raw = form_requests(spark, folder)
        enrichment.unparsed_requests(raw).write.mode("overwrite").parquet(f"{run}/quarantine")
        enriched = enrichment.with_message(enrichment.enrich(raw, distance_lookup(spark, folder)))
        enriched.write.mode("overwrite").parquet(f"{run}/requests")
    durable = spark.read.parquet(f"{run}/requests")
    write_messages(durable, f"{run}/topic")
    return durable


def enrich_and_publish_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Published requests: the enriched fields and the JSON message of each."""
    return publish(spark, folder)


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON message of every published request."""
    return publish(spark, folder).select("UUID", "value")


SCORED_REQUEST_COLUMNS = ["UUID", "Timestamp", "Origin", "Dest", "Carrier", "Route", "FlightDate", "DayOfWeek",
                          "DayOfYear", "DayOfMonth", "DepDelay", "Distance", "Prediction"]


def score_form_requests(spark: SparkSession, folder: str, out_path: str | None = None,
                        model: DelayModel | None = None) -> DataFrame:
    """Score every parsable form request with the saved model and write the scored table.

    With a loaded ``model``, no history is read.
    """
    model = model or history_model(spark, folder)
    run = new_work_dir(spark, "scored-requests")
    enriched = enrichment.enrich(form_requests(spark, folder), distance_lookup(spark, folder))
    enriched.write.mode("overwrite").parquet(f"{run}/requests")
    scored = model.score(spark.read.parquet(f"{run}/requests")).withColumn("Route", route())
    out = out_path or f"{run}/scored"
    scored.select(*SCORED_REQUEST_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DAILY_COLUMNS = ["Timestamp", "Carrier", "FlightDate", "Origin", "Dest", "Distance", "DepDelay", "Prediction", "label"]


def busiest_request_date(raw: DataFrame) -> str:
    """The UTC date with the most form requests (earliest on ties)."""
    day = F.to_date("submitted_at")
    row = (raw.where(F.col("submitted_at").isNotNull()).groupBy(day.alias("d")).count()
           .orderBy(F.desc("count"), F.asc("d")).first())
    return row["d"].isoformat() if row else "1970-01-01"


def daily_batch_predictions(spark: SparkSession, folder: str, iso_date: str | None = None,
                            out_path: str | None = None) -> DataFrame:
    """Score the requests submitted on ``iso_date`` (UTC) and write them under that date.

    The date filter is a half-open range on ``submitted_at``, which the
    Parquet scan can skip on. Without a date, the busiest request date is used.
    The date's folder is replaced as a whole, so a date without requests ends
    up without rows, whatever it had before.
    """
    raw = form_requests(spark, folder)
    iso_date = iso_date or busiest_request_date(raw)
    day = date.fromisoformat(iso_date)
    lo = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    hi = lo + timedelta(days=1)
    todays = raw.where((F.col("submitted_at") >= F.lit(lo)) & (F.col("submitted_at") < F.lit(hi)))
    model = history_model(spark, folder)
    scored = model.score(enrichment.enrich(todays, distance_lookup(spark, folder)))
    scored = scored.withColumn("Timestamp", F.col("submitted_at")).withColumn("label", delay_label("Prediction"))
    out = out_path or new_work_dir(spark, "daily")
    daily = scored.select(*DAILY_COLUMNS)
    daily.write.mode("overwrite").parquet(f"{out}/request_date={iso_date}")
    return spark.read.schema(daily.schema).parquet(f"{out}/request_date={iso_date}")


def fit_delay_regression(flights: DataFrame):
    """Ordinary least squares of ArrDelay on the five numeric features, with intercept.

    The normal-equation solver aggregates the 6x6 Gram matrix across tasks
    in one pass; there is no regularization.
    """
    rows = flights.withColumns(calendar_columns("FlightDate", monday=1))
    rows = usable_rows(rows, ["ArrDelay", *NUMERIC_FEATURES])
    if rows.limit(1).count() == 0:
        raise ValueError("the history has no rows with ArrDelay and all five numeric features")
    assembled = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="f_numeric").transform(rows)
    lr = LinearRegression(featuresCol="f_numeric", labelCol="ArrDelay", predictionCol="Delay", solver="normal",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False)
    return lr.fit(assembled)


_REGRESSIONS: dict[tuple, object] = {}


def history_regression(spark: SparkSession, folder: str):
    """The session's delay regression for the history in ``folder`` (fitted once)."""
    key = fingerprint(spark, table_path(folder, "flight_history"))
    if key not in _REGRESSIONS:
        _REGRESSIONS[key] = fit_delay_regression(history(spark, folder))
    return _REGRESSIONS[key]


def delay_regression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quality of the delay regression on its training rows: rows, RMSE, MAE and R squared.

    The residual statistics are one distributed aggregation over the fitted
    rows.
    """
    flights = history(spark, folder)
    model = history_regression(spark, folder)
    rows = usable_rows(flights.withColumns(calendar_columns("FlightDate", monday=1)), ["ArrDelay", *NUMERIC_FEATURES])
    fitted = model.transform(VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="f_numeric").transform(rows))
    err = F.col("ArrDelay") - F.col("Delay")
    stats = fitted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.var_pop("ArrDelay").alias("var"),
    )
    return stats.select("rows", "rmse", "mae",
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("rows"))).alias("r2"))


def regress_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted arrival delay in minutes for every form request."""
    model = history_regression(spark, folder)
    requests = enrichment.enrich(form_requests(spark, folder), distance_lookup(spark, folder), keep_unparsed=True)
    assembled = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="f_numeric", handleInvalid="keep").transform(requests)
    scored = model.transform(assembled)
    complete = F.col("DepDelay").isNotNull() & F.col("FlightDate").isNotNull()
    return scored.select("request_id", "Origin", "Dest", "Carrier", "DepDelay", "Distance", "FlightDate",
                         F.when(complete, F.col("Delay")).alias("Delay"))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Tests compare each job with it.

_PARSED_DATE = r"""try_cast(CASE
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN t
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
             THEN substr(t, 1, 10)
        WHEN regexp_matches(t, '^\d{8}(T([01]\d|2[0-3])([0-5]\d([0-5]\d(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2)
    END AS DATE)"""
_DECIMAL = r"""CASE WHEN regexp_matches(trim(DepDelay), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(trim(DepDelay) AS DOUBLE) END"""
_LOOKUP = "SELECT Origin, Dest, max(Distance) AS Distance FROM route_distances GROUP BY Origin, Dest"

COERCED_FORM_FIELDS_SQL = f"""
SELECT request_id, submitted_at, {_DECIMAL} AS DepDelay, Carrier, FlightDate AS FlightDate_text, Dest, FlightNum, Origin
FROM form_requests
"""

REQUEST_CALENDAR_SQL = f"""
WITH p AS (SELECT request_id, FlightDate AS FlightDate_text, trim(FlightDate) AS t FROM form_requests),
d AS (SELECT request_id, FlightDate_text, {_PARSED_DATE} AS FlightDate FROM p)
SELECT request_id, FlightDate_text, FlightDate, dayofyear(FlightDate)::INTEGER AS DayOfYear,
       dayofmonth(FlightDate)::INTEGER AS DayOfMonth, isodow(FlightDate)::INTEGER AS DayOfWeek
FROM d
"""

ONE_DISTANCE_PER_PAIR_SQL = _LOOKUP

CONFLICTING_DISTANCES_SQL = """
SELECT Origin, Dest, list_sort(list_distinct(list(Distance))) AS distances, max(Distance) AS kept, count(*) AS lines
FROM route_distances GROUP BY Origin, Dest HAVING count(DISTINCT Distance) >= 2
"""

REQUEST_DISTANCE_SQL = f"""
SELECT r.request_id, r.Origin, r.Dest, coalesce(d.Distance, 0.0) AS Distance
FROM form_requests r LEFT JOIN ({_LOOKUP}) d ON r.Origin = d.Origin AND r.Dest = d.Dest
"""

UNKNOWN_ROUTES_SQL = """
WITH known AS (SELECT DISTINCT Origin, Dest FROM route_distances WHERE Distance IS NOT NULL),
u AS (SELECT Origin, Dest, count(*) AS requests FROM form_requests r
      WHERE Origin IS NOT NULL AND Dest IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM known k WHERE k.Origin = r.Origin AND k.Dest = r.Dest)
      GROUP BY Origin, Dest)
SELECT u.Origin, u.Dest, u.requests,
       EXISTS (SELECT 1 FROM known k WHERE k.Origin = u.Dest AND k.Dest = u.Origin) AS reverse_known
FROM u
"""

_REQUEST_VALUES = """
    SELECT 'Carrier' AS "column", Carrier AS value FROM form_requests
    UNION ALL SELECT 'Origin', Origin FROM form_requests
    UNION ALL SELECT 'Dest', Dest FROM form_requests
    UNION ALL SELECT 'Route', Origin || '-' || Dest FROM form_requests"""
_HISTORY_VOCABULARY = """
    WITH v AS (
        SELECT 'Carrier' AS "column", Carrier AS value FROM flight_history
        UNION ALL SELECT 'Origin', Origin FROM flight_history
        UNION ALL SELECT 'Dest', Dest FROM flight_history
        UNION ALL SELECT 'Route', Origin || '-' || Dest FROM flight_history),
    c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
    SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1) AS idx,
           count(*) OVER (PARTITION BY "column") AS size
    FROM c"""

UNSEEN_REQUEST_VALUES_SQL = f"""
WITH vocab AS ({_HISTORY_VOCABULARY}), r AS ({_REQUEST_VALUES})
SELECT "column", value, count(*) AS requests FROM r
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v."column" = r."column" AND v.value = r.value)
GROUP BY ALL
"""

REQUEST_CATEGORY_INDEXES_SQL = f"""
WITH vocab AS ({_HISTORY_VOCABULARY}),
sizes AS (SELECT "column", max(size) AS size FROM vocab GROUP BY ALL),
r AS (SELECT request_id, Carrier, Origin, Dest, Origin || '-' || Dest AS Route FROM form_requests)
SELECT r.request_id, r.Carrier, r.Origin, r.Dest, r.Route,
       coalesce((SELECT idx FROM vocab v WHERE v."column" = 'Carrier' AND v.value = r.Carrier),
                (SELECT size FROM sizes WHERE "column" = 'Carrier'))::DOUBLE AS Carrier_index,
       coalesce((SELECT idx FROM vocab v WHERE v."column" = 'Origin' AND v.value = r.Origin),
                (SELECT size FROM sizes WHERE "column" = 'Origin'))::DOUBLE AS Origin_index,
       coalesce((SELECT idx FROM vocab v WHERE v."column" = 'Dest' AND v.value = r.Dest),
                (SELECT size FROM sizes WHERE "column" = 'Dest'))::DOUBLE AS Dest_index,
       coalesce((SELECT idx FROM vocab v WHERE v."column" = 'Route' AND v.value = r.Route),
                (SELECT size FROM sizes WHERE "column" = 'Route'))::DOUBLE AS Route_index
FROM r
"""

FLOWN_VERSUS_LISTED_DISTANCE_SQL = f"""
WITH l AS ({_LOOKUP}),
f AS (SELECT h.Origin, h.Dest, h.Distance, l.Distance AS lookup_distance
      FROM flight_history h LEFT JOIN l ON h.Origin = l.Origin AND h.Dest = l.Dest
      WHERE h.Origin IS NOT NULL AND h.Dest IS NOT NULL AND h.Distance IS NOT NULL)
SELECT Origin, Dest, count(*) AS flights,
       count(*) FILTER (WHERE lookup_distance IS NULL OR Distance <> lookup_distance) AS disagreeing,
       max(lookup_distance) AS lookup_distance, min(Distance) AS min_flown, max(Distance) AS max_flown
FROM f GROUP BY Origin, Dest
HAVING count(*) FILTER (WHERE lookup_distance IS NULL OR Distance <> lookup_distance) > 0
"""
