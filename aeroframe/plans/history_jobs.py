"""Jobs over the flight history: reading, profiling, features and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.functions.delay import bucketize_delay as add_delay_class
from aeroframe.functions.route import route
from aeroframe.operators import paging, profile, reports
from aeroframe.plans.model import feature_arrays, feature_pipeline
from aeroframe.plans.model_jobs import history
from aeroframe.plans.vocabulary import category_counts, collect_labels
from aeroframe.plans.vocabulary import fit_category_index as rank_categories
from aeroframe.session import new_work_dir, read_table, use_utc
from aeroframe.sources.history import ingest_history as write_partitioned
from aeroframe.sources.history import on_date, read_ingested_history

FLIGHT_KEY = ["Carrier", "FlightDate", "FlightNum", "Origin", "Dest"]
PREVIEW_ORDER = ["FlightDate", "CRSDepTime", "Carrier", "FlightNum", "Origin", "Dest"]
SEARCH_ORDER = ["FlightDate", "DepTime", "Carrier", "FlightNum", "Origin", "Dest", "TailNum", "AirTime", "Distance"]
AIRPLANE_FIELDS = ["TailNum", "Manufacturer", "Model", "ManufactureYear", "Owner"]


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history with its fixed schema: absent fields null, no inference."""
    return history(spark, folder)


def ingest_history(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the history once as Parquet partitioned by Year and Month, and read it back."""
    out = out_path or new_work_dir(spark, "history")
    write_partitioned(history(spark, folder), out)
    return read_ingested_history(spark, out)


def with_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with its route code."""
    return history(spark, folder).select(*FLIGHT_KEY, route().alias("Route"))


def bucketize_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with its arrival-delay class."""
    flights = history(spark, folder).select("Carrier", "FlightDate", "FlightNum", "ArrDelay")
    return add_delay_class(flights)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every history column that has nulls."""
    return profile.null_profile(history(spark, folder))


def history_delay_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and share per actual arrival-delay class."""
    return profile.history_delay_classes(history(spark, folder).select("ArrDelay"))


def calendar_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Stored calendar fields that disagree with the flight date."""
    return profile.calendar_consistency(history(spark, folder))


def validate_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable rows per required training column, any, and usable."""
    return profile.validate_training_rows(history(spark, folder))


def fit_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked vocabulary of Carrier, Origin, Dest and Route."""
    return rank_categories(history(spark, folder))


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary sizes and the forest bins they need."""
    return profile.category_cardinality(category_counts(history(spark, folder)))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-number feature vector of every flight, as the model builds it."""
    flights = history(spark, folder)
    features = feature_pipeline(collect_labels(rank_categories(flights)))
    return feature_arrays(features, flights).select(*FLIGHT_KEY, "features")


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` flights in date, departure and flight-key order, with Route."""
    first = paging.preview(history(spark, folder).select(*PREVIEW_ORDER), PREVIEW_ORDER, n)
    return first.withColumn("Route", route())


def paginate_flights(spark: SparkSession, folder: str, start: int = 0, end: int = 15, size: int = 15) -> DataFrame:
    """One page of flights with totals and navigation links."""
    flights = history(spark, folder, keep_partitions=True)
    months = month_folders(flights)
    out = paging.paginate(flights.select(*PREVIEW_ORDER, *months), PREVIEW_ORDER, start, end, size, months)
    return out.select("position", *PREVIEW_ORDER, "total", "next_start", "next_end", "prev_start",
                      "prev_end", "has_next", "has_prev")


def month_folders(flights: DataFrame) -> list[str]:
    """The partition columns of a history kept in month folders; they ascend with FlightDate."""
    return [name for name in ("Year", "Month") if name in flights.columns]


def first_flight_key(flights: DataFrame) -> tuple[str, str, str]:
    """Carrier, date and number of the first complete flight key in preview order."""
    keyed = flights.where(F.col("Carrier").isNotNull() & F.col("FlightDate").isNotNull() & F.col("FlightNum").isNotNull())
    row = paging.preview(keyed.select(*PREVIEW_ORDER), PREVIEW_ORDER, 1).first()
    if row is None:
        return ("", "1970-01-01", "")
    return (row["Carrier"], row["FlightDate"].isoformat(), row["FlightNum"])


def flight_detail(spark: SparkSession, folder: str, carrier: str | None = None, date: str | None = None,
                  number: str | None = None) -> DataFrame:
    """Every record of one flight; without a key, the first flight of the history."""
    flights = history(spark, folder, keep_partitions=True)
    if carrier is None or date is None or number is None:
        carrier, date, number = first_flight_key(flights)
    return reports.flight_detail(flights, carrier, date, number)


def search_flights(spark: SparkSession, folder: str, filters: dict | None = None, start: int = 0, end: int = 15) -> DataFrame:
    """One page of flights matching every given filter, with the total match count."""
    flights = history(spark, folder, keep_partitions=True)
    if filters and filters.get("FlightDate") is not None:
        day = filters["FlightDate"]
        flights = flights.where(on_date(flights, day))
        filters = {k: v for k, v in filters.items() if k != "FlightDate"}
    cols = ["Carrier", "FlightNum", "Origin", "Dest", "FlightDate", "DepTime", "TailNum", "AirTime", "Distance"]
    months = month_folders(flights)
    out = paging.search(flights.select(*cols, *months), filters, SEARCH_ORDER, start, end, months)
    return out.select("position", *cols, "total")


def search_airplanes(spark: SparkSession, folder: str, filters: dict | None = None, start: int = 0, end: int = 5,
                     fields: tuple[str, ...] = tuple(AIRPLANE_FIELDS)) -> DataFrame:
    """One page of five airplanes matching every given filter, with the total match count."""
    unknown = set(filters or {}) - set(fields)
    if unknown:
        raise ValueError(f"not searchable: {sorted(unknown)}")
    planes = read_table(spark, folder, "airplanes").select(*AIRPLANE_FIELDS)
    if filters and filters.get("ManufactureYear") is not None:
        filters = {**filters, "ManufactureYear": int(filters["ManufactureYear"])}
    out = paging.search(planes, filters, AIRPLANE_FIELDS, start, end)
    return out.select("position", *AIRPLANE_FIELDS, "total")


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per calendar month."""
    return reports.monthly_totals(history(spark, folder, keep_partitions=True))


def flights_per_airplane(spark: SparkSession, folder: str) -> DataFrame:
    """Every airplane's flights in date order."""
    return reports.flights_per_airplane(history(spark, folder))


def list_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes that fly in the history."""
    return reports.list_airlines(history(spark, folder))


def airline_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's sorted tail numbers and fleet size."""
    return reports.airline_fleet(history(spark, folder))


def airline_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each flying carrier's fleet with its profile beside it."""
    use_utc(spark)
    fleet = reports.airline_fleet(history(spark, folder))
    return reports.airline_profile(fleet, read_table(spark, folder, "airlines"))


def manufacturer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airplanes per manufacturer, largest first."""
    return reports.manufacturer_totals(read_table(spark, folder, "airplanes"))


def weather_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-delay histogram over the default edges."""
    return reports.weather_delay_histogram(history(spark, folder))


def carrier_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay profile of every carrier for the delays page."""
    return reports.carrier_delay_summary(history(spark, folder))


def route_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delay profile of every directional route."""
    return reports.route_delay_summary(history(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Tests compare each job with it.

_NULLS_LAST = ", ".join(f"{c} NULLS LAST" for c in PREVIEW_ORDER)
_DELAY_CLASS = """CASE WHEN ArrDelay IS NULL THEN NULL WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0
            WHEN ArrDelay < 30 THEN 2.0 ELSE 3.0 END::DOUBLE"""
_CATEGORY_VALUES = """
    SELECT 'Carrier' AS "column", Carrier AS value FROM flight_history
    UNION ALL SELECT 'Origin', Origin FROM flight_history
    UNION ALL SELECT 'Dest', Dest FROM flight_history
    UNION ALL SELECT 'Route', Origin || '-' || Dest FROM flight_history"""

ROUTE_OF_EACH_FLIGHT_SQL = """
SELECT Carrier, FlightDate, FlightNum, Origin, Dest, Origin || '-' || Dest AS Route FROM flight_history
"""

DELAY_CLASS_OF_EACH_FLIGHT_SQL = f"""
SELECT Carrier, FlightDate, FlightNum, ArrDelay, {_DELAY_CLASS} AS ArrDelayBucket FROM flight_history
"""

HISTORY_ROWS_SQL = """
SELECT ArrDelay, CRSArrTime, CRSDepTime, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance,
       FlightDate, FlightNum, Origin, TailNum, DepTime, AirTime, WeatherDelay
FROM flight_history
"""

NULLS_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM flight_history) WHERE null_count > 0"
    for c in ["ArrDelay", "CRSArrTime", "CRSDepTime", "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay",
              "Dest", "Distance", "FlightDate", "FlightNum", "Origin", "TailNum", "DepTime", "AirTime", "WeatherDelay"]
)

FLIGHTS_PER_DELAY_CLASS_SQL = f"""
SELECT {_DELAY_CLASS} AS ArrDelayBucket, count(*) AS flights,
       count(*) / (SELECT count(*) FROM flight_history)::DOUBLE AS share
FROM flight_history GROUP BY 1
"""

CALENDAR_DISAGREEMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       count(*) FILTER (WHERE FlightDate IS NOT NULL AND {c} IS NOT NULL) AS checked,
       count(*) FILTER (WHERE FlightDate IS NOT NULL AND {c} IS NOT NULL AND {c} <> {f}(FlightDate)) AS mismatched,
       count(*) FILTER (WHERE FlightDate IS NOT NULL AND {c} IS NULL) AS missing
FROM flight_history"""
    for c, f in [("DayOfMonth", "dayofmonth"), ("DayOfWeek", "isodow"), ("DayOfYear", "dayofyear")]
)

UNUSABLE_TRAINING_ROWS_SQL = """
WITH b AS (
    SELECT ArrDelay IS NULL OR isnan(ArrDelay) AS a, DepDelay IS NULL OR isnan(DepDelay) AS dd,
           Distance IS NULL OR isnan(Distance) AS di, FlightDate IS NULL AS fd, Carrier IS NULL AS ca,
           Origin IS NULL AS o, Dest IS NULL AS de
    FROM flight_history)
SELECT 'ArrDelay' AS "column", count(*) FILTER (WHERE a) AS bad_rows FROM b
UNION ALL SELECT 'DepDelay', count(*) FILTER (WHERE dd) FROM b
UNION ALL SELECT 'Distance', count(*) FILTER (WHERE di) FROM b
UNION ALL SELECT 'FlightDate', count(*) FILTER (WHERE fd) FROM b
UNION ALL SELECT 'Carrier', count(*) FILTER (WHERE ca) FROM b
UNION ALL SELECT 'Origin', count(*) FILTER (WHERE o) FROM b
UNION ALL SELECT 'Dest', count(*) FILTER (WHERE de) FROM b
UNION ALL SELECT 'any', count(*) FILTER (WHERE a OR dd OR di OR fd OR ca OR o OR de) FROM b
UNION ALL SELECT 'usable', count(*) FILTER (WHERE NOT (a OR dd OR di OR fd OR ca OR o OR de)) FROM b
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH v AS ({_CATEGORY_VALUES}),
c AS (SELECT "column", value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count,
       (row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1)::INTEGER AS "index"
FROM c
"""

VOCABULARY_SIZES_SQL = f"""
WITH v AS ({_CATEGORY_VALUES}),
s AS (SELECT "column", count(DISTINCT value) AS "values" FROM v GROUP BY ALL)
SELECT "column", "values", "values" + 1 AS needed_bins FROM s
UNION ALL
SELECT 'all', max("values"), greatest(4657, max("values") + 1) FROM s
"""

FIRST_FLIGHTS_SQL = f"""
SELECT FlightDate, CRSDepTime, Carrier, FlightNum, Origin, Dest, Origin || '-' || Dest AS Route
FROM flight_history ORDER BY {_NULLS_LAST} LIMIT 20
"""

FIRST_PAGE_OF_FLIGHTS_SQL = f"""
WITH o AS (
    SELECT (row_number() OVER (ORDER BY {_NULLS_LAST}) - 1) AS position,
           FlightDate, CRSDepTime, Carrier, FlightNum, Origin, Dest
    FROM flight_history),
t AS (SELECT count(*) AS total FROM flight_history)
SELECT position, FlightDate, CRSDepTime, Carrier, FlightNum, Origin, Dest, total,
       15::BIGINT AS next_start, 30::BIGINT AS next_end, 0::BIGINT AS prev_start, 0::BIGINT AS prev_end,
       total > 15 AS has_next, false AS has_prev
FROM o, t WHERE position < 15
"""

FIRST_FLIGHT_DETAIL_SQL = f"""
WITH k AS (
    SELECT Carrier, FlightDate, FlightNum FROM flight_history
    WHERE Carrier IS NOT NULL AND FlightDate IS NOT NULL AND FlightNum IS NOT NULL
    ORDER BY {_NULLS_LAST} LIMIT 1)
SELECT f.Carrier, f.Origin, f.Dest, f.TailNum, f.FlightDate, f.AirTime, f.Distance
FROM flight_history f JOIN k ON f.Carrier = k.Carrier AND f.FlightDate = k.FlightDate AND f.FlightNum = k.FlightNum
"""

FIRST_PAGE_OF_SEARCH_SQL = """
WITH o AS (
    SELECT (row_number() OVER (ORDER BY FlightDate NULLS LAST, DepTime NULLS LAST, Carrier NULLS LAST,
            FlightNum NULLS LAST, Origin NULLS LAST, Dest NULLS LAST, TailNum NULLS LAST, AirTime NULLS LAST,
            Distance NULLS LAST) - 1) AS position,
           Carrier, FlightNum, Origin, Dest, FlightDate, DepTime, TailNum, AirTime, Distance
    FROM flight_history)
SELECT o.*, (SELECT count(*) FROM flight_history) AS total FROM o WHERE position < 15
"""

FIRST_PAGE_OF_AIRPLANES_SQL = """
WITH o AS (
    SELECT (row_number() OVER (ORDER BY TailNum NULLS LAST, Manufacturer NULLS LAST, Model NULLS LAST,
            ManufactureYear NULLS LAST, Owner NULLS LAST) - 1) AS position,
           TailNum, Manufacturer, Model, ManufactureYear, Owner
    FROM airplanes)
SELECT o.*, (SELECT count(*) FROM airplanes) AS total FROM o WHERE position < 5
"""

FLIGHTS_PER_MONTH_SQL = """
SELECT year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month, count(*) AS total_flights
FROM flight_history WHERE FlightDate IS NOT NULL GROUP BY 1, 2
"""

FLIGHTS_OF_EACH_AIRPLANE_SQL = """
SELECT TailNum,
       list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin, 'Dest': Dest}
            ORDER BY FlightDate NULLS FIRST, Carrier NULLS FIRST, FlightNum NULLS FIRST, Origin NULLS FIRST,
                     Dest NULLS FIRST) AS Flights
FROM flight_history WHERE TailNum IS NOT NULL GROUP BY TailNum
"""

FLYING_CARRIERS_SQL = "SELECT DISTINCT Carrier FROM flight_history WHERE Carrier IS NOT NULL"

_FLEETS = """
    SELECT Carrier, count(DISTINCT TailNum) AS FleetCount,
           coalesce(list_sort(list_distinct(list(TailNum) FILTER (WHERE TailNum IS NOT NULL))), []) AS TailNumbers
    FROM flight_history WHERE Carrier IS NOT NULL GROUP BY Carrier"""

FLEET_OF_EACH_CARRIER_SQL = _FLEETS

FLEET_WITH_PROFILE_SQL = f"""
SELECT f.Carrier, f.FleetCount, f.TailNumbers, a.Name, a.url, a.domain, a.logo_url, a.summary
FROM ({_FLEETS}) f LEFT JOIN airlines a ON f.Carrier = a.Carrier
"""

AIRPLANES_PER_MANUFACTURER_SQL = """
WITH t AS (SELECT Manufacturer, count(DISTINCT TailNum) AS Total FROM airplanes GROUP BY Manufacturer)
SELECT Manufacturer, Total, (row_number() OVER (ORDER BY Total DESC, Manufacturer NULLS LAST))::INTEGER AS rank FROM t
"""

WEATHER_DELAY_BINS_SQL = """
WITH b(label, lower, upper) AS (VALUES ('[0, 15)', 0.0, 15.0), ('[15, 30)', 15.0, 30.0), ('[30, 60)', 30.0, 60.0),
    ('[60, 120)', 60.0, 120.0), ('[120, 240)', 120.0, 240.0), ('[240, inf)', 240.0, 'inf'::DOUBLE))
SELECT label, lower::DOUBLE AS lower,
       (SELECT count(*) FROM flight_history WHERE WeatherDelay >= b.lower AND WeatherDelay < b.upper) AS value
FROM b
"""

_CLASS_OF_ARRIVAL = "CASE WHEN ArrDelay < -15 THEN 0 WHEN ArrDelay < 0 THEN 1 WHEN ArrDelay < 30 THEN 2 ELSE 3 END"

CARRIER_DELAY_PROFILE_SQL = f"""
SELECT Carrier, count(*) AS flights, count(ArrDelay) AS rated, avg(ArrDelay) AS mean_arr_delay,
       count(*) FILTER (WHERE {_CLASS_OF_ARRIVAL} = 0 AND ArrDelay IS NOT NULL) / nullif(count(ArrDelay), 0) AS early_share,
       count(*) FILTER (WHERE {_CLASS_OF_ARRIVAL} = 1 AND ArrDelay IS NOT NULL) / nullif(count(ArrDelay), 0) AS slightly_early_share,
       count(*) FILTER (WHERE {_CLASS_OF_ARRIVAL} = 2 AND ArrDelay IS NOT NULL) / nullif(count(ArrDelay), 0) AS slightly_late_share,
       count(*) FILTER (WHERE {_CLASS_OF_ARRIVAL} = 3 AND ArrDelay IS NOT NULL) / nullif(count(ArrDelay), 0) AS very_late_share
FROM flight_history WHERE Carrier IS NOT NULL GROUP BY Carrier
"""

ROUTE_DELAY_PROFILE_SQL = """
SELECT Origin, Dest, count(*) AS flights, avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       count(*) FILTER (WHERE ArrDelay >= 30) / nullif(count(ArrDelay), 0) AS very_late_share
FROM flight_history WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest
"""

FEATURE_VECTOR_OF_EACH_FLIGHT_SQL = f"""
WITH v AS ({_CATEGORY_VALUES}),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
vocab AS (SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1) AS idx,
                 count(*) OVER (PARTITION BY "column") AS size FROM c),
sizes AS (SELECT "column", max(size) AS size FROM vocab GROUP BY ALL),
f AS (SELECT Carrier, FlightDate, FlightNum, Origin, Dest, DepDelay, Distance, Origin || '-' || Dest AS Route
      FROM flight_history)
SELECT Carrier, FlightDate, FlightNum, Origin, Dest,
       [coalesce(DepDelay, 'nan'::DOUBLE), coalesce(Distance, 'nan'::DOUBLE),
        coalesce(dayofmonth(FlightDate)::DOUBLE, 'nan'::DOUBLE), coalesce(isodow(FlightDate)::DOUBLE, 'nan'::DOUBLE),
        coalesce(dayofyear(FlightDate)::DOUBLE, 'nan'::DOUBLE),
        coalesce((SELECT idx FROM vocab WHERE "column" = 'Carrier' AND value = f.Carrier),
                 (SELECT size FROM sizes WHERE "column" = 'Carrier'))::DOUBLE,
        coalesce((SELECT idx FROM vocab WHERE "column" = 'Origin' AND value = f.Origin),
                 (SELECT size FROM sizes WHERE "column" = 'Origin'))::DOUBLE,
        coalesce((SELECT idx FROM vocab WHERE "column" = 'Dest' AND value = f.Dest),
                 (SELECT size FROM sizes WHERE "column" = 'Dest'))::DOUBLE,
        coalesce((SELECT idx FROM vocab WHERE "column" = 'Route' AND value = f.Route),
                 (SELECT size FROM sizes WHERE "column" = 'Route'))::DOUBLE] AS features
FROM f
"""

PARTITIONED_COPY_SQL = """
SELECT ArrDelay, CRSArrTime, CRSDepTime, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance,
       FlightDate, FlightNum, Origin, TailNum, DepTime, AirTime, WeatherDelay,
       year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month
FROM flight_history
"""
