"""Report tables behind the flight, airline, airplane and delay pages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.functions.delay import delay_class
from aeroframe.sources.history import PARTITION_COLUMNS, on_date

# Weather-delay histogram edges in minutes; the last bin is open-ended.
WEATHER_EDGES = [0.0, 15.0, 30.0, 60.0, 120.0, 240.0, math.inf]


def flight_detail(flights: DataFrame, carrier: str, date: str, number: str) -> DataFrame:
    """Every record of one flight, matched exactly on carrier, date and number.

    On the partitioned history copy only the flight's month folder is read.
    """
    match = (F.col("Carrier") == F.lit(carrier)) & on_date(flights, date) & (F.col("FlightNum") == F.lit(number))
    return flights.where(match).select("Carrier", "Origin", "Dest", "TailNum", "FlightDate", "AirTime", "Distance")


def monthly_totals(flights: DataFrame) -> DataFrame:
    """Flights per calendar month of FlightDate (rows without a date are not counted).

    On the partitioned history copy the month comes from the folder names.
    """
    if set(PARTITION_COLUMNS) <= set(flights.columns):
        keys = [F.col("Year"), F.col("Month")]
    else:
        keys = [F.year("FlightDate").alias("Year"), F.month("FlightDate").alias("Month")]
    return (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_flights"))
    )


def flights_per_airplane(flights: DataFrame) -> DataFrame:
    """Each airplane's flights in date order, as an array of flight structs.

    Elements sort by FlightDate, then Carrier, FlightNum, Origin and Dest,
    nulls first in each field. The sort key leads each struct for
    ``sort_array`` and is then moved into the published field order.

    Each map task contributes a partial list per airplane, but the result is
    by definition one array per airplane, so an airplane's flights must fit
    in one row; for airplanes with very long histories page through
    ``search`` on TailNum instead.
    """
    keyed = F.struct("FlightDate", "Carrier", "FlightNum", "Origin", "Dest")
    grouped = flights.where(F.col("TailNum").isNotNull()).groupBy("TailNum").agg(
        F.sort_array(F.collect_list(keyed)).alias("sorted")
    )
    reorder = F.transform(
        "sorted",
        lambda x: F.struct(
            x["Carrier"].alias("Carrier"),
            x["FlightDate"].alias("FlightDate"),
            x["FlightNum"].alias("FlightNum"),
            x["Origin"].alias("Origin"),
            x["Dest"].alias("Dest"),
        ),
    )
    return grouped.select("TailNum", reorder.alias("Flights"))


def list_airlines(flights: DataFrame) -> DataFrame:
    """Distinct non-null carrier codes."""
    return flights.where(F.col("Carrier").isNotNull()).select("Carrier").distinct()


def airline_fleet(flights: DataFrame) -> DataFrame:
    """Each carrier's distinct tail numbers (sorted, binary order) and their count.

    ``collect_set`` combines partially before the shuffle, so a busy carrier
    contributes its fleet from each map task, not its flights.
    """
    carriers = flights.where(F.col("Carrier").isNotNull())
    fleet = carriers.groupBy("Carrier").agg(F.sort_array(F.collect_set("TailNum")).alias("TailNumbers"))
    return fleet.select("Carrier", F.size("TailNumbers").cast("bigint").alias("FleetCount"), "TailNumbers")


def airline_profile(fleet: DataFrame, airlines: DataFrame) -> DataFrame:
    """Fleet rows with the carrier's profile beside them, kept when there is none."""
    profiles = airlines.select("Carrier", "Name", "url", "domain", "logo_url", "summary")
    return fleet.join(profiles, "Carrier", "left").select(
        "Carrier", "FleetCount", "TailNumbers", "Name", "url", "domain", "logo_url", "summary"
    )


def manufacturer_totals(airplanes: DataFrame) -> DataFrame:
    """Distinct airplanes per manufacturer, ranked largest first.

    Manufacturer text is taken exactly; null is its own group. The ranking
    window sees one row per manufacturer, a small, bounded set.
    """
    totals = airplanes.groupBy("Manufacturer").agg(F.countDistinct("TailNum").alias("Total"))
    rank = F.row_number().over(Window.orderBy(F.desc("Total"), F.col("Manufacturer").asc_nulls_last()))
    return totals.withColumn("rank", rank.cast("int"))


def bin_label(lower: float, upper: float) -> str:
    """'[a, b)' with whole numbers, 'inf' for infinity."""

    def show(x: float) -> str:
        return "inf" if math.isinf(x) else str(int(x))

    return f"[{show(lower)}, {show(upper)})"


def weather_delay_histogram(flights: DataFrame, edges: Sequence[float] = WEATHER_EDGES,
                            column: str = "WeatherDelay") -> DataFrame:
    """Rows per left-closed bin of ``column``, every bin present even when empty.

    All bins are counted in one aggregation pass; nulls and values outside
    the edges are not counted.
    """
    w = F.col(column)
    bins = list(zip(edges[:-1], edges[1:]))
    wide = flights.agg(
        *[F.count_if((w >= F.lit(lo)) & (w < F.lit(hi))).alias(f"b{i}") for i, (lo, hi) in enumerate(bins)]
    )
    rows = [
        F.struct(F.lit(bin_label(lo, hi)).alias("label"), F.lit(float(lo)).alias("lower"), F.col(f"b{i}").alias("value"))
        for i, (lo, hi) in enumerate(bins)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


CLASS_SHARES = ["early_share", "slightly_early_share", "slightly_late_share", "very_late_share"]


def carrier_delay_summary(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, flights with an arrival delay, mean delay and the share of each class.

    Shares are over flights with a known arrival delay (null when there is
    none). One aggregation with partial combining before the shuffle.
    """
    known = F.col("ArrDelay").isNotNull()
    cls = delay_class("ArrDelay")
    rated = F.count_if(known)
    shares = [F.try_divide(F.count_if(cls == float(k)), rated).alias(name) for k, name in enumerate(CLASS_SHARES)]
    return flights.where(F.col("Carrier").isNotNull()).groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("flights"), rated.alias("rated"), F.avg("ArrDelay").alias("mean_arr_delay"), *shares
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per directional route: flights, mean departure and arrival delay, share of very late arrivals."""
    known = F.col("ArrDelay").isNotNull()
    very_late = F.try_divide(F.count_if(known & (F.col("ArrDelay") >= 30.0)), F.count_if(known))
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("DepDelay").alias("mean_dep_delay"),
            F.avg("ArrDelay").alias("mean_arr_delay"),
            very_late.alias("very_late_share"),
        )
    )
