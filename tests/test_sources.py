"""Readers and writers: JSON history, CSV distances, published messages, searches, namings."""

from __future__ import annotations

import bz2
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from aeroframe.plans import history_jobs as H
from aeroframe.plans import request_jobs as R
from aeroframe.plans import store_jobs as S
from aeroframe.sources import history, messages
from aeroframe.sources.distances import load_distance_csv, read_distances


def test_json_history_reads_fixed_schema_and_utc_dates(spark, scratch):
    # Made-up history records in the training file's format; the second lacks most fields.
    records = [
        {"ArrDelay": -7.0, "CRSArrTime": "2016-03-09T12:45:00.000-05:00", "CRSDepTime": "2016-03-09T10:30:00.000-05:00",
         "Carrier": "ZZ", "DayOfMonth": 9, "DayOfWeek": 3, "DayOfYear": 69, "DepDelay": 2.0, "Dest": "BBB",
         "Distance": 611.0, "FlightDate": "2016-03-08T19:00:00.000-05:00", "FlightNum": "42", "Origin": "AAA"},
        {"Carrier": "AA", "Extra": "ignored"},
    ]
    path = os.path.join(scratch, "history.jsonl.bz2")
    with bz2.open(path, "wt") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    rows = history.read_history(spark, path).collect()
    assert rows[0].FlightDate == dt.date(2016, 3, 9)
    assert rows[0].CRSDepTime == dt.datetime(2016, 3, 9, 15, 30)
    assert rows[0].TailNum is None and rows[1].ArrDelay is None and rows[1].Carrier == "AA"
    assert len(rows[0]) == 17


def test_distance_csv_keeps_one_row_per_pair(spark, scratch):
    # Made-up distance list with a repeated line, a conflict and a null.
    path = os.path.join(scratch, "distances.csv")
    with open(path, "w") as f:
        f.write("Origin,Dest,Distance\nATL,MIA,594.0\nATL,MIA,594.0\nATL,MIA,600.0\nMIA,ATL,\nOAK,RNO,181\n")
    got = {(r.Origin, r.Dest): r.Distance for r in read_distances(load_distance_csv(spark, path)).collect()}
    assert got == {("ATL", "MIA"): 600.0, ("MIA", "ATL"): None, ("OAK", "RNO"): 181.0}


def test_published_topic_holds_one_decodable_message_per_request(spark, smallest, scratch):
    durable = R.publish(spark, smallest, f"{scratch}/pub")
    topic = spark.read.text(f"{scratch}/pub/topic")
    assert topic.count() == durable.count()
    records = topic.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                           F.current_timestamp().alias("msg_time"), F.col("value").cast("binary").alias("value"))
    decoded = messages.decode_requests(records)
    assert decoded.where("corrupt").count() == 0
    assert decoded.select("UUID").distinct().count() == durable.select("UUID").distinct().count()
    quarantined = spark.read.parquet(f"{scratch}/pub/quarantine").count()
    raw = spark.read.parquet(f"{smallest}/form_requests.parquet").count()
    assert quarantined + durable.count() == raw


def test_flight_search_with_filters(spark, smallest):
    flights = spark.read.parquet(f"{smallest}/flight_history.parquet")
    first = flights.where("Carrier IS NOT NULL AND Origin IS NOT NULL AND FlightDate IS NOT NULL").first()
    filters = {"Carrier": first.Carrier, "Origin": first.Origin, "FlightDate": first.FlightDate.isoformat()}
    page = H.search_flights(spark, smallest, filters, 0, 1000)
    expected = flights.where((F.col("Carrier") == first.Carrier) & (F.col("Origin") == first.Origin)
                             & (F.col("FlightDate") == first.FlightDate)).count()
    rows = page.collect()
    assert len(rows) == expected and all(r.total == expected for r in rows)
    assert [r.position for r in rows] == list(range(expected))


def test_airplane_search_by_year(spark, smallest):
    planes = spark.read.parquet(f"{smallest}/airplanes.parquet")
    year = planes.where("ManufactureYear IS NOT NULL").first().ManufactureYear
    page = H.search_airplanes(spark, smallest, {"ManufactureYear": str(year)}, 0, 5).collect()
    expected = planes.where(F.col("ManufactureYear") == year).count()
    assert len(page) == min(5, expected) and all(r.ManufactureYear == year and r.total == expected for r in page)


def test_document_naming(spark, smallest):
    keyed = S.project_responses(spark, smallest, "keyed")
    document = S.project_responses(spark, smallest, "document")
    assert "Identifier" in keyed.columns and "SearchTimestamp" in keyed.columns
    assert "UUID" in document.columns and "Timestamp" in document.columns
    assert document.count() == keyed.count()


def test_rerun_of_a_publish_keeps_its_stamps(spark, smallest, scratch):
    first = sorted(r.UUID for r in R.publish(spark, smallest, f"{scratch}/pub").collect())
    second = sorted(r.UUID for r in R.publish(spark, smallest, f"{scratch}/pub").collect())
    assert first == second
    topic = sorted(r.value for r in spark.read.text(f"{scratch}/pub/topic").collect())
    assert len(topic) == len(first)
    again = sorted(r.UUID for r in R.stamp_requests(spark, smallest, f"{scratch}/stamped").collect())
    assert again == sorted(r.UUID for r in R.stamp_requests(spark, smallest, f"{scratch}/stamped").collect())
