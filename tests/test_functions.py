"""Edge cases of the column functions and table operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from aeroframe.functions.calendar import calendar_columns, parse_flight_date
from aeroframe.functions.delay import bucketize_delay, delay_class, delay_label
from aeroframe.functions.requests import coerce_requests, encode_message, stamp_requests
from aeroframe.functions.route import route
from aeroframe.functions.store_types import to_store_types
from aeroframe.operators import lookup, paging, profile
from aeroframe.plans.model import feature_arrays, feature_pipeline
from aeroframe.plans.vocabulary import collect_labels, fit_category_index
from aeroframe.schemas import DELAY_LABELS, PUBLISHED_FIELDS
from aeroframe.sources import messages, store

INF = float("inf")


def test_delay_class_edges(spark):
    values = [-INF, -15.01, -15.0, -0.01, 0.0, 29.99, 30.0, INF, None, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(delay_class("d")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, None, 2.0]
    bucketed = [r["ArrDelayBucket"] for r in bucketize_delay(df, "d").collect()]
    assert bucketed == got


def test_delay_class_fails_on_nan(spark):
    df = spark.createDataFrame([(float("nan"),)], "d double")
    with pytest.raises(Exception):
        df.select(delay_class("d")).collect()
    with pytest.raises(Exception):
        bucketize_delay(df, "d").collect()


def test_delay_label_text(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (1.5,), (7.0,), (None,)], "p double")
    got = [r[0] for r in df.select(delay_label("p")).collect()]
    assert got == DELAY_LABELS + [None, None, None]


def test_route_is_null_when_a_code_is_missing(spark):
    df = spark.createDataFrame([("TUS", "SAN"), ("TUS", None), (None, "SAN")], "Origin string, Dest string")
    assert [r[0] for r in df.select(route()).collect()] == ["TUS-SAN", None, None]


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2015-12-31",), ("2018-07-12",), ("2016-12-25",)], "t string")
    d = parse_flight_date("t")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns(d).items()]).collect()
    assert [(r.DayOfYear, r.DayOfMonth, r.DayOfWeek) for r in rows] == [(365, 31, 4), (193, 12, 4), (360, 25, 7)]
    monday0 = df.select(calendar_columns(d, monday=0)["DayOfWeek"]).collect()
    assert [r[0] for r in monday0] == [3, 3, 6]


def test_flight_date_forms(spark):
    texts = ["2016-12-25T23:30:00-08:00", "20161225", " 2016-12-25 ", "2016-02-30", "junk", "", None,
             "12/25/2016", "tomorrow", "2016", "2016-12-25T25:00:00", "20161225T2", "2016-12-25T10:1",
             "2016-12-25T10", "2016-12-25T10Z", "20161225T101500Z", "20161225T10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_flight_date("t")).collect()]
    day = dt.date(2016, 12, 25)
    assert got == [day] * 3 + [None] * 10 + [day] * 4


def test_coerce_depdelay(spark):
    # Made-up form rows.
    rows = [("a", None, v, "DL", "2016-11-08", "DEN", None, "BOS") for v in ["12.5", "-3", " 7 ", "n/a", "", None, "1e2"]]
    raw = spark.createDataFrame(rows, "request_id string, submitted_at timestamp, DepDelay string, Carrier string, "
                                      "FlightDate string, Dest string, FlightNum string, Origin string")
    got = [r.DepDelay for r in coerce_requests(raw).collect()]
    assert got == [12.5, -3.0, 7.0, None, None, None, 100.0]


def test_vocabulary_order_and_unseen_index(spark):
    df = spark.createDataFrame([("WN", "A", "B"), ("WN", "A", "B"), ("DL", "A", "C"), ("AA", "B", "C"), (None, None, "C")],
                               "Carrier string, Origin string, Dest string")
    vocab = fit_category_index(df)
    carriers = {r.value: r["index"] for r in vocab.where("column = 'Carrier'").collect()}
    assert carriers == {"WN": 0, "AA": 1, "DL": 2}
    labels = collect_labels(vocab)
    requests = spark.createDataFrame(
        [("ZZ", "A", "B", 1.0, 1.0, dt.date(2016, 1, 4)), (None, "A", "B", None, 1.0, dt.date(2016, 1, 4))],
        "Carrier string, Origin string, Dest string, DepDelay double, Distance double, FlightDate date")
    vectors = [r.features for r in feature_arrays(feature_pipeline(labels), requests).collect()]
    assert vectors[0][5] == 3.0 and vectors[1][5] == 3.0
    assert math.isnan(vectors[1][0])
    assert vectors[0][3] == 1.0  # 2016-01-04 is a Monday


def test_to_store_types_truncates_and_nulls_overflow(spark):
    df = spark.createDataFrame([(5.9, 1.0, dt.date(2018, 7, 12)), (-5.9, 3.0, None), (40000.0, 300.0, None)],
                               "DepDelay double, Prediction double, FlightDate date")
    rows = to_store_types(df).collect()
    assert [r.DepDelay for r in rows] == [5, -5, None]
    assert [r.Prediction for r in rows] == [1, 3, None]
    assert rows[0].FlightDate == dt.datetime(2018, 7, 12)
    assert dict(to_store_types(df).dtypes) == {"DepDelay": "smallint", "Prediction": "tinyint", "FlightDate": "timestamp"}


def test_null_profile_without_nulls_is_empty(spark):
    df = spark.createDataFrame([(1.0, "x", float("nan")), (2.0, "", 3.0)], "a double, b string, c double")
    assert profile.null_profile(df).count() == 0


def test_with_distance_is_directional_and_never_multiplies(spark):
    lookup_rows = spark.createDataFrame([("ATL", "MIA", 594.0), ("ATL", "MIA", 600.0), ("ATL", "MIA", None)],
                                        "Origin string, Dest string, Distance double")
    from aeroframe.sources.distances import read_distances
    table = read_distances(lookup_rows)
    req = spark.createDataFrame([("1", "ATL", "MIA"), ("2", "MIA", "ATL"), ("3", None, "MIA")],
                                "request_id string, Origin string, Dest string")
    got = {r.request_id: r.Distance for r in lookup.with_distance(req, table).collect()}
    assert got == {"1": 600.0, "2": 0.0, "3": 0.0}


def _responses(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, written_at timestamp, Identifier string, Prediction double")


def test_keyed_store_upsert_and_replay(spark, scratch):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    log = _responses(spark, [(0, t0, "a", 1.0), (0, t0, "b", 2.0), (1, t1, "a", 3.0)])
    path = f"{scratch}/store"
    store.write_batches(log, path)
    schema = log.drop("batch_id").schema
    keyed = store.KeyedStore(path, f"{scratch}/compacted", schema)
    first = sorted(keyed.current(spark).select(*log.columns).collect())
    assert {(r.Identifier, r.batch_id, r.Prediction) for r in first} == {("a", 1, 3.0), ("b", 0, 2.0)}
    store.write_batches(log.where("batch_id = 0"), path)  # replaying a batch changes nothing
    assert sorted(keyed.current(spark).select(*log.columns).collect()) == first
    assert store.read_log(spark, path, schema).count() == 3


def test_request_status_ok_and_wait(spark):
    current = spark.createDataFrame([("a", 2.0)], "Identifier string, Prediction double")
    polls = spark.createDataFrame([(1, "a"), (2, "a"), (3, "zz"), (4, None), (5, "")], "poll_id long, request_id string")
    status = {r.request_id: (r.status, r.Prediction) for r in lookup.request_status(polls, current).collect()}
    assert status == {"a": ("OK", 2.0), "zz": ("WAIT", None), "": ("WAIT", None)}
    answers = {r.poll_id: (r.status, r.label) for r in lookup.prediction_lookup(polls, current).collect()}
    assert answers[1] == ("OK", DELAY_LABELS[2]) and answers[4] == ("WAIT", None) and answers[5] == ("WAIT", None)


def test_navigation_links():
    links = paging.navigation(0, 15, 15, 20)
    assert (links["next_start"], links["next_end"], links["has_next"]) == (15, 30, True)
    assert (links["prev_start"], links["prev_end"], links["has_prev"]) == (0, 0, False)


def test_page_past_the_end_is_empty(spark):
    df = spark.range(20).withColumnRenamed("id", "k")
    assert paging.page(df, ["k"], 30, 45).count() == 0
    assert [r.position for r in paging.page(df, ["k"], 15, 30).collect()] == [15, 16, 17, 18, 19]


def _records(spark, texts):
    rows = [(0, i, dt.datetime(2020, 1, 1), None if t is None else t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, messages.RECORD_SCHEMA)


def test_decode_permissive(spark):
    # Made-up request records, several deliberately broken.
    texts = ['{oops', '{"UUID":"b","DepDelay":"x","Origin":"ATL"}', '{"UUID":"c","Distance":0,"DepDelay":NaN}', "", None,
             '[1,2]', '{"UUID":"d","Timestamp":"2016-12-22T21:00:50.617583","FlightDate":"2017-05-28"}']
    rows = messages.decode_requests(_records(spark, texts)).orderBy("msg_offset").collect()
    assert [r.corrupt for r in rows] == [True, True, False, True, True, True, False]
    assert rows[1].Origin == "ATL" and rows[1].DepDelay is None
    assert rows[2].Distance == 0.0 and math.isnan(rows[2].DepDelay)
    assert rows[6].Timestamp == dt.datetime(2016, 12, 22, 21, 0, 50, 617583)
    reasons = [r.reason for r in messages.split_records(_records(spark, texts)).orderBy("msg_offset").collect()]
    assert reasons == ["corrupt", None, None, "empty", "empty", "corrupt", None]
    no_id = messages.split_records(_records(spark, ['{"Origin":"ATL"}', '{"UUID":null}'])).collect()
    assert [r.reason for r in no_id] == ["no_id", "no_id"]


def test_encode_round_trip_keeps_nulls_and_microseconds(spark):
    # A made-up enriched request.
    row = ("ATL", "MIA", "AA", None, "u-1", 3, 193, 12, None, 594.0, dt.datetime(2018, 7, 12, 1, 2, 3, 456789),
           dt.date(2018, 7, 12))
    schema = ("Origin string, Dest string, Carrier string, FlightNum string, UUID string, DayOfWeek int, DayOfYear int, "
              "DayOfMonth int, DepDelay double, Distance double, Timestamp timestamp, FlightDate date")
    df = spark.createDataFrame([row], schema)
    value = df.select(encode_message().alias("v")).first().v
    assert '"FlightNum":null' in value and '"DepDelay":null' in value and ".456789" in value
    records = spark.createDataFrame([(0, 0, dt.datetime(2020, 1, 1), value.encode())], messages.RECORD_SCHEMA)
    back = messages.decode_requests(records).first()
    assert tuple(back[c] for c in PUBLISHED_FIELDS) == row and back.corrupt is False


def test_stamps_fill_only_missing_values(spark):
    # Made-up form rows.
    rows = [("given", dt.datetime(2020, 1, 1), "5", "DL", "2016-11-08", "DEN", None, "BOS"),
            (None, None, "5", "DL", "2016-11-08", "DEN", None, "BOS"),
            (None, None, "5", "DL", "2016-11-08", "DEN", None, "BOS")]
    raw = spark.createDataFrame(rows, "request_id string, submitted_at timestamp, DepDelay string, Carrier string, "
                                      "FlightDate string, Dest string, FlightNum string, Origin string")
    out = stamp_requests(raw).collect()
    assert out[0].UUID == "given" and out[0].stamped is False and out[0].Timestamp == dt.datetime(2020, 1, 1)
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(r.UUID) and r.stamped for r in out[1:]) and out[1].UUID != out[2].UUID
    assert out[1].Timestamp == out[2].Timestamp is not None


def test_hash_sample_ignores_partition_layout(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k for r in paging.hash_sample(df.repartition(3), 0.1, 18, ["k"]).collect()}
    b = {r.k for r in paging.hash_sample(df.repartition(7), 0.1, 18, ["k"]).collect()}
    assert a == b and 300 < len(a) < 700
    first = paging.sample_rows(df.repartition(5), 0.1, 18, 6, ["k"], key=["k"]).collect()
    assert [r.k for r in first] == sorted(a)[:6]


def test_spark_splits_the_polls_of_a_hot_id(spark):
    current = spark.range(20_000).selectExpr("cast(id as string) AS Identifier", "cast(id % 4 as double) AS Prediction")
    # Made-up polls: a third has one id, and some have none.
    polls = spark.range(60_000).selectExpr("id AS poll_id", "CASE WHEN id % 3 = 0 THEN '7' WHEN id % 50 = 1 THEN null ELSE cast(id as string) END AS request_id").repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        answers = lookup.prediction_lookup(polls, current)
        rows = answers.collect()
        assert "skew=true" in answers._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 60_000
    for r in rows:
        known = r.request_id is not None and int(r.request_id) < 20_000
        assert (r.status, r.Prediction) == (("OK", int(r.request_id) % 4) if known else ("WAIT", None))
