"""Reruns, restarts and odd records: nothing is lost, and nothing stale stays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aeroframe.plans import model_jobs as M
from aeroframe.plans import request_jobs as R
from aeroframe.plans import store_jobs as S
from aeroframe.plans.model import DelayModel
from aeroframe.session import table_exists
from aeroframe.sources import messages
from aeroframe.streaming import jobs as J
from aeroframe.streaming.scoring import ScoringPaths, read_monitor, read_store, start_scoring


def test_a_logged_batch_may_arrive_in_two_files(spark, smallest, scratch):
    log = S.response_log(spark, smallest)
    halves = F.xxhash64("Identifier") % 2 == 0
    for part in (log.where(halves), log.where(~halves)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/tables/response_log.parquet")
        found = S.current_responses(spark, f"{scratch}/tables", f"{scratch}/store")
    wanted = S.current_from_log(log)
    assert found.exceptAll(wanted).count() == 0 == wanted.exceptAll(found).count()


def test_a_half_written_table_is_written_again(spark, smallest, scratch):
    requests = R.form_requests(spark, smallest)
    out = f"{scratch}/stamped"
    R.stamp_requests(spark, smallest, out)
    assert table_exists(spark, out)
    # An interrupted write made for the test: one data file and no success marker.
    half = f"{scratch}/half"
    requests.limit(3).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert not os.path.exists(f"{half}/_SUCCESS") and not table_exists(spark, half)
    assert R.stamp_requests(spark, smallest, half).count() == requests.count()


def test_a_date_without_requests_has_no_rows(spark, smallest, scratch):
    assert R.daily_batch_predictions(spark, smallest, "1999-01-01", f"{scratch}/new").count() == 0
    day = R.busiest_request_date(R.form_requests(spark, smallest))
    assert R.daily_batch_predictions(spark, smallest, day, f"{scratch}/daily").count() > 0
    R.form_requests(spark, smallest).where(F.to_date("submitted_at") != day).coalesce(1).write.parquet(f"{scratch}/later/form_requests.parquet")
    for name in ("flight_history", "route_distances"):
        os.symlink(f"{smallest}/{name}.parquet", f"{scratch}/later/{name}.parquet")
    assert R.daily_batch_predictions(spark, f"{scratch}/later", day, f"{scratch}/daily").count() == 0


# Made-up record values. Only the last two are one JSON object.
VALUES = ['{"UUID":"a"} junk', '{"UUID":"a"}{"UUID":"b"}', '{"UUID":"a"},{"UUID":"b"}', "{'UUID':'a'}", "[]", "1", "", None, "null", '{"UUID":"a"', '{"UUID":"a"}', ' {"UUID":"a","DepDelay":NaN} ']


def test_only_whole_json_objects_are_requests(spark):
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(VALUES)], "msg_partition int, msg_offset long, value string")
    records = records.withColumn("value", F.col("value").cast("binary")).withColumn("msg_time", F.current_timestamp())
    assert [r.msg_offset for r in messages.flatten_requests(records).orderBy("msg_offset").collect()] == [10, 11]
    rows = messages.decode_requests(records).orderBy("msg_offset").collect()
    assert [r.corrupt for r in rows] == [True] * 10 + [False] * 2
    assert [r.UUID for r in rows] == [None] * 10 + ["a"] * 2


def test_a_field_of_another_type_is_null(spark):
    # Made-up records: each value but the last record's is of the wrong type.
    values = ['{"UUID":"a","FlightNum":6109}', '{"UUID":"a","Origin":{"x":1}}', '{"UUID":"a","Timestamp":5}', '{"UUID":"a","FlightDate":"2016"}',
              '{"UUID":"a","FlightNum":"6109","Origin":null,"Timestamp":"2016-02-03T10:11:12.5","FlightDate":"2016-02-03"}']
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "msg_partition int, msg_offset long, value string")
    rows = messages.decode_requests(records.withColumn("value", F.col("value").cast("binary"))).orderBy("msg_offset").collect()
    assert [r.corrupt for r in rows] == [True] * 4 + [False]
    assert all((r.UUID, r.FlightNum, r.Origin, r.Timestamp, r.FlightDate) == ("a", None, None, None, None) for r in rows[:4])
    assert (rows[4].FlightNum, rows[4].Timestamp, rows[4].FlightDate) == ("6109", dt.datetime(2016, 2, 3, 10, 11, 12, 500000), dt.date(2016, 2, 3))


def test_the_sample_does_not_depend_on_partitions(spark, smallest):
    shown = M.sample_predictions(spark, smallest, fraction=0.05).collect()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert M.sample_predictions(spark, smallest, fraction=0.05).collect() == shown
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unusable_rows_stop_a_fit_by_default(spark, smallest):
    with pytest.raises(ValueError, match="cannot be used"):
        M.fit_and_save(spark, M.history(spark, smallest), M.ForestParams(num_trees=2))
    assert M.history_model(spark, smallest).meta["nulls"]


def test_requests_are_scored_from_a_saved_model_without_the_history(spark, smallest, scratch):
    bundle = M.history_model(spark, smallest).meta["path"]
    os.makedirs(f"{scratch}/serving")
    for name in ("request_messages", "form_requests", "route_distances"):
        os.symlink(f"{smallest}/{name}.parquet", f"{scratch}/serving/{name}.parquet")
    model = DelayModel.load(bundle)
    rows = R.score_form_requests(spark, f"{scratch}/serving", model=model)
    wanted = R.score_form_requests(spark, smallest)
    columns = ["Origin", "Dest", "Carrier", "FlightDate", "DepDelay", "Prediction"]
    assert rows.select(columns).exceptAll(wanted.select(columns)).count() == 0 < rows.count() == wanted.count()
    assert read_store(spark, J.run_scoring(spark, f"{scratch}/serving", model=model)).count() > 0


def test_a_new_file_in_a_partition_changes_a_table(spark, scratch):
    path = f"{scratch}/table"
    spark.range(3).withColumn("Year", F.lit(2015)).write.partitionBy("Year").parquet(path)
    before = M.fingerprint(spark, path)
    assert M.fingerprint(spark, path) == before
    spark.range(3).coalesce(1).write.mode("append").parquet(f"{path}/Year=2015")
    assert M.fingerprint(spark, path) != before


def test_later_records_join_the_store_of_earlier_ones(spark, smallest, scratch):
    records = spark.read.parquet(f"{smallest}/request_messages.parquet")
    early = F.col("msg_offset") % 2 == 0
    model = DelayModel.load(M.history_model(spark, smallest).meta["path"])
    runs = []
    for part in (records.where(early), records.where(~early)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/tables/request_messages.parquet")
        runs.append(J.run_scoring(spark, f"{scratch}/tables", model=model))
    assert runs[0] == runs[1]
    assert read_monitor(spark, runs[1]).count() == messages.split_records(records).where("reason is null").count()


def test_a_replayed_publishing_batch_keeps_its_ids(spark, smallest, scratch, monkeypatch):
    def crash(*_):
        raise RuntimeError("no topic")  # made up for the test

    with monkeypatch.context() as broken, pytest.raises(Exception, match="no topic"):
        broken.setattr(J, "write_messages", crash)
        J.publish_stream(spark, smallest, f"{scratch}/run")
    stamped = sorted(r.UUID for r in spark.read.parquet(f"{scratch}/run/requests").collect())
    rows = J.publish_stream(spark, smallest, f"{scratch}/run")
    assert sorted(r.UUID for r in rows.collect()) == stamped
    topic = spark.read.text(f"{scratch}/run/topic").select("value")
    assert topic.exceptAll(rows.select("value")).count() == 0 and topic.count() == len(stamped)


def test_responses_are_also_delivered_to_another_store(spark, smallest, scratch):
    model = M.history_model(spark, smallest)
    records = messages.record_stream(spark, f"{smallest}/request_messages.parquet")
    paths = ScoringPaths(f"{scratch}/delivered")
    J.run_to_end(start_scoring(records, model, paths, deliver=lambda rows: rows.write.mode("append").parquet(f"{scratch}/other")))
    sent, kept = spark.read.parquet(f"{scratch}/other"), read_store(spark, paths)
    assert sent.exceptAll(kept).count() == 0 < sent.count() == kept.count()
