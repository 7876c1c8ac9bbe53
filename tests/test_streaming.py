"""Streams: restart safety, stream equals batch, quarantine and append-only documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aeroframe.plans import model_jobs as M
from tests.compare import rows_of_spark
from aeroframe.sources import messages, store
from aeroframe.streaming import jobs as J
from aeroframe.streaming.scoring import STORE_ORDER, ScoringPaths, read_monitor, read_quarantine, read_store, response_store, \
    score_records, start_scoring


def split_table(spark, src: str, dest: str, parts: int) -> list[str]:
    """Write the record table as ``parts`` files ordered by offset; returns the file folders."""
    records = spark.read.parquet(src)
    bounds = records.select(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    folders = []
    for i in range(parts):
        part = records.where((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step))
        out = f"{dest}/staging/{i}"
        part.coalesce(1).write.parquet(out)
        folders.append(out)
    return folders


def move_in(folder: str, dest: str, i: int) -> None:
    """Publish one staged file into the watched folder."""
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.rename(os.path.join(folder, name), os.path.join(dest, f"part-{i}.parquet"))


def batch_store(spark, model, records):
    responses, _ = score_records(model, records)
    return store.latest_per_key(responses, "Identifier", STORE_ORDER).drop(*STORE_ORDER)


def test_restart_adds_nothing_and_stream_equals_batch(spark, smallest, scratch):
    model = M.history_model(spark, smallest)
    table = os.path.join(smallest, "request_messages.parquet")
    staged = split_table(spark, table, scratch, 3)
    watched = f"{scratch}/topic"
    os.makedirs(watched)
    paths = ScoringPaths(f"{scratch}/scoring")

    for i in range(2):
        move_in(staged[i], watched, i)
    J.run_to_end(start_scoring(messages.record_stream(spark, watched, 1), model, paths))
    J.run_to_end(start_scoring(messages.record_stream(spark, watched, 1), model, paths))  # restart, nothing new
    first = read_monitor(spark, paths).count()

    move_in(staged[2], watched, 2)
    J.run_to_end(start_scoring(messages.record_stream(spark, watched, 1), model, paths))

    all_records = spark.read.parquet(table)
    expected_df = batch_store(spark, model, all_records)
    expected = rows_of_spark(expected_df)
    got = rows_of_spark(read_store(spark, paths).select(*expected_df.columns))
    assert got == expected
    assert read_store(spark, paths).where(F.col("Identifier").isNull()).count() == 0

    split = messages.split_records(all_records)
    assert read_monitor(spark, paths).count() == split.where("reason IS NULL").count() > first
    assert read_quarantine(spark, paths).count() == split.where("reason IS NOT NULL").count()


def test_read_request_stream_keeps_every_record(spark, smallest, scratch):
    out = J.read_request_stream(spark, smallest, f"{scratch}/records")
    table = spark.read.parquet(os.path.join(smallest, "request_messages.parquet"))
    assert out.count() == table.count()
    again = J.read_request_stream(spark, smallest, f"{scratch}/records")  # same checkpoint: nothing repeats
    assert again.count() == table.count()


def test_append_only_documents(spark, smallest, scratch):
    docs = J.append_responses(spark, smallest, f"{scratch}/docs")
    log = spark.read.parquet(os.path.join(smallest, "response_log.parquet"))
    assert docs.count() == log.count()
    repeated = log.groupBy("Identifier").count().where("count > 1").count()
    assert docs.groupBy("UUID").count().where("count > 1").count() == repeated
    assert J.append_responses(spark, smallest, f"{scratch}/docs").count() == log.count()


def test_publish_stream_matches_batch_publish(spark, smallest, scratch):
    from aeroframe.plans.request_jobs import publish
    streamed = J.publish_stream(spark, smallest, f"{scratch}/pub-stream")
    batch = publish(spark, smallest, f"{scratch}/pub-batch")
    cols = [c for c in batch.columns if c not in ("UUID", "Timestamp", "value")]
    keyed = F.col("UUID").isNotNull()
    assert streamed.count() == batch.count()
    assert rows_of_spark(streamed.select(*cols)) == rows_of_spark(batch.select(*cols))
    assert streamed.where(~keyed).count() == 0


def test_service_trigger_scores_and_previews(spark, smallest, scratch, capsys):
    model = M.history_model(spark, smallest)
    paths = ScoringPaths(f"{scratch}/service")
    records = messages.record_stream(spark, os.path.join(smallest, "request_messages.parquet"))
    query = start_scoring(records, model, paths, available_now=False, processing_time="1 second", preview_rows=3)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_store(spark, paths).count() > 0
    assert "Identifier" in capsys.readouterr().out


def test_stream_store_and_monitor_match_sql_except_predictions(spark, data_root, scratch):
    from aeroframe.plans import store_jobs as S
    from tests.compare import duck, rows_of_duck
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    paths = J.run_scoring(spark, folder, f"{scratch}/scoring")
    valid = f"""
        SELECT f.*, r.msg_time FROM ({S.FLAT_REQUESTS_SQL}) f
        JOIN request_messages r USING (msg_partition, msg_offset) WHERE f.UUID IS NOT NULL"""
    cols = ("UUID AS Identifier, Origin, Dest, Carrier, Origin || '-' || Dest AS Route, FlightDate, DayOfWeek, "
            'DayOfYear, DayOfMonth, DepDelay, Distance, "Timestamp" AS SearchTimestamp')
    store_sql = f"""SELECT {cols} FROM ({valid})
        QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""
    monitor_sql = f"SELECT msg_partition, msg_offset, {cols.replace(', DayOfWeek, DayOfYear, DayOfMonth', '')} FROM ({valid})"
    con = duck(folder)
    _, expected_store = rows_of_duck(con, store_sql)
    got_store = rows_of_spark(read_store(spark, paths).drop("Prediction"))
    assert got_store == expected_store
    _, expected_monitor = rows_of_duck(con, monitor_sql)
    assert rows_of_spark(read_monitor(spark, paths).drop("Prediction")) == expected_monitor
    quarantine = read_quarantine(spark, paths).select("msg_partition", "msg_offset", "msg_time", "reason", "raw")
    assert rows_of_spark(quarantine) == rows_of_spark(S.quarantine_bad_messages(spark, folder))


def test_batch_replayed_after_a_crash_leaves_clean_output(spark, smallest, scratch):
    from aeroframe.streaming.scoring import batch_writer
    model = M.history_model(spark, smallest)
    source = os.path.join(smallest, "request_messages.parquet")
    paths = ScoringPaths(f"{scratch}/crash")
    write = batch_writer(model, paths)

    def write_then_crash(batch, batch_id):
        write(batch, batch_id)
        raise RuntimeError("simulated crash after the sinks were written")  # made up for the test

    crashed = messages.record_stream(spark, source).writeStream.foreachBatch(write_then_crash) \
        .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    with pytest.raises(Exception, match="simulated crash"):
        crashed.awaitTermination()
    J.run_to_end(start_scoring(messages.record_stream(spark, source), model, paths))  # replays the batch

    clean = ScoringPaths(f"{scratch}/clean")
    J.run_to_end(start_scoring(messages.record_stream(spark, source), model, clean))
    assert rows_of_spark(read_monitor(spark, paths)) == rows_of_spark(read_monitor(spark, clean))
    assert rows_of_spark(read_store(spark, paths)) == rows_of_spark(read_store(spark, clean))
    assert rows_of_spark(read_quarantine(spark, paths)) == rows_of_spark(read_quarantine(spark, clean))


def test_a_stream_goes_on_while_its_store_is_compacted(spark, smallest, scratch):
    model = M.history_model(spark, smallest)
    table = os.path.join(smallest, "request_messages.parquet")
    watched = f"{scratch}/topic"
    os.makedirs(watched)
    paths = ScoringPaths(f"{scratch}/scoring")
    responses = response_store(spark, paths)
    for i, folder in enumerate(split_table(spark, table, scratch, 5)):
        move_in(folder, watched, i)
        J.run_to_end(start_scoring(messages.record_stream(spark, watched, 1), model, paths))
        if i < 4:
            responses.compact(spark)
    assert responses.batch_numbers(spark) == [3, 4]  # one version back is still readable
    current = read_store(spark, paths)
    assert rows_of_spark(current) == rows_of_spark(batch_store(spark, model, spark.read.parquet(table)))
    some = [row.Identifier for row in current.orderBy("Identifier").limit(2).collect()]
    assert rows_of_spark(read_store(spark, paths, ids=some)) == rows_of_spark(current.where(F.col("Identifier").isin(some)))
