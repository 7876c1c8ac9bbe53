"""Streaming jobs over the request records, the response log and form requests.

Every job reads its source as a stream from the earliest record, checkpoints
progress in its own folder under the shared folder, and runs with an
available-now trigger here; a service runs the same query with a
processing-time trigger. Results are read back from the sinks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.functions.delay import delay_label
from aeroframe.plans import requests as enrichment
from aeroframe.plans.model import DelayModel
from aeroframe.plans.model_jobs import history_model
from aeroframe.plans.request_jobs import distance_lookup
from aeroframe.plans.store_jobs import RESPONSE_LOG_SCHEMA
from aeroframe.session import new_work_dir, table_exists, table_path, use_utc
from aeroframe.sources import messages, store
from aeroframe.sources.sinks import write_messages
from aeroframe.streaming.scoring import STORE_ORDER, ScoringPaths, read_monitor, read_quarantine, read_store, start_scoring

FORM_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("DepDelay", T.StringType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("FlightDate", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("FlightNum", T.StringType()),
        T.StructField("Origin", T.StringType()),
    ]
)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def copy_records(records: DataFrame, out_path: str, checkpoint: str) -> None:
    """Stream records with their text value into a Parquet sink, exactly once."""
    query = (
        messages.with_value_text(records)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_request_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every request record read as a stream from the earliest one, with its value as text."""
    use_utc(spark)
    run = run_dir or new_work_dir(spark, "records")
    records = messages.record_stream(spark, table_path(folder, "request_messages"))
    copy_records(records, f"{run}/records", f"{run}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("value_text", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(f"{run}/records")


_SCORING_RUNS: dict[tuple, ScoringPaths] = {}


def run_scoring(spark: SparkSession, folder: str, run_dir: str | None = None, model: DelayModel | None = None) -> ScoringPaths:
    """Score the request records of ``folder`` as a stream until none are left.

    A session keeps one checkpoint (and so one store) per record source and
    model, as a running service does: a later call restarts the stream from
    that checkpoint and scores only records that arrived since. With a loaded
    ``model``, no history is read.
    """
    use_utc(spark)
    model = model or history_model(spark, folder)
    source = table_path(folder, "request_messages")
    key = (source, model.meta.get("fit") or model.meta.get("path"))
    paths = ScoringPaths(run_dir) if run_dir else _SCORING_RUNS.get(key) or ScoringPaths(new_work_dir(spark, "scoring"))
    records = messages.record_stream(spark, source)
    run_to_end(start_scoring(records, model, paths))
    if not run_dir:
        _SCORING_RUNS[key] = paths
    return paths


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed response store after scoring every request record as a stream."""
    return read_store(spark, run_scoring(spark, folder))


def monitor_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored micro-batch row of the request stream, as operators see it."""
    return read_monitor(spark, run_scoring(spark, folder))


def quarantined_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the scoring stream quarantined."""
    return read_quarantine(spark, run_scoring(spark, folder))


def append_responses(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the response log into an append-only document sink under message naming.

    A repeated request id is another document; the file sink's commit log
    makes a restart from the checkpoint write no batch twice.
    """
    use_utc(spark)
    run = run_dir or new_work_dir(spark, "documents")
    log = messages.parquet_stream(spark, table_path(folder, "response_log"), RESPONSE_LOG_SCHEMA)
    documents = log.select(
        "batch_id",
        F.col("Identifier").alias("UUID"),
        "Origin", "Dest", "Carrier", "Route", "FlightDate", "DayOfWeek", "DayOfYear", "DayOfMonth",
        "DepDelay", "Distance",
        F.col("SearchTimestamp").alias("Timestamp"),
        "Prediction",
    )
    query = (
        documents.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{run}/documents")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(documents.schema).parquet(f"{run}/documents")


def publish_stream(spark: SparkSession, folder: str, run_dir: str | None = None,
                   send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Enrich and publish form requests read as a stream; returns the durable rows.

    Each micro-batch is stamped and written once to its ``batch_id`` folder.
    Quarantined rows go to their own one, and ``topic`` gets the messages of
    the durable rows. A batch replayed after a crash reuses its durable rows,
    so ids are assigned once. ``send`` takes each batch of messages to a broker
    instead of ``topic``; a replayed batch is sent again with the same ids.
    """
    use_utc(spark)
    run = run_dir or new_work_dir(spark, "publish-stream")
    lookup = distance_lookup(spark, folder)
    raw = messages.parquet_stream(spark, table_path(folder, "form_requests"), FORM_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = f"{run}/requests/batch_id={batch_id}"
        rows = enrichment.with_message(enrichment.enrich(batch, lookup))
        if not table_exists(spark, out):
            store.write_batch(enrichment.unparsed_requests(batch), f"{run}/quarantine", batch_id)
            rows.write.mode("overwrite").parquet(out)
        durable = spark.read.schema(rows.schema).parquet(out)
        if send:
            send(durable)
        else:
            write_messages(durable, f"{run}/topic/batch_id={batch_id}")

    query = (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/requests").drop("batch_id")


# The latest request answers for its id, whatever the order of its messages.
NEWEST_REQUEST = ["SearchTimestamp", *STORE_ORDER]


def serve_form_requests(spark: SparkSession, folder: str, run_dir: str | None = None, model_path: str | None = None,
                        send: Callable[[DataFrame], None] | None = None, records: DataFrame | None = None,
                        deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish all form requests, score their messages with the saved model, and answer each id.

    Without ``model_path``, the training job runs first if this session has no
    saved model yet. Scoring only loads that folder and reads no history.
    Messages pass through a folder, or through a broker with ``send`` and
    ``records`` (a stream of its records). ``deliver`` also sends the responses
    to a database. A rerun on the same ``run_dir`` goes on where it stopped.
    """
    run = run_dir or new_work_dir(spark, "service")
    model_path = model_path or history_model(spark, folder).meta["path"]
    published = publish_stream(spark, folder, run, send)
    paths = ScoringPaths(f"{run}/scoring")
    arriving = messages.topic_stream(spark, f"{run}/topic") if records is None else records
    run_to_end(start_scoring(arriving, DelayModel.load(model_path), paths, deliver=deliver, order=NEWEST_REQUEST))
    answers = read_store(spark, paths, NEWEST_REQUEST).withColumn("status", F.lit("OK"))
    return published.select(F.col("UUID").alias("Identifier")).distinct().join(answers, "Identifier", "left").select(
        "Identifier", F.coalesce("status", F.lit("WAIT")).alias("status"), "Origin", "Dest", "Carrier", "Route", "FlightDate",
        "DepDelay", "Distance", "SearchTimestamp", "Prediction", delay_label("Prediction").alias("label"))
