"""The request-scoring stream.

One streaming query reads request records, and each micro-batch, inside one
checkpointed ``foreachBatch``:

1. splits records into quarantined ones (empty, not a JSON object, or no
   request id) and requests to score;
2. scores requests with the model loaded once at start, through the same
   feature path as training;
3. writes quarantined records, the monitor log (every scored record) and the
   keyed store, each into its own ``batch_id=N`` partition with dynamic
   overwrite, so a batch replayed after a restart replaces its own output.

The store keeps, per request id, the record with the greatest
(msg_time, msg_partition, msg_offset), independent of how records were
batched.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aeroframe.functions.route import route
from aeroframe.plans.model import DelayModel
from aeroframe.sources import messages, store

log = logging.getLogger(__name__)

STORE_ORDER = ["msg_time", "msg_partition", "msg_offset"]
RESPONSE_OUTPUT = ["Identifier", "Origin", "Dest", "Carrier", "Route", "FlightDate", "DayOfWeek", "DayOfYear",
                   "DayOfMonth", "DepDelay", "Distance", "SearchTimestamp", "Prediction"]
MONITOR_OUTPUT = ["msg_partition", "msg_offset", "Identifier", "Origin", "Dest", "Carrier", "Route", "FlightDate",
                  "DepDelay", "Distance", "SearchTimestamp", "Prediction"]


@dataclass(frozen=True)
class ScoringPaths:
    """Folders of one scoring stream; the store is tied to this checkpoint."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def monitor(self) -> str:
        return f"{self.root}/monitor"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def score_split(model: DelayModel, split: DataFrame) -> DataFrame:
    """Scored responses, with positions, of the records that are not quarantined.

    The stored values are the record's own, calendar fields included as
    sent; the model's feature stage derives its calendar features from
    FlightDate (Monday = 1) and uses DepDelay and Distance as sent.
    """
    scored = model.score(messages.valid_requests(split))
    return scored.select(
        *STORE_ORDER,
        F.col("UUID").alias("Identifier"),
        "Origin", "Dest", "Carrier", route().alias("Route"), "FlightDate",
        "DayOfWeek", "DayOfYear", "DayOfMonth",
        "DepDelay", "Distance",
        F.col("Timestamp").alias("SearchTimestamp"),
        "Prediction",
    )


def score_records(model: DelayModel, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored responses with positions, quarantined records) of a batch of records."""
    split = messages.split_records(records)
    return score_split(model, split), messages.quarantined(split)


def batch_writer(model: DelayModel, paths: ScoringPaths, preview_rows: int = 0,
                 deliver: Callable[[DataFrame], None] | None = None, order: Sequence[str] = STORE_ORDER):
    """The ``foreachBatch`` body: parse and score once, then write every sink replay-safely.

    The parsed batch feeds the quarantine and the scoring; the scored batch
    feeds the monitor log and the store. Both are cached for the batch only.
    ``deliver`` sends the batch's responses, one for each id, to another store;
    a replayed batch is sent again, so that store must replace rows by id.
    Of several responses for one id, the greatest by ``order`` counts.
    Compaction runs apart (see ``response_store``). A batch only removes earlier
    ones that it has replaced.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        response_store(spark, paths, order).remove_replaced(spark)
        split = messages.split_records(batch).persist()
        responses = score_split(model, split).persist()
        try:
            store.write_batch(messages.quarantined(split), paths.quarantine, batch_id)
            store.write_batch(responses, paths.monitor, batch_id)
            latest = store.latest_per_key(responses, "Identifier", order)
            store.write_batch(latest, paths.store, batch_id)
            if deliver:
                deliver(latest.select(*RESPONSE_OUTPUT))
            if preview_rows:
                responses.select(*MONITOR_OUTPUT).show(preview_rows, truncate=False)
            log.info("scored micro-batch %s", batch_id)
        finally:
            responses.unpersist()
            split.unpersist()

    return write


def start_scoring(records: DataFrame, model: DelayModel, paths: ScoringPaths, available_now: bool = True,
                  processing_time: str | None = None, preview_rows: int = 0,
                  deliver: Callable[[DataFrame], None] | None = None,
                  order: Sequence[str] = STORE_ORDER) -> StreamingQuery:
    """Start the scoring stream over ``records`` (a streaming frame of request records)."""
    writer = records.writeStream.foreachBatch(batch_writer(model, paths, preview_rows, deliver, order)).option(
        "checkpointLocation", paths.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def response_schema(spark: SparkSession) -> T.StructType:
    """Schema of stored response rows (without batch_id)."""
    return T.StructType(
        [
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("Identifier", T.StringType()),
            T.StructField("Origin", T.StringType()),
            T.StructField("Dest", T.StringType()),
            T.StructField("Carrier", T.StringType()),
            T.StructField("Route", T.StringType()),
            T.StructField("FlightDate", T.DateType()),
            T.StructField("DayOfWeek", T.IntegerType()),
            T.StructField("DayOfYear", T.IntegerType()),
            T.StructField("DayOfMonth", T.IntegerType()),
            T.StructField("DepDelay", T.DoubleType()),
            T.StructField("Distance", T.DoubleType()),
            T.StructField("SearchTimestamp", T.TimestampType()),
            T.StructField("Prediction", T.DoubleType()),
        ]
    )


def response_store(spark: SparkSession, paths: ScoringPaths, order: Sequence[str] = STORE_ORDER) -> store.KeyedStore:
    """The keyed store that a scoring stream writes; ``compact`` it from a job of its own."""
    return store.KeyedStore(paths.store, paths.compacted, response_schema(spark), order)


def read_store(spark: SparkSession, paths: ScoringPaths, order: Sequence[str] = STORE_ORDER, ids: Sequence[str] | None = None) -> DataFrame:
    """The current response of every request id in the store, or of the few ``ids`` given."""
    return response_store(spark, paths, order).current(spark, ids).select(*RESPONSE_OUTPUT)


def read_monitor(spark: SparkSession, paths: ScoringPaths) -> DataFrame:
    """Every scored record the stream has produced, replays of a request included."""
    return store.read_log(spark, paths.monitor, response_schema(spark)).select(*MONITOR_OUTPUT)


def read_quarantine(spark: SparkSession, paths: ScoringPaths) -> DataFrame:
    """Every quarantined record with position, time, reason and raw text."""
    schema = T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("reason", T.StringType()),
            T.StructField("raw", T.StringType()),
        ]
    )
    return store.read_log(spark, paths.quarantine, schema).drop("batch_id")
