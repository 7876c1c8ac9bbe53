"""Jobs over the response store, client polls and request messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.functions.delay import delay_label
from aeroframe.functions.store_types import to_store_types as narrow
from aeroframe.operators import lookup
from aeroframe.schemas import DOCUMENT_NAMING, KEYED_NAMING, RESPONSE_COLUMNS
from aeroframe.session import new_work_dir, read_table, table_path, use_utc
from aeroframe.sources import messages, store

RESPONSE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("Identifier", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("DayOfYear", T.IntegerType()),
        T.StructField("DayOfMonth", T.IntegerType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("DepDelay", T.DoubleType()),
        T.StructField("SearchTimestamp", T.TimestampType()),
        T.StructField("FlightDate", T.DateType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("Route", T.StringType()),
        T.StructField("Prediction", T.DoubleType()),
    ]
)

CURRENT_COLUMNS = ["Identifier", "batch_id", *[c for c in RESPONSE_COLUMNS if c != "Identifier"]]


def response_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by each store micro-batch."""
    use_utc(spark)
    return read_table(spark, folder, "response_log")


def current_from_log(log: DataFrame) -> DataFrame:
    """Current row per Identifier: greatest batch_id, then latest written_at."""
    return store.latest_per_key(log, "Identifier", ["batch_id", "written_at"]).select(*CURRENT_COLUMNS)


def feed_store(spark: SparkSession, folder: str, root: str) -> None:
    """Apply the logged batch writes that the keyed store ``root`` lacks, as a stream.

    The log is read as a stream with its own checkpoint under the store
    folder, so the store is tied to that checkpoint. Each micro-batch of this
    stream replaces its own partition, so a replay leaves the store as it was.
    The logged ``batch_id`` is an ordinary column, because the rows of one
    logged batch can arrive in several micro-batches.
    """
    use_utc(spark)
    log = messages.parquet_stream(spark, table_path(folder, "response_log"), RESPONSE_LOG_SCHEMA)
    query = (
        log.writeStream.foreachBatch(lambda batch, n: store.write_batch(batch, f"{root}/data", n, "write_id"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def logged_store(root: str) -> store.KeyedStore:
    """The keyed store ``root`` that ``feed_store`` fills.

    ``revision`` counts how often a row was scored anew; it is null for a row
    as the service wrote it.
    """
    schema = T.StructType([*RESPONSE_LOG_SCHEMA, T.StructField("revision", T.IntegerType())])
    return store.KeyedStore(f"{root}/data", f"{root}/compacted", schema, ("batch_id", "written_at", "revision"), "write_id")


def stored_responses(spark: SparkSession, root: str) -> DataFrame:
    """The current row per Identifier of the keyed store ``root``."""
    return logged_store(root).current(spark).drop("write_id")


def current_responses(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Bring the keyed store up to date with the response log, and read every current response."""
    root = store_path or new_work_dir(spark, "store")
    feed_store(spark, folder, root)
    return stored_responses(spark, root).select(*CURRENT_COLUMNS)


def compact_response_store(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Compact the store of logged responses, and check that no current response changed.

    One row: the rows written, the rows held afterwards and the Identifiers
    whose current response differs. No lookup of this job is left that reads the
    replaced data, so it goes at once; a service keeps it for one more run.
    """
    root = store_path or new_work_dir(spark, "store")
    feed_store(spark, folder, root)
    responses = logged_store(root)
    before = stored_responses(spark, root).select("Identifier", F.struct(*CURRENT_COLUMNS).alias("before")).checkpoint()
    written = response_log(spark, folder).agg(F.count("*").alias("rows_before"))
    version = responses.compact(spark)
    responses.remove_replaced(spark, keep=0)
    held = responses.rows(spark, list(version.folders.values()), [n for n in responses.batch_numbers(spark) if not version.covers(n)])
    after = stored_responses(spark, root).select("Identifier", F.struct(*CURRENT_COLUMNS).alias("after"))
    changed = before.join(after, "Identifier", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    return written.join(held.agg(F.count("*").alias("rows_after"))).join(changed.agg(F.count("*").alias("changed")))


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The whole current stored response of every polled id that is stored."""
    current = current_from_log(response_log(spark, folder)).drop("batch_id")
    return lookup.lookup_responses(read_table(spark, folder, "status_polls"), current)


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """OK with the stored prediction, or WAIT, for every distinct polled id."""
    current = current_from_log(response_log(spark, folder))
    return lookup.request_status(read_table(spark, folder, "status_polls"), current)


def prediction_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Status, prediction and label for every client poll."""
    current = current_from_log(response_log(spark, folder))
    return lookup.prediction_lookup(read_table(spark, folder, "status_polls"), current)


def with_delay_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored prediction with the text users see."""
    log = response_log(spark, folder)
    return log.select("batch_id", "Identifier", "Prediction", delay_label("Prediction").alias("label"))


def project(responses: DataFrame, naming: str = "keyed") -> DataFrame:
    """The 13 response columns under the keyed-store or document-store naming."""
    names = {"keyed": KEYED_NAMING, "document": DOCUMENT_NAMING}[naming]
    rename = {KEYED_NAMING["id"]: names["id"], KEYED_NAMING["time"]: names["time"]}
    return responses.select(*[F.col(c).alias(rename.get(c, c)) for c in RESPONSE_COLUMNS])


def project_responses(spark: SparkSession, folder: str, naming: str = "keyed") -> DataFrame:
    """Stored rows shaped for the keyed store or the document store."""
    return project(response_log(spark, folder), naming)


def to_store_types(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses narrowed to the store's small-integer and timestamp types."""
    cols = ["Identifier", "Origin", "DayOfWeek", "DayOfYear", "DayOfMonth", "Dest", "DepDelay",
            "SearchTimestamp", "FlightDate", "Carrier", "Distance", "Route", "Prediction"]
    return narrow(response_log(spark, folder).select(*cols))


def request_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Request records as the topic delivers them."""
    use_utc(spark)
    return read_table(spark, folder, "request_messages")


def decode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request record decoded against the message schema."""
    return messages.decode_requests(request_messages(spark, folder))


def flatten_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flat request columns of every record that is a JSON object."""
    return messages.flatten_requests(request_messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become a stored response, with the reason."""
    return messages.quarantined(messages.split_records(request_messages(spark, folder)))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names. Tests compare each job with it.

_CURRENT = """
    SELECT * FROM response_log
    QUALIFY row_number() OVER (PARTITION BY Identifier ORDER BY batch_id DESC, written_at DESC) = 1"""
_LABEL = """CASE WHEN Prediction = 0 THEN 'Early (15+ Minutes Early)'
         WHEN Prediction = 1 THEN 'Slightly Early (0-15 Minute Early)'
         WHEN Prediction = 2 THEN 'Slightly Late (0-30 Minute Delay)'
         WHEN Prediction = 3 THEN 'Very Late (30+ Minutes Late)' END"""

CURRENT_RESPONSE_PER_ID_SQL = f"""
SELECT Identifier, batch_id, Origin, DayOfWeek, DayOfYear, DayOfMonth, Dest, DepDelay, SearchTimestamp, FlightDate,
       Carrier, Distance, Route, Prediction
FROM ({_CURRENT})
"""

POLLED_STORED_RESPONSES_SQL = f"""
SELECT Identifier, Origin, DayOfWeek, DayOfYear, DayOfMonth, Dest, DepDelay, SearchTimestamp, FlightDate,
       Carrier, Distance, Route, Prediction
FROM ({_CURRENT}) c
WHERE EXISTS (SELECT 1 FROM status_polls p WHERE p.request_id = c.Identifier)
"""

STATUS_PER_POLLED_ID_SQL = f"""
WITH ids AS (SELECT DISTINCT request_id FROM status_polls WHERE request_id IS NOT NULL)
SELECT i.request_id, CASE WHEN c.Identifier IS NOT NULL THEN 'OK' ELSE 'WAIT' END AS status, c.Prediction
FROM ids i LEFT JOIN ({_CURRENT}) c ON i.request_id = c.Identifier
"""

ANSWER_PER_POLL_SQL = f"""
WITH a AS (
    SELECT p.poll_id, p.request_id, c.Identifier, c.Prediction
    FROM status_polls p LEFT JOIN ({_CURRENT}) c ON p.request_id = c.Identifier AND p.request_id <> '')
SELECT poll_id, request_id, CASE WHEN Identifier IS NOT NULL THEN 'OK' ELSE 'WAIT' END AS status, Prediction,
       {_LABEL} AS label
FROM a
"""

LABELLED_PREDICTIONS_SQL = f"""
SELECT batch_id, Identifier, Prediction, {_LABEL} AS label FROM response_log
"""

KEYED_STORE_ROWS_SQL = """
SELECT Origin, DayOfWeek, DayOfYear, DayOfMonth, Dest, DepDelay, SearchTimestamp, FlightDate, Carrier, Identifier,
       Distance, Route, Prediction
FROM response_log
"""

STORE_TYPED_ROWS_SQL = """
SELECT Identifier, Origin, try_cast(DayOfWeek AS TINYINT) AS DayOfWeek, try_cast(DayOfYear AS SMALLINT) AS DayOfYear,
       try_cast(DayOfMonth AS TINYINT) AS DayOfMonth, Dest, try_cast(trunc(DepDelay) AS SMALLINT) AS DepDelay,
       SearchTimestamp, FlightDate::TIMESTAMP AS FlightDate, Carrier, Distance, Route,
       try_cast(trunc(Prediction) AS TINYINT) AS Prediction
FROM response_log
"""

_RECORDS = r"""
    SELECT msg_partition, msg_offset, msg_time, value, decode(value) AS raw,
           regexp_replace(decode(value), ':\s*NaN', ':null', 'g') AS j
    FROM request_messages"""

QUARANTINED_RECORDS_SQL = f"""
WITH r AS ({_RECORDS}),
c AS (
    SELECT msg_partition, msg_offset, msg_time, raw,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN NOT coalesce(json_valid(j), false) OR json_type(j) <> 'OBJECT' THEN 'corrupt'
                WHEN json_type(j, '$.UUID') IS NULL OR json_type(j, '$.UUID') = 'NULL' THEN 'no_id' END AS reason
    FROM r)
SELECT msg_partition, msg_offset, msg_time, reason, raw FROM c WHERE reason IS NOT NULL
"""

RECORD_TEXT_SQL = """
SELECT msg_partition, msg_offset, msg_time, CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM request_messages
"""

DOCUMENTS_PER_WRITE_SQL = """
SELECT batch_id, Identifier AS UUID, Origin, Dest, Carrier, Route, FlightDate, DayOfWeek, DayOfYear, DayOfMonth,
       DepDelay, Distance, SearchTimestamp AS "Timestamp", Prediction
FROM response_log
"""

# Message fields typed as the decoder types them: a number for numeric fields
# (NaN allowed), text for text fields, an ISO timestamp or date for the two
# time fields; anything else is null and marks the record corrupt.
_FIELD_TYPES = {
    "Origin": "text", "Dest": "text", "Carrier": "text", "FlightNum": "text", "UUID": "text",
    "DayOfWeek": "int", "DayOfYear": "int", "DayOfMonth": "int", "DepDelay": "double", "Distance": "double",
    "Timestamp": "timestamp", "FlightDate": "date",
}


def _typed_field(name: str, kind: str) -> tuple[str, str]:
    """(value expression, 'field fails its type' expression) for one message field."""
    t = f"json_type(jv, '$.{name}')"
    present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
    nan = rf"regexp_matches(raw, '\"{name}\"\s*:\s*NaN')"
    if kind == "text":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(jv, '$.{name}') END", f"({present} AND {t} <> 'VARCHAR')"
    if kind == "int":
        ok = f"{t} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(jv, '$.{name}') AS INTEGER) IS NOT NULL"
        return f"CASE WHEN {ok} THEN json_extract_string(jv, '$.{name}')::INTEGER END", f"({present} AND NOT ({ok}))"
    if kind == "double":
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        value = f"CASE WHEN {nan} THEN 'nan'::DOUBLE WHEN {ok} THEN json_extract_string(jv, '$.{name}')::DOUBLE END"
        return value, f"({present} AND NOT ({ok}) AND NOT {nan})"
    cast = "TIMESTAMP" if kind == "timestamp" else "DATE"
    ok = f"{t} = 'VARCHAR' AND try_cast(json_extract_string(jv, '$.{name}') AS {cast}) IS NOT NULL"
    return f"CASE WHEN {ok} THEN json_extract_string(jv, '$.{name}')::{cast} END", f"({present} AND NOT ({ok}))"


_TYPED = {name: _typed_field(name, kind) for name, kind in _FIELD_TYPES.items()}
_OBJECT = "(coalesce(json_valid(j), false) AND json_type(jv) = 'OBJECT')"
RECORD_JSON_SQL = f"SELECT *, CASE WHEN coalesce(json_valid(j), false) THEN j ELSE '{{}}' END AS jv FROM ({_RECORDS})"

DECODED_RECORDS_SQL = f"""
WITH r AS ({RECORD_JSON_SQL})
SELECT msg_partition, msg_offset,
       {", ".join(f"CASE WHEN {_OBJECT} THEN {v} END AS {'\"Timestamp\"' if n == 'Timestamp' else n}" for n, (v, _) in _TYPED.items())},
       (value IS NULL OR octet_length(value) = 0 OR NOT {_OBJECT}
        OR {" OR ".join(f"coalesce({_OBJECT} AND {bad}, false)" for _, bad in _TYPED.values())}) AS corrupt
FROM r
"""

FLAT_REQUESTS_SQL = f"""
WITH r AS ({RECORD_JSON_SQL})
SELECT msg_partition, msg_offset,
       {", ".join(f"{v} AS {'\"Timestamp\"' if n == 'Timestamp' else n}" for n, (v, _) in _TYPED.items() if n != "FlightNum")}
FROM r WHERE value IS NOT NULL AND octet_length(value) > 0 AND {_OBJECT}
"""
