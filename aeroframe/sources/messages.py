"""Request messages: reading the topic, decoding JSON and quarantining bad records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.schemas import FLAT_REQUEST_FIELDS, MESSAGE_SCHEMA

CORRUPT_FIELD = "_corrupt_record"
POSITION = ["msg_partition", "msg_offset"]
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Permissive parsing: a number whose value does not fit its type is null and
# the record's text is kept in the corrupt-record field; NaN is a double.
DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}
# What the text of a time field looks like; zone-less timestamps are UTC.
TIME_TEXT = {T.TimestampType(): r"^\d{4}-\d{2}-\d{2}", T.DateType(): r"^\d{4}-\d{2}-\d{2}$"}
TEXT_TYPES = (T.StringType(), *TIME_TEXT)
# Text fields are read as they are, so that a number is not taken for text.
DECODE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.dataType in TEXT_TYPES else f.dataType) for f in MESSAGE_SCHEMA.fields]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table from its earliest file.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its parent folder, filtered to that file name,
    because a file stream source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to request records stored as Parquet, from the earliest record.

    ``max_files_per_trigger`` bounds each micro-batch. Offline, Parquet
    record files stand in for the topic; a Kafka source gives the same
    columns through ``kafka_record_stream``.
    """
    return parquet_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the text folder that the publishing stream writes, one message a line.

    Lines have no offsets, so the position is null; the time is the file's.
    """
    reader = spark.readStream.schema("value string, batch_id bigint")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("msg_time"),
        F.col("value").cast("binary").alias("value"),
    )


def kafka_record_stream(spark: SparkSession, servers: str, topic: str,
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the request topic from its earliest offset.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a backlog is
    scored in batches of known size instead of one batch holding all of it.
    Needs the Kafka connector on the classpath; the columns match
    ``record_stream``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return (
        reader.load()
        .select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value"),
        )
    )


def value_text(value: str | Column = "value") -> Column:
    """Record value decoded as UTF-8 text (null stays null, empty stays empty)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def with_value_text(records: DataFrame) -> DataFrame:
    """Position, append time and the value as text."""
    return records.select(*POSITION, "msg_time", value_text().alias("value_text"))


def typed_message(parsed: Column) -> Column:
    """The 17 message fields in their types, and ``misfit`` when a value did not fit its type."""
    fields, misfit = [], parsed[CORRUPT_FIELD].isNotNull()
    for f in MESSAGE_SCHEMA.fields:
        value = parsed[f.name]
        if f.dataType in TEXT_TYPES:
            found = F.schema_of_variant(value)
            value = F.when(found == "STRING", F.variant_get(value, "$", "string"))
            if f.dataType in TIME_TEXT:
                value = F.when(value.rlike(TIME_TEXT[f.dataType]), value.try_cast(f.dataType))
            misfit = misfit | F.coalesce((found != "VOID") & value.isNull(), F.lit(False))
        fields.append(value.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*fields, misfit.alias("misfit")))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    The parser stops at the end of the first value. Inside brackets, text
    behind the object makes the list invalid or longer than one element.
    """
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", options)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), F.lit(False))


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with their text, parsed struct and JSON-object flag.

    Columns other than ``value`` are carried along unchanged. Text that parses
    cleanly and whose first closing brace is its end is one object. Only other
    text is parsed a second time to tell.
    """
    staged = records.withColumn("raw", value_text()).drop("value")
    staged = staged.withColumn("parsed", F.from_json("raw", DECODE_SCHEMA, DECODE_OPTIONS))
    raw = F.col("raw")
    clean = F.col(f"parsed.{CORRUPT_FIELD}").isNull() & F.startswith(raw, F.lit("{")) & (F.instr(raw, "}") == F.length(raw))
    staged = staged.withColumn("is_object", F.when(clean, F.lit(True)).otherwise(is_json_object(raw)))
    return staged.withColumn("msg", typed_message(F.when(F.col("is_object"), F.col("parsed")))).drop("parsed")


def request_fields(split: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every record's flat request columns and quarantine ``reason``, plus ``carry`` columns."""
    return split.select(*carry, "reason", *[F.col(f"msg.{c}").alias(c) for c in FLAT_REQUEST_FIELDS])


def decode_requests(records: DataFrame) -> DataFrame:
    """Decode every record; ``corrupt`` flags records that did not parse cleanly.

    A record is corrupt when its value is null, empty or not a JSON object,
    or when a present field fails its type.
    """
    p = parsed_records(records)
    fields = [F.col(f"msg.{f.name}").alias(f.name) for f in MESSAGE_SCHEMA.fields
              if f.name not in ("Prediction", "Carrier_index", "Origin_index", "Dest_index", "Route_index")]
    corrupt = F.col("msg").isNull() | F.col("msg.misfit")
    return p.select(*POSITION, *fields, corrupt.alias("corrupt"))


def flatten_requests(records: DataFrame) -> DataFrame:
    """Flat request columns of every record whose value is a JSON object.

    FlightNum, Prediction and the four index fields are not carried; the
    scoring path indexes categories itself.
    """
    # A filter would move below the parsing and parse each record once more.
    objects = F.explode(F.when(F.col("is_object"), F.array("msg"))).alias("msg")
    return parsed_records(records).select(*POSITION, objects).select(*POSITION, *[F.col(f"msg.{c}").alias(c) for c in FLAT_REQUEST_FIELDS])


def quarantine_reason(raw: Column, parsed: Column, is_object: Column) -> Column:
    """Why a record cannot become a stored response, or null when it can."""
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit("empty"))
        .when(~is_object, F.lit("corrupt"))
        .when(parsed["UUID"].isNull(), F.lit("no_id"))
    )


def split_records(records: DataFrame) -> DataFrame:
    """Parsed records with a ``reason`` column (null for records that are scored)."""
    p = parsed_records(records)
    return p.withColumn("reason", quarantine_reason(F.col("raw"), F.col("msg"), F.col("is_object")))


def quarantined(split: DataFrame) -> DataFrame:
    """Quarantined records with position, time, reason and raw text."""
    return split.where(F.col("reason").isNotNull()).select(*POSITION, "msg_time", "reason", "raw")


def valid_requests(split: DataFrame) -> DataFrame:
    """Flat request columns of records that are scored, with position and time."""
    return split.where(F.col("reason").isNull()).select(
        *POSITION, "msg_time", *[F.col(f"msg.{c}").alias(c) for c in FLAT_REQUEST_FIELDS]
    )
