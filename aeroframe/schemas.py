"""Fixed schemas and constants shared by training, serving and the store.

All record schemas are declared here, never inferred, so that the history
reader, the request message decoder and the response store agree on names
and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Flight history record: the 13 columns of the training record, then the
# four report columns (tail number, actual departure, air time, weather delay).
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ArrDelay", T.DoubleType()),
        T.StructField("CRSArrTime", T.TimestampType()),
        T.StructField("CRSDepTime", T.TimestampType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("DayOfMonth", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("DayOfYear", T.IntegerType()),
        T.StructField("DepDelay", T.DoubleType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("FlightDate", T.DateType()),
        T.StructField("FlightNum", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("TailNum", T.StringType()),
        T.StructField("DepTime", T.TimestampType()),
        T.StructField("AirTime", T.DoubleType()),
        T.StructField("WeatherDelay", T.DoubleType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Route distance list, as loaded from its CSV file.
DISTANCE_SCHEMA = T.StructType(
    [
        T.StructField("Origin", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("Distance", T.DoubleType()),
    ]
)

# Request message as the scoring stream declares it: 17 fields, of which the
# producer sends 12 (Prediction and the four *_index fields are never sent).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("Origin", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("FlightNum", T.StringType()),
        T.StructField("UUID", T.StringType()),
        T.StructField("Prediction", T.StringType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("DayOfYear", T.IntegerType()),
        T.StructField("DayOfMonth", T.IntegerType()),
        T.StructField("DepDelay", T.DoubleType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("Carrier_index", T.DoubleType()),
        T.StructField("Origin_index", T.DoubleType()),
        T.StructField("Dest_index", T.DoubleType()),
        T.StructField("Route_index", T.DoubleType()),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("FlightDate", T.DateType()),
    ]
)

# The 12 fields the request producer writes, in the order it writes them.
PUBLISHED_FIELDS = [
    "Origin",
    "Dest",
    "Carrier",
    "FlightNum",
    "UUID",
    "DayOfWeek",
    "DayOfYear",
    "DayOfMonth",
    "DepDelay",
    "Distance",
    "Timestamp",
    "FlightDate",
]

# Message fields lifted into flat request columns for scoring.
FLAT_REQUEST_FIELDS = [
    "Origin",
    "Dest",
    "Carrier",
    "UUID",
    "DayOfWeek",
    "DayOfYear",
    "DayOfMonth",
    "DepDelay",
    "Distance",
    "Timestamp",
    "FlightDate",
]

# The six fields of the prediction form and the type each is read as.
FORM_FIELDS = ["DepDelay", "Carrier", "FlightDate", "Dest", "FlightNum", "Origin"]

# Response row in store column order, with the keyed-store naming.
RESPONSE_COLUMNS = [
    "Origin",
    "DayOfWeek",
    "DayOfYear",
    "DayOfMonth",
    "Dest",
    "DepDelay",
    "SearchTimestamp",
    "FlightDate",
    "Carrier",
    "Identifier",
    "Distance",
    "Route",
    "Prediction",
]

# Id and time column names under the two store namings.
KEYED_NAMING = {"id": "Identifier", "time": "SearchTimestamp"}
DOCUMENT_NAMING = {"id": "UUID", "time": "Timestamp"}

# Arrival-delay class edges in minutes: class 0 below -15, 1 in [-15, 0),
# 2 in [0, 30), 3 at 30 or more.
DELAY_SPLITS = [float("-inf"), -15.0, 0.0, 30.0, float("inf")]

# Text shown to users for delay classes 0, 1, 2 and 3.
DELAY_LABELS = [
    "Early (15+ Minutes Early)",
    "Slightly Early (0-15 Minute Early)",
    "Slightly Late (0-30 Minute Delay)",
    "Very Late (30+ Minutes Late)",
]

# Categorical model inputs and the numeric ones, in feature-vector order.
CATEGORY_COLUMNS = ["Carrier", "Origin", "Dest", "Route"]
NUMERIC_FEATURES = ["DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear"]

# Columns a history row needs to be used for training.
REQUIRED_TRAINING_COLUMNS = [
    "ArrDelay",
    "DepDelay",
    "Distance",
    "FlightDate",
    "Carrier",
    "Origin",
    "Dest",
]

# The forest's bin setting; raised when a vocabulary needs more bins.
DEFAULT_MAX_BINS = 4657
