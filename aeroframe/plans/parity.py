"""Training/serving feature parity: a flight sent as a message must get its training vector."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.plans.model import feature_arrays
from aeroframe.sources import messages


def feature_parity(features: PipelineModel, flights: DataFrame, message_col: str = "message") -> DataFrame:
    """Compare each flight's training vector with the vector of its own request message.

    ``flights`` carries, in ``message_col``, the message the producer wrote
    for that flight. The serving vector comes from the scoring path: decode,
    quarantine check, then the model's feature stages. Both vectors are built
    in the same row, so the check is one narrow pass with no join. One row:
    ``rows`` (messages) and ``mismatches`` (messages quarantined, or whose
    vector differs in any slot).
    """
    tagged = feature_arrays(features, flights).withColumnRenamed("features", "training")
    records = tagged.select(
        "training",
        F.lit(0).alias("msg_partition"),
        F.lit(0).cast("bigint").alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.col(message_col).cast("binary").alias("value"),
    )
    flat = messages.request_fields(messages.split_records(records), carry=["training"])
    both = feature_arrays(features, flat)
    differs = F.col("reason").isNotNull() | ~F.col("training").eqNullSafe(F.col("features"))
    return both.agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("mismatches"))
