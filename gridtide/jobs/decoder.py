"""Decode a stored topic into tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridtide.schemas import ATTRIBUTES
from gridtide.sources.messages import split_messages
from gridtide.storage.table import publish


def decode_topic(messages: DataFrame, folder: str) -> DataFrame:
    """Write typed ``readings`` and ``rejected`` messages, and return both with their status."""
    with split_messages(messages) as (accepted, rejected):
        accepted = publish(accepted, f"{folder}/readings").withColumn(
            "status", lit("ok")
        )
        rejected = publish(rejected, f"{folder}/rejected")
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "msg_offset", "msg_time", "status", "city_id", *ATTRIBUTES, "power_diff"
    )
