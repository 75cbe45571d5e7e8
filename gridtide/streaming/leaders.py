"""A live leaderboard of the cities using the most power in each minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gridtide.functions.clock import MINUTE, period_start
from gridtide.operators.ordered import top_per_group
from gridtide.schemas import DOUBLE, INT, LONG, TIMESTAMP, build_schema
from gridtide.sources.messages import filter_accepted_messages, decode_messages
from gridtide.streaming.job import StreamJob

_PARTIAL_SUMS = build_schema(minute_start=TIMESTAMP, city_id=LONG, power=DOUBLE)
_LEADERBOARD = build_schema(
    minute_start=TIMESTAMP, position=INT, city_id=LONG, power=DOUBLE
)


class MinuteLeaderboard(StreamJob):
    """Ranks the ``top_n`` cities by power in each minute, breaking ties by the lower city ID.

    A late or negative value can move any city into the top N, so sums are kept for all cities,
    and a minute is re-ranked whenever a batch adds to it.
    """

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 10):
        super().__init__(spark, folder)
        self.places = top_n
        self.partial_sums = self.table(
            "partial_sums", _PARTIAL_SUMS, time="minute_start"
        )
        self.board = self.table(
            "board",
            _LEADERBOARD,
            keys=["minute_start", "position"],
            time="minute_start",
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Append the batch's partial sums and upsert the leaderboard for each affected minute."""
        batch_sums = (
            filter_accepted_messages(decode_messages(batch_df))
            .groupBy(period_start("msg_time", MINUTE).alias("minute_start"), "city_id")
            .agg(F.sum("power_diff").alias("power"))
        )
        commit = self.partial_sums.append(batch_sums, label)
        if commit is None:
            return
        affected_minutes = (
            self.partial_sums.scan([commit]).select("minute_start").distinct()
        )
        totals = (
            self.partial_sums.read(commit.span)
            .join(affected_minutes, "minute_start", "left_semi")
            .groupBy("minute_start", "city_id")
            .agg(F.sum("power").alias("power"))
        )
        leaders = top_per_group(
            totals, ["minute_start"], [desc("power"), "city_id"], self.places
        )
        self.board.append(leaders, label)
