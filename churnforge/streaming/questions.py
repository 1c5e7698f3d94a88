"""Streaming query over the assistant's question feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.instants import utc_hour
from churnforge.operators.duplicates import drop_resent
from churnforge.reports.assistant import intent
from churnforge.runtime.scratch import cached
from churnforge.streaming.live_table import LiveTable
from churnforge.streaming.runner import Streams

_HOURLY_GROUP_KEYS = ("hour_start", "intent")


def count_intents(questions: DataFrame, streams: Streams) -> LiveTable:
    """Maintain hourly question and distinct user counts per intent.

    Streaming aggregations do not support exact distinct counts, so questions are first counted per user, which also
    mitigates skew from heavily shared logins. Each micro-batch then recounts the users in the affected hours.
    """
    user_counts_df = (
        questions.withColumns(
            {"hour_start": utc_hour(F.col("asked_at")), "intent": intent()}
        )
        .select("question_id", *_HOURLY_GROUP_KEYS, "username")
        .transform(drop_resent, "question_id")
        .groupBy(*_HOURLY_GROUP_KEYS, "username")
        .agg(F.count("*").alias("questions"))
    )
    users_table = LiveTable(
        streams.spark,
        streams.path("hourly_askers"),
        ["hour_seconds", "intent", "username"],
    )
    hourly_table = LiveTable(
        streams.spark, streams.path("hourly_intents"), _HOURLY_GROUP_KEYS
    )

    def refresh_counts(df: DataFrame, batch_id: int) -> None:
        # Use epoch seconds: Parquet predicate pushdown works on integers, but not on timestamps as Spark stores them.
        with cached(
            df.withColumn("hour_seconds", F.unix_seconds("hour_start"))
        ) as keyed_df:
            users_table.upsert(keyed_df, batch_id)
            grouped = users_table.read_touched(keyed_df).groupBy(*_HOURLY_GROUP_KEYS)
        hourly_table.upsert(
            grouped.agg(
                F.sum("questions").alias("questions"),
                F.count("username").alias("askers"),
            ),
            batch_id,
        )

    streams.on_change("hourly_intents", user_counts_df, refresh_counts)
    return hourly_table
