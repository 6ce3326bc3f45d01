"""Forecast the storage reclaimed by purging expired rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.times import hour_start
from knotwork.plans.frames import union_all

CHAT_STORE = "chat"
CACHE_STORE_PREFIX = "cache:"


def forecast_expirations(chat_turns: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Count the rows and text bytes expiring per store and UTC hour, with running totals through that hour."""
    chat = chat_turns.select(F.lit(CHAT_STORE), "expires_at", "content")
    caches = cache_entries.select(
        F.concat(F.lit(CACHE_STORE_PREFIX), "cache_name"), "expires_at", "value"
    )
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    hourly = (
        union_all(df.toDF("store_name", "expires_at", "text") for df in (chat, caches))
        .filter(F.col("expires_at").isNotNull())
        .groupBy("store_name", hour_start(F.col("expires_at")).alias("hour_start"))
        .agg(F.count("*").alias("row_count"), F.sum(size_bytes).alias("byte_count"))
    )
    window = Window.partitionBy("store_name").orderBy("hour_start")
    return hourly.withColumns(
        {
            "cumulative_rows": F.sum("row_count").over(window),
            "cumulative_bytes": F.sum("byte_count").over(window),
        }
    )
