"""Topic monitoring over message envelopes: counts, offsets and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.json_codec import body_text
from spendlens.functions.parsing import utc_hour_start


def partition_offsets(log: DataFrame) -> DataFrame:
    """Per (topic, partition): message count and smallest and largest offset."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def topic_message_counts(log: DataFrame) -> DataFrame:
    """Per topic: partitions seen, messages, and the offset span a broker
    would report (sum over partitions of largest - smallest + 1)."""
    return (
        partition_offsets(log)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("partition_count"),
            F.sum("message_count").cast("long").alias("message_count"),
            F.sum(F.col("max_offset") - F.col("min_offset") + 1).cast("long").alias("offset_span"),
        )
    )


def topic_list(log: DataFrame) -> DataFrame:
    """Distinct topics holding at least one message."""
    return log.select("topic").where(F.col("topic").isNotNull()).distinct()


def topic_monitoring(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts for every topic in the catalog or the log, zero when empty.

    partition_count comes from the catalog (null for topics it does not
    list).  Catalog rows and per-partition counts are combined by one
    aggregate on the topic rather than a join.
    """
    per_partition = partition_offsets(log).select(
        "topic",
        F.lit(None).cast("int").alias("partitions"),
        F.col("message_count").cast("long").alias("messages"),
        (F.col("max_offset") - F.col("min_offset") + 1).cast("long").alias("span"),
    )
    known = catalog.select(
        "topic",
        F.col("partitions").cast("int").alias("partitions"),
        F.lit(None).cast("long").alias("messages"),
        F.lit(None).cast("long").alias("span"),
    )
    combined = per_partition.unionByName(known).groupBy("topic").agg(
        F.max("partitions").alias("partition_count"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("message_count"),
        F.coalesce(F.sum("span"), F.lit(0)).cast("long").alias("offset_span"),
    )
    return combined.withColumn("observed_at", F.current_timestamp())


def latest_messages(log: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` messages of each topic, ranked by timestamp, then
    partition, then offset, all descending.

    Filtering a row number against a constant lets Spark keep only the top
    ``n`` rows per topic in every task before the shuffle.  The window leaves
    each topic in one partition, so sorting within partitions lists every
    topic oldest first without another shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("topic").orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc())
    ranked = log.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "partition",
        "offset",
        "timestamp",
        body_text("key").alias("key"),
        body_text("value").alias("value"),
    ).sortWithinPartitions("topic", F.col("rank").desc())


def topic_hourly_volume(log: DataFrame) -> DataFrame:
    """Messages and body bytes per topic per UTC clock hour (batch form)."""
    return log.groupBy("topic", utc_hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
