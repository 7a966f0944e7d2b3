"""Running reports over the transaction topic as streaming DataFrames.

Each function takes a stream of message envelopes (or any frame of them) and
returns the transformed frame; they also run on a batch frame, which is how
tests compare a stream with the same report computed at once.  Aggregates
are running totals over all messages seen, re-emitted whole (complete mode):
republished copies and late messages all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import double_cents, strict_date, utc_date
from spendlens.operators.joins import key_multiplicity, skew_safe_join
from spendlens.operators.messages import decoded_transactions

_META = ["partition", "offset", "timestamp"]
KEY = "customer_id"


def with_cents(decoded: DataFrame) -> DataFrame:
    """Add the decoded amount in exact cents (null for null, NaN or infinite)."""
    return decoded.withColumn("cents", double_cents("amount"))


def category_metrics(log: DataFrame) -> DataFrame:
    """Running mean, total and count per category; not joined to customers.

    Broken bodies decode to a null category and count there.
    """
    return category_metrics_decoded(decoded_transactions(log))


def category_metrics_decoded(decoded: DataFrame) -> DataFrame:
    """``category_metrics`` over already decoded transaction messages."""
    d = with_cents(decoded)
    agg = d.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count("cents").alias("_n"), F.sum("cents").alias("_cents")
    )
    return agg.select(
        "category",
        F.try_divide(F.col("_cents").cast("double"), F.col("_n")).alias("avg_amount"),
        F.col("_cents").cast("double").alias("total_amount"),
        "transaction_count",
    )


def city_spend(log: DataFrame) -> DataFrame:
    """Running total spend per city, largest first; not joined."""
    return city_spend_decoded(decoded_transactions(log))


def city_spend_decoded(decoded: DataFrame) -> DataFrame:
    """``city_spend`` over already decoded transaction messages."""
    d = with_cents(decoded)
    agg = d.groupBy("city").agg(F.sum("cents").cast("double").alias("total_amount"))
    return agg.orderBy(F.col("total_amount").desc_nulls_last(), F.col("city").asc_nulls_last())


def customer_lines(customers: DataFrame, *attrs: str) -> DataFrame:
    """Customer lines counted per (id, attrs): the static side of the joined
    running reports, ``attrs`` being the customer fields a report groups by."""
    return key_multiplicity(customers, KEY, *attrs)


def top_customers(log: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Running top ``k`` customers by spend over messages joined to customers.

    ``lines`` is ``customer_lines(customers, "name", "state")``.  Spend is
    aggregated per customer id first (combined on the map side, so a hot
    customer is a few rows before the state shuffle) and the per-customer
    totals are then joined to the customer lines: a message meeting m lines
    of one (id, name, state) counts m times, as in the row-level join.
    """
    return top_customers_decoded(decoded_transactions(log), lines, k)


def top_customers_decoded(decoded: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """``top_customers`` over already decoded transaction messages."""
    d = with_cents(decoded).where(F.col(KEY).isNotNull())
    per_customer = d.groupBy(KEY).agg(F.sum("cents").alias("_cents"))
    joined = per_customer.join(lines, KEY, "inner").select(
        KEY, "name", "state", (F.col("_cents") * F.col("_lines")).cast("double").alias("total_amount")
    )
    order = [F.col("total_amount").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (KEY, "name", "state")]
    return joined.orderBy(*order).limit(k)


def monthly_segments(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Running count and spend per year, month, state and age band of
    messages joined to customers.  ``lines`` is
    ``customer_lines(customers, "state", "age_band")``."""
    d = with_cents(decoded_transactions(log)).where(F.col(KEY).isNotNull())
    day = strict_date("date")
    d = d.select(KEY, "cents", F.year(day).alias("year"), F.month(day).alias("month"))
    joined = d.join(lines, KEY, "inner")
    return joined.groupBy("year", "month", "state", "age_band").agg(
        F.sum("_lines").cast("long").alias("transaction_count"),
        F.sum(F.col("cents") * F.col("_lines")).cast("double").alias("total_amount"),
    )


def monthly_segments_aggregated_first(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly segment counts and exact cents of a batch of messages, summed
    per (customer, month) before joining the customer lines; for batch frames
    (one micro-batch)."""
    d = with_cents(decoded_transactions(log)).where(F.col(KEY).isNotNull())
    day = strict_date("date")
    partial = d.groupBy(KEY, F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cents").alias("_cents")
    )
    joined = partial.join(lines, KEY, "inner")
    return joined.groupBy("year", "month", "state", "age_band").agg(
        F.sum(F.col("_n") * F.col("_lines")).cast("long").alias("transaction_count"),
        F.sum(F.col("_cents") * F.col("_lines")).cast("decimal(38,2)").alias("cents"),
    )


ENRICHED_STREAM_COLUMNS = [
    "partition",
    "offset",
    "transaction_id",
    "customer_id",
    "amount",
    "date",
    "category",
    "city",
    "name",
    "age",
    "email",
    "state",
    "age_band",
]


def _join(facts: DataFrame, dim: DataFrame, key: str, how: str, salted: bool) -> DataFrame:
    # Salting needs actions of its own, so it is only for batch frames (a
    # micro-batch inside foreachBatch), never for a streaming plan.
    return skew_safe_join(facts, dim, key, how) if salted else facts.join(dim, key, how)


def decoded_for_join(log: DataFrame) -> DataFrame:
    """Transaction messages decoded, with partition, offset and ``is_object``;
    messages that are so decoded already are returned as they are."""
    if "is_object" in log.columns:
        return log
    return decoded_transactions(log, keep=["partition", "offset"], with_object_flag=True)


def enriched_messages(log: DataFrame, customers: DataFrame, salted: bool = False) -> DataFrame:
    """Each message joined to every customer line of its id (row level).

    ``salted`` spreads hot customer ids over several tasks; it applies to a
    batch frame such as one micro-batch.
    """
    d = decoded_for_join(log).where(F.col(KEY).isNotNull())
    dim = customers.where(F.col(KEY).isNotNull()).select(KEY, "name", "age", "email", "state", "age_band")
    return _join(d, dim, KEY, "inner", salted).select(*ENRICHED_STREAM_COLUMNS)


def high_value_messages(log: DataFrame, customers: DataFrame, threshold: float = 500, salted: bool = False) -> DataFrame:
    """Joined messages whose amount is strictly above ``threshold``."""
    d = decoded_for_join(log)
    d = d.where(F.col(KEY).isNotNull() & (F.col("amount") > F.lit(threshold)) & ~F.isnan("amount"))
    dim = customers.where(F.col(KEY).isNotNull()).select(KEY, "name", "state")
    return _join(d, dim, KEY, "inner", salted).select(
        "partition", "offset", "transaction_id", KEY, "name", "state", "amount", "date", "category", "city"
    )


def orphan_messages(log: DataFrame, known_ids: DataFrame, salted: bool = False) -> DataFrame:
    """Decoded messages (JSON objects only) whose customer id is null, empty
    or unknown.  ``known_ids`` holds the distinct customer ids."""
    d = decoded_for_join(log).where("is_object")
    d = d.withColumn("_match", F.nullif(F.col(KEY), F.lit("")))
    known = known_ids.select(F.col(KEY).alias("_match"))
    columns = ["partition", "offset", "transaction_id", KEY, "amount"]
    # Messages without an id need no join, which would bring them into one task.
    orphans = _join(d.where(F.col("_match").isNotNull()), known, "_match", "left_anti", salted)
    return orphans.select(columns).unionByName(d.where(F.col("_match").isNull()).select(columns))


def decoded_with_position(log: DataFrame, *keep: str) -> DataFrame:
    """Every transaction message decoded, with its partition, offset and
    timestamp, and the columns of ``log`` named in ``keep``."""
    return decoded_transactions(log, keep=[*_META, *keep]).select(
        "partition", "offset", "timestamp", "transaction_id", "customer_id", "amount", "date", "category", "city", *keep
    )


def hourly_volume(log: DataFrame) -> DataFrame:
    """Running message count and body bytes per topic and UTC hour.

    A tumbling event-time window on the broker timestamp, without a
    watermark, so no message is ever dropped as late.
    """
    agg = log.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
    return agg.select("topic", F.col("w.start").alias("hour_start"), "message_count", "value_bytes")


def _dated(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    d = with_cents(decoded_transactions(log, keep))
    return d.withColumn("day", strict_date("date")).where(F.col("day").isNotNull())


def daily_category_spend(log: DataFrame) -> DataFrame:
    """Running count and spend per transaction day and category; late and
    future-dated messages count in their own day (no watermark)."""
    return _dated(log).groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("cents").cast("double").alias("total_amount")
    )


def watermarked_daily_spend(log: DataFrame, lateness: str = "31 days", ahead_days: int = 3) -> DataFrame:
    """Count and spend per transaction day and category, emitted once a day
    is final: when the largest date seen passes the day's end by
    ``lateness``.  Messages for a day already final are dropped, and so are
    those dated more than ``ahead_days`` after their arrival: one of them
    would make all earlier days final at once."""
    arrived = F.date_add(utc_date(F.col("timestamp")), ahead_days)
    d = _dated(log, ["timestamp"]).where(F.col("day") <= arrived).withColumn("event_time", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400))
    agg = (
        d.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("cents").cast("double").alias("total_amount"))
    )
    return agg.select(utc_date(F.col("w.start")).alias("day"), "category", "transaction_count", "total_amount")
