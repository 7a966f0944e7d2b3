"""Versions of one id over its lines or messages, and customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import amount_cents, strict_date, utc_date
from spendlens.operators.messages import decoded_customers, decoded_transactions

_CUSTOMER_FIELDS = {"name": "nome", "age": "idade", "email": "email", "state": "estado"}


def customer_version_conflicts(customer_rows: DataFrame) -> DataFrame:
    """Fields on which the export lines of one customer id disagree, with each
    of their values and the number of lines that have it."""
    fields = [F.struct(F.lit(name).alias("field"), F.col(source).alias("value")) for name, source in _CUSTOMER_FIELDS.items()]
    lines = customer_rows.where("id_cliente <> ''").select(F.col("id_cliente").alias("customer_id"), F.inline(F.array(*fields)))
    values = lines.groupBy("customer_id", "field", "value").agg(F.count("*").alias("line_count"))
    different = F.count("*").over(Window.partitionBy("customer_id", "field"))
    return values.withColumn("_different", different).where("_different > 1").drop("_different")


def transaction_amount_changes(log: DataFrame) -> DataFrame:
    """Amounts of transaction ids that were published with more than one, in
    the order in which they first appeared; the first is the one that
    deduplicated reports keep."""
    messages = decoded_transactions(log, ["timestamp", "partition", "offset"], with_object_flag=True)
    amounts = (
        messages.where("is_object and transaction_id is not null")
        .groupBy("transaction_id", "amount")
        .agg(F.count("*").alias("message_count"), F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))
    )
    own = Window.partitionBy("transaction_id")
    return (
        amounts.withColumn("position", F.row_number().over(own.orderBy("_first")))
        .withColumn("_amounts", F.count("*").over(own))
        .where("_amounts > 1")
        .select(
            "transaction_id", "position", "amount", "message_count",
            F.col("_first.timestamp").alias("first_timestamp"), (F.col("position") == 1).alias("kept"),
        )
    )


def customer_retention(transaction_rows: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many bought again
    in each later month, and for how much."""
    dated = transaction_rows.where("id_cliente <> ''").select(
        "id_cliente", F.trunc(strict_date("data"), "month").alias("month"), amount_cents("valor").alias("cents")
    )
    months = dated.where("month is not null").groupBy("id_cliente", "month").agg(F.sum("cents").alias("cents"))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("id_cliente")))
    number = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = cohorts.groupBy("cohort_month", number.cast("int").alias("month_number")).agg(
        F.count("*").alias("active_customers"), F.sum("cents").cast("double").alias("total_amount")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "month_number", size.alias("cohort_size"), "active_customers", "total_amount")


def successive_runs(messages: DataFrame, *by: str) -> DataFrame:
    """Successive messages of a group with equal ``fields``, each run as one row."""
    in_order = Window.partitionBy(*by).orderBy("at")
    starts = (~F.col("fields").eqNullSafe(F.lag("fields").over(in_order))).cast("int")
    numbered = messages.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order))
    return numbered.groupBy(*by, "_run").agg(
        F.min("at").alias("at"), F.any_value("fields").alias("fields"), F.sum("n").alias("n")
    )


def customer_history(log: DataFrame) -> DataFrame:
    """Versions of every customer id on the customer topic, and when each was
    current.

    Runs of equal messages are first found per id and day and then joined up
    per id, so an id with many messages is spread over tasks.
    """
    position = ["timestamp", "partition", "offset"]
    decoded = decoded_customers(log, position, with_object_flag=True).where("is_object and customer_id is not null")
    messages = decoded.select(
        "customer_id",
        utc_date("timestamp").alias("day"),
        F.struct(*position).alias("at"),
        F.struct("name", "age", "email", "state").alias("fields"),
        F.lit(1).cast("long").alias("n"),
    )
    versions = successive_runs(successive_runs(messages, "customer_id", "day").drop("_run"), "customer_id")
    in_order = Window.partitionBy("customer_id").orderBy("at")
    return versions.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        "fields.*",
        F.col("at.timestamp").alias("valid_from"),
        F.lead("at.timestamp").over(in_order).alias("valid_to"),
        F.col("n").alias("message_count"),
    )
