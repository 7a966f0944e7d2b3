"""Running reports on transactions joined to the customers of their time.

Customers are kept current from their own topic. A transaction meets the
latest message of its customer that is not younger than itself or, if there is
none, the earliest one. So a customer message can change the customer of
transactions that were reported before, and both reports are then corrected.

A job keeps what it has read of both topics (narrow rows, one folder a batch)
and the sums per customer version and month. A batch adds its own transactions
to the sums; for customers with new messages it also takes the earlier
transactions out and adds them again with their new versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.parsing import age_band, double_cents, strict_date
from spendlens.operators.history import successive_runs
from spendlens.operators.joins import skew_safe_join
from spendlens.operators.messages import decoded_customers, decoded_transactions
from spendlens.schemas import CUSTOMER_TOPIC, TRANSACTION_TOPIC
from spendlens.sources.storage import read_batches, read_version, write_batch, write_snapshot
from spendlens.streaming.jobs import StreamJob
from spendlens.streaming.runner import start_foreach

ID = "customer_id"
SEGMENT = ["year", "month", "state", "age_band"]
_GROUP = [ID, "name", *SEGMENT]
_MONEY = "decimal(38,2)"
_PURCHASES = f"{ID} string, at timestamp, year int, month int, cents {_MONEY}"
_VERSIONS = f"{ID} string, at struct<timestamp:timestamp,partition:int,offset:bigint>, fields struct<name:string,state:string,age_band:string>, n bigint"


def _named(decoded: DataFrame) -> DataFrame:
    return decoded.where(f"is_object and {ID} <> ''")


def purchases(log: DataFrame) -> DataFrame:
    """Transaction messages of a customer: when they came, their month and amount."""
    day = strict_date("date")
    found = _named(decoded_transactions(log, ["timestamp"], with_object_flag=True))
    return found.select(
        ID,
        F.col("timestamp").alias("at"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        double_cents("amount").cast(_MONEY).alias("cents"),
    )


def versions(log: DataFrame) -> DataFrame:
    """Customer messages: what the reports need of them, and their place in time."""
    position = ["timestamp", "partition", "offset"]
    return _named(decoded_customers(log, position, with_object_flag=True)).select(
        ID,
        F.struct(*position).alias("at"),
        F.struct("name", "state", age_band("age").alias("age_band")).alias("fields"),
        F.lit(1).cast("long").alias("n"),
    )


def purchase_sums(bought: DataFrame, known: DataFrame) -> DataFrame:
    """Number, number with an amount, and cents of purchases per customer version and month.

    Customers with very many purchases are spread over tasks, and so are those
    with very many messages, whose equal ones are joined up by day first.
    """
    by_day = successive_runs(known.withColumn("day", F.to_date("at.timestamp")), ID, "day")
    in_order = Window.partitionBy(ID).orderBy("at")
    spans = successive_runs(by_day.drop("_run"), ID).select(
        ID,
        "fields",
        F.when(F.row_number().over(in_order) > 1, F.col("at.timestamp")).alias("since"),
        F.lead("at.timestamp").over(in_order).alias("until"),
    )
    met = skew_safe_join(bought, spans, ID).where("(since is null or at >= since) and (until is null or at < until)")
    return met.groupBy(ID, "fields.name", "year", "month", "fields.state", "fields.age_band").agg(
        F.count("*").alias("n"), F.count("cents").alias("priced"), F.coalesce(F.sum("cents"), F.lit(0)).cast(_MONEY).alias("cents")
    )


def _add(parts: list[DataFrame]) -> DataFrame:
    total = reduce(DataFrame.unionByName, parts).groupBy(*_GROUP)
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in (("n", "long"), ("priced", "long"), ("cents", _MONEY))]
    return total.agg(*sums).where("n <> 0")


def _amount() -> Column:
    return F.when(F.sum("priced") > 0, F.sum("cents").cast("double")).alias("total_amount")


def segment_report(sums: DataFrame) -> DataFrame:
    """Transactions and spend per month, state and age band."""
    return sums.groupBy(*SEGMENT).agg(F.sum("n").cast("long").alias("transaction_count"), _amount())


def top_customers(sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest spend, by the name and state of their purchases."""
    order = [F.desc_nulls_last("total_amount"), *(F.asc_nulls_last(c) for c in (ID, "name", "state"))]
    return sums.groupBy(ID, "name", "state").agg(_amount()).orderBy(*order).limit(k)


def top_customers_path(job: StreamJob) -> str:
    return f"{job.folder}/top_customers"


def start_current_customer_reports(spark: SparkSession, job: StreamJob, k: int = 10) -> StreamingQuery:
    """Keep the segment report (``job.result``) and the top ``k`` customers current.

    Each batch publishes both reports whole, as the next version of a snapshot.
    Its own rows go to folders named after it, so a batch that is run again
    after a failure replaces them and counts nothing twice.
    """

    def stored(name: str, schema: str, condition: str) -> DataFrame:
        return read_batches(spark, f"{job.folder}/{name}", schema).where(condition).drop("batch")

    def update(batch: DataFrame, batch_id: int) -> None:
        # Each of the two decodes messages of its own topic, so caching the batch would save little.
        for name, found in (("purchases", purchases(batch)), ("versions", versions(batch))):
            write_batch(found, f"{job.folder}/{name}", batch_id)
        now, earlier = f"batch = {batch_id}", f"batch < {batch_id}"
        known = stored("versions", _VERSIONS, f"batch <= {batch_id}")
        parts = [purchase_sums(stored("purchases", _PURCHASES, now), known)]
        changed = stored("versions", _VERSIONS, now).select(ID).distinct()
        if batch_id > 0 and not changed.isEmpty():
            again = stored("purchases", _PURCHASES, earlier).join(changed, ID, "left_semi")
            parts.append(purchase_sums(again, known.join(changed, ID, "left_semi")))
            before = purchase_sums(again, stored("versions", _VERSIONS, earlier).join(changed, ID, "left_semi"))
            parts.append(before.withColumns({name: -F.col(name) for name in ("n", "priced", "cents")}))
        previous = read_version(spark, f"{job.folder}/sums", batch_id - 1)
        write_snapshot(_add(parts if previous is None else [previous, *parts]), f"{job.folder}/sums", batch_id)
        sums = read_version(spark, f"{job.folder}/sums", batch_id)
        write_snapshot(segment_report(sums), job.result, batch_id)
        write_snapshot(top_customers(sums, k), top_customers_path(job), batch_id)

    stream = job.stream(spark, topics=[TRANSACTION_TOPIC, CUSTOMER_TOPIC])
    return start_foreach(stream, update, job.checkpoint(), "stream_customer_enrichment", job.trigger)
