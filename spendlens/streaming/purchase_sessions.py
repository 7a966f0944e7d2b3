"""Purchase sessions per customer, corrected as late messages arrive.

A customer's purchases belong to one session as long as each is at most
``gap_days`` after the one before. A late purchase can extend a session or join
two, and an earlier copy of a transaction can replace the one that counted, so
no session is ever final. Each batch computes the sessions of the customers
that its messages touch anew, from all purchases of theirs, and publishes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.parsing import double_cents, strict_date
from spendlens.operators.messages import decoded_transactions
from spendlens.sources.storage import read_batches, write_batch
from spendlens.streaming.jobs import StreamJob
from spendlens.streaming.runner import start_foreach

ID = "customer_id"
_MONEY = "decimal(38,2)"
_COPIES = (
    f"transaction_id string, {ID} string, copy struct<timestamp:timestamp,partition:int,offset:bigint,"
    f"{ID}:string,day:date,cents:{_MONEY}>"
)
SESSIONS = f"{ID} string, first_date date, last_date date, purchase_count bigint, total_amount double"


def copies(log: DataFrame) -> DataFrame:
    """Every copy of every transaction, ordered by when it came."""
    found = decoded_transactions(log, ["timestamp", "partition", "offset"]).where("transaction_id is not null")
    found = found.withColumns({"day": strict_date("date"), "cents": double_cents("amount").cast(_MONEY)})
    return found.select("transaction_id", ID, F.struct("timestamp", "partition", "offset", ID, "day", "cents").alias("copy"))


def sessions(found: DataFrame, gap_days: int = 7) -> DataFrame:
    """Sessions of the transactions in ``found``, the first copy of each counting.

    Purchases are added up by day first, so a customer with very many of them
    is only as many rows as days.
    """
    first = found.groupBy("transaction_id").agg(F.min("copy").alias("copy")).select("copy.*")
    days = first.where(f"{ID} <> '' and day is not null").groupBy(ID, "day").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))
    by_day = Window.partitionBy(ID).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True)).cast("int")
    numbered = days.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_day))
    return numbered.groupBy(ID, "session").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("n").cast("long").alias("purchase_count"),
        F.sum("cents").cast("double").alias("total_amount"),
    ).drop("session")


def current_sessions(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The sessions as the job has last published them for each customer."""
    published = read_batches(spark, job.result, SESSIONS)
    latest = published.groupBy(ID).agg(F.max("batch").alias("batch"))
    return published.join(latest, [ID, "batch"], "left_semi").where("first_date is not null").drop("batch")


def start_purchase_sessions(spark: SparkSession, job: StreamJob, gap_days: int = 7) -> StreamingQuery:
    """Publish new and corrected sessions after every batch.

    A batch publishes all sessions of each customer that it touches; a customer
    left without any gets one row of nulls.
    """
    path = f"{job.folder}/copies"

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(copies(batch), path, batch_id)
        known = read_batches(spark, path, _COPIES).where(F.col("batch") <= batch_id)
        new = known.where(F.col("batch") == batch_id)
        # An earlier copy can take a transaction from the customer it was counted for.
        touched = known.join(new.select("transaction_id"), "transaction_id", "left_semi").where(f"{ID} <> ''").select(ID).distinct()
        theirs = known.join(touched, ID, "left_semi").select("transaction_id")
        found = sessions(known.join(theirs, "transaction_id", "left_semi"), gap_days)
        write_batch(touched.join(found, ID, "left"), job.result, batch_id)

    return start_foreach(job.stream(spark), update, job.checkpoint(), "purchase_sessions", job.trigger)
