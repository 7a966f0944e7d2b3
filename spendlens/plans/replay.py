"""Publishing the exports to topics and replaying them through the streams.

Publishing is a batch write by the executors: every line becomes one JSON
message, customers (keyed by id) strictly before transactions (keyed by
transaction id), because the second write starts only after the first has
committed.  The replay job then runs the three running reports on the
transaction topic it has just written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.messages import customer_messages, transaction_messages
from spendlens.operators.prepare import typed_customers
from spendlens.schemas import TRANSACTION_TOPIC
from spendlens.sources.topics import TopicLog
from spendlens.streaming import jobs as stream_jobs
from spendlens.streaming import reports as stream_reports
from spendlens.streaming.runner import AVAILABLE_NOW, StreamFailure, Trigger, await_all, start_snapshot


def publish_tables(customer_rows: DataFrame, transaction_rows: DataFrame, log: TopicLog) -> DataFrame:
    """Publish every customer line, then every transaction line; return the
    published messages (topic, key, value) as a lazy frame."""
    customers = customer_messages(customer_rows)
    transactions = transaction_messages(transaction_rows, TRANSACTION_TOPIC, keyed=True)
    log.publish(customers)
    log.publish(transactions)
    return customers.unionByName(transactions)


def publish_unkeyed(transaction_rows: DataFrame, log: TopicLog, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    """Publish every transaction line unkeyed, as the live feed does."""
    messages = transaction_messages(transaction_rows, topic, keyed=False)
    log.publish(messages)
    return messages


DECODED_MESSAGES = (
    "partition int, offset bigint, timestamp timestamp, transaction_id string, customer_id string, "
    "amount double, date string, category string, city string"
)


def _wait_for_table(spark: SparkSession, path: str, ingest, timeout_s: float | None) -> None:
    """Wait until the ingest query has committed its first rows at ``path``."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while True:
        try:
            spark.read.parquet(path).schema
            return
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        if ingest.exception() is not None:
            raise StreamFailure(f"query {ingest.name} failed: {ingest.exception()}")
        if not ingest.isActive:
            return
        if deadline is not None and time.monotonic() > deadline:
            raise StreamFailure(f"no decoded messages after {timeout_s} s")
        time.sleep(0.5)


def start_streaming_reports(spark: SparkSession, log: TopicLog, customers: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW, max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> dict:
    """Start the three running reports on the transaction topic: category
    metrics, city spend (both unjoined) and the top customers (joined to the
    fixed customer table).

    The topic is decoded once: an ingest query appends decoded messages to a
    table (file sink, exactly once), and the three reports stream from that
    table, reading only the columns each needs, instead of each parsing every
    JSON body.  Every query has its own checkpoint and resumes on its own.
    With an available-now trigger the ingest finishes before the reports
    start, so they see everything it wrote.
    """
    root = folder.rstrip("/")
    ingest_job = stream_jobs.StreamJob(log, f"{root}/decoded_messages", trigger, max_files_per_trigger)
    ingest = stream_jobs.start_ingest(spark, ingest_job)
    if trigger.available_now:
        await_all([ingest], timeout_s)
    else:
        _wait_for_table(spark, ingest_job.result, ingest, timeout_s)
    queries = {"ingest_transaction_stream": ingest}
    try:
        decoded = spark.readStream.schema(DECODED_MESSAGES).parquet(ingest_job.result)
        if max_files_per_trigger:
            decoded = spark.readStream.schema(DECODED_MESSAGES).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(ingest_job.result)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return queries
        raise

    def out(name):
        return f"{root}/{name}/result", f"{root}/{name}/checkpoint/query"

    lines = stream_jobs.static_side(stream_reports.customer_lines(customers, "name", "state"))
    plans = {
        "stream_category_metrics": stream_reports.category_metrics_decoded(decoded),
        "stream_city_spend": stream_reports.city_spend_decoded(decoded),
        "stream_top_customers": stream_reports.top_customers_decoded(decoded, lines),
    }
    for name, df in plans.items():
        result, checkpoint = out(name)
        queries[name] = start_snapshot(df, result, checkpoint, name, trigger)
    return queries


REPORTS = ("stream_category_metrics", "stream_city_spend", "stream_top_customers")


def run_streaming_reports(spark: SparkSession, log: TopicLog, customers: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW, timeout_s: float | None = None, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the three running reports until they end (or fail, which stops
    all of them); returns the result folder of each."""
    queries = start_streaming_reports(spark, log, customers, folder, trigger, max_files_per_trigger, timeout_s)
    await_all(list(queries.values()), timeout_s)
    return {name: f"{folder.rstrip('/')}/{name}/result" for name in REPORTS}


def replay_and_report(spark: SparkSession, customer_rows: DataFrame, transaction_rows: DataFrame, folder: str, timeout_s: float | None = None) -> dict[str, str]:
    """Publish both exports to a log in ``folder``, then run the three
    running reports over its transaction topic."""
    log = TopicLog(path=f"{folder.rstrip('/')}/log")
    publish_tables(customer_rows, transaction_rows, log)
    return run_streaming_reports(spark, log, typed_customers(customer_rows), f"{folder.rstrip('/')}/reports", AVAILABLE_NOW, timeout_s)


def report_status(spark: SparkSession, results: dict[str, str]) -> DataFrame:
    """One row per running report: its name and the rows in its latest result."""
    from spendlens.sources.storage import read_snapshot

    parts = []
    for name, path in results.items():
        snap = read_snapshot(spark, path)
        if snap is None:
            parts.append(spark.createDataFrame([(name, 0)], "report string, result_rows bigint"))
        else:
            parts.append(snap.agg(F.count(F.lit(1)).alias("result_rows")).select(F.lit(name).alias("report"), "result_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
