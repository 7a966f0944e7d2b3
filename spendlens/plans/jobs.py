"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of parquet tables: ``customer_rows`` and
``transaction_rows`` (the two CSV exports, all text), ``message_log`` (the
topic log as envelopes), ``publish_requests`` (bodies posted to the publish
route) and ``topic_catalog`` (the broker's topics).  Jobs that write keep
their outputs in a folder of their own under the session's
``spark.checkpoint.dir`` (see ``sources.storage``); streaming jobs resume
from their checkpoint there.  Each function returns its result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.json_codec import body_text
from spendlens.functions.parsing import amount_cents, double_cents
from spendlens.operators import approx, behaviour, enrich, history, messages, monitor, people, quality, reports, synthetic, vocabulary
from spendlens.operators.prepare import typed_customers, typed_transactions, with_calendar
from spendlens.plans import batch, replay
from spendlens.schemas import CUSTOMER_TOPIC, ENVELOPE, TRANSACTION_TOPIC
from spendlens.sources.storage import job_location, read_snapshot, run_location
from spendlens.sources.tables import read_csv_export, read_table, write_csv_export
from spendlens.sources.topics import TopicLog
from spendlens.streaming import current_customers
from spendlens.streaming import jobs as stream_jobs
from spendlens.streaming import purchase_sessions as sessions
from spendlens.streaming import reports as stream_reports
from spendlens.streaming.runner import await_all

CUSTOMERS = "customer_rows"
TRANSACTIONS = "transaction_rows"
LOG = "message_log"
REQUESTS = "publish_requests"
CATALOG = "topic_catalog"


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export typed, with age bands: the customer side of joins."""
    return typed_customers(read_table(spark, tables_dir, CUSTOMERS))


_customers = customer_dimension


def _transactions(spark, tables_dir):
    return typed_transactions(read_table(spark, tables_dir, TRANSACTIONS))


def _log(spark, tables_dir):
    return TopicLog.table(tables_dir, LOG).read(spark)


# --- loading and validation -------------------------------------------------


def load_customers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer table; fails naming id_cliente when an id repeats."""
    out = job_location(spark, "load_customers_csv", tables_dir) + "/customers"
    return batch.load_customers(read_table(spark, tables_dir, CUSTOMERS), out)


def load_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction table; fails naming data when a date is invalid."""
    out = job_location(spark, "load_transactions_csv", tables_dir) + "/transactions"
    return batch.load_transactions(read_table(spark, tables_dir, TRANSACTIONS), out)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validation_report(read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS))


def batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, write the four reports, return the monthly segments."""
    out = job_location(spark, "batch_reports", tables_dir)
    written = batch.run_batch_reports(read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS), out)
    return written["monthly_segments"].orderBy(*reports.segment_order())


def batch_reports_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both exports, write them as CSV files and run the batch job from
    these; return the monthly segments."""
    out = run_location(spark, "batch_reports_from_csv", tables_dir)
    written = batch.clean_and_report(read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS), out)
    return written["monthly_segments"].orderBy(*reports.segment_order())


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, tables_dir, CUSTOMERS), "id_cliente", "customer_id")


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, tables_dir, TRANSACTIONS), "id_transacao", "transaction_id", blank_is_null=False)


def invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_dates(read_table(spark, tables_dir, TRANSACTIONS))


PROFILED_TABLES = (CUSTOMERS, TRANSACTIONS, LOG, REQUESTS)


def table_profile(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Profiles of the given tables (by default the four input tables)."""
    frames = [quality.table_profile(read_table(spark, tables_dir, t), t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transaction lines as CSV and return them read back."""
    path = job_location(spark, "export_transactions_csv", tables_dir) + "/csv"
    write_csv_export(read_table(spark, tables_dir, TRANSACTIONS), path)
    return read_csv_export(spark, path)


# --- joined rows and batch reports -----------------------------------------


def enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enriched_transactions(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_calendar(_transactions(spark, tables_dir)).select("transaction_id", "date", "year", "month")


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("customer_id", "age", "age_band")


def high_value_transactions(spark: SparkSession, tables_dir: str, threshold: float = 500) -> DataFrame:
    return enrich.high_value_transactions(_transactions(spark, tables_dir), _customers(spark, tables_dir), threshold)


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.orphan_transactions(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_metrics(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def city_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_spend(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.top_cities(_transactions(spark, tables_dir), _customers(spark, tables_dir), n)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers(_transactions(spark, tables_dir), _customers(spark, tables_dir), k)


def monthly_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_segments(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def enriched_view_sql(spark: SparkSession, tables_dir: str, sql: str = enrich.MONTHLY_SEGMENTS_SQL) -> DataFrame:
    enriched = enrich.enriched_transactions(_transactions(spark, tables_dir), _customers(spark, tables_dir))
    return enrich.enriched_view_sql(spark, enriched, sql)


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spend(_transactions(spark, tables_dir))


def orphan_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_spend_by_category(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(read_table(spark, tables_dir, TRANSACTIONS))


# --- messages and topics ----------------------------------------------------


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decoded_transactions(_log(spark, tables_dir))


def decode_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decoded_customers(_log(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined transaction messages and return them."""
    path = job_location(spark, "malformed_messages", tables_dir) + "/quarantine"
    messages.malformed_messages(_log(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def republished_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.republished_messages(_log(spark, tables_dir))


def dedup_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.dedup_transaction_messages(_log(spark, tables_dir))


def late_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.late_transaction_messages(_log(spark, tables_dir))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.category_spellings(read_table(spark, tables_dir, TRANSACTIONS), _log(spark, tables_dir))


def topic_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.topic_message_counts(_log(spark, tables_dir))


def topic_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.topic_list(_log(spark, tables_dir))


def topic_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.topic_monitoring(_log(spark, tables_dir), read_table(spark, tables_dir, CATALOG))


def latest_messages(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return monitor.latest_messages(_log(spark, tables_dir), n)


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = messages.decoded_transactions(_log(spark, tables_dir))
    return approx.approx_quantiles(d, "category", "amount")


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: lines and spend of the export against the keyed bulk
    messages of the transaction topic."""
    rows = read_table(spark, tables_dir, TRANSACTIONS)
    csv = rows.select(F.col("categoria").alias("category"), amount_cents("valor").alias("cents"), F.lit(True).alias("_csv"))
    bulk = messages.decoded_transactions(_log(spark, tables_dir).where(F.col("key").isNotNull()))
    topic = bulk.select("category", double_cents("amount").alias("cents"), F.lit(False).alias("_csv"))
    zero = F.lit(0).cast("decimal(20,2)")
    both = csv.unionByName(topic)
    return both.groupBy("category").agg(
        F.count_if(F.col("_csv")).cast("long").alias("csv_count"),
        F.coalesce(F.sum(F.when(F.col("_csv"), F.col("cents"))), zero).cast("double").alias("csv_amount"),
        F.count_if(~F.col("_csv")).cast("long").alias("topic_count"),
        F.coalesce(F.sum(F.when(~F.col("_csv"), F.col("cents"))), zero).cast("double").alias("topic_amount"),
    )


def customer_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_version_conflicts(read_table(spark, tables_dir, CUSTOMERS))


def transaction_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.transaction_amount_changes(_log(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_retention(read_table(spark, tables_dir, TRANSACTIONS))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(_log(spark, tables_dir))


def category_moving_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.category_moving_spend(read_table(spark, tables_dir, TRANSACTIONS))


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.unusual_amounts(read_table(spark, tables_dir, TRANSACTIONS))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.linked_customers(read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS))


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.categories_bought_together(read_table(spark, tables_dir, TRANSACTIONS))


def distinct_customers_by_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each month's customers, then estimate every range of
    months from the stored summaries alone. A month that is written again
    replaces only its own."""
    path = job_location(spark, "monthly_buyers", tables_dir) + "/summaries"
    summaries = behaviour.monthly_buyers(read_table(spark, tables_dir, TRANSACTIONS))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    stored = spark.read.schema(summaries.schema).parquet(path)
    return behaviour.buyers_by_range(stored)


def category_vocabulary_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary.category_vocabulary_mapping(read_table(spark, tables_dir, TRANSACTIONS), _log(spark, tables_dir))


# --- publishing -------------------------------------------------------------


def _published(spark, folder):
    log = TopicLog(path=folder)
    return log.read(spark).select("topic", body_text("key").alias("key"), body_text("value").alias("value"))


def publish_tables_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish customers, then transactions, to a fresh log; return what was published."""
    customers = read_table(spark, tables_dir, CUSTOMERS)
    transactions = read_table(spark, tables_dir, TRANSACTIONS)
    folder = run_location(spark, "publish_tables_to_topics", tables_dir)
    replay.publish_tables(customers, transactions, TopicLog(path=folder))
    return _published(spark, folder)


def publish_unkeyed(spark: SparkSession, tables_dir: str, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    folder = run_location(spark, "publish_unkeyed", tables_dir)
    replay.publish_unkeyed(read_table(spark, tables_dir, TRANSACTIONS), TopicLog(path=folder), topic)
    return _published(spark, folder)


def publish_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the export lines that the log does not hold yet, customers
    first; return the published messages."""
    folder = run_location(spark, "publish_missing_rows", tables_dir)
    missing = messages.missing_messages(
        read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS), _log(spark, tables_dir)
    )
    missing.write.parquet(f"{folder}/missing")
    written = spark.read.schema(missing.schema).parquet(f"{folder}/missing")
    for topic in (CUSTOMER_TOPIC, TRANSACTION_TOPIC):
        TopicLog(path=f"{folder}/log").publish(written.where(F.col("topic") == topic))
    return written


def publish_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split posted bodies into key and value, publish the accepted ones to
    their topics and set the rejected ones aside; return every request."""
    folder = run_location(spark, "publish_json_documents", tables_dir)
    docs = messages.json_documents(read_table(spark, tables_dir, REQUESTS))
    docs.write.mode("overwrite").parquet(f"{folder}/requests")
    written = spark.read.parquet(f"{folder}/requests")
    TopicLog(path=f"{folder}/log").publish(written.where("accepted").select("topic", "key", "value"))
    written.where(~F.col("accepted")).select("request_id", "topic").write.mode("overwrite").parquet(f"{folder}/rejected")
    return written


# --- streaming --------------------------------------------------------------


def _stream_job(spark, tables_dir, name, *extra) -> stream_jobs.StreamJob:
    return stream_jobs.StreamJob(TopicLog.table(tables_dir, LOG), job_location(spark, name, tables_dir, *extra))


def _empty_log(spark):
    return spark.createDataFrame([], ENVELOPE)


def _snapshot(spark, path, empty: DataFrame) -> DataFrame:
    snap = read_snapshot(spark, path)
    return empty if snap is None else snap


def _appended(spark, path, empty: DataFrame) -> DataFrame:
    try:
        return stream_jobs.read_appended(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise


def stream_category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_category_metrics")
    await_all([stream_jobs.start_category_metrics(spark, job)])
    return _snapshot(spark, job.result, stream_reports.category_metrics(_empty_log(spark)))


def stream_city_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_city_spend")
    await_all([stream_jobs.start_city_spend(spark, job)])
    snap = _snapshot(spark, job.result, stream_reports.city_spend(_empty_log(spark)))
    return snap.orderBy(F.col("total_amount").desc_nulls_last(), F.col("city").asc_nulls_last())


def stream_top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_top_customers")
    customers = _customers(spark, tables_dir)
    await_all([stream_jobs.start_top_customers(spark, job, customers, k)])
    empty = stream_reports.top_customers(_empty_log(spark), stream_reports.customer_lines(customers, "name", "state"), k)
    snap = _snapshot(spark, job.result, empty)
    order = [F.col("total_amount").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ("customer_id", "name", "state")]
    return snap.orderBy(*order)


def stream_monthly_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_monthly_segments")
    customers = _customers(spark, tables_dir)
    await_all([stream_jobs.start_monthly_segments(spark, job, customers)])
    empty = stream_reports.monthly_segments(_empty_log(spark), stream_reports.customer_lines(customers, "state", "age_band"))
    return _snapshot(spark, job.result, empty)


def purchase_sessions(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    """Sessions of purchases at most ``gap_days`` apart, per customer of the transaction topic."""
    job = _stream_job(spark, tables_dir, "purchase_sessions", str(gap_days))
    await_all([sessions.start_purchase_sessions(spark, job, gap_days)])
    try:
        return sessions.current_sessions(spark, job)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):  # an empty log has no batch
            return spark.createDataFrame([], sessions.SESSIONS)
        raise


def stream_customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running monthly segments of transactions joined to the customers of
    their time, kept current from the customer topic."""
    job = _stream_job(spark, tables_dir, "stream_customer_enrichment")
    await_all([current_customers.start_current_customer_reports(spark, job)])
    empty = "year int, month int, state string, age_band string, transaction_count bigint, total_amount double"
    return _snapshot(spark, job.result, spark.createDataFrame([], empty))


def stream_enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_enriched_transactions")
    customers = _customers(spark, tables_dir)
    await_all([stream_jobs.start_enriched(spark, job, customers)])
    return _appended(spark, job.result, stream_reports.enriched_messages(_empty_log(spark), customers))


def stream_high_value_transactions(spark: SparkSession, tables_dir: str, threshold: float = 500) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_high_value_transactions", str(threshold))
    customers = _customers(spark, tables_dir)
    await_all([stream_jobs.start_high_value(spark, job, customers, threshold)])
    return _appended(spark, job.result, stream_reports.high_value_messages(_empty_log(spark), customers, threshold))


def stream_orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_orphan_transactions")
    customers = _customers(spark, tables_dir)
    await_all([stream_jobs.start_orphans(spark, job, customers)])
    empty = stream_reports.orphan_messages(_empty_log(spark), reports.known_customer_ids(customers))
    return _appended(spark, job.result, empty)


def ingest_transaction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "ingest_transaction_stream")
    await_all([stream_jobs.start_ingest(spark, job)])
    return _appended(spark, job.result, stream_reports.decoded_with_position(_empty_log(spark)))


def validate_transaction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check transaction messages as they arrive: good ones go to a table, bad
    ones to the dead-letter topic; return the failed checks."""
    job = _stream_job(spark, tables_dir, "validate_transaction_stream")
    await_all([stream_jobs.start_validation(spark, job)])
    empty = stream_jobs.dead_letters(_empty_log(spark))
    return _appended(spark, job.dead_letters, empty).select("partition", "offset", F.inline("problems"))


def stream_topic_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "stream_topic_message_counts")
    await_all([stream_jobs.start_topic_counts(spark, job)])
    return _snapshot(spark, job.result, monitor.partition_offsets(_empty_log(spark)))


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "topic_hourly_volume")
    await_all([stream_jobs.start_hourly_volume(spark, job)])
    return _snapshot(spark, job.result, stream_reports.hourly_volume(_empty_log(spark)))


def daily_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "daily_category_spend")
    await_all([stream_jobs.start_daily_spend(spark, job)])
    return _snapshot(spark, job.result, stream_reports.daily_category_spend(_empty_log(spark)))


def watermarked_daily_spend(spark: SparkSession, tables_dir: str, lateness: str = "31 days") -> DataFrame:
    job = _stream_job(spark, tables_dir, "watermarked_daily_spend", lateness)
    await_all([stream_jobs.start_watermarked_daily_spend(spark, job, lateness)])
    return _appended(spark, job.result, stream_reports.watermarked_daily_spend(_empty_log(spark), lateness))


def customer_topic_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _stream_job(spark, tables_dir, "customer_topic_upsert")
    await_all([stream_jobs.start_customer_upsert(spark, job)])
    snap = stream_jobs.customer_table(spark, job)
    if snap is None:
        empty = messages.decoded_customers(_empty_log(spark), keep=["partition", "offset", "timestamp"])
        snap = stream_jobs.latest_customers(empty)
    return stream_jobs.customer_table_view(snap)


def dedup_category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category metrics counting each transaction id once (its earliest copy),
    over the whole topic at once."""
    return stream_jobs.dedup_metrics(messages.dedup_transaction_messages(_log(spark, tables_dir)))


def approx_top_customers_stream(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    job = _stream_job(spark, tables_dir, "approx_top_customers_stream")
    await_all([stream_jobs.start_approx_top_customers(spark, job, k)])
    snap = read_snapshot(spark, job.result)
    if snap is None:
        return spark.createDataFrame([], "customer_id string, estimated_total double")
    return snap.orderBy(F.col("estimated_total").desc(), F.col("customer_id").asc())


def streaming_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three running reports on the transaction topic together;
    return each report's name and the rows of its latest result."""
    folder = job_location(spark, "streaming_reports", tables_dir)
    results = replay.run_streaming_reports(spark, TopicLog.table(tables_dir, LOG), _customers(spark, tables_dir), folder)
    return replay.report_status(spark, results)


def replay_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both exports to a fresh log, then run the three running
    reports over it; return each report's name and result size."""
    folder = run_location(spark, "replay_and_report", tables_dir)
    results = replay.replay_and_report(
        spark, read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, TRANSACTIONS), folder
    )
    return replay.report_status(spark, results)


# --- synthetic tables -------------------------------------------------------


def synthetic_customers(spark: SparkSession, tables_dir: str, n: int | None = None, profile: str = "seed", seed: int = 42) -> DataFrame:
    """Synthetic customers; by default as many as there are customer lines."""
    if n is None:
        n = read_table(spark, tables_dir, CUSTOMERS).count()
    return synthetic.synthetic_customers(spark, max(1, n), profile, seed)


def synthetic_transactions(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    profile: str = "seed",
    seed: int = 42,
    as_of: dt.date | str = "2024-06-30",
) -> DataFrame:
    """Synthetic transactions over the customer ids of the customer export;
    by default six per customer line."""
    rows = read_table(spark, tables_dir, CUSTOMERS)
    ids = rows.select(F.nullif(F.col("id_cliente"), F.lit("")).alias("customer_id"))
    if n is None:
        n = 6 * rows.count()
    return synthetic.synthetic_transactions(spark, ids, max(1, n), profile, seed, as_of)


# --- further reports --------------------------------------------------------


def folded_category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.folded_category_metrics(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def top_customers_by_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return reports.top_customers_by_state(_transactions(spark, tables_dir), _customers(spark, tables_dir), k)


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_trend(_transactions(spark, tables_dir), _customers(spark, tables_dir))


def amount_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.amount_problems(read_table(spark, tables_dir, TRANSACTIONS))
