"""Streaming jobs: a topic log in, a table out, a checkpoint to resume from.

Each ``start_*`` function starts one query and returns its handle.  A job
folder holds ``checkpoint`` (the query's progress and state) and ``result``
(its output table), so a stopped job started again on the same folder goes
on where it stopped without losing or repeating messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.approx import merge_heavy_hitters
from spendlens.operators.messages import decoded_customers, decoded_transactions, transaction_problems
from spendlens.operators.monitor import partition_offsets
from spendlens.operators.reports import known_customer_ids
from spendlens.schemas import CUSTOMER_TOPIC, DEAD_LETTER_TOPIC, TRANSACTION_TOPIC
from spendlens.sources.storage import read_snapshot, read_version, write_snapshot
from spendlens.sources.topics import TopicLog
from spendlens.streaming import reports
from spendlens.streaming.runner import AVAILABLE_NOW, Trigger, start_append, start_foreach, start_snapshot

_META = ["partition", "offset", "timestamp"]

# Largest static side, in bytes of its columns, that a stream join broadcasts.
BROADCAST_BYTES = 64 * 1024 * 1024
# Counters kept by the bounded top-customer summary: estimates are within
# total / (capacity + 1) of the truth.
HEAVY_HITTER_CAPACITY = 2000


@dataclass(frozen=True)
class StreamJob:
    """Where a streaming job reads and writes."""

    log: TopicLog
    folder: str
    trigger: Trigger = AVAILABLE_NOW
    # Bounds of a micro-batch, so that a long first run commits its progress step by step.
    max_files_per_trigger: int | None = 200
    max_offsets_per_trigger: int | None = 50_000_000

    @property
    def result(self) -> str:
        return f"{self.folder}/result"

    @property
    def dead_letters(self) -> str:
        return f"{self.folder}/dead_letters"

    def checkpoint(self, name: str = "query") -> str:
        return f"{self.folder}/checkpoint/{name}"

    def stream(self, spark: SparkSession, topics: list[str] | None = (TRANSACTION_TOPIC,)) -> DataFrame:
        """The messages of ``topics``; fails if a file that the job has read was replaced since."""
        if self.log.path:
            refuse_replaced_files(spark, self.log.path, f"{self.folder}/checkpoint/*/sources/0")
        return self.log.read_stream(
            spark, list(topics) if topics else None, self.max_files_per_trigger, self.max_offsets_per_trigger
        )


class ReplacedLogFile(RuntimeError):
    """A file of the topic log no longer holds what a job has read from it."""


def refuse_replaced_files(spark: SparkSession, log_path: str, read_files: str) -> None:
    """Raise ``ReplacedLogFile`` if a file of a folder log has changed since a stream read it.

    A stream knows the files that it has read by name and never looks at them
    again, so its results would silently differ from the log. ``read_files``
    is where checkpoints list them, with their times of change.
    """
    try:
        lines = spark.read.text(read_files)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return
        raise
    entry = F.from_json("value", "path string, timestamp long")
    name = F.url_decode(F.replace(entry["path"], F.lit("+"), F.lit("%2B")))
    plain = [F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/").alias("path") for path in (name, F.col("path"))]
    seen = lines.where(F.col("value").startswith("{")).select(plain[0], entry["timestamp"].alias("read"))
    now = spark.read.format("binaryFile").load(log_path).select(plain[1], F.unix_millis("modificationTime").alias("changed"))
    replaced = [row.path for row in seen.join(now, "path").where("read <> changed").select("path").distinct().limit(5).collect()]
    if replaced:
        raise ReplacedLogFile(f"changed since they were read: {', '.join(replaced)}; start the job in a new folder to read them again")


def _measured_bytes(df: DataFrame) -> int:
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    total = df.agg(F.coalesce(F.sum(sum(sizes[1:], sizes[0]) + F.lit(8 * len(sizes))), F.lit(0))).first()[0]
    return int(total)


def prepare_static(df: DataFrame, key: str = "customer_id", broadcast_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """Prepare the fixed side of a stream-static join once per query; returns
    the prepared side and whether it is broadcast.

    The side is hash-partitioned on the key and cached, so micro-batches
    never re-read or re-aggregate its source; measuring its size fills the
    cache.  Within ``broadcast_bytes`` (default ``BROADCAST_BYTES``) it is
    broadcast to the stream's tasks; beyond that each micro-batch shuffles
    only its own new rows to the cached partitions.  The cache lives as long
    as the session (queries started again on the same side reuse it);
    ``spark.catalog.clearCache()`` releases it.
    """
    limit = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = df.repartition(parts, key).persist()
    if _measured_bytes(cached) <= limit:
        return F.broadcast(cached), True
    return cached, False


def static_side(df: DataFrame, key: str = "customer_id", broadcast_bytes: int | None = None) -> DataFrame:
    """The prepared fixed side of a stream-static join (see ``prepare_static``)."""
    return prepare_static(df, key, broadcast_bytes)[0]


def _start_joined_append(spark: SparkSession, job: StreamJob, name: str, build, broadcast: bool) -> StreamingQuery:
    """Append the rows of a stream-static join to the result table.

    Each micro-batch is joined as a batch job, and its rows go to a folder of
    its batch id, which is rewritten if the batch replays. The size of the
    static side chooses the join only (broadcast, or shuffled with hot keys
    salted), so a job goes on where it stopped however the side has grown.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # A join may read its messages several times; decoded, they take a fraction of their bodies' memory.
        decoded = reports.decoded_for_join(batch).persist()
        try:
            build(decoded, not broadcast).write.mode("overwrite").parquet(f"{job.result}/batch={batch_id}")
        finally:
            decoded.unpersist()

    return start_foreach(job.stream(spark), write, job.checkpoint(), name, job.trigger)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by a streaming job, whichever sink wrote them."""
    table = spark.read.parquet(path)
    return table.drop("batch") if "batch" in table.columns else table


def start_category_metrics(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = reports.category_metrics(job.stream(spark))
    return start_snapshot(df, job.result, job.checkpoint(), "stream_category_metrics", job.trigger)


def start_city_spend(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = reports.city_spend(job.stream(spark))
    return start_snapshot(df, job.result, job.checkpoint(), "stream_city_spend", job.trigger)


def start_top_customers(spark: SparkSession, job: StreamJob, customers: DataFrame, k: int = 10) -> StreamingQuery:
    lines = static_side(reports.customer_lines(customers, "name", "state"))
    df = reports.top_customers(job.stream(spark), lines, k)
    return start_snapshot(df, job.result, job.checkpoint(), "stream_top_customers", job.trigger)


def start_monthly_segments(spark: SparkSession, job: StreamJob, customers: DataFrame) -> StreamingQuery:
    """Running monthly segments over messages joined to customers.

    Each micro-batch is aggregated as a batch job per (customer, month) before
    its join, so no customer id is a hot key, and its segment totals, which
    are additive, are added in exact cents to the previous version of a small
    totals table.
    """
    lines = static_side(reports.customer_lines(customers, "state", "age_band"))
    keys = ["year", "month", "state", "age_band"]
    totals_path = f"{job.folder}/totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        segments = reports.monthly_segments_aggregated_first(batch, lines)
        previous = read_version(spark, totals_path, batch_id - 1)
        pool = segments if previous is None else previous.unionByName(segments)
        totals = pool.groupBy(*keys).agg(
            F.sum("transaction_count").cast("long").alias("transaction_count"),
            F.sum("cents").cast("decimal(38,2)").alias("cents"),
        )
        write_snapshot(totals, totals_path, batch_id)
        current = read_version(spark, totals_path, batch_id)
        write_snapshot(current.select(*keys, "transaction_count", F.col("cents").cast("double").alias("total_amount")), job.result, batch_id)

    return start_foreach(job.stream(spark), merge, job.checkpoint(), "stream_monthly_segments", job.trigger)


def start_enriched(spark: SparkSession, job: StreamJob, customers: DataFrame) -> StreamingQuery:
    dim, broadcast = prepare_static(customers)

    def build(decoded, salted):
        return reports.enriched_messages(decoded, dim, salted)

    return _start_joined_append(spark, job, "stream_enriched_transactions", build, broadcast)


def start_high_value(spark: SparkSession, job: StreamJob, customers: DataFrame, threshold: float = 500) -> StreamingQuery:
    dim, broadcast = prepare_static(customers)

    def build(decoded, salted):
        return reports.high_value_messages(decoded, dim, threshold, salted)

    return _start_joined_append(spark, job, "stream_high_value_transactions", build, broadcast)


def start_orphans(spark: SparkSession, job: StreamJob, customers: DataFrame) -> StreamingQuery:
    dim, broadcast = prepare_static(known_customer_ids(customers))

    def build(decoded, salted):
        return reports.orphan_messages(decoded, dim, salted)

    return _start_joined_append(spark, job, "stream_orphan_transactions", build, broadcast)


def start_ingest(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = reports.decoded_with_position(job.stream(spark))
    return start_append(df, job.result, job.checkpoint(), "ingest_transaction_stream", job.trigger)


def dead_letters(log: DataFrame) -> DataFrame:
    """Transaction messages that fail a check, for the dead-letter topic: key
    and body as they came, their position in the topic, and the ``problems``."""
    checked = log.where(F.col("topic") == TRANSACTION_TOPIC).withColumn("problems", transaction_problems())
    return checked.where(F.size("problems") > 0).withColumn("topic", F.lit(DEAD_LETTER_TOPIC))


def start_validation(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Check every transaction message: those that pass are appended, decoded,
    to the result table, the others to the dead-letter topic.

    Each micro-batch writes both to folders of its batch id, which are
    rewritten if the batch replays. Between the two writes messages are held
    decoded, and only those that fail keep their key and body.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        failed = F.when(F.size("problems") > 0, F.struct("key", "value", "problems"))
        checked = batch.withColumn("problems", transaction_problems()).withColumn("failed", failed)
        checked = reports.decoded_with_position(checked, "failed").persist()
        try:
            good = checked.where("failed is null").drop("failed")
            good.write.mode("overwrite").parquet(f"{job.result}/batch={batch_id}")
            topic = F.lit(DEAD_LETTER_TOPIC).alias("topic")
            bad = checked.where("failed is not null").select("failed.key", "failed.value", topic, *_META, "failed.problems")
            bad.write.mode("overwrite").parquet(f"{job.dead_letters}/batch={batch_id}")
        finally:
            checked.unpersist()

    return start_foreach(job.stream(spark), write, job.checkpoint(), "validate_transaction_stream", job.trigger)


def start_topic_counts(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = partition_offsets(job.stream(spark, topics=None))
    return start_snapshot(df, job.result, job.checkpoint(), "stream_topic_message_counts", job.trigger)


def start_hourly_volume(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = reports.hourly_volume(job.stream(spark, topics=None))
    return start_snapshot(df, job.result, job.checkpoint(), "topic_hourly_volume", job.trigger)


def start_daily_spend(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    df = reports.daily_category_spend(job.stream(spark))
    return start_snapshot(df, job.result, job.checkpoint(), "daily_category_spend", job.trigger)


def start_watermarked_daily_spend(spark: SparkSession, job: StreamJob, lateness: str = "31 days") -> StreamingQuery:
    df = reports.watermarked_daily_spend(job.stream(spark), lateness)
    return start_append(df, job.result, job.checkpoint(), "watermarked_daily_spend", job.trigger)


CUSTOMER_TABLE_COLUMNS = ["customer_id", "name", "age", "email", "state", "updated_at"]


def latest_customers(decoded: DataFrame) -> DataFrame:
    """Latest version per customer id: greatest timestamp, then partition,
    then offset.  ``decoded`` has decoded customer fields and the envelope
    position, or is an earlier customer table with its position columns."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "name", "age", "email", "state")).alias("_l")
    return decoded.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(latest).select(
        "customer_id", "_l.name", "_l.age", "_l.email", "_l.state", "_l.timestamp", "_l.partition", "_l.offset"
    )


def customer_table_view(table: DataFrame) -> DataFrame:
    """The customer table as users see it (without envelope positions)."""
    return table.withColumnRenamed("timestamp", "updated_at").select(*CUSTOMER_TABLE_COLUMNS)


# Micro-batches between two compactions of the customer table's change log.
COMPACT_EVERY = 10


def _read_changes(spark: SparkSession, path: str, after: int | None) -> DataFrame | None:
    try:
        changes = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    changes = changes.drop("slot")
    return changes if after is None else changes.where(F.col("batch") > F.lit(int(after)))


def customer_table(spark: SparkSession, job: StreamJob) -> DataFrame | None:
    """Current customer table of an upsert job: the latest compacted version
    merged with the changes written since it."""
    base = read_snapshot(spark, job.result)
    through = None
    if base is not None:
        through = base.agg(F.max("through_batch")).first()[0]
        base = base.drop("through_batch")
    changes = _read_changes(spark, f"{job.folder}/changes", through)
    if changes is not None:
        changes = changes.drop("batch")
    parts = [p for p in (base, changes) if p is not None]
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_customers(merged)


def start_customer_upsert(spark: SparkSession, job: StreamJob, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep a customer table current from the customer topic.

    Each micro-batch writes only its latest message per id into a change log,
    one folder per batch (a replayed batch rewrites its own).  Folders are used
    again once their changes are in the base, so the log stays small.  The
    table is the latest version per id (timestamp, partition, offset) over a
    compacted base and the changes after it; every ``compact_every`` batches
    the changes are folded into a new base.  A batch therefore costs in
    proportion to its own messages, plus a periodic compaction.
    """
    changes_path = f"{job.folder}/changes"

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = decoded_customers(batch, keep=_META, with_object_flag=True).where("is_object").drop("is_object")
        latest = latest_customers(incoming).withColumn("batch", F.lit(batch_id).cast("long"))
        latest.write.mode("overwrite").parquet(f"{changes_path}/slot={batch_id % (2 * compact_every)}")
        if (batch_id + 1) % compact_every == 0:
            base = read_snapshot(spark, job.result, before=batch_id)
            through = None
            if base is not None:
                through = base.agg(F.max("through_batch")).first()[0]
                base = base.drop("through_batch")
            changes = _read_changes(spark, changes_path, through).where(F.col("batch") <= F.lit(batch_id)).drop("batch")
            pool = changes if base is None else base.unionByName(changes)
            write_snapshot(latest_customers(pool).withColumn("through_batch", F.lit(batch_id).cast("long")), job.result, batch_id)

    stream = job.stream(spark, topics=[CUSTOMER_TOPIC])
    return start_foreach(stream, merge, job.checkpoint(), "customer_topic_upsert", job.trigger)


def dedup_metrics(kept: DataFrame) -> DataFrame:
    """Category metrics over one kept copy per transaction id (batch form)."""
    d = reports.with_cents(kept)
    agg = d.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count("cents").alias("_n"), F.sum("cents").alias("_cents")
    )
    return agg.select(
        "category",
        F.try_divide(F.col("_cents").cast("double"), F.col("_n")).alias("avg_amount"),
        F.col("_cents").cast("double").alias("total_amount"),
        "transaction_count",
    )


def start_approx_top_customers(spark: SparkSession, job: StreamJob, k: int = 10, capacity: int = HEAVY_HITTER_CAPACITY) -> StreamingQuery:
    """Running top ``k`` customers by spend with state of at most ``capacity``
    counters for positive and as many for negative amounts (mergeable
    Misra-Gries summaries), whatever the number of customers.  After each batch the summary and the top ``k`` are written."""
    summary_path = f"{job.folder}/summary"

    def merge(batch: DataFrame, batch_id: int) -> None:
        finite = F.abs("amount") < F.lit(float("inf"))
        # The batch's weights per customer feed several actions; decode them once.
        weights = (
            decoded_transactions(batch)
            .where(F.col("customer_id").isNotNull() & finite)
            .groupBy("customer_id")
            .agg(F.sum(F.greatest("amount", F.lit(0.0))).alias("gained"), F.sum(F.greatest(-F.col("amount"), F.lit(0.0))).alias("lost"))
            .persist()
        )
        sides = []
        for side in ("gained", "lost"):
            # Every batch writes one version, so the previous one is batch_id - 1.
            previous = read_version(spark, f"{summary_path}/{side}", batch_id - 1)
            own = weights.select("customer_id", F.col(side).alias("weight"))
            write_snapshot(merge_heavy_hitters(previous, own, "customer_id", capacity), f"{summary_path}/{side}", batch_id)
            sides.append(read_version(spark, f"{summary_path}/{side}", batch_id).select("customer_id", F.col("weight").alias(side)))
        weights.unpersist()
        total = F.coalesce("gained", F.lit(0.0)) - F.coalesce("lost", F.lit(0.0))
        totals = sides[0].join(sides[1], "customer_id", "full").select("customer_id", total.alias("estimated_total"))
        write_snapshot(totals.orderBy(F.desc("estimated_total"), "customer_id").limit(k), job.result, batch_id)

    return start_foreach(job.stream(spark), merge, job.checkpoint(), "approx_top_customers_stream", job.trigger)
