"""Topic logs: reading and publishing messages.

A ``TopicLog`` is either a Kafka cluster or a folder of parquet files whose
rows are message envelopes (key, value, topic, partition, offset, timestamp),
the shape the Kafka source returns.  Operators only ever see envelopes, so
they run unchanged on a live cluster, on an archived log and in tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.schemas import ENVELOPE

_ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


@dataclass(frozen=True)
class TopicLog:
    """Location of a topic log.

    ``path``: a parquet table of envelopes or a folder of such files; it may
    be a pattern.
    ``bootstrap_servers``: a Kafka cluster instead; ``options`` are passed to
    the Kafka source and sink as they are.
    """

    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of path or bootstrap_servers")

    @classmethod
    def table(cls, tables_dir: str, name: str = "message_log") -> "TopicLog":
        """The log stored as table ``name``, one file or a folder of part files,
        in a folder of tables.

        The file source takes a single file only as the match of a pattern, so
        the last letter of the name is written as one.
        """
        return cls(path=f"{tables_dir.rstrip('/')}/{name}.parque[t]")

    def _kafka(self, reader, topics):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        return reader.option("startingOffsets", "earliest").options(**self.options)

    def _files(self, reader):
        return reader.schema(ENVELOPE)

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        """All messages of the log (or of ``topics``) as a batch DataFrame."""
        if self.bootstrap_servers:
            df = self._kafka(spark.read, topics).option("endingOffsets", "latest").load()
        else:
            df = self._files(spark.read).parquet(self.path)
        df = df.select(*_ENVELOPE_COLUMNS)
        return df.where(F.col("topic").isin(list(topics))) if topics else df

    def read_stream(
        self,
        spark: SparkSession,
        topics: list[str] | None = None,
        max_files_per_trigger: int | None = None,
        max_offsets_per_trigger: int | None = None,
    ) -> DataFrame:
        """Messages of the log as a stream, from the earliest offset.

        ``max_files_per_trigger`` (folder logs) and ``max_offsets_per_trigger``
        (Kafka) bound the size of each micro-batch, which bounds the work any
        one task can receive per batch, hot keys included.
        """
        if self.bootstrap_servers:
            reader = self._kafka(spark.readStream, topics)
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
            df = reader.load()
        else:
            reader = self._files(spark.readStream)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
            df = reader.parquet(self.path)
        df = df.select(*_ENVELOPE_COLUMNS)
        return df.where(F.col("topic").isin(list(topics))) if topics else df

    def _envelope(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.col("topic").cast("string").alias("topic"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )

    def publish_stream(self, messages: DataFrame, checkpoint: str, name: str | None = None, trigger=None):
        """Publish a stream of messages (topic, key, value) as they arrive;
        returns the running query.  ``trigger`` is a ``streaming.runner.Trigger``."""
        if self.bootstrap_servers:
            writer = (
                messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .options(**self.options)
            )
        else:
            writer = self._envelope(messages).writeStream.format("parquet").option("path", self.path)
        writer = writer.option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        if trigger is not None:
            writer = trigger.apply(writer)
        return writer.start()

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages`` (columns topic, key, value; text or bytes) to the log.

        The rows are written by the executors; nothing passes the driver.  A
        folder log gets null partition and offset, which a broker would assign.
        """
        if self.bootstrap_servers:
            (
                messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .options(**self.options)
                .save()
            )
            return
        self._envelope(messages).write.mode("append").parquet(self.path)
