"""Starting, sinking and supervising streaming queries.

Three sink shapes cover every job:

* ``append_to_table``: new rows are appended to a parquet table by the file
  sink, whose commit log gives exactly-once output across restarts.
* ``snapshot_sink``: a result re-emitted whole (complete mode) is written
  as the next version of a snapshot table; versions are keyed by the batch
  id, so a replayed batch rewrites the same version.
* any ``foreachBatch`` function, for merges and custom state.

Every query has its own checkpoint folder, so each resumes on its own.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlens.sources.storage import write_snapshot


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run.  ``available_now`` processes what is there in
    as many batches as the source limits allow, then stops; otherwise a batch
    starts every ``interval``."""

    available_now: bool = True
    interval: str = "5 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger()
EVERY_5_SECONDS = Trigger(available_now=False, interval="5 seconds")


def snapshot_sink(path: str):
    """foreachBatch function writing each batch's whole result as a version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, batch_id)

    return write


def start_append(df: DataFrame, path: str, checkpoint: str, name: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Append the rows of a streaming frame to the parquet table at ``path``."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    return trigger.apply(writer).start(path)


def start_snapshot(df: DataFrame, path: str, checkpoint: str, name: str, trigger: Trigger = AVAILABLE_NOW, mode: str = "complete") -> StreamingQuery:
    """Keep the latest whole result of a streaming aggregate in a snapshot table."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name).foreachBatch(snapshot_sink(path))
    return trigger.apply(writer).start()


def start_foreach(df: DataFrame, fn, checkpoint: str, name: str, trigger: Trigger = AVAILABLE_NOW, mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` for every micro-batch."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name).foreachBatch(fn)
    return trigger.apply(writer).start()


def start_console(df: DataFrame, name: str, trigger: Trigger = EVERY_5_SECONDS, mode: str = "complete", num_rows: int = 10) -> StreamingQuery:
    """Print each micro-batch's result to the driver's console (for watching
    a small report; rows are shown untruncated)."""
    writer = (
        df.writeStream.outputMode(mode)
        .format("console")
        .option("numRows", num_rows)
        .option("truncate", "false")
        .queryName(name)
    )
    return trigger.apply(writer).start()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (bundled with Spark) instead of the
    JVM heap.  Advised when running reports hold many groups (customers,
    segments, transaction ids).  Takes effect for queries started afterwards
    that have no checkpoint yet; a checkpoint keeps the provider it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class StreamFailure(RuntimeError):
    """A streaming query failed; every query of the job was stopped."""


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query ends; if any fails or time runs out, stop all.

    Unlike waiting on the queries in turn, a failure of any query is seen as
    soon as it happens and stops the others.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise StreamFailure(f"query {q.name} failed: {err}")
            if all(not q.isActive for q in queries):
                return
            if deadline is not None and time.monotonic() > deadline:
                raise StreamFailure(f"queries still running after {timeout_s} s")
            time.sleep(0.2)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
