"""Where jobs keep their outputs, checkpoints and snapshot tables.

Everything a job writes lives under the shared folder named by the session's
``spark.checkpoint.dir`` setting (or the folder given to
``SparkContext.setCheckpointDir``), so that every executor and a restarted
driver see the same files.  Jobs also accept explicit paths.

Snapshot tables hold the latest complete version of a result that is
rewritten as a whole, such as a running report.  They keep two slot folders
and write version ``v`` into slot ``v % 2``, so the previous version stays
readable while the next one is written, a retried write of the same version
is idempotent, and storage does not grow with the number of versions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "_snapshot_version"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        chosen = spark.sparkContext.getCheckpointDir()
    except Exception:
        chosen = None
    if chosen:
        return chosen.rstrip("/")
    raise RuntimeError(
        "No shared folder for job outputs: set spark.checkpoint.dir to a folder that every "
        "executor and the driver can reach, or pass explicit output paths."
    )


def _digest(parts: tuple[str, ...]) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:12]


def job_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder of a job over given inputs.

    The same job over the same inputs maps to the same folder, so a streaming
    job resumes from its checkpoint after a restart; other inputs get their own.
    The library version is part of the identity: state written by another
    version, whose results may differ, is never resumed.
    """
    from spendlens import __version__

    return f"{work_root(spark)}/spendlens/{job}/{_digest((__version__,) + inputs)}"


def run_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder of its own for one run of a job (used for one-off publishes)."""
    return f"{job_location(spark, job, *inputs)}/run-{uuid.uuid4().hex}"


def _slot_path(path: str, slot: int) -> str:
    return f"{path.rstrip('/')}/slot-{slot}"


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the snapshot table at ``path``."""
    (
        df.withColumn(_VERSION, F.lit(int(version)).cast("long"))
        .write.mode("overwrite")
        .parquet(_slot_path(path, int(version) % 2))
    )


def _read_slot(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Latest complete version of the snapshot table at ``path``.

    With ``before``, the latest version older than it.  None when there is
    no such version yet.
    """
    best, best_version = None, None
    for slot in (0, 1):
        table = _read_slot(spark, _slot_path(path, slot))
        if table is None:
            continue
        if before is not None:
            table = table.where(F.col(_VERSION) < F.lit(int(before)))
        version = table.agg(F.max(_VERSION)).first()[0]
        if version is not None and (best_version is None or version > best_version):
            best, best_version = table.where(F.col(_VERSION) == F.lit(version)), version
    return None if best is None else best.drop(_VERSION)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """Version ``version`` of the snapshot table at ``path``, read directly
    from its slot without looking for the latest version; None when that
    slot does not hold it (the rows are filtered, so a slot holding another
    version gives an empty frame)."""
    if version < 0:
        return None
    table = _read_slot(spark, _slot_path(path, int(version) % 2))
    if table is None:
        return None
    return table.where(F.col(_VERSION) == F.lit(int(version))).drop(_VERSION)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to their own folder of the table at ``path``.

    A batch that is run again after a failure replaces its rows.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch``, with the number of their ``batch``."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)
