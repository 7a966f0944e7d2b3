"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.storage import run_location


class RunTables:
    """Tables that one run writes in a folder of its own.

    Reading a written table back cuts the lineage, so work done before it is
    not repeated for a second reader or after an executor is lost.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.count = spark, run_location(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        return self.keep_at(df)[0]

    def keep_at(self, df: DataFrame) -> tuple[DataFrame, str]:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, path: str) -> None:
        """Delete a table that this run wrote and no longer needs."""
        if not path.startswith(f"{self.folder}/"):
            raise ValueError(f"not a table of this run: {path}")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
