"""Table and CSV export access.

Tables are parquet files named ``<name>.parquet`` in a folder.  CSV exports
are read by header name with every column as text, never by position and
never with type inference, so a file whose columns come in another order
still lines up (the transaction export puts the date before the amount,
while the messages put it after).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Options that make CSV text survive a write and a read unchanged: quotes are
# doubled, white space is kept, fields may span lines, null and empty differ.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``tables_dir``.

    A missing table fails with Spark's PATH_NOT_FOUND error, naming the path.
    """
    return spark.read.parquet(table_path(tables_dir, name))


# On read, an unquoted empty field is null and a quoted one ("") empty text.
# The parser reports the former as ``nullValue``; a value that cannot occur
# in text keeps the two apart (Spark would otherwise turn both into null).
_READ_NULL_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV export with a header row; every column is text, by name.

    ``multi_line`` allows quoted fields to hold line breaks; Spark then reads
    each file in one task, so a large export should come as many files.  An
    export known to hold no line breaks inside fields can be read with
    ``multi_line=False``, which splits big files across tasks.
    """
    options = dict(_CSV_OPTIONS, nullValue=_READ_NULL_MARK, emptyValue="", inferSchema="false")
    options["multiLine"] = "true" if multi_line else "false"
    return spark.read.options(**options).csv(path)


def write_csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header row, replacing earlier output.

    Each task writes its own file; no data passes through the driver.
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
