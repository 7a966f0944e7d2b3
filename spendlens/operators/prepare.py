"""Typed views of the raw customer and transaction exports.

The exports keep every field as text.  These functions add typed columns
under English names while keeping the text of identifiers, names and labels
byte for byte: no trimming, case folding or Unicode normalisation, so that
'sp' and 'SP' or 'Saúde' and 'saude' stay different groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import (
    DEFAULT_AGE_BOUNDS,
    DEFAULT_AGE_LABELS,
    age_band,
    amount_cents,
    amount_value,
    blank_to_null,
    parse_age,
    strict_date,
)

CUSTOMER_COLUMNS = ["customer_id", "name", "age", "email", "state"]
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "date", "category", "city"]


def typed_customers(
    rows: DataFrame,
    bounds: tuple[int, int] = DEFAULT_AGE_BOUNDS,
    labels: tuple[str, str, str] = DEFAULT_AGE_LABELS,
) -> DataFrame:
    """Customer export lines with typed columns and the age band.

    customer_id is id_cliente with empty text as null; age is idade when it
    reads as an integer (see ``parse_age``); age_band follows ``age_band``.
    One row per line, repeats included.
    """
    return rows.select(
        blank_to_null("id_cliente").alias("customer_id"),
        F.col("nome").alias("name"),
        parse_age("idade").alias("age"),
        F.col("email"),
        F.col("estado").alias("state"),
    ).withColumn("age_band", age_band("age", bounds, labels))


def typed_transactions(rows: DataFrame) -> DataFrame:
    """Transaction export lines with typed columns.

    amount is valor read as a decimal number (a double, unrounded), cents the
    same value rounded half up to cents as an exact decimal for sums; date is
    data when it is a strict ``yyyy-MM-dd`` day.  One row per line.
    """
    return rows.select(
        F.col("id_transacao").alias("transaction_id"),
        blank_to_null("id_cliente").alias("customer_id"),
        amount_value("valor").alias("amount"),
        amount_cents("valor").alias("cents"),
        strict_date("data").alias("date"),
        F.col("categoria").alias("category"),
        F.col("cidade").alias("city"),
    )


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar year and month of ``date_col`` (null with it)."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})
