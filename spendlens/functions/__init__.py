"""Column expressions shared by batch and streaming jobs."""

from spendlens.functions.parsing import (
    age_band,
    amount_cents,
    amount_value,
    blank_to_null,
    double_cents,
    fold_text,
    parse_age,
    strict_date,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "age_band",
    "amount_cents",
    "amount_value",
    "blank_to_null",
    "double_cents",
    "fold_text",
    "parse_age",
    "strict_date",
    "utc_date",
    "utc_hour_start",
]
