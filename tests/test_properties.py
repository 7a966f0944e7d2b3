"""Cross-report properties on the real tables: totals that must agree."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from spendlens.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _total(df, column):
    # Sum in decimal cents so the comparison is exact.
    return sum(Decimal(str(r[column])) for r in df.collect() if r[column] is not None)


def test_joined_reports_agree_on_total_spend_and_count(spark, sf):
    category = jobs.category_metrics(spark, sf)
    city = jobs.city_spend(spark, sf)
    segments = jobs.monthly_segments(spark, sf)
    assert _total(category, "total_amount") == _total(city, "total_amount") == _total(segments, "total_amount")
    assert _total(category, "transaction_count") == _total(segments, "transaction_count")
    assert _total(jobs.folded_category_metrics(spark, sf), "total_amount") == _total(category, "total_amount")


def test_orphan_split_covers_every_line(spark, sf):
    split = jobs.orphan_spend_by_category(spark, sf)
    lines = spark.read.parquet(f"{sf}/transaction_rows.parquet").count()
    assert _total(split, "line_count") == lines
    assert _total(split, "all_amount") == _total(jobs.customer_spend(spark, sf), "total_amount")
    assert _total(split, "all_amount") == _total(split, "matched_amount") + _total(split, "orphan_amount")
    orphan_lines = jobs.orphan_transactions(spark, sf).count()
    assert orphan_lines < lines


def test_topic_counts_agree_across_reports(spark, sf):
    counts = jobs.topic_message_counts(spark, sf)
    monitoring = jobs.topic_monitoring(spark, sf)
    log_rows = spark.read.parquet(f"{sf}/message_log.parquet").count()
    assert _total(counts, "message_count") == _total(monitoring, "message_count") == log_rows
    assert _total(counts, "offset_span") >= _total(counts, "message_count")
    assert {r.topic for r in jobs.topic_list(spark, sf).collect()} == {r.topic for r in counts.collect()}
