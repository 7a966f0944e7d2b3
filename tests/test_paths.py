"""Less common paths: large stream-join sides, hot-key bounds, the command line."""

from __future__ import annotations

import contextlib
import io
import subprocess
import sys

import pytest

from pyspark.sql import functions as F

from spendlens.operators.joins import hot_keys
from spendlens.operators.prepare import typed_customers
from spendlens.schemas import ENVELOPE
from spendlens.sources.topics import TopicLog
from spendlens.streaming import jobs as sj
from spendlens.streaming import reports as sr
from spendlens.streaming.runner import await_all
from tests import fixtures
from tests.test_streaming import _messages, _write_chunks
from tests.conftest import normalised_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_static_side_is_broadcast_only_within_its_limit(spark):
    cust = typed_customers(fixtures.customers(spark))
    ids = cust.select("customer_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastExchange" not in _plan(ids.join(sj.static_side(cust, broadcast_bytes=0), "customer_id"))
        assert "BroadcastExchange" in _plan(ids.join(sj.static_side(cust), "customer_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


JOINED_STREAMS = {
    "enriched": (sj.start_enriched, lambda log, c: sr.enriched_messages(log, c)),
    "high_value": (sj.start_high_value, lambda log, c: sr.high_value_messages(log, c)),
    "orphans": (
        sj.start_orphans,
        lambda log, c: sr.orphan_messages(log, c.where("customer_id IS NOT NULL").select("customer_id").distinct()),
    ),
}


@pytest.mark.parametrize("name", sorted(JOINED_STREAMS))
def test_stream_join_with_partitioned_static_side_equals_batch(spark, tmp_path, monkeypatch, name):
    start, batch_fn = JOINED_STREAMS[name]
    cust = typed_customers(fixtures.customers(spark))
    monkeypatch.setattr(sj, "BROADCAST_BYTES", 0)
    log_dir = str(tmp_path / "log")
    chunks = _messages(spark, 4)
    _write_chunks(spark, log_dir, chunks[:3])
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    for more in (False, True):
        if more:
            _write_chunks(spark, log_dir, chunks[3:])
        await_all([start(spark, job, cust)], 300)
        expected = batch_fn(spark.read.schema(ENVELOPE).parquet(log_dir), cust)
        got = sj.read_appended(spark, job.result).select(*expected.columns)
        assert got.count() > 0
        assert normalised_rows(got.collect()) == normalised_rows(expected.collect())


def test_hot_keys_have_a_proven_bound(spark):
    facts = spark.range(0, 10000).select(F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k"))
    hot = hot_keys(facts, "k", hot_share=0.01)
    assert [k for k, _ in hot] == ["hot"]
    assert hot[0][1] >= 2
    assert len(hot_keys(facts, "k", hot_share=0.0001)) < 10000
    assert hot_keys(facts.where("k = 'none'"), "k") == []


def test_command_line_lists_and_runs_jobs(tmp_path, data_root):
    listed = subprocess.run([sys.executable, "-m", "spendlens", "list"], capture_output=True, text=True, check=True)
    names = listed.stdout.split()
    assert "monthly_segments" in names and "stream_top_customers" in names and len(names) >= 60
    out = tmp_path / "out"
    subprocess.run(
        [sys.executable, "-m", "spendlens", "run", "topic_list", f"{data_root}/sf0.001", "--out", str(out)],
        capture_output=True,
        text=True,
        check=True,
        timeout=600,
    )
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_command_line_streams_the_running_reports(tmp_path, data_root):
    out = tmp_path / "reports"
    done = subprocess.run(
        [sys.executable, "-m", "spendlens", "stream", f"{data_root}/sf0.001", str(out), "--available-now"],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "stream_top_customers" in done.stdout
    assert sorted(p.name for p in out.iterdir()) == [
        "decoded_messages",
        "stream_category_metrics",
        "stream_city_spend",
        "stream_top_customers",
    ]


def test_monthly_segments_with_partitioned_static_side_equals_batch(spark, tmp_path, monkeypatch):
    from spendlens.sources.storage import read_snapshot

    cust = typed_customers(fixtures.customers(spark))
    monkeypatch.setattr(sj, "BROADCAST_BYTES", 0)
    log_dir = str(tmp_path / "log")
    chunks = _messages(spark, 4)
    _write_chunks(spark, log_dir, chunks[:3])
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    for more in (False, True):
        if more:
            _write_chunks(spark, log_dir, chunks[3:])
        await_all([sj.start_monthly_segments(spark, job, cust)], 300)
        expected = sr.monthly_segments(spark.read.schema(ENVELOPE).parquet(log_dir), sr.customer_lines(cust, "state", "age_band"))
        got = read_snapshot(spark, job.result).select(*expected.columns)
        assert normalised_rows(got.collect()) == normalised_rows(expected.collect())
