"""Streams equal batch: each running report, fed in several micro-batches,
ends equal to the same report over all messages at once, and a restart on
the same folder picks up new messages without losing or recounting any."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendlens.operators import messages
from spendlens.operators.monitor import partition_offsets
from spendlens.operators.prepare import typed_customers
from spendlens.plans import replay
from spendlens.schemas import ENVELOPE
from spendlens.sources.storage import read_snapshot
from spendlens.sources.topics import TopicLog
from spendlens.streaming import jobs as sj
from spendlens.streaming import reports as sr
from spendlens.streaming import runner
from spendlens.streaming.runner import await_all
from tests import fixtures
from tests.conftest import normalised_rows

T0 = dt.datetime(2024, 2, 20, 12, 0, 0)

# Made-up message bodies: the edge transactions, one republished copy, a
# quoted amount, a NaN amount, broken JSON, an array and an empty body.
EXTRA_BODIES = [
    b'{"id_transacao": "t9", "id_cliente": "1", "valor": "12.5", "data": "2024-02-14", "categoria": "food", "cidade": "Recife"}',
    b'{"id_transacao": "t10", "id_cliente": "2", "valor": NaN, "data": "2024-02-15", "categoria": "tech", "cidade": "Recife"}',
    b'{"id_transacao": "t11", "id_cliente": 3, "valor": 10.005, "data": "2023-10-01", "categoria": "tech", "cidade": "Recife"}',
    b"{broken",
    b"[1, 2]",
    b"",
]


def _messages(spark, chunk_count):
    tx = messages.transaction_messages(fixtures.transactions(spark)).collect()
    bodies = [(r.key, r.value.encode("utf-8")) for r in tx] + [(None, b) for b in EXTRA_BODIES]
    bodies.append(bodies[1])
    rows = []
    for i, (k, v) in enumerate(bodies):
        key = None if k is None else k.encode("utf-8")
        rows.append((key, v, "transacoes", i % 2, i, T0 + dt.timedelta(minutes=37 * i)))
    cust = messages.customer_messages(fixtures.customers(spark)).collect()
    for j, r in enumerate(cust):
        rows.append((r.key.encode(), r.value.encode(), "clientes", 0, j, T0 + dt.timedelta(minutes=5 * j)))
    chunks = [rows[i::chunk_count] for i in range(chunk_count)]
    return chunks


def _write_chunks(spark, folder, chunks):
    for c in chunks:
        spark.createDataFrame(c, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def _run(start, job):
    q = start(job)
    await_all([q], 300)
    return q


CASES = {
    "category_metrics": (lambda s, j, c: sj.start_category_metrics(s, j), lambda log, c: sr.category_metrics(log), "snapshot"),
    "city_spend": (lambda s, j, c: sj.start_city_spend(s, j), lambda log, c: sr.city_spend(log), "snapshot"),
    "top_customers": (
        lambda s, j, c: sj.start_top_customers(s, j, c),
        lambda log, c: sr.top_customers(log, sr.customer_lines(c, "name", "state")),
        "snapshot",
    ),
    "monthly_segments": (
        lambda s, j, c: sj.start_monthly_segments(s, j, c),
        lambda log, c: sr.monthly_segments(log, sr.customer_lines(c, "state", "age_band")),
        "snapshot",
    ),
    "enriched": (lambda s, j, c: sj.start_enriched(s, j, c), lambda log, c: sr.enriched_messages(log, c), "append"),
    "high_value": (lambda s, j, c: sj.start_high_value(s, j, c), lambda log, c: sr.high_value_messages(log, c), "append"),
    "orphans": (
        lambda s, j, c: sj.start_orphans(s, j, c),
        lambda log, c: sr.orphan_messages(log, c.where("customer_id IS NOT NULL").select("customer_id").distinct()),
        "append",
    ),
    "ingest": (lambda s, j, c: sj.start_ingest(s, j), lambda log, c: sr.decoded_with_position(log), "append"),
    "topic_counts": (lambda s, j, c: sj.start_topic_counts(s, j), lambda log, c: partition_offsets(log), "snapshot"),
    "hourly": (lambda s, j, c: sj.start_hourly_volume(s, j), lambda log, c: sr.hourly_volume(log), "snapshot"),
    "daily": (lambda s, j, c: sj.start_daily_spend(s, j), lambda log, c: sr.daily_category_spend(log), "snapshot"),
    "upsert": (
        lambda s, j, c: sj.start_customer_upsert(s, j, compact_every=2),
        lambda log, c: sj.latest_customers(
            messages.decoded_customers(log, keep=["partition", "offset", "timestamp"], with_object_flag=True).where("is_object").drop("is_object")
        ),
        "table",
    ),
}


def _result(spark, job, kind):
    if kind == "table":
        return sj.customer_table(spark, job)
    return read_snapshot(spark, job.result) if kind == "snapshot" else spark.read.parquet(job.result)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_across_batches_and_restart(spark, tmp_path, name):
    start, batch_fn, kind = CASES[name]
    cust = typed_customers(fixtures.customers(spark))
    chunks = _messages(spark, 4)
    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, chunks[:3])
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    q = _run(lambda j: start(spark, j, cust), job)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 3
    batch_log = spark.read.schema(ENVELOPE).parquet(log_dir)
    expected = batch_fn(batch_log, cust)
    assert normalised_rows(_result(spark, job, kind).select(*expected.columns).collect()) == normalised_rows(expected.collect())

    _write_chunks(spark, log_dir, chunks[3:])
    _run(lambda j: start(spark, j, cust), job)
    batch_log = spark.read.schema(ENVELOPE).parquet(log_dir)
    expected = batch_fn(batch_log, cust)
    assert normalised_rows(_result(spark, job, kind).select(*expected.columns).collect()) == normalised_rows(expected.collect())


def test_unjoined_stream_reports_count_orphans(spark):
    log = spark.createDataFrame(
        [(r.key.encode(), r.value.encode(), "transacoes", 0, i, T0) for i, r in enumerate(messages.transaction_messages(fixtures.transactions(spark)).collect())],
        ENVELOPE,
    )
    got = {r.category: (round(r.avg_amount, 6), r.total_amount, r.transaction_count) for r in sr.category_metrics(log).collect()}
    assert got == {"food": (round(1900.01 / 3, 6), 1900.01, 3), "tech": (80.0, 240.0, 4), None: (10.0, 10.0, 1)}
    assert [tuple(r) for r in sr.city_spend(log).collect()] == [("São Paulo", 1000.01), ("Recife", 1000.0), ("Manaus", 150.0)]


def test_watermarked_daily_spend_finalises_and_drops_late(spark, tmp_path):
    def body(i, day):
        return (None, f'{{"id_transacao": "w{i}", "valor": 10, "data": "{day}", "categoria": "c"}}'.encode(), "transacoes", 0, i, T0)

    log_dir = str(tmp_path / "log")
    first = [body(0, "2024-01-01"), body(1, "2024-01-02")]
    second = [body(2, "2024-01-10"), body(3, "2024-01-01")]
    third = [body(4, "2024-01-20")]
    _write_chunks(spark, log_dir, [first, second, third])
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    _run(lambda j: sj.start_watermarked_daily_spend(spark, j, "5 days"), job)
    got = sorted((str(r.day), r.transaction_count) for r in spark.read.parquet(job.result).collect())
    # 2024-01-01 closes once 2024-01-10 is seen; the late 2024-01-01 message of
    # that same batch still counts, because the watermark moves after a batch.
    assert got == [("2024-01-01", 2), ("2024-01-02", 1), ("2024-01-10", 1)]


def test_bounded_top_customers_stream_across_batches_and_restart(spark, tmp_path):
    chunks = _messages(spark, 4)
    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, chunks[:3])
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)

    def exact():
        d = messages.decoded_transactions(spark.read.schema(ENVELOPE).parquet(log_dir))
        d = d.where("customer_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)")
        totals = d.groupBy("customer_id").agg(F.sum("amount").alias("t")).collect()
        return sorted(((r.customer_id, round(r.t, 6)) for r in totals), key=lambda x: (-x[1], x[0]))[:10]

    for more in (False, True):
        if more:
            _write_chunks(spark, log_dir, chunks[3:])
        _run(lambda j: sj.start_approx_top_customers(spark, j), job)
        got = read_snapshot(spark, job.result).orderBy(F.col("estimated_total").desc(), "customer_id").collect()
        assert [(r.customer_id, round(r.estimated_total, 6)) for r in got] == exact()


def test_a_failing_query_stops_the_others_and_raises(spark, tmp_path):
    from spendlens.streaming.runner import EVERY_5_SECONDS, StreamFailure, start_foreach

    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, _messages(spark, 1))
    stream = TopicLog(path=log_dir).read_stream(spark)

    def boom(batch, batch_id):
        raise ValueError("made-up failure for the test")

    steady = start_foreach(stream, lambda b, i: None, str(tmp_path / "cp1"), "steady", EVERY_5_SECONDS)
    failing = start_foreach(stream, boom, str(tmp_path / "cp2"), "failing", EVERY_5_SECONDS)
    with pytest.raises(StreamFailure) as err:
        await_all([steady, failing], 120)
    assert "failing" in str(err.value)
    assert not steady.isActive and not failing.isActive


def test_rocksdb_state_store_gives_the_same_result(spark, tmp_path):
    from spendlens.streaming.runner import use_rocksdb_state

    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    use_rocksdb_state(spark)
    try:
        log_dir = str(tmp_path / "log")
        _write_chunks(spark, log_dir, _messages(spark, 2))
        job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
        _run(lambda j: sj.start_category_metrics(spark, j), job)
        expected = sr.category_metrics(spark.read.schema(ENVELOPE).parquet(log_dir))
        assert normalised_rows(read_snapshot(spark, job.result).collect()) == normalised_rows(expected.collect())
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)


def test_a_batch_replayed_after_a_crash_gives_the_same_result(spark, tmp_path):
    from spendlens.streaming.runner import StreamFailure, snapshot_sink

    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, _messages(spark, 3))
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    write = snapshot_sink(job.result)
    crashed = []

    def crash_once_after_writing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash after the output was written")

    def start():
        df = sr.category_metrics(job.stream(spark))
        writer = df.writeStream.outputMode("complete").option("checkpointLocation", job.checkpoint()).foreachBatch(crash_once_after_writing)
        return writer.trigger(availableNow=True).start()

    with pytest.raises(StreamFailure):
        await_all([start()], 300)
    await_all([start()], 300)
    expected = sr.category_metrics(spark.read.schema(ENVELOPE).parquet(log_dir))
    assert normalised_rows(read_snapshot(spark, job.result).collect()) == normalised_rows(expected.collect())


def test_totals_are_not_added_twice_after_a_crash(spark, tmp_path, monkeypatch):
    from spendlens.streaming import runner
    from spendlens.streaming.runner import StreamFailure

    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, _messages(spark, 3))
    job = sj.StreamJob(TopicLog(path=log_dir), str(tmp_path / "job"), max_files_per_trigger=1)
    cust = typed_customers(fixtures.customers(spark))
    real_start = runner.start_foreach
    crashed = []

    def start_with_crash(df, fn, checkpoint, name, trigger=runner.AVAILABLE_NOW, mode="append"):
        def wrapped(batch, batch_id):
            fn(batch, batch_id)
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                raise RuntimeError("made-up crash after the output was written")

        return real_start(df, wrapped, checkpoint, name, trigger, mode)

    monkeypatch.setattr(sj, "start_foreach", start_with_crash)
    with pytest.raises(StreamFailure):
        await_all([sj.start_monthly_segments(spark, job, cust)], 300)
    await_all([sj.start_monthly_segments(spark, job, cust)], 300)
    batch_log = spark.read.schema(ENVELOPE).parquet(log_dir)
    expected = sr.monthly_segments(batch_log, sr.customer_lines(cust, "state", "age_band"))
    assert normalised_rows(read_snapshot(spark, job.result).collect()) == normalised_rows(expected.collect())


def test_streaming_entry_job_decodes_once_and_equals_batch(spark, tmp_path):
    from spendlens.plans import replay

    cust = typed_customers(fixtures.customers(spark))
    chunks = _messages(spark, 4)
    log_dir = str(tmp_path / "log")
    _write_chunks(spark, log_dir, chunks[:3])
    folder = str(tmp_path / "reports")
    for more in (False, True):
        if more:
            _write_chunks(spark, log_dir, chunks[3:])
        results = replay.run_streaming_reports(spark, TopicLog(path=log_dir), cust, folder, timeout_s=300, max_files_per_trigger=1)
        log = spark.read.schema(ENVELOPE).parquet(log_dir)
        expected = {
            "stream_category_metrics": sr.category_metrics(log),
            "stream_city_spend": sr.city_spend(log),
            "stream_top_customers": sr.top_customers(log, sr.customer_lines(cust, "name", "state")),
        }
        for name, exp in expected.items():
            got = read_snapshot(spark, results[name]).select(*exp.columns)
            assert normalised_rows(got.collect()) == normalised_rows(exp.collect()), name


def test_a_replaced_log_file_stops_the_job(spark, tmp_path):
    log = tmp_path / "log +é 1"
    _write_chunks(spark, str(log), _messages(spark, 2))
    job = sj.StreamJob(TopicLog(path=str(log)), str(tmp_path / "job"))
    await_all([sj.start_category_metrics(spark, job)])
    await_all([sj.start_category_metrics(spark, job)])  # nothing has changed
    file = next(path for path in log.rglob("*.parquet"))
    file.write_bytes(file.read_bytes())
    os.utime(file, (1_700_000_000, 1_700_000_000))
    with pytest.raises(sj.ReplacedLogFile, match=file.name):
        sj.start_category_metrics(spark, job)


def test_running_report_on_the_console(spark, tmp_path):
    _write_chunks(spark, str(tmp_path / "log"), _messages(spark, 1))
    report = sr.city_spend(TopicLog(path=str(tmp_path / "log")).read_stream(spark, ["transacoes"]))
    query = runner.start_console(report, "console_city_spend", runner.AVAILABLE_NOW)
    await_all([query])
    progress = query.recentProgress
    assert sum(batch["numInputRows"] for batch in progress) > 0
    assert all("ConsoleTable" in batch["sink"]["description"] for batch in progress)


def test_the_replay_job_publishes_and_reports(spark, tmp_path):
    results = replay.replay_and_report(spark, fixtures.customers(spark), fixtures.transactions(spark), str(tmp_path))
    log = TopicLog(path=f"{tmp_path}/log").read(spark)
    assert {r.topic: r["count"] for r in log.groupBy("topic").count().collect()} == {"clientes": 6, "transacoes": 8}
    assert {r.report: r.result_rows for r in replay.report_status(spark, results).collect()} == {
        "stream_category_metrics": 3, "stream_city_spend": 3, "stream_top_customers": 5
    }
