"""Folding of category spellings, lateness flags and plan shapes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from spendlens.functions.parsing import fold_text
from spendlens.operators import messages
from spendlens.operators.prepare import typed_transactions
from spendlens.schemas import ENVELOPE
from tests import fixtures


def test_fold_text(spark):
    words = ["Saúde", "saude", " SAUDE\t", "Saúde", "Eletrônicos", None, "Ça", "İ", "\u00a0Lazer\u3000"]
    got = [r.f for r in spark.createDataFrame([(w,) for w in words], "w string").select(fold_text("w").alias("f")).collect()]
    assert got == ["saude", "saude", "saude", "saude", "eletronicos", None, "ca", "i", "lazer"]


def test_late_and_future_messages(spark):
    t = dt.datetime(2024, 3, 31, 23, 30)

    def body(i, day):
        return (None, f'{{"id_transacao": {i}, "data": "{day}"}}'.encode(), "transacoes", 0, i, t)

    rows = [body(1, "2024-03-01"), body(2, "2024-02-29"), body(3, "2024-04-01"), body(4, "2024-03-31"), body(5, "bad")]
    got = {r.offset: (r.transaction_id, r.lag_days, r.status) for r in messages.late_transaction_messages(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == {2: ("2", 31, "late"), 3: ("3", -1, "future")}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "tx")
    fixtures.transactions(spark).write.parquet(path)
    log = spark.createDataFrame([(None, b"{}", "transacoes", 0, 1, None)], ENVELOPE)
    log_path = str(tmp_path / "log")
    log.write.parquet(log_path)
    plan = _plan(messages.decoded_transactions(spark.read.parquet(log_path)))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transacoes)]" in plan.replace("\n", " ")
    tx_plan = _plan(typed_transactions(spark.read.parquet(path)).select("transaction_id"))
    assert "ReadSchema: struct<id_transacao:string>" in tx_plan
