"""Reports over customers kept current from their topic equal a plain computation,
in whatever order messages arrive. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from spendlens.schemas import ENVELOPE
from spendlens.sources.storage import read_snapshot
from spendlens.sources.topics import TopicLog
from spendlens.streaming import current_customers
from spendlens.streaming.jobs import StreamJob
from spendlens.streaming.runner import await_all

START = dt.datetime(2024, 3, 1)


def made_up_messages(chance):
    """Customers 0 to 5 and an unknown one; 5 has only late messages; few distinct times, so many are equal."""
    rows = []
    for offset in range(160):
        at = START + dt.timedelta(hours=chance.randrange(30))
        if offset % 4 == 0:
            who = chance.randrange(5)
            body = {"id_cliente": str(who), "nome": f"N{who}", "idade": chance.choice([20, 40, 70, None]), "estado": chance.choice(["SP", "RJ", None])}
            rows.append(("clientes", body, offset % 3, offset, at))
        else:
            who = chance.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, "", None])
            day = chance.choice(["2024-01-31", "2024-02-01", "2024-2-1", None])
            amount = chance.choice([10.005, 20.0, -5.5, None])
            rows.append(("transacoes", {"id_transacao": "t", "id_cliente": who, "valor": amount, "data": day}, offset % 3, offset, at))
    rows.append(("clientes", {"id_cliente": "5", "nome": "N5", "idade": 30, "estado": "BA"}, 0, 900, START + dt.timedelta(days=9)))
    rows.append(("transacoes", ["not an object"], 0, 901, START))
    return rows


def expected(rows):
    known = defaultdict(list)
    for topic, body, partition, offset, at in rows:
        if topic == "clientes":
            known[body["id_cliente"]].append(((at, partition, offset), body))
    sums, spend = defaultdict(lambda: [0, None]), defaultdict(lambda: None)
    for topic, body, _, _, at in rows:
        versions = sorted(known[str(body["id_cliente"])], key=lambda v: v[0]) if topic == "transacoes" and isinstance(body, dict) else []
        if not versions:
            continue
        customer = [v for place, v in versions if place[0] <= at][-1:] or [versions[0][1]]
        state, age = customer[0]["estado"], customer[0]["idade"]
        year, month = (int(x) for x in body["data"].split("-")[:2]) if body["data"] in ("2024-01-31", "2024-02-01") else (None, None)
        band = "jovem" if age is not None and age < 30 else "adulto" if age is not None and age < 60 else "idoso"
        cents = None if body["valor"] is None else Decimal({10.005: "10.01"}.get(body["valor"], str(body["valor"])))
        segment = sums[year, month, state, band]
        segment[0] += 1
        who = str(body["id_cliente"]), customer[0]["nome"], state
        spend[who] = spend[who]
        if cents is not None:
            segment[1] = (segment[1] or 0) + cents
            spend[who] = (spend[who] or 0) + cents
    top = sorted(spend.items(), key=lambda item: (item[1] is None, -(item[1] or 0), item[0][0], item[0][1], item[0][2] is None, item[0][2] or ""))
    return {(*k, n, None if t is None else float(t)) for k, (n, t) in sums.items()}, [(*k, None if t is None else float(t)) for k, t in top[:4]]


@pytest.mark.parametrize("order", ["by offset", "customers last"])
def test_reports_follow_late_customers_and_restarts(spark, tmp_path, order):
    rows = made_up_messages(random.Random(4))
    if order != "by offset":
        rows.sort(key=lambda row: row[0] == "clientes")
    log = TopicLog(path=f"{tmp_path}/log")
    job = StreamJob(log, f"{tmp_path}/job", max_files_per_trigger=1)
    for begin in (0, 70, 110):  # a restart before each part
        part = rows[begin : {0: 70, 70: 110, 110: None}[begin]]
        for half in (part[::2], part[1::2]):
            frame = [(None, json.dumps(body).encode(), topic, partition, offset, at) for topic, body, partition, offset, at in half]
            spark.createDataFrame(frame, ENVELOPE).coalesce(1).write.mode("append").parquet(log.path)
        await_all([current_customers.start_current_customer_reports(spark, job, k=4)])
        segments, top = expected(rows[: begin + len(part)])
        # Without any pair yet, the reports have no rows and no version.
        found = [read_snapshot(spark, path) for path in (job.result, current_customers.top_customers_path(job))]
        assert {tuple(row) for row in (found[0].collect() if found[0] else [])} == segments
        assert sorted(map(tuple, found[1].collect() if found[1] else []), key=repr) == sorted(top, key=repr)
