"""Message decoding checked against a plain-Python decoder over the real log,
plus hand-made bodies for the cases the log may not hold."""

from __future__ import annotations

import json
import math
import os

import pytest

from spendlens.operators import messages
from spendlens.schemas import ENVELOPE
from spendlens.sources.topics import TopicLog

TX_FIELDS = ["id_transacao", "id_cliente", "valor", "data", "categoria", "cidade"]
CU_FIELDS = ["id_cliente", "nome", "idade", "email", "estado"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _parse(raw):
    if raw is None:
        return None
    try:
        return json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None


def decode_tx(raw):
    obj = _parse(raw)
    if not isinstance(obj, dict):
        return (None,) * 6
    out = []
    for f in TX_FIELDS:
        v = obj.get(f)
        if f == "valor":
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        else:
            out.append(_text(v))
    return tuple(out)


def decode_cu(raw):
    obj = _parse(raw)
    if not isinstance(obj, dict):
        return (None,) * 5
    out = []
    for f in CU_FIELDS:
        v = obj.get(f)
        if f == "idade":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        else:
            out.append(_text(v))
    return tuple(out)


def reason(raw):
    if raw is None or len(raw) == 0:
        return "empty"
    obj = _parse(raw)
    if obj is None and not _is_json_null(raw):
        return "not_json"
    return None if isinstance(obj, dict) else "not_object"


def _is_json_null(raw):
    try:
        return bytes(raw).decode("utf-8").strip(" \t\r\n") == "null"
    except UnicodeDecodeError:
        return False


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def log(spark, data_root):
    return TopicLog.table(os.path.join(data_root, "sf0.01")).read(spark)


def test_decode_transactions_matches_python_decoder(log):
    raw = [r.value for r in log.where("topic = 'transacoes'").select("value").collect()]
    expected = sorted((_key(decode_tx(v)) for v in raw), key=repr)
    got = sorted((_key(tuple(r)) for r in messages.decoded_transactions(log).collect()), key=repr)
    assert got == expected


def test_decode_customers_matches_python_decoder(log):
    raw = [r.value for r in log.where("topic = 'clientes'").select("value").collect()]
    expected = sorted((decode_cu(v) for v in raw), key=repr)
    got = sorted((tuple(r) for r in messages.decoded_customers(log).collect()), key=repr)
    assert got == expected


def test_malformed_reasons_match_python(log):
    rows = log.where("topic = 'transacoes'").select("partition", "offset", "value").collect()
    expected = sorted((r.partition, r.offset, reason(r.value)) for r in rows if reason(r.value))
    got = sorted(tuple(r) for r in messages.malformed_messages(log).collect())
    assert got == expected


# Made-up message bodies covering each decoding rule.
BODIES = [
    '{"id_cliente": 7, "valor": 1.5, "extra": 1}',
    '{"id_cliente": "7", "valor": "1.5"}',
    '{"valor": NaN, "id_transacao": 12, "data": {"a": 1}}',
    "{broken",
    "[1, 2]",
    "",
    None,
    '  {"categoria": "Saúde"}  ',
    "7",
    '"text"',
    "true",
    "null",
]


def test_decoding_rules_on_made_up_bodies(spark):
    rows = [(None if b is None else b.encode("utf-8"), "transacoes", 0, i) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(
        [(None, v, t, p, o, None) for v, t, p, o in rows], ENVELOPE
    )
    got = [_key(tuple(r)) for r in messages.decoded_transactions(df).collect()]
    expected = [_key(decode_tx(None if b is None else b.encode())) for b in BODIES]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    reasons = dict((r.offset, r.reason) for r in messages.malformed_messages(df).collect())
    assert reasons == {
        3: "not_json",
        4: "not_object",
        5: "empty",
        6: "empty",
        8: "not_object",
        9: "not_object",
        10: "not_object",
        11: "not_object",
    }
