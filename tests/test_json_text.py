"""JSON documents are split without rewriting them. All documents are made up for the tests."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.functions.json_codec import document_parts
from spendlens.functions.json_text import split_document
from spendlens.operators.messages import decoded_transactions
from spendlens.schemas import ENVELOPE

CASES = {
    '{"key": 1.50, "a": 2.00}': (True, "1.50", '{"a": 2.00}'),
    '{"z":1,"key":{"b": 1, "a": "x  y"},"a":{"key":1e2}}': (True, '{"b":1,"a":"x  y"}', '{"z":1,"a":{"key":1e2}}'),
    '{"a":1,"a":2}': (True, None, '{"a":1,"a":2}'),
    '{"key":1,"a":0,"key":"\\u00e9\\n"}': (True, "é\n", '{"a":0}'),
    '{"k\\u0065y":[1, [ ] ]}': (True, "[1,[]]", "{}"),
    ' { } ': (True, None, " { } "),
    '{"key":null,"b":"\\"}"}': (True, None, '{"b":"\\"}"}'),
    '{"key":"\\ud83d"}': (True, "?", "{}"),
    **dict.fromkeys(
        [None, "", " ", "text", "[1]", "7", '{"a":1} x', '{"a":1}{', '{"a":}', '{"a" 1}', '{a:1}', '{"a":1,}', "{,}", '{"a":01}', '{"a":NaN}', "{'a':1}", '{"a":"\n"}', '{"a":' * 5000],
        (False, None, None),
    ),
}


def test_documents_are_split_as_written(spark):
    rows = spark.createDataFrame([(text,) for text in CASES], "text string").select("text", document_parts("text").alias("p"))
    assert {r.text: tuple(r.p) for r in rows.collect()} == CASES


values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(st.characters(codec="utf-8")),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(document=st.dictionaries(st.sampled_from(["key", "a", "b", "c"]), values), indent=st.sampled_from([None, 2]))
def test_any_document_keeps_its_other_fields(document, indent):
    accepted, key, value = split_document(json.dumps(document, indent=indent))
    assert accepted and json.loads(value) == {k: v for k, v in document.items() if k != "key"}
    own = document.get("key")
    assert key == (own if own is None or isinstance(own, str) else json.dumps(own, separators=(",", ":")))


@pytest.mark.parametrize("flag", [False, True])
def test_a_body_is_parsed_once(spark, flag):
    decoded = decoded_transactions(spark.createDataFrame([], ENVELOPE), ["offset"], with_object_flag=flag)
    wanted = decoded.where("is_object") if flag else decoded.where("amount > 5 and city is not null")
    assert wanted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
