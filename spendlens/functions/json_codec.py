"""JSON encoding and decoding of message bodies as column expressions.

Decoding is permissive and by field name: text fields take a JSON string as
it is and any other JSON value as its JSON text (7 gives '7'); a double field
takes JSON numbers, including the bare tokens NaN and Infinity, and gives null
for anything else; missing fields are null and extra fields are ignored.  A
body that is null, empty, not JSON or not a JSON object gives null fields.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.binding import let
from spendlens.functions.json_text import split_document

# Shapes of JSON scalars, used to tell a non-object value from broken text.
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity"
_JSON_STRING = r'"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_JSON_SCALAR = rf"^[ \t\r\n]*({_JSON_NUMBER}|true|false|null|{_JSON_STRING})[ \t\r\n]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    return _col(value).cast("string")


_PARTS = pa.struct([("accepted", pa.bool_()), ("key", pa.string()), ("value", pa.string())])


# Options of every decoder.  Stating them also keeps the optimizer from
# splitting one decode into a separate parse per extracted field.
DECODE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _only_document(text: Column, schema: T.DataType) -> Column:
    """The one JSON object that ``text`` holds, or null.

    The parser stops after the first value of a text. Read as the inside of an
    array, a text with anything after its object is broken or has more than
    one element.
    """
    text = F.when(F.is_valid_utf8(text), text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), DECODE_OPTIONS)
    return let(parsed, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def decode_fields(text: Column | str, schema: T.StructType) -> Column:
    """Struct of the named fields of a JSON object body (see module doc)."""
    return _only_document(_col(text), schema)


def decoded_columns(text: Column | str, schema: T.StructType, columns: Callable[[Column], list[Column]]) -> Column:
    """Named ``columns`` of the struct that ``decode_fields`` gives, to be selected.

    The body is parsed once per message, however many columns use it and
    wherever later filters on them end up.
    """
    return F.inline(F.transform(F.array(decode_fields(text, schema)), lambda fields: F.struct(*columns(fields))))


def as_object(text: Column | str) -> Column:
    """The top-level fields of a JSON object body as a map of JSON texts.

    Null when the body is not a JSON object.  Bare NaN and Infinity are
    accepted as numbers.
    """
    return _only_document(_col(text), T.MapType(T.StringType(), T.StringType()))


def is_object(text: Column | str) -> Column:
    """True when the body is a JSON object, false otherwise (never null)."""
    return F.coalesce(as_object(text).isNotNull(), F.lit(False))


def body_problem(text: Column | str) -> Column:
    """Why a body is not a JSON object, or null when it is one.

    'empty' for null or zero-length bodies; 'not_object' for valid JSON that
    is an array, string, number, true, false or null; 'not_json' otherwise.
    """
    text = _col(text)
    is_array = F.from_json(text, T.ArrayType(T.StringType())).isNotNull()
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(as_object(text).isNotNull(), F.lit(None).cast("string"))
        .when(is_array | text.rlike(_JSON_SCALAR), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def encode_json(*cols: Column) -> Column:
    """One JSON object of the given named columns; nulls are written as JSON
    null, never left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def document_parts(text: Column | str) -> Column:
    """Struct (accepted, key, value) of a JSON document.

    accepted is true for JSON objects; otherwise key and value are null. key
    is the top-level ``key`` field as text: a string as it is, a number, object
    or array as its JSON text without spaces, null when absent or null. value
    is the document without that field, and otherwise as it was written:
    numbers, the order of fields and repeated names stay. Built-in JSON
    functions would write all of these anew.
    """

    @F.arrow_udf("accepted boolean, key string, value string")
    def split(texts: pa.Array) -> pa.Array:
        parts = [split_document(text) for text in texts.to_pylist()]
        return pa.array([dict(zip(("accepted", "key", "value"), part)) for part in parts], _PARTS)

    return split(_col(text))
