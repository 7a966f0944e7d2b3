"""Decoding, quarantining and encoding of topic messages.

All functions take message envelopes (key, value, topic, partition, offset,
timestamp) and work on batch and streaming frames alike, except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.binding import let
from spendlens.functions.json_codec import (
    as_object,
    body_problem,
    body_text,
    decode_fields,
    decoded_columns,
    document_parts,
    encode_json,
)
from spendlens.functions.parsing import INTEGER_SHAPE, amount_value, blank_to_null, fold_text, parse_age, strict_date, utc_date
from spendlens.schemas import (
    CUSTOMER_MESSAGE,
    CUSTOMER_NAMES,
    CUSTOMER_TOPIC,
    TRANSACTION_MESSAGE,
    TRANSACTION_NAMES,
    TRANSACTION_REQUIRED,
    TRANSACTION_TOPIC,
)

_META = ["partition", "offset", "timestamp"]
_AMOUNT = next(source for source, name in TRANSACTION_NAMES.items() if name == "amount")


def on_topic(log: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (exact name)."""
    return log.where(F.col("topic") == F.lit(topic))


def decoded_transactions(log: DataFrame, keep: list[str] | None = None, with_object_flag: bool = False) -> DataFrame:
    """Transaction topic messages decoded to the six transaction fields.

    ``keep`` lists envelope columns to carry along (for example partition,
    offset, timestamp).  With ``with_object_flag`` an ``is_object`` column
    tells JSON objects from other bodies.
    """
    text = body_text("value")

    def columns(fields: Column) -> list[Column]:
        # The parser reads a quoted "NaN" or "Infinity" as a number too.
        amount = fields[_AMOUNT]
        quoted = (F.isnan(amount) | (F.abs(amount) == float("inf"))) & text.rlike(rf'"{_AMOUNT}"\s*:\s*"')
        read = {source: fields[source] for source in TRANSACTION_NAMES} | {_AMOUNT: F.when(~F.coalesce(quoted, F.lit(False)), amount)}
        flag = [fields.isNotNull().alias("is_object")] if with_object_flag else []
        return [read[source].alias(name) for source, name in TRANSACTION_NAMES.items()] + flag

    return on_topic(log, TRANSACTION_TOPIC).select(*(keep or []), decoded_columns(text, TRANSACTION_MESSAGE, columns))


def decoded_customers(log: DataFrame, keep: list[str] | None = None, with_object_flag: bool = False) -> DataFrame:
    """Customer topic messages decoded to the five customer fields."""

    def columns(fields: Column) -> list[Column]:
        flag = [fields.isNotNull().alias("is_object")] if with_object_flag else []
        return [fields[source].alias(name) for source, name in CUSTOMER_NAMES.items()] + flag

    return on_topic(log, CUSTOMER_TOPIC).select(*(keep or []), decoded_columns(body_text("value"), CUSTOMER_MESSAGE, columns))


def malformed_messages(log: DataFrame) -> DataFrame:
    """Transaction messages whose body is not a JSON object, with the reason:
    'empty', 'not_json' or 'not_object'."""
    return (
        on_topic(log, TRANSACTION_TOPIC)
        .select("partition", "offset", body_problem(body_text("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def republished_messages(log: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same topic, key and value bytes."""
    return (
        log.groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") > 1)
        .select(
            "topic",
            body_text("key").alias("key"),
            body_text("value").alias("value"),
            "copies",
            "first_timestamp",
            "last_timestamp",
        )
    )


DEDUP_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount",
    "date",
    "category",
    "city",
    "partition",
    "offset",
    "timestamp",
    "copies",
]


def first_copy_per_transaction(decoded: DataFrame) -> DataFrame:
    """One row per transaction id: the copy with the smallest timestamp, then
    partition, then offset, with the number of copies.

    ``decoded`` holds decoded transaction fields plus partition, offset and
    timestamp, and optionally a ``copies`` column from an earlier round
    (this makes the function usable as an incremental merge).  Implemented as
    an aggregate with a struct minimum, so copies are combined on the map
    side and no per-id list is ever built.
    """
    copies = F.coalesce(F.col("copies"), F.lit(1)) if "copies" in decoded.columns else F.lit(1)
    order = F.struct(
        "timestamp",
        "partition",
        "offset",
        "customer_id",
        "amount",
        "date",
        "category",
        "city",
    )
    return (
        decoded.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(order).alias("_first"), F.sum(copies).cast("long").alias("copies"))
        .select("transaction_id", "_first.*", "copies")
        .select(*DEDUP_COLUMNS)
    )


def dedup_transaction_messages(log: DataFrame) -> DataFrame:
    """Decoded transaction messages with republished copies dropped."""
    return first_copy_per_transaction(decoded_transactions(log, keep=_META))


def late_transaction_messages(log: DataFrame, window_days: int = 30) -> DataFrame:
    """Transaction messages dated more than ``window_days`` before their
    arrival day ('late') or after it ('future')."""
    d = decoded_transactions(log, keep=["partition", "offset", "timestamp"])
    dated = d.select(
        "partition",
        "offset",
        "transaction_id",
        strict_date("date").alias("transaction_date"),
        utc_date("timestamp").alias("arrival_date"),
    ).where(F.col("transaction_date").isNotNull())
    lag = F.datediff("arrival_date", "transaction_date")
    return (
        dated.withColumn("lag_days", lag.cast("int"))
        .withColumn(
            "status",
            F.when(F.col("lag_days") > window_days, F.lit("late")).when(F.col("lag_days") < 0, F.lit("future")),
        )
        .where(F.col("status").isNotNull())
        .select("partition", "offset", "transaction_id", "transaction_date", "arrival_date", "lag_days", "status")
    )


def category_spellings(transaction_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Every spelling of a category in the export ('csv') and on the
    transaction topic ('topic'), with counts and its folded form."""
    csv = transaction_rows.select(F.lit("csv").alias("source"), F.col("categoria").alias("category"))
    topic = decoded_transactions(log, with_object_flag=True).where("is_object").select(
        F.lit("topic").alias("source"), "category"
    )
    counted = csv.unionByName(topic).groupBy("source", "category").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("folded", fold_text("category"))


def customer_messages(customer_rows: DataFrame) -> DataFrame:
    """Customer lines as messages for topic 'clientes', keyed by id.

    Text fields become JSON strings, idade a JSON number when it reads as an
    integer, nulls JSON null.
    """
    value = encode_json(
        F.col("id_cliente"),
        F.col("nome"),
        parse_age("idade").alias("idade"),
        F.col("email"),
        F.col("estado"),
    )
    return customer_rows.select(
        F.lit(CUSTOMER_TOPIC).alias("topic"), blank_to_null("id_cliente").alias("key"), value.alias("value")
    )


def transaction_value(rows: DataFrame):
    """JSON body of a transaction line under its source field names."""
    return encode_json(
        F.col("id_transacao"),
        F.col("id_cliente"),
        F.col("data"),
        amount_value("valor").alias("valor"),
        F.col("categoria"),
        F.col("cidade"),
    )


def transaction_messages(transaction_rows: DataFrame, topic: str = TRANSACTION_TOPIC, keyed: bool = True) -> DataFrame:
    """Transaction lines as messages, keyed by the transaction id text or unkeyed."""
    key = F.col("id_transacao") if keyed else F.lit(None).cast("string")
    return transaction_rows.select(
        F.lit(topic).alias("topic"), key.alias("key"), transaction_value(transaction_rows).alias("value")
    )


def json_documents(requests: DataFrame) -> DataFrame:
    """Posted JSON bodies split into message key and value.

    accepted is true for JSON objects.  key is the top-level key field as
    text, value the object without it; both are null for rejected bodies.
    """
    parts = requests.select("request_id", "topic", document_parts("body").alias("parts"))
    return parts.select("request_id", "topic", "parts.key", "parts.value", "parts.accepted")


def missing_messages(customer_rows: DataFrame, transaction_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Messages for the export lines that their topic does not hold yet.

    A line is held when a JSON object of the topic equals it in every source
    field, numbers compared as numbers and empty text as null. Lines and
    messages are grouped by these fields together, which needs no join.
    """
    age = F.trim("idade")
    age = F.when(age.rlike(INTEGER_SHAPE), age.try_cast("double"))
    sides = [
        (CUSTOMER_TOPIC, CUSTOMER_NAMES, "id_cliente", "idade", customer_rows.withColumn("idade", age)),
        (TRANSACTION_TOPIC, TRANSACTION_NAMES, "id_transacao", "valor", transaction_rows.withColumn("valor", amount_value("valor"))),
    ]
    found = []
    for topic, names, key, number, lines in sides:
        schema = ", ".join(f"{name} {'double' if name == number else 'string'}" for name in names)
        decoded = on_topic(log, topic).select(decode_fields(body_text("value"), T.StructType.fromDDL(schema)).alias("_object"))
        held = decoded.where("_object is not null").select("_object.*")
        both = lines.select(*names, F.lit(False).alias("_held")).unionByName(held.withColumn("_held", F.lit(True)))
        finite = F.when(F.abs(number) < float("inf"), F.col(number))
        fields = [finite.alias(number) if name == number else blank_to_null(name).alias(name) for name in names]
        missing = both.groupBy(*fields).agg(F.max("_held").alias("_held")).where("not _held")
        if number == "idade":
            # Ages are whole numbers, and readers expect them without a fraction.
            missing = missing.withColumn(number, F.col(number).try_cast("decimal(38,0)"))
        found.append(missing.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), encode_json(*map(F.col, names)).alias("value")))
    return found[0].unionByName(found[1])


def transaction_problems(value: str = "value") -> Column:
    """The checks that a transaction message fails, as an array of
    (check_name, field): its body is a JSON object, it has every required
    field, and its date is a real day."""

    def problem(check: str, field: str | None) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(field).cast("string").alias("field"))


    def problems(fields: Column) -> Column:
        absent = [F.when(~F.map_contains_key(fields, name), problem("required_column", name)) for name in TRANSACTION_REQUIRED]
        date = F.try_element_at(fields, F.lit("data"))
        bad_date = F.when(F.map_contains_key(fields, "data") & strict_date(date).isNull(), problem("valid_date", "data"))
        return F.when(fields.isNull(), F.array(problem("json_object", None))).otherwise(F.array_compact(F.array(*absent, bad_date)))

    return let(as_object(body_text(value)), problems)
