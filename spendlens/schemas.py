"""Table layouts and the mapping between source and English column names.

The exports and the JSON messages use the source system's Portuguese field
names; the library works with English names.  Readers apply the mapping,
writers and encoders apply its inverse, so both spellings round-trip.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source field name -> library column name.
CUSTOMER_NAMES = {
    "id_cliente": "customer_id",
    "nome": "name",
    "idade": "age",
    "email": "email",
    "estado": "state",
}
TRANSACTION_NAMES = {
    "id_transacao": "transaction_id",
    "id_cliente": "customer_id",
    "valor": "amount",
    "data": "date",
    "categoria": "category",
    "cidade": "city",
}

# Column order of the CSV exports (all text).
CUSTOMER_EXPORT_COLUMNS = ["id_cliente", "nome", "idade", "email", "estado"]
TRANSACTION_EXPORT_COLUMNS = ["id_transacao", "id_cliente", "data", "valor", "categoria", "cidade"]

# Columns the batch job cannot run without.
CUSTOMER_REQUIRED = ["id_cliente"]
TRANSACTION_REQUIRED = ["id_transacao", "id_cliente", "valor", "data"]

# Body of a message on the transaction topic.
TRANSACTION_MESSAGE = T.StructType(
    [
        T.StructField("id_transacao", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("cidade", T.StringType()),
    ]
)

# Body of a message on the customer topic.
CUSTOMER_MESSAGE = T.StructType(
    [
        T.StructField("id_cliente", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("email", T.StringType()),
        T.StructField("estado", T.StringType()),
    ]
)

# One message of a topic log, as a Kafka source returns it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Topic names used by the service.
TRANSACTION_TOPIC = "transacoes"
CUSTOMER_TOPIC = "clientes"
DEAD_LETTER_TOPIC = "transacoes_dlq"
