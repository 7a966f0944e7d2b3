"""Small hand-made exports for edge cases.  All names and values are made up."""

from __future__ import annotations

CUSTOMER_COLUMNS = "id_cliente string, nome string, idade string, email string, estado string"
TRANSACTION_COLUMNS = "id_transacao string, id_cliente string, data string, valor string, categoria string, cidade string"

EDGE_CUSTOMERS = [
    ("1", "Inês", "29", "a@example.com", "SP"),
    ("2", "Bento", "30", "b@example.com", "SP"),
    ("3", "Caio", "59", "c@example.com", "RJ"),
    ("4", "Dora", "60", "d@example.com", "RJ"),
    ("5", "Eli", None, "e@example.com", "BA"),
    ("6", "Flor", "18", "f@example.com", "BA"),
]

EDGE_TRANSACTIONS = [
    ("t1", "1", "2023-12-31", "500.00", "food", "São Paulo"),
    ("t2", "2", "2024-01-01", "500.01", "food", "São Paulo"),
    ("t3", "3", "2024-02-29", "100.00", "tech", "Recife"),
    ("t4", "3", "2024-02-01", None, "tech", "Recife"),
    ("t5", "4", "2024-02-10", "100.00", "tech", "Manaus"),
    ("t6", "5", "2024-02-11", "10.00", None, "Manaus"),
    ("t7", "CLI0001", "2024-02-12", "900.00", "food", "Recife"),
    ("t8", None, "2024-02-13", "40.00", "tech", "Manaus"),
]


def customers(spark, rows=EDGE_CUSTOMERS):
    return spark.createDataFrame(rows, CUSTOMER_COLUMNS)


def transactions(spark, rows=EDGE_TRANSACTIONS):
    return spark.createDataFrame(rows, TRANSACTION_COLUMNS)
