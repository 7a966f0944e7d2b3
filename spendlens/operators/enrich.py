"""Row-level joins of transactions to customers and the SQL view over them.

Joined rows pair every transaction line with every customer line of the
same id (exact text; null and empty ids never match), so repeated customer
lines multiply rows, as an inner equi-join does.  Filters are applied before
the join so that Spark pushes them to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.joins import skew_safe_join
from spendlens.operators.prepare import with_calendar
from spendlens.operators.reports import known_customer_ids

ENRICHED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount",
    "date",
    "category",
    "city",
    "name",
    "age",
    "email",
    "state",
    "year",
    "month",
    "age_band",
]

# Source names of the enriched columns, as exposed by the SQL view.
VIEW_NAMES = {
    "transaction_id": "id_transacao",
    "customer_id": "id_cliente",
    "amount": "valor_reais",
    "date": "data",
    "category": "categoria",
    "city": "cidade",
    "name": "nome",
    "age": "idade",
    "email": "email",
    "state": "estado",
    "year": "ano",
    "month": "mes",
    "age_band": "faixa_etaria",
}

VIEW_NAME = "vw_transacoes"

# Default query over the view: monthly segments with amounts summed in cents.
MONTHLY_SEGMENTS_SQL = """
SELECT ano, mes, estado, faixa_etaria,
       COUNT(*) AS total_transacoes,
       CAST(ROUND(SUM(CAST(valor_reais AS DECIMAL(20, 2))), 2) AS DOUBLE) AS total_gasto
FROM vw_transacoes
GROUP BY ano, mes, estado, faixa_etaria
ORDER BY ano DESC NULLS LAST, mes DESC NULLS LAST, total_gasto DESC NULLS LAST,
         estado ASC NULLS LAST, faixa_etaria ASC NULLS LAST
"""


def enriched_transactions(tx: DataFrame, customers: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Transactions joined to customers with year, month and age band."""
    facts = with_calendar(tx.where(F.col("customer_id").isNotNull()).drop("cents"))
    dim = customers.where(F.col("customer_id").isNotNull())
    return skew_safe_join(facts, dim, "customer_id", "inner", hot_share).select(*ENRICHED_COLUMNS)


def high_value_transactions(tx: DataFrame, customers: DataFrame, threshold: float = 500, hot_share: float | None = None) -> DataFrame:
    """Joined transactions whose amount is strictly above ``threshold``."""
    facts = tx.where(F.col("customer_id").isNotNull() & (F.col("amount") > F.lit(threshold))).select(
        "transaction_id", "customer_id", "amount", "date", "category", "city"
    )
    dim = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "name", "state")
    return skew_safe_join(facts, dim, "customer_id", "inner", hot_share).select(
        "transaction_id", "customer_id", "name", "state", "amount", "date", "category", "city"
    )


def orphan_transactions(tx: DataFrame, customers: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Transaction lines whose customer id is null or matches no customer line."""
    facts = tx.select("transaction_id", "customer_id", "amount")
    # A null id is an orphan by definition; joining such lines would bring them into one task.
    named = facts.where(F.col("customer_id").isNotNull())
    orphans = skew_safe_join(named, known_customer_ids(customers), "customer_id", "left_anti", hot_share)
    return orphans.select(facts.columns).unionByName(facts.where(F.col("customer_id").isNull()))


def register_view(enriched: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register the enriched rows under source column names as a temp view."""
    view = enriched.select(*[F.col(c).alias(VIEW_NAMES[c]) for c in ENRICHED_COLUMNS])
    view.createOrReplaceTempView(name)
    return view


def enriched_view_sql(spark: SparkSession, enriched: DataFrame, sql: str = MONTHLY_SEGMENTS_SQL) -> DataFrame:
    """Run SQL text over the enriched rows exposed as ``vw_transacoes``."""
    register_view(enriched)
    return spark.sql(sql)
