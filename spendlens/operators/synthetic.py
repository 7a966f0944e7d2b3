"""Reproducible synthetic customer and transaction tables of any size.

Rows come from ``spark.range`` and every random draw is a hash of
(seed, field, row number): the first 15 hex digits of an MD5 digest, read as
a number.  A draw therefore depends only on the parameters and the row, never
on partitioning, task order or retries, and other engines can reproduce it.

Two value profiles are offered: 'seed' (the bulk sample data) and 'live'
(the shape of the live feed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# State codes of the seed profile: the 27 Brazilian federative units.
SEED_STATES = "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
# State codes of the live feed.
LIVE_STATES = "SP RJ MG BA DF PR PE CE RS AM".split()
# Spending categories of the seed profile.
SEED_CATEGORIES = ["mercado", "eletronico", "vestuario", "farmacia", "restaurante"]
# Spending categories of the live feed.
LIVE_CATEGORIES = ["Alimentação", "Transporte", "Lazer", "Saúde", "Educação", "Vestuário", "Eletrônicos"]
# Cities of the live feed.
LIVE_CITIES = [
    "São Paulo",
    "Rio de Janeiro",
    "Belo Horizonte",
    "Salvador",
    "Brasília",
    "Curitiba",
    "Recife",
    "Fortaleza",
    "Porto Alegre",
    "Manaus",
]
# Age ranges, inclusive.
SEED_AGES = (18, 70)
LIVE_AGES = (18, 80)
# Amounts in cents, inclusive: 10.00 to 1000.00.
AMOUNT_CENTS = (1000, 100000)
# Days back from as_of a transaction date may fall.
SEED_DAYS = 365
LIVE_DAYS = 30

# Syllables for invented seed-profile names and towns.
_SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ra", "se", "ti", "vo", "za", "lu", "ma"]
# Buckets for the dense customer index; fixed so results never depend on settings.
_INDEX_BUCKETS = 1024

PROFILES = ("seed", "live")


def draw(seed: int, field: str, row: Column) -> Column:
    """Uniform 60-bit draw for ``field`` of a row, from MD5 of (seed, field, row)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(int(seed))), F.lit(field), row.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(u, F.lit(len(values))) + 1).cast("int"))


def _between(lo: int, hi: int, u: Column) -> Column:
    return (F.lit(lo) + F.pmod(u, F.lit(hi - lo + 1))).cast("int")


def _word(seed: int, field: str, row: Column, syllables: int) -> Column:
    parts = [_pick(_SYLLABLES, draw(seed, f"{field}{i}", row)) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


def synthetic_customers(spark: SparkSession, n: int, profile: str = "seed", seed: int = 42) -> DataFrame:
    """``n`` customers with unique ids, no nulls, in the given profile."""
    _check_profile(profile)
    if n < 1:
        raise ValueError("n must be at least 1")
    i = F.col("id")
    if profile == "seed":
        first, last = _word(seed, "first", i, 2), _word(seed, "last", i, 3)
        cols = [
            i.cast("string").alias("customer_id"),
            F.concat_ws(" ", first, last).alias("name"),
            _between(*SEED_AGES, draw(seed, "age", i)).alias("age"),
            F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@example.com")).alias("email"),
            _pick(SEED_STATES, draw(seed, "state", i)).alias("state"),
        ]
    else:
        cols = [
            F.format_string("CLI%04d", i).alias("customer_id"),
            F.concat(F.lit("Cliente "), i.cast("string")).alias("name"),
            _between(*LIVE_AGES, draw(seed, "age", i)).alias("age"),
            F.concat(F.lit("cliente"), i.cast("string"), F.lit("@email.com")).alias("email"),
            _pick(LIVE_STATES, draw(seed, "state", i)).alias("state"),
        ]
    return spark.range(1, n + 1).select(*cols)


def dense_index(ids: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Number the distinct values of ``key`` 0..m-1 without a global sort.

    Values are hashed into a fixed number of buckets, ranked within their
    bucket, and offset by the sizes of the buckets before them.  Only the
    bucket sizes (a fixed, small table) are combined in one place.
    """
    distinct = ids.select(key).where(F.col(key).isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(_INDEX_BUCKETS)))
    ranked = bucketed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    m = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    indexed = ranked.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket").select(
        key, (F.col("_offset") + F.col("_rank") - 1).cast("long").alias("_idx")
    )
    return indexed, int(m)


def _uuid4(seed: int, row: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(int(seed))), F.lit("uuid"), row.cast("string")))
    variant = _pick(["8", "9", "a", "b"], F.conv(F.substring(h, 17, 1), 16, 10).cast("long"))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-4"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def synthetic_transactions(
    spark: SparkSession,
    customer_ids: DataFrame,
    n: int,
    profile: str = "seed",
    seed: int = 42,
    as_of: dt.date | str = "2024-06-30",
) -> DataFrame:
    """``n`` transactions whose customer ids are drawn uniformly, with
    replacement, from the distinct non-null ``customer_id`` values given."""
    _check_profile(profile)
    if n < 1:
        raise ValueError("n must be at least 1")
    indexed, m = dense_index(customer_ids, "customer_id")
    if m == 0:
        raise ValueError("no customer ids to draw from")
    as_of_date = F.to_date(F.lit(str(as_of)))
    i = F.col("id")
    days = SEED_DAYS if profile == "seed" else LIVE_DAYS
    categories = SEED_CATEGORIES if profile == "seed" else LIVE_CATEGORIES
    if profile == "seed":
        tx_id = i.cast("string")
        city = F.concat(_word(seed, "city", F.pmod(draw(seed, "town", i), F.lit(97)), 2), F.lit(" do Sul"))
    else:
        tx_id = _uuid4(seed, i)
        city = _pick(LIVE_CITIES, draw(seed, "city", i))
    lo, hi = AMOUNT_CENTS
    rows = spark.range(1, n + 1).select(
        i,
        tx_id.alias("transaction_id"),
        F.pmod(draw(seed, "customer", i), F.lit(m)).alias("_idx"),
        (_between(lo, hi, draw(seed, "amount", i)) / 100).cast("double").alias("amount"),
        F.date_sub(as_of_date, _between(0, days - 1, draw(seed, "date", i))).alias("date"),
        _pick(categories, draw(seed, "category", i)).alias("category"),
        city.alias("city"),
    )
    return rows.join(indexed, "_idx").select("transaction_id", "customer_id", "amount", "date", "category", "city")
