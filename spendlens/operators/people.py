"""People registered under several customer ids, found in spite of typing errors.

Lines match when their emails are equal and their names differ by at most two
edits. Names are not compared with all others of their email, as one email can
stand in very many lines. Each name gives keys, at least one of which it shares
with every name near it, and only names with a common key are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import amount_cents, fold_text
from spendlens.operators.components import components
from spendlens.operators.joins import skew_safe_join
from spendlens.sources.run_tables import RunTables

#: Longer names give keys by their thirds, as the ways to leave out two characters grow with the square of the length.
LONG_NAME = 40


def _without_one(email: Column, name: Column) -> Column:
    """Keys of a name and of all that is left of it without one character."""
    left = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.xxhash64(email, _cut(name, i)))
    return F.array_distinct(left)


def _cut(name: Column, i: Column) -> Column:
    """``name`` without its i-th character; one after the last leaves it whole."""
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))


def _without_two(email: Column, name: Column) -> Column:
    """Keys of a name without up to two characters. Names within two edits share one."""
    n = F.length(name)

    def second(i: Column) -> Column:
        return F.transform(F.sequence(i, n + 1), lambda j: F.xxhash64(email, _cut(_cut(name, i), j)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), n + 1), second)))


def _thirds(email: Column, name: Column) -> Column:
    """Keys of the thirds of a name, and of the places where those of a near name can be.

    Two edits leave one of three parts as it was, moved by up to two characters.
    """
    n = F.length(name)

    def part(length: Column, k: int, shift: int) -> Column:
        start, end = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
        return F.xxhash64(email, length, F.lit(k), F.substring(name, start + shift + 1, end - start))

    return F.array_distinct(F.array(*[part(n + d, k, s) for d in range(-2, 3) for k in range(3) for s in range(-2, 3)]))


def _near_names(names: DataFrame, tables: RunTables) -> DataFrame:
    """(a, b): links between the ids in ``names`` (email, name, id) that connect all whose names are near."""
    email, name, n = F.col("email"), F.col("name"), F.length("name")
    several = names.groupBy("email").agg(F.count("*").alias("names")).where("names > 1").select("email")
    shared = tables.keep(skew_safe_join(names, several, "email", "left_semi"))
    # Names equal without one character each are within two edits, so linking each to one of them connects all.
    keyed = shared.withColumn("key", F.explode(_without_one(email, name)))
    least = keyed.groupBy("key").agg(F.min(F.struct("id", "name")).alias("least"), F.count("*").alias("held")).where("held > 1")
    same_key = skew_safe_join(keyed, least, "key").where("id <> least.id and levenshtein(name, least.name) <= 2")
    sure = tables.keep(same_key.select(F.col("id").alias("a"), F.col("least.id").alias("b")).distinct())

    # Others are compared where they are not connected yet.
    group = components(sure, tables).select(F.col("node").alias("id"), F.col("component").alias("group"))
    grouped = shared.join(group, "id", "left").withColumn("group", F.coalesce("group", "id"))
    short = grouped.where(n <= LONG_NAME + 2).withColumn("key", F.explode(_without_two(email, name)))
    long = grouped.where(n > LONG_NAME).withColumn("key", F.explode(_thirds(email, name)))
    keyed = short.union(long)
    open_keys = keyed.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    rest = tables.keep(keyed.join(open_keys.select("key"), "key", "left_semi"))
    a, b = rest.alias("a"), rest.alias("b")
    near = F.levenshtein(F.col("a.name"), F.col("b.name")) <= 2
    pairs = a.join(b, F.expr("a.key = b.key and a.email = b.email and a.group < b.group")).where(near)
    return sure.union(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def linked_customers(customer_rows: DataFrame, transaction_rows: DataFrame) -> DataFrame:
    """Every customer id of people with two or more: (customer_id, person_id, id_count, person_amount).

    Case, accents and surrounding white space of names and emails don't count,
    and lines without an id, name or email match nothing. Ids linked through
    others are one person, whose ``person_id`` is the first of them.
    ``person_amount`` is null where no purchase has a readable amount.
    """
    tables = RunTables(customer_rows.sparkSession, "linked_customers")
    filled = [F.col(c).rlike(r"(?U)\S") for c in ("id_cliente", "nome", "email")]
    lines = customer_rows.where(filled[0] & filled[1] & filled[2]).select(
        F.col("id_cliente").alias("id"), fold_text("email").alias("email"), fold_text("nome").alias("name")
    )
    lines = tables.keep(lines.distinct().withColumn("line", F.xxhash64("email", "name")))
    names = tables.keep(lines.groupBy("line", "email", "name").agg(F.min("id").alias("first"), F.count("*").alias("ids")))
    # Ids of equal names and emails hang on the first of them, which stands for the name from here on.
    first = names.where("ids > 1").select("line", F.col("email").alias("e"), F.col("name").alias("n"), "first")
    equal = skew_safe_join(lines, first, "line").where("email = e and name = n and id <> first").select("id", "first")
    links = equal.union(_near_names(names.select("email", "name", F.col("first").alias("id")), tables))
    people = tables.keep(components(links, tables).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id")))

    spent = transaction_rows.groupBy(F.col("id_cliente").alias("customer_id")).agg(F.sum(amount_cents("valor")).alias("cents"))
    total = people.join(spent, "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("id_count"), F.sum("cents").cast("double").alias("person_amount")
    )
    return skew_safe_join(people, total, "person_id").select("customer_id", "person_id", "id_count", "person_amount")
