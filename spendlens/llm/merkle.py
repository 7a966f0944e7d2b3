"""A Merkle manifest of a table: one hash for the whole, and a proof for every row.

Every row is hashed to a leaf. The leaves of each group, in order, form a tree
in which every eight consecutive nodes are hashed to their parent; the groups'
roots form one more tree, whose root stands for the whole table. A row's proof
is the list of its siblings' hashes, level by level: whoever holds the root can
check a row with them and nothing else.

Trees are built from aligned blocks of 512 nodes. A block keeps each level as
one string of its nodes' hexadecimal hashes, so parents are hashes of
fixed-width substrings, and a node's siblings are what flanks it in its run of
eight. The roots of all blocks are the nodes of the next round. A tree is
therefore never in one place, however many rows a group has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.binding import let
from spendlens.sources.run_tables import RunTables

#: Nodes that are hashed to one parent.
ARITY = 8
#: Levels of a block, and its nodes.
LEVELS = 3
BLOCK = ARITY**LEVELS
#: Characters of a hash.
WIDTH = 64

_PROOF = "array<struct<before:string,after:string>>"
_LEVEL = [f"level{k}" for k in range(LEVELS + 1)]
#: A tree of one block ends inside it; the blocks of a larger tree all have full height.
_WHOLE = f"size <= {BLOCK}"


def row_hash(*columns: Column) -> Column:
    """The hash of a row: of each value ``-`` if it is null, else its number of bytes, ``:`` and itself."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash of all siblings in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(nodes: DataFrame, tables: RunTables) -> DataFrame:
    """``nodes`` (tree, order, ...) with ``at``, their place in their tree, and the tree's ``size``.

    Rows are sorted over all tasks; places follow from each task's number of
    rows of each tree. The sorted rows are written down, as another run could
    deal them out differently.
    """
    dealt = nodes.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
    dealt = tables.keep(dealt.withColumn("_row", F.monotonically_increasing_id()).drop("order"))
    counts = dealt.groupBy("tree", F.shiftright("_row", 33).alias("_task")).agg(F.count("*").alias("n"), F.min("_row").alias("first"))
    tree = Window.partitionBy("tree")
    shifts = counts.select(
        F.col("tree").alias("_tree"),
        "_task",
        (F.sum("n").over(tree.orderBy("_task")) - F.col("n") - F.col("first")).alias("_shift"),
        F.sum("n").over(tree).alias("size"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("_row", 33) == F.col("_task"))
    numbered = dealt.join(shifts, same).withColumn("at", F.col("_row") + F.col("_shift"))
    return numbered.drop("_tree", "_task", "_shift", "_row")


def _parents(level: Column, whole: Column) -> Column:
    """The next level of a block; a tree's last node stays as it is."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (ARITY * WIDTH)).cast("int") - 1)
    hashes = F.transform(runs, lambda run: F.sha2(F.substring(level, run * (ARITY * WIDTH) + 1, F.lit(ARITY * WIDTH)), 256))
    return F.when(whole & (F.length(level) == WIDTH), level).otherwise(F.array_join(hashes, ""))


def _siblings(level: Column, at: Column, whole: Column) -> Column:
    """What flanks node ``at`` of a level in its run, or null where a tree has ended."""
    place = at % ARITY
    return F.when(
        ~(whole & (F.length(level) == WIDTH)),
        let(
            F.substring(level, (at - place) * WIDTH + 1, F.lit(ARITY * WIDTH)),
            lambda run: F.struct(
                F.substring(run, F.lit(1), place * WIDTH).alias("before"),
                F.substring(run, (place + 1) * WIDTH + 1, F.lit(ARITY * WIDTH)).alias("after"),
            ),
        ),
    )


def _raise(nodes: DataFrame, tables: RunTables) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, round by round, and each tree's root (tree, leaf).

    ``nodes`` has (tree, size, at, leaf, ...): a tree's nodes are counted from 0.
    """
    rounds, roots = [], []
    while True:
        member = F.struct((F.col("at") % BLOCK).cast("int").alias("at"), *[c for c in nodes.columns if c not in ("tree", "size", "at")])
        blocks = nodes.groupBy("tree", "size", F.expr(f"at div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
        blocks = blocks.withColumn(_LEVEL[0], F.array_join(F.transform("members", lambda m: m["leaf"]), ""))
        for below, level in zip(_LEVEL, _LEVEL[1:]):
            blocks = blocks.withColumn(level, _parents(F.col(below), F.expr(_WHOLE)))
        rounds.append(tables.keep(blocks))
        roots.append(rounds[-1].where(_WHOLE).select("tree", F.col(_LEVEL[-1]).alias("leaf")))
        nodes = rounds[-1].where(f"not {_WHOLE}").select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), F.col(_LEVEL[-1]).alias("leaf"))
        if nodes.isEmpty():
            return rounds, reduce(DataFrame.union, roots)


def _lower(rounds: list[DataFrame], ends: DataFrame) -> DataFrame:
    """(tree, end, ..., proof) of the nodes that the rounds began with.

    ``ends`` has (tree, end, proof): what the proofs in a tree end with, and
    anything that its nodes shall carry.
    """
    above = None
    for blocks in reversed(rounds):
        last = blocks.where(_WHOLE).select(F.col("tree").alias("_tree"), F.col("block").alias("_at"))
        last = last.join(ends, F.col("_tree").eqNullSafe(F.col("tree"))).select("_tree", "_at", "end", "proof")
        above = last if above is None else last.union(above.select("tree", "at", "end", "proof"))
        above = above.toDF("_tree", "_block", "end", "_above")
        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))

        def proved(m: Column) -> Column:
            inside = [_siblings(F.col(level), F.floor(m["at"] / ARITY**k).cast("int"), F.expr(_WHOLE)) for k, level in enumerate(_LEVEL[:-1])]
            proof = F.concat(F.array_compact(F.array(*inside)), F.col("_above"))
            return F.struct(m.alias("node"), (F.col("block") * BLOCK + m["at"]).alias("place"), proof.alias("proof"))

        rows = joined.select("tree", "end", F.inline(F.transform("members", proved)))
        above = rows.select("tree", "end", F.col("place").alias("at"), "proof", "node")
    return above.select("tree", "end", "proof", "node.*")


def manifest(rows: DataFrame, leaf: Column, tree: str, order: str, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: its ``order`` column, those of ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's hash (see ``row_hash``), ``tree`` the column whose
    values have a tree each (null is a value like others, and comes first) and
    ``order`` the one that orders the rows in it. ``subroot`` is the root of
    the row's tree and ``root`` that of all trees. ``proof`` lists, from the
    leaf to the root, the hashes ``before`` and ``after`` a node in its run.
    Rows of equal order go by their hashes, so the root doesn't depend on how
    a table is stored; one without an order comes first. Repeated rows are
    leaves of their own. An empty table has an empty manifest.
    """
    tables = RunTables(rows.sparkSession, "merkle_manifest")
    carry = carry or {}
    names = {f"_carry{k}": column for k, column in enumerate(carry.values())}
    leaves = tables.keep(rows.select(F.col(tree).alias("tree"), F.col(order).alias("_key"), leaf.alias("leaf"), *[c.alias(n) for n, c in names.items()]))
    rounds, groups = _raise(_numbered(leaves.withColumn("order", F.struct("_key", "leaf")), tables), tables)
    groups = groups.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "leaf", F.col("tree").alias("_of"))
    upper, root = _raise(_numbered(groups, tables), tables)
    ends = _lower(upper, root.select("tree", F.col("leaf").alias("end"), F.array().cast(_PROOF).alias("proof")))
    ends = ends.select(F.col("_of").alias("tree"), F.struct(F.col("leaf").alias("subroot"), F.col("end").alias("root")).alias("end"), "proof")
    carried = [F.col(n).alias(name) for n, name in zip(names, carry)]
    return _lower(rounds, ends).select(F.col("_key").alias(order), *carried, "leaf", "end.subroot", "end.root", "proof")
