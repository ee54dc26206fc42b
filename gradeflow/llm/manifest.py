"""Merkle manifests: one root digest vouches for a whole table, row by row.

Every row has a leaf digest. Leaves of one group, in key order, are hashed in
runs of ``fanout`` until one digest is left, the group's subroot; the subroots,
in group order, are hashed the same way to the root. A row's path lists, level
by level, the digests beside its own, so that anyone can recompute the root
from the row and the path alone.

A level of up to ``fanout ** LEVELS`` neighbouring nodes is one string of
hexadecimal digests. Parents are hashes of its fixed-width pieces, neighbours
are the pieces beside a node, and the last level of such a block is one node of
the next, smaller table of blocks. No task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.positions import number_rows

# Levels of the tree that one block covers.
LEVELS = 8
DIGEST = 64
PATH = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record; lengths keep neighbouring values apart and null differs from empty."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, path: Column) -> Column:
    """Root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _piece(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level from node ``start`` on."""
    return F.substring(level, start.cast("int") * DIGEST + 1, count.cast("int") * DIGEST)


def _parents(level: Column, fanout: int) -> Column:
    last = F.floor((F.length(level) / DIGEST - 1) / fanout).cast("int")
    runs = F.sequence(F.lit(0), last)
    return F.array_join(F.transform(runs, lambda run: F.sha2(_piece(level, run * fanout, F.lit(fanout)), 256)), "")


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored blocks of every tier, and the top ``digest`` of every owner.

    ``nodes`` have ``owner``, ``position``, ``total``, ``digest`` and ``row``.
    """
    width = fanout**LEVELS
    biggest = nodes.agg(F.max("total")).first()[0] or 0
    tiers: list[DataFrame] = []
    while not tiers or biggest > 1:
        blocks = nodes.groupBy("owner", F.floor(F.col("position") / width).alias("block")).agg(
            F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members")
        )
        # An owner with few nodes is at its top before the block is.
        height = sum((F.col("total") > fanout**level).cast("int") for level in range(LEVELS))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), height),
            F.array(F.array_join(F.col("members.digest"), "")),
            lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1), fanout))),
        )
        tier = blocks.select("owner", "block", "total", F.col("members.row").alias("rows"), levels.alias("levels")).checkpoint()
        tiers.append(tier)
        biggest = -(-biggest // width)
        nodes = tier.select(
            "owner", F.col("block").alias("position"), F.ceil(F.col("total") / width).alias("total"),
            F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("row"),
        )
    return tiers, nodes.select("owner", "digest")


def _descend(tiers: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``row``, ``path`` and ``roots`` of every leaf, from ``owner``, ``path`` and ``roots`` of every top."""
    above = tops.withColumn("block", F.lit(0).cast("long"))

    def beside(place: Column, level: Column, depth: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(fanout), depth))
        start = node - node % fanout
        return F.struct(_piece(level, start, node - start).alias("before"), _piece(level, node + 1, start + fanout - 1 - node).alias("after"))

    for tier in reversed(tiers):
        steps = F.slice("levels", F.lit(1), F.size("levels") - 1)
        found = F.transform(
            "rows", lambda row, place: F.struct(
                row.alias("row"), place.cast("long").alias("place"),
                F.concat(F.transform(steps, lambda level, depth: beside(place, level, depth)), F.col("path")).alias("path"),
            )
        )
        joined = tier.join(above, ["owner", "block"]).select("owner", "block", "roots", F.explode(found).alias("leaf"))
        above = joined.select(
            "owner", (F.col("block") * fanout**LEVELS + F.col("leaf.place")).alias("block"), "roots", "leaf.row", "leaf.path"
        )
    return above.select("row", "path", "roots")


def prove(leaves: DataFrame, key: str, group: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all and their ``path`` to it.

    A row's leaf is its digest in column ``leaf``, as :func:`record_digest` gives
    it. Rows with a null key come first, repeated keys are ordered by leaf, and
    equal leaves are leaves of their own. A null group is a group of its own,
    ahead of the others. An only leaf is its group's subroot. Input columns named
    like a result column are replaced; an empty table has an empty result.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "path")]
    owner = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    nodes = leaves.select(
        owner.alias("owner"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row")
    )
    tiers, subroots = _climb(number_rows(nodes, "owner", ["key", "digest"]), fanout)
    tree = subroots.select(F.lit("").alias("owner"), F.col("owner").alias("key"), "digest", F.struct("owner", "digest").alias("row"))
    upper, roots = _climb(number_rows(tree, "owner", ["key"]), fanout)
    top = roots.select("owner", F.array().cast(PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("roots"))
    tops = _descend(upper, top, fanout).select(
        "row.owner", "path", F.struct(F.col("row.digest").alias("subroot"), F.col("roots.root").alias("root")).alias("roots")
    )
    return _descend(tiers, tops, fanout).select("row.*", "roots.*", "path")
