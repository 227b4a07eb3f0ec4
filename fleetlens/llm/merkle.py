"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a tree are leaves in a fixed order, and every eight consecutive
nodes are hashed into one.  Leaves are taken in aligned blocks of 512.  A block
keeps each of its levels as one string of hex digests, so that a parent is the
hash of a substring of fixed width, and a node's siblings are what stands before
and after it there.  The blocks' top digests are the next round's nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import written
from fleetlens.operators.numbering import numbered_rows

#: Nodes hashed into one, as a power of two.
_RUN_BITS = 3
#: Levels that one block climbs; it holds ``8 ** 3`` nodes.
BLOCK_LEVELS = 3
#: Parts in which the nodes of one tree are joined with its size.
SPREAD = 64
#: Characters of a digest.
_WIDTH = 64
_RUN = _WIDTH << _RUN_BITS

#: One level of a proof: the sibling digests before and after the node.
PATH = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """Hash of the fields in turn, each as its number of bytes, a colon and its
    text, or a hyphen if null, so that no two different rows give one input."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _parents(level: Column) -> Column:
    """The next level's string: the digest of every run of this one."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(level.substr(i * _RUN + 1, F.lit(_RUN)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands before and after node ``at`` in its run."""
    start, place = F.shiftright(at, _RUN_BITS) * _RUN, at.bitwiseAND((1 << _RUN_BITS) - 1) * _WIDTH
    run = level.substr(start + 1, F.lit(_RUN))
    return F.struct(
        run.substr(F.lit(1), place).alias("before"), run.substr(place + _WIDTH + 1, F.lit(_RUN)).alias("after")
    )


def tree_paths(nodes: DataFrame) -> DataFrame:
    """``(tree, place, digest, item, path, root)`` for the nodes of each tree.

    ``nodes(tree, row_number, digest, item)`` are numbered tree by tree; ``item``
    is any column to carry along.  The path holds one pair of sibling strings for
    each level up to the tree's root; a tree of one node is its own root and has
    an empty path.
    """
    sizes = nodes.groupBy("tree").agg(F.min("row_number").alias("first"), F.count("*").alias("n"))
    # a tree of n nodes has as many levels above them as n - 1 has octal digits
    levels = F.when(F.col("n") > 1, F.length(F.conv((F.col("n") - 1).cast("string"), 10, 8))).otherwise(0)
    # a tree with most of the nodes meets its size in many tasks
    sizes = sizes.select("tree", "first", levels.alias("levels"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    sized = nodes.withColumn("_part", (F.col("row_number") % SPREAD).cast("int")).join(sizes, ["tree", "_part"])
    return _climb(sized.select("tree", (F.col("row_number") - F.col("first")).alias("place"), "digest", "item", "levels"))


def _climb(nodes: DataFrame) -> DataFrame:
    block_bits = _RUN_BITS * BLOCK_LEVELS
    held = F.sort_array(F.collect_list(F.struct("place", "digest", "item")))
    blocks = (
        nodes.groupBy("tree", "levels", F.shiftright("place", block_bits).alias("block"))
        .agg(held.alias("held"))
        .withColumn("level0", F.array_join("held.digest", ""))
    )
    for i in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("levels") > i, _parents(F.col(f"level{i}"))))
    blocks = written(blocks, "merkle-blocks")
    top = F.coalesce(*(f"level{i}" for i in range(BLOCK_LEVELS, -1, -1)))
    tops = blocks.select(
        "tree",
        F.col("block").alias("place"),
        top.alias("digest"),
        F.lit(None).cast("string").alias("item"),
        (F.col("levels") - BLOCK_LEVELS).alias("levels"),
    )
    if tops.where("levels > 0").isEmpty():
        above = tops.select("tree", "place", F.array().cast(PATH).alias("above"), F.col("digest").alias("root"))
    else:
        above = _climb(tops).select("tree", "place", F.col("path").alias("above"), "root")
    each = blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"]).select(
        "*", F.posexplode("held").alias("at", "node")
    )
    path = [
        F.when(F.col("levels") > i, _siblings(F.col(f"level{i}"), F.shiftright("at", _RUN_BITS * i)))
        for i in range(BLOCK_LEVELS)
    ]
    return each.select(
        "tree", "node.*", F.concat(F.array_compact(F.array(*path)).cast(PATH), "above").alias("path"), "root"
    )


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """``(item, leaf, subroot, root, path)`` for ``rows(tree, key, leaf, item)``.

    The leaves of each tree ascend by ``key``, null first.  The trees' roots, in
    order of ``tree`` with null first, are the leaves of the tree above them,
    whose root stands for the whole dataset.  Rows that are equal in ``key``
    ascend by their digest, so repeated rows get proofs of their own.  A tree
    may hold any share of the rows.  No rows give no manifest.
    """
    # text that sorts like the tree's name, and before all names if it is null
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit("")).alias("tree")
    leaves = written(rows.select(named, "key", F.col("leaf").alias("digest"), "item"), "merkle-leaves")
    ordered = numbered_rows(leaves, ["tree", "key", "digest"])
    below = tree_paths(ordered)
    roots = below.where("place = 0").select(F.col("root").alias("digest"), F.col("tree").alias("item"))
    above = tree_paths(numbered_rows(roots, ["item"]).withColumn("tree", F.lit(""))).select(F.col("item").alias("tree"), F.col("path").alias("above"), F.col("root").alias("whole"))
    return below.join(above, "tree").select(
        "item",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("whole").alias("root"),
        F.concat("path", "above").alias("path"),
    )


def proof_digest(path: Column) -> Column:
    """Hash of all sibling digests of a proof, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
