"""Merkle manifest of a dataset: one tree for each group of rows, and a tree over the groups' roots.

Nodes are table rows with their place in the tree's level.  At every level each node finds its siblings by joining the
level with itself on places computed from its own: exclusive or with one in a binary tree, else the other slots of
its run.  The rows in slot zero then hold all digests of their run and emit the parents.  A level is written before
the next one is made, so a lost executor costs one level at most, and small levels are joined without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.llm.rows import stored
from airtrack.operators.numbering import number_in_order

NODE = "_tree long, _place long, _size long, _digest binary, _siblings array<binary>"
STEP = "array<struct<slot:int,siblings:array<binary>>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 in lower-case hex of a record's values: each its length in UTF-8 bytes, ``:`` and the text; null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, _hex), "")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: _joined(step.siblings)), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest (in hex) leads to with the siblings of its proof."""
    def parent(digest: Column, step: Column) -> Column:
        left = F.filter(step.siblings, lambda _, place: place < step.slot)
        right = F.filter(step.siblings, lambda _, place: place >= step.slot)
        return F.sha2(F.concat(_joined(left), digest, _joined(right)), 256)

    return F.aggregate(proof, leaf, parent)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests of the others in their run, by slot."""
    slot = F.col("_place") % arity
    out = nodes
    for offset in range(1, arity):
        sibling = F.col("_place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("_place") - slot + (slot + offset) % arity
        other = nodes.select(
            F.col("_tree").alias("_tree_of"), F.col("_place").alias("_place_of"),
            F.struct(F.col("_place").alias("place"), F.col("_digest").alias("digest")).alias(f"_other{offset}"),
        )
        out = out.withColumn("_wanted", sibling).join(
            other, (F.col("_tree") == F.col("_tree_of")) & (F.col("_wanted") == F.col("_place_of")), "left"
        ).drop("_tree_of", "_place_of", "_wanted")
    others = F.array_sort(F.array_compact(F.array(*[F.col(f"_other{offset}") for offset in range(1, arity)])))
    return out.withColumn("_siblings", others.digest).drop(*[f"_other{offset}" for offset in range(1, arity)])


def _grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (``_tree``, ``_place``, ``_size``, ``_digest`` and others).

    Returns the leaves with ``_proof``, and each tree's root.
    """
    spark = leaves.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/merkle-{uuid.uuid4().hex}"
    nodes, most, levels = leaves, 0, []
    while not levels or most > 1:
        path = f"{folder}/level={len(levels)}"
        _with_siblings(nodes, arity).write.parquet(path)
        level = spark.read.parquet(path)
        if not levels:
            most = level.agg(F.max("_size")).first()[0] or 0
        else:
            most = -(-most // arity)
        levels.append(level)
        nodes = level.where((F.col("_size") > 1) & (F.col("_place") % arity == 0)).select(
            "_tree",
            F.floor(F.col("_place") / arity).alias("_place"),
            F.ceil(F.col("_size") / arity).alias("_size"),
            F.unhex(F.sha2(F.concat(_hex(F.col("_digest")), _joined(F.col("_siblings"))), 256)).alias("_digest"),
        )
    roots = spark.read.schema(NODE).parquet(f"{folder}/level=*").where("_size = 1").select("_tree", "_digest")

    # From the top down each node's proof is its own siblings and then its parent's proof.
    own = F.when(F.col("_size") == 1, F.array().cast(STEP)).otherwise(
        F.array(F.struct((F.col("_place") % arity).cast("int").alias("slot"), F.col("_siblings").alias("siblings")))
    )
    above = None
    for level in reversed(levels):
        level = level.withColumn("_proof", own)
        if above is not None:
            up = above.select(F.col("_tree").alias("_up_tree"), F.col("_place").alias("_up_place"), F.col("_proof").alias("_up"))
            level = level.join(
                up, (F.col("_tree") == F.col("_up_tree")) & (F.floor(F.col("_place") / arity) == F.col("_up_place"))
                & (F.col("_size") > 1), "left",
            ).withColumn("_proof", F.concat("_proof", F.coalesce("_up", F.array().cast(STEP)))).drop("_up_tree", "_up_place", "_up")
        above = level
    return above.drop("_siblings"), roots


def manifest(leaves: DataFrame, digest_col: str, group_col: str, id_col: str, arity: int = 2) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``: the way from each row's digest to the dataset's root.

    ``digest_col`` holds each row's digest in hex (see ``record_digest``) and may not be null.  In each group of
    ``group_col`` rows ascend by ``id_col``, nulls first; rows that share an id follow their digest, and rows that
    share both are alike.  While a level has several nodes, each run of ``arity`` of them gets a parent, the digest of
    their digests; a last run may be shorter, even of one node.  A group of one row is its own subroot.  The subroots,
    ordered by group (null first), make up a tree of their own.  An empty table gives an empty result.  Other columns
    are kept; those named ``subroot``, ``root`` or ``proof`` are replaced.  Needs a shared checkpoint folder.
    """
    kept = leaves.drop("subroot", "root", "proof").withColumn("_group", F.col(group_col))
    order = [F.col("_group").asc_nulls_first(), F.col(id_col).asc_nulls_first(), F.col(digest_col)]
    numbered = number_in_order(kept, order, "_number")
    # Written first, so that Spark knows its size: a table of few groups is broadcast, and one of many is not.
    groups = stored(
        numbered.groupBy("_group").agg(F.min("_number").alias("_tree"), F.count("*").alias("_size")), "groups"
    ).withColumnRenamed("_group", "_group_of")
    placed = numbered.join(groups, F.col("_group").eqNullSafe(F.col("_group_of"))).drop("_group_of", "_group")
    placed = placed.withColumns({"_place": F.col("_number") - F.col("_tree"), "_digest": F.unhex(digest_col)}).drop("_number")
    proven, subroots = _grow(placed, arity)

    # Trees are numbered in the order of their groups already.
    tops = number_in_order(subroots.withColumnRenamed("_tree", "_group"), [F.col("_group")], "_place", start=0)
    upper, root = _grow(tops.withColumns({"_tree": F.lit(0).cast("long"), "_size": F.lit(groups.count()).cast("long")}), arity)
    whole = root.select(F.col("_digest").alias("_root"))
    upper = stored(
        upper.join(F.broadcast(whole)).select(  # the one root
            F.col("_group").alias("_of"), _hex(F.col("_digest")).alias("subroot"), _hex(F.col("_root")).alias("root"),
            F.col("_proof").alias("_upper"),
        ), "subroots",
    )
    return (
        proven.join(upper, F.col("_tree") == F.col("_of"))
        .withColumn("proof", F.concat("_proof", "_upper"))
        .drop("_tree", "_place", "_size", "_digest", "_proof", "_of", "_upper")
    )
