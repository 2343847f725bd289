"""The dataset manifest equals trees built by plain loops.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from airtrack.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, arity):
    """The root, and for each leaf the list of (slot, siblings) up to it."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            run = level[place // arity * arity : place // arity * arity + arity]
            proofs[leaf].append((place % arity, run[: place % arity] + run[place % arity + 1 :]))
            places[leaf] = place // arity
        level = [_hash(*level[k : k + arity]) for k in range(0, len(level), arity)]
    return level[0], proofs


ROWS = (
    [(i, "en", f"text {i}") for i in range(13)] + [(i, "é", None) for i in range(20, 25)] + [(30, None, ""), (31, "de", "one")]
    + [(None, "en", "no id"), (5, "en", "same id"), (5, "en", "same id")]
)


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_plain_trees(spark, arity):
    rows = spark.createDataFrame([(*r, "old") for r in ROWS], "id long, grp string, text string, root string").repartition(5)
    leaves = rows.select("id", "grp", "root", merkle.record_digest([F.col("id"), F.col("text")]).alias("leaf"))
    found = merkle.manifest(leaves, "leaf", "grp", "id", arity)
    got = found.select(
        "grp", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("digest"),
        merkle.folded(F.col("leaf"), F.col("proof")).alias("back"), merkle.folded(F.lit("00"), F.col("proof")).alias("wrong"),
    ).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, group, text in ROWS:
        groups.setdefault(group, []).append((i is not None, i or 0, _hash(value(i), value(text))))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, _, leaf in sorted(groups[g])], arity) for g in ordered]
    root, upper = _tree([subroot for subroot, _ in trees], arity)
    expected = [
        (str(group), leaf, subroot, root, _hash(*[s for _, siblings in proof + above for s in siblings]))
        for group, (subroot, proofs), above in zip(ordered, trees, upper)
        for (_, _, leaf), proof in zip(sorted(groups[group]), proofs)
    ]
    assert sorted((str(r.grp), *r[1:5]) for r in got) == sorted(expected)
    assert all(r.back == root and r.wrong != root for r in got)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    leaf = merkle.record_digest([F.lit(None)]).alias("leaf")
    one = merkle.manifest(spark.range(1).select("id", F.lit("a").alias("grp"), leaf), "leaf", "grp", "id").collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [(_hash("-"), _hash("-"), [])]
    assert merkle.manifest(spark.range(0).select("id", F.lit("a").alias("grp"), leaf), "leaf", "grp", "id").count() == 0
