"""Merkle proofs against a tree that is built node by node."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gradeflow.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root, and per leaf the digests beside it."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        below = [sum((below[k] for k in run), []) for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, levels", [(2, 8), (2, 2), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(fanout)
    rows = [(k, rng.choice(["a", "b", "ä", "", None]), f"text {k}", "old", k) for k in range(150)]
    rows += [(200, "alone", None, "x", 1), (None, "a", "", "x", 1), (7, "a", "again", "x", 1), (7, "a", "again", "x", 1)]
    table = spark.createDataFrame(rows, "id long, kind string, text string, root string, position long")
    leaves = table.withColumn("leaf", manifest.record_digest(F.col("id"), F.col("text")))
    folded = manifest.fold(F.col("leaf"), F.col("path"))
    proofs = manifest.prove(leaves, "id", "kind", fanout=fanout).withColumn("folded", folded).collect()

    groups = {}
    for number, kind, text, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (number, text)]
        groups.setdefault(kind, []).append((number is not None, number or 0, digest(*fields)))
    ordered = sorted(groups, key=lambda kind: (kind is not None, (kind or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[kind])], fanout) for kind in ordered]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    expected = []
    for kind, (subroot, paths), top in zip(ordered, trees, tops):
        expected += [(kind, leaf, subroot, root, path + top) for (*_, leaf), path in zip(sorted(groups[kind]), paths)]
    found = [(p.kind, p.leaf, p.subroot, p.root, [tuple(step) for step in p.path]) for p in proofs]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all(p.folded == root for p in proofs)


def test_changed_rows_lead_to_other_roots(spark):
    rows = spark.range(40).select("id", F.lit("all").alias("kind"), manifest.record_digest(F.col("id")).alias("leaf"))
    changed = F.when(F.col("id") % 3 == 0, manifest.record_digest(F.col("id") + 1)).otherwise(F.col("leaf"))
    folded = manifest.prove(rows, "id", "kind").select("id", "root", manifest.fold(changed, F.col("path")).alias("folded"))
    assert folded.filter("(folded = root) <> (id % 3 <> 0)").count() == 0
    assert manifest.prove(rows.limit(0), "id", "kind").count() == 0
