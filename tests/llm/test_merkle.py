"""The dataset manifest against a plain reading of its rules, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.merkle import dataset_manifest, fold, row_digest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], proofs: list[list]) -> str:
    """Root of ``nodes``; adds the siblings met on the way to each leaf's proof."""
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                before, after = (("".join(nodes[i] for i in run if (i < at) == side and i != at)) for side in (True, False))
                for leaf in below[at]:
                    proofs[leaf].append((before, after))
        below = [[leaf for at in run for leaf in below[at]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 8, "b": 1}, {"hot": 4200, "": 513, None: 2}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(tree, key, digest(f"{tree}{key}")) for tree, n in sizes.items() for key in range(n)]
    rows += rows[:1] if len(rows) > 1 else []  # a repeated row
    df = spark.createDataFrame(rows[::-1], "tree string, key long, leaf string").withColumn("item", F.struct("tree", "key"))
    expected, tops = {}, []
    for tree in sorted(sizes, key=lambda t: (t is not None, t or "")):
        leaves = sorted((key, leaf) for t, key, leaf in rows if t == tree)
        proofs = [[] for _ in leaves]
        tops.append((tree, climb([leaf for _, leaf in leaves], proofs), leaves, proofs))
    above = [[] for _ in tops]
    root = climb([top for _, top, _, _ in tops], above)
    for (tree, top, leaves, proofs), more in zip(tops, above, strict=True):
        for (key, leaf), proof in zip(leaves, proofs, strict=True):
            expected.setdefault((tree, key), []).append((leaf, top, root, proof + more))
    got = {}
    manifest = dataset_manifest(df).withColumn("folded", fold(F.col("leaf"), F.col("path")))
    for r in manifest.collect():
        assert r.folded == r.root
        got.setdefault(tuple(r.item), []).append((r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_changed_rows_do_not_lead_to_the_root(spark):
    df = spark.range(20).select(
        F.lit("x").alias("tree"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"), "id"
    )
    manifest = dataset_manifest(df.withColumnRenamed("id", "item"))
    changed = manifest.where(fold(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root"))
    assert manifest.count() == 20 and changed.isEmpty()


def test_row_digest_tells_null_from_text_and_fields_from_each_other(spark):
    rows = [(None, "ab"), ("-", "ab"), ("", "ab"), ("a", "b"), ("ab", None), ("é", "1:x")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"))).collect()]
    texts = ["-2:ab", "1:-2:ab", "0:2:ab", "1:a1:b", "2:ab-", "2:é3:1:x"]
    assert got == [digest(t) for t in texts]


def test_no_rows_give_no_manifest(spark):
    df = spark.createDataFrame([], "tree string, key long, leaf string, item long")
    assert dataset_manifest(df).isEmpty()
