"""The dataset manifest against a plain tree over small tables."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playerlens.llm.dataset_manifest import BLOCK, folded, manifest, row_digest, siblings

# Columns whose names the operator uses itself.
SCHEMA = "id long, source string, text string, root string, path int, _at int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of ``nodes``, and for each the digests beside its way up."""
    proofs, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_held = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k, members in enumerate(held[at:at + 3]):
                for i in members:
                    proofs[i] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            above_held.append(sum(held[at:at + 3], []))
        nodes, held = above, above_held
    return nodes[0], proofs


def plain_manifest(rows):
    """(id, leaf, subroot, root, proof digest) of each row."""
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    order = sorted(rows, key=lambda r: (key(r), r[0] is not None, r[0] or 0, leaf(*r[:3])))
    groups = [[(r[0], leaf(*r[:3])) for r in g] for _, g in groupby(order, key)]
    trees = [plain_tree([node for _, node in g]) for g in groups]
    root, over = plain_tree([top for top, _ in trees])
    return [(i, node, top, root, digest(*proof, *above))
            for g, (top, proofs), above in zip(groups, trees, over) for (i, node), proof in zip(g, proofs)]


def built(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(5)
    return manifest(table, row_digest(F.col("id"), F.col("source"), F.col("text")), "id", "source")


@pytest.mark.parametrize("sizes", [[1], [3], [4, 1], [1, 2, 3, 9, 10], [BLOCK + 1, 27], [3 * BLOCK + 5, BLOCK, 2, 28]])
def test_equals_a_plain_tree(spark, sizes):
    rng, names = random.Random(sum(sizes)), [None, "", "a", "é", "ｚ", "😀"]
    rows = [(rng.randrange(10**9), names[s], rng.choice([None, "", "é\n", "long " * 500, str(i)])) for s, n in enumerate(sizes) for i in range(n)]
    found = built(spark, rows).withColumn("proof", F.sha2(siblings(F.col("path")), 256)).withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.id, r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(plain_manifest(rows))
    assert all(r.again == r.root for r in found)


def test_odd_rows(spark):
    """Repeated rows and ids, null ids, and no rows at all."""
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (None, None, None), (2, "a", "-")]
    found = built(spark, rows).collect()
    assert sorted((r.id or 0, r.leaf, r.subroot, r.root) for r in found) == sorted((i or 0, *rest[:3]) for i, *rest in plain_manifest(rows))
    assert built(spark, []).collect() == []


def test_a_changed_row_leads_elsewhere(spark):
    table = spark.createDataFrame([(i, "a", str(i)) for i in range(50)], "id long, source string, text string")
    received = F.when(F.col("id") % 7 == 0, "changed").otherwise(F.col("text"))
    proofs = manifest(table, row_digest(F.col("text")), "id", "source", {"received": row_digest(received)})
    right = proofs.where(folded(F.col("received"), F.col("path")) == F.col("root"))
    assert {r.id for r in right.collect()} == {i for i in range(50) if i % 7}
