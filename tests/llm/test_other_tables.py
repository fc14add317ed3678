"""Vector search, archive audits, quotations and graph components."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from playerlens.llm.components import connected_components, tree_roots
from playerlens.llm.fixity import damaged_records
from playerlens.llm.quotations import linked_conversations
from playerlens.llm.vector_search import nearest


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5)]
    component = {x: x for e in edges if e[0] != e[1] for x in e}
    for _ in range(400):
        for a, b in edges:
            if a != b:
                component[a] = component[b] = min(component[a], component[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(component.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tree_roots(spark):
    rng = random.Random(9)
    parents = {i: rng.randrange(i) for i in range(1, 200)} | {i: i - 1 for i in range(1001, 1100)}
    found = tree_roots(spark.createDataFrame(list(parents.items()), "node long, parent long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0 if i < 1000 else 1000) for i in sorted(parents)]
    assert tree_roots(spark.createDataFrame([], "node long, parent long")).count() == 0


def brute_force(vectors, query, k):
    held = {i: np.array(v, dtype=float) for i, v in vectors if i is not None and v and None not in v}
    held = {i: v for i, v in held.items() if np.isfinite(v).all() and v.any()}
    if query not in held:
        return None
    cosine = lambda v: v @ held[query] / np.linalg.norm(v) / np.linalg.norm(held[query])
    return sorted(((-round(cosine(v), 12), i) for i, v in held.items() if i != query))[:k]


def test_nearest_recall(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + 0.6 * rng.normal(size=16)).tolist()) for i in range(4000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = nearest(table, F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 4000, 50):
        true = brute_force(vectors, query, 5)
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
        hits += len({i for _, i in true} & {i for i, _ in found[query].values()})
    assert hits >= 0.9 * 5 * 80


def recall_of(spark, vectors, queries):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id").isin(queries)).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in queries:
        assert len(found[query]) == 5
        near = unit @ unit[query]
        near[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-near)[:5].tolist()))
    return hits / (5 * len(queries))


def test_nearest_in_a_table_that_begins_with_copies(spark):
    rng = np.random.default_rng(3)
    copies = np.repeat(rng.normal(size=(20, 16)), 25, axis=0) + 1e-4 * rng.normal(size=(500, 16))
    vectors = np.concatenate([copies, rng.normal(size=(3500, 16))])
    assert recall_of(spark, vectors, list(range(600, 4000, 50))) >= 0.9


def test_nearest_with_small_leaves(spark, monkeypatch):
    monkeypatch.setattr("playerlens.llm.vector_search.LEAF_SAMPLE", 1)
    vectors = np.random.default_rng(4).normal(size=(300, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert nearest(table, F.col("vec_id") % 50 == 0, recall=0.01).count() == 5 * 6


def test_nearest_of_few_and_odd_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]),
               (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 0.0]), (9, []), (50, None)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("leaf", F.lit("x"))
    rows = sorted(map(tuple, nearest(table, F.col("vec_id") % 50 == 0).collect()))
    assert rows == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_equal_vectors_rank_by_id(spark):
    """Few different vectors, each many times; the first row has a length of its own."""
    rng = np.random.default_rng(8)
    kinds = rng.normal(size=(40, 24)).astype(np.float32)
    held = {i: kinds[rng.integers(40)] for i in rng.permutation(3000).tolist()}
    rows = [(-1, [1.0, 2.0])] + [(i, v.tolist()) for i, v in held.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = nearest(table, F.col("vec_id") % 50 == 0, recall=1.0).collect()
    ids = np.array(sorted(held))
    assert len(found) == 5 * 60
    for query in range(0, 3000, 50):
        q = held[query].astype(float)
        scores = {v.tobytes(): round(float(v.astype(float) @ q / np.linalg.norm(v.astype(float)) / np.linalg.norm(q)), 12) for v in kinds}
        best = sorted((-scores[held[i].tobytes()], i) for i in ids.tolist() if i != query)[:5]
        assert [r.vec_id for r in sorted(found) if r.query_id == query] == [i for _, i in best]


def test_fixity(spark):
    records = [(f"f{f}", 700 * i, f"record {f} {i}") for f in range(3) for i in range(400)]
    odd = [("f0", None, "lost"), (None, 3, "lost"), ("f2", 700, "second at this offset"), ("f1", 3, None)]
    # The replica is damaged on purpose.
    changed = {("f0", 700 * 17): "spoiled", ("f2", 0): None}
    copy = [(f, o, changed.get((f, o), r)) for f, o, r in records + odd if (f, o) != ("f1", 700 * 399)] + [("f9", 5, "new")]
    schema = "file string, offset long, record string"
    damaged = damaged_records(spark.createDataFrame(records + odd, schema), spark.createDataFrame(copy, schema), range_bytes=4096, branches=4)
    assert sorted(map(tuple, damaged.collect())) == [
        ("f0", 700 * 17, "changed"), ("f1", 700 * 399, "missing"), ("f2", 0, "changed"), ("f9", 5, "extra")]
    same = spark.createDataFrame(records, schema)
    assert damaged_records(same, same).count() == 0
    assert damaged_records(same.limit(0), same.limit(0)).count() == 0


def test_quotations(spark):
    """The mails are made up for this test."""
    messages = [
        (1, "t", "ann", "Shall we meet on Monday?\nBring the maps."),
        (2, "t", "bob", "> Shall we  meet on monday?\nTuesday suits me better."),
        (3, "t", "cat", ">> Shall we meet on Monday?\n> Tuesday suits me better.\nFine with me.\n> Bring the maps.\nI have them."),
        (4, "t", "dan", "> Nobody wrote this.\nHello?"),
        (5, "u", "eve", "> Tuesday suits me better.\nAnother thread."),
        (6, "t", "ann", None),
        (6, "t", "ann", None),
        (None, "t", "ann", "> Hello?"),
    ]
    table = spark.createDataFrame(messages, "message_id long, thread string, role string, text string")
    rows = {r.message_id: r for r in linked_conversations(table).collect()}
    assert {i: (r.conversation, r.reply_to) for i, r in rows.items()} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 4: (4, None), 5: (5, None), 6: (6, None)}
    assert rows[3].text == "Fine with me.\nI have them."
    assert rows[2].chat == "<|bob|>\nTuesday suits me better.\n"
    assert linked_conversations(table.limit(0)).count() == 0


def test_quotes_wrapped_to_another_width(spark):
    """The mails are made up for this test."""
    first = "The old bridge was closed in spring. Nobody told the\ndrivers of the night bus! Who keeps the list of\nclosed roads?"
    messages = [
        (1, "t", "ann", first),
        (2, "t", "bob", "> The old bridge was closed\n> in spring. Nobody told the drivers\n> of the night bus! Who keeps the\n> list of closed roads?\nI do."),
        (3, "t", "cat", "> Nobody told\n> the drivers of the night bus!\nThey knew."),
        (4, "t", "dan", "I do."),
        (5, "t", "eve", "> I do.\nThank you."),
        (6, "t", "fay", "> They knew.\n\n> Thank you.\nBoth true."),
    ]
    table = spark.createDataFrame(messages, "message_id long, thread string, role string, text string")
    rows = {r.message_id: r.reply_to for r in linked_conversations(table).collect()}
    # Of two messages with the same words the first is quoted; of two that are quoted alike the latest is answered.
    assert rows == {1: None, 2: 1, 3: 1, 4: None, 5: 2, 6: 5}


def test_quotes_in_long_threads(spark):
    """Made-up words, against a search for the quoted sentences in all earlier messages."""
    rng = random.Random(12)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(6)) + "."
    said, messages, expected = {}, [], {}
    for i in range(1, 120):
        own = [sentence() for _ in range(3000 if i == 7 else rng.randrange(1, 5))]
        target = rng.choice(list(said)) if said and rng.random() < 0.8 else None
        quote = ""
        if target is not None:
            words = " ".join(said[target]).split()
            width = rng.randrange(2, 12)
            quote = "".join("> " + " ".join(words[k : k + width]) + "\n" for k in range(0, len(words), width))
        said[i], expected[i] = own, target
        messages.append((i, "t", "ann", quote + "\n".join(own)))
    table = spark.createDataFrame(messages, "message_id long, thread string, role string, text string")
    assert {r.message_id: r.reply_to for r in linked_conversations(table).collect()} == expected
