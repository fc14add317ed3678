"""Approximate nearest neighbours by cosine, through a tree of k-means cells.

The tree is fitted on a bounded sample of the vectors and small enough to
travel to every task. Every vector of the table goes to the leaf its direction
leads to. A query walks the tree best bin first: a priority queue holds the
open branches and always opens the one whose centre is nearest, so leaves come
in order of promise. How many leaves a query visits is not guessed: over
queries drawn at random from the sample, visits are widened until the
neighbours found there reach the wanted recall. A query whose leaves hold too
few vectors goes on to further ones until it has enough candidates.

Leaves are cut into pieces of bounded size, so a direction that a third of all
vectors share is still searched by many tasks. A matrix product finds the
candidates of a piece; it may give equal vectors scores that differ in the last
bits, so all within a small margin of the k-th are scored again, each by itself.
Scores are exact cosines of the original vectors in double precision, and equal
ones rank by id.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part. A query never finds rows with its own id.
With fewer candidates than asked for, all are returned. Extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from playerlens.llm.common import stored

SAMPLE_ROWS = 20_000
BRANCHES = 16
LEAF_SAMPLE = 64
PIECE_ROWS = 8192
TARGET_RECALL = 0.97
# More than rounding can part two ways to compute one cosine.
MARGIN = 1e-12


@dataclass(frozen=True)
class Node:
    """A cell: its children's centres, and the children (a leaf is its number)."""

    centres: np.ndarray
    children: tuple


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        cell = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def fit_tree(points: np.ndarray, seed: int = 7) -> tuple[Node, int]:
    """The tree over unit vectors, and its number of leaves."""
    rng, leaves = np.random.default_rng(seed), iter(range(len(points) + 1))

    def grow(held: np.ndarray) -> Node | int:
        if len(held) < 2 * LEAF_SAMPLE:
            return next(leaves)
        centres = _kmeans(held, min(BRANCHES, len(held) // LEAF_SAMPLE), rng)
        cell = (held @ centres.T).argmax(axis=1)
        if (cell == cell[0]).all():  # equal directions can't be told apart
            return next(leaves)
        return Node(centres, tuple(grow(held[cell == i]) for i in range(len(centres))))

    root = grow(points)
    root = root if isinstance(root, Node) else Node(points[:1], (root,))
    return root, next(leaves)


def leaf_of(root: Node, points: np.ndarray) -> np.ndarray:
    """The leaf that each unit vector belongs to."""
    found = np.zeros(len(points), dtype=np.int32)

    def descend(node: Node | int, rows: np.ndarray) -> None:
        if not isinstance(node, Node):
            found[rows] = node
        elif rows.size:
            cell = (points[rows] @ node.centres.T).argmax(axis=1)
            for i, child in enumerate(node.children):
                descend(child, rows[cell == i])

    descend(root, np.arange(len(points)))
    return found


def best_bins(root: Node, point: np.ndarray, visits: int, rows: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The first ``visits`` leaves, opening the nearest branch first.

    Given the ``rows`` of each leaf, further leaves follow until all hold ``least`` together."""
    queue, order, found, held = [(0.0, 0, root)], 0, [], 0
    while queue and (len(found) < visits or held < least):
        _, _, node = heapq.heappop(queue)
        if not isinstance(node, Node):
            found.append(node)
            held += 0 if rows is None else rows[node]
            continue
        for near, child in zip(node.centres @ point, node.children):
            order += 1
            heapq.heappush(queue, (-float(near), order, child))
    return found


def calibrated_visits(root: Node, leaves: int, sample: np.ndarray, k: int, recall: float, n_queries: int = 400) -> int:
    """The fewest leaf visits that find ``recall`` of the sample's true neighbours."""
    drawn = np.random.default_rng(len(sample)).permutation(len(sample))[:n_queries]
    queries = sample[drawn]
    near = queries @ sample.T
    near[np.arange(len(drawn)), drawn] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return leaves
    true = np.argpartition(-near, k - 1, axis=1)[:, :k]
    home = leaf_of(root, sample)
    needed = []
    for query, neighbours in zip(queries, true):
        turn = np.zeros(leaves, dtype=int)
        turn[best_bins(root, query, leaves)] = np.arange(1, leaves + 1)
        needed += turn[home[neighbours]].tolist()
    return int(np.quantile(needed, recall, method="higher"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosines(asked: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows; equal pairs have equal results wherever they stand."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.add.reduce(np.ascontiguousarray(a * b), axis=1)

    return dot(asked, found) / (np.sqrt(dot(asked, asked)) * np.sqrt(dot(found, found)))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query``: query_id, rank, id, score."""
    spark = vectors.sparkSession
    result = f"query_id long, {id_col} long, score double"
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
    usable = usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    total, size = (sizes["count"], sizes["size"]) if sizes else (0, 0)
    usable = usable.where(F.size("vector") == size)
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(total, 1))) + 1
    sample = usable.where(share).limit(2 * sample_rows).select("vector").toArrow()["vector"].to_pylist()
    if not len(sample):
        return spark.createDataFrame([], result).withColumn("rank", F.lit(0)).select("query_id", "rank", id_col, "score")
    points = _unit(np.stack(sample))
    root, leaves = fit_tree(points)
    visits = calibrated_visits(root, leaves, points, k, recall)

    @F.pandas_udf("int")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(leaf_of(root, _unit(np.stack(batch))))

    index = stored(usable.withColumn("leaf", leaf("vector")), "index")
    pieces = index.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"))
    pieces = stored(pieces.withColumn("pieces", F.ceil(F.col("rows") / PIECE_ROWS).cast("int")), "pieces")
    counted = pieces.toArrow()  # a row per leaf; the sample bounds the leaves
    rows_in = np.zeros(leaves, dtype=np.int64)
    rows_in[counted["leaf"].to_numpy()] = counted["rows"].to_numpy()
    pieces = F.broadcast(pieces.drop("rows"))

    @F.pandas_udf("array<int>")
    def bins(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            # One more than asked for, as the query may be among them.
            yield pd.Series([best_bins(root, p, visits, rows_in, k + 1) for p in _unit(np.stack(batch))])

    held = index.join(pieces, "leaf").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    queries = index.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("towards"))
    asked = queries.withColumn("leaf", F.explode(bins("towards"))).join(pieces, "leaf")
    asked = asked.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        # Of equal vectors the smaller ids rank first, so no query needs more than k besides its own.
        rows = rows.assign(bits=[v.tobytes() for v in rows["vector"]]).drop_duplicates(["id", "bits"]).sort_values("id")
        rows = rows[rows.groupby("bits").cumcount() <= k]
        ids, held = rows["id"].to_numpy(), np.stack(rows["vector"])
        norms, found = np.linalg.norm(held, axis=1), []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            asked = np.stack(part["towards"])
            scores = (asked @ held.T) / (np.linalg.norm(asked, axis=1)[:, None] * norms)
            scores[part["query"].to_numpy()[:, None] == ids] = -np.inf
            last = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            query, row = np.nonzero(scores >= np.maximum(last - MARGIN, -2)[:, None])
            near = pd.DataFrame({"query_id": part["query"].to_numpy()[query], id_col: ids[row]})
            near["score"] = np.concatenate([cosines(asked[query[i : i + 4096]], held[row[i : i + 4096]]) for i in range(0, len(query), 4096)] or [[]])
            # Many rows may share the k-th score; the smaller ids are enough.
            found.append(near.sort_values(["query_id", "score", id_col], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(found)

    held = held.select("id", "vector", "leaf", "piece").groupBy("leaf", "piece")
    asked = asked.select("query", "towards", "leaf", "piece").groupBy("leaf", "piece")
    found = asked.cogroup(held).applyInPandas(search, result)
    # Each piece has sent k rows a query at most; gather the best k of those.
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), F.col(id_col).alias("id")))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "one"))
    return ranked.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias(id_col), (-F.col("one.far")).alias("score")
    )
