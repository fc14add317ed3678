"""Documents whose n-gram sets have a Jaccard similarity above a threshold.

The documents and their n-grams form a sparse 0/1 matrix; the product of the
matrix with its transpose holds the overlap of every pair. Only few entries
reach the threshold, so the product is taken in blocks that can:

1. A similar pair shares many of its smallest n-gram hashes. The number
   follows from the set sizes alone, so documents whose smallest hashes occur
   hardly anywhere else have no partner. This removes most of a corpus.
2. The others are grouped by their rarest n-grams: two similar sets always
   share one of them. How many documents hold an n-gram is counted exactly, so
   a passage that some documents quote doesn't tie them together as long as
   enough of their text is their own, however large the corpus.
3. Within a group, overlap counts are accumulated block by block, and pairs
   below the overlap that their sizes demand are discarded. Large groups are
   split into blocks of rows, one task for each two blocks.

Every pair at or above the threshold is found. Equal sets are compared once,
whatever the number of copies. A task returns links that connect its
documents, not all pairs.

N-grams are compared by 64-bit hashes. Words are runs of characters other than
ASCII white space, with A-Z lower-cased; a text with fewer words than an n-gram
gives one n-gram, and an empty or null text gives none and is linked with
nothing. Ids are integers; rows without one are left out, and rows repeated
with the same id are one document. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from playerlens.llm.common import numbered, stored
from playerlens.llm.components import connected_components
from playerlens.llm.ngrams import ngram_hashes
from playerlens.operators.joins import sized_broadcast

WORDS = 5
PERCENT = 80

ROWS_AT_ONCE = 1000
# Hashes in a column block of steps 1 and 2, of which there are enough to keep a
# cluster busy, and rows and n-grams in a row block of step 3.
BLOCK_HASHES = 1_000_000
LEAST_BLOCKS = 64
BLOCK_ROWS = 512
BLOCK_NGRAMS = 4_000_000
# N-grams of the small groups that share a task call.
CALL_NGRAMS = 1_000_000


def ngram_sets(texts: list[bytes | None], size: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    return [np.unique(hashes) for hashes in ngram_hashes([(t or b"").lower().split() for t in texts], size)]


def _spare(n: Column | np.ndarray, percent: int):
    """How many members a set of ``n`` can lack in a similar one."""
    return (n * (100 - percent)) // 100 if isinstance(n, (np.ndarray, int)) else F.floor(n * (100 - percent) / 100)


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash: enough within a block, where a false match at worst keeps a document for the next step."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                sets = ngram_sets(part["text"].cast(pa.binary()).to_pylist(), words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array([s[: _spare(len(s), percent) * 3 // 2 + 1].tobytes() for s in sets], pa.binary()),
                    ],
                    names=["id", "n", "digest", "smallest"],
                )

    return docs.mapInArrow(sketch, "id long, n long, digest binary, smallest binary")


def _with_partners(sketches: DataFrame, percent: int) -> DataFrame:
    """Ids of documents that share enough of their smallest hashes with others."""
    total = sketches.agg(F.sum(F.octet_length("smallest"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, total // 8 // BLOCK_HASHES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashes repeated within a batch are settled here: one copy, owned by
        # nobody, tells other batches. So no hash sends more than a row a batch.
        for batch in batches:
            ids = np.asarray(batch["id"])
            held = batch["smallest"].to_pylist()
            hashes = np.frombuffer(b"".join(held), np.uint64)
            owner = np.repeat(np.arange(len(ids)), [len(h) // 8 for h in held])
            distinct, first, count = np.unique(hashes, return_index=True, return_counts=True)
            repeated = np.isin(hashes, distinct[count > 1])
            tally = np.bincount(owner[repeated], minlength=len(ids))
            rows = [(-1 - int(ids[0] % blocks), ids[tally > 0].tobytes(), tally[tally > 0].tobytes())]
            block = (distinct % np.uint64(blocks)).astype(np.int64)
            # In each block the owned hashes come first, so only those need an id.
            order = np.lexsort((count > 1, block))
            present, cuts = np.unique(block[order], return_index=True)
            short = _short(distinct)
            for b, a, z in zip(present.tolist(), cuts, [*cuts[1:], len(order)]):
                owned = order[a:z][count[order[a:z]] == 1]
                rows.append((b, ids[owner[first[owned]]].tobytes(), short[order[a:z]].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                names=["block", "ids", "held"],
            )

    def settle(table: pa.Table) -> pa.Table:
        owners, held = table["ids"].to_pylist(), table["held"].to_pylist()
        ids = np.frombuffer(b"".join(owners), np.int64)
        if len(table) and table["block"][0].as_py() < 0:
            return pa.table({"id": ids, "shared": np.frombuffer(b"".join(held), np.int64)})
        # An id takes twice the bytes of a hash.
        owned, others = [h[: len(o) // 2] for o, h in zip(owners, held)], [h[len(o) // 2 :] for o, h in zip(owners, held)]
        held = np.frombuffer(b"".join(owned + others), np.uint32)
        _, where, count = np.unique(held, return_inverse=True, return_counts=True)
        found, shared = np.unique(ids[count[where[: len(ids)]] > 1], return_counts=True)
        return pa.table({"id": found, "shared": shared.astype(np.int64)})

    dealt = sketches.select("id", "smallest").mapInArrow(deal, "block long, ids binary, held binary")
    shared = dealt.groupBy("block").applyInArrow(settle, "id long, shared long").groupBy("id").agg(F.sum("shared").alias("shared"))
    # Of the smallest hashes, a similar set can lack as many as there are to spare, so the half
    # on top is shared. The smallest similar set has percent/100 of the members and bounds that.
    least = F.floor(_spare(F.ceil(F.col("n") * percent / 100), percent) / 2) + 1
    return sketches.select("id", "n").join(shared, "id").where(F.col("shared") >= least).select("id")


def _parcels(block: np.ndarray, part: int, **columns: np.ndarray) -> pa.Table:
    """One row for each block, with the block's share of every column as bytes."""
    order = np.argsort(block, kind="stable")
    present, cuts = np.unique(block[order], return_index=True)
    ends = [*cuts[1:], len(order)]
    shares = {n: [c[order[a:z]].tobytes() for a, z in zip(cuts, ends)] for n, c in columns.items()}
    return pa.table(
        {"block": pa.array(present, pa.int64()), "part": pa.array([part] * len(present), pa.int64())}
        | {n: pa.array(share, pa.binary()) for n, share in shares.items()}
    )


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``gram`` of each document's rarest n-grams, without those that no other document holds.

    N-grams travel in parcels: to the block that counts them, then to the block of their document."""
    total = sets.agg(F.sum(F.size("grams"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, total // BLOCK_HASHES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.asarray(batch["grams"].flatten()).view(np.uint64)
            sizes = np.asarray(batch["grams"].value_lengths()).astype(np.int32)
            ids, n = np.repeat(np.asarray(batch["id"]), sizes), np.repeat(sizes, sizes)
            block = (grams % np.uint64(blocks)).astype(np.int64)
            yield from _parcels(block, 0, ids=ids, n=n, grams=_short(grams)).to_batches()

    def count(table: pa.Table) -> pa.Table:
        ids, n, grams = _joined(table["ids"], np.int64), _joined(table["n"], np.int32), _joined(table["grams"], np.uint32)
        _, where, held = np.unique(grams, return_inverse=True, return_counts=True)
        held = held[where].astype(np.uint32)
        shared = held > 1
        ids, part = ids[shared], table["block"][0].as_py()
        return _parcels(ids % blocks, part, ids=ids, n=n[shared], grams=grams[shared], held=held[shared])

    def choose(table: pa.Table) -> pa.Table:
        ids, n, held = _joined(table["ids"], np.int64), _joined(table["n"], np.int32), _joined(table["held"], np.uint32)
        part = np.repeat(np.asarray(table["part"]), [len(g) // 4 for g in table["grams"].to_pylist()])
        grams = (part << 32) | _joined(table["grams"], np.uint32).astype(np.int64)
        order = np.lexsort((grams, held, ids))
        ids, n, grams = ids[order], n[order].astype(np.int64), grams[order]
        _, start, shared = np.unique(ids, return_index=True, return_counts=True)
        place = np.arange(len(ids)) - np.repeat(start, shared)
        # N-grams that only this document holds are the rarest and come first.
        chosen = place + n - np.repeat(shared, shared) <= _spare(n, percent)
        return pa.table({"id": ids[chosen], "gram": grams[chosen]})

    parcel = "block long, part long, ids binary, n binary, grams binary"
    counted = sets.select("id", "grams").mapInArrow(deal, parcel).groupBy("block").applyInArrow(count, parcel + ", held binary")
    return counted.groupBy("block").applyInArrow(choose, "id long, gram long")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``group`` of documents tied by their rarest n-grams."""
    ties = stored(_rarest(sets, percent), "rarest")
    first = ties.groupBy("gram").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = ties.join(first, "gram").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("group"))


def links(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """For each row the first row of its component, over all pairs of rows that are similar."""
    sizes = np.array([len(r) for r in rows])
    grams = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), sizes)
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(rows), len(rows)), dtype=np.float32)
    step = 4096
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (start, start + step))
        block = np.zeros((len(rows), step), dtype=np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
    overlap = overlap.astype(np.int64)
    similar = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    label = np.arange(len(rows))
    while True:
        lower = np.where(similar, label, len(rows)).min(axis=1)
        lower = np.minimum(label, lower)[np.minimum(label, lower)]
        if (lower == label).all():
            return label
        label = lower


def _multiplied(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group."""
    groups = stored(groups, "groups")
    grouped = sets.join(sized_broadcast(groups), "id")
    sizes = groups.join(sets.select("id", F.size("grams").alias("n")), "id").groupBy("group")
    sizes = stored(sizes.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")), "group_sizes")
    calls = max(LEAST_BLOCKS, (sizes.agg(F.sum("n")).first()[0] or 0) // CALL_NGRAMS)
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("n") / BLOCK_NGRAMS)).cast("int")
    sizes = sizes.select("group", blocks.alias("blocks"))

    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    placed = grouped.join(sizes, "group").select("id", "grams", "group", own.alias("own"), F.explode(others).alias("other"))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    placed = placed.select("id", "grams", "group", *pair)

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in block.groupby(["group", "low", "high"], sort=False):
            if len(part) > 1:
                ids = part["id"].to_numpy()
                found.append(pd.DataFrame({"a": ids, "b": ids[links(list(part["grams"]), percent)]}))
        linked = pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return linked[linked["a"] != linked["b"]]

    # Small groups share a task call; a pair of blocks of a large group has its own.
    bin = F.when(F.col("high") > 0, F.xxhash64("group", "low", "high")).otherwise(F.pmod(F.xxhash64("group"), F.lit(calls)))
    return placed.groupBy(bin.alias("bin")).applyInPandas(multiply, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = stored(_sketches(docs, words, percent), "sketches")
    # Stored first: Spark splits a set that very many rows share only in a join that aggregates neither side.
    firsts = stored(sketches.where("n > 0").groupBy("n", "digest").agg(F.min("id").alias("first")), "firsts")
    members = stored(
        sketches.select("id", "n", "digest")
        .join(firsts, ["n", "digest"], "left")
        .select("id", "n", F.coalesce("first", "id").alias("first")),
        "members",
    ).dropDuplicates(["id"])

    copies = stored(members.where("id != first OR n = 0").select("id"), "copies")
    distinct = sketches.join(sized_broadcast(copies), "id", "left_anti")
    partnered = stored(_with_partners(distinct, percent), "partnered")

    @F.arrow_udf("array<long>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                sets = ngram_sets(batch.slice(at, ROWS_AT_ONCE).cast(pa.binary()).to_pylist(), words)
                yield pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))

    chosen = docs.join(sized_broadcast(partnered), "id", "left_semi")
    sets = chosen.select("id", grams("text").alias("grams"))
    # The sets are large; they are only moved to drop repeated ids if there are any.
    repeated = not sketches.groupBy("id").count().where("count > 1").isEmpty()
    sets = stored(sets.dropDuplicates(["id"]) if repeated else sets, "sets")
    linked = connected_components(_multiplied(sets, _groups(sets, percent), percent))
    return members.join(linked, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each linked group, the one with the smallest id.

    Each row is compared by its own text, also if it has no id or shares it with others."""
    rows = numbered(docs, "rows")
    found = near_duplicates(rows, "_row", text_col, **options).select("_row", "component_id")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_row").alias("row"))
    found = stored(found.join(rows.select("_row", order.alias("place")), "_row"), "found")
    stays = found.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    extra = stored(found.join(stays, "component_id").where("_row != first.row").select("_row"), "extra")
    return rows.join(sized_broadcast(extra), "_row", "left_anti").drop("_row")
