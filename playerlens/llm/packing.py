"""Packing documents into training sequences of a fixed length.

How documents combine depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made from the table of
counts per length, which never grows with the corpus: for the longest piece
left, look up one, two or three lengths that fill its gap exactly; where no
sum fits, place the longest piece that does and look again. Each combination
is used as often as its lengths last. Spark then numbers the pieces of each
length and deals them to the places of the plan.

A null text counts as empty and gives a piece holding the end token alone.
Rows repeated with the same id are packed like any others. An empty table
gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playerlens.llm.byte_tokens import encoder, read_ranks
from playerlens.llm.common import stored

# Pieces of one length are numbered in this many independent parts.
PARTS = 1024


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token pieces of each text, ended by ``end_id``: id, piece, start, length, ids_crc32.

    Only texts longer than ``capacity`` are cut; their first piece takes the remainder."""
    ranks = read_ranks(tokenizer_dir)
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks)
        for texts in batches:
            found = []
            for text in texts:
                ids = encode(text or "") + end
                size = len(ids) // 4
                edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                found.append(
                    [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                )
            yield pd.Series(found, dtype=object)

    return docs.select(F.col(id_col), F.explode(cut(text_col)).alias("cut")).select(id_col, "cut.*")


def _exact(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three lengths still available that sum to ``gap``; the longest first."""
    if left[gap]:
        return (gap,)
    here = left[: gap + 1]

    def pair(total: int) -> tuple[int, ...]:
        low = np.arange(1, total // 2 + 1)
        fits = np.flatnonzero((here[low] > 0) & (here[total - low] > (2 * low == total)))
        return (int(total - low[fits[0]]), int(low[fits[0]])) if fits.size else ()

    if found := pair(gap):
        return found
    for longest in np.flatnonzero(here)[::-1]:
        if 3 * longest < gap:
            break
        for pair_found in [pair(gap - int(longest))]:
            combined = Counter((int(longest), *pair_found))
            if pair_found and all(left[size] >= n for size, n in combined.items()):
                return (int(longest), *pair_found)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    for size in range(capacity, 0, -1):
        while left[size]:
            held, gap = [size], capacity - size
            left[size] -= 1
            while gap:
                chosen = _exact(left, gap)
                if not chosen:
                    shorter = np.flatnonzero(left[: gap + 1])
                    if not shorter.size:
                        break
                    chosen = (int(shorter[-1]),)
                for x in chosen:
                    left[x] -= 1
                    gap -= x
                held += chosen
            uses = Counter(held)
            times = 1 + min(int(left[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= n * (times - 1)
            plan.append((tuple(held), times))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their lengths are 1 to ``capacity``."""
    spark = pieces.sparkSession
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(PARTS))), "pieces")

    # At most one row per length and part, whatever the size of the corpus.
    parts = numbered.groupBy(length_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(length_col).orderBy("_part")) - F.col("_n")
    parts = stored(parts.withColumn("_before", before), "parts")
    counts = {r[0]: r[1] for r in parts.groupBy(length_col).agg(F.sum("_n")).collect()}

    places, used, sequence = [], Counter(), 0
    for held, times in plan_sequences(counts, capacity):
        offset = 0
        for size in held:
            places.append((size, used[size], used[size] + times, sequence - used[size], offset))
            used[size] += times
            offset += size
        sequence += times
    plan = spark.createDataFrame(places, "_size long, _first long, _end long, _shift long, offset long")

    rank = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy("_row")) - 1
    ranked = numbered.withColumn("_rank", rank).join(parts.drop("_n"), [length_col, "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    here = (F.col(length_col) == F.col("_size")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(plan), here).select(
        *pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"
    )
