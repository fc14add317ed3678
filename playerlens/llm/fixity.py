"""Merkle fixity audit of archive replicas.

Every record of an archive file is hashed, records are gathered into ordered
ranges of offsets, and ranges into wider ranges, up to one root per file. Two
replicas with equal roots are equal. Where roots differ, only the branches
that differ are compared further down, so locating a damaged record reads a
few hashes per level and not the whole tree.

Ranges have fixed offsets: a lost or longer record changes the hashes of its
own range, not of all that follow in other ranges. A file that holds a third
of all records is hashed by many tasks, a range each.

A null record differs from an empty one. Records repeated at one offset count
as often as they occur. Rows without file or offset can't be located and are
left out. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.llm.common import stored

RANGE_BYTES = 1 << 20
BRANCHES = 64


def hash_tree(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, branches: int = BRANCHES) -> list[DataFrame]:
    """Tables (file, place, parent, hash), from single records up to one root per file.

    ``records`` has file, offset and record."""
    located = records.where("file IS NOT NULL AND offset IS NOT NULL")
    digest = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
    level = located.select("file", F.col("offset").alias("place"), digest.alias("hash"))
    tree, width = [], range_bytes
    for _ in range(levels):
        level = stored(level.withColumn("parent", F.floor(F.col("place") / width)), "level")
        tree.append(level)
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["hash"])), ",")
        level = level.groupBy("file", F.col("parent").alias("place")).agg(F.sha2(joined, 256).alias("hash"))
        width = branches
    return [*tree, stored(level.withColumn("parent", F.lit(0)), "roots")]


def damaged_records(primary: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, branches: int = BRANCHES) -> DataFrame:
    """Records that differ: file, offset and ``damage`` (changed, missing or extra in ``replica``)."""
    end = primary.select("offset").unionByName(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, places = 1, end // range_bytes
    while places:
        levels, places = levels + 1, places // branches
    trees = [hash_tree(side, levels, range_bytes, branches) for side in (primary, replica)]

    suspects = None
    for ours, theirs in zip(*(reversed(tree) for tree in trees)):
        if suspects is not None:
            ours, theirs = (side.join(suspects, ["file", "parent"], "left_semi") for side in (ours, theirs))
        # Hashes at one place are compared together, for offsets that occur twice.
        ours, theirs = (
            side.groupBy("file", "place").agg(F.array_sort(F.collect_list("hash")).alias(name))
            for side, name in ((ours, "ours"), (theirs, "theirs"))
        )
        differ = ours.join(theirs, ["file", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspects = stored(differ, "suspects").withColumnRenamed("place", "parent")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return suspects.select("file", F.col("parent").alias("offset"), damage.alias("damage"))
