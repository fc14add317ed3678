"""Players who share sessions.

Pairs of players are counted over all sessions but the crowded ones, where
pairs would grow with the square of the crowd. Whoever meets in crowded sessions
only is told apart by nothing but which of these they were in. So players are
grouped by their set of crowded sessions, and each such group needs to know only
the few best players of all groups. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SESSION = ["game_id", "session_id"]
CROWD = 500


def _best(rows: DataFrame, of: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``of``; Spark drops most others before it sorts a group."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(of).orderBy(*order))).where(F.col("rank") <= k)


def frequent_coplayers(seen: DataFrame, k: int = 5, crowd: int = CROWD) -> DataFrame:
    """The ``k`` players with whom each player shared most sessions.

    ``seen`` is a stored table with one row per ``game_id, session_id, player_id``."""
    sizes = seen.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("n"))
    small = seen.join(sizes.where(f"n <= {crowd}").drop("n"), SESSION)
    pairs = (small.withColumnRenamed("player_id", "a").join(small.withColumnRenamed("player_id", "b"), SESSION).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))

    crowded = seen.join(sizes.where(f"n > {crowd}").drop("n"), SESSION).groupBy("player_id")
    crowded = crowded.agg(F.sort_array(F.collect_list(F.struct(*SESSION))).alias("crowds"))
    # A group goes by the smallest of its players.
    named = crowded.groupBy("crowds").agg(F.min("player_id").alias("group"))
    members = crowded.join(named, "crowds").select("player_id", "group")
    within = named.select("group", F.explode("crowds").alias("session"))
    overlap = (within.join(within.withColumnRenamed("group", "other"), "session")
               .groupBy("group", "other").agg(F.count(F.lit(1)).alias("crowds")))
    # One more than asked for, as a player may be among them.
    first = _best(members, "group", [F.col("player_id")], k + 1).select(F.col("group").alias("other"), F.col("player_id").alias("b"))
    best = _best(overlap.join(first, "other"), "group", [F.desc("crowds"), F.col("b")], k + 1)
    far = members.join(best.select("group", "b", F.col("crowds").alias("n")), "group").where("player_id != b").select(F.col("player_id").alias("a"), "b", "n")

    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    both = (both.join(members.toDF("a", "group"), "a", "left").join(members.toDF("b", "other"), "b", "left")
            .join(overlap, ["group", "other"], "left").select("a", "b", (F.col("n") + F.coalesce("crowds", F.lit(0))).alias("n")))
    total = both.unionByName(far).groupBy("a", "b").agg(F.max("n").alias("n"))
    return _best(total, "a", [F.desc("n"), F.col("b")], k).select(
        F.col("a").alias("player_id"), "rank", F.col("b").alias("coplayer_id"), F.col("n").alias("n_shared"))
