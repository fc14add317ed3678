"""The previous row of each row within a key, without putting a hot key in
one task.

Gap-based metrics (playtime, attack intervals, role switches) need each
event's predecessor in time order within a key such as (game, player,
session). A plain ``lag`` over ``Window.partitionBy(key)`` sorts each key in
a single task, and a bot or load tester can own a third of all rows. Here the
time axis is cut into buckets: ``lag`` runs inside (key, bucket) partitions,
and the first row of each bucket takes the last row of the key's previous
non-empty bucket, found with a second ``lag`` over one summary row per
(key, bucket). The result is exact for any bucket width; windows spill to
disk, so an unusually busy bucket is slower but safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from playerlens.config import DEFAULTS


def _with_bucket(df: DataFrame, time_col: str, bucket_ms: int) -> DataFrame:
    return df.withColumn("_bucket", F.col(time_col) - F.pmod(F.col(time_col), F.lit(bucket_ms)))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket_ms: int = DEFAULTS.order_bucket_ms, time_col: str = "ts_ms",
                  prev: str = "prev") -> DataFrame:
    """Add struct column ``prev`` holding ``carry`` of the preceding row by
    ``order`` within ``keys`` (null for a key's first row). ``order`` must
    start with ``time_col`` so that buckets follow the order."""
    if not order or order[0] != time_col:
        raise ValueError("order must start with the time column")
    ordered = list(order)
    fields = list(dict.fromkeys(list(carry)))
    staged = _with_bucket(df, time_col, bucket_ms)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*ordered)
    # One sort per (key, bucket) gives each row's predecessor and marks the
    # bucket's last row (no successor); the shuffle is shared by both uses.
    staged = (staged.withColumn("_lag", F.lag(F.struct(*fields)).over(inner))
              .withColumn("_last", F.lead(F.lit(True)).over(inner).isNull()))
    tails = staged.where(F.col("_last")).select(*keys, "_bucket", F.struct(*fields).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    tails = tails.select(*keys, "_bucket", F.lag("_tail").over(across).alias("_tail_prev"))
    joined = staged.join(tails, [*keys, "_bucket"], "left")
    return (joined.withColumn(prev, F.coalesce(F.col("_lag"), F.col("_tail_prev")))
            .drop("_bucket", "_lag", "_last", "_tail_prev"))


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                     bucket_ms: int = DEFAULTS.order_bucket_ms, time_col: str = "ts_ms") -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (nulls ignored) over the
    rows up to and including each row, by ``order`` within ``keys``. Computed
    inside (key, bucket) partitions and carried across buckets through one
    summary row per (key, bucket), like ``with_previous``."""
    if not order or order[0] != time_col:
        raise ValueError("order must start with the time column")
    staged = _with_bucket(df, time_col, bucket_ms)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    staged = staged.withColumn("_local", F.max(value).over(inner))
    tails = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(*keys, "_bucket", F.max("_bucket_max").over(across).alias("_carry"))
    return (staged.join(tails, [*keys, "_bucket"], "left")
            .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
            .drop("_bucket", "_local", "_carry"))
