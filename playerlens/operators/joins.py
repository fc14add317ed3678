"""Joins against lists whose size is checked before they are broadcast.

Player lists grow with the player base, so a broadcast is only safe behind a
size check. Small lists are broadcast (the event side is then never
shuffled); larger ones fall back to a shuffle join, where AQE's skew-join
handling splits a hot player's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.config import DEFAULTS


def sized_broadcast(side: DataFrame, row_limit: int = DEFAULTS.broadcast_row_limit) -> DataFrame:
    """Broadcast ``side`` when it has at most ``row_limit`` rows.

    ``side`` should be a stored list (or a small, already-materialised
    result): counting it must be cheap."""
    n = side.limit(row_limit + 1).count()
    return F.broadcast(side) if n <= row_limit else side
