"""Keeping or dropping rows by a saved table of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of up to this many keys go to every task; larger ones are shuffled with the rows.
BROADCAST_KEYS = 1_000_000


def small_enough(keys: DataFrame) -> DataFrame:
    """A saved table of numbers, marked for broadcast if it has at most BROADCAST_KEYS rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
