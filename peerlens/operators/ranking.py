"""Peer ranks without windows over raw rows.

``rank() OVER (PARTITION BY season ORDER BY points DESC)`` sends a whole
season to one task, and an unpartitioned rank sends the whole table to one
task. Both fail when one season (or the table) is large. Here a rank is
computed as *1 + number of rows with a greater value*:

1. a value histogram ``(group keys, value) -> count`` is built with a partial
   (map-side) aggregate, so hot keys and copied rows collapse before the
   shuffle;
2. ranks, group maxima and the next lower value are windows over the
   histogram, which holds one row per distinct value per group;
3. the histogram is joined back to the rows. Its size is counted first and it
   is broadcast only under a row bound; above the bound the join shuffles
   like any other (AQE still splits skewed partitions).

NULL sorts first in descending order, so a NULL value ranks above every
number, as in SQL engines that order NULLs first for ``DESC``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a derived lookup only after counting that it is small.

    The lookup is persisted while it is counted so the count and the join
    read the same materialised rows. Above the bound the persisted copy is
    released and the plain DataFrame comes back for a shuffled join.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df


def with_aggregate_row(df: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (one row, or none) to every row as constants.

    A global aggregate has one row by construction, so it is collected and
    its values become typed literals: no join at all. When the aggregate
    was filtered down to no row, the result is empty, as a join would be.
    """
    rows = aggregate.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("expected a global aggregate of at most one row")
    fields = aggregate.schema.fields
    if not rows:
        return df.where(F.lit(False)).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    return df.select("*", *[F.lit(rows[0][f.name]).cast(f.dataType).alias(f.name) for f in fields])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equal keys with NULL matching NULL, keeping only the left copy of the keys."""
    tagged = right.select([F.col(c).alias(f"__k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(tagged[f"__k_{k}"]) for k in keys]
    joined = left.join(tagged, on=cond, how=how)
    return joined.drop(*[f"__k_{k}" for k in keys])
