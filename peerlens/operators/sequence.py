"""Row order within a key (row numbers, previous and next values) that survives hot keys.

``row_number()`` or ``lag()`` over ``Window.partitionBy(key)`` sends every row
of a key to one task, so one key holding a large share of the rows would be
sorted by a single task. Here keys are first counted (a partial aggregate):

* keys up to ``hot_rows`` rows use the ordinary window;
* the few keys above it (at most ``rows / hot_rows`` of them, so their list
  has a proven size) are range-partitioned on ``(key, order)``, which splits
  a hot key over many tasks. Each row's position is its offset within its
  range partition plus the number of the key's rows in earlier partitions,
  taken from a per-(partition, key) summary that holds at most one row per
  partition for each hot key. Previous and next values then come from an
  equi-join on ``(key, position)``, which spreads a hot key evenly.

Keys match null-safely, so NULL is a key like any other. The order must be
total within a key (add tie-breaking columns) for the
result to be repeatable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.operators.ranking import broadcast_if_small, join_on_keys
from peerlens.session import checkpoint_root

# Keys with more rows than this leave the ordinary window path.
HOT_KEY_ROWS = 2_000_000


def _stored(df: DataFrame) -> DataFrame:
    """The input written once to the shared checkpoint folder.

    The key count and the chosen path then read stored rows instead of each
    recomputing the input's whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame | None:
    """Keys with more than ``hot_rows`` rows, or None when there are none."""
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
           .where(F.col("_key_rows") > hot_rows).select(key))
    if hot.limit(1).count() == 0:
        return None
    return broadcast_if_small(hot)


def _number_hot(df: DataFrame, key: str, order: Sequence[Column], seq: str) -> DataFrame:
    """Positions for rows of hot keys, computed over range partitions."""
    ranged = (df.repartitionByRange(F.col(key), *order)
              .sortWithinPartitions(F.col(key), *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())  # fixes the ids the summary and the rows must agree on
    summary = ranged.groupBy("_part", key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(key).orderBy("_part")
                               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select("_part", key, "_first", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    numbered = join_on_keys(ranged, summary, ["_part", key], "inner")
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(seq, position).drop("_part", "_mid", "_first", "_offset")


def number_within(df: DataFrame, key: str, order: Sequence[Column], seq: str = "_seq",
                  hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``seq``: the 1-based position of each row among its key's rows in ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    df = _stored(df)
    hot = _hot_keys(df, key, hot_rows)
    if hot is None:
        return df.withColumn(seq, F.row_number().over(w))
    normal = join_on_keys(df, hot, [key], "left_anti").withColumn(seq, F.row_number().over(w))
    return normal.unionByName(_number_hot(join_on_keys(df, hot, [key], "left_semi"), key, order, seq))


def neighbour_values(df: DataFrame, key: str, order: Sequence[Column],
                     wanted: Mapping[str, tuple[str, int]], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add columns holding another row's value within the same key.

    ``wanted`` maps an output name to ``(source column, step)``: step -1 is
    the previous row in ``order`` (like ``lag``), +1 the next (like ``lead``).
    NULL where no such row exists.
    """
    w = Window.partitionBy(key).orderBy(*order)

    def by_window(part: DataFrame) -> DataFrame:
        return part.select("*", *[
            (F.lag(src, -step) if step < 0 else F.lead(src, step)).over(w).alias(name)
            for name, (src, step) in wanted.items()])

    df = _stored(df)
    hot = _hot_keys(df, key, hot_rows)
    if hot is None:
        return by_window(df)
    normal = by_window(join_on_keys(df, hot, [key], "left_anti"))
    numbered = _number_hot(join_on_keys(df, hot, [key], "left_semi"), key, order, "_pos")
    out = numbered
    for step in sorted({s for _, s in wanted.values()}):
        cols = {name: src for name, (src, s) in wanted.items() if s == step}
        other = numbered.select(key, (F.col("_pos") - step).alias("_pos"),
                                *[F.col(src).alias(name) for name, src in cols.items()])
        out = join_on_keys(out, other, [key, "_pos"], "left")
    return normal.unionByName(out.drop("_pos"))
