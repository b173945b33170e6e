"""Exact k nearest neighbours of integer points, without comparing all pairs.

Every point is compared only with the points of a few nearby grid cells, and
the grid size is chosen per location so that the nearby cells are known to
hold the answer:

1. Points with equal coordinates collapse into one *location* carrying its
   point count and its ``k + 1`` smallest ids (a group-limited window, so a
   hot location moves only ``k + 1`` ids per map task, not all of its rows).
   Among equal coordinates the distance is 0, so a location with more than
   ``k`` points answers itself.
2. Grid levels: at level ``s`` a cell has side ``2**s``. Cell point counts at
   every level are a partial aggregate. A location that needs others takes
   the finest level whose cell around it holds at least ``k + 1`` points.
3. Phase one ranks the other points of that cell; the distance of the last
   one needed is a true upper bound on the answer. Phase two takes every
   point within that bound from the cells it reaches, on a level whose cells
   are wider than the bound (so at most three cells per axis).
4. Candidates are filtered by exact squared distance, expanded to their
   smallest ids, ranked by (distance, id) per location with a group-limited
   window and merged with the location's own ids.

Distances are exact 64-bit squared distances, so ties are real ties and are
broken by the smaller id. Points with a NULL coordinate have no distance to
anyone; they sort after every measured neighbour, by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.session import checkpoint_root


def _smallest_ids(df: DataFrame, id_col: str, n: int) -> list[int]:
    """The n smallest ids (a bounded top-n, merged from per-partition top-n)."""
    return [r[0] for r in df.select(id_col).orderBy(id_col).limit(n).collect()]


CANDIDATES = "array<struct<_null:int,_d2:bigint,_id:bigint>>"


def _candidate(null_flag: int, d2: Column, nid: Column) -> Column:
    """A neighbour candidate; structs sort by (no distance, squared distance, id)."""
    return F.struct(F.lit(null_flag).alias("_null"), d2.cast("long").alias("_d2"), nid.cast("long").alias("_id"))


def _without_distance(ids: list[int]) -> Column:
    return F.array(*[_candidate(1, F.lit(None), F.lit(i)) for i in ids]).cast(CANDIDATES)


def _candidates(queries: DataFrame, others: DataFrame, cell_keys: list[str], axes: list[str]) -> DataFrame:
    """Points of the queried cells at another location, within the query's bound if it has one."""
    d2 = sum(((F.col(a) - F.col(f"_o{a}")) * (F.col(a) - F.col(f"_o{a}")) for a in axes), F.lit(0).cast("long"))
    same = F.lit(True)
    for a in axes:
        same = same & (F.col(a) == F.col(f"_o{a}"))
    within = ~same
    if "_r2" in queries.columns:
        within = within & (F.col("_r2").isNull() | (F.col("_d2") <= F.col("_r2")))
    return (queries.join(others, cell_keys)
            .withColumn("_d2", d2)
            .where(within)
            .select(*axes, "_cnt", "_d2", F.explode("_oids").alias("_nid")))


def _ranked(candidates: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Per location, the nearest candidates it still needs (k + 1 minus its own points)."""
    nearest = Window.partitionBy(*axes).orderBy("_d2", "_nid")
    return (candidates.withColumn("_r", F.row_number().over(nearest))
            .where(F.col("_r") <= k)
            .where(F.col("_r") <= F.lit(k + 1) - F.col("_cnt")))


def nearest_neighbours(points: DataFrame, id_col: str, coords: Sequence[str], k: int) -> DataFrame:
    """For every point, its k nearest other points by Euclidean distance, then by id.

    ``coords`` are integer columns; ``id_col`` must be unique. Returns
    ``id_col, neighbour_rank (int, 1..k), neighbour_id (long), distance2``
    (exact squared distance as long, NULL when either point lacks a
    coordinate). Fewer than k rows come back only when fewer than k other
    points exist.
    """
    axes = [f"_x{i}" for i in range(len(coords))]
    checkpoint_root(points.sparkSession)
    # Points and locations feed many branches; stored once, they are neither
    # recomputed per branch nor lost with an executor.
    pts = points.select(F.col(id_col).cast("long").alias("_id"),
                        *[F.col(c).cast("long").alias(a) for c, a in zip(coords, axes)]).checkpoint()
    measured = F.lit(True)
    for a in axes:
        measured = measured & F.col(a).isNotNull()
    valid = pts.where(measured)
    unmeasured = pts.where(~measured)

    bounds = valid.agg(*[F.min(a).alias(f"{a}_lo") for a in axes],
                       *[F.max(a).alias(f"{a}_hi") for a in axes]).first()
    if bounds is None or bounds[f"{axes[0]}_lo"] is None:
        top = 0
        lows = {a: 0 for a in axes}
    else:
        lows = {a: bounds[f"{a}_lo"] for a in axes}
        span = max(bounds[f"{a}_hi"] - lows[a] for a in axes)
        top = max(span, 1).bit_length()
    unmeasured_ids = _smallest_ids(unmeasured, "_id", k + 1)
    all_ids = _smallest_ids(pts, "_id", k + 1)

    # 1. Locations: point count and the k + 1 smallest ids.
    by_location = Window.partitionBy(*axes).orderBy("_id")
    first_ids = (valid.withColumn("_r", F.row_number().over(by_location)).where(F.col("_r") <= k + 1)
                 .groupBy(*axes).agg(F.array_sort(F.collect_list("_id")).alias("_ids")))
    counts = valid.groupBy(*axes).agg(F.count(F.lit(1)).alias("_cnt"))
    locations = counts.join(first_ids, list(axes)).select(
        "*", *[(F.col(a) - F.lit(lows[a])).alias(f"_u{i}") for i, a in enumerate(axes)]).checkpoint()

    # 2. Finest level whose cell around the location holds k + 1 points.
    units = [f"_u{i}" for i in range(len(axes))]
    cells = [F.expr(f"shiftright({u}, _s)").alias(f"_c{i}") for i, u in enumerate(units)]
    cell_keys = ["_s"] + [f"_c{i}" for i in range(len(axes))]
    at_levels = locations.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(top))))
    at_levels = at_levels.select(*axes, "_cnt", "_ids", "_s", *cells)
    cell_counts = at_levels.groupBy(*cell_keys).agg(F.sum("_cnt").alias("_cell_cnt"))
    seekers = locations.where(F.col("_cnt") <= k).select(*axes, *units, "_cnt")
    levels = (at_levels.join(seekers.select(*axes), list(axes), "left_semi")
              .join(cell_counts, cell_keys)
              .where(F.col("_cell_cnt") >= k + 1)
              .groupBy(*axes).agg(F.min("_s").alias("_s")))
    queries = (seekers.join(levels, list(axes), "left")
               .withColumn("_s", F.coalesce(F.col("_s"), F.lit(top))))

    # 3. Phase one: the other points of the own cell give a true bound on the
    # distance of the last needed neighbour. Phase two: every point within
    # that bound, from the few cells (of side above the bound) it reaches.
    others_all = at_levels.select(*cell_keys, *[F.col(a).alias(f"_o{a}") for a in axes],
                                  F.slice("_ids", 1, k).alias("_oids"))
    own_cell = queries.select(*axes, "_cnt", "_s", *cells)
    own_levels = F.broadcast(own_cell.select("_s").distinct())  # at most top + 1 rows
    bound = (_ranked(_candidates(own_cell, others_all.join(own_levels, "_s", "left_semi"), cell_keys, axes), axes, k)
             .groupBy(*axes).agg(F.max("_d2").alias("_r2"), F.count(F.lit(1)).alias("_found"),
                                 F.first("_cnt").alias("_need_cnt")))
    bounded = F.col("_found") >= F.lit(k + 1) - F.col("_need_cnt")
    bound = bound.select(*axes, F.when(bounded, F.col("_r2")).alias("_r2"))
    search = (seekers.join(bound, list(axes), "left")
              .withColumn("_reach", F.ceil(F.sqrt(F.col("_r2"))).cast("long"))
              .withColumn("_s", F.when(F.col("_r2").isNull(), F.lit(top)).otherwise(
                  F.least(F.lit(top), F.greatest(F.lit(0), F.ceil(F.log2(F.col("_reach") + 1)).cast("int"))))))
    for i, u in enumerate(units):
        lo = F.expr(f"CASE WHEN _r2 IS NULL THEN 0L ELSE shiftright(greatest({u} - _reach, 0L), _s) END")
        hi = F.expr(f"CASE WHEN _r2 IS NULL THEN 0L ELSE shiftright({u} + _reach, _s) END")
        search = search.withColumn(f"_c{i}", F.explode(F.sequence(lo, hi)))
    search_levels = F.broadcast(search.select("_s").distinct())  # at most top + 1 rows
    found = _candidates(search, others_all.join(search_levels, "_s", "left_semi"), cell_keys, axes)
    near = (_ranked(found, axes, k)
            .groupBy(*axes).agg(F.collect_list(_candidate(0, F.col("_d2"), F.col("_nid"))).alias("_near")))

    # 4. Per point: own location's other ids, nearest other locations, then
    # the points without a distance, in (measured first, distance, id) order.
    located = locations.join(near, list(axes), "left")
    pid = F.col("_id")
    own = F.transform(F.filter("_ids", lambda x: x != pid), lambda x: _candidate(0, F.lit(0), x))
    rest = F.filter(_without_distance(unmeasured_ids), lambda c: c["_id"] != pid)
    near_or_none = F.coalesce(F.col("_near"), F.array().cast(CANDIDATES))
    measured_out = (valid.join(located, list(axes))
                    .select("_id", F.slice(F.sort_array(F.concat(own, near_or_none, rest)), 1, k).alias("_nb")))
    unmeasured_out = unmeasured.select(
        "_id", F.slice(F.filter(_without_distance(all_ids), lambda c: c["_id"] != pid), 1, k).alias("_nb"))
    both = measured_out.unionByName(unmeasured_out)
    return (both.select("_id", F.posexplode("_nb").alias("_pos", "_c"))
            .select(F.col("_id").alias(id_col),
                    (F.col("_pos") + 1).cast("int").alias("neighbour_rank"),
                    F.col("_c._id").alias("neighbour_id"),
                    F.col("_c._d2").alias("distance2")))
