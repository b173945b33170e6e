"""Exact nearest neighbours against a brute-force ranking of all pairs."""

from __future__ import annotations

import random

import pytest

from peerlens.operators.neighbours import nearest_neighbours


def _brute_force(points, k):
    """Every other point ranked by (no distance last, squared distance, id)."""
    out = {}
    for pid, *xs in points:
        ranked = []
        for qid, *ys in points:
            if qid == pid:
                continue
            if any(v is None for v in xs + ys):
                ranked.append((1, 0, qid, None))
            else:
                d2 = sum((a - b) ** 2 for a, b in zip(xs, ys))
                ranked.append((0, d2, qid, d2))
        ranked.sort()
        out[pid] = [(r[2], r[3]) for r in ranked[:k]]
    return out


def _run(spark, points, k):
    df = spark.createDataFrame(points, "id long, x long, y long, z long")
    got = {}
    for r in nearest_neighbours(df, "id", ["x", "y", "z"], k).collect():
        got.setdefault(r.id, []).append((r.neighbour_rank, r.neighbour_id, r.distance2))
    return {pid: [(n, d) for _, n, d in sorted(rows)] for pid, rows in got.items()}


def _clustered_points(seed):
    rng = random.Random(seed)
    pts = []
    pid = 100
    # A hot spot where many points share coordinates, a dense cluster, a
    # sparse spread and a few lone outliers, all made up for the test.
    for _ in range(40):
        pts.append((pid, 0, 0, 0)); pid += 1
    for _ in range(60):
        pts.append((pid, rng.randint(500, 520), rng.randint(200, 215), rng.randint(700, 730))); pid += 1
    for _ in range(50):
        pts.append((pid, rng.randint(0, 3000), rng.randint(0, 3000), rng.randint(0, 5000))); pid += 1
    pts += [(pid, 9000, 9000, 9000), (pid + 1, 8999, 9000, 9000), (pid + 2, -40, 7, 3)]
    # Equal distances in different directions, so ties fall to the id.
    pts += [(1, 2000, 2000, 2000), (2, 2003, 2004, 2000), (3, 2005, 2000, 2000), (4, 1995, 2000, 2000)]
    return pts


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs_on_clustered_points(spark, seed):
    pts = _clustered_points(seed)
    assert _run(spark, pts, 5) == _brute_force(pts, 5)


def test_points_without_coordinates_come_last(spark):
    pts = [(1, 0, 0, 0), (2, 1, 0, 0), (3, None, 5, 5), (4, 0, 2, 0), (5, None, None, None), (6, 3, 3, 3)]
    assert _run(spark, pts, 5) == _brute_force(pts, 5)


def test_fewer_points_than_neighbours(spark):
    pts = [(7, 1, 1, 1), (3, 1, 1, 1), (9, 4, 0, 0)]
    assert _run(spark, pts, 5) == _brute_force(pts, 5)
