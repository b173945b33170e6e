"""Brute-force, row-at-a-time reference of document acceptance and flattening.

Used only by tests: it applies the loader's rules with Python's ``json`` so the
Spark ingest can be checked against an independent implementation.
"""

from __future__ import annotations

import json
from collections import defaultdict

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)

WRAPPED = ("firstName", "lastName", "birthCity")
STRINGS = ("position", "shootsCatches", "birthDate", "birthCountry", "headshot")
INTS = ("heightInInches", "weightInPounds")
ELEMENT_INTS = ("gameTypeId", "gamesPlayed", "goals", "assists", "points", "plusMinus", "pim",
                "powerPlayGoals", "powerPlayPoints", "shorthandedGoals", "gameWinningGoals", "shots")
COUNTERS = [("gamesPlayed", "games_played"), ("goals", "goals"), ("assists", "assists"),
            ("points", "points"), ("pim", "penalty_minutes"), ("powerPlayGoals", "power_play_goals"),
            ("powerPlayPoints", "power_play_points"), ("shorthandedGoals", "short_handed_goals"),
            ("gameWinningGoals", "game_winning_goals"), ("shots", "shots")]


def _is_int(v, bounds=INT32):
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v <= bounds[1])


def _is_wrapper(v):
    return v is None or (isinstance(v, dict) and (v.get("default") is None or isinstance(v.get("default"), str)))


def _valid_element(e) -> bool:
    if e is None:
        return True
    if not isinstance(e, dict):
        return False
    if not all(_is_int(e.get(k)) for k in ELEMENT_INTS if k in e):
        return False
    if "season" in e and not _is_int(e["season"], INT64):
        return False
    if "leagueAbbrev" in e and not (e["leagueAbbrev"] is None or isinstance(e["leagueAbbrev"], str)):
        return False
    if "teamName" in e and not _is_wrapper(e["teamName"]):
        return False
    s = e.get("shootingPctg")
    return s is None or (isinstance(s, (int, float)) and not isinstance(s, bool))


def parse(payload):
    """Return the document dict, or None when the payload is rejected."""
    if payload is None or payload.strip() == "":
        return None
    try:
        d = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    if not all(_is_wrapper(d.get(k)) for k in WRAPPED if k in d):
        return None
    if not all(d.get(k) is None or isinstance(d.get(k), str) for k in STRINGS if k in d):
        return None
    if not all(_is_int(d.get(k)) for k in INTS if k in d):
        return None
    if "isActive" in d and not (d["isActive"] is None or isinstance(d["isActive"], bool)):
        return None
    st = d.get("seasonTotals")
    if st is not None and (not isinstance(st, list) or not all(_valid_element(e) for e in st)):
        return None
    return d


def _name(d, key):
    w = d.get(key)
    return (w or {}).get("default") or ""


def full_name(d) -> str:
    return (_name(d, "firstName") + " " + _name(d, "lastName")).strip()


def profile(pid, d) -> tuple:
    return (pid, _name(d, "firstName"), _name(d, "lastName"), full_name(d), d.get("position"),
            d.get("shootsCatches"), d.get("birthDate"), (d.get("birthCity") or {}).get("default"),
            d.get("birthCountry"), d.get("heightInInches"), d.get("weightInPounds"), d.get("headshot"),
            bool(d.get("isActive") or False))


def regular(d) -> list:
    return [e for e in (d.get("seasonTotals") or []) if e is not None and e.get("gameTypeId") == 2]


def season_lines(pid, d) -> list[tuple]:
    out = []
    for e in regular(d):
        c = {dst: e.get(src) or 0 for src, dst in COUNTERS}
        out.append((pid, full_name(d), d.get("position"), e.get("season"),
                    (e.get("teamName") or {}).get("default"), c["games_played"], c["goals"],
                    c["assists"], c["points"], e.get("plusMinus"), c["penalty_minutes"],
                    c["power_play_goals"], c["power_play_points"], c["short_handed_goals"],
                    c["game_winning_goals"], c["shots"],
                    None if e.get("shootingPctg") is None else float(e.get("shootingPctg"))))
    return out


def latest_by_player(rows) -> dict:
    """player_id -> (fetched_at, payload, doc) of the newest accepted fetch."""
    best: dict = {}
    for pid, payload, ts in rows:
        d = parse(payload)
        if d is None:
            continue
        if pid not in best or ts > best[pid][0]:
            best[pid] = (ts, payload, d)
    return best


def change_log(rows) -> set:
    fetches = defaultdict(dict)
    for pid, payload, ts in rows:
        d = parse(payload)
        if d is not None:
            fetches[pid][ts] = d
    out = set()
    for pid, by_ts in fetches.items():
        order = sorted(by_ts)
        for prev, cur in zip(order, order[1:]):
            def keyed(d):
                k = defaultdict(list)
                for line in season_lines(pid, d):
                    k[(line[3], line[4])].append(line[5:])
                return {key: sorted(v, key=repr) for key, v in k.items()}
            a, b = keyed(by_ts[prev]), keyed(by_ts[cur])
            for key in set(a) | set(b):
                if key not in a:
                    out.add((pid, cur, prev, key[0], key[1], "added"))
                elif key not in b:
                    out.add((pid, cur, prev, key[0], key[1], "removed"))
                elif a[key] != b[key]:
                    out.add((pid, cur, prev, key[0], key[1], "changed"))
    return out
