"""Repairs the structure of conversations with the fewest edits, found by an auction for shortest paths.

A conversation is well formed if its roles read: a system message or none, then one or more times a user message and an
answer of the assistant. No message at all is fine, too. Its rows can be kept, given another role, or deleted, and empty
messages can be put in anywhere; blank and repeated rows must go. Each edit has a price, a kept row that breaks off adds to it.

The nodes of the lattice are the places between rows and the role that came last there; edits are its arcs. The auction
keeps a price for each node that is never above its distance from the end. A path begins at the first node. While the cheapest
way on from its last node costs as much as that node's price, the path goes on along it; if it costs more, the price rises
to it, and the path falls back by a node. At the end all prices along the path are exact distances. Long conversations are
solved in stretches from the last one backwards, so that the work grows with their length. Among the cheapest repairs, the one
whose letters come first in ASCII is traced along arcs that cost exactly the difference of the prices at their ends.

Rows come in order of turn, rows without one first, and those of equal turns by role and text. A null role or text is read
as one space. Rows without a conversation id are one conversation. Each conversation streams through a task in order; the
task holds some 20 bytes for each of its rows, and never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: Rows that one auction spans at most, besides those whose prices are exact.
STRETCH = 16
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Initials of roles that may follow each other, as one number.
LEGAL = [ord(a) << 8 | ord(b) for a, b in ("su", "ua", "au")]


def following(state: int) -> int:
    """The role that a given or inserted message takes after ``state``."""
    return ASSISTANT if state == USER else USER


def after_kept(initial: str, state: int) -> int | None:
    """The state after a row that keeps its role, if it may stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    return following(state) if initial == ROLE_NAMES[following(state)][0] else None


def _arcs(row: str, state: int) -> list[tuple[str, int, int]]:
    """Edits before or of a row by letter, with their costs and how many nodes they lead ahead; there are four nodes for each row."""
    on = following(state) - state
    arcs = [("D", DELETE, 4), ("I", INSERT, on)]
    if row != "x":
        extra = BROKEN_OFF if row.isupper() else 0
        kept = after_kept(row.lower(), state)
        arcs += [("K", KEEP + extra, 4 + kept - state)] if kept else []
        arcs.append(("R", REROLE + extra, 4 + on))
    return arcs


#: Rows are ``x`` if they must go, else their role's initial (``o``: any other), as a capital if they break off. After the last row comes ``$``.
ARCS = {row: [_arcs(row, state) for state in range(4)] for row in "xsuaoSUAO"} | {"$": [[("I", INSERT, following(s) - s)] for s in range(4)]}


class Auction:
    """Prices of the lattice's nodes for one conversation."""

    def __init__(self, rows: str):
        self.rows = rows + "$"
        self.price, self.exact = array("q", bytes(32 * len(self.rows))), bytearray(4 * len(self.rows))
        self.ends = {4 * len(rows) + START, 4 * len(rows) + ASSISTANT}
        for node in self.ends:
            self.exact[node] = 1

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        return ARCS[self.rows[node >> 2]][node & 3]

    def settle(self, origin: int) -> None:
        """Makes the price of a node its distance from the end."""
        price, exact, path = self.price, self.exact, [origin]
        while not exact[path[-1]]:
            node = path[-1]
            least, ahead = min([(cost + price[node + ahead], ahead) for _, cost, ahead in self.arcs(node)])
            if least == price[node]:
                path.append(node + ahead)
            else:
                price[node] = least
                if len(path) > 1:
                    path.pop()
        for node in path:
            exact[node] = 1

    def solve(self) -> tuple[int, str]:
        """The least cost, and the letters of the edits."""
        for row in range(len(self.rows) - 1 - STRETCH, 0, -STRETCH):
            for state in range(4):
                self.settle(4 * row + state)
        self.settle(START)
        node, letters = START, []
        while node not in self.ends:
            for letter, cost, ahead in self.arcs(node):
                if self.price[node] == cost + self.price[node + ahead]:
                    self.settle(node + ahead)  # a price that was too low may have made the arc look tight
                    if self.price[node] == cost + self.price[node + ahead]:
                        letters.append(letter)
                        node += ahead
                        break
        return self.price[START], "".join(letters)


@lru_cache(maxsize=100_000)
def _solve_short(rows: str) -> tuple[int, str]:
    return Auction(rows).solve()


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of a repair and its edits: D(elete), I(nsert), K(eep) and R(erole), for rows written as in ``ARCS``."""
    return _solve_short(rows) if len(rows) <= 32 else Auction(rows).solve()


def _audited(turns: np.ndarray, roles: np.ndarray, faults: np.ndarray, contents: np.ndarray) -> list:
    """Gaps, faults by kind, illegal neighbours, and the repair of one conversation. ``turns`` leaves out missing ones."""
    again = np.ones(len(contents), bool)
    again[np.unique(contents, return_index=True)[1]] = False
    faults = np.where(again & (faults != BLANK), DUPLICATE, faults)
    legal = np.isin(roles[:-1].astype(int) << 8 | roles[1:], LEGAL)
    rows = np.where(faults == TRUNCATED, roles - 32, np.where(faults > 0, ord("x"), roles)).astype(np.uint8).tobytes().decode()
    gaps = int(turns[-1]) - int(turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
    return [gaps, *np.bincount(faults, minlength=4)[1:].tolist(), int((~legal).sum()), *cheapest_edits(rows)]


def _audits(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation; its rows come one after another."""
    last, parts = None, []

    def closed() -> list:
        turns, *columns = (np.concatenate(x) for x in zip(*parts))
        return [last[0], *_audited(turns, *columns)]

    for batch in batches:
        found, first = [], 0
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("role", "fault", "content")]
        turn, known = batch.column("turn").fill_null(0).to_numpy(), batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        for key, own in groupby(batch.column("conv_id").to_pylist()):
            end = first + sum(1 for _ in own)
            if last is not None and last[0] != key:
                found.append(closed())
                parts = []
            last = [key]
            parts.append([turn[first:end][known[first:end]], *(c[first:end] for c in columns)])
            first = end
        yield _rows(found, names, batch.schema.field("conv_id").type)
    if last is not None:
        yield _rows([closed()], names, batch.schema.field("conv_id").type)


def _rows(rows: list[list], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def _plain(messages: DataFrame) -> DataFrame:
    """The columns that count, without null roles and texts."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled)


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Per conversation of ``conv_id, turn, role, text`` rows: what is wrong with it, and its cheapest repair.

    ``gaps`` counts the turns missing between the first and the last. Each row counts for its first fault only: ``blank``,
    ``duplicate`` of an earlier row's role and text, or ``truncated``, if it doesn't end with a full stop, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles may not follow each other. ``cost`` is that of the repair, and ``audit`` has a letter for
    each of its edits in order: K(eep), R(erole), D(elete) or I(nsert).
    """
    initial = F.substring("role", 1, 1)
    rows = _in_order(_plain(messages)).select(
        "conv_id", "turn", F.ascii(F.when(initial.isin("s", "u", "a"), initial).otherwise("o")).cast("smallint").alias("role"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(0).cast("smallint").alias("fault"),
        F.xxhash64("role", "text").alias("content"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = messages.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _audits(b, names), f"conv_id {kind}, " + ", ".join(f"{c} bigint" for c in names[1:-1]) + ", audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The messages that stay, are given another role, or are put in. Each conversation's audit comes before its rows."""
    edits, at, state, place = "", 0, START, 0
    for batch in batches:
        out = []

        def inserted(key):
            nonlocal at, state, place
            while edits[at : at + 1] == "I":
                state, at, place = following(state), at + 1, place + 1
                out.append((key, place, "I", ROLE_NAMES[state], ""))

        for key, is_row, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_row", "role", "text"))):
            if not is_row:
                edits, at, state, place = text, 0, START, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    state, place = after_kept(role[:1], state) if edit == "K" else following(state), place + 1
                    out.append((key, place, edit, role if edit == "K" else ROLE_NAMES[state], text))
            inserted(key)
        kinds = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], ["conv_id", "place", "edit", "role", "text"])


def repair_conversations(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place`` (from 1), ``edit, role, text``, with each conversation's rows in order in one partition.

    ``audits`` is what ``audit_conversations`` has found for the same messages.
    """
    first = audits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("is_row"))
    rows = _in_order(first.unionByName(_plain(messages).withColumn("is_row", F.lit(1))), "is_row")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_repaired, f"conv_id {kind}, place bigint, edit string, role string, text string")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        found = []
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or last != key:
                found += [(last, digest.hexdigest())] if digest else []
                last, digest = key, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        key = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], key), pa.array([f[1] for f in found], pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], key), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_fingerprints(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, written as lines of ``role:text``. Takes the result of ``repair_conversations`` as it is."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_fingerprints, f"conv_id {kind}, sha256 string")
