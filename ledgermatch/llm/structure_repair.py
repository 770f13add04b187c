"""Repairing the order of roles in conversations at the least cost.

A trained conversation has roles `(system? (user assistant)+)?`. Rows may be
kept, given another role, deleted, or joined by inserted empty turns, each at a
price. A cost table gives the least cost from every point of a conversation;
among the cheapest ways, the one whose audit (the edits' initials in order)
comes first is chosen. For that, the edits that lie on cheapest ways are ranked
by their next 1, 2, 4, ... edits: each doubling joins an edit's rank with that
of the edit its pointer leads to, until ranks cover whole audits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import map_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What may follow: after nothing (0), system (1), user (2) and assistant (3).
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {2: "user", 3: "assistant"}
LEGAL = {"su", "ua", "au"}


def edits(initials: str, faults: bytes) -> Iterator[list[tuple[int, str, int, int]]]:
    """For each row, the edits (state, initial, cost, state after) it allows."""
    for initial, fault in zip(initials, faults):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        found = [(state, DELETE, DELETE_COST, state) for state in range(4)]
        if fault in (SOUND, TRUNCATED):
            for state, after in enumerate(FOLLOWING):
                found += [(state, REROLE, REROLE_COST + extra, to) for to in after.values() if to in ROLES]
                if initial in after:
                    found.append((state, KEEP, extra, after[initial]))
        yield found


def cheapest(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair and the first audit, in ASCII order, of those
    that cost no more. `initials` has one character for each row."""
    rows = list(edits(initials, faults))
    inserts = [(state, INSERT, INSERT_COST, to) for state, after in enumerate(FOLLOWING)
               for to in after.values() if to in ROLES]
    # Costs from before each row, by state; point 4 * row + state names a place.
    cost = [[0 if s in COMPLETE else INSERT_COST for s in range(4)]]
    cost[0][1] += INSERT_COST
    for row in reversed(rows):
        here = [min(c + cost[-1][to] for state, _, c, to in row if state == s) for s in range(4)]
        cost.append([min([here[s]] + [c + here[to] for state, _, c, to in inserts if state == s]) for s in range(4)])
    cost.reverse()
    # Edits on cheapest ways: from a point, by an initial, to a point.
    arcs = [(4 * i + s, ord(name), 4 * (i + step) + to)
            for i in range(len(cost)) for step, found in ((1, rows[i] if i < len(rows) else ()), (0, inserts))
            for s, name, c, to in found if cost[i][s] == c + cost[i + step][to]]
    return cost[0][0], least_audit(np.array(arcs, np.int64).reshape(-1, 3), 4 * len(cost))


def least_audit(arcs: np.ndarray, points: int) -> str:
    """The first string, in ASCII order, of initials on a way from point 0 to an
    end. `arcs` (from, initial, to) without cycles; a point's initials differ."""
    if not (arcs[:, 0] == 0).any():
        return ""
    arcs = arcs[np.lexsort((arcs[:, 1], arcs[:, 0]))]
    # The least edit that follows each, and one after the last that stands for the end.
    first = np.full(points, len(arcs))
    starts, at = np.unique(arcs[:, 0], return_index=True)
    first[starts] = at
    pointer = np.append(first[arcs[:, 2]], len(arcs))
    rank = np.append(arcs[:, 1], 0)
    pointers = [pointer]
    while (pointer != len(arcs)).any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)
        pointer = pointer[pointer]
        pointers.append(pointer)
    begin = np.flatnonzero(arcs[:, 0] == 0)
    path = begin[[rank[begin].argmin()]]
    for pointer in pointers:  # the path's length doubles each time
        path = np.concatenate([path, pointer[path]])
    return bytes(arcs[path[path < len(arcs)], 1].astype(np.uint8)).decode()


def ordered(turns: DataFrame) -> DataFrame:
    """Rows in their order within a conversation, with what decides on repairs."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("same"))


def ending(text: Column) -> Column:
    """0 for a text that ends a sentence, otherwise blank or truncated."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string")


def inspect(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of `turns` (conv_id,
    turn, role, text).

    gaps: turn numbers missing between the least and the greatest. blank,
    duplicate (role and text seen earlier), truncated (no `.`, `!` or `?` at the
    end): rows by their first fault. illegal: neighbours whose roles may not
    follow each other. audit: K (keep), R (another role), D (delete) and I
    (insert an empty turn), in order.

    Rows are in the order of `turn`, nulls first; equal turns in the order of
    role and then of a digest of the text. A null role or text is empty. Rows
    without conv_id are one conversation. Texts stay out of this step, so a very
    long conversation takes a few dozen bytes a row.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            initials, faults, numbers, seen, illegal = [], bytearray(), [], set(), 0
            for _, turn, initial, same, fault in own:
                if fault != BLANK and same in seen:
                    fault = DUPLICATE
                seen.add(same)
                illegal += bool(faults) and initials[-1] + initial not in LEGAL
                initials.append(initial or " ")
                faults.append(fault)
                if turn is not None and (not numbers or numbers[-1] != turn):
                    numbers.append(turn)
            gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
            yield (conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal,
                   *cheapest("".join(initials), bytes(faults)))

    rows = (ordered(turns).withColumns({"fault": ending(F.col("text")), "initial": F.substring("role", 1, 1)})
            .select("conv_id", "turn", "role", "same", "initial", "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "same"))
    return map_rows(rows.select("conv_id", "turn", "initial", "same", "fault"), run, REPORT)


def repair(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text.

    `report` is what `inspect` found in the same `turns`. A conversation that
    loses all its rows has none here. Rows pass in order, one at a time, so no
    conversation is held in memory.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            audit, state, place = next(own)[1], 0, 0
            for edit in audit:
                if edit != INSERT:
                    _, _, role, text = next(own)
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    state = FOLLOWING[state][role[0]]
                else:
                    state = next(to for to in FOLLOWING[state].values() if to in ROLES)
                    role, text = ROLES[state], "" if edit == INSERT else text
                yield conv_id, place, role, text
                place += 1
            for _ in own:
                raise ValueError(f"the report doesn't fit conversation {conv_id}")

    rows = ordered(turns).withColumns({"audit": F.lit(None).cast("string"), "row": F.lit(1)})
    heads = report.select("conv_id", "audit", F.lit(0).alias("row"))
    merged = (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
              .sortWithinPartitions("conv_id", "row", "turn", "role", "same"))
    return map_rows(merged.select("conv_id", "audit", "role", "text"), run,
                    "conv_id long, place long, role string, text string", rows=1_000)


def text_digests(turns: DataFrame) -> DataFrame:
    """For each conversation (conv_id, place, role, text), the SHA-256 of its
    `role:text` entries, joined by line feeds."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest, between = hashlib.sha256(), ""
            for _, role, text in own:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_rows(rows.select("conv_id", "role", "text"), run, "conv_id long, digest string")
