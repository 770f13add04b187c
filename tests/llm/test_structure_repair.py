"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

from ledgermatch.llm import structure_repair as sr

GRAMMAR = re.compile(r"(s?(ua)+)?")


def search(initials, faults):
    """Cheapest cost and least audit, by trying edits in the order of their cost
    and audit until the roles left fit the grammar."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        if row == len(initials) and GRAMMAR.fullmatch(roles):
            return cost, audit
        if (row, roles) in seen or len(roles) > len(initials) + 3:
            continue
        seen.add((row, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", row, roles + role))
        if row < len(initials):
            heapq.heappush(queue, (cost + 2, audit + "D", row + 1, roles))
            if faults[row] in (sr.SOUND, sr.TRUNCATED):
                more = 5 * (faults[row] == sr.TRUNCATED)
                heapq.heappush(queue, (cost + more, audit + "K", row + 1, roles + initials[row]))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", row + 1, roles + role))


def test_cheapest_repairs():
    random.seed(4)
    assert sr.cheapest("", b"") == (0, "")
    assert sr.cheapest("uu", b"\0\0") == (1, "KR")
    for _ in range(400):
        n = random.randrange(1, 7)
        initials = "".join(random.choices("suat ", (1, 4, 4, 1, 1), k=n))
        faults = bytes(random.choices(range(4), (8, 1, 1, 1), k=n))
        assert sr.cheapest(initials, faults) == search(initials, faults), (initials, faults)


def test_long_conversation():
    assert sr.cheapest("ua" * 5000 + "u", bytes(10001)) == (2, "K" * 10000 + "D")


def test_repair_of_turns(spark):
    # Made-up turns: a duplicate, a blank, a truncated text, nulls, a role out of order, repeated rows.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (1, 5, "user", "And now?"), (1, 6, "user", "Then."), (2, 0, "user", " "), (2, None, None, None),
            (3, 3, "user", "no end"), (3, 4, "assistant", "Yes."), (None, 0, "user", "Hm?"), (None, None, "user", "Hm?"),
            (4, 1, "user", "x" * 200_000 + "."), (4, 2, "assistant", "É!\n ")]
    turns = spark.createDataFrame([(*r, "own", 7) for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string, place int")
    report = sr.inspect(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (2, 0, 1, 0, 2, 3, "KKDKKR"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 1, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    left = {}
    for r in sorted(sr.repair(turns, report).collect(), key=lambda r: (r["conv_id"], r["place"])):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert left[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So."), ("user", "And now?"),
                       ("assistant", "Then.")]
    assert set(left) == {1, 4} and left[4][1] == ("assistant", "É!\n ")
    said = "\n".join(f"{role}:{text}" for role, text in left[1])
    digests = {r["conv_id"]: r["digest"] for r in sr.text_digests(sr.repair(turns, report)).collect()}
    assert digests[1] == hashlib.sha256(said.encode()).hexdigest()
    assert sr.inspect(turns.limit(0)).count() == 0
