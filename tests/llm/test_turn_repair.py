"""Mended conversations against trying every sequence of edits."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

from grantscope.llm import turn_repair

GOAL = re.compile(r"(s?(ua)+)?")


def cheapest(codes):
    """(cost, edits) by trying edit sequences in order of cost and letters."""
    queue, closed = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heappop(queue)
        if at == len(codes) and GOAL.fullmatch(roles):
            return cost, edits
        written = (roles[-1:], at, len(roles) > 0)  # all that later edits depend on
        if written in closed:
            continue
        closed.add(written)
        steps = [("I", 5, 0, role) for role in "ua"]
        if at < len(codes):
            initial, fault = codes[at]
            steps.append(("D", 2, 1, ""))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                steps += [("R", 1 + late, 1, role) for role in "ua"] + [("K", late, 1, initial)]
        for letter, more, read, role in steps:
            after = roles + role
            if re.fullmatch(r"s?(ua)*u?", after):
                heappush(queue, (cost + more, edits + letter, at + read, after))


def test_auction_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(1500):
        codes = [(rng.choice("suaux"), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randrange(9))]
        turns = [*codes, turn_repair.END]
        prices = turn_repair.settle(turns, [0] * 4)
        edits = "".join(letter for _, letter, _ in turn_repair.trace(turns, prices, turn_repair.NOTHING))
        assert (prices[0][0], edits) == cheapest(codes)


def audits(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, fault string")
    found = {}
    for row in sorted(turn_repair.repair_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        found.setdefault(row.conv_id, []).append(row)
    return found


# Chat turns are made up for these tests.
def test_long_conversations_are_mended_alike_in_any_number_of_ranges(spark):
    rng = random.Random(4)
    text = lambda i: rng.choice([f"Turn {i}.", f"Turn {i}.", f"Cut {i}", " ", "Again."])
    rows = [(c, i, rng.choice(["user", "assistant", "user", "assistant", "system", None]), text(i), "x", "y") for c in (1, 2, 3) for i in range(40 * c)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for ranges in (1, 9):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            found.append({c: [tuple(r)[2:] for r in edits] for c, edits in audits(spark, rows).items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    for c, edits in found[0].items():
        seen, codes = set(), []
        for _, turn, role, said, *_ in [r for r in rows if r[0] == c]:
            fault = "blank" if not said.strip() else "duplicate" if (role, said) in seen else None if said[-1] in ".!?" else "truncated"
            seen.add((role, said))
            codes.append(((role or "?")[:1], fault))
        assert "".join(e[0] for e in edits) == cheapest(codes)[1]
        assert [e[4] for e in edits if e[0] != "I"] == [fault for _, fault in codes]


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "Hello there.", "x", "y"), (1, 0, None, None, "x", "y"), (1, 3, "assistant", "Good day!\n", "x", "y"),
        (2, 5, "assistant", "", "x", "y"),
        (None, 1, "user", "Nobody's.", "x", "y"),
        (4, 1, "user", "Why?", "x", "y"), (4, 1, "user", "Why?", "x", "y"),
    ]
    found = audits(spark, rows)
    short = {c: [(r.edit, r.role, r.text, r.fault, r.out_of_turn, r.new_turn) for r in edits] for c, edits in found.items()}
    assert short == {
        1: [("K", "user", "Hello there.", None, False, False), ("D", None, None, "blank", True, True), ("K", "assistant", "Good day!\n", None, True, True)],
        2: [("D", None, None, "blank", False, True)],
        4: [("D", None, None, None, False, True), ("D", None, None, "duplicate", True, False)],
    }
    assert audits(spark, []) == {}
