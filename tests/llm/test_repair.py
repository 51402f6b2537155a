"""Dialogue repair against trying every sequence of edits, and across stretches."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import product

from parline.llm import repair
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "narrator", "d": "user"}


@cache
def valid_edits(n, inserted):
    return ["".join(e) for e in product("DIKR", repeat=n + inserted) if e.count("I") == inserted]


def tried_out(messages):
    """The cheapest edits by brute force: all sequences with up to two insertions, checked against the rule for roles."""
    found = []
    for inserted in range(3):
        for edits in valid_edits(len(messages), inserted):
            left, cost, options = list(messages), 0, [""]
            for edit in edits:
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
                if edit != "I":
                    message = left.pop(0)
                    if edit != "D":
                        cost += 1000 if message == "d" else 3 * message.isupper()
                    if edit == "K":
                        options = [o + message.lower() for o in options]
                if edit in "RI":
                    options = [o + role for o in options for role in "ua"]
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                found.append((cost, edits))
    return min(found)[1]


def test_edits_match_brute_force():
    for n in range(4):
        for messages in product("suaxUAd", repeat=n):
            edits, last = repair.cheapest_edits("".join(messages))
            assert edits + "I" * {repair.SYSTEM: 2, repair.USER: 1}.get(last, 0) == tried_out(messages), messages


def test_long_dialogues_are_searched_in_stretches(spark):
    # A made-up dialogue of three stretches with random speakers and faults, beside one that is in order.
    rng = random.Random(3)
    letters = "s" + "".join(rng.choice("uauauauauauaxUAd") for _ in range(2 * repair.STRETCH + 50))
    said = [(1, i, ROLES[m.lower()], "" if m == "d" else f"part {i}" + ("" if m.isupper() else "!")) for i, m in enumerate(letters)]
    said += [(2, 0, "user", "Hello?"), (2, 5, "assistant", "Hello.")]
    edits = repair.repair_dialogues(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    long, short = sorted(repair.report_repairs(edits).collect())
    whole, last = repair.cheapest_edits(letters)
    assert long.audit == whole + "I" * {repair.SYSTEM: 2, repair.USER: 1}.get(last, 0)
    assert (long.blank, long.truncated) == (letters.count("d"), sum(m in "UA" for m in letters))
    assert (short.audit, short.gaps, short.cost) == ("KK", 4, 0)
    roles = "".join(r.role[0] for r in edits.filter("conv_id = 1 and edit != 'D'").orderBy("place", "step").collect())
    assert re.fullmatch("s?(ua)+", roles)


def test_odd_messages(spark):
    # Made-up messages with nulls, a repeat, and one without a dialogue.
    said = [(1, None, None, "Who?"), (1, 1, "user", None), (1, 2, "user", "Yes."), (1, 2, "user", "Yes."), (None, 1, "assistant", "No.")]
    messages = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.report_repairs(repair.repair_dialogues(messages)).collect()}
    assert (found[1].blank, found[1].duplicate, found[1].gaps, found[1].audit) == (1, 1, 0, "RDRD")
    assert (found[None].cost, found[None].audit) == (3, "IK")
    assert repair.report_repairs(repair.repair_dialogues(messages.limit(0))).count() == 0
    assert repair.repair_dialogues(messages).filter(F.col("edit") == "D").count() == 2
