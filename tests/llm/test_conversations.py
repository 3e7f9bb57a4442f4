"""Conversation repair against exhaustive search. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import conversations
from tidemark.llm.conversations import cheapest_edits, conversation_digests, number_turns, repair, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def every_repair(roles, faults):
    """(cost, audit, given roles) of all edits with at most two inserts in a row."""
    steps = [[(2, "D", "-")] + ([] if f in "bd" else [(5 * (f == "t") + p, e, g) for p, e, g in ((0, "K", "-"), (1, "R", "u"), (1, "R", "a"))]) for f in faults]
    inserts = [[(0, "", "")], [(5, "I", x) for x in "ua"], [(10, "II", x + y) for x in "ua" for y in "ua"]]
    inserts = [x for group in inserts for x in group]
    layers = [inserts]
    for step in steps:
        layers += [step, inserts]
    for choice in itertools.product(*layers):
        audit, given = "".join(c[1] for c in choice), "".join(c[2] for c in choice)
        kept = iter(roles)
        result = ""
        for edit, role in zip(audit, given):
            own = next(kept) if edit != "I" else ""
            result += "" if edit == "D" else own if edit == "K" else role
        if re.fullmatch("(s?(ua)+)?", result):
            yield sum(c[0] for c in choice), audit, given


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randrange(4)
        roles, faults = "".join(rng.choices("suax", k=n)), "".join(rng.choices("--tbd", k=n))
        assert cheapest_edits(roles, faults) == min(every_repair(roles, faults)), (roles, faults)


def test_very_long_conversations_are_repaired():
    cost, audit, given = cheapest_edits("ua" * 100_000 + "a", "-" * 200_001)
    assert (cost, len(audit), audit.count("K"), given.count("-")) == (2, 200_001, 200_000, 200_001)


def plain_report(rows):
    """The report of one conversation by its definition."""
    rows = sorted((r[1] is not None, r[1] or 0, r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows)
    seen, faults = set(), ""
    for *_, role, text in rows:
        tail = text.rstrip("\t\n\x0b\x0c\r ")[-1:]
        faults += "b" if not tail else "d" if (role, text) in seen else "-" if tail in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[2][:1] if r[2][:1] in ("s", "u", "a") else "x" for r in rows)
    cost, audit, given = cheapest_edits(initials, faults)
    turns = [r[1] for r in rows if r[0]]
    left, lines = iter(rows), []
    for edit, role in zip(audit, given):
        own = next(left) if edit != "I" else None
        if edit != "D":
            lines.append(f"{ {'u': 'user', 'a': 'assistant'}.get(role) or own[2]}:{'' if edit == 'I' else own[3]}")
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{name: faults.count(name[0]) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
    }


def test_reports_follow_their_definition(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["Well.", "Yes!", "cut of", "", " \n\t", "\xa0", "é?  ", None, "a.", "b.", "c.", "d."]
    rows = [(rng.choice([None, *range(30)]), rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts)) for _ in range(300)]
    rows += [(77, i // 3, "user" if i % 2 else "assistant", f"turn {i % 500}.") for i in range(1000)]
    monkeypatch.setattr(conversations, "BLOCK", 8)  # long conversations lie in many blocks
    numbered = number_turns(spark.createDataFrame(rows, TURNS).withColumn("place", F.lit("clash")).withColumn("audit", F.lit(1)))
    repairs = repair(numbered)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(numbered, repairs)).collect()}
    out = {r.conv_id: {**r.asDict(), "sha256": digests.get(r.conv_id)} for r in repairs.drop("given", "blocks").collect()}
    for conv_id in {r[0] for r in rows}:
        assert out.pop(conv_id) == {"conv_id": conv_id, **plain_report([r for r in rows if r[0] == conv_id])}
    assert not out


def test_no_turns_no_conversations(spark):
    numbered = number_turns(spark.createDataFrame([], TURNS))
    repairs = repair(numbered)
    assert repairs.count() == 0 and conversation_digests(repaired_turns(numbered, repairs)).count() == 0
