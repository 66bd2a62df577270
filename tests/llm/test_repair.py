"""Conversation repair against an exhaustive search and a plain reading of small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from encore.llm.conversation_repair import lightest_repair, repair_conversations, turn_digests

GOOD = re.compile(r"(s?(ua)+)?")


def exhaustive(roles: str, faults: str, most_inserts: int = 3) -> tuple[int, str]:
    """The least (cost, edits) over all ways to edit the turns and insert a few."""
    best = None

    def go(at: int, inserts: int, cost: int, edits: str, out: str) -> None:
        nonlocal best
        if at == len(roles) and GOOD.fullmatch(out) and (best is None or (cost, edits) < best):
            best = (cost, edits)
        if inserts < most_inserts:
            for role in "ua":
                go(at, inserts + 1, cost + 2, edits + "I", out + role)
        if at < len(roles):
            go(at + 1, inserts, cost + 3, edits + "D", out)
            if faults[at] in "-t":
                extra = faults[at] == "t"
                go(at + 1, inserts, cost + extra, edits + "K", out + roles[at])
                for role in "ua":
                    go(at + 1, inserts, cost + 2 + extra, edits + "R", out + role)

    go(0, 0, 0, "", "")
    return best


def test_lightest_repair_equals_exhaustive_search():
    rng = random.Random(3)
    cases = {("", ""), ("sua", "---"), ("ua" * 2, "----")}
    while len(cases) < 150:
        n = rng.randint(1, 5)
        cases.add(("".join(rng.choices("suax ", [2, 5, 5, 1, 1], k=n)), "".join(rng.choices("-tbd", [6, 2, 1, 1], k=n))))
    for roles, faults in cases:
        assert lightest_repair(roles, faults) == exhaustive(roles, faults), (roles, faults)


def test_long_conversations_take_time_and_memory_in_proportion():
    cost, audit = lightest_repair("ua" * 20_000, "-" * 40_000)
    assert (cost, audit) == (0, "K" * 40_000)


ROWS = [  # made-up conversations with faults
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", " "), (2, 5, "assistant", "Two"),
    (3, None, None, None), (3, None, "user", "No number."), (3, 2, "assistant", "Yes."),
    (4, 0, "assistant", "First!"), (4, 0, "assistant", "First!"), (4, 7, "user", "Ends here?"),
    (None, 1, "user", "Whose?"), (None, 1, "user", "Whose?"),
    (5, 1, "", "Nobody."),
]


def plainly(rows: list[tuple]) -> tuple:
    """Report and digest of one conversation, step by step."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    roles = "".join(r[:1] or "?" for _, r, _ in rows)
    faults, seen = "", set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = exhaustive(roles, faults)
    left, out = iter(rows), []
    total = len(audit.replace("D", ""))
    wanted = ("s" if total % 2 else "") + "ua" * (total // 2)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            name = {"u": "user", "a": "assistant"}.get(wanted[len(out)])
            out.append(f"{role if edit == 'K' else name}:{text}")
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
    return gaps, *[faults.count(x) for x in "bdt"], illegal, cost, audit, digest


@pytest.mark.parametrize("extra", [False, True])
def test_conversations_equal_a_plain_reading(spark, extra):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    if extra:  # columns named like those that the search uses
        turns = turns.selectExpr("*", "1 AS place", "'x' AS fault", "2 AS conversation", "'y' AS audit")
    report, repaired = repair_conversations(turns)
    digests = {r.conversation: r.sha256 for r in turn_digests(repaired).collect()}
    got = {r.conversation: (*r[1:], digests.get(r.conversation)) for r in report.collect()}
    assert got == {c: plainly([r[1:] for r in ROWS if r[0] == c]) for c in {r[0] for r in ROWS}}


def test_no_turns_give_empty_results(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and repaired.collect() == [] and turn_digests(repaired).collect() == []
