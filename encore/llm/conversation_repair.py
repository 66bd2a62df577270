"""Repair of damaged conversations with the cheapest edits, found by Knuth's lightest-derivation agenda.

A good conversation is an optional system turn and then exchanges of a user and an assistant turn, or nothing at all.  An
item of the search says: "from this turn on, after a turn of that role, the rest can be repaired at this cost by these
edits".  Every edit deduces an item from the one behind it and makes it dearer, or as dear and longer, so items leave the
agenda in order and the first derivation to leave it for an item is the lightest.  When the item for the whole conversation
leaves it, the repair is known.

The search needs two letters a turn.  Texts are never gathered: they pass their conversation's edits in order, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, small_batches, steps, stored

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# What a turn may follow, by initials; "" is the beginning.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
LAST = ("", "a")
_STATES = ["", "s", "u", "a"]
# Faults of a turn, by letter.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"


@lru_cache(maxsize=10_000)
def lightest_repair(roles: str, faults: str) -> tuple[int, str]:
    """The least cost and the edits, as initials, for turns given by the initial of their role and their fault.

    Of several cheapest repairs, the one whose initials come first in ASCII order.
    """
    n = len(roles)
    chosen: list[str | None] = [None] * (4 * (n + 1))  # by item: the first edit of its lightest derivation
    agenda: list[tuple[int, int, str, int]] = []  # cost, turns covered, first edit, item
    for state in LAST:
        heappush(agenda, (0, 0, "", 4 * n + _STATES.index(state)))
    while True:
        cost, covered, edit, item = heappop(agenda)
        if chosen[item] is not None:
            continue
        chosen[item] = edit
        if item == 0:
            break
        at, state = n - covered, _STATES[item % 4]

        def deduce(edit: str, at: int, before: str, extra: int = 0) -> None:
            item = 4 * at + _STATES.index(before)
            if chosen[item] is None:
                heappush(agenda, (cost + COSTS[edit] + extra, n - at, edit, item))

        if state in ROLES:
            for before in BEFORE[state]:
                deduce(INSERT, at, before)
        if at == 0:
            continue
        deduce(DELETE, at - 1, state)
        if faults[at - 1] in (BLANK, DUPLICATE):
            continue
        extra = TRUNCATED_COST if faults[at - 1] == TRUNCATED else 0
        for before in BEFORE.get(state, ()):
            if roles[at - 1] == state:
                deduce(KEEP, at - 1, before, extra)
            if state in ROLES:
                deduce(REROLE, at - 1, before, extra)

    edits, at, state = [], 0, ""
    while edit := chosen[4 * at + _STATES.index(state)]:
        edits.append(edit)
        if edit != DELETE:
            state = roles[at] if edit == KEEP else _next_role(state)
        at += edit != INSERT
    return cost, "".join(edits)


def _next_role(state: str) -> str:
    """The initial of the exchange's role that may follow a turn."""
    return "a" if state == "u" else "u"


def _illegal(roles: str) -> int:
    """Adjacent turns of which the second may not follow the first."""
    return sum(a not in BEFORE.get(b, ()) for a, b in zip(roles, roles[1:]))


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with a number ``place`` that rises along each conversation, and their faults but for repetition.

    The rows are sorted as a whole, so that a conversation with a large share of them is spread over tasks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["conversation", "turn", "role", "text", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    numbered = rows.select(
        "conversation", F.monotonically_increasing_id().alias("place"), "turn", "role", "text",
        F.unhex(F.sha2("text", 256)).alias("digest"), fault.alias("fault"),
    )
    return stored(numbered, "ordered-turns")


def _with_repeats(rows: DataFrame) -> DataFrame:
    """(conversation, place, initial, fault) with later copies of a role and text marked."""
    same = ["conversation", "role", "digest"]
    first = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(*[F.col(c).alias(f"own_{c}") for c in same], "first")
    match = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in same]
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    initial = F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1)))
    return rows.join(first, match, "left").select("conversation", "place", initial.alias("initial"), fault.alias("fault"))


def _strings(letters: DataFrame, run: int = 4096) -> DataFrame:
    """(conversation, roles, faults): each conversation's letters in order, first joined in short runs of places."""

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
        rows = rows.groupBy(*keys).agg(F.min("place").alias("place"), parts.alias("parts"))
        text = [F.array_join(F.col(f"parts.{c}"), "").alias(c) for c in ("initial", "fault")]
        return rows.select(*keys, "place", *text)

    runs = joined(letters.withColumn("run", F.floor(F.col("place") / run)), "conversation", "run")
    return joined(runs, "conversation").select("conversation", F.col("initial").alias("roles"), F.col("fault").alias("faults"))


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each conversation's edits to its turns, which follow them in order in one partition."""
    none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
    heads = edits.select("conversation", F.lit(-1).cast("long").alias("place"), *none, "audit")
    both = heads.unionByName(rows.select("conversation", "place", "turn", "role", "text").withColumn("audit", F.lit(None).cast("string")))
    both = both.repartition("conversation").sortWithinPartitions("conversation", "place")
    kind, turn = rows.schema["conversation"].dataType.simpleString(), rows.schema["turn"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, "", 0
        for batch in batches:
            for part in steps(batch):
                out = []
                for i, (place, role, text, edits) in enumerate(zip(*(part[c].to_pylist() for c in ("place", "role", "text", "audit")))):
                    if place < 0:
                        audit, at, state, position = edits, 0, "", 0
                    else:
                        edit, at = audit[at], at + 1
                        if edit != DELETE:
                            state = role[0] if edit == KEEP else _next_role(state)
                            out.append((i, position, role if edit == KEEP else ROLES[state], text, edit))
                            position += 1
                    while audit[at : at + 1] == INSERT:
                        at, state = at + 1, _next_role(state)
                        out.append((i, position, ROLES[state], "", INSERT))
                        position += 1
                if out:
                    taken, *columns = zip(*out)
                    own = [part[c].take(pa.array(taken)) for c in ("conversation", "turn")]
                    types = [pa.int64(), pa.string(), pa.string(), pa.string()]
                    columns = own + [pa.array(c, t) for c, t in zip(columns, types)]
                    yield pa.RecordBatch.from_arrays(columns, names=["conversation", "turn", "position", "role", "text", "edit"])

    done = both.mapInArrow(run, f"conversation {kind}, turn {turn}, position long, role string, text string, edit string")
    return done.withColumn("turn", F.when(F.col("edit") != INSERT, F.col("turn")))


def repair_conversations(
    turns: DataFrame,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return a report with one row per conversation, and the repaired turns.

    The report has conversation, gaps (turn numbers missing between the least and the greatest), the turns whose first fault
    is blank, duplicate (role and text stood earlier) or truncated (no full stop, exclamation or question mark at the end),
    illegal (adjacent turns in a wrong order), and the repair's cost and audit, its edits' initials.  A turn can be kept (0),
    get the role user or assistant (2) or be deleted (3), which blank and duplicate ones must be; a turn without text can be
    inserted (2), and a truncated turn that stays costs 1.

    Repaired turns have conversation, turn (null if inserted), position from 0, role, text and edit.  Those of a conversation
    follow one another in order within one partition.

    Turns are taken by number, those without one first, ties by role and text.  Roles count by their first letter.  Null
    roles and texts are one space; rows without a conversation id form one conversation; an empty table gives empty
    results.  A conversation's letters have to fit a row, as its audit does; its texts needn't.
    """
    small_batches(turns.sparkSession)
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conversation"].dataType.simpleString()

    def work(ids, roles, faults):
        repairs = [lightest_repair(r, f) for r, f in zip(roles, faults)]
        counts = {name: [f.count(letter) for f in faults] for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
        return {"conversation": ids, **counts, "illegal": list(map(_illegal, roles)), "cost": [c for c, _ in repairs], "audit": [a for _, a in repairs]}

    found = map_columns(
        _strings(_with_repeats(rows)), work,
        f"conversation {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )
    found = stored(found, "repairs")
    gaps = rows.groupBy(F.col("conversation").alias("own")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = found.join(gaps, F.col("conversation").eqNullSafe(F.col("own")))
    report = report.select("conversation", "gaps", *[c for c in found.columns if c != "conversation"])
    return report, _repaired(rows, found)


def turn_digests(repaired: DataFrame) -> DataFrame:
    """(conversation, sha256) of repaired turns written as ``role:text`` lines, read as the stream they come in."""
    kind = repaired.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = conversation = None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([conversation, pa.array([digest.hexdigest()])], names=["conversation", "sha256"])

        for batch in batches:
            for part in steps(batch):
                for i, (position, role, text) in enumerate(zip(*(part[c].to_pylist() for c in ("position", "role", "text")))):
                    if position == 0:
                        if digest:
                            yield done()
                        digest, conversation = hashlib.sha256(), part["conversation"].slice(i, 1)
                    else:
                        digest.update(b"\n")
                    digest.update(f"{role}:{text}".encode())
        if digest:
            yield done()

    return repaired.select("conversation", "position", "role", "text").mapInArrow(run, f"conversation {kind}, sha256 string")
