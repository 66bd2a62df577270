"""Funnels, song sequences and listeners of periods against plain searches of small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from encore.operators.funnel import upgrade_funnel
from encore.operators.song_sequences import frequent_song_sequences
from encore.plans.listener_summaries import add_summaries, listeners_in_periods
from tests.rows import log_rows

DAY = 86_400_000
START = 1_698_796_800_000  # 2023-11-01


def furthest(rows: list[tuple], limit: int) -> tuple | None:
    """The best attempt of one listener's (ts, page, level) rows."""
    best = None
    for start in sorted({ts for ts, page, level in rows if page == "Roll Advert" and level == "free"}):
        times = [start]
        for passes in (lambda p, _: p == "Upgrade", lambda p, _: p == "Submit Upgrade", lambda _, level: level == "paid"):
            after = [ts for ts, page, level in rows if ts > times[-1] and passes(page, level)]
            if not after or min(after) > start + limit:
                break
            times.append(min(after))
        if best is None or len(times) > len(best):
            best = times
    return best and tuple(best)


def test_funnel_equals_a_search_of_all_attempts(spark):
    rng, rows = random.Random(7), []
    pages = ["Roll Advert", "Upgrade", "Submit Upgrade", "Home"]
    for user in range(60):
        for _ in range(rng.randint(1, 14)):
            ts = START + rng.choice([rng.randrange(12), rng.randrange(5) * DAY, 2 * DAY + rng.randrange(3)])
            rows.append({"userId": str(user), "ts": ts, "page": rng.choice(pages), "level": rng.choice(["free", "free", "paid", None])})
    rows += rows[::5] + [{"userId": "", "page": "Roll Advert"}, {"userId": "x", "page": "Roll Advert", "ts": None}]
    found = {}
    for r in upgrade_funnel(log_rows(spark, *rows), days=2).collect():
        times = [t and round(t.timestamp() * 1000) for t in r[2:]]
        assert times[r.steps :] == [None] * (4 - r.steps)
        found[r.user_id] = tuple(times[: r.steps])
    own = {str(u): [(r["ts"], r["page"], r["level"]) for r in rows if r["userId"] == str(u)] for u in range(60)}
    want = {u: best for u, mine in own.items() if (best := furthest(mine, 2 * DAY))}
    assert found == want and {len(t) for t in want.values()} == {1, 2, 3, 4}


@pytest.mark.parametrize("one_in", [3, 500])
def test_sequences_equal_a_search_of_all_orders(spark, one_in):
    rng, rows = random.Random(one_in), []
    for session in range(14):
        for _ in range(rng.randint(1, 6)):
            rows.append({"userId": str(session % 5), "sessionId": session, "ts": START + rng.randrange(6), "song": rng.choice("abcd")})
    rows += rows[::4] + [{"song": None, "ts": START}, {"userId": "", "ts": START}, {"sessionId": None}, {"page": "Home"}]
    sessions = {}
    for r in rows:
        if r.get("song") and r.get("userId") and r.get("sessionId") is not None:
            sessions.setdefault((r["userId"], r["sessionId"]), set()).add((r["ts"], r["song"]))
    n = sum(len({ts for ts, _ in plays}) > 1 for plays in sessions.values())
    counts: dict[tuple, int] = {}
    for plays in sessions.values():
        own = set()
        for size in range(2, len(plays) + 1):
            for some in combinations(sorted(plays), size):
                if all(a[0] < b[0] for a, b in zip(some, some[1:])):
                    own.add(tuple(song for _, song in some))
        for songs in own:
            counts[songs] = counts.get(songs, 0) + 1
    want = {songs: c for songs, c in counts.items() if c >= 2 and c * one_in >= n}
    found = frequent_song_sequences(log_rows(spark, *rows), one_in).collect()
    assert {tuple(r.songs): r.sessions for r in found} == want and len(found) == len(want) > 0


def test_no_sessions_give_no_sequences(spark):
    assert frequent_song_sequences(log_rows(spark, {"ts": START})).collect() == []


def date(day: int) -> dt.date:
    return dt.date(2023, 11, 1) + dt.timedelta(days=day)


def test_periods_are_answered_from_the_summaries_of_files(spark, scratch):
    rng, rows = random.Random(9), []
    for _ in range(600):
        day, late = rng.choice([0, 1, 2, 5, 6, 13]), rng.choice([0, 0, 0, 1, 3])
        rows.append({"userId": str(rng.randrange(60)), "ts": START + day * DAY + rng.randrange(DAY), "log_file": f"log_data/{date(day + late)}-events.json"})
    rows += rows[:50] + [{"userId": "", "ts": START}, {"ts": None}, {"page": "Home", "ts": START}]
    files = sorted({r["log_file"] for r in rows if "log_file" in r})
    for part in (files[:3], files[3:], files[2:4]):  # some files are added again
        add_summaries(log_rows(spark, *[r for r in rows if r.get("log_file") in part]), scratch)

    def exact(a: int, b: int) -> tuple[int, set]:
        own = [r["userId"] for r in rows if "log_file" in r and START + a * DAY <= r["ts"] < START + (b + 1) * DAY]
        return len(own), set(own)

    found = {(r.from_date, r.to_date): (r.plays, r.listeners) for r in listeners_in_periods(spark, scratch).collect()}
    days = [0, 1, 2, 5, 6, 13]
    assert set(found) == {(date(a), date(b)) for a in days for b in days if a <= b}
    for a, b in combinations(days, 2):
        plays, users = exact(a, b)
        assert found[date(a), date(b)][0] == plays and abs(found[date(a), date(b)][1] - len(users)) <= 5
    asked = spark.createDataFrame([(date(a), date(b)) for a, b in [(3, 4), (-9, 40), (2, 5), (2, 5), (5, 2), (20, 30)]], "from_date date, to_date date")
    own = {(r.from_date, r.to_date): r.plays for r in listeners_in_periods(spark, scratch, asked).collect()}
    assert own == {
        (date(3), date(4)): 0, (date(-9), date(40)): exact(0, 13)[0], (date(2), date(5)): exact(2, 5)[0], (date(5), date(2)): 0, (date(20), date(30)): 0,
    }
