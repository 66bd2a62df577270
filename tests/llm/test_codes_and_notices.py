"""Vector codes against a plain Lloyd iteration, and license notices against edit distances of all word runs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm.license_notices import NoticeSearch, find_licenses
from encore.llm.vector_codes import PartTree, compress_vectors, entry_sums, nearest_entries, tree_order, with_label_error


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of (id, vector) rows by comparing everything with everything."""
    ids = np.array([r[0] for r in rows])
    whole = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in r[1]] for r in rows])
    pieces = np.stack(np.split(whole, parts, axis=1))
    books = pieces[:, np.argsort(ids, kind="stable")[:entries]].copy()

    def distances():
        return np.stack([((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(pieces, books)])

    for _ in range(rounds):
        for part, near in enumerate(distances().argmin(axis=2)):
            for entry in set(near.tolist()):
                own = pieces[part][near == entry]
                books[part, entry] = own.sum(axis=0) // len(own)
    apart = distances()
    codes = apart.argmin(axis=2).T
    return {i: (bytes(c.tolist()), int(e)) for i, c, e in zip(ids.tolist(), codes, apart.min(axis=2).sum(axis=0))}, books


def test_trees_assign_like_plain_comparison():
    rng = np.random.default_rng(1)
    for _ in range(150):
        n, k, width, spread = int(rng.integers(1, 600)), int(rng.integers(1, 40)), int(rng.integers(1, 6)), int(rng.choice([2, 20, 500]))
        points, entries = rng.integers(-spread, spread + 1, (n, width)), rng.integers(-spread, spread + 1, (k, width))
        own = points[tree_order(points, 1 << max(n // 32, 1).bit_length() - 1)]
        near = ((own[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        tree, sums = PartTree.of(own), np.zeros((k, width + 1), np.int64)
        np.add.at(sums[:, :-1], near, own)
        sums[:, -1] = np.bincount(near, minlength=k)
        assert (nearest_entries(tree, entries)[0] == near).all() and (entry_sums(tree, entries) == sums).all()


@pytest.mark.parametrize("n, entries", [(700, 16), (9, 16), (1, 4)])
def test_codes_equal_plain_lloyd(spark, n, entries):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.2, size=8)).astype(np.float32).tolist(), i % 3 or None) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(n // 4)]  # copies
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, None), (-5, [], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS points", "1 AS id")
    coded, books = compress_vectors(table.repartition(3), parts=2, entries=entries, rounds=3)
    got = {r.id: (bytes(r.code), r.error, r.label, r.label_error) for r in with_label_error(coded).collect()}
    codes, plain_books = plain_codes(rows, 2, entries, 3)
    assert books.tolist() == plain_books.tolist()
    assert {i: g[:2] for i, g in got.items()} == codes
    for i, _, label in rows:
        own = None if label is None else str(label)
        assert got[i][2:] == (own, sum(codes[j][1] for j, _, other in rows if other == label))


def test_tables_without_usable_vectors_give_no_codes(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert coded.collect() == [] and books.size == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_are_found_within_their_edits():
    notices = [("one", "free to copy this small work"), ("two", "all rights stay with us")]
    search, rng, hits = NoticeSearch(notices, 10), random.Random(4), 0
    for _ in range(250):
        label, text = rng.choice(notices)
        letters = list(text)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters))
            letters[at] = rng.choice(["", "x", "xy", letters[at] + "q"])
        words = f"{rng.choice(['', 'so it is ', 'free '])}{''.join(letters)}{rng.choice(['', ' and so on'])}".split()
        found = {notices[m[3]][0] for m in search.find(f" {' '.join(words)} ")}
        for name, notice in notices:
            runs = [" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
            near = min(edits(r, notice) for r in runs) <= len(notice) // 10
            hits += near
            assert (name in found) == near, words
    assert hits > 50


def test_licenses_of_documents(spark):
    long = "word " * 50_000
    texts = [  # made-up texts
        None, "", "Licensed under the Apache License, Version 2.0.", "Apache-License! CC BY cc by MIT licence, mit license",
        "Releasd under the MIT Licence.", long + "GNU General Public License", "Licensed under CC BY-NC 4.0.", "emit license gnu",
        "Licensed under the Apache License, Version 2.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS phrases", "1 AS id")
    got = {r.id: r for r in find_licenses(docs).collect()}
    phrases = {i: [tuple(p) for p in r.phrases] for i, r in got.items()}
    assert phrases == {
        0: [], 1: [], 2: [(3, "apache")], 3: [(0, "apache"), (2, "cc-by"), (4, "cc-by"), (8, "mit")], 4: [], 5: [(50_000, "gpl")],
        6: [(2, "cc-by")], 7: [], 8: [(3, "apache")],
    }
    notices = {i: [tuple(n) for n in r.notices] for i, r in got.items() if r.notices}
    assert notices == {
        2: [(0, 8, "apache", 0, 45)], 4: [(0, 5, "mit", 2, 30)], 6: [(0, 7, "cc-by-nc", 0, 27)], 8: [(0, 8, "apache", 0, 45)],
    }
    assert find_licenses(docs.limit(0)).collect() == []
