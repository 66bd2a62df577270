"""Packing tokenised documents into full training sequences with a configuration linear program.

Only the histogram of piece lengths reaches the driver, at most one number per possible length.  The program's columns
are patterns of lengths that fit one sequence; its prices are kept by multiplicative weights, and a knapsack over the
sequence's tokens finds the pattern worth most at those prices.  Patterns are rounded to whole uses and the remaining pieces
go longest first into the best fitting space, so the work depends on the number of different lengths and not on the number
of documents.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import small_batches, steps, stored, text_bytes
from encore.llm.word_tokens import WordTokens

END_OF_TEXT = 1
ROUNDS = 300
# How much more a token of a full-length piece is worth at first than one of a short piece: long pieces are hard to place.
LONG_FIRST = 0.1


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> WordTokens:
    """One memory of words per Python worker, kept from task to task."""
    return WordTokens(tokenizer_json)


def _best_items(lengths: list[int], values: list[float], capacity: int) -> list[int]:
    """The items, by number, with the greatest total value whose lengths fit the capacity."""
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(lengths), capacity + 1), bool)
    for i, (length, value) in enumerate(zip(lengths, values)):
        with_it = best[: capacity + 1 - length] + value
        np.greater(with_it, best[length:], out=taken[i, length:])
        best[length:] = np.maximum(with_it, best[length:])
    pattern, room = [], capacity
    for i in range(len(lengths) - 1, -1, -1):
        if taken[i, room]:
            pattern.append(i)
            room -= lengths[i]
    return pattern


def _priced_patterns(counts: np.ndarray, rounds: int, classes: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(lengths, uses of each, times): patterns found at prices that fall as a length is covered.

    Each round offers the knapsack the least covered length of each of ``classes`` ranges of lengths.
    """
    capacity = len(counts) - 1
    weights = 1 + LONG_FIRST * np.arange(len(counts)) / capacity
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return
    group = lengths * classes // (capacity + 1)
    for _ in range(rounds):
        order = np.lexsort((-weights[lengths], group))
        offered = lengths[order[np.flatnonzero(np.diff(group[order], prepend=-1))]]
        offered = np.concatenate([offered, offered[(counts[offered] > 1) & (offered <= capacity // 2)]])
        pattern = _best_items(offered.tolist(), (offered * weights[offered]).tolist(), capacity)
        used, uses = np.unique(offered[pattern], return_counts=True)
        times = int((counts[used] // uses).min())
        weights[used] *= np.exp(-uses * times / counts[used])
        yield used, uses, times


def _best_fit(left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Patterns for all pieces left: the longest piece first, then always the longest that still fits."""
    left = left.copy()
    while len(lengths := np.flatnonzero(left)):
        room, uses = len(left) - 1, defaultdict(int)
        at = len(lengths) - 1
        while at >= 0:
            length = int(lengths[at])
            if fit := min(room // length, int(left[length])):
                uses[length] = fit
                room -= fit * length
            at = min(at - 1, int(np.searchsorted(lengths, room, side="right")) - 1)
        used, each = np.array(list(uses)), np.array(list(uses.values()))
        times = int((left[used] // each).min())
        left[used] -= each * times
        yield used, each, times


def _fractional_uses(counts: np.ndarray, rounds: int = 3000, step: float = 0.05) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program for few different lengths: how often to use each pattern.

    Lengths that the patterns found so far cover least cost most.  The sum of all rounds' patterns, scaled so that it covers
    every length, approaches the least number of sequences.
    """
    capacity, lengths = len(counts) - 1, np.flatnonzero(counts)
    offered = []  # each length 1, 2, 4 ... times, so that a pattern can hold any number of it
    for length in lengths.tolist():
        most, times = min(capacity // length, int(counts[length])), 1
        while most > 0:
            offered.append((length, min(times, most)))
            most, times = most - times, 2 * times
    sizes = [length * times for length, times in offered]
    at = np.searchsorted(lengths, [length for length, _ in offered])
    repeats = np.array([times for _, times in offered])
    logs, covered, uses = np.zeros(len(lengths)), np.zeros(len(lengths)), defaultdict(float)
    for _ in range(rounds):
        prices = np.exp(logs - logs.max()) / counts[lengths]
        chosen = _best_items(sizes, (prices[at] * repeats).tolist(), capacity)
        pattern = np.bincount(at[chosen], repeats[chosen], len(lengths)).astype(np.int64)
        held = np.flatnonzero(pattern)
        times = (counts[lengths[held]] / pattern[held]).min()
        share = pattern * times / counts[lengths]
        logs, covered = logs - step * share, covered + share
        uses[tuple(pattern.tolist())] += times
    return {pattern: times / covered.min() for pattern, times in uses.items()}


def _rounded(counts: np.ndarray, uses: dict[tuple[int, ...], float]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Patterns used as often as said, rounded down, and then again while their pieces last, the fullest first."""
    lengths, left = np.flatnonzero(counts), counts.copy()
    fullest = sorted(uses, key=lambda pattern: -int(np.dot(pattern, lengths)))
    for rounding in (True, False):
        for pattern in fullest:
            each = np.array(pattern)
            held = np.flatnonzero(each)
            times = int((left[lengths[held]] // each[held]).min())
            if rounding:
                times = min(times, int(uses[pattern] + 1e-6))
            if times:
                left[lengths[held]] -= each[held] * times
                yield lengths[held], each[held], times


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS, few: int = 64) -> np.ndarray:
    """Places for all pieces of a length histogram (``counts[length]``, up to the capacity).

    Rows (length, first rank, uses, first sequence, offset): of the pieces of one length, numbered from 0, those from
    ``first rank`` on go ``uses`` at a time into one sequence after another, starting at ``offset``.

    With many different lengths, patterns that fill a sequence exactly are easy to find and used as often as their pieces
    last.  With up to ``few`` there may be none, so the program is also solved for them and its solution rounded; of
    all plans the one with fewest sequences counts.
    """
    counts = counts.astype(np.int64)
    full = [p for p in _priced_patterns(counts, rounds) if (p[0] * p[1]).sum() == len(counts) - 1]
    plans = [_completed(counts, full)]
    if 0 < np.count_nonzero(counts) <= few:
        uses = _fractional_uses(counts)
        plans += [_completed(counts, _rounded(counts, uses)), _completed(counts, _rounded(counts, dict.fromkeys(uses, 0.0)))]
    plan = min(plans, key=lambda patterns: sum(times for *_, times in patterns))

    places, ranks, sequence = [], np.zeros(len(counts), np.int64), 0
    for used, uses, times in plan:
        offset = 0
        for length, each in zip(used.tolist(), uses.tolist()):
            places.append((length, int(ranks[length]), each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _completed(counts: np.ndarray, patterns: list) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """The patterns, each used as often as said and as its pieces last, and best fit for all other pieces."""
    left, out = counts.copy(), []
    for used, uses, times in patterns:
        if times := min(times, int((left[used] // uses).min())):
            left[used] -= uses * times
            out.append((used, uses, times))
    return out + list(_best_fit(left))


def _pieces(docs: DataFrame, tokenizer_json: str, capacity: int, with_ids: bool) -> DataFrame:
    """Token pieces of every document; ``nth`` numbers a task's pieces of one length."""
    fields = ["id long", "piece int", "start long", "length int", "crc32 long", "part int", "nth long", "ids binary"]
    names = [f.split()[0] for f in fields]
    end = END_OF_TEXT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, part = _tokens(tokenizer_json), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for few in steps(batch):
                rows = []
                ids, texts = (c.to_pylist() for c in few.columns)
                for doc, text in zip(ids, texts):
                    data = tokens.encode(text) + end
                    for piece, first in enumerate(range(0, len(data), 4 * capacity)):
                        own = data[first : first + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc, piece, first // 4, length, zlib.crc32(own), part, int(seen[length]), own if with_ids else None))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, ", ".join(fields))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 4096,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its text's ids and the end-of-text id; one longer than a sequence is cut into full pieces and a rest.
    Returns a row per piece: id, piece, start, length, crc32 (of the ids as little-endian 32-bit integers), ids (those
    bytes, or null without ``with_ids``), sequence, offset.  Sequences have no gaps.  Null and empty texts are packed as
    a lone end-of-text id, repeated rows are packed each, and an empty table gives an empty result.

    ``tokenizer_file`` is read where the job is started and its contents sent along; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    small_batches(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col))
    pieces = stored(_pieces(rows, tokenizer_json, capacity, with_ids), "pieces")

    per_task = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = plan_sequences(counts)
    keys = places[:, 0] << 44 | places[:, 1]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    firsts = stored(firsts, "first-ranks")  # its size then tells Spark whether the pieces need a shuffle
    ranked = pieces.join(firsts, ["part", "length"]).select(
        "id", "piece", "start", "length", "crc32", "ids", (F.col("first") + F.col("nth")).alias("rank")
    )

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            _, first, uses, sequence, offset = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
            turn, within = np.divmod(rank - first, uses)
            columns = [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + within * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence", "offset"])

    return ranked.mapInArrow(
        seat, "id long, piece int, start long, length int, crc32 long, ids binary, sequence long, offset long"
    )
