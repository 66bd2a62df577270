"""Removing passages that repeat anywhere earlier in a corpus, with suffix orders built column by column.

Every string of ``length`` bytes holds one anchor, the 32-byte run with the least hash, and equal strings hold the same
anchor at the same place.  Strings can therefore only be equal if they are written below each other with their anchors
aligned.  Surroundings of an anchor that are equal as a whole are recognised by hash; only where they differ are their
bytes compared: one symbol of every text is added each round, from right to left, which updates the sorted order of the
texts and the common prefix of neighbours.  The symbols lie column by column in a temporary file that is read once, in
order, so memory holds a few numbers for each text and not the texts.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, stored, text_bytes

GRAM = 32
_STEP = 1 << 20  # bytes of a text whose anchors are chosen at a time
_SYMBOLS = np.frombuffer(hashlib.shake_256(b"symbols").digest(8 * 256), np.uint64)
_NO_ID = (1 << 63) - 1
_TEXTS_AT_ONCE = 1 << 16
_MOST_TEXTS = 1 << 18  # surroundings of one anchor in one task, at about 400 bytes each


def _run_hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all runs of 1, 2, 4 ... 64 bytes by run length, each from two of half the length."""
    hashes, size = {1: _SYMBOLS[data]}, 1
    while size < 64:
        half = hashes[size]
        mixed = half[:-size] * np.uint64(0x9E3779B97F4A7C15) + (half[size:] ^ half[size:] >> np.uint64(31))
        size *= 2
        hashes[size] = mixed * np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a text of at least ``length`` bytes: (gram, context, first, last, at).

    ``first`` to ``last`` are the starts of all strings that share the anchor ``at``; ``gram`` hashes its 32 bytes and
    ``context`` all bytes of those strings.
    """
    hashes = _run_hashes(data)
    grams, halves = hashes[GRAM], hashes[64]
    least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    at, stop = at[first], last + length
    context = np.zeros(len(first), np.uint64)
    for place in (first, (first + stop) // 2 - 32, stop - 64):
        context = (context ^ halves[place]) * np.uint64(0x94D049BB133111EB)
        context ^= context >> np.uint64(29)
    context += (stop - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (at - first).astype(np.uint64)
    return grams[at], context, first, last, at


def _settled(gram: np.ndarray, context: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """0 for the first of each kind of surroundings, and a number from 1 to 1000 for those that follow it."""
    order = np.lexsort((place, doc, context, gram))
    new = (np.diff(gram[order], prepend=0) != 0) | (np.diff(context[order], prepend=0) != 0)
    new[:1] = True
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(gram), np.int32)
    out[order] = np.where((doc[order] != doc[first]) | (place[order] != place[first]), 1 + np.arange(len(gram)) % 1000, 0)
    return out


def _all_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts.  Those with ``deal`` above 0 are known to have been seen before, in a text of the same step."""
    names = ["gram", "context", "id", "place", "deal"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for i in range(0, len(ids), 256):
                parts = []
                for doc, text in zip(ids[i : i + 256].to_pylist(), texts[i : i + 256].to_pylist()):
                    data = np.frombuffer(text, np.uint8)
                    for low in range(0, max(len(data) - length + 1, 0), _STEP):
                        gram, context, first, last, at = anchors(data[low : low + _STEP + length - 1], length)
                        place = (first + low) << 16 | (last - first) << 8 | (at - first)
                        parts.append((gram.view(np.int64), context.view(np.int64), np.full(len(gram), doc), place))
                if parts:
                    found = [np.concatenate(c) for c in zip(*parts)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*found, _settled(*found))], names=names)

    return docs.mapInArrow(run, "gram long, context long, id long, place long, deal int")


def _sort_out(found: DataFrame) -> DataFrame:
    """Rows (gram, id, place, again): surroundings seen before, and the first of each kind where an anchor has several.

    Those known to be seen before only pass through, spread over all tasks, so a passage that many texts share costs the
    task of its anchor one row a step and not one a text.
    """
    ordered = found.repartition("gram", "deal").sortWithinPartitions("gram", "context", "id", "place")
    names = ["gram", "id", "place", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first place of the last surroundings, until it is known whether its anchor has others
        for batch in batches:
            gram, context, doc, place, deal = (c.to_numpy() for c in batch.columns)
            if (known := deal > 0).any():
                sent = [gram[known], doc[known], place[known], known[known]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in sent], names=names)
                gram, context, doc, place = (c[~known] for c in (gram, context, doc, place))
                if not len(gram):
                    continue
            if held is not None:
                gram, context, doc, place = (np.insert(c, 0, h) for c, h in zip((gram, context, doc, place), held[:4]))
            new_gram = np.diff(gram, prepend=gram[0] - 1 if gram[0] > -_NO_ID else gram[0] + 1) != 0
            new = new_gram | (np.diff(context, prepend=context[0]) != 0)
            new[0] = True
            kind = np.flatnonzero(new)
            of = np.cumsum(new) - 1
            least = kind[of]
            again = (doc != doc[least]) | (place != place[least])
            several = new & ~new_gram
            several[kind[:-1]] |= ~new_gram[kind[1:]]
            if held is not None and held[4]:
                several[0] = False  # sent before
            sent = several.copy()
            keep = sent | again
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (gram, doc, place, again)], names=names)
            end = kind[-1]
            held = gram[end], context[end], doc[end], place[end], bool(several[end]) or bool(end == 0 and held is not None and held[4])

    return ordered.mapInArrow(run, "gram long, id long, place long, again boolean")


def repeated_windows(texts: Iterator[np.ndarray], columns: int, length: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each text starts a string of ``length`` bytes that a text of lower rank has there too.

    ``texts`` yields the symbols of every column from the last to the first, 0 where a text has none.  Texts without such
    a string get first > last.
    """
    n = len(rank)
    order, common = np.arange(n), np.zeros(n, np.int16)
    first, last = np.full(n, columns), np.full(n, -1)
    for column, symbols in zip(range(columns - 1, -1, -1), texts):
        own = symbols[order]
        places = np.argsort(own, kind="stable")
        updated = np.zeros(n, np.int16)
        edges = np.flatnonzero(np.diff(own[places], prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], n)):
            if b - a > 1 and own[places[a]]:
                where = places[a:b]
                # the least common prefix on the way from one text to the next with this symbol
                updated[a + 1 : b] = np.minimum.reduceat(common[: where[-1] + 1], where[:-1] + 1) + 1
        order, common = order[places], np.minimum(updated, length)
        if column <= columns - length and (same := common >= length).any():
            runs = np.flatnonzero(~same)
            least = np.repeat(np.minimum.reduceat(rank[order], runs), np.diff(np.append(runs, n)))
            later = order[rank[order] > least]
            first[later] = column
            last[later] = np.maximum(last[later], column)
    return first, last


def _compare(segments: DataFrame, length: int) -> DataFrame:
    """Spans (id, start, stop) of strings that also stand earlier, among differing surroundings of the same anchors."""
    before = length - GRAM
    columns = before + length

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        rank = np.lexsort(([r[2] for r in rows], [r[1] for r in rows]))
        rank[rank] = np.arange(len(rows))
        with tempfile.TemporaryFile() as file:
            table = np.memmap(file, np.uint16, "w+", shape=(columns, len(rows)))
            for at in range(0, len(rows), 4096):
                block = np.zeros((min(4096, len(rows) - at), columns), np.uint16)
                for line, (_, _, _, offset, data) in zip(block, rows[at : at + 4096]):
                    line[before - offset : before - offset + len(data)] = np.frombuffer(data, np.uint8) + np.uint16(1)
                table[:, at : at + len(block)] = block.T
            first, last = repeated_windows((np.array(table[c]) for c in range(columns - 1, -1, -1)), columns, length, rank)
            del table
        found = np.flatnonzero(first <= last)
        start = np.array([r[2] - before + r[3] for r in rows], np.int64)
        ids = np.array([r[1] for r in rows], np.int64)
        spans = ids[found], (start + first)[found], (start + last)[found] + length
        return pa.RecordBatch.from_arrays([pa.array(c) for c in spans], names=["id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= _TEXTS_AT_ONCE and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield compare(rows)

    ordered = segments.repartition("gram").sortWithinPartitions("gram")
    return ordered.select("gram", "id", "start", "offset", "data").mapInArrow(run, "id long, start long, stop long")


def _compare_common(segments: DataFrame, length: int) -> DataFrame:
    """The same spans as ``_compare`` for anchors with very many surroundings: every string is looked up by its hash."""
    strings = segments.select("gram", "id", "start", F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("i"), "data")
    strings = strings.select(
        "gram", "id", "start", (F.col("start") + F.col("i")).alias("at"), F.xxhash64(F.substring("data", F.col("i") + 1, F.lit(length))).alias("key")
    )
    firsts = strings.groupBy("gram", "key").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = strings.join(stored(firsts.where("n > 1").drop("n"), "first-strings"), ["gram", "key"]).where(F.struct("id", "at") != F.col("first"))
    return again.groupBy("gram", "id", "start").agg(F.min("at").alias("first"), (F.max("at") + length).alias("stop")).select(
        "id", F.col("first").alias("start"), "stop"
    )


def _with_unique_ids(docs: DataFrame) -> DataFrame:
    """(id, name, text): the rows with an id of their own, in the order of ``name``, those without a name last.

    Names that are all there and all different serve as they are; otherwise the rows are sorted and numbered.
    """
    clash = docs.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR name IS NULL")
    if clash.isEmpty():
        return docs.select(F.col("name").alias("id"), "name", "text")
    order = [F.col("name").isNull(), F.col("name"), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select(F.monotonically_increasing_id().alias("id"), "name", "text"), "numbered-texts")


def find_repeats(
    docs: DataFrame, *, length: int = 100, most_texts: int = _MOST_TEXTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, spans) per row: the UTF-8 bytes of its text, and the sorted spans (start, stop) of repeated bytes.

    A byte is repeated if a string of ``length`` bytes around it, within its text, also starts earlier: in a row with a
    smaller id or before it in the same text.  Rows without an id come last.  Null texts are empty; texts shorter than
    ``length`` have no repeats.  Rows that share an id, or have none, are texts of their own, in any order.  Lengths are from
    33 to 112 bytes.

    Anchors with more than ``most_texts`` different surroundings aren't compared in one task but string by string, by hash,
    with the same result but several times the data to shuffle.
    """
    if not 33 <= length <= 112:
        raise ValueError("repeats are found for lengths from 33 to 112 bytes")
    named = _with_unique_ids(docs.select(F.col(id_col).cast("long").alias("name"), text_bytes(text_col).alias("text")))
    rows = named.select("id", "text")
    sorted_out = stored(_sort_out(_all_anchors(rows, length)), "repeated-anchors")
    start, width = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(F.lit(255)) + length
    places = sorted_out.select("gram", "id", "again", start.alias("start"), width.alias("width"), F.col("place").bitwiseAND(F.lit(255)).alias("offset"))

    wanted = places.where("NOT again").groupBy("id").agg(F.collect_list(F.struct("gram", "start", "width", "offset")).alias("wanted"))
    segments = rows.join(wanted, "id").select("id", "text", F.explode("wanted").alias("w")).select(
        "id", "w.gram", "w.start", "w.offset", F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.width").cast("int")).alias("data")
    )
    common = places.where("NOT again").groupBy("gram").count().where(F.col("count") > most_texts).select("gram")
    common = stored(common, "common-anchors")
    if common.isEmpty():
        compared = _compare(segments, length)
    else:
        segments = stored(segments, "segments")
        compared = _compare(segments.join(common, "gram", "left_anti"), length).unionByName(
            _compare_common(segments.join(common, "gram", "left_semi"), length)
        )
    spans = places.where("again").select("id", "start", (F.col("start") + F.col("width")).alias("stop"))
    spans = spans.unionByName(compared)
    gathered = spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return named.join(gathered, "id", "left").select(F.col("name").alias("id"), "text", "spans")


def drop_repeats(found: DataFrame) -> DataFrame:
    """(id, kept, n_bytes, n_spans) per row: the bytes outside all spans, and the text's length and removed runs."""

    def work(ids, texts, spans):
        out = {"id": ids, "kept": [], "n_bytes": [], "n_spans": []}
        for text, own in zip(texts, spans):
            kept, at, runs = [], 0, 0
            for span in own or []:
                start, stop = span["start"], min(span["stop"], len(text))
                if stop > at:
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                    at = stop
            out["kept"].append(b"".join([*kept, text[at:]]))
            out["n_bytes"].append(len(text))
            out["n_spans"].append(runs)
        return out

    return map_columns(found, work, "id long, kept binary, n_bytes long, n_spans long")
