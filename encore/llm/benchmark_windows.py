"""Finding benchmark passages in documents with a prefix-filtered containment join.

Every run of ``width`` consecutive item words is a window (an item of fewer words is one window).  A document holds a
window only if it holds the window's rarest word, so that one word is the prefix each window is joined on: document
positions of prefix words are candidates, candidates whose surroundings are too short or hold words no item has are
dropped, and what is left is compared word by word.

Items are worked through in blocks of a set size, each sent to all tasks; documents are never sent anywhere.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, stored, text_bytes

# Bytes that belong to words: digits, a-z (A-Z in lower case) and everything outside ASCII.
_WORD_BYTES = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)
_CANDIDATES = 1 << 16  # looked up at once


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, letters a-z and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def encode(vocabulary: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """Word numbers; a word that no item has becomes the vocabulary's size."""
    return np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int32, len(words))


def _fold(words: np.ndarray, starts: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A 64-bit number for each run of ``size`` words."""
    total = np.full(len(starts), size, np.uint64)
    for k in range(size):
        total = total * np.uint64(factor) + words[starts + k].astype(np.uint64)
    return total


class WindowIndex:
    """The windows of one block of items, found by their rarest word.

    Items' words lie in one array, and windows are places in it, sorted by a number made from their words.  So a window
    takes about 30 bytes, however many words it has.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        texts = []
        for _, text in items:
            words = words_of(text)
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary))
            texts.append(encode(self.vocabulary, words))
        lengths = np.array([len(t) for t in texts], np.int64)
        self.words = np.concatenate([*texts, np.zeros(0, np.int32)])
        sizes = np.minimum(lengths, width)
        counts = np.where(lengths > 0, lengths - sizes + 1, 0)
        owners = np.repeat(np.arange(len(items), dtype=np.int32), counts)
        starts = np.arange(counts.sum()) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts)
        self._number(starts, sizes[owners].astype(np.int32), owners)

    def _number(self, starts: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> None:
        """Sort the windows so that equal ones are one group, with a factor that gives different ones different numbers."""
        factor = 0x9E3779B97F4A7C15
        while True:
            numbers = np.zeros(len(starts), np.uint64)
            for size in np.unique(sizes).tolist():
                own = sizes == size
                numbers[own] = _fold(self.words, starts[own], size, factor)
            order = np.argsort(numbers, kind="stable")
            same = numbers[order[1:]] == numbers[order[:-1]]
            one, other = order[1:][same], order[:-1][same]
            if np.array_equal(sizes[one], sizes[other]) and self._equal(self.words, starts[one], starts[other], sizes[one]).all():
                break
            factor = (factor * 5 + 2) % 2**64
        first = np.flatnonzero(np.concatenate([[True], ~same])[: len(order)])
        self.factor, self.numbers = factor, numbers[order[first]]
        self.starts, self.sizes = starts[order[first]], sizes[order[first]]
        self.owners, self.owner_bounds = owners[order], np.append(first, len(order))

    def _equal(self, words: np.ndarray, at: np.ndarray, own: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the words from each place ``at`` are those of the items from the place ``own``."""
        equal = np.ones(len(at), bool)
        for k in range(int(sizes.max(initial=0))):
            longer = np.flatnonzero(equal & (sizes > k))
            equal[longer] = words[at[longer] + k] == self.words[own[longer] + k]
        return equal

    def order(self, counts: np.ndarray) -> None:
        """Choose every window's prefix word, the rarest in the documents, and list each word's places in windows."""
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        offsets = np.zeros(len(self.starts), np.int32)
        for k in range(1, int(self.sizes.max(initial=0))):
            longer = np.flatnonzero(self.sizes > k)
            start = self.starts[longer]
            rarer = rank[self.words[start + k]] < rank[self.words[start + offsets[longer]]]
            offsets[longer[rarer]] = k
        places = np.stack([self.words[self.starts + offsets], offsets, self.sizes])
        places = places[:, np.lexsort(places[::-1])]
        new = np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(0)])[: places.shape[1]]
        prefixes, self.offsets, self.place_sizes = places[:, new]
        # The places of word w lie from bounds[w] to bounds[w + 1]; the last word is one that no item has.
        self.bounds = np.searchsorted(prefixes, np.arange(len(self.vocabulary) + 2))

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Which words lie in an occurring window, and the items such windows belong to."""
        edges, groups = np.zeros(len(ids) + 1, np.int64), []
        candidates = np.flatnonzero(self.bounds[ids + 1] > self.bounds[ids])
        strange = np.concatenate([[-1], np.flatnonzero(ids == len(self.vocabulary)), [len(ids)]])
        for step in range(0, len(candidates), _CANDIDATES):
            at = candidates[step : step + _CANDIDATES]
            first, count = self.bounds[ids[at]], self.bounds[ids[at] + 1] - self.bounds[ids[at]]
            place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            at = np.repeat(at, count)
            start, size = at - self.offsets[place], self.place_sizes[place]
            near = np.searchsorted(strange, at)
            inside = (start > strange[near - 1]) & (start + size <= strange[near])
            start, size = start[inside], size[inside]
            for length in np.unique(size).tolist():
                own = start[size == length]
                numbers = _fold(ids, own, length, self.factor)
                group = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
                known = (self.numbers[group] == numbers) & (self.sizes[group] == length)
                own, group = own[known], group[known]
                equal = self._equal(ids, own, self.starts[group], self.sizes[group])
                np.add.at(edges, own[equal], 1)
                np.add.at(edges, own[equal] + length, -1)
                groups.append(group[equal])
        found = [self.owners[self.owner_bounds[g] : self.owner_bounds[g + 1]] for g in np.unique(np.concatenate(groups))] if groups else []
        items = np.unique(np.concatenate(found)).tolist() if found else []
        return np.cumsum(edges[:-1]) > 0, sorted({self.names[i] for i in items})


def _count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    size = len(vocabulary)

    def work(texts):
        total = np.zeros(size + 1, np.int64)
        for text in texts:
            total += np.bincount(encode(vocabulary, words_of(text)), minlength=size + 1)
        seen = np.flatnonzero(total[:size])
        return {"word": seen.tolist(), "n": total[seen].tolist()}

    counts = np.zeros(size, np.int64)
    for word, n in map_columns(docs.select("text"), work, "word int, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def _search(docs: DataFrame, index: WindowIndex) -> DataFrame:
    def work(rows, ids, texts):
        out = {"row": rows, "id": ids, "n_words": [], "spans": [], "items": []}
        for text in texts:
            numbers = encode(index.vocabulary, words_of(text))
            hit, items = index.find(numbers)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2)
            out["n_words"].append(len(numbers))
            out["spans"].append([{"start": a, "stop": b} for a, b in edges.tolist()])
            out["items"].append(items)
        return out

    schema = "row long, id long, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
    return map_columns(docs, work, schema)


def _merge_spans(found: DataFrame) -> DataFrame:
    """One row per document from its rows of several blocks, with overlapping spans joined."""
    grouped = found.groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    merged = F.expr("""aggregate(spans, cast(array() AS array<struct<start: bigint, stop: bigint>>), (done, s) ->
        CASE WHEN size(done) > 0 AND element_at(done, -1).stop >= s.start
             THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start AS start,
                         greatest(element_at(done, -1).stop, s.stop) AS stop)))
             ELSE concat(done, array(s)) END)""")
    return grouped.withColumn("spans", merged)


def find_benchmark_windows(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 10,
    block_chars: int = 10_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_words, spans, items) per document: word spans inside an item's window, and those items' ids as text.

    Items are split into blocks of about ``block_chars`` characters, and the documents are read twice for each block
    (to count words, then to search), so neither side has to fit one task.  Null and wordless texts have no words and
    no hits; items without an id or without words match nothing; an id repeated among the items counts once, and
    repeated documents each keep their row.  An empty table of items leaves every document clean.
    """
    listed = items.select(F.col(item_col).cast("string").alias("item"), text_bytes(item_text_col).alias("text"))
    listed = listed.where("item IS NOT NULL")
    chars = listed.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    if blocks > 1:
        docs = stored(docs, "numbered-documents")
    found = None
    for block in range(blocks):
        part = listed.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = WindowIndex([(r.item, bytes(r.text)) for r in part.collect()], width)
        index.order(_count_words(docs, index.vocabulary) if index.vocabulary else np.zeros(0, np.int64))
        rows = _search(docs, index)
        found = rows if found is None else found.unionByName(rows)
    return (found if blocks == 1 else _merge_spans(found)).drop("row")


def span_total(spans: str = "spans"):
    """Number of words covered by an array of (start, stop) spans that do not overlap."""
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
