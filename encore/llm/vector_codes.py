"""Compression of vectors to one byte a part, with codebooks learned by a dual-tree Lloyd iteration.

Every vector is cut into parts, and every part position has a codebook.  The parts of a block of vectors are sorted into a
tree once, which is stored with each leaf's bounding box and sum.  A round then walks down that tree and a tree over the
codebook's entries together: pairs of nodes whose boxes lie too far apart are dropped, a node of parts that only one entry
can serve is assigned as a whole by its stored sums, and only the leaves that stay uncertain are compared part by part, in
whole numbers.  A round sends a sum and a count per entry and task, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import small_batches, stored

SCALE = 1024
LARGEST = 1 << 28  # whole components beyond this could overflow a squared distance
LEAF = 32
BLOCK = 4096


def _edges(n: int, nodes: int) -> np.ndarray:
    """Where ``nodes`` equal runs of ``n`` rows begin, and the end.  Runs of half as many nodes are pairs of these."""
    return n * np.arange(nodes + 1) // nodes


def _leaves(n: int, size: int) -> int:
    """The greatest power of two of leaves that hold at least ``size`` of ``n`` rows."""
    return 1 << max(n // size, 1).bit_length() - 1


def _boxes(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest components of the points of each run."""
    return np.minimum.reduceat(points, edges[:-1]), np.maximum.reduceat(points, edges[:-1])


def tree_order(points: np.ndarray, leaves: int) -> np.ndarray:
    """An order of the points in which every node of a balanced tree is one run, split across its widest side."""
    order, nodes = np.arange(len(points)), 1
    while nodes < leaves:
        edges, own = _edges(len(points), nodes), points[order]
        low, high = _boxes(own, edges)
        node = np.repeat(np.arange(nodes), np.diff(edges))
        order = order[np.lexsort((own[np.arange(len(own)), (high - low).argmax(axis=1)[node]], node))]
        nodes *= 2
    return order


@dataclass
class PartTree:
    """Parts in tree order, with the bounding box and the sum of every leaf."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> PartTree:
        """A tree over parts that lie in tree order."""
        edges = _edges(len(points), _leaves(len(points), LEAF))
        return cls(points, *_boxes(points, edges), np.add.reduceat(points, edges[:-1]))


class EntryTree:
    """The boxes of a codebook's entries on every level of a tree; the last level has one box for each entry."""

    def __init__(self, entries: np.ndarray):
        leaves = _leaves(len(entries), 1)
        self.order = tree_order(entries, leaves)
        own = entries[self.order]
        edges = [_edges(len(own), 1 << level) for level in range(leaves.bit_length())]
        if leaves < len(own):
            edges.append(np.arange(len(own) + 1))
        self.boxes = [_boxes(own, e) for e in edges]
        self.first_child = [np.searchsorted(below, above) for above, below in zip(edges, edges[1:])]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(np.append(starts, len(values)))


def _counted(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from ``first[i]`` to before ``first[i] + count[i]``, for one i after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def nearest_entries(parts: PartTree, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The nearest entry of each part in tree order, ties to the smaller number.

    Also lists the runs of leaves (first, stop, entry) that one entry serves as a whole.
    """
    tree, leaves = EntryTree(entries), len(parts.low)
    boxes = [(parts.low, parts.high)]
    while len(boxes[0][0]) > 1:
        low, high = boxes[0]
        boxes.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    edges, codes, whole = _edges(len(parts.points), leaves), np.empty(len(parts.points), np.int64), []
    node = cell = np.zeros(1, np.int64)  # pairs of a node of parts and a node of entries that may serve it
    level = depth = 0
    while len(node):
        own_low, own_high = (x[node] for x in boxes[level])
        low, high = (x[cell] for x in tree.boxes[depth])
        gap = np.maximum(np.maximum(low - own_high, own_low - high), 0)
        reach = np.maximum(high - own_low, own_high - low)
        at_least, at_most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        starts, counts = _runs(node)
        keep = at_least <= np.repeat(np.minimum.reduceat(at_most, starts), counts)
        node, cell = node[keep], cell[keep]
        single = depth == len(tree.boxes) - 1
        if single:  # every pair names one entry
            starts, counts = _runs(node)
            width = leaves >> level
            for at in starts[counts == 1].tolist():
                first, entry = int(node[at]) * width, int(tree.order[cell[at]])
                whole.append((first, first + width, entry))
                codes[edges[first] : edges[first + width]] = entry
            unsure = np.repeat(counts > 1, counts)
            node, cell = node[unsure], cell[unsure]
            if level == len(boxes) - 1:
                break
        for _ in range(2):
            if depth < len(tree.boxes) - 1:
                first = tree.first_child[depth]
                count = np.diff(first)[cell]
                node, cell, depth = np.repeat(node, count), _counted(first[cell], count), depth + 1
        if level < len(boxes) - 1:
            starts, counts = np.repeat(_runs(node), 2, axis=1)
            pairs, half = _counted(starts, counts), np.repeat(np.arange(len(starts)) % 2, counts)
            node, cell, level = 2 * node[pairs] + half, cell[pairs], level + 1

    starts, counts = _runs(node)
    for at, n in zip(starts.tolist(), counts.tolist()):
        numbers = np.sort(tree.order[cell[at : at + n]])
        run, near = slice(*edges[node[at] : node[at] + 2]), entries[numbers]
        codes[run] = numbers[((near * near).sum(axis=1) - 2 * _products(parts.points[run], near)).argmin(axis=1)]
    return codes, whole


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers; doubles are several times as fast and hold them exactly up to 2**53."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def entry_sums(parts: PartTree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sums of the components and the number of the parts that it is nearest to."""
    codes, whole = nearest_entries(parts, entries)
    edges, total = _edges(len(parts.points), len(parts.low)), np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    rest = np.ones(len(codes), bool)
    for first, stop, entry in whole:
        total[entry, :-1] += parts.sums[first:stop].sum(axis=0)
        total[entry, -1] += edges[stop] - edges[first]
        rest[edges[first] : edges[stop]] = False
    np.add.at(total[:, :-1], codes[rest], parts.points[rest])
    total[:, -1] += np.bincount(codes[rest], minlength=len(entries))
    return total


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the vectors that have components, all of them finite; components are whole numbers."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(x.isNotNull() & (F.size(x) > 0)).where(~F.coalesce(odd, F.lit(True)))
    return rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("vector"),
    )


_BLOCK = "ids array<long>, labels array<string>, order binary, points binary, low binary, high binary, sums binary"


def _blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """Blocks of vectors with a tree over each part position, all positions' arrays one after another."""
    schema = ["ids", "labels", "order", "points", "low", "high", "sums"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, labels, vectors = batch.slice(at, BLOCK).columns
                values = vectors.flatten().to_numpy()
                if len(values) != width * len(ids) or np.abs(values).max() >= LARGEST:
                    raise ValueError(f"vectors need {width} components below {LARGEST // SCALE} in size")
                orders, trees = [], []
                for part in np.split(values.reshape(-1, width), parts, axis=1):
                    orders.append(tree_order(part, _leaves(len(part), LEAF)))
                    trees.append(PartTree.of(part[orders[-1]]))
                stacked = [np.concatenate([getattr(t, name) for t in trees]) for name in schema[3:]]
                arrays = [np.concatenate(orders).astype(np.int32), *[x.astype(np.int32) for x in stacked[:3]], stacked[3]]
                columns = [pa.array([x.to_pylist()]) for x in (ids, labels.cast(pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [columns[0].cast(pa.list_(pa.int64())), columns[1].cast(pa.list_(pa.string()))]
                    + [pa.array([x.tobytes()], pa.binary()) for x in arrays],
                    names=schema,
                )

    return rows.mapInArrow(run, _BLOCK)


def _over_trees(blocks: DataFrame, width: int, parts: int, work: Callable, schema: str) -> DataFrame:
    """``work(ids, labels, orders, trees)`` for every block; it yields record batches, and once more at a task's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, order, *arrays = (c[row] for c in batch.columns)
                points, low, high = (
                    np.frombuffer(x.as_py(), np.int32).reshape(parts, -1, width // parts).astype(np.int64) for x in arrays[:3]
                )
                sums = np.frombuffer(arrays[3].as_py(), np.int64).reshape(parts, -1, width // parts)
                trees = [PartTree(*x) for x in zip(points, low, high, sums)]
                yield from work(ids.values, labels.values, np.frombuffer(order.as_py(), np.int32).reshape(parts, -1), trees)
        yield from work(None, None, None, None)

    return blocks.mapInArrow(run, schema)


def _round(blocks: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """The codebooks after one assignment of all parts; entries that serve no part stay."""
    parts, k, size = books.shape
    total = np.zeros((parts, k, size + 1), np.int64)  # each task works on a copy of its own

    def work(ids, labels, orders, trees):
        if trees is not None:
            for i, tree in enumerate(trees):
                total[i] += entry_sums(tree, books[i])
            return
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total.ravel()[seen])], names=["slot", "total"])

    sums = np.zeros(total.size, np.int64)
    found = _over_trees(blocks, width, parts, work, "slot long, total long").groupBy("slot").agg(F.sum("total"))
    for slot, value in found.collect():
        sums[slot] = value
    sums = sums.reshape(total.shape)
    used = sums[..., -1:] > 0
    return np.where(used, sums[..., :-1] // np.where(used, sums[..., -1:], 1), books)


def compress_vectors(
    vectors: DataFrame,
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Return (id, label, code, error) per vector, and the codebooks as an array (part, entry, component).

    Components are taken as whole numbers, ``floor(1024 * x)``.  Each part position's codebook starts as that part of the
    ``entries`` vectors with the smallest ids and is refined ``rounds`` times; means are rounded down, entries that serve
    nothing stay, and ties go to the smaller entry.  ``code`` has a byte per part; ``error`` is the sum of the squared
    distances to the entries, in whole numbers.  ``label`` is text.

    Vectors that are null, empty or hold a null or non-finite component are left out.  All others need one length that
    ``parts`` divides.  Repeated rows are all coded, fewer vectors than entries give smaller codebooks, null ids come
    first, and without any vector the result and the codebooks are empty.  On the driver and in each task there are only
    the codebooks and one block of vectors at a time.
    """
    small_batches(vectors.sparkSession)
    rows = _whole_vectors(vectors, id_col, vector_col, label_col)
    schema = "id long, label string, code binary, error long"
    seeds = np.array([r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()], np.int64)
    if not len(seeds):
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = seeds.shape[1]
    books = np.stack(np.split(seeds, parts, axis=1))
    blocks = stored(_blocks(rows, width, parts), "vector-trees", **{"parquet.block.size": 16 << 20})
    for _ in range(rounds):
        books = _round(blocks, books, width)

    def work(ids, labels, orders, trees):
        if trees is None:
            return
        codes, error = np.empty((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
        for i, (order, tree) in enumerate(zip(orders, trees)):
            own, _ = nearest_entries(tree, books[i])
            apart = tree.points - books[i][own]
            codes[order, i] = own
            error[order] += (apart * apart).sum(axis=1)
        data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(ids), [None, pa.py_buffer(codes.tobytes())])
        yield pa.RecordBatch.from_arrays([ids, labels, data.cast(pa.binary()), pa.array(error)], names=["id", "label", "code", "error"])

    return _over_trees(blocks, width, parts, work, schema), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all vectors with the same label, those without one together."""
    total = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(total, F.col("label").eqNullSafe(F.col("own"))).drop("own")
