"""Near-duplicate texts by SimHash, searched with deletion variants of the fingerprint's segments.

Fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1`` segments, have one segment that differs in
at most one bit.  Every segment is therefore indexed with each of its bits deleted in turn; equal variants are
joined and the whole fingerprints compared.  With two bits and 64-bit fingerprints that takes two long segments,
which keeps unrelated fingerprints out of a variant's bucket.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, stored, text_bytes
from encore.llm.components import connected_components

BITS = 64
SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half the shingles' hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = len(words) - shingle + 1
    digest = xxhash.xxh64_intdigest
    if n <= 1:
        hashes = np.array([digest(line, SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[: n - 1].tolist()]
        stops = (ends[shingle - 1 :] - 1).tolist()
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    if len(octets) < 2000:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(octets), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, *, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) per row, ``fp`` holding the 64 bits as a signed long."""

    def work(ids, texts):
        marks = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
        return {"id": ids, "fp": marks.tolist()}

    return map_columns(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), work, "id long, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments."""
    parts = max_bits // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _without(bit: int) -> int:
    """A signed mask that clears one bit."""
    return int(np.uint64(~(1 << bit) & (1 << BITS) - 1).astype(np.int64))


def _variants(fp, segments: list[tuple[int, int]]):
    """Structs (slot, key): each segment with each of its bits deleted; ``slot`` numbers the deleted bit."""
    out = []
    for first, width in segments:
        mask = ((1 << width) - 1) << first
        signed = int(np.uint64(mask).astype(np.int64))
        out += [
            F.struct(F.lit(bit).alias("slot"), fp.bitwiseAND(F.lit(signed & _without(bit))).alias("key"))
            for bit in range(first, first + width)
        ]
    return F.array(*out)


def close_pairs(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints ``fp`` that differ in 1 to ``max_bits`` bits, each once."""
    segments = _segments(max_bits)
    keyed = marks.select("fp", F.explode(_variants(F.col("fp"), segments)).alias("v")).select("fp", "v.slot", "v.key")
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # The variants take many times the room of the stored fingerprints that Spark's size check sees, so they are never sent whole.
    pairs = left.join(right.hint("merge"), ["slot", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits)
    )
    return pairs.select("a", "b").distinct()


def simhash_components(
    docs: DataFrame, *, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fp, component): each row's fingerprint and the smallest id it reaches over links of ``max_bits`` bits.

    Rows with equal fingerprints are one node from the start, so a large group of copies costs no more than a single
    text.  Null and empty texts have fingerprint 0 and are linked like any others; a null id keeps its row but never
    names a component unless no id is there.  Repeated rows stay repeated.  An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col), "fingerprints")
    marks = stored(rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    comps = connected_components(close_pairs(marks, max_bits).select(F.col("a").alias("u"), F.col("b").alias("v")))
    grouped = marks.join(comps.withColumnRenamed("node", "fp"), "fp", "left")
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("least").alias("reach"))
    named = grouped.join(smallest, "component", "left").select("fp", F.coalesce("reach", "least").alias("component"))
    return rows.join(named, "fp").select("id", "fp", "component")
