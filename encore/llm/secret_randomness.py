"""Secrets in text: known formats, and strings that a battery of randomness tests cannot tell from random keys.

Everything runs as Spark expressions.  Formats are found by pattern.  Of the other long unbroken strings, the encoding
is inferred from the characters used, and three tests ask whether its symbols look random: a chi-squared test of uniform
use of the alphabet, a runs test and a serial correlation.  Their p-values are combined, and a Benjamini-Hochberg limit,
set for each range of lengths over the whole corpus, separates structured strings (names, paths, words) from keys.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import stored

# Formats by kind, in the order in which spans with one start are listed: pattern, and the group and least length to keep.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}+", 0, 16),
}
RANDOM = "random"
KINDS = [*FORMATS, RANDOM]
SIGNS = {"assign": (":", "="), "access": ("AKIA",)}  # what a text must hold for a format to occur
# Unbroken strings of 20 characters and more.
_STRINGS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
_HIDDEN = "\0"  # stands for each character of a known format while other strings are sought
ALPHABETS = {
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[A-Z2-7]+=*": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "[a-z0-9]+": "abcdefghijklmnopqrstuvwxyz0123456789",
    "[A-Za-z]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "[A-Za-z0-9]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    ".*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# First lengths of the ranges that share a limit.
LENGTHS = [20, 28, 40, 64, 128]
_PIECE = 1024  # characters
_STEPS = 20  # p-values are counted in twentieths of a power of ten


def _sum(values: Column, zero=0.0) -> Column:
    return F.aggregate(values, F.lit(zero), lambda a, x: a + x)


def _located(text: Column, pattern: str, signs: tuple[str, ...] = ()) -> Column:
    """Structs (start, end, match) of all matches of a pattern, in code points from 0.

    Texts that hold none of ``signs``, if any are given, are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if signs:
        worth = reduce(or_, [F.contains(text, F.lit(sign)) for sign in signs])
        found = F.when(worth, found).otherwise(F.array().cast("array<string>"))
    return _with(found, lambda matches: _placed(text, matches, pattern))


def _running(values: Column, add, zero: int = 0) -> Column:
    """``add`` over all values up to each place, for an associative ``add`` such as a sum.

    Every pass joins each place with one twice as far back as the pass before did, so n values take about n log n steps.
    Adding them one by one would copy the array for each.
    """
    size = F.size(values)
    distances = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda d: d < size)

    def join(sums: Column, distance: Column) -> Column:
        earlier = F.slice(F.concat(F.array_repeat(F.lit(zero).cast("long"), distance), sums), F.lit(1), size)
        return F.zip_with(sums, earlier, add)

    return F.aggregate(distances, values, join)


def _placed(text: Column, found: Column, pattern: str) -> Column:
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda b: F.length(b).cast("long"))
    widths = F.zip_with(found, gaps, lambda m, gap: gap + F.length(m))

    def place(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))

    empty = F.expr("cast(array() AS array<struct<start: bigint, end: bigint, match: string>>)")
    placed = _with(widths, lambda w: F.zip_with(found, _running(w, lambda a, b: a + b), place))
    return F.when(F.size(found) == 0, empty).otherwise(placed)


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above z, by a logistic approximation; never 0."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _both_tails(z: Column) -> Column:
    return F.least(2 * _tail(F.abs(z)), F.lit(1.0))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _randomness(token: Column) -> Column:
    """Combined p-value of the three tests for one string, under the hypothesis that its symbols are random."""
    alphabet = F.lit(None).cast("string")
    for pattern, symbols in reversed(ALPHABETS.items()):
        alphabet = F.when(token.rlike(f"^(?:{pattern})$"), F.lit(symbols)).otherwise(alphabet)
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_ ", "+/")

    def uniform(values: Column, n: Column, size: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(1), size.cast("int")), lambda k: F.size(F.filter(values, lambda v: v == k)).cast("double"))
        chi = size / n * _sum(F.transform(counts, lambda c: c * c)) - n
        return _tail((chi - (size - 1)) / F.sqrt(2.0 * (size - 1)))

    def runs(high: Column, n: Column) -> Column:
        """``high`` tells for each symbol whether it lies in the alphabet's upper half."""
        changes = F.zip_with(F.slice(high, 1, F.size(high) - 1), F.slice(high, 2, F.size(high) - 1), lambda a, b: F.abs(a - b))
        usual = _with(_sum(high), lambda k: 2 * k * (n - k) / n + 1)
        return _with(usual, lambda u: _both_tails(
            (1 + _sum(changes) - u) / F.sqrt(F.greatest((u - 1) * (u - 2) / (n - 1), F.lit(1e-3)))
        ))

    def serial(apart: Column, n: Column) -> Column:
        """``apart`` holds the symbols' distances from their mean."""
        products = F.zip_with(F.slice(apart, 1, F.size(apart) - 1), F.slice(apart, 2, F.size(apart) - 1), lambda a, b: a * b)
        squares = _sum(F.transform(apart, lambda a: a * a))
        return _both_tails(_sum(products) / F.greatest(squares, F.lit(1e-9)) * F.sqrt(n))

    def combined(values: Column, size: Column) -> Column:
        n = F.size(values).cast("double")
        high = F.transform(values, lambda v: F.when(2 * v > size, 1.0).otherwise(0.0))
        apart = _with(_sum(F.transform(values, lambda v: v.cast("double"))) / n, lambda m: F.transform(values, lambda v: v - m))
        half = _with(high, lambda h: F.log(runs(h, n))) + _with(apart, lambda a: F.log(serial(a, n)))
        return _with(-half - F.log(uniform(values, n, size)), lambda h: F.exp(-h) * (1 + h + h * h / 2))

    def test(symbols: Column) -> Column:
        numbers = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(symbols, c))
        size = F.length(symbols).cast("double")
        return _with(numbers, lambda v: F.when(F.size(v) > 2, combined(v, size)).otherwise(0.0))

    return _with(alphabet, test)


def _limits(tested: DataFrame, rate: float) -> list[float]:
    """For each range of lengths, the greatest p-value that counts as structured, from counts over the whole corpus."""
    grid = tested.select(F.explode("strings").alias("s")).select(
        F.expr(f"aggregate(array({', '.join(map(str, LENGTHS))}), -1, (r, l) -> r + int(s.end - s.start >= l))").alias("range"),
        F.floor(-_STEPS * F.log10(F.greatest(F.col("s.p"), F.lit(1e-30)))).alias("step"),
    )
    counts = grid.groupBy("range", "step").count().collect()
    limits = []
    for i in range(len(LENGTHS)):
        own = sorted(((r["step"], r["count"]) for r in counts if r["range"] == i), reverse=True)
        total, so_far, limit = sum(n for _, n in own), 0, 0.0
        for step, n in own:
            so_far += n
            greatest = 10 ** (-step / _STEPS)
            if greatest <= rate * so_far / total:
                limit = greatest
        limits.append(limit)
    return limits


def find_secrets(
    docs: DataFrame, *, rate: float = 0.05, keep: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, spans) and the columns in ``keep``; spans are structs (start, kind, end) in order.

    Positions count code points from 0 and ``end`` is exclusive.  ``kind`` indexes ``KINDS``: spans of known formats,
    which may overlap one another, then strings, or what those formats leave of them, that look
    random.  ``rate`` is the share of
    false rejections allowed when structured strings are set aside.  Null and empty texts have no spans, repeated rows
    each keep theirs, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), *keep, F.coalesce(F.col(text_col), F.lit("")).alias("own_text"))
    text = F.col("own_text")
    spans = []
    for i, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
        whole = _located(text, pattern, SIGNS.get(kind, ()))
        long_enough = F.filter(whole, lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least)
        spans.append(_spans(long_enough, i))
    rows = rows.select("id", *keep, "own_text", F.array_sort(F.concat(*spans)).alias("formats"))
    rows = rows.select("id", *keep, "formats", _located(_hidden(text, F.col("formats")), _STRINGS).alias("strings"))
    tested = stored(
        rows.withColumn(
            "strings", F.transform("strings", lambda s: F.struct(s["start"], s["end"], _randomness(s["match"]).alias("p")))
        ),
        "tested-strings",
    )
    limits = _limits(tested, rate)

    def limit(length: Column) -> Column:
        own = F.lit(0.0)
        for least, value in zip(LENGTHS, limits):
            own = F.when(length >= least, F.lit(value)).otherwise(own)
        return own

    random = F.filter("strings", lambda s: s["p"] > limit(s["end"] - s["start"]))
    return tested.select("id", *keep, F.array_sort(F.concat("formats", _spans(random, len(FORMATS)))).alias("spans"))


def _replaced(text: Column, spans: Column, put) -> Column:
    """The text with each span replaced by ``put(at, span)``, where ``at`` is the end of the spans before it.

    The text is cut into pieces of one length first, so that what lies between two spans is found without counting
    characters from the beginning.
    """

    def part(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _PIECE)
        count = F.greatest(F.floor(end / _PIECE) - first + 1, F.lit(0))
        near = F.array_join(F.slice(pieces, (first + 1).cast("int"), count.cast("int")), "")
        return F.substr(near, (start - first * _PIECE + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    def replace(pieces: Column, ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0).cast("long")), ends)
        filled = F.zip_with(
            spans, F.slice(before, F.lit(1), F.size(spans)), lambda s, at: F.concat(part(pieces, at, s["start"]), put(at, s))
        )
        rest = part(pieces, F.element_at(ends, -1), F.length(text).cast("long"))
        return F.concat(F.array_join(filled, ""), rest)

    ends = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}+"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(_with(pieces, lambda p: _with(ends, lambda e: replace(p, e))))


def _hidden(text: Column, spans: Column) -> Column:
    """The text with all characters of the spans, and a sign that joins a span to its neighbour, hidden in place."""

    def cover(at: Column, span: Column) -> Column:
        return F.repeat(F.lit(_HIDDEN), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0)).cast("int"))

    signs = f"(?<={_HIDDEN})[+/_=-]|[+/_=-](?={_HIDDEN})"
    covered = F.regexp_replace(_replaced(text, spans, cover), signs, _HIDDEN)
    return F.when(F.size(spans) == 0, text).otherwise(covered)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    return _replaced(text, spans, lambda at, span: F.when(span["start"] >= at, F.lit(mark)).otherwise(""))
