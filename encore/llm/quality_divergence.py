"""Quality rules that compare a text's make-up with what is usual in its language.

Each text is reduced to two histograms, of character classes and of common words.  The median shares over all texts of a
language are that language's reference, and the Jensen-Shannon distance to it tells texts made of shouting, signs, tables
or bare word lists from running prose.  Short texts stray far by chance, so each distance has a least length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, stored, text_bytes

# The most frequent words of four languages.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as with was on by this are be from at",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec pas",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
NO_LANGUAGE = ["und", "unk", "unknown", "mul", "mis", "zxx", "none", "null"]
SYMBOLS = b"#*$%&|<>"
_SPACE = b"\t\n\x0b\x0c\r "
_CLASSES = [
    _SPACE, bytes(range(0x61, 0x7B)), bytes(range(0x41, 0x5B)), b"0123456789", b".,;:?'\"()-/", b"!", SYMBOLS + b"@=+_~^\\[]{}`",
    bytes(range(0xC0, 0x100)),  # first bytes of characters outside ASCII
]
_CLASS_OF = np.array([[byte in c for c in _CLASSES] for byte in range(256)], np.int64)
_STARTS = np.array([byte < 0x80 or byte >= 0xC0 for byte in range(256)])
_LISTED = sorted({w.encode() for words in COMMON_WORDS.values() for w in words.split()})


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside runs of ``window`` words that occur at least twice, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return 0
    maybe = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
    runs = {int(at): tuple(words[at : at + window]) for at in order[maybe]}
    times = Counter(runs.values())
    found = np.array([at for at, run in runs.items() if times[run] > 1], np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: bytes, numbers: dict[bytes, int]) -> tuple:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    common = np.bincount(np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words)) + 1, minlength=len(numbers) + 1)
    return (
        len(words), int(counts[_STARTS].sum() - counts[list(_SPACE)].sum()), int(counts[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)), repeated_words(words), (counts @ _CLASS_OF).tolist(), common.tolist(),
    )


def text_measures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: id, lang, word and repetition counts, and the two histograms ``classes`` and ``common``."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"]
    numbers = {w: i for i, w in enumerate(_LISTED)}

    def work(ids, langs, texts):
        measured = [_measure(t, numbers) for t in texts]
        return {"id": ids, "lang": langs} | {n: [m[i] for m in measured] for i, n in enumerate(names)}

    return map_columns(
        docs.select(F.col(id_col).cast("long"), F.col(lang_col).cast("string"), text_bytes(text_col)), work,
        "id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "classes array<long>, common array<long>",
    )


def _shares(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(histogram, lambda x: x / F.greatest(total, F.lit(1)))


def jensen_shannon(a: Column, b: Column) -> Column:
    """Distance between two arrays of shares, from 0 (equal) to 1 (nothing in common)."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _language(lang: str) -> Column:
    """The language's code in lower case; null if it is blank or stands for an unknown or mixed language."""
    code = F.lower(F.trim(lang))
    return F.when(~code.isin("", *NO_LANGUAGE), code)


def _likely_language(common: str) -> Column:
    """The language whose common words a text holds most of; null if it holds none."""
    votes = []
    for lang, words in COMMON_WORDS.items():
        places = F.lit([_LISTED.index(w.encode()) + 1 for w in words.split()])
        n = F.aggregate(places, F.lit(0).cast("long"), lambda a, i: a + F.get(common, i))
        votes.append(F.struct(n.alias("n"), F.lit(lang).alias("lang")))
    most = F.array_max(F.array(*votes))
    return F.when(most["n"] > 0, most["lang"])


def _any_script(shares: Column) -> Column:
    """Shares of character classes with characters outside ASCII counted as small letters."""
    small, other = 1, len(_CLASSES) - 1
    return F.transform(
        shares, lambda x, i: F.when(i == small, x + F.get(shares, F.lit(other))).when(i == other, 0.0).otherwise(x)
    )


def score_quality(
    docs: DataFrame,
    *,
    max_char_distance: float = 0.19,
    max_word_distance: float = 0.3,
    full_chars: int = 650,
    full_words: int = 150,
    min_texts: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's measures, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and those with over 30 % of their words in repeated eight-word runs.
    Distances of short texts are large by chance, by about the root of their length.  The limits therefore hold from
    ``full_chars`` characters and ``full_words`` words on and are raised by that root below; texts of under a quarter of
    these lengths are not judged by distance at all, though it is still reported.
    References are medians over all texts that pass the base rules and have the full lengths, one for each language with at
    least ``min_texts`` of them, so that a few odd texts can't set what is usual.  Texts without a language (null, blank or a
    code for unknown) build references of their own, apart by the common words they hold most.

    A text without a language is judged by the nearest reference of all.  So is one whose language has no reference, but
    only by its characters, with letters of any script alike: its usual words aren't known.  Without any reference,
    distances are null and texts kept.  Null texts are empty and fail; repeated rows are each judged; an empty table gives an
    empty result.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = text_measures(docs, id_col=id_col, text_col=text_col, lang_col=lang_col)
    rows = stored(rows.withColumn("base_failed", failed), "text-measures")
    shares = rows.select(
        "*", _shares("classes").alias("class_shares"), _shares("common").alias("common_shares"), _language("lang").alias("of")
    )

    def usual_shares(name: str, size: int) -> Column:
        middle = F.array(*[F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(size)])
        total = F.aggregate(middle, F.lit(0.0), lambda a, x: a + x)
        return F.transform(middle, lambda x: x / total)

    usual = shares.where(~F.col("base_failed") & (F.col("word_chars") >= full_chars) & (F.col("n_words") >= full_words))
    usual = usual.groupBy("of", F.when(F.col("of").isNull(), _likely_language("common")).alias("likely")).agg(
        F.count(F.lit(1)).alias("n"), usual_shares("class_shares", len(_CLASSES)).alias("classes"),
        usual_shares("common_shares", len(_LISTED) + 1).alias("common"),
    )
    known = usual.where(F.col("n") >= min_texts).agg(F.collect_list(F.struct("of", "likely", "classes", "common")).alias("known"))
    # Texts without any common word may all be junk; they count only where there is nothing else to compare with.
    named = F.filter("known", lambda r: r["of"].isNotNull() | r["likely"].isNotNull())
    known = known.select("known", F.when(F.size(named) > 0, named).otherwise(F.col("known")).alias("all_known"))
    own = F.filter("known", lambda r: r["of"] == F.col("of"))
    judged = shares.crossJoin(F.broadcast(known)).withColumn("own", own).withColumn("foreign", F.col("of").isNotNull() & (F.size("own") == 0))

    def nearest(shares: str, reference: str, alike=lambda x: x) -> Column:
        compared = F.when(F.size("own") > 0, F.col("own")).otherwise(F.col("all_known"))
        return F.array_min(F.transform(compared, lambda r: jensen_shannon(alike(F.col(shares)), alike(r[reference]))))

    judged = judged.select(
        *rows.columns, "foreign",
        F.when(F.col("foreign"), nearest("class_shares", "classes", _any_script))
        .otherwise(nearest("class_shares", "classes")).alias("char_distance"),
        nearest("common_shares", "common").alias("word_distance"),
    )

    def beyond(distance: str, limit: float, length: str, full: int) -> Column:
        raised = limit * F.sqrt(full / F.least(F.greatest(F.col(length), F.lit(1)), F.lit(full)))
        return (4 * F.col(length) >= full) & (F.col(distance) > raised)

    strange = beyond("char_distance", max_char_distance, "word_chars", full_chars) | (
        ~F.col("foreign") & beyond("word_distance", max_word_distance, "n_words", full_words)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).drop("foreign")
