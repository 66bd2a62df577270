"""License notices in text, found although a few of their letters are wrong.

A notice of m letters that may hold k wrong ones is cut into k + 1 pieces: whatever the errors, one piece is intact.  An
automaton looks for all pieces of all notices in one pass; around each hit, a pattern that allows up to k edits decides.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, text_bytes
from encore.llm.benchmark_windows import words_of

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices by label, as words in lower case.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": ["licensed under the apache license version 2 0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "released under the bsd license",
    ],
    "cc-by": ["licensed under cc by 4 0", "creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "cc-by-nd": ["licensed under cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "gpl": ["licensed under the gnu general public license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["gnu lesser general public license"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "released under the mit license",
    ],
    "mpl": ["subject to the terms of the mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}


class NoticeSearch:
    """Finds notices (label, text) with at most one wrong letter for every ``letters_per_error`` letters."""

    def __init__(self, notices: list[tuple[str, str]], letters_per_error: int = 12):
        self.notices, self.allowed, self.patterns = notices, [], []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, notice) in enumerate(notices):
            errors = len(notice) // letters_per_error
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((number, b))
            self.allowed.append(errors)
            self.patterns.append(regex.compile(rf"(?e)(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )"))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, line: str) -> list[tuple[int, int, int, int]]:
        """(errors, start, end, notice) of all matches in words joined, begun and ended by a space."""
        windows: dict[int, list[list[int]]] = {}
        for last, places in self.automaton.iter(line):
            for number, end_of_piece in places:
                slack = self.allowed[number] + 1
                start = last + 1 - end_of_piece
                end = start + len(self.notices[number][1]) + slack
                windows.setdefault(number, []).append([max(start - slack, 0), end])
        found = []
        for number, own in windows.items():
            for start, end in _joined(own):
                for match in self.patterns[number].finditer(line, start, end):
                    found.append((sum(match.fuzzy_counts), match.start(), match.end(), number))
        return found


def _joined(windows: list[list[int]]) -> list[list[int]]:
    """The windows in order, with those that overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted(windows):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _best(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of matches that overlap, those with the fewest errors, then the longest; in text order."""
    kept: list[tuple[int, int, int, int]] = []
    ends = np.zeros(0, np.int64)
    starts = np.zeros(0, np.int64)
    for match in sorted(found, key=lambda m: (m[0], m[1] - m[2], m[1], m[3])):
        at = int(np.searchsorted(ends, match[1], side="right"))
        if at == len(starts) or starts[at] >= match[2]:
            starts, ends = np.insert(starts, at, match[1]), np.insert(ends, at, match[2])
            kept.append(match)
    return sorted(kept, key=lambda m: m[1])


@lru_cache(maxsize=1)
def _search(letters_per_error: int) -> NoticeSearch:
    return NoticeSearch([(label, text) for label, texts in NOTICES.items() for text in texts], letters_per_error)


def _phrase_places(line: str) -> list[tuple[int, str]]:
    places = []
    for phrase, label in PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            places.append((at, label))
            at = line.find(f" {phrase} ", at + 1)
    return sorted(places)


def find_licenses(
    docs: DataFrame, *, letters_per_error: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, n_words, phrases, notices) per row.

    Words are runs of digits, letters a-z (A-Z in lower case) and characters outside ASCII; places count them from 0.
    ``phrases`` lists the exact places (word, label) of the phrases that name a license.  ``notices`` lists structs
    (start, stop, label, errors, letters): words ``start`` to before ``stop`` are a notice of that many letters but for
    ``errors`` edits, counted in UTF-8 bytes.  Of overlapping notices the one with the fewest errors is listed.

    Null and empty texts have no words, repeated rows are searched each, an empty table gives an empty result, and other
    columns are left out.
    """

    def work(ids, texts):
        search = _search(letters_per_error)
        out = {"id": ids, "n_words": [], "phrases": [], "notices": []}
        for text in texts:
            words = words_of(text)
            line = f" {b' '.join(words).decode('latin-1')} "  # one character a byte
            phrases, notices = _phrase_places(line), _best(search.find(line))
            if phrases or notices:
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
                starts, stops = (np.searchsorted(spaces, [m[i] - 2 + i for m in notices]).tolist() for i in (1, 2))
                firsts = np.searchsorted(spaces, [place for place, _ in phrases]).tolist()
                phrases = [{"word": word, "label": label} for word, (_, label) in zip(firsts, phrases)]
                notices = [
                    {"start": a, "stop": b, "label": search.notices[n][0], "errors": errors, "letters": len(search.notices[n][1])}
                    for a, b, (errors, _, _, n) in zip(starts, stops, notices)
                ]
            out["n_words"].append(len(words))
            out["phrases"].append(phrases)
            out["notices"].append(notices)
        return out

    return map_columns(
        docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), work,
        "id long, n_words long, phrases array<struct<word: long, label: string>>, "
        "notices array<struct<start: long, stop: long, label: string, errors: int, letters: int>>",
    )
