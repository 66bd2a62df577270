"""Token ids of whole texts from a word-level BPE vocabulary of the ``tokenizers`` library.

Such vocabularies drop white space and never merge across it, so a text's ids are its words' ids one after another.
Words are encoded once and remembered, which is several times as fast as encoding every text in full.
"""

from __future__ import annotations

import re

from tokenizers import Tokenizer, pre_tokenizers

# Words of printable ASCII and Latin-1 letters need no Unicode normalisation beyond lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# The vocabulary's own pieces: English clitics, letters, single digits, runs of other signs.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# A full stop or comma after a letter a-z and before white space is a piece of its own.
_STOPS = re.compile(rb"[.,](?<=[a-z][.,])(?=[ \n])")
_AS_CHARACTERS = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class WordTokens(dict):
    """Maps a word in UTF-8 to its ids as little-endian 32-bit integers.

    Words seen are kept in about ``remember`` bytes; beyond that, those not met for longest go.
    """

    def __init__(self, tokenizer_json: str, remember: int = 60 << 20):
        super().__init__()
        self.full = Tokenizer.from_str(tokenizer_json)
        self.remember = remember // 2
        self.used = 0
        self.older: dict[bytes, bytes] = {}

    def _merge(self, piece: str) -> bytes:
        """Ids of one piece of letters or signs in lower case."""
        if not piece.isascii():
            piece = _AS_CHARACTERS.pre_tokenize_str(piece)[0][0]
        return b"".join([t.id.to_bytes(4, "little") for t in self.full.model.tokenize(piece)])

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word) or self._encode(word)
        self.used += len(word) + len(found) + 150  # two objects and their place in the table
        if self.used > self.remember:
            self.older = dict(self)
            self.clear()
            self.used = 0
        self[word] = found
        return found

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.islower() and text.isalpha():
            return self._merge(text)
        if _PLAIN.fullmatch(text) and "<|" not in text:
            pieces = _PIECES.findall(text.lower())
            return self._merge(pieces[0]) if len(pieces) == 1 else b"".join([self[p.encode()] for p in pieces])
        return b"".join([i.to_bytes(4, "little") for i in self.full.encode(text, add_special_tokens=False).ids])

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text, four bytes each."""
        if b"<|" not in text:  # marks of special tokens, which are written in one case only
            text = _STOPS.sub(rb" \g<0>", text.lower())
        return b"".join(map(self.__getitem__, text.split()))
