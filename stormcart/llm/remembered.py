"""Encodings of words that a Python worker has met before, in this task or an earlier one."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words that are remembered at most, at some 200 bytes each; twice as many while older ones are let go.
LIMIT = 1 << 18


class Remembered(dict):
    """Encoded words; a word that is not there yet is encoded when asked for.

    When it is full, its words become the older ones, and those before them are forgotten.
    Older words that are met again return, so frequent words always stay.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
        if len(word) <= 64:
            self[word] = found
        return found

    def join(self, words: Iterable[str]) -> bytes:
        """The encoded words, one after another."""
        if len(self) > LIMIT:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, words))
