"""A bounded memory for values that are costly to compute and often asked for again."""

from __future__ import annotations

from collections.abc import Callable

CACHED_WORDS = 250_000
LONGEST_WORD = 100


class WordCache(dict):
    """Maps words to ``encode(word)``; keeps the values of words in recent use.

    Values live in two generations.  When the younger one is full it becomes
    the older one, and words that are asked for again move back.  Words over
    ``LONGEST_WORD`` are encoded each time, so the size in memory is bounded.
    """

    def __init__(self, encode: Callable, size: int = CACHED_WORDS):
        super().__init__()
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.encode(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value
