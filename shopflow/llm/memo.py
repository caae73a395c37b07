"""A bounded memory of what single words encode to."""

from __future__ import annotations

from collections.abc import Callable

ENTRIES = 120_000
CHARS = 64


class WordMemo(dict):
    """``memo[word]`` is ``encode(word)``, remembered if the word comes again soon.

    At most twice ``entries`` words are held. When the newer half is full it becomes the older
    one, whose words are kept only if they are asked for again: common words stay, and words
    that occur once make room. Words over ``chars`` characters are not remembered.
    """

    def __init__(self, encode: Callable[[str], bytes], entries: int = ENTRIES, chars: int = CHARS):
        super().__init__()
        self.encode, self.entries, self.chars, self.older = encode, entries, chars, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
            if len(word) > self.chars:
                return found
        if len(self) >= self.entries:
            self.older = self.copy()
            self.clear()
        self[word] = found
        return found
