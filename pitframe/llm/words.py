"""Texts cut into words, and a bounded memory of what an encoder gives for each.

Words repeat, so a worker asks a slow tokenizer only once for each of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain, filterfalse

#: A word with the white space before it, or white space at the end of a text. The four separators U+001C to U+001F
#: are white space to Python alone.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class WordMemory(dict):
    """Maps words to what ``encode`` gives for them; forgets all when it would hold more than ``limit`` words."""

    def __init__(self, encode: Callable[[set[str]], dict[str, object]], limit: int = 1_000_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def of(self, texts: list[str]) -> list[list]:
        """For each text, the values of its words in order."""
        cut = [WORD.findall(text) for text in texts]
        new = {*filterfalse(self.__contains__, chain.from_iterable(cut))}
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set().union(*cut)
        self.update(self.encode(new))
        return [[*map(self.__getitem__, words)] for words in cut]


def in_blocks(words: Iterable[str], size: int = 1000) -> list[list[str]]:
    """Blocks of words that can be encoded as one text.

    Only a word that starts with white space and ends without may stand beside others; any
    other stands alone.
    """
    inner, blocks = [], []
    for word in words:
        if word[0].isspace() and not word[-1].isspace():
            inner.append(word)
        else:
            blocks.append([word])
    return blocks + [inner[at:at + size] for at in range(0, len(inner), size)]
