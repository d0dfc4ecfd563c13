"""A table of words already turned into token ids, held by one worker.

Text repeats its words far more often than it invents new ones, so a tokenizer
whose tokens never cross a word boundary needs to segment each distinct word
only once. The ids of a text are then the table's entries laid end to end in
the order of its words.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, compress
from operator import not_

#: Entries a worker keeps before it starts a new table (about 200 bytes each).
MAX_WORDS = 400_000
#: Words longer than this many characters are encoded anew in each group of texts.
LONGEST_KEPT = 64


class WordTable(dict):
    """Word -> its token ids as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of distinct words into the ids of each. The table is
    emptied when it reaches ``max_words``, which costs time and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_words: int = MAX_WORDS):
        super().__init__()
        self._encode = encode
        self._max_words = max_words

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words, which are kept unless they are long."""
        if len(self) + len(words) > self._max_words:
            self.clear()
        known = dict(zip(words, self._encode(words), strict=True)) if words else {}
        self.update(known if max(map(len, words), default=0) <= LONGEST_KEPT else {w: ids for w, ids in known.items() if len(w) <= LONGEST_KEPT})
        return known

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as its words: the ids of all its words in order."""
        found = [list(map(self.get, text)) for text in texts]
        # Where the table gives nothing, a word is unknown or has no ids.
        gaps = [list(compress(range(len(ids)), map(not_, ids))) for ids in found]
        new = {text[i] for text, places in zip(texts, gaps, strict=True) for i in places}
        known = self._learn([word for word in new if word not in self])
        for text, ids, places in zip(texts, found, gaps, strict=True):
            for i in places:
                if ids[i] is None:
                    ids[i] = known[text[i]]
        return list(map(b"".join, found))

    def ids_of_few(self, texts: list[list[str]]) -> list[bytes]:
        """The same, faster for many texts of a few words each."""
        words = set(chain.from_iterable(texts))
        known = {word: self[word] for word in words if word in self}
        known |= self._learn([word for word in words if word not in known])
        return [known[text[0]] if len(text) == 1 else b"".join(map(known.__getitem__, text)) for text in texts]
