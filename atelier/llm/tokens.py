"""Token ids of texts, from a tokenizer file.

Texts are split at ASCII white space and every distinct word is encoded once per
worker, as long as it is remembered. This needs a tokenizer that drops white space
and never joins characters across it, as word-level BPE does.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Memory for known words, and about what a word takes of it besides its bytes and ids.
ROOM, WORD_ROOM = 320 << 20, 170
_MARK = "\x01"
_STOPS = ".,;:!?"
_TOGETHER = 128


class WordEncoder:
    """Encodes texts word by word and remembers the latest words in about ``room`` bytes.

    Only a text that has more distinct words itself takes more than that. Once half
    the room is full, the words become the older ones, which give way to the next
    half unless they are used again.
    """

    def __init__(self, path: str, room: int = ROOM):
        self.tokenizer = Tokenizer.from_file(path)
        self.room, self.used = room, 0
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.mark = self._ids(_MARK)
        if len(self.mark) != 1 or not np.array_equal(self._ids(f"a \n {_MARK}\tb"), np.concatenate([self._ids("a"), self.mark, self._ids("b")])):
            raise ValueError(f"{path}: its token ids depend on the white space between words")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a word; such tokens part words of letters without a mark.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.stops = {stop: self._ids(stop).tobytes() for stop in _STOPS if np.array_equal(self._ids(f"ab{stop}"), np.concatenate([self._ids("ab"), self._ids(stop)]))}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _keep(self, word: bytes, ids: bytes) -> None:
        self.known[word] = ids
        self.used += WORD_ROOM + len(word) + len(ids)

    def _encode_together(self, words: list[str], between: str) -> Iterable[tuple[list[str], np.ndarray]]:
        groups = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast([between.join(g) for g in groups], add_special_tokens=False)):
            yield group, np.array(coded.ids, "<u4")

    def _keep_all(self, group: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Keep words whose tokens end at ``ends``, with ``gap`` tokens between them."""
        data, begin, known = ids.tobytes(), 0, self.known
        for word, end in zip(map(str.encode, group), (4 * ends).tolist(), strict=True):
            known[word] = data[begin:end]
            begin = end + 4 * gap
        self.used += WORD_ROOM * len(group) + len(data) + sum(map(len, group))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many to a text. Those of letters part by themselves, others need a mark between them."""
        letters, stopped, others = {}, [], []
        for word in map(bytes.decode, words):
            if _letters_only(word):
                letters[word] = None
            elif word[-1] in self.stops and _letters_only(word[:-1]):
                stopped.append(word)
                if (stem := word[:-1].encode()) not in self.known:
                    if stem in self.older:
                        self._keep(stem, self.older[stem])
                    else:
                        letters[word[:-1]] = None
            elif _MARK in word:
                self._keep(word.encode(), self._ids(word).tobytes())
            else:
                others.append(word)
        for group, ids in self._encode_together(list(letters), " "):
            ends = 1 + np.flatnonzero(self.ends[ids])
            if len(ends) == len(group):
                self._keep_all(group, ids, ends, 0)
            else:
                others += group
        for group, ids in self._encode_together(others, f" {_MARK} "):
            self._keep_all(group, ids, np.append(np.flatnonzero(ids == self.mark[0]), len(ids)), 1)
        for word in stopped:
            self._keep(word.encode(), self.known[word[:-1].encode()] + self.stops[word[-1]])

    def encode(self, text: bytes | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = (text or b"").split()
        new = set(words).difference(self.known)
        if new:
            if 2 * self.used > self.room:
                self.known, self.older, self.used = {}, self.known, 0
                new = set(words)
            for word in new.copy() if self.older else ():
                if word in self.older:
                    self._keep(word, self.older[word])
                    new.remove(word)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


def _letters_only(word: str) -> bool:
    """Whether a word is one run of letters, also in lower case (a capital may become a letter and an accent)."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha())


@lru_cache(maxsize=1)
def word_encoder(path: str, room: int = ROOM) -> WordEncoder:
    """The worker process's encoder, kept between tasks until one for another file or room takes its place."""
    return WordEncoder(path, room)
