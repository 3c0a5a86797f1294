"""Token ids of whole texts, with words encoded once per process.

A tokenizer that drops white space encodes a text as its words one after the
other. The encoder keeps the ids of words it has met, which makes it several
times as fast on running text. Tokenizers for which this doesn't hold encode
each text as a whole.

New words of Latin letters, with or without marks after them, go straight to
the tokenizer's model, if its earlier steps do no more to such words than to
write each letter in its own way.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_BYTES = 80 << 20  # beyond about this size the memory of words starts anew
ENTRY_BYTES = 200  # of a short word and its ids
WORDS_AT_ONCE = 1024
#: a comma or full stop after one of these letters and digits is a token of its own, so it needn't make a word of its own;
#: others, like the capital I with a dot, may end in a mark that joins it
_MARK = re.compile(r"([,.])(?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ž][,.]) ")
_SMALL = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_MARKS = "!#$%&*,.?"
_LATIN = re.compile(rf"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_MARKS}]*)")


class Encoder:
    """Texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        one, two, mark = (self._whole(x) for x in ("two", "words", ","))
        self.by_word = self._whole("Two words,") == one + two + mark
        self.spelling = self._spelling() if self.by_word else None
        self.words: dict[str, bytes] = {"": b""}
        self.size = 0

    def encode(self, text: str | None) -> bytes:
        """Ids of the text, without special tokens at its ends; none for null."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        if text.isascii():
            text = text.lower() if "<|" not in text else text
        words = _MARK.sub(r" \1 ", text.replace("\n", " ")).split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            if self.size > WORD_BYTES:
                self.forget()
                ids = [None] * len(words)
            new = [(i, word) for i, (word, known) in enumerate(zip(words, ids, strict=True)) if known is None]
            self._learn(list({word: None for _, word in new if word}))
            for i, word in new:
                ids[i] = self.words[word]
        return b"".join(ids)

    def forget(self) -> None:
        """Free the memory of words, which a process would else keep after its last text."""
        self.words, self.size = {"": b""}, 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _spelling(self) -> dict[int, str] | None:
        """How the model wants each small Latin letter written; none if that doesn't tell how it wants their words."""
        steps, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        if steps is None or any(_LATIN.match(x.content) or x.content[:1] in _MARKS for x in added):
            return None
        letters = {x: "".join(part for part, _ in steps.pre_tokenize_str(x)) for x in _SMALL}
        spelling = str.maketrans(letters)
        if [part for part, _ in steps.pre_tokenize_str(_SMALL)] != ["".join(letters.values())]:
            return None
        ids = array("I", [x.id for x in self.tokenizer.model.tokenize(_SMALL.translate(spelling))]).tobytes()
        same = self._whole(_SMALL) == ids and self._whole(_SMALL + _MARKS) == ids + self._whole(_MARKS)
        return spelling if same and all(self._whole(x.upper()) == self._whole(x) for x in _SMALL if len(x.upper()) == 1) else None

    def _learn(self, words: list[str]) -> None:
        """Encode words that the memory lacks."""
        others = words
        if self.spelling is not None:
            others, known, model = [], self.words, self.tokenizer.model.tokenize
            for word in words:
                latin = _LATIN.fullmatch(word)
                if latin is None:
                    others.append(word)
                    continue
                letters, marks = latin.groups()
                if marks not in known:
                    known[marks] = self._whole(marks)
                spelled = model(letters.lower().translate(self.spelling))
                known[word] = array("I", [x.id for x in spelled]).tobytes() + known[marks]
            self.size += ENTRY_BYTES * (len(words) - len(others))
        self._learn_together(others)

    def _learn_together(self, words: list[str]) -> None:
        """Encode several words in one call and tell their ids apart by their places."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            text = " ".join(some)
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
            starts = np.fromiter((x[0] for x in found.offsets), np.int64, len(found))
            ends = (np.searchsorted(starts, np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)) * 4).tolist()
            self.words.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            self.size += ENTRY_BYTES * len(some) + 2 * len(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per process and file."""
    return Encoder(path)
