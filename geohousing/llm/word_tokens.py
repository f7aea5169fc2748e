"""Fast token ids of whole texts for tokenizers that never join words over white space.

Such a tokenizer gives each word the same ids wherever it stands, so ids are looked up
in a table of words, and only new words are encoded. The
table is emptied when it reaches a fixed size, which costs time but changes nothing.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: what the tokenizer file's own split pattern takes as one word
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: a comma or full stop that ends a word is one of its own, so most words are looked up without it
COMMA, STOP = re.compile(r",(?<=[^\W_],)(?=[ \n])"), re.compile(r"\.(?<=[^\W_]\.)(?=[ \n])")
MAX_WORDS = 350_000
PART_CHARS = 500_000


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens:
    """Ids of texts as packed little-endian 32-bit numbers, equal to those of
    ``Tokenizer.encode(text, add_special_tokens=False)``. Texts that hold the name of a special
    token are left to the tokenizer as a whole."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        names = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._names = re.compile("|".join(names) or r"(?!)")
        self._model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text; null is empty."""
        part, size = [], 0
        for text in texts:
            if text and self._names.search(text):
                yield from self._look_up(part)
                part, size = [], 0
                yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                continue
            part.append(self._words(text or ""))
            size += len(text or "")
            if size > PART_CHARS:
                yield from self._look_up(part)
                part, size = [], 0
        yield from self._look_up(part)

    def forget(self) -> None:
        """Empties the table, whose memory an idle worker would keep from other stages."""
        self._known = {}

    @staticmethod
    def _words(text: str) -> list[str]:
        try:  # up to Latin-1, lower() is all that the tokenizer's own normalization does
            text.encode("latin-1")
            text = STOP.sub(" .", COMMA.sub(" ,", text.lower()))
        except UnicodeEncodeError:
            pass
        return text.replace("\n", " ").split(" ")

    def _look_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        new = []
        for word in set().union(*texts):
            if word not in self._known:
                if word.isascii() and word.isalpha() and word.islower():  # the model takes these letters as they are
                    self._known[word] = array("I", [t.id for t in self._model.tokenize(word)]).tobytes()
                else:
                    new.append(word)
        if new:
            normal = self._tokenizer.normalizer.normalize_str
            counts = [(1 if w.isalpha() else len(WORD.findall(w))) if max(w, default="") <= "\xff"
                      else len(WORD.findall(normal(w))) for w in new]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.append(0, (np.flatnonzero(self._ends_word[ids]) + 1) * 4)
            if len(ends) != sum(counts) + 1:
                raise ValueError("this tokenizer doesn't encode words one by one")
            packed, ends = ids.tobytes(), ends[np.cumsum([0, *counts])].tolist()
            self._known.update(zip(new, [packed[a:b] for a, b in zip(ends, ends[1:])]))
        for words in texts:
            yield b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokens(path: str | None) -> WordTokens:
    """One table for each tokenizer file and Python worker."""
    return WordTokens(path or default_tokenizer_path())
