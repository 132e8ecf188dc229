"""Token ids of whole texts from a tokenizer file, with a memory of words.

The tokenizers read here always cut a text in front of a space that a visible
character follows, between a Latin letter or digit and a mark of punctuation, and
around a single line end.  So a text's ids are those of such parts one after
another.  Each worker keeps the ids of the words that it has met and hands only
new parts to the tokenizer.

Most new parts are words of Latin letters alone.  Normalizing and splitting leave such a
word whole and change each letter by itself, so both are looked up letter by letter and
the word goes straight to the tokenizer's model, which takes a fraction of the time.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

#: Whenever a worker has met this many words, it forgets those that it has not met since the last time.
REMEMBERED_WORDS = 250_000

# Of the letters only Latin ones count: some others end in a mark once they are normalised, as the
# dotted capital I does in lower case, and marks go with punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_IS_LETTER = re.compile(f"[{_LETTERS}]")
_CUT = rf"(?= \S)|(?<=[0-9{_LETTERS}])(?=[.,;:!?])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)|\Z"
#: The parts of a text: words and marks, which are tried first as most parts are such, and all else.
_PARTS = re.compile(rf"(?: ?[{_LETTERS}]++|[.,;:!?])(?:{_CUT})|(?s:.+?)(?:{_CUT})")


class _Known(dict):
    """Ids by text; ``learn`` supplies what is missing."""

    def __init__(self, learn):
        self._learn, self._earlier = learn, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._earlier = dict(self)
            self.clear()
        ids = self._earlier.get(text)
        if ids is None:
            ids = self._learn(text)
        self[text] = ids
        return ids


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = frozenset(filter(_IS_LETTER.match, map(chr, range(0x250))))
        self._forms = {ord(c): self._prepared(c) for c in self._letters}
        self._forms[ord(" ")] = self._prepared(" a").removesuffix(self._prepared("a"))
        self._parts = _Known(self._ids)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _prepared(self, word: str) -> str:
        """What the model gets to see of a word."""
        normalizer = self._tokenizer.normalizer
        (prepared, _), = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(word) if normalizer else word)
        return prepared

    def _ids(self, part: str) -> bytes:
        word = part.removeprefix(" ")
        if word and self._letters.issuperset(word):
            ids = [token.id for token in self._model.tokenize(part.translate(self._forms))]
        else:
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, _PARTS.findall(text)))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return TextEncoder(path)
