"""Token ids of texts under a stored tokenizer that never joins words over white space."""

from __future__ import annotations

import unicodedata
from array import array

from tokenizers import Tokenizer

#: Words kept per worker, and the longest word kept: together about 60 MB at most.
KEPT_WORDS, KEPT_BYTES = 300_000, 40
#: Marks for words that were met before, by their hash.
MARKS = 1 << 20
#: Signs that the tokenizer always splits from letters and digits before them.
SIGNS = b".,;:!?*#$%&|"
#: Byte-level vocabularies write each byte as one printable character: itself, or else the next from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokens(dict):
    """Maps a word's bytes to its token ids, as little-endian 32-bit bytes.

    For lower-casing byte-level tokenizers that split at white space and
    between letters and signs.  Words repeat far more often than they are new,
    so each is encoded once, in lower case and without the signs at its end,
    and looked up afterwards.  The memory it takes is bounded: words beyond
    ``KEPT_WORDS`` and very long words are encoded each time.  Most words of a
    large corpus occur only once, so a word is kept when it is met again.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.met = bytearray(MARKS)

    def __missing__(self, word: bytes) -> bytes:
        stem = _stem(word)
        if stem == word:
            encoded = self._encode(word)
        else:
            encoded = self[stem] + (self[word[len(stem) :]] if len(stem) < len(word) else b"")
        if len(self) < KEPT_WORDS and len(word) <= KEPT_BYTES:
            mark = hash(word) % MARKS
            if self.met[mark]:
                self[word] = encoded
            self.met[mark] = 1
        return encoded

    def _encode(self, word: bytes) -> bytes:
        """The ids of one word; letters alone need neither normalising nor splitting."""
        text = word.decode("utf-8")
        if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
            letters = text if text.isascii() else word.decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; no text gives none."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8").split()))


def _stem(word: bytes) -> bytes:
    """The word in lower case without signs at its end, as long as its tokens stay the same.

    Signs are only cut after an ASCII letter or digit.  A word with ``<`` may
    hold a special token, which is matched as written.
    """
    if b"<" in word:
        return word
    stem = word.rstrip(SIGNS)
    return (stem if stem[-1:].isalnum() else word).lower()


_HELD: dict[str, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The worker's one table of words for a tokenizer, shared by the tasks that it runs."""
    if definition not in _HELD:
        _HELD.clear()
        _HELD[definition] = WordTokens(definition)
    return _HELD[definition]


def read_definition(path: str) -> str:
    """The tokenizer file's content, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
