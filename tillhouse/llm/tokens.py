"""Token ids of whole texts, looked up word by word.

A byte-pair tokenizer that drops white space never merges across it, nor across
the words its split pattern finds, so the ids of a text are those of its words
in a row.  Words repeat a lot: each is encoded once per worker, by the
tokenizer itself, and then looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: Bytes of words and ids that a worker remembers, with what Python needs to hold them.
#: When half of them are new, those not met since are forgotten.
REMEMBERED_BYTES = 96 << 20
#: What Python needs besides for each remembered word.
_WORD_OVERHEAD = 190

# The split pattern of the tokenizer for lower-cased Latin-1 text: contractions,
# letters, single digits, other signs.
_LETTERS, _DIGITS, _BLANKS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_BLANKS}{_LETTERS}{_DIGITS}]+")
_CHUNKS = re.compile("[^ \t-\r]+")


def _is_plain(text: str) -> bool:
    """Latin-1 without the opening of a special token such as <|name|>."""
    if "<|" in text:
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def split_words(text: str) -> list[str]:
    """The parts whose ids make up the text; parts that are not plain stay whole chunks."""
    if _is_plain(text):
        return _WORDS.findall(text.lower())
    parts = []
    for chunk in _CHUNKS.findall(text):
        parts += _WORDS.findall(chunk.lower()) if _is_plain(chunk) else [chunk]
    return parts


class WordIds:
    """Encodes texts with a ``tokenizers`` file for lower-cased words without white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _keep(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.held += _WORD_OVERHEAD + len(word) + len(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [split_words(t.decode("utf-8", "replace")) for t in texts]
        if self.held > REMEMBERED_BYTES // 2:
            self.known, self.older, self.held = {}, self.known, 0
        known, older, new = self.known, self.older, []
        for word in {w for words in split for w in words if w not in known}:
            if word in older:
                self._keep(word, older[word])
            else:
                new.append(word)
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._keep(word, b"".join([i.to_bytes(4, "little") for i in found.ids]))
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
