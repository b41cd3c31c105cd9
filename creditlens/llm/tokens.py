"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

BLANK = r" \t\n\r\x0b\x0c"

#: A word with the white space before it.  Both kinds of tokenizer used here start a new
#: piece where white space follows other characters, and where one comma or full stop ends a
#: word of letters, so these parts can be encoded alone.
PART = re.compile(rf"[{BLANK}]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,]?(?:[{BLANK}]|\Z))|[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")

#: Other characters that some libraries count as white space; texts with them are encoded whole.
RARE_SPACE = ("\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

#: A plain word: Latin letters.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Byte-level vocabularies write a byte as the character of that code if it is printable in
#: Latin-1, else as the next free character from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def has_any(text: str, characters: str | set[str]) -> bool:
    """Whether one of the characters occurs; much faster than a pattern, which looks at every place."""
    return any(map(text.__contains__, characters))


def has_wide_space(text: str) -> bool:
    """Whether a space stands beside other white space, which then belongs to one part."""
    return "  " in text or any(c in text and (f"{c} " in text or f" {c}" in text) for c in "\t\n\r\x0b\x0c")


class WordEncoder(dict):
    """Little-endian 32-bit ids of texts; remembers the ids of at most 2 * `room` words.

    Its keys are what stands between two spaces; the ids include those of the space before.
    """

    def __init__(self, path: str, room: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Names of added tokens, which stand for one id wherever they occur; texts with them are encoded whole.
        self.added = re.compile("|".join(map(re.escape, names)) or r"(?!)", re.IGNORECASE)
        # A character without case from each name; a text with none of them names no added token.
        self.marks = {next((c for c in name if c.lower() == c.upper()), "") for name in names}
        self.room, self.older = room, {}
        self.unspaced = lru_cache(maxsize=room // 10)(self.ids)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.space = chr(BYTE_NAMES[32]) if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]) > 1 else ""

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a plain word after a space, asked from the vocabulary's merge rules directly."""
        word = word.lower() if self.lowers else word
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(self.space + word)])

    def part_ids(self, part: str) -> bytes:
        """Ids of one match of PART."""
        if part[0] == " " and PLAIN.fullmatch(part, 1):
            return self[part[1:]]
        return self.unspaced(part) if len(part) < 64 else self.ids(part)

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            plain = word.isalpha() if word.isascii() else PLAIN.fullmatch(word)
            found = self.word_ids(word) if plain else b"".join(map(self.part_ids, PART.findall(" " + word)))
        if len(word) < 64:
            if len(self) >= self.room:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; none for null."""
        if not text:
            return b""
        if has_any(text, RARE_SPACE) or has_any(text, self.marks) and self.added.search(text):
            return self.ids(text)
        if has_wide_space(text):
            return b"".join(map(self.part_ids, PART.findall(text)))
        first, *words = text.split(" ")
        return b"".join(map(self.part_ids, PART.findall(first))) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(path)
