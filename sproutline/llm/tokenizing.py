"""Byte-pair encoding of whole corpora with a given tokenizer file.

Tokenizers cut a text before every run of white space, so the stretches between
are encoded on their own, each once per worker, and remembered. A stretch that
the tokenizer cannot cut (a very long word) is encoded by tree concatenation:
its halves are encoded apart, and a growing window around the join is encoded
again until its outer tokens agree with those of both halves.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, models

# Words end before full stops and commas too; those rarely belong to one token with letters before them.
PIECES = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,])|[ \n]*[^ \n]+|[ \n]+")
# Where byte-level tokenizers always cut: after letters, ASCII signs (but for apostrophes, which may begin an ending) and single line breaks.
BYTE_PIECES = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@\[-`{-~\n]|\Z)|[!-&(-/:-@\[-`{-~]+(?=[A-Za-z\n]|\Z)|\n(?=\S)|[ \n]*[^ \n]+|[ \n]+")
# Space runs in which cutting before each space would change the tokens.
ODD_SPACE = re.compile(r"\s (?:\s|\Z)")
REMEMBERED = 800_000  # pieces per worker and memo; then the memo starts anew
LONGEST_REMEMBERED = 20  # characters; longer pieces hardly ever come again
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")  # always a single word to the tokenizers
UNCUT = 2_000  # characters of one word above which its halves are encoded apart


def byte_characters() -> str:
    """The characters that stand for the 256 bytes in byte-level vocabularies: printable
    ones for themselves, the others for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return "".join(chr(b if b in printable else 256 + others.index(b)) for b in range(256))


BYTE_CHARACTERS = byte_characters()


def special_tokens(spec: dict) -> re.Pattern:
    """Matches the tokens that a tokenizer file adds to its vocabulary, which stand for themselves."""
    return re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")


def word_tokens(tokenizer: Tokenizer, word: str) -> list:
    """Tokens of a single word, straight from the merges."""
    if word.isascii():
        return tokenizer.model.tokenize(word.replace(" ", BYTE_CHARACTERS[32]))
    return tokenizer.model.tokenize(charmap_decode(word.encode(), "strict", BYTE_CHARACTERS)[0])


class Remembered(dict):
    """A bounded memo of ``make(key)``."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def joined_encoding(text: str, encode_inner, encode_last, uncut: int = UNCUT, last: bool = True) -> list[tuple[int, int]]:
    """``(token id, characters)`` of one unsplit stretch by tree concatenation.

    ``encode_last`` encodes a string that ends the stretch, ``encode_inner`` any
    other. A byte-pair encoding is right exactly if each two neighbouring tokens
    are, so a window whose first and last tokens are those of the halves joins
    them exactly.
    """
    if len(text) <= uncut:
        return (encode_last if last else encode_inner)(text)
    middle = len(text) // 2
    left = joined_encoding(text[:middle], encode_inner, encode_last, uncut, False)
    right = joined_encoding(text[middle:], encode_inner, encode_last, uncut, last)
    size = 4
    while True:
        a, b = left[-size:], right[:size]
        start = middle - sum(n for _, n in a)
        end = middle + sum(n for _, n in b)
        window = (encode_last if last and end == len(text) else encode_inner)(text[start:end])
        if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
            return left[:-size] + window + right[size:]
        size *= 2


class WordCodec:
    """Encoder and decoder for tokenizers that drop white space and mark word ends."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spec = json.loads(tokenizer_json)
        if self.spec["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder, whose tokens are joined by spaces")
        self.special = special_tokens(self.spec)
        self.word_end = self.spec["model"]["end_of_word_suffix"] or ""
        self.words = Remembered(self._word)
        self.coded = Remembered(self._coded)

    @property
    @lru_cache(maxsize=1)
    def inner(self) -> models.BPE:
        """The same merges for stretches that do not end a word."""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in self.spec["model"]["merges"]]
        return models.BPE(vocab=self.spec["model"]["vocab"], merges=merges)

    def ids(self, word: str) -> list[int]:
        """Token ids of a text without a space or line break."""
        if len(word) <= UNCUT or self.special.search(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        found: list[int] = []
        normal = self.tokenizer.normalizer.normalize_str(word)
        for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            inner, last = (lambda s, m=m: [(t.id, len(t.value.removesuffix(self.word_end))) for t in m.tokenize(s)]
                           for m in (self.inner, self.tokenizer.model))
            found += [i for i, _ in joined_encoding(part, inner, last)]
        return found

    def _word(self, word: str) -> tuple[int, str, str]:
        if LETTERS.fullmatch(word) and len(word) <= UNCUT:
            tokens = word_tokens(self.tokenizer, word.lower())
            return len(tokens), " ".join([str(t.id) for t in tokens]), " ".join([t.value for t in tokens])
        parts = PIECES.findall(word)
        if len(parts) > 1 and not self.special.search(word):
            known = [x for x in map(self.words.__getitem__, parts) if x[0]]
            return sum(x[0] for x in known), " ".join(x[1] for x in known), " ".join(x[2] for x in known)
        ids = self.ids(word)
        return len(ids), " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)

    def _coded(self, word: str) -> bytes:
        if LETTERS.fullmatch(word) and len(word) <= UNCUT:
            return array("i", [t.id for t in word_tokens(self.tokenizer, word.lower())]).tobytes()
        parts = PIECES.findall(word)
        if len(parts) > 1 and not self.special.search(word):
            return b"".join(map(self.coded.__getitem__, parts))
        return array("i", self.ids(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as 32-bit integers."""
        return b"".join(map(self.coded.__getitem__, text.replace("\n", " ").split(" ")))

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids joined by spaces, and the decoded text."""
        found = [x for x in map(self.words.__getitem__, text.replace("\n", " ").split(" ")) if x[0]]
        return sum([x[0] for x in found]), " ".join([x[1] for x in found]), " ".join([x[2] for x in found])


class ByteCodec:
    """Encoder for byte-level tokenizers, which keep a space with the word after it."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = special_tokens(json.loads(tokenizer_json))
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.id_bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.parts = Remembered(self._encode)
        self.words = Remembered(self._after_space)

    def _after_space(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return self._letters(f" {word}")
        first, *rest = (PIECES if self.special.search(word) else BYTE_PIECES).findall(f" {word}")
        start = self.words[first[1:]] if PLAIN.fullmatch(first, 1) else self.parts[first]
        return start + b"".join(map(self.parts.__getitem__, rest))

    def _letters(self, text: str) -> bytes:
        return b"".join([self.id_bytes[t.id] for t in word_tokens(self.tokenizer, text)])

    def _encode(self, text: str) -> bytes:
        if LETTERS.fullmatch(text):
            return self._letters(text)
        return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian integers of ``dtype``."""
        if ODD_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=4)
def word_codec(tokenizer_json: str) -> WordCodec:
    return WordCodec(tokenizer_json)


@lru_cache(maxsize=4)
def byte_codec(tokenizer_json: str) -> ByteCodec:
    return ByteCodec(tokenizer_json)
