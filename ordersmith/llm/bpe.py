"""Byte-pair encoding of texts with a public vocabulary, and decoding.

Two neighbouring symbols that occur side by side in no token of the vocabulary can never be
merged across, so the text is certain to be cut there. Texts are taken apart at these forced
boundaries, the fragments are merged one by one by the tokenizers library and the results are
joined. Results of whole words are remembered.
The vocabulary comes as the ``tokenizer.json`` of the tokenizers library, whose own rules
for cleaning and word splitting are applied; results equal that library's.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm.common import send_library

#: Words remembered by one worker; beyond that it starts afresh.
REMEMBERED = 200_000
#: Rows whose results a worker holds before it hands them on; a batch of long texts has many more.
ROWS = 500
#: White space as the vocabulary's word pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
HIGH = regex.compile(r"[^\x00-\u02ff]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible in Latin-1, else the
    next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


BYTES = _byte_letters()
VALUES = {letter: b for b, letter in enumerate(BYTES)}


class Remembered(dict):
    """Results of ``find`` by word; once ``REMEMBERED`` are held it starts afresh."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.find(word)
        return found


class Encoder:
    """Encodes and decodes with one vocabulary (BPE with a suffix that marks word ends)."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        model = rules["model"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.library = Tokenizer.from_str(definition)
        match rules["pre_tokenizer"]:
            case {"pretokenizers": [{"type": "Split", "invert": True, "pattern": {"Regex": words}}, {"type": "ByteLevel"}]}:
                self.split = _low_pattern(words).findall
            case _:
                raise ValueError("the vocabulary must split words by a pattern and spell them in bytes")
        # Merges of a word's last fragment, whose end is marked, and of those before it.
        self.last = self.library.model
        self.inner = Tokenizer.from_str(json.dumps(rules | {"model": model | {"end_of_word_suffix": None}})).model
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.touching = {pair for token in model["vocab"] for pair in self._neighbours(token)}
        self.words = Remembered(self._encode_word)

    def _neighbours(self, token: str) -> Iterator[tuple[str, str]]:
        """Pairs of symbols side by side in a token, read with and without a word end."""
        yield from zip(token, token[1:], strict=False)
        if self.suffix and token.endswith(self.suffix):
            symbols = token[: -len(self.suffix)]
            yield from ((a, b + self.suffix) for a, b in zip(symbols[-2:-1], symbols[-1:], strict=False))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; special tokens written out in the text count as themselves."""
        ids = []
        for part in self.marks.split(text or "") if self.special else [text or ""]:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                words = self._split_high(part) if HIGH.search(part) else self.split(part.lower())
                ids.append(b"".join(map(self.words.__getitem__, words)))
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def _split_high(self, text: str) -> list[str]:
        """Words of a text with characters from U+0300 on, where characters may be composed and
        Unicode versions differ in what is a letter: the library's own steps decide."""
        cleaned = self.library.normalizer.normalize_str(text)
        pieces = self.library.pre_tokenizer.pre_tokenize_str(cleaned)
        return [bytes(map(VALUES.__getitem__, piece)).decode() for piece, _ in pieces]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word, cut wherever two symbols touch in no token."""
        symbols = "".join(map(BYTES.__getitem__, word.encode()))
        ends = [*symbols[1:-1], symbols[-1] + self.suffix]
        pairs = list(zip(symbols, ends, strict=False)) if len(symbols) > 1 else []
        tokens, start = [], 0
        if not self.touching.issuperset(pairs):
            for cut in (i for i, pair in enumerate(pairs, 1) if pair not in self.touching):
                tokens += self.inner.tokenize(symbols[start:cut])
                start = cut
        tokens += self.last.tokenize(symbols[start:])
        return np.array([t.id for t in tokens], dtype=np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, word ends and special tokens kept."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _low_pattern(words: str) -> re.Pattern:
    """The vocabulary's word pattern for texts below U+0300, its classes written out."""
    low = "".join(map(chr, range(0x300)))
    for name in (r"\p{L}", r"\p{N}"):
        words = words.replace(name, "".join(regex.findall(name, low)))
    return re.compile(words.replace(r"\s", SPACE))


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for rows in batches:
        yield from (rows.iloc[start : start + ROWS] for start in range(0, len(rows), ROWS))


@lru_cache(maxsize=1)
def _encoder(definition: Broadcast) -> Encoder:
    return Encoder(definition.value)


def _share(vocabulary: str) -> Broadcast:
    send_library()
    with open(vocabulary, encoding="utf-8") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of the whole text as an array of ints; a null text has none.

    ``vocabulary`` is the path of a ``tokenizer.json``, read by the driver."""
    definition = _share(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for texts in _parts(batches):
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encode(text)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Struct of the token ``ids`` of the whole text and the ``decoded`` text that they stand for.

    One worker does both, so that a task holds the vocabulary once. A null text counts as empty."""
    definition = _share(vocabulary)

    @F.pandas_udf("ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition)
        for texts in _parts(batches):
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [encoder.decode(i) for i in ids]})

    return there_and_back(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text that token ids stand for; null ids decode to an empty text."""
    definition = _share(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for rows in _parts(batches):
            yield pd.Series(["" if r is None else encoder.decode(r) for r in rows], dtype=object)

    return decode(ids)
