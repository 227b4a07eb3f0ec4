"""Token ids of whole texts with a public tokenizer file.

A text is normalised as the file prescribes and cut at white space, across
which no token reaches.  Every chunk is encoded when it is first met and
remembered; a text's ids are its chunks' ids in order.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from itertools import chain, filterfalse

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Chunks and words remembered per Python worker; beyond it the memory starts anew.
REMEMBERED = 1_200_000

#: Texts with other characters are cut into words by the tokenizers library
#: itself, whose Unicode tables can be newer or older than Python's.
_USUAL = re.compile(
    r"[\x00-\x1b\x20-įĲ-ԯḀ-ỿ‐-⁯℀-⯿　-鿿가-힣]*"
)

#: str.split() takes these for white space, the tokenizer does not.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")

#: Encodes words, given in the vocabulary's letters, as little-endian unsigned 32-bit ids.
WordEncoder = Callable[[list[str]], list[bytes]]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on, in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


_LETTERS = {b: c for b, c in enumerate(byte_letters())}


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shared_tokenizer(spark: SparkSession, folder: str | None = None):
    """The tokenizer file (under 2 MB, fixed) sent once to every executor."""
    return spark.sparkContext.broadcast(tokenizer_text(folder))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer: str, encode_words: WordEncoder):
        spec = json.loads(tokenizer)
        self.library = Tokenizer.from_str(tokenizer)
        self.encode_words = encode_words
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = dict(self.special)

    def chunks(self, text: str) -> list[str]:
        """The normalised text cut at white space, or where that would not do,
        into words; special tokens stand for themselves."""
        if "<|" in text:
            parts = self.split_special.split(text)
            if len(parts) > 1:
                return [w for p in parts if p for w in ([p] if p in self.special else self.chunks(p))]
        if text.isascii() and not _SEPARATORS.search(text) or _USUAL.fullmatch(text):
            # letters are lower-cased one by one, without the rule for a final sigma
            return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        normal = self.library.normalizer.normalize_str(text)
        back = {c: b for b, c in _LETTERS.items()}
        return [
            bytes(map(back.__getitem__, word)).decode()
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)
        ]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        split = [self.chunks(text) if text else [] for text in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set(chain.from_iterable(split)).difference(self.known)
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are new, each of their words once."""
        mixed = {c: self.words.findall(c) for c in chunks if not c.isalpha()}
        words = {w for found in mixed.values() for w in found}.union(chunks.difference(mixed)).difference(self.known)
        if words:
            letters = [
                w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(_LETTERS) for w in words
            ]
            self.known.update(zip(words, self.encode_words(letters), strict=True))
        self.known.update({c: b"".join(map(self.known.__getitem__, found)) for c, found in mixed.items()})


_encoders: dict[tuple[str, int], TextEncoder] = {}


def library_encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder that leaves words to the tokenizers library."""
    key = ("library", hash(tokenizer))
    if key not in _encoders:
        library = Tokenizer.from_str(tokenizer)
        model, stored = library.model, [i.to_bytes(4, "little") for i in range(library.get_vocab_size())]

        def encode_words(words: list[str]) -> list[bytes]:
            return [b"".join([stored[t.id] for t in model.tokenize(w)]) for w in words]

        _encoders[key] = TextEncoder(tokenizer, encode_words)
    return _encoders[key]
