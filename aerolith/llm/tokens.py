"""Token ids of texts by a public byte-level BPE vocabulary, with a word cache."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers, about 100 bytes each.
CACHE_WORDS = 500_000

#: Texts that stand for an id of their own where an encoder is told so.
SPECIAL = {"<|endoftext|>": 50256}

_UNEVEN = re.compile(r"\s\s|^\s|\s$")
#: Runs without a place to cut take one library too long, or too deep.
_RUN = re.compile(r"(?<!\s)\s{2000}|(?<!\S)\S{2000}")


def default_vocabulary() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder(dict):
    """Text to little-endian unsigned 32-bit token ids.

    No token spans a single space between two words except at its start, so
    each word with its space has the same ids wherever it stands, and frequent
    words are looked up instead of encoded.  ``special`` maps texts to ids; without
    it they are ordinary text.  Texts with very long words or gaps are left to the
    vocabulary's .json file, which lies beside the rank file.
    """

    def __init__(self, vocabulary: str, special: dict[str, int] | None = None):
        super().__init__()
        self.vocabulary, self.special, self.patient = vocabulary, special or {}, None
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if special else None
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        if len(text) >= 2000 and _RUN.search(text):
            if self.patient is None:
                self.patient = Tokenizer.from_file(os.path.splitext(self.vocabulary)[0] + ".json")
                self.patient.encode_special_tokens = True
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.between and self.between.search(text):
            return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self.plain(part)
                            for part in self.between.split(text))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        if not text or _UNEVEN.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))
