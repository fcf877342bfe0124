"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer

from pitwall.llm.process_memory import remember_only

#: Text parts whose ids each process remembers; when full, the older half is forgotten.
REMEMBERED = 400_000
#: How byte-level tokenizers of this family split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes that byte-level vocabularies write as the Latin-1 character; the others follow from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTED)}


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, several times faster.

    A byte-level tokenizer never joins a space and the character before it, so a text can be cut
    before every single space and each part encoded once. Texts with double spaces, a space beside
    other white space or the text of a special token, and all texts of other kinds of tokenizer,
    are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self.tokenizer.to_str())
        split = setup.get("pre_tokenizer") or {}
        self.by_part = (
            setup.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and setup["model"]["type"] == "BPE"
        )
        special = [re.escape(t["content"]) for t in setup.get("added_tokens", [])]
        self.whole = re.compile("|".join([r" \s", r" $", *special]))
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def _encode_part(self, part: str) -> bytes:
        found = []
        for piece in PIECES.findall(part):
            if (ids := self.pieces.get(piece)) is None:
                ids = self.pieces[piece] = self._encode_piece(piece)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_part or self.whole.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for known in (self.parts, self.pieces):
            if len(known) > REMEMBERED:
                for old in list(islice(known, REMEMBERED // 2)):
                    del known[old]
        first, *rest = text.split(" ")
        known = self.parts
        found = [self._encode_part(first)]
        for part in rest:
            if (ids := known.get(part)) is None:
                ids = known[part] = self._encode_part(" " + part)
            found.append(ids)
        return b"".join(found)


_encoders = lru_cache(maxsize=2)(TextEncoder)


def encoder(path: str) -> TextEncoder:
    """One encoder per process and file, so that tasks share what it remembers."""
    remember_only("token ids", _encoders.cache_clear)
    return _encoders(path)
