"""Token ids of texts by a ``tokenizers`` file, with repeated words encoded once."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np

# Parts of a text that a byte-level tokenizer never joins: words of Latin letters, other runs
# without white space, and white space up to the one character that belongs to what follows.
_PARTS = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ʯ]++(?![^\W\d_])|[ \n]?\S+|\s+(?=[ \n]\S)|\s+\S*")
_UNCLEAR = re.compile(r"[\x1c-\x1f]")  # white space here, but not for the tokenizer

# Byte-level vocabularies write each byte as one visible character.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}

ID = np.dtype("<u4")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does, without adding special tokens.

    The name of a special token in a text gives that token, or ordinary text with ``names_as_text``.

    A byte-level tokenizer with the standard split pattern treats each word on its own, so
    ids are kept per part of a text and joined from there. Other tokenizers get whole texts.
    ``max_parts`` bounds the memory of kept parts.
    """

    def __init__(self, path: str, max_parts: int = 600_000, names_as_text: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer

        definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(definition)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (
            settings.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = names_as_text
        self.names = [] if names_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_parts = max_parts
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=ID).tobytes() for x in found]

    def _learn(self, parts: set[str]) -> None:
        """Keep the ids of new parts; a single word needs no splitting and goes to the model itself."""
        words = [p for p in parts if p.removeprefix(" ").isalpha()]
        tokenize, known = self.tokenizer.model.tokenize, self.known
        for word in words:
            ids = [t.id for t in tokenize(word.encode().decode("latin-1").translate(_HIDDEN))]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        rest = list(parts.difference(words))
        known.update(zip(rest, self._encode(rest), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; NULL counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._encode(texts)
        out = []
        for text in texts:
            if _UNCLEAR.search(text) or any(name in text for name in self.names):
                out += self._encode([text])
                continue
            parts = _PARTS.findall(text)
            if new := set(parts).difference(self.known):
                if len(self.known) > self.max_parts:
                    self.known.clear()
                    new = set(parts)
                self._learn(new)
            out.append(b"".join(map(self.known.__getitem__, parts)))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for ``path``; later tasks of the same worker reuse its words."""
    return Encoder(path)
