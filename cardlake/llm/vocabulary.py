"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

import regex

# The characters that count as white space when a text is split.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the file: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256)
             if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of one vocabulary."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies are supported")
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("vocabularies that rewrite the text are not supported")
        alphabet = byte_alphabet()
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        ids = model["vocab"]
        self.token_bytes = {i: to_bytes(t) for t, i in ids.items()}
        self.ids = {b: i for i, b in self.token_bytes.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # (left id, right id) -> (rank, merged id)
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that absorb their surroundings are not supported")
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        longest = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens: ordinary text at even places,
        special tokens at odd ones."""
        return self._special.split(text) if self._special else [text]


def read(path: str | None, name: str) -> bytes:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``.

    Read where the job is planned and sent along with it, so the workers
    need no copy of the file."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


@functools.lru_cache(maxsize=2)
def load(content: bytes) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(content)
