"""Token counts from a tokenizer compiled to finite-state transducers.

Two deterministic machines replace the tokenizer. The first one, in
``pieces``, marks where words, numbers and punctuation begin; its chunk state
maps are composed by a parallel prefix scan.

The second machine reads the bytes of a piece. Each transition carries the
number of tokens it adds to the BPE encoding of what was read so far, which is
negative where a byte joins earlier tokens. States and transitions are
compiled when first needed, as in lazy regular-expression matchers.
"""

from __future__ import annotations

import functools
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm import vocabulary
from cardlake.llm.blocks import map_blocks
from cardlake.llm.pieces import lay_out

KEPT_PIECES = 600_000
KEPT_STATES = 300_000


class Transducer:
    """Counts the BPE tokens of a piece, byte by byte.

    The encoding of a prefix ends with a token t exactly if the encoding of
    the prefix without t ends with a token that BPE leaves apart from t. So a
    state needs to know, for each place where a token could still begin, the
    last token before it and the count up to it."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab = vocab
        self.apart: dict[tuple[int, int], bool] = {}
        self.beginnings = {t[:k] for t in vocab.ids for k in range(len(t))}
        self.reachable = {t: i for t, i in vocab.ids.items() if len(t) == 1 or self.merge(t) == [i]}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        first = (b"", ((None, 0),))
        self.states, self.numbers = [first], {first: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """BPE by its definition, for a few bytes."""
        ids = [self.vocab.ids[piece[i:i + 1]] for i in range(len(piece))]
        merges = self.vocab.merges
        while ranks := [(merges[p][0], i) for i, p in enumerate(pairwise(ids)) if p in merges]:
            _, i = min(ranks)
            ids[i:i + 2] = [merges[ids[i], ids[i + 1]][1]]
        return ids

    def stay_apart(self, a: int | None, b: int) -> bool:
        """Whether BPE of both tokens' bytes gives the two tokens."""
        if a is None:
            return True
        if (a, b) not in self.apart:
            text = self.vocab.token_bytes[a] + self.vocab.token_bytes[b]
            self.apart[a, b] = self.merge(text) == [a, b]
        return self.apart[a, b]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition: next state and tokens added."""
        tail, places = self.states[state]
        tail += bytes([byte])
        for k, place in enumerate(places):  # longest last token first
            token = self.reachable.get(tail[k:]) if place else None
            if token is not None and self.stay_apart(place[0], token):
                added = place[1] + 1
                break
        places = [*places, (token, added)]
        first = next(k for k in range(len(places)) if tail[k:] in self.beginnings)
        kept = tuple((p[0], p[1] - added) if p and tail[k:] in self.beginnings else None
                     for k, p in enumerate(places) if k >= first)
        key = (tail[first:], kept)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.transitions[state << 8 | byte] = found = (self.numbers[key], added)
        return found

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        if len(self.states) > KEPT_STATES:
            self.reset()
        state, total, transitions = 0, 0, self.transitions
        for byte in piece:
            state, added = transitions.get(state << 8 | byte) or self.compile(state, byte)
            total += added
        return total


class Counter(dict):
    """Token counts of texts; as a dict, of the pieces met so far."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        super().__init__()
        self.vocab, self.transducer = vocab, Transducer(vocab)

    def __missing__(self, piece: str) -> int:
        self[piece] = n = self.transducer.count(piece.encode())
        return n

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token counts as one."""
        if len(self) > KEPT_PIECES:
            self.clear()
        parts = [self.vocab.parts(t) for t in texts]
        distinct, numbers, ends = lay_out([p for part in parts for p in part[::2]])
        counts = np.array([*map(self.__getitem__, distinct), 0])[numbers]
        total = np.cumsum(counts)[ends]
        last = np.cumsum([(len(part) + 1) // 2 for part in parts]) - 1
        special = np.array([len(part) // 2 for part in parts])
        return (np.diff(total[last], prepend=0) + special).tolist()


@functools.lru_cache(maxsize=1)
def counter(content: bytes) -> Counter:
    """One counter for all tasks of a worker, with what it has compiled."""
    return Counter(vocabulary.load(content))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, *, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed
    ``limit``: columns id, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null text counts as empty. Special tokens inside a text count as one
    token each. Other input columns are left out, repeated rows stay.
    """
    content = vocabulary.read(tokenizer, "byte_bpe_50k.json")
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        known = counter(content)
        return lambda block: {"id": block["id"], "n_bytes": block["n_bytes"], "n_tokens": known.count(block["text"])}

    counted = map_blocks(rows, f"id {kind}, n_bytes bigint, n_tokens bigint", make)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
