"""BPE encoding and decoding through a pair occurrence index.

The distinct pieces of a block of texts (words with their leading space,
numbers, punctuation) are laid out side by side. An index maps the rank of
every adjacent pair of symbols to all places where that pair stands. Ranks
are applied in ascending order, each at all its places at once; a merge
makes new pairs, whose places go to their own ranks' lists. A learned merge
can only make pairs of higher rank, so each rank is applied once.
"""

from __future__ import annotations

import functools
import heapq
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm import vocabulary
from cardlake.llm.blocks import map_blocks
from cardlake.llm.pieces import lay_out

# Encoded pieces that a worker keeps for later texts before it starts afresh.
KEPT_PIECES = 600_000
# Stand for no symbol: between pieces, and where a merge took a place away.
# So low that no pair with one of them has the key of a learned merge.
GAP, GONE = -(2**40), -(2**41)


class PairIndex:
    """Encodes many byte strings at once with one vocabulary."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.byte_ids = np.array([vocab.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.width = max(vocab.token_bytes) + 1
        order = sorted((a * self.width + b, rank, new) for (a, b), (rank, new) in vocab.merges.items())
        keys, ranks, new = (np.array(x, dtype=np.int64) for x in zip(*order, strict=True))
        self.pairs = np.empty((len(new), 3), dtype=np.int64)
        self.pairs[ranks] = np.stack([keys // self.width, keys % self.width, new], axis=1)
        self.keys, self.ranks = np.r_[keys, 2**62], np.r_[ranks, -1]  # an end that no pair reaches

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's token ids as packed little-endian 32-bit integers."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(sizes)
        # A gap before, between and after the pieces keeps them apart.
        symbols = np.full(ends[-1] + len(pieces) + 1, GAP, dtype=np.int64)
        place = np.arange(ends[-1]) + np.repeat(np.arange(len(pieces)), sizes) + 1
        symbols[place] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        after[-1] = len(symbols) - 1

        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(left: np.ndarray) -> None:
            """List the pairs that begin at these places under their ranks."""
            key = symbols[left] * self.width + symbols[after[left]]
            at = self.keys.searchsorted(key)
            known = self.keys[at] == key
            rank, left = self.ranks[at[known]], left[known]
            order = rank.argsort(kind="stable")
            rank, left = rank[order], left[order]
            cuts = [0, *((rank[1:] != rank[:-1]).nonzero()[0] + 1).tolist(), len(rank)]
            for r, start, stop in zip(rank[cuts[:-1]].tolist() if len(rank) else (), cuts, cuts[1:],
                                      strict=False):
                if r not in where:
                    where[r] = []
                    heapq.heappush(active, r)
                where[r].append(left[start:stop])

        note(place)
        merged = np.full(len(symbols), -1, dtype=np.int32)  # the rank that last merged at a place
        while active:
            rank = heapq.heappop(active)
            found = where.pop(rank)
            left = found[0] if len(found) == 1 else np.concatenate(found)
            a, b, new = self.pairs[rank].tolist()
            right = after[left]
            left = left[(symbols[left] == a) & (symbols[right] == b)]
            if a == b:
                left = alternate(np.sort(left), after)
            if not len(left):
                continue
            right = after[left]
            beyond = after[right]
            symbols[left], symbols[right] = new, GONE
            after[left], before[beyond] = beyond, left
            merged[left] = rank
            previous = before[left]
            note(np.concatenate([left, previous[merged[previous] != rank]]))
        kept = symbols[place]
        ids = kept[kept >= 0].astype("<u4").tobytes()
        stops = np.cumsum(kept >= 0)[ends - 1] * 4
        return [ids[s:e] for s, e in zip(chain([0], stops[:-1].tolist()), stops.tolist(), strict=False)]


def alternate(left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal neighbours (aaaa), the places to merge from left to right
    without overlap: every other one of each unbroken run."""
    if len(left) < 2:
        return left
    fresh = np.r_[True, after[left[:-1]] != left[1:]]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(left)), 0))
    return left[(np.arange(len(left)) - first) % 2 == 0]


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab, self.index = vocab, PairIndex(vocab)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        parts = [self.vocab.parts(t) for t in texts]
        distinct, numbers, ends = lay_out([p for part in parts for p in part[::2]])
        new = [p for p in distinct if p not in self.known]
        self.known.update(zip(new, self.index.encode([p.encode() for p in new]), strict=True))
        ids = pa.array([*map(self.known.__getitem__, distinct), b""], type=pa.large_binary())
        joined, stops = joined_bytes(ids, numbers)
        plain = iter(pairwise([0, *stops[ends + 1].tolist()]))
        out = []
        for part in parts:
            ids = [self.vocab.special[p].to_bytes(4, "little") if k % 2 else joined[slice(*next(plain))]
                   for k, p in enumerate(part)]
            out.append(ids[0] if len(ids) == 1 else b"".join(ids))
        return out


def joined_bytes(values: pa.LargeBinaryArray, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The numbered values one after another, and where each one ends."""
    taken = values.take(pa.array(numbers))
    _, offsets, data = taken.buffers()
    return data.to_pybytes() if data else b"", np.frombuffer(offsets, dtype=np.int64)[:len(numbers) + 1]


class Decoder:
    """Turns packed token ids back into text."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        tokens = [vocab.token_bytes.get(i, b"") for i in range(max(vocab.token_bytes) + 1)]
        self.tokens = pa.array(tokens, type=pa.large_binary())

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each row of ids. Special tokens appear as their text;
        bytes that form no character become U+FFFD."""
        joined, stops = joined_bytes(self.tokens, np.frombuffer(b"".join(ids), dtype="<u4"))
        cuts = stops[np.cumsum([0, *(len(i) // 4 for i in ids)])].tolist()
        return [joined[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts)]


@functools.lru_cache(maxsize=1)
def encoder(content: bytes) -> Encoder:
    """One encoder for all tasks of a worker, with the stretches it knows."""
    return Encoder(vocabulary.load(content))


def encode(docs: DataFrame, tokenizer: str | None = None, *, decoded: bool = False,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns one row per input row: the id, ``n_tokens`` and ``token_ids``
    (packed little-endian 32-bit integers), and with ``decoded`` also the
    text decoded back from the ids. Special tokens inside a text are encoded
    as such; none are added. A null text counts as empty and gives no
    tokens. Other input columns are left out, repeated rows stay.
    """
    content = vocabulary.read(tokenizer, "byte_bpe_50k.json")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        known, decoder = encoder(content), Decoder(vocabulary.load(content))

        def work(block: dict) -> dict:
            ids = known.encode(block["text"])
            out = {"id": block["id"], "n_tokens": [len(i) // 4 for i in ids], "token_ids": ids}
            return out | ({"decoded": decoder.decode(ids)} if decoded else {})

        return work

    schema = f"id {kind}, n_tokens bigint, token_ids binary" + ", decoded string" * decoded
    return map_blocks(rows, schema, make).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id",
           ids_col: str = "token_ids") -> DataFrame:
    """The text of each row's packed token ids, as ``id`` and ``text``; null
    ids give an empty text."""
    content = vocabulary.read(tokenizer, "byte_bpe_50k.json")
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(ids_col, F.lit(b"")).alias("ids"))
    kind = encoded.schema[id_col].dataType.simpleString()

    def make():
        decoder = Decoder(vocabulary.load(content))
        return lambda block: {"id": block["id"], "text": decoder.decode(block["ids"])}

    return map_blocks(rows, f"id {kind}, text string", make, text="ids").withColumnRenamed("id", id_col)
