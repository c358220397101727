"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last eight bytes is taken at every byte. Where it falls on a
trigger value, a chunk of the text ends; how rare triggers are depends on the
text's length, so a text has some dozens of chunks. Each chunk gives one
character of the fingerprint. An edit changes the characters of the chunks it
touches and no others, so the edit distance between two fingerprints tells
how much of the texts is alike.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.llm.blocks import cut

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with well-spread bits
CHUNKS = 64  # about as many chunks, or half as many, in a text of any length
SHORTEST = 4  # a chunk has at least this part of the average, as repetitive texts may have triggers everywhere


def rolling(data: bytes) -> np.ndarray:
    """A 64-bit hash of the eight bytes up to and including each byte."""
    padded = bytes(7) + data + bytes(8)
    out = np.empty((len(data) + 7) // 8 * 8, dtype=np.uint64)
    for k in range(8):  # every eighth window is an integer of the same view
        part = np.frombuffer(padded, dtype="<u8", offset=k, count=(len(padded) - k) // 8)
        out[k::8] = part[:len(out) // 8]
    out = out[:len(data)]
    out *= FACTOR
    out ^= out >> np.uint64(32)
    out *= FACTOR
    return out


def signature(hashes: np.ndarray, block: int) -> str:
    """A character for each chunk; chunks are ``block`` bytes on average."""
    ends = np.flatnonzero(hashes >> np.uint64(40) & np.uint64(block - 1) == block - 1)
    ends, starts, k = ends.tolist(), [0], 0
    while (k := bisect_left(ends, starts[-1] + block // SHORTEST - 1, k)) < len(ends) and ends[k] + 1 < len(hashes):
        starts.append(ends[k] + 1)
    sums = np.add.reduceat(hashes, starts)
    return ALPHABET[(sums * FACTOR) >> np.uint64(58)].tobytes().decode()


def fingerprint(text: str) -> str:
    """``block:chunks:coarser chunks``, the latter with twice the block size.

    A text without characters has the fingerprint ``4::``."""
    data = text.encode()
    block = 1 << max(2, (len(data) // CHUNKS).bit_length())
    if not data:
        return f"{block}::"
    hashes = rolling(data)
    return f"{block}:{signature(hashes, block)}:{signature(hashes, 2 * block)}"


def with_fingerprint(df: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """All columns and the fingerprint of a text column, which replaces a
    column of that name. A null text counts as empty; equal texts have equal
    fingerprints."""
    rows = df.drop(name) if name != text_col else df
    schema = StructType([*rows.schema.fields, StructField(name, StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for block in cut(batch, text_col, 4_000_000):
                texts = block.column(text_col).to_pylist()
                own = pa.array([fingerprint(t or "") for t in texts], type=pa.string())
                yield pa.RecordBatch.from_arrays([*block.columns, own], schema=arrow)

    return rows.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: one less the edit distance between two fingerprints over the
    longer one's length, at a block size that both have. Fingerprints without
    a common block size come from texts of very different length and get 0."""
    parts = [[F.split_part(x, F.lit(":"), F.lit(k)) for k in (1, 2, 3)] for x in (a, b)]
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = parts
    size_a, size_b = size_a.cast("long"), size_b.cast("long")

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (F.when(a == b, 1.0).when(size_a == size_b, alike(fine_a, fine_b))
            .when(size_a == 2 * size_b, alike(fine_a, coarse_b))
            .when(2 * size_a == size_b, alike(coarse_a, fine_b)).otherwise(0.0))
