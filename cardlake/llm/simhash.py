"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Texts with equal fingerprints are one case, so the search runs over distinct
fingerprints. A vantage-point tree splits them by their Hamming distance to
chosen fingerprints: near ones go inside, the others outside. By the triangle
inequality, a fingerprint within ``r`` bits of an inside one lies at most
``r`` beyond the boundary, so the outside fingerprints in that band are copied
to the inside, and every pair within ``r`` bits meets in some leaf.

The top of the tree is fitted to a bounded sample and deals all fingerprints
out to shards; each shard grows the rest of its own tree. Shards return links
that connect what they found, at most one for each fingerprint they hold, and
connected components join these up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import map_blocks
from cardlake.llm.components import connected_components
from cardlake.session import shared_root

# Fingerprints that the top of the tree is fitted to, and how many distinct
# ones a shard should hold.
SAMPLE = 100_000
SHARD = 50_000
# A leaf of a shard's tree compares all its fingerprints with each other.
LEAF = 1_000


def simhash(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, ASCII white space separates words, a shorter text is
    one shingle, and a text without words has fingerprint zero. A bit is set
    if more than half of the shingles' XXH64 values (seed 42) have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) > shingle:
        # Shingles are stretches of the joined words.
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        ends = np.cumsum(sizes)
        starts = (ends - sizes)[:len(words) - shingle + 1].tolist()
        stops = (ends[shingle - 1:] - 1).tolist()
        hashed = xxhash.xxh64_intdigest
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], dtype=np.uint64)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(a ^ b)


def boundary(prints: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and distance that split these fingerprints with the
    fewest copies; None if no tried one makes the work smaller."""
    best, found = 0.95, None
    for vantage in prints[np.linspace(0, len(prints) - 1, 8).astype(np.int64)]:
        below = np.cumsum(np.bincount(distance(prints, vantage), minlength=65)) / len(prints)
        inside = np.r_[below[radius:], np.ones(radius)]  # with the copied band
        work = inside**2 + (1 - below)**2
        work[below >= 1] = 1
        if work.min() < best:
            best, found = work.min(), (vantage, int(work.argmin()))
    return found


def grow(prints: np.ndarray, radius: int, leaf: int) -> list:
    """The top of a tree as nested lists [vantage, limit, inside, outside];
    leaves are empty lists."""
    if len(prints) <= leaf or not (split := boundary(prints, radius)):
        return []
    away = distance(prints, split[0])
    return [*split, grow(prints[away <= split[1] + radius], radius, leaf), grow(prints[away > split[1]], radius, leaf)]


def route(tree: list, prints: np.ndarray, rows: np.ndarray, radius: int, number: int = 1) -> Iterator:
    """Shard numbers with the rows that belong there, copies included."""
    if not len(rows):
        return
    if not tree:
        yield number, rows
        return
    vantage, limit, inside, outside = tree
    away = distance(prints[rows], vantage)
    yield from route(inside, prints, rows[away <= limit + radius], radius, number * 2)
    yield from route(outside, prints, rows[away > limit], radius, number * 2 + 1)


def links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of these distinct fingerprints a fingerprint that its chain of
    near ones leads to, found in a tree grown here."""
    root = np.arange(len(prints))

    def top(x: np.ndarray) -> np.ndarray:
        while (root[x] != root[root[x]]).any():
            root[x] = root[root[x]]
        return root[x]

    def join(a: np.ndarray, b: np.ndarray) -> None:
        """Unite pairs until each has one root."""
        while True:
            x, y = top(a), top(b)
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))

    todo = [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        split = boundary(prints[rows], radius) if len(rows) > LEAF else None
        if split:
            away = distance(prints[rows], split[0])
            todo += [rows[away <= split[1] + radius], rows[away > split[1]]]
            continue
        own = prints[rows]
        for start in range(0, len(rows), 256):
            near = distance(own[start:start + 256, None], own[None, start:]) <= radius
            a, b = np.nonzero(near)
            join(rows[start + a], rows[start + b])
    return prints[top(np.arange(len(prints)))]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every pair of fingerprints within
    ``radius`` bits. ``prints`` has distinct 64-bit values in ``print``."""
    total = prints.count()
    # The order of a hash makes the sample even and the same in every run.
    kept = prints.where(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLE / max(total, 1))) + 1)
    sample = np.array([r[0] for r in kept.limit(2 * SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    tree = grow(np.sort(sample), radius, max(64, len(sample) * SHARD // max(total, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            for shard, rows in route(tree, own.view(np.uint64), np.arange(len(own)), radius):
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(rows), shard), "print": own[rows]})

    def search(table: pa.Table) -> pa.Table:
        own = np.unique(table.column("print").to_numpy())
        found = links(own.view(np.uint64), radius).view(np.int64)
        return pa.table({"a": own[found != own], "b": found[found != own]})

    dealt = prints.mapInArrow(deal, "shard bigint, print bigint")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every text.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id reachable over texts whose fingerprints
    differ in at most ``radius`` bits, the row's own included. A null text
    counts as empty; texts without words have fingerprint zero and are linked
    like any others. Rows with a null id take part in linking, and their
    component is null only if it holds no other id.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def work(block: dict) -> dict:
            own = np.array([simhash(t, shingle) for t in block["text"]], dtype=np.uint64)
            return {"id": block["id"], "print": own.view(np.int64)}
        return work

    printed = map_blocks(rows, f"id {kind}, print bigint", make).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(near_links(distinct.select("print"), radius)).toDF("print", "root")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("print", "component_id")
    return printed.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
