"""Find benchmark passages in a corpus, also when they were reworded.

Benchmark items are cut into overlapping passages with TF-IDF weights. A
randomised singular value decomposition, whose products are summed up over
Spark's partitions, gives a latent space in which every word has a place. A
window of a document lies at the sum of its words, so its cosine to all
passages is cheap. Windows near a passage are compared word by word with the
whole item: the longest common subsequence decides, and where it leaves room
for doubt, the item's answer must be there too.

Windows miss items that are short or reworded in many places. So each item is
also looked up by its rarest words: so many that no copy can be without them.

A few everyday words stand together in clean documents too. Items that short
count only if their words have some length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import cut

PASSAGE = 16  # words of a passage and of a document's window
STEP = 4  # words from one window to the next
RANK = 64  # dimensions of the latent space
COSINE = 0.7  # from here on a passage is a candidate
COPY = 0.75  # share of an item's words, in order, that makes a copy
REWORDED = 0.6  # share that needs the answer, word for word, too
TOGETHER = 3  # rare words of an item that must lie near each other
FEW = 8  # words of an item that could stand in a document by chance
LETTERS = 12  # letters of the different words that such an item has at least
PIECE = 4096  # words of a text looked up at once
ITEMS = 20_000  # benchmark items in one pass over the corpus, which bounds the index
# Letters and digits stay, other ASCII characters separate words.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return (text or "").lower().encode().translate(PLAIN).split()


@dataclass
class Item:
    """A benchmark item and the words of its answer."""

    key: object
    words: list[bytes]
    answer: list[bytes]


@dataclass
class Index:
    """``places`` has a row for each term and a last one, zero, for unknown
    words; ``squares`` are the squared inverse document frequencies."""

    terms: dict[bytes, int]
    places: np.ndarray
    squares: np.ndarray
    passages: np.ndarray
    owners: np.ndarray  # item and first word of each passage
    items: list[Item]
    first: np.ndarray  # of each term's rows in ``rare``, and the end
    rare: np.ndarray  # item and place in it of each rare word
    together: np.ndarray  # rare words that any copy of an item has
    reach: np.ndarray  # words among which these lie


def slack(item: Item) -> int:
    """Words that a copy may lie off its place, or be longer, on each side."""
    return len(item.words) // 4 + (PASSAGE if len(item.words) >= PASSAGE else 0)


def least_share(item: Item) -> float:
    """Share of an item's words that any copy has. A few words and an answer
    made of them are too common to tell a reworded short item."""
    return REWORDED if len(item.words) >= PASSAGE else COPY


def rare_words(items: list[Item], terms: dict[bytes, int], idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """``first``, ``rare``, ``together`` and ``reach`` of an index. A copy may lack some
    words of an item; of that many and ``TOGETHER`` more, it has the latter."""
    rows, together = [], np.zeros(len(items), dtype=np.int64)
    for n, item in enumerate(items):
        own = np.array([terms[w] for w in item.words])
        least = int(np.ceil(len(own) * least_share(item) - 1e-9))
        together[n] = min(TOGETHER, least)
        places = np.argsort(-idf[own], kind="stable")[:len(own) - least + together[n]]
        rows += [(own[k], n, k) for k in places.tolist()]
    reach = np.array([len(i.words) + 2 * slack(i) for i in items], dtype=np.int64)
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return np.searchsorted(table[:, 0], np.arange(len(terms) + 2)), table[:, 1:], together, reach


def telling(item: Item) -> bool:
    """Whether an item says enough to be known again. A few short words, or a
    single one, stand in many texts that have nothing to do with it. This
    depends on the item alone, so a document's result is the same in any
    corpus."""
    own = {w.decode() for w in item.words}
    return len(item.words) > FEW or len(own) > 1 and sum(map(len, own)) >= LETTERS


def build_index(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> Index:
    """Latent space and passages of at most some ``ITEMS`` items."""
    fields = [F.col(id_col), F.col(text_col), F.col(answer_col) if answer_col else F.lit(None)]
    items = []
    for key, text, answer in benchmark.select(*fields).collect():
        own = words(text)
        # Without an answer of its own, an item is asked for its last words.
        items.append(Item(key, own, words(answer) or own[-max(3, len(own) // 5):]))
    items = sorted((i for i in items if telling(i)), key=lambda i: (str(i.key), i.words))
    cuts = [(n, s) for n, item in enumerate(items)
            for s in [*range(0, max(1, len(item.words) - PASSAGE), PASSAGE // 2), max(0, len(item.words) - PASSAGE)]]
    cuts = sorted(set(cuts))
    terms: dict[bytes, int] = {}
    texts = [[terms.setdefault(w, len(terms)) for w in items[n].words[s:s + PASSAGE]] for n, s in cuts]
    seen = np.zeros(len(terms) + 1)
    for t in texts:
        seen[list(set(t))] += 1
    idf = np.log((1 + len(texts)) / (0.9 + seen))
    spark = benchmark.sparkSession
    table = spark.createDataFrame([(t,) for t in texts], "terms array<int>")
    places = singular_vectors(table, idf[:-1]) if texts else np.zeros((0, 1))
    places = np.r_[places * idf[:-1, None], np.zeros((1, places.shape[1]))].astype(np.float32)
    passages = np.array([places[t].sum(axis=0) for t in texts], dtype=np.float32).reshape(-1, places.shape[1])
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
    return Index(terms, places, (idf**2).astype(np.float32), passages, np.array(cuts).reshape(-1, 2), items,
                 *rare_words(items, terms, idf))


def singular_vectors(passages: DataFrame, idf: np.ndarray, rounds: int = 3) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix, by randomised
    subspace iteration. Each partition multiplies its own passages."""
    rank = min(RANK, len(idf))
    base = np.linalg.qr(np.random.default_rng(0).normal(size=(len(idf), rank)))[0]
    passages = passages.repartition(max(1, min(200, len(idf) // 5_000)))
    for _ in range(rounds):
        base = np.linalg.qr(product(passages, idf, base))[0]
    inner = base.T @ product(passages, idf, base)
    return base @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]


def product(passages: DataFrame, idf: np.ndarray, base: np.ndarray) -> np.ndarray:
    """A'(A base) for the TF-IDF matrix A, summed over partitions in blocks of
    terms."""
    weighted = base * idf[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(base.shape)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                np.add.at(total, terms, weighted[terms].sum(axis=0) * idf[terms, None])
        starts = range(0, len(total), 1000)
        yield pa.RecordBatch.from_pydict({"start": list(starts), "part": [total[s:s + 1000].tobytes() for s in starts]})

    def add(table: pa.Table) -> pa.Table:
        parts = sum(np.frombuffer(p) for p in table.column("part").to_pylist())
        return pa.table({"start": table.column("start")[:1], "part": [parts.tobytes()]})

    sums = passages.mapInArrow(multiply, "start bigint, part binary").groupBy("start").applyInArrow(
        add, "start bigint, part binary").collect()
    return np.concatenate([np.frombuffer(r.part).reshape(-1, base.shape[1]) for r in sorted(sums)])


def common(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with a bit for each word of a."""
    masks: dict[bytes, int] = {}
    for k, w in enumerate(a):
        masks[w] = masks.get(w, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        both = row & masks.get(w, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def alignments(numbers: np.ndarray, index: Index) -> Iterator[tuple[int, int]]:
    """Items and where they would begin in a text, wherever enough of an
    item's rare words lie together."""
    counts = np.diff(index.first)[numbers]
    for start in range(0, len(numbers), PIECE):
        at = start + np.flatnonzero(counts[start:start + PIECE + index.reach.max()])
        many = counts[at]
        rows = np.repeat(index.first[numbers[at]] - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        n, place = index.rare[rows].T
        order = np.lexsort((at, n))
        at, n, place = at[order], n[order], place[order]
        last = np.arange(len(at)) + index.together[n] - 1
        inside = np.flatnonzero(last < len(at))
        last = last[inside]
        near = inside[(n[last] == n[inside]) & (at[last] - at[inside] < index.reach[n[inside]])]
        yield from sorted(set(zip(n[near].tolist(), (at[near] - place[near]).tolist(), strict=True)))


def compare(item: Item, own: list[bytes], begin: int) -> tuple[float, bool]:
    """Share of an item's words near a place of a text, and whether its answer
    is there."""
    near = own[max(0, begin - slack(item)):max(0, begin + len(item.words) + slack(item))]
    return common(item.words, near) / len(item.words), b" %s " % b" ".join(item.answer) in b" %s " % b" ".join(near)


def leaks(text: str, index: Index) -> dict[int, tuple[float, bool]]:
    """Items found in a text: share of their words, and whether the answer
    is there."""
    own = words(text)
    if not own or not index.items:
        return {}
    numbers = np.array([*map(index.terms.get, own, repeat(len(index.terms)))])
    starts = np.arange(0, max(1, len(own) - PASSAGE + STEP), STEP)
    stops = np.minimum(starts + PASSAGE, len(own))
    squares = index.squares[numbers]
    squares[numbers == len(index.terms)] *= -COSINE**2 / (1 - COSINE**2)
    # A window's cosine to any passage is at most the root of its known share,
    # so the known squares must outweigh the unknown ones by that much.
    balance = np.concatenate([[0], np.cumsum(squares, dtype=np.float64)])
    open_ = balance[stops] >= balance[starts]
    starts, stops = starts[open_], stops[open_]
    found: dict[int, tuple[float, bool]] = {}
    for n, begin in alignments(numbers, index):
        if found.get(n, (0,))[0] < 1:
            share, answered = compare(index.items[n], own, begin)
            if share >= COPY or answered and share >= least_share(index.items[n]):
                found[n] = max(found.get(n, (0.0, False)), (share, answered))
    tried = set()
    for at in range(0, len(starts), 1024):
        first, last = starts[at:at + 1024], stops[at:at + 1024]
        inside = np.minimum(first[:, None] + np.arange(PASSAGE), len(own) - 1)
        terms = np.where(inside < last[:, None], numbers[inside], len(index.terms))
        places = index.places.take(terms.T, axis=0).sum(axis=0)
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        for window, passage in zip(*np.nonzero(places @ index.passages.T >= COSINE), strict=True):
            n, offset = index.owners[passage].tolist()
            item = index.items[n]
            begin = int(first[window]) - offset
            if found.get(n, (0,))[0] == 1 or (n, begin // STEP) in tried:
                continue
            alike = common(item.words[offset:offset + PASSAGE], own[first[window]:last[window]])
            if alike < REWORDED * min(PASSAGE, len(item.words)):
                continue
            tried.add((n, begin // STEP))
            wide = PASSAGE + len(item.words) // 4
            near = own[max(0, begin - wide):begin + len(item.words) + wide]
            share = common(item.words, near) / len(item.words)
            answered = b" %s " % b" ".join(item.answer) in b" %s " % b" ".join(near)
            if share >= COPY or share >= REWORDED and answered:
                found[n] = max(found.get(n, (0.0, False)), (share, answered))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Documents that hold benchmark items.

    Returns a row for each document and item found in it: the document's id,
    the item's id, ``similarity`` (share of the item's words found in order)
    and ``answer_found``. Items without words match nothing, and neither do
    null or empty texts; repeated rows are reported once. An item of up to
    ``FEW`` words is searched if it has different words with ``LETTERS`` letters
    together. A document's rows depend on no other document. A benchmark beyond
    ``ITEMS`` items is searched in several passes.
    """
    passes = max(1, -(-benchmark.count() // ITEMS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, similarity double, answer_found boolean"
    found = None
    for k in range(passes):
        index = build_index(benchmark.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(passes)) == k),
                            item_col, item_text_col, answer_col)
        part = _search(rows, index, schema)
        found = part if found is None else found.union(part)
    found = found.groupBy("id", "item").agg(F.max("similarity").alias("similarity"),
                                            F.max("answer_found").alias("answer_found"))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "answer_found")


def _search(rows: DataFrame, index: Index, schema: str) -> DataFrame:
    """The leaks of every row in one index."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut(batch, "text", 4_000_000):
                out = [(i, index.items[n].key, share, answered)
                       for i, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist(), strict=True)
                       for n, (share, answered) in leaks(text, index).items()]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(run, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_leaks(docs, benchmark, id_col=id_col).select(F.col(id_col).alias("leaked")).distinct()
    return docs.join(found, docs[id_col] == found["leaked"], "left_anti")
