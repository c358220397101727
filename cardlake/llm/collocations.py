"""Phrases whose words occur together more often than their parts suggest.

Words are counted first and the frequent ones numbered, then pairs of those.
Every place where two frequent pairs follow each other can start a longer
phrase. It becomes one row: the numbers of its next words, up to ``LONGEST`` of
them or the first rare pair. All rows that start with the same three words meet
in one task, sorted, so equal beginnings of any length lie side by side and are
counted exactly there. So a place in a text makes one row at most, not one for
every length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import run_folder

LONGEST = 5  # words in a phrase
BLOCK_BYTES = 8_000_000  # of text that a task works on at once
ROWS_AT_ONCE = 100  # documents, between two looks at that size
BREAK = "\n"
BREAKS = "[.,;:!?\n\x0b\x0c\r]"
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with bits all over
HALF = 32  # bits of a word's number: two share a column
COUNTS = "lang string, phrase string, length int, n long"


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches again, about ``BLOCK_BYTES`` at a time."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            held.append(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


class Words:
    """All words of a block of texts in order, as codes; every text ends with a break."""

    def __init__(self, block: pa.Table):
        texts = pc.ascii_lower(pc.fill_null(block["text"].combine_chunks(), ""))
        apart = pc.replace_substring(pc.replace_substring_regex(texts, BREAKS, f" {BREAK} "), "\t", " ")
        lists = pc.split_pattern(pc.binary_join_element_wise(apart, BREAK, " "), " ")
        full = pc.not_equal(lists.flatten(), "")
        words = lists.flatten().filter(full).dictionary_encode()
        langs = block["lang"].combine_chunks().dictionary_encode()
        row = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))[full.to_numpy(zero_copy_only=False)]
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # A word is another one in another language.
        both = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row] * len(words.dictionary) + codes
        distinct, self.codes, self.n = np.unique(both, return_inverse=True, return_counts=True)
        lang, word = np.divmod(distinct, len(words.dictionary))
        self.langs, self.words = langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = Words(block)
        counts = pa.table({"lang": found.langs, "phrase": found.words,
                           "length": pa.array(np.ones(len(found.n)), pa.int32()), "n": found.n})
        yield from counts.filter(pc.not_equal(found.words, BREAK)).to_batches()


def names(langs: pa.Array, words: pa.Array) -> pa.Array:
    """One text for each word and its language; words hold no spaces."""
    return pc.binary_join_element_wise(words.cast(pa.string()), langs.cast(pa.string()), " ")


def added_up(columns: list[np.ndarray]) -> pa.Table:
    """Equal rows once, with their number. Now and then some stay apart, where other rows have the same hash."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTOR + column.view(np.uint64)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    columns = [c[order] for c in columns]
    first = np.flatnonzero(changes(*columns))
    pair, third, rest = (c[first] for c in columns)
    return pa.table({"pair": pair, "third": third, "rest": rest, "n": np.diff(first, append=len(order))})


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it; the first one does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def numbered(block: pa.Table, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words in order, from 1, and of each with the next one; 0 where one is rare."""
    found = Words(block)
    numbers = pc.fill_null(pc.index_in(names(found.langs, found.words), known), -1).to_numpy().astype(np.int64) + 1
    words = np.append(numbers[found.codes], np.zeros(LONGEST, np.int64))
    return words, np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] << HALF | words[1:], 0)


def count_pairs(batches: Iterator[pa.RecordBatch], known: pa.Array) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        pairs = numbered(block, known)[1]
        pair, n = np.unique(pairs[pairs > 0], return_counts=True)
        yield from pa.table({"pair": pair, "n": n}).to_batches()


def phrase_starts(batches: Iterator[pa.RecordBatch], known: pa.Array, linked: pa.Array) -> Iterator[pa.RecordBatch]:
    """The numbers of the words from every place where two frequent pairs follow
    each other: ``pair``, ``third`` and ``rest``, 0 after the last frequent pair."""
    for block in blocks(batches):
        words, pairs = numbered(block, known)
        often = pc.is_in(pa.array(pairs), value_set=linked).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(often[:-1] & often[1:])
        fourth = np.where(often[starts + 2], words[starts + 3], 0)
        fifth = np.where(often[starts + 2] & often[starts + 3], words[starts + 4], 0)
        yield from added_up([pairs[starts], words[starts + 2], fourth << HALF | fifth]).to_batches()


def spelled(numbers: np.ndarray, n: np.ndarray, known: pa.Table) -> pa.RecordBatch:
    """Phrases of one length from the numbers of their words, a row each."""
    count, length = numbers.shape
    words = known["phrase"].take(pa.array(numbers.ravel() - 1)).combine_chunks()
    texts = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * length, pa.int32()), words)
    return pa.record_batch({"lang": known["lang"].take(pa.array(numbers[:, 0] - 1)).combine_chunks(),
                            "phrase": pc.binary_join(texts, " "),
                            "length": pa.array(np.full(count, length), pa.int32()), "n": n})


def halves(column: pa.Array) -> list[np.ndarray]:
    both = column.to_numpy()
    return [both >> HALF, both & (1 << HALF) - 1]


def spell_pairs(batches: Iterator[pa.RecordBatch], known: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield spelled(np.stack(halves(batch["pair"]), axis=1), batch["n"].to_numpy(), known)


def count_phrases(batches: Iterator[pa.RecordBatch], known: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of three words and more from sorted starts. One that reaches the
    edge of a batch may go on in the next: its parts are returned whatever
    their size, to be added up."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch["n"].to_numpy()
        columns = [*halves(batch["pair"]), batch["third"].to_numpy(), *halves(batch["rest"])]
        numbers = np.stack(columns, axis=1)
        for length in range(3, LONGEST + 1):
            first = np.flatnonzero(changes(*columns[:length]))
            total = np.add.reduceat(n, first)
            kept = total >= least
            kept[[0, -1]] = True
            kept &= columns[length - 1][first] > 0
            yield spelled(numbers[first[kept], :length], total[kept], known)


def frequent_phrases(docs: DataFrame, least: int, lang_col: str = "lang",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``least`` times in
    their language (``lang``, ``phrase``, ``length``, ``n``), and the number of
    words in each language (``lang``, ``words``). A null language is ``und``.
    Every task gets the words and pairs that occur ``least`` times."""
    spark = docs.sparkSession
    folder = run_folder(spark, "collocations")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    (texts.mapInArrow(count_words, COUNTS).groupBy("lang", "phrase", "length")
     .agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    often = words.where(F.col("n") >= least)
    # Common words get small numbers, which pack well.
    known = often.select("lang", "phrase", "n").toArrow().sort_by([("n", "descending")]).combine_chunks()
    listed = names(known["lang"], known["phrase"]).combine_chunks()

    (texts.mapInArrow(lambda b: count_pairs(b, listed), "pair long, n long").groupBy("pair")
     .agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    linked = pairs.select("pair").toArrow()["pair"].combine_chunks()

    starts = texts.mapInArrow(lambda b: phrase_starts(b, listed, linked), "pair long, third long, rest long, n long")
    together = starts.repartition("pair", "third").sortWithinPartitions("pair", "third", "rest")
    (together.mapInArrow(lambda b: count_phrases(b, known, least), COUNTS).groupBy("lang", "phrase", "length")
     .agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/phrases"))
    found = often.union(pairs.mapInArrow(lambda b: spell_pairs(b, known), COUNTS)).union(
        spark.read.parquet(f"{folder}/phrases"))
    return found, words.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of two words and more in each language.

    A phrase is cut in two where that explains it best. Its score is 1000
    times the number of its occurrences (``a``) against those expected if the
    parts (``l`` and ``r`` occurrences) stood among the language's ``n`` words
    by chance. Phrases that never occur outside one longer phrase are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Null and empty texts have no phrases; repeated rows count each time.
    """
    counts, totals = frequent_phrases(docs, least, lang_col, text_col)
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1")

    def part(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    inner = phrases.where("length > 2").select("lang", "n", F.explode(F.array(
        part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase")).select(
        "lang", "phrase", "n").distinct()
    free = phrases.join(inner, ["lang", "phrase", "n"], "left_anti")

    cuts = free.select("lang", "phrase", "length", F.col("n").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": part(1, F.col("cut")),
                             "rest": part(F.col("cut") + 1, F.col("length") - F.col("cut"))})
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    score = F.expr("(cast(1000 * a as decimal(38, 0)) * words) div (cast(l as decimal(38, 0)) * r)")
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
