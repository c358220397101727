"""Seeded, distributed generation of people, cards and transactions.

Every random choice is a keyed hash of ``(seed, purpose, row key, run time)``
(see ``functions.ids``), so the same seed gives the same rows on any cluster
layout, and a different run time gives a new round instead of repeating the
last one. Unique keys never come from random draws: personal codes are the
first free codes from a seeded block on, and card numbers carry a dense sequence
number assigned by a distributed ranking, so neither can collide.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.ids import keyed_hash, pick, uniform_int, uuid_text
from cardlake.functions.time import as_datetime, ts_literal
from cardlake.operators.batches import with_position
from cardlake.operators.ledger import postable_cards

# Syllables that given names, family names and city names are built from.
SYLLABLES = ["an", "bel", "cor", "dan", "el", "fen", "gal", "hu", "is", "jor", "ka", "lis",
             "mar", "nim", "os", "pra", "quo", "ren", "sil", "tor", "ul", "ves", "wyn", "zo"]
LANGUAGES = ["English", "German", "Polish", "Spanish", "French", "Swedish", "Arabic", "Hindi"]
CITY_SUFFIXES = ["", "ville", "burg", " City", "ton", "field"]
# ISO 4217 codes a new card may be issued in.
CURRENCIES = ["USD", "EUR", "GBP", "PLN", "CZK", "SEK", "CHF", "JPY", "INR", "CAD"]

CODE_LOW, CODE_HIGH = 10_000_000, 99_999_999
BLOCK = 8 * 4096  # codes in one of Spark's bitmaps


def _stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")


def _word(seed: int, purpose: str, key: Column, stamp: str, parts: int = 2) -> Column:
    syl = [pick(keyed_hash(seed, f"{purpose}{i}", key, F.lit(stamp)), SYLLABLES)
           for i in range(parts)]
    return F.initcap(F.concat(*syl))


def _scalar_hash(seed: int, purpose: str, stamp: str) -> int:
    return int(hashlib.md5(f"{seed}:{purpose}:{stamp}".encode()).hexdigest()[:15], 16)


def free_codes(stored_people: DataFrame, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """``n`` personal codes (8 digits) no stored person holds, ranked 1..n.

    One pass over the people marks the taken codes in bitmaps, one for each
    block of codes: 11 MB for all codes there are, however many people are
    stored. The blocks are gone through in order, from a seeded one on and
    round to it again.
    """
    code = F.col("id_code").cast("bigint")
    blocks = (CODE_LOW - 1) // BLOCK + 1, (CODE_HIGH - 1) // BLOCK + 1
    n_blocks = blocks[1] - blocks[0] + 1
    start = _scalar_hash(seed, "codes", _stamp(as_of)) % n_blocks
    taken = (stored_people.where(code.between(CODE_LOW, CODE_HIGH)).groupBy(F.bitmap_bucket_number(code).alias("block"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(code)).alias("taken")))
    first = (F.col("block") - 1) * BLOCK + 1
    size = F.least(first + BLOCK - 1, F.lit(CODE_HIGH)) - F.greatest(first, F.lit(CODE_LOW)) + 1
    turn = F.pmod(F.col("block") - blocks[0] - start, F.lit(n_blocks))
    before = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    counted = (stored_people.sparkSession.range(blocks[0], blocks[1] + 1).withColumnRenamed("id", "block")
               .join(taken, "block", "left")
               .select("block", "taken", turn.alias("turn"),
                       (size - F.coalesce(F.bitmap_count("taken"), F.lit(0))).alias("free"))
               .withColumn("rank", F.coalesce(F.sum("free").over(before), F.lit(0))))
    byte = F.conv(F.hex(F.substring("taken", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_taken = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    found = (counted.where(F.col("rank") < n)
             .select("block", "taken", "rank", F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))).alias("bit"))
             .withColumn("id_code", (first + F.col("bit")).cast("int"))
             .where(F.col("id_code").between(CODE_LOW, CODE_HIGH) & ~is_taken))
    within = F.row_number().over(Window.partitionBy("block").orderBy("bit"))
    codes = found.select("id_code", (F.col("rank") + within).alias("rank")).where(F.col("rank") <= n)
    enough = counted.agg(F.sum("free")).first()[0]
    if enough < n:
        raise ValueError(f"only {enough} free personal codes remain")
    return codes


def generate_people(stored_people: DataFrame, n: int, seed: int,
                    as_of: dt.datetime | str) -> DataFrame:
    """``n`` new people with fresh ids and codes, born 1960 to ``as_of``'s year."""
    as_of = as_datetime(as_of)
    st = _stamp(as_of)
    codes = free_codes(stored_people, n, seed, as_of)
    key = F.col("id_code")

    def h(purpose: str) -> Column:
        return keyed_hash(seed, purpose, key, F.lit(st))

    def digits(purpose: str, k: int) -> Column:
        return F.lpad(F.pmod(h(purpose), F.lit(10 ** k)).cast("string"), k, "0")

    year = uniform_int(h("year"), 1960, as_of.year)
    birth = F.make_timestamp_ntz(year.cast("int"), uniform_int(h("month"), 1, 12).cast("int"),
                                 uniform_int(h("day"), 1, 28).cast("int"),
                                 uniform_int(h("hour"), 0, 23).cast("int"),
                                 uniform_int(h("minute"), 0, 59).cast("int"),
                                 uniform_int(h("second"), 0, 59).cast("int"))
    return codes.select(
        uuid_text(seed, "person", key, F.lit(st)).alias("customer_id"),
        key.alias("id_code"),
        _word(seed, "name", key, st).alias("name"),
        _word(seed, "second", key, st).alias("second_name"),
        _word(seed, "surname", key, st, 3).alias("surname"),
        pick(h("language"), LANGUAGES).alias("language"),
        F.concat(_word(seed, "city", key, st), pick(h("suffix"), CITY_SUFFIXES)).alias("city"),
        F.concat(F.lit("+1-"), digits("ph1", 3), F.lit("-"), digits("ph2", 3), F.lit("-"),
                 digits("ph3", 4)).alias("phone"),
        birth.alias("birth_date"))


def issue_cards(people: DataFrame, seed: int, as_of: dt.datetime | str,
                p: float = 0.5, cards: DataFrame | None = None) -> DataFrame:
    """With probability ``p``, one new card for every person in ``people``,
    however many cards they already hold. Card numbers are ``9``, the run time
    to the microsecond and an 11-digit sequence, which continues after the
    greatest number of that run time in ``cards``: distinct within a run and
    across runs, and never of the printed 4-4-4-4 or 4-6-5 form."""
    as_of = as_datetime(as_of)
    st = _stamp(as_of)
    key = F.col("customer_id")
    draw = keyed_hash(seed, "issue", key, F.lit(st))
    scale = 1 << 20
    chosen = (people.select("customer_id").where(key.isNotNull())
              .where(F.pmod(draw, F.lit(scale)) < F.lit(int(p * scale))))
    issued = chosen.select(
        uuid_text(seed, "card", key, F.lit(st)).alias("card_id"),
        key.alias("holder_id"),
        pick(keyed_hash(seed, "currency", key, F.lit(st)), CURRENCIES).alias("currency"),
        F.make_timestamp_ntz(
            uniform_int(keyed_hash(seed, "exp_year", key, F.lit(st)), as_of.year + 1,
                        as_of.year + 5).cast("int"),
            uniform_int(keyed_hash(seed, "exp_month", key, F.lit(st)), 1, 12).cast("int"),
            F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("valid_until"))
    ranked = with_position(issued, ["card_id", "holder_id"], "seq")
    prefix = "9" + as_of.strftime("%y%m%d%H%M%S%f")
    last = None
    if cards is not None:
        own = F.col("card_no").startswith(prefix) & (F.length("card_no") == len(prefix) + 11)
        last = cards.where(own).agg(F.max("card_no")).first()[0]
    after = int(last[len(prefix):]) if last else 0
    return ranked.select(
        "card_id", "holder_id",
        F.concat(F.lit(prefix), F.lpad((F.col("seq") + after).cast("string"), 11, "0")).alias("card_no"),
        "currency", F.lit(0).cast(S.MONEY).alias("amount"), "valid_until",
        ts_literal(as_of).alias("created_on"),
        F.lit(None).cast("timestamp_ntz").alias("last_used_on"))


def generate_transactions(cards: DataFrame, seed: int, since: dt.datetime | str,
                          as_of: dt.datetime | str, max_value: int = 1_000_000,
                          per_card: tuple[int, int] = (0, 1)) -> DataFrame:
    """Between ``per_card[0]`` and ``per_card[1]`` transactions for every card
    that can receive one at ``as_of`` (a number held by exactly one stored,
    still-valid card), timed a whole number of seconds into
    ``[since, as_of]`` with a whole value within ``+-max_value``."""
    since, as_of = as_datetime(since), as_datetime(as_of)
    st = _stamp(as_of)
    span = int((as_of - since).total_seconds())
    key = F.col("card_no")
    k = uniform_int(keyed_hash(seed, "count", key, F.lit(st)), per_card[0], per_card[1])
    eligible = postable_cards(cards, as_of).select("card_no")
    rows = eligible.select("card_no", F.posexplode(F.array_repeat(F.lit(1), k.cast("int")))
                           .alias("pos", "_one"))
    rk = F.col("pos")
    offset = uniform_int(keyed_hash(seed, "offset", key, rk, F.lit(st)), 0, span)
    return rows.select(
        uuid_text(seed, "transaction", key, rk, F.lit(st)).alias("transaction_id"),
        "card_no",
        F.timestamp_add("SECOND", offset.cast("int"), ts_literal(since)).alias("transaction_time"),
        F.concat(F.lit("who: "), _word(seed, "who", F.concat_ws("#", key, rk.cast("string")), st))
        .alias("comment"),
        uniform_int(keyed_hash(seed, "value", key, rk, F.lit(st)), -max_value, max_value)
        .cast(S.MONEY).alias("value"))
