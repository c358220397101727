"""Transactions far larger than what their card had seen before.

The usual amount is a running median: for every transaction, the median of all
earlier ones of its card. The log is cut into ranges of card and time, so a card
with a large share of all rows is in many of them. A range needs few of the
card's earlier rows: while ``m`` rows are added, the median moves by at most
``m`` places, so those near the middle are enough, with a count of what lies
below them. Counts by range of time and range of amount tell which these are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numbers import to_money
from cardlake.operators.ranges import range_number, shuffle_width, split_points
from cardlake.session import shared_root

TYPICAL = ("transaction_id string, card_no string, transaction_time timestamp_ntz, value double, "
           "n_earlier bigint, typical double")


def running_medians(own: list[tuple], earlier: list[float], below: int, n: int) -> list[tuple[int, float | None]]:
    """For each ``(time, size)``, in order of time, how many sizes came strictly
    before it and their lower median. ``earlier`` are the middle ones of ``n``
    sizes from before, ascending, with ``below`` others under them."""
    half = (n + 1) // 2 - below
    low, high = [-s for s in reversed(earlier[:half])], earlier[half:]  # both are heaps as they are
    out, start = [], 0
    for k, (time, _) in enumerate(own):
        if time != own[start][0]:
            for _, size in own[start:k]:
                if low and size <= -low[0]:
                    heapq.heappush(low, -size)
                else:
                    heapq.heappush(high, size)
                n += 1
                while below + len(low) < (n + 1) // 2:
                    heapq.heappush(low, -heapq.heappop(high))
                while below + len(low) > (n + 1) // 2:
                    heapq.heappush(high, -heapq.heappop(low))
            start = k
        out.append((n, -low[0] if n else None))
    return out


def _typical(rows: pd.DataFrame) -> pd.DataFrame:
    """One range: its own rows, and the earlier ones it needs (without a time)."""
    rows = rows.sort_values(["card_no", "transaction_time", "size"], na_position="first", ignore_index=True)
    card, times = rows["card_no"].to_numpy(), rows["transaction_time"]
    is_own, sizes, times = times.notna().to_numpy(), rows["size"].tolist(), times.astype("int64").tolist()
    edges = [0, *(np.flatnonzero(card[1:] != card[:-1]) + 1).tolist(), len(rows)]
    found: list[tuple[int, float | None]] = []
    for a, b in zip(edges, edges[1:]):
        first = a + int((~is_own[a:b]).sum())
        below, n = (int(rows.at[a, "below"]), int(rows.at[a, "n_before"])) if first > a else (0, 0)
        found += running_medians(list(zip(times[first:b], sizes[first:b])), sizes[a:first], below, n)
    out = rows.loc[is_own, ["transaction_id", "card_no", "transaction_time", "value"]]
    return out.assign(n_earlier=[n for n, _ in found], typical=np.array([t for _, t in found], dtype="float64"))


def _middle_rows(rows: DataFrame, width: int) -> DataFrame:
    """For each range that continues a card, the card's rows of earlier ranges
    whose sizes the running median can reach."""
    order = ["card_no", "size", "transaction_id"]  # the id keeps parts small where many amounts are equal
    sized = rows.withColumn("part", range_number(rows, order, split_points(rows, order, width)))
    counts = sized.groupBy("card_no", "range", "part").agg(F.count(F.lit(1)).alias("n"))
    grid = (counts.select("card_no", "range").distinct().join(counts.select("card_no", "part").distinct(), "card_no")
            .join(counts, ["card_no", "range", "part"], "left").fillna(0, ["n"]))
    past = Window.partitionBy("card_no", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("card_no", "range")
    smaller = here.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    known = (grid.withColumn("before", F.coalesce(F.sum("n").over(past), F.lit(0)))
             .withColumn("m", F.sum("n").over(here)).withColumn("n_before", F.sum("before").over(here))
             .withColumn("below", F.coalesce(F.sum("before").over(smaller), F.lit(0))))
    middle = F.floor(F.col("n_before") / 2)
    reached = (F.col("below") <= middle + F.col("m") + 1) & (F.col("below") + F.col("before") >= middle - F.col("m") - 1)
    wanted = (known.where((F.col("before") > 0) & reached)
              .select("card_no", "part", F.col("range").alias("for_range"), "n_before", F.min("below").over(here).alias("below")))
    # A few parts for each range, so never many rows.
    return (sized.join(F.broadcast(wanted), ["card_no", "part"]).where(F.col("range") < F.col("for_range"))
            .select(F.col("for_range").alias("range"), "card_no", "size", "below", "n_before"))


def unusual_transactions(txns: DataFrame, least: int = 10, times: int = 10_000) -> DataFrame:
    """Transactions of more than ``times`` the median size of their card's
    strictly earlier ones, if these are at least ``least``. Signs don't count,
    and neither do transactions without a value or a card number. All of a
    card's transactions of one moment are judged in one task."""
    shared_root(txns.sparkSession)
    order, width = ["card_no", "transaction_time"], shuffle_width(txns)
    rows = txns.where(F.col("value").isNotNull() & F.col("card_no").isNotNull() & F.col("transaction_time").isNotNull())
    points = split_points(rows, order, width)
    rows = (rows.select("transaction_id", *order, "value").distinct().withColumn("size", F.abs("value"))
            .withColumn("range", range_number(rows, order, points)).checkpoint())
    continued = sorted({p["card_no"] for p in points})
    if continued:
        rows = rows.unionByName(_middle_rows(rows.where(F.col("card_no").isin(continued)), width), allowMissingColumns=True)
    else:
        rows = rows.withColumns({"below": F.lit(None).cast("bigint"), "n_before": F.lit(None).cast("bigint")})
    judged = rows.groupBy("range").applyInPandas(_typical, TYPICAL).where(F.col("n_earlier") >= least)
    return (judged.select("transaction_id", "card_no", "transaction_time", to_money("value").alias("value"), "n_earlier",
                          to_money("typical").alias("typical"))
            .where(F.abs("value") > F.lit(times) * F.col("typical")))
