"""The command-line jobs run against a folder of stored tables."""

from __future__ import annotations

import os

from cardlake import schemas as S
from cardlake.__main__ import main
from cardlake.sources import lake, tables


def test_incremental_export_and_check(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["incremental-export", "--root", root, "--lake", scratch + "/lake",
          "--state", scratch + "/state"])
    main(["incremental-export", "--root", root, "--lake", scratch + "/lake",
          "--state", scratch + "/state"])
    got = lake.read_lake(spark, scratch + "/lake", S.TRANSACTIONS_LAKE, S.TXN_DAY).count()
    want = tables.read_txns_source(spark, root).select("transaction_id").distinct().count()
    assert got == want
    main(["check", "--root", root, "--out", scratch + "/violations"])
    assert spark.read.parquet(scratch + "/violations").count() > 0


def test_update_statement_text():
    from cardlake.sources.jdbc import update_statement
    assert update_statement("Cards", "cards_stage", ["card_id"], ["amount", "last_used_on"]) == (
        "UPDATE Cards t JOIN cards_stage s ON t.card_id = s.card_id "
        "SET t.amount = s.amount, t.last_used_on = s.last_used_on")


def test_read_ranges_follow_skewed_times(spark):
    """Most rows lie in one hour; nulls and a value that many share count too."""
    import datetime as dt

    from cardlake.sources.jdbc import range_predicates

    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(seconds=i % 3600, microseconds=i) for i in range(3000)]
    times += [start + dt.timedelta(days=i) for i in range(300)] + [start] * 200 + [None] * 9
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    sizes = [df.where(p).count() for p in range_predicates(df.sample(0.5, seed=1), "t", 8)]
    assert sum(sizes) == len(times) and len(sizes) == 8 and max(sizes) < 2 * len(times) / 8
    numbers = spark.range(100).withColumnRenamed("id", "n")
    assert range_predicates(numbers, "n", 2) == ["n < 49 OR n IS NULL", "n >= 49"]
    assert range_predicates(numbers.where("n < 0"), "n", 4) == ["1 = 1"]
