"""Upkeep of the lakes: merging small files and bringing cards up to date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas as S
from cardlake.operators.ranges import curve_position
from cardlake.operators.transforms import with_card_day
from cardlake.sources.current import WRITE_COL
from cardlake.sources.lake import held_folders, read_lake, refuse_streamed, replace_held_days, write_folders
from cardlake.sources.tables import conform_cards

FILE_BYTES = 128 * 2**20  # size that merged files aim at

MERGED = "merged"


def day_files(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """Data files and bytes of each day; lists the files without reading them."""
    paths = [f.path(path, day_col) for f in held_folders(spark, path)]
    if not paths:
        return spark.createDataFrame([], "day string, files bigint, bytes bigint")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("basePath", path).load(paths))
    return (files.groupBy(F.col(day_col).cast("string").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def _one_task_per_file(rows: DataFrame, day_col: str, order: Column, files: dict[str | None, int]) -> DataFrame:
    """Deal rows out so that each day is in as many tasks as it gets files,
    cut at points of the order that leave equal parts."""
    columns, first, numbers = rows.columns, 0, []
    for day, n in files.items():
        numbers.append((day, first, n))
        first += n
    plan = rows.sparkSession.createDataFrame(numbers, "_day string, _first int, _files int")
    large = [day for day, n in files.items() if n > 1]
    if large:
        most = max(files.values())
        parts = F.percentile_approx(order, [k / most for k in range(1, most)], 10_000)
        cuts = rows.where(F.col(day_col).isin(large)).groupBy(F.col(day_col).alias("_day")).agg(parts.alias("_cuts"))
        plan = plan.join(cuts, "_day", "left")
    else:
        plan = plan.withColumn("_cuts", F.array())
    before = F.size(F.filter("_cuts", lambda c: c <= order))
    part = F.when(F.col("_files") > 1, F.floor(before * F.col("_files") / (F.size("_cuts") + 1))).otherwise(0)
    dealt = rows.join(F.broadcast(plan), F.col(day_col).eqNullSafe(F.col("_day")))
    return dealt.repartitionById(first, (F.col("_first") + part).cast("int")).select(*columns)


def compact_lake(spark: SparkSession, path: str, day_col: str, schema: T.StructType, time_col: str,
                 file_bytes: int = FILE_BYTES, lookup_col: str | None = None) -> None:
    """Merge the files of each day into as few as ``file_bytes`` allows, cut
    and sorted by time, so that reads of a time range still skip most of a day.
    With ``lookup_col``, for example the card number, rows follow a Z-order curve
    over it and time instead, so that lookups of one value skip most of a day too.

    The merged files take the place of those they were made from, all at once.
    Rows appended during a run or after a stopped one are not among these and
    stay. Days with one file, and days as a compaction left them, are not
    touched.
    """
    refuse_streamed(spark, path)
    kind = f"{MERGED} along {lookup_col}" if lookup_col else MERGED
    folders: dict[str | None, set] = {}
    for f in held_folders(spark, path):
        folders.setdefault(f.part, set()).add(f)
    settled = [day for day, own in folders.items() if {f.kind for f in own} == {kind} and len(own) == 1]
    found = [r for r in day_files(spark, path, day_col).where("files > 1").collect() if r["day"] not in settled]
    if not found:
        return
    days = [r["day"] for r in found]
    replaced = {f for day in days for f in folders[day]}
    columns = T.StructType([*schema, T.StructField(WRITE_COL, T.StringType())])
    rows = (spark.read.schema(columns).option("basePath", path).parquet(*[f.path(path, day_col) for f in replaced])
            .select(*schema.fieldNames()))
    files = {r["day"]: min(r["files"], math.ceil(r["bytes"] / file_bytes)) for r in found}
    if lookup_col:
        rows = rows.withColumn("_place", curve_position(rows, [lookup_col, time_col]))
        order, sort_cols, unwritten = F.col("_place"), ["_place", lookup_col, time_col], ["_place"]
    else:
        order, sort_cols, unwritten = F.col(time_col).cast("timestamp"), [time_col], []
    write_folders(_one_task_per_file(rows, day_col, order, files), path, day_col, kind, lambda _: replaced,
                  sort_cols, rebalance=False, unwritten=unwritten)


INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"
CARD_CHANGES = T.StructType([*S.CARDS_LAKE.fields, T.StructField("change", T.StringType()),
                             T.StructField("was_on", T.ArrayType(T.StringType()))])


def refresh_card_lake(cards: DataFrame, path: str, report: str) -> DataFrame:
    """Bring the card lake level with the card store.

    Cards are compared one to one by ``card_id``. Only days with a new or a
    changed card are written; a card that the lake holds more than once counts
    as changed, and one that the store lacks stays. Returns every card of the
    lake with what happened to it, read from the ``report`` folder.
    """
    spark = cards.sparkSession
    columns = S.CARDS_LAKE.fieldNames()
    stored = with_card_day(conform_cards(cards)).select("card_id", F.struct(*columns).alias("new"))
    held = (read_lake(spark, path, S.CARDS_LAKE, S.CARD_DAY).select("card_id", F.struct(*columns).alias("row"))
            .groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.max("row").alias("old"),
                                    F.collect_set(f"row.{S.CARD_DAY}").alias("was_on")))
    same = (F.col("n") == 1) & (F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("n").isNull(), INSERTED).when(same, UNCHANGED).otherwise(UPDATED)
    (stored.join(held, "card_id", "full")
     .select(F.coalesce("new", "old").alias("now"), change.alias("change"), "was_on")
     .select("now.*", "change", "was_on").write.parquet(report))
    judged = spark.read.schema(CARD_CHANGES).parquet(report)
    touched = judged.where(F.col("change") != UNCHANGED).select(F.explode(F.array_union(
        F.array(S.CARD_DAY), F.coalesce("was_on", F.array().cast("array<string>")))).alias(S.CARD_DAY)).distinct()
    days = {r[0] for r in touched.collect()}
    if days:
        rows = judged.where(F.col(S.CARD_DAY).isin(sorted(days))).select(*columns)
        replace_held_days(rows, path, S.CARD_DAY, days, sort_cols=["created_on"])
    return judged.drop("was_on")
