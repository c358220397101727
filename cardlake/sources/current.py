"""Which folders of a partitioned table count.

Every write goes to new folders, ``<partition>/write=<id>``. It takes effect
when its last step appends one small file to the table's list: the folders it
adds and, by name, those they replace. Until then readers see what was there
before, so a write that stops midway changes nothing, and what others append
meanwhile is in no replaced folder and stays.

The list has one row for each partition and write. Two writers may append at a
time, but only one may replace the same partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

WRITE_COL = "write"
LIST = "_current"  # Spark's readers pass over names with an underscore
SCHEMA = "part string, write string, kind string, replaced array<string>"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null


@dataclass(frozen=True)
class Folder:
    """A folder that counts. ``kind`` tells how it came about."""
    part: str | None
    write: str
    kind: str = field(compare=False)

    def path(self, table: str, column: str) -> str:
        return f"{table}/{column}={NO_VALUE if self.part is None else self.part}/{WRITE_COL}={self.write}"


def new_write() -> str:
    return uuid.uuid4().hex


def folders(spark: SparkSession, table: str) -> set[Folder]:
    """The folders that count now."""
    rows = spark.read.schema(SCHEMA).parquet(f"{table}/{LIST}").collect()
    gone = {(r["part"], w) for r in rows for w in r["replaced"] or []}
    return {Folder(r["part"], r["write"], r["kind"]) for r in rows
            if r["write"] is not None and (r["part"], r["write"]) not in gone}


def take_effect(spark: SparkSession, table: str, write: str, kind: str, parts: list[str | None],
                replaced: set[Folder] = frozenset()) -> None:
    """Make a write's folders count, in place of the replaced ones. A replaced
    partition without new rows becomes empty."""
    names: dict[str | None, list[str]] = {p: [] for p in parts}
    for f in replaced:
        names.setdefault(f.part, []).append(f.write)
    rows = [(p, write if p in parts else None, kind, old) for p, old in names.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{LIST}")
