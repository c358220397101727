"""URL filters: allow and block rules looked up in a sorted digest array.

The rules' 64-bit XXH64 keys lie in one sorted array, their full strings in a
second file. Workers map both files into memory, so all of a machine's tasks
share them. A URL is judged by looking up every host suffix with every path
beginning that some rule could have; a vectorised binary search finds equal
keys, and the stored string confirms each hit.
"""

from __future__ import annotations

import functools
import os
import string
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.blocks import map_blocks

# The files go to every executor; this many rules take about 2 GB there.
MOST_RULES = 20_000_000


@dataclass(frozen=True)
class Rule:
    """Fits its host and all subdomains where the path begins with its path."""

    verdict: str
    host: str
    path: str = ""


class DigestArray:
    """The rules as two memory-mapped files."""

    def __init__(self, keys: str, text: str):
        self.rules = np.load(keys, mmap_mode="r")
        self.text = np.memmap(text, dtype=np.uint8, mode="r")
        self.path_lengths = np.unique(self.rules["path"]).tolist()
        self.longest = int(self.rules["size"].max(initial=0))

    @staticmethod
    def write(rules: Iterable[Rule], folder: str, name: str) -> tuple[str, str]:
        """Write both files; a later rule with the same host and path wins."""
        wanted = {(r.host, r.path): r.verdict for r in rules}
        if len(wanted) > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        full = [(h + p).encode() for h, p in wanted]
        table = np.zeros(len(full), dtype=[("key", "u8"), ("start", "i8"), ("size", "i4"), ("path", "i4"), ("block", "?")])
        table["key"] = [xxhash.xxh64_intdigest(f) for f in full]
        table["size"] = [len(f) for f in full]
        table["start"] = np.cumsum(table["size"]) - table["size"]
        table["path"] = [len(p) for _, p in wanted]
        table["block"] = [v == "block" for v in wanted.values()]
        keys, text = os.path.join(folder, f"{name}.npy"), os.path.join(folder, f"{name}.txt")
        np.save(keys, np.sort(table, order="key"))
        with open(text, "wb") as out:
            out.write(b"".join(full) or b"\0")
        return keys, text

    def find(self, wanted: list[bytes], paths: list[int]) -> list[int]:
        """The number of the rule with each string and path length, or -1."""
        out = np.full(len(wanted), -1, dtype=np.int64)
        keys = np.array([xxhash.xxh64_intdigest(w) for w in wanted], dtype=np.uint64)
        at = np.searchsorted(self.rules["key"], keys)
        stop = np.searchsorted(self.rules["key"], keys, side="right")
        for n in np.flatnonzero(at < stop).tolist():
            for k in range(at[n], stop[n]):  # several only if digests collide
                rule = self.rules[k]
                stored = self.text[rule["start"]:rule["start"] + rule["size"]].tobytes()
                if stored == wanted[n] and rule["path"] == paths[n]:
                    out[n] = k
        return out.tolist()

    def domains(self, host: str) -> list[str]:
        """The host and the domains it is in, longest first, without those
        longer than any rule: a host of many labels would have too many."""
        found, end = [], len(host) if host else -1
        while end >= 0:
            start = host.rfind(".", 0, end) + 1
            if len(host) - start > self.longest:
                break
            found.append(host[start:])
            end = start - 1
        return found[::-1]

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str]]:
        """The longest fitting rule and its verdict; allow where none fits."""
        wanted, sizes, owners = [], [], []
        for n, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            for domain in self.domains(host):
                for size in self.path_lengths:
                    if size <= len(path):
                        wanted.append((domain + path[:size]).encode())
                        sizes.append(size)
                        owners.append(n)
        best: list[tuple[int, str | None, str]] = [(-1, None, "allow")] * len(hosts)
        for text, n, k in zip(wanted, owners, self.find(wanted, sizes), strict=True):
            if k >= 0 and len(text) > best[n][0]:
                best[n] = len(text), text.decode(), "block" if self.rules["block"][k] else "allow"
        return [b[1:] for b in best]


@functools.lru_cache(maxsize=4)
def load(name: str) -> DigestArray:
    """The files as they arrived on this executor."""
    return DigestArray(SparkFiles.get(f"{name}.npy"), SparkFiles.get(f"{name}.txt"))


def ship(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Send the rules' files to all executors, also to ones that start later."""
    name = f"url-rules-{uuid.uuid4().hex}"
    for path in DigestArray.write(rules, tempfile.mkdtemp(prefix="url-rules-"), name):
        spark.sparkContext.addFile(path)
    return name


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: what follows the first ``://`` up to ``/``, ``?`` or ``#``, with
    A-Z lower-cased. Path: from there up to ``?`` or ``#``. Both are empty for
    a null URL and one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", 2), F.lit(""))
    return F.translate(rest, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: Iterable[Rule], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, the longest fitting rule and its verdict for every URL.

    ``rule`` is the rule's host and path, null where none fits; ``verdict``
    is ``allow`` then. Repeated rows stay, other columns are left out."""
    name = ship(pages.sparkSession, rules)
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.concat(host, path).alias("address"), F.length(host).alias("end"))
    kind = pages.schema[id_col].dataType.simpleString()

    def make():
        array = load(name)

        def work(block: dict) -> dict:
            hosts = [a[:end] for a, end in zip(block["address"], block["end"], strict=True)]
            paths = [a[end:] for a, end in zip(block["address"], block["end"], strict=True)]
            found = array.judge(hosts, paths)
            return {"id": block["id"], "host": hosts, "path": paths, "rule": [r for r, _ in found], "verdict": [v for _, v in found]}
        return work

    judged = map_blocks(rows, f"id {kind}, host string, path string, rule string, verdict string", make, text="address")
    return judged.withColumnRenamed("id", id_col)
