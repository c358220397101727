"""Secret scans over every version of every file, each text scanned once.

A ledger holds the findings of each blob, that is each distinct text by its
SHA-256, with the rule and rule version that made them. A scan looks up which
pairs of blob and rule version are new, scans those texts only, appends the
findings and joins them back to all rows that hold the blob.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import map_blocks


@dataclass(frozen=True)
class Rule:
    """Spans of ``pattern`` whose given group has at least ``least``
    characters. ``needs``: a text without any of these can't match. Raise the
    version with every change, so texts are scanned again."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1
    needs: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, group=2, needs=("=", ":")),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}", needs=("gh",)),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", needs=("-----BEGIN ",)),
)
SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"


def find_spans(text: str, rules: tuple[Rule, ...]) -> list[dict]:
    """Leftmost non-overlapping spans of each rule, by start, then in the
    rules' order; positions are code points."""
    found = []
    for order, rule in enumerate(rules):
        if rule.needs and not any(n in text for n in rule.needs):
            continue
        found += [(m.start(), order, m.end()) for m in re.finditer(rule.pattern, text)
                  if len(m[rule.group]) >= rule.least]
    return [{"kind": rules[k].kind, "start": a, "stop": b} for a, k, b in sorted(found)]


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The secrets in every row's text, with the ledger brought up to date.

    ``ledger`` is a folder that all executors reach; it need not exist yet.
    Returns the id, ``blob`` (SHA-256 of the text) and ``spans`` (kind, start
    and stop, by start) for each input row. A null text counts as empty;
    repeated rows and ids stay. If a run fails, its findings are either all in
    the ledger or none are, and the next run scans what is missing.
    """
    spark = versions.sparkSession
    text = F.coalesce(text_col, F.lit(""))
    rows = versions.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    labels = [r.label for r in rules]
    try:
        known = spark.read.schema(f"blob string, rule string, spans {SPANS}").parquet(ledger)
    except AnalysisException:  # the first scan
        known = spark.createDataFrame([], f"blob string, rule string, spans {SPANS}")
    known = known.where(F.col("rule").isin(labels))

    # One row stands for each blob, chosen by id so that no text is shuffled for it.
    key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    blobs = rows.groupBy("blob").agg(F.min(key).alias("key"))
    done = known.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    missing = F.array_except(F.array(*map(F.lit, labels)), F.coalesce("done", F.array().cast("array<string>")))
    new = blobs.join(done, "blob", "left").select("blob", "key", missing.alias("missing")).where(F.size("missing") > 0)
    texts = rows.withColumn("key", key).join(new, ["blob", "key"]).select("blob", "missing", "text")

    def make():
        def work(block: dict) -> dict:
            out = {"blob": [], "rule": [], "spans": []}
            for blob, missing, text in zip(block["blob"], block["missing"], block["text"], strict=True):
                for rule in rules:
                    if rule.label in missing:
                        out["blob"].append(blob)
                        out["rule"].append(rule.label)
                        out["spans"].append(find_spans(text, (rule,)))
            return out
        return work

    map_blocks(texts, f"blob string, rule string, spans {SPANS}", make).write.mode("append").parquet(ledger)

    known = spark.read.parquet(ledger).where(F.col("rule").isin(labels) & (F.size("spans") > 0))
    # A set, since rows that are alike in id and text are scanned twice.
    spans = known.select("blob", F.explode("spans").alias("span")).groupBy("blob").agg(
        F.collect_set("span").alias("spans"))
    place = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)])
    ordered = F.transform(F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["stop"].alias("stop"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    found = rows.select("id", "blob").join(spans, "blob", "left")
    return found.select(F.col("id").alias(id_col), "blob",
                        F.coalesce(ordered, F.array().cast(SPANS)).alias("spans"))
