"""Exact copies, phrases and manifests against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm import collocations, exact_dedup, merkle


def test_copies(spark):
    long = "a" * 300_000
    texts = [None, "", "x", "x", "y", long + "b", long + "c", long + "b", "x" * 400 + "1", "x" * 400 + "2", "É", "é"]
    rows = [(k, t, "old") for k, t in enumerate(texts)] + [(2, "x", "old"), (None, "y", "old"), (None, "alone", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = exact_dedup.mark_copies(docs)
    assert got.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    groups: dict[str, list] = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    folded = exact_dedup.mark_copies(docs.where("doc_id > 9"), text=F.lower("text")).collect()
    assert {r.keep_id for r in folded} == {11}
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def phrases_by_hand(rows, least, most):
    """Every phrase counted one by one."""
    seen: dict[str, Counter] = {}
    total = Counter()
    for lang, text in rows:
        lang = lang or "und"
        count = seen.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in seen.items():
        often = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {q for p, a in often.items() for q in (p[1:], p[:-1]) if count[q] == a}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                cuts = ((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, n, p.decode(), -a, left, right, total[lang], -s)
                for n, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return out


def test_phrases(spark):
    draw = random.Random(4)
    words = ["a", "b", "c", "d", "É", "é", "New", "york", " x", "q" * 70_000]
    share = [9, 8, 5, 3, 2, 2, 2, 2, 1, 0.02]
    rows = [(draw.choice(["en", "de", None]), "".join(
        w + draw.choice([" "] * 9 + ["\t ", ". ", ",", "\n"]) for w in draw.choices(words, share, k=draw.randint(0, 60))))
        for _ in range(300)]
    rows += [("en", "in the same long line that comes back " * 40)] * 3 + [("de", "b " * 3000), ("en", None), (None, "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    for least, most in ((20, 2000), (60, 15)):
        found = collocations.collocations(docs.repartition(5), least, most).collect()
        assert {tuple(r) for r in found} == phrases_by_hand(rows, least, most)
        assert len(found) == len({(r.lang, r.rank) for r in found})
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_start_once():
    """A place in a text makes one row at most, whatever starts there, and batches may cut equal phrases apart."""
    words = random.Random(5).choices("abcdefgh", k=3000)
    known = pa.table({"lang": ["en"] * 8, "phrase": list("abcdefgh")})
    listed = collocations.names(known["lang"], known["phrase"]).combine_chunks()
    pairs = pa.array([a << 32 | b for a in range(1, 9) for b in range(1, 9)])
    text = pa.record_batch({"lang": ["en"], "text": [" ".join(words)]})
    starts = pa.Table.from_batches(collocations.phrase_starts(iter([text]), listed, pairs))
    assert starts.num_rows <= len(words) and sum(starts["n"].to_pylist()) == len(words) - 2
    starts = starts.sort_by([(c, "ascending") for c in ("pair", "third", "rest")])
    by_hand = Counter(" ".join(words[i:i + k]) for k in (3, 4, 5) for i in range(len(words) - k + 1))
    for size in (1, 7, 5000):
        found = Counter()
        for batch in collocations.count_phrases(iter(starts.to_batches(max_chunksize=size)), known, 4):
            for row in batch.to_pylist():
                found[row["phrase"]] += row["n"]
        assert {p: n for p, n in found.items() if n >= 4} == {p: n for p, n in by_hand.items() if n >= 4}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 40, None: 9, "b": 1, "": 10}, {"a": 28}, {None: 1}, {c: 1 for c in "abcdefghijkl"}])
def test_manifest(spark, sizes):
    """Each version's root is that of a tree built from the changed leaves anew."""
    rows = [(f"{g}{k:03}", g, digest(f"{g}{k}")) for g, size in sizes.items() for k in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id string, name string, leaf string").repartition(3)
    found = merkle.manifest(table, "name", "id", height=2)
    found = found.withColumn("version", merkle.version("way", F.lit(digest("changed")))).collect()
    assert len(found) == len(rows)
    groups = {g: sorted(r for r in rows if r[1] == g) for g in sorted(sizes, key=lambda g: (g is not None, g or ""))}

    def roots(changed=None):
        own = {g: grown([digest("changed") if r[0] == changed else r[2] for r in leaves]) for g, leaves in groups.items()}
        return own, grown(list(own.values()))

    own, top = roots()
    for r in found:
        assert (r.subroot, r.root) == (own[r.name], top)
        assert r.version[0] == digest("changed") and r.version[-1] == roots(r.id)[1]


def test_empty_manifest_and_leaves(spark):
    rows = spark.createDataFrame([(1, None, "é\n")], "id long, name string, text string")
    leaf = rows.select(merkle.leaf("id", "name", "text").alias("leaf")).first().leaf
    assert leaf == digest("1:1", "-", "3:é\n")
    none = rows.withColumn("leaf", F.lit("x")).limit(0)
    assert merkle.manifest(none, "name", "id").count() == 0
