"""Operators on documents against brute force, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardlake.llm import chat, decontaminate, language_id, pii, piecewise, secrets, simhash, urls

SCHEMA = "doc_id bigint, text string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


def spans(found) -> list[tuple]:
    return [tuple(s) for s in found]


def test_url_rules_equal_a_search_by_hand(tmp_path):
    draw = random.Random(5)

    def host():
        return ".".join(draw.choice(["", "a", "b", "é", "com"]) for _ in range(draw.randint(1, 5)))

    def path():
        return draw.choice(["", "/", "/a", "/a/b", "/é/", "/ab"])

    rules = {(host(), path()): draw.choice(["allow", "block"]) for _ in range(60)}
    rules = {(h, p): v for (h, p), v in rules.items() if h}
    array = urls.DigestArray(*urls.DigestArray.write([urls.Rule(v, h, p) for (h, p), v in rules.items()], str(tmp_path), "r"))
    pages = [(host(), path() + draw.choice(["", "x", "/a"])) for _ in range(3000)]
    for (h, p), (rule, verdict) in zip(pages, array.judge(*map(list, zip(*pages))), strict=True):
        fits = [(len((a + b).encode()), a + b, v) for (a, b), v in rules.items()
                if h and (h == a or h.endswith("." + a)) and p.startswith(b)]
        if not fits:
            assert (rule, verdict) == (None, "allow")
        else:
            longest = max(f[0] for f in fits)
            assert (longest, rule, verdict) in fits


def test_hosts_of_many_labels_take_little_memory(tmp_path):
    array = urls.DigestArray(*urls.DigestArray.write([urls.Rule("block", "example.com", "/x")], str(tmp_path), "r"))
    tracemalloc.start()
    found = array.judge(["a." * 60_000 + "example.com"], ["/x" * 10])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [("example.com/x", "block")] and peak < 2_000_000


def test_url_rules(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"), urls.Rule("block", "net"),
             urls.Rule("allow", "a.net", "/ok")]
    pages = [("http://x.Example.COM/en/1?q", "x.example.com", "/en/1", "example.com/en/", "block"),
             ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
             ("http://com", "com", "", None, "allow"), ("http://b.a.net/okay#x", "b.a.net", "/okay", "a.net/ok", "allow"),
             ("x://a.net?/ok", "a.net", "", "net", "block"), (None, "", "", None, "allow"), ("net/", "", "", None, "allow")]
    table = spark.createDataFrame([(k, p[0], "x") for k, p in enumerate(pages)], "page_id int, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(table, rules).collect()}
    assert got == {k: p[1:] for k, p in enumerate(pages)}
    assert urls.judge_urls(table.limit(0), []).count() == 0


def test_secrets_are_scanned_once(spark, scratch):
    # Made-up credentials.
    texts = ['Token = "abcdefgh1" x', "password:short", None, "AKIA" + "A1" * 6 + " " + "0123456789abcdef" * 2, "é PASSWD: 12345678"]
    rows = [*enumerate(texts), (7, texts[0]), (7, texts[0]), (None, texts[4])]
    versions = spark.createDataFrame(rows, SCHEMA)
    ledger = scratch + "/ledger"
    got = secrets.scan(versions, ledger).collect()
    assert len(got) == len(rows)
    want = {texts[0]: [("assign", 0, 18)], texts[3]: [("access", 0, 16), ("hex", 17, 49)], texts[4]: [("assign", 2, 18)]}
    by_id = dict(rows)
    for r in got:
        assert spans(r.spans) == want.get(by_id[r.doc_id], [])
    before = spark.read.parquet(ledger).count()
    more = versions.union(spark.createDataFrame([(9, "secret=verysecret")], SCHEMA))
    assert secrets.scan(more, ledger).where("size(spans) > 0").count() == 7
    assert spark.read.parquet(ledger).count() == before + len(secrets.RULES)
    newer = (secrets.Rule("access", "AKIA[A-Z0-9]+", least=99, version=2),)
    assert secrets.scan(more, ledger, newer).where("size(spans) > 0").count() == 0


def test_simhash_and_links(spark):
    base = words(300, 1)
    texts = [None, "", " \t", "a", "A", "a b", base, base + " end", base.upper(), words(50, 2), "É x y z"]
    rows = [*enumerate(texts), (3, "a")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()

    def brute(text: str | None) -> int:
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        parts = [b" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or [b" ".join(own)] if own else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert len(got) == len(rows)
    for r in got:
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], root[r.doc_id])


def test_vantage_point_tree_finds_every_link():
    draw = np.random.default_rng(5)
    far = draw.integers(0, 2**63, 6000, dtype=np.uint64)
    near = far[:2000].copy()
    for _ in range(3):
        near ^= np.uint64(1) << draw.integers(0, 64, 2000, dtype=np.uint64)
    prints = np.unique(np.r_[far, near])
    tree = simhash.grow(prints, 3, 500)
    met = set()
    for _, rows in simhash.route(tree, prints, np.arange(len(prints)), 3):
        a, b = np.nonzero(simhash.distance(prints[rows][:, None], prints[rows][None]) <= 3)
        met |= set(zip(rows[a].tolist(), rows[b].tolist(), strict=True))
    leads = simhash.links(prints, 3)
    for start in range(0, len(prints), 1000):
        a, b = np.nonzero(simhash.distance(prints[start:start + 1000, None], prints[None]) <= 3)
        assert set(zip((a + start).tolist(), b.tolist(), strict=True)) <= met
        assert (leads[a + start] == leads[b]).all()


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [(k, words(40, 100 + k)) for k in range(12)] + [(20, None), (21, "...")]
    reworded = items[3][1].split()
    reworded[5], reworded[20], reworded[33] = "other", "words", "here"
    docs = [(0, words(90, 1) + " " + items[0][1] + " " + words(50, 2)), (1, items[1][1].upper().replace(" ", " | ")),
            (2, words(300, 3)), (3, words(33, 4) + " " + " ".join(reworded)), (4, None), (5, ""), (0, items[0][1])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    table = spark.createDataFrame(docs, SCHEMA).withColumn("similarity", F.lit("x"))
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, bench).collect()} == {(0, 0), (1, 1), (3, 3)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(table, bench).collect()) == [2, 4, 5]
    assert decontaminate.find_leaks(table, bench.limit(0)).count() == 0


def test_short_items_are_found_in_long_texts(spark):
    items = [(n, words(n, 200 + n)) for n in range(3, 16)]
    docs = [(n, f"{words(101 + n, 300 + n)} {text} {words(90, 400 + n)}") for n, text in items] + [(0, words(500, 7))]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found.collect()) == [(n, n, 1.0) for n, _ in items]


def test_everyday_words_are_no_leak(spark):
    items = [(1, "Paris"), (2, "What is it?"), (3, "is it it what?"), (4, "zanzibar quokka marzipan")]
    docs = [(n, f"{words(30, n)} what is it {words(30, 90 + n)}" + " in Paris" * (n % 5 == 0)) for n in range(60)]
    docs += [(100, f"{words(50, 3)} Zanzibar, quokka, marzipan! {words(40, 4)}")]
    table = spark.createDataFrame(docs, SCHEMA)
    found = decontaminate.find_leaks(table, spark.createDataFrame(items, "item_id int, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(100, 4)]


def test_leaks_of_a_document_do_not_depend_on_the_corpus(spark):
    item = spark.createDataFrame([(1, "Who wrote the famous novel?")], "item_id int, text string")
    docs = [(n, f"{words(20, n)} who wrote the famous novel {words(20, 50 + n)}") for n in range(40)]
    for size in (1, 40):
        found = decontaminate.find_leaks(spark.createDataFrame(docs[:size], SCHEMA), item)
        assert sorted(r.doc_id for r in found.collect()) == [*range(size)]


def test_items_reworded_in_many_places_are_found(spark):
    items, docs = [(n, words(24 + n, 500 + n)) for n in range(40)], []
    for n, text in items:
        copy, draw = text.split(), random.Random(n)
        for k in draw.sample(range(len(copy)), len(copy) // 4):
            copy[k] = f"other{k}"
        docs.append((n, f"{words(61 + n, 600 + n)} {' '.join(copy)} {words(50, 700 + n)}"))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(n, n) for n, _ in items]


def test_common_subsequence():
    assert decontaminate.common(list(b"abcbdab"), list(b"bdcaba")) == 4
    assert decontaminate.common([], [1]) == decontaminate.common([1], []) == 0


def test_chats_read_back(spark):
    # Made-up turns, some quoting the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant &lt;| &amp; <"), (1, 1, "assistant", "|ok<|im_end|>\n"),
             (2, 1, "assistant", "b"), (2, 0, None, None), (2, 1, "assistant", "b"), (None, 0, "a\nb<|", "x")]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    out = chat.format_chats(table).select("conv_id", "valid", "n_turns", chat.learned_text(F.col("segments")).alias("learned"),
                                          chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"))
    got = {r.conv_id: r for r in out.collect()}
    for key in (1, 2, None):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == key)
        assert [tuple(t) for t in got[key].turns] == [t[1:] for t in own]
        assert got[key].learned == "".join(t[2] for t in own if t[1] == "assistant")
    assert [got[k].valid for k in (1, 2, None)] == [True, False, False]


def test_fingerprints_tell_how_much_is_alike(spark):
    a, b = words(800, 1), words(800, 2)
    rows = [(a, a), (a, a[:len(a) // 2] + b[:len(a) // 2]), (a, b), ("", None), ("", a), ("x" * 50_000, "x" * 50_000)]
    table = spark.createDataFrame(rows, "a string, b string")
    table = piecewise.with_fingerprint(piecewise.with_fingerprint(table, "a", "fa"), "b", "fb")
    same, half, other, empty, one, repeated = [r[0] for r in table.select(piecewise.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert same == empty == repeated == 1 and one == 0
    assert 0.35 < half < 0.7 and other < 0.2


def test_half_of_a_repeated_line_is_half_alike(spark):
    # Only some lines hold a place where a chunk may end.
    logs = (f"entry {i} was written to the log\n" * 4000 for i in range(3000, 9000))
    a = next(t for t in logs if len(piecewise.fingerprint(t).split(":")[1]) > 30)
    half = len(a) // 2
    b = a[:half] + words(half // 4, 3)[:half]
    table = spark.createDataFrame([(piecewise.fingerprint(a), piecewise.fingerprint(t)) for t in (b, b[half:] + b[:half])], "a string, b string")
    assert all(0.35 < r[0] < 0.7 for r in table.select(piecewise.likeness(F.col("a"), F.col("b"))).collect())


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c+d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 01.02.3.255", "𝒳 4111 1111 1111 1111, 4111-1111-1111-1112",
             "+1 (555) 123-4567 +12", None, "", "a" * 200_000 + " " + "4" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("spans", F.lit(1))
    found = pii.with_spans(rows, pii.train(rows))
    got = {r.doc_id: spans(s for s in r.spans if s.kind in pii.KINDS) for r in found.collect()}
    assert got == {0: [("email", 0, 5), ("email", 5, 11)], 1: [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 37)],
                   2: [("card", 2, 21)], 3: [("phone", 0, 17)], 4: [], 5: [], 6: []}
    strict = pii.with_spans(rows, None).select(pii.redacted(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in strict][:5] == ["[EMAIL][EMAIL] x@y", "[IP].[IP] 999.1.1.1 [IP]",
                                          "𝒳 [CARD], 4111-1111-1111-1112", "[PHONE] +12", None]
    assert pii.train(rows.limit(0)) is None


def test_loosely_written_personal_data(spark):
    # Made-up addresses and numbers.
    texts = {"call 555-123-4567 now": "call [DOUBTFUL] now", "write to jane [at] example.org today": "write to [DOUBTFUL] today",
             "my ssn is 123-45-6789 here": "my ssn is [DOUBTFUL] here", "jane (at) example (dot) com": "[DOUBTFUL]",
             "reach me at 030 1234567": "reach me at [DOUBTFUL]", "jane@example.org or (555) 123-4567": "[EMAIL] or [DOUBTFUL]"}
    texts |= {t: t for t in ("order 1234567890 left", "on 2024-01-15 10:30 it rained", "ISBN 978-3-16-148410-0", "take 2@$3.50 then")}
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = pii.with_spans(rows, pii.train(rows))
    assert {r[0]: r[1] for r in found.select("text", pii.redacted(F.col("text"), F.col("spans"))).collect()} == texts


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = language_id.learn(docs, ~held_out)
    found = language_id.identify(docs.where(held_out), net).join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * total > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (3, "12 + 3!")], SCHEMA)
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, net).collect()} == {("und", 0.0)}
    untaught = language_id.learn(docs.limit(0))
    assert language_id.identify(docs.limit(5), untaught).where("lang_pred = 'und'").count() == 5


@pytest.mark.parametrize("size", [0, 1, 7, 8, 9, 100])
def test_rolling_hash_sees_eight_bytes(size):
    data = bytes(range(size))
    hashes = piecewise.rolling(data)
    assert len(hashes) == size
    if size > 8:
        assert hashes[-1] == piecewise.rolling(data[-8:])[-1]
