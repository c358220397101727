"""The stages on small odd tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score double"
ITEM = " ".join(f"question{i}" for i in range(24))
STORY = " ".join(f"harbour{i} lantern{i * 7}" for i in range(60))
TALE = " ".join(f"meadow{i} whistle{i * 5}" for i in range(60))
SONG = " ".join(f"copper{i} kettle{i * 3}" for i in range(60))
MAIL = " ".join(f"letter{i} stamp{i * 9}" for i in range(60)) + " write to someone@example.org today"


def row(doc_id, text, lang="en"):
    return (doc_id, text, lang, None, None, "own id", None)


ROWS = [row(1, STORY), row(2, STORY + " end"), row(None, TALE), row(None, SONG), row(None, SONG), row(None, None),
        row(3, ""), row(4, None), row(5, "12 34"), row(6, MAIL), row(6, f"{TALE[::-1]} {ITEM}"), row(7, None, None)]


@pytest.fixture
def root(spark, scratch):
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_stages_judge_every_row_by_itself(spark, root):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    spoken = P.known_language(spark, docs, root)
    assert spoken.columns == docs.columns
    assert pairs(spoken) == pairs(spark.createDataFrame([r for r in ROWS if r[1] and r[1] != "12 34"], SCHEMA))
    single = P.one_of_each(spark, spoken, root)
    left = [(1, STORY), (None, TALE), (None, SONG), (6, MAIL), (6, f"{TALE[::-1]} {ITEM}")]
    assert pairs(single) == sorted(left, key=str)
    clean = P.without_benchmarks(spark, single, root)
    assert pairs(clean) == sorted(left[:4], key=str)
    private = P.without_personal_data(spark, clean, root)
    assert private.columns == docs.columns and private.count() == 4
    assert [t.endswith("write to [EMAIL] today") for i, t in pairs(private) if i == 6] == [True]
    coded = P.token_ids(spark, private, root).collect()
    assert len(coded) == 4 and all(r["n_tokens"] > 0 for r in coded)
    assert sorted(r["decoded"] for r in coded) == sorted(t for _, t in pairs(private))


def test_stages_take_an_empty_table(spark, root):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in P.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_documents_without_labels_stay(spark, root):
    docs = spark.createDataFrame([row(1, STORY, None), row(2, "1 2", None)], SCHEMA)
    assert pairs(P.known_language(spark, docs, root)) == [(1, STORY)]


def test_missing_languages_are_named(spark, root):
    """Two made-up languages that differ in their letters."""
    def say(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))
    own = {"aa": "abcdefg", "zz": "tuvwxyz"}
    rows = [row(k, say(own[lang], k), lang if k < 80 else None) for k in range(100) for lang in [("aa", "zz")[k % 2]]]
    named = P.known_language(spark, spark.createDataFrame(rows, SCHEMA), root).collect()
    assert {r["doc_id"]: r["lang"] for r in named} == {k: ("aa", "zz")[k % 2] for k in range(100)}
