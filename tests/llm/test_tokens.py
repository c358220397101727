"""Token ids and counts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from cardlake.llm import bpe, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: white space runs, contractions, special tokens, long repeats.
ODD = [None, "", " ", "aaaaaaaaaaa", "a'so 's''s 're'r e", "<|endoftext|>x<|endoftext|><|endoftext|> ", "\n\n  \n x",
       "ab" * 5000, "é漢字 日本語 🎉🎉́ ½ ²", "\t\t'll", "a\0b\0", "a\x1cb\x85c\u2003 d"]


def texts() -> list[str | None]:
    draw = random.Random(3)
    return ODD + ["".join(draw.choice(" \n'srevlmtd1a.é　") for _ in range(40)) for _ in range(300)]


def test_ids_counts_and_round_trip(spark):
    rows = list(enumerate(texts())) + [(0, None)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id bigint, text string, n_tokens int, token_ids string")
    library = Tokenizer.from_file(FILE)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    coded = bpe.encode(docs, FILE, decoded=True)
    got = coded.collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want[r.doc_id]
        assert r.n_tokens == len(want[r.doc_id])
        assert r.decoded == (dict(rows)[r.doc_id] or "")
    assert {tuple(r) for r in bpe.decode(coded, FILE).collect()} == {(r.doc_id, r.decoded) for r in got}
    for r in token_counts.count_tokens(docs, FILE, limit=20).collect():
        assert (r.n_tokens, r.over_limit) == (len(want[r.doc_id]), len(want[r.doc_id]) > 20)
        assert r.n_bytes == len((dict(rows)[r.doc_id] or "").encode())
    assert bpe.encode(docs.limit(0), FILE).count() == token_counts.count_tokens(docs.limit(0), FILE).count() == 0


def test_bytes_that_form_no_character(spark):
    library = Tokenizer.from_file(FILE)
    ids = library.encode("漢", add_special_tokens=False).ids[:1]
    row = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "doc_id int, token_ids binary")
    got = dict(map(tuple, bpe.decode(row, FILE).collect()))
    assert got == {1: library.decode(ids, skip_special_tokens=False), 2: ""}
