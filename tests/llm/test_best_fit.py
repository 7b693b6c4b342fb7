"""Packing whole documents.  All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import best_fit
from tests.llm.conftest import ODD_TEXTS, written


def test_ids_equal_the_tokenizers():
    vocabulary = best_fit.read_vocabulary()
    plain, own = Tokenizer.from_str(vocabulary), best_fit.ByteTokenizer(vocabulary)
    rng = random.Random(5)
    parts = [" ", " ", " ", "  ", "\n", "\t", " ", "　", "\x1c", "a", "foo", "Bar", "été", "12", "'s", "'", ".", ",", "!?", "<|endoftext|>", "日本", "😀", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    for text in texts + texts[:50]:
        assert own.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_fullest_combination():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 20) for _ in range(rng.randrange(9))]
        space = rng.randrange(40)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= space)
        chosen = best_fit.fullest({n: lengths.count(n) for n in lengths}, space)
        assert sum(chosen) == best and all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_every_token_is_packed_once(spark, tmp_path, odd_docs):
    vocabulary = best_fit.read_vocabulary()
    tokens = Tokenizer.from_str(vocabulary)
    docs = odd_docs.union(written(spark, tmp_path / "more", [(100 + i, "word " * (i % 23), "s", "en", 1, "x") for i in range(300)], odd_docs.schema))
    rows = best_fit.pack_whole(docs, vocabulary, length=32).collect()
    bins, found = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] and 0 < r["length"] <= 32
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["id"] is not None and r["id"] != 3:
            found[r["id"]].append((r["piece"], r["start"], bytes(r["ids"])))
    for places in bins.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 32
    total = sum(r["length"] for r in rows)
    assert len(bins) <= total / 32 * 1.02 + 1
    texts = {i: t or "" for i, t in enumerate(ODD_TEXTS) if i != 3} | {100 + i: "word " * (i % 23) for i in range(300)}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        got = sorted(found[i])
        assert b"".join(p[2] for p in got) == np.array(tokens.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert [p[0] for p in got] == list(range(len(got))) and all(len(p[2]) == 128 for p in got[1:])


def test_no_documents(spark, tmp_path):
    assert best_fit.pack_whole(written(spark, tmp_path, []), best_fit.read_vocabulary()).collect() == []
