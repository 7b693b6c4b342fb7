"""Phrase mining against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import phrases
from tests.llm.conftest import ODD_TEXTS, written

SCHEMA = "doc_id long, text string, lang string, n string"


def expected(rows, support, best, longest=4):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(v for p, v in f.items() if len(p) == 1)
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in common.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    words = ["New", "York", "été", "of", "of", "the", "THE", "a\x00b", "x", " ", *map(str, range(12))]
    made = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(40))),
             rng.choice(["en", "en", "de", None, "und"]), "clash") for i in range(150)]
    made += [(200 + i, "the hot pair and the rest of it", "en", None) for i in range(40)]
    return made + [(None, t, None, None) for t in ODD_TEXTS] + made[:3]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_collocations(spark, tmp_path, shard_bytes):
    rows = texts(4)
    docs = written(spark, tmp_path, rows, SCHEMA)
    got = phrases.collocations(docs, support=12, best=30, shard_bytes=shard_bytes).collect()
    assert sorted(map(tuple, got)) == expected(rows, 12, 30)


def test_full_filter_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases.Filter.__init__, "__defaults__", (1 << 16,))
    monkeypatch.setattr(phrases, "_BLOCK_BITS", 1 << 10)
    rows = texts(5)
    got = phrases.collocations(written(spark, tmp_path, rows, SCHEMA), support=7, best=500, shard_bytes=900).collect()
    assert sorted(map(tuple, got)) == expected(rows, 7, 500)


def test_no_documents(spark, tmp_path):
    assert phrases.collocations(written(spark, tmp_path, [], SCHEMA)).collect() == []
