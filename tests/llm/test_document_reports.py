"""The reports on a folder's ``documents``, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import exact_dedup, packing, quality_rules, sharding, simhash, substring_dedup
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_corpus import brute_measures
from tests.llm.test_dedup import brute_fingerprint, components


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up texts: odd ones, copies, near copies and a shared passage."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60))]
    passage = " ".join(rng.choices(words, k=80))
    texts += [f"{rng.choice(words)} {passage}\n{rng.choice(words)}" for _ in range(5)]
    texts += [t and t.replace(" ", "\t ", 3) for t in texts[-20:]] + [texts[20] + " more", "-" * 1000]
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, {i: t or "" for i, t in rows}


def _rows(found) -> list[tuple]:
    return sorted(tuple(r) for r in found.collect())


def test_exact_copies(spark, folder):
    path, texts = folder
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    assert _rows(exact_dedup.find_exact_copies(spark, path)) == sorted(
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items())


def test_near_copies(spark, folder):
    path, texts = folder
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    roots = components(list(texts), [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    least = {root: min(i for i in texts if roots[i] == root) for root in {roots[i] for i in texts}}
    assert _rows(simhash.find_near_copies(spark, path)) == sorted((i, f"{prints[i]:016x}", least[roots[i]]) for i in texts)


def test_quality(spark, folder):
    path, texts = folder
    found = quality_rules.rate_documents(spark, path).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    brute = {i: brute_measures(t) for i, t in texts.items()}
    assert _rows(found) == sorted((i, *b, b[0] < 50 or 100 * b[4] > 50 * b[0]) for i, b in brute.items())


def test_strings_of_400_bytes(spark, folder):
    path, texts = folder
    times = Counter(t[i:i + 400] for t in map(str.encode, texts.values()) for i in range(len(t) - 399))
    expected = []
    for doc, t in ((i, t.encode()) for i, t in texts.items()):
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - 399):
            if times[t[i:i + 400]] > 1:
                gone[i:i + 400] = 1
        left = bytes(c for c, g in zip(t, gone) if not g)
        expected.append((doc, len(t), len(t) - len(left), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    found = substring_dedup.cut_repeated_strings(spark, path)
    assert _rows(found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")) == sorted(expected)


def test_shards(spark, folder):
    path, texts = folder
    found = sharding.shard_documents(spark, path).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items())
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)} and {r.shard for r in found} <= set(range(8))
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_pieces(spark, folder):
    path, texts = folder
    tokenizer = Tokenizer.from_str(packing.read_vocabulary())
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    ends, fill = dict.fromkeys(texts, 0), defaultdict(int)
    found = packing.pack_documents(spark, path).collect()
    for p in sorted(found, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start:ends[p.doc_id]], "<u4").tobytes())
    assert ends == {i: len(x) for i, x in ids.items()}
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert max(fill.values()) <= 2048 and len(fill) == -(-sum(ends.values()) // 2048)
