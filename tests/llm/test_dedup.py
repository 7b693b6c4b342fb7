"""Copies, near copies, repeated lines and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, line_dedup, simhash, substring_dedup
from shoplens.operators.components import connected_components
from tests.llm.conftest import written


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: (F.length(t) % 2).cast("string")])
def test_exact_copies(odd_docs, digest):
    """The second digest is the same for many different texts."""
    rows = exact_dedup.exact_copies(odd_docs, digest=digest).collect()
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[normal(r.text)].append(r.doc_id)
    expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids))
                      for ids in groups.values() for i in ids)
    assert sorted((str(r.id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_exact_copies_dropped_once(odd_docs):
    left = exact_dedup.drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [normal(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({normal(r.text) for r in odd_docs.collect()})


def test_exact_copies_continue_from_stored_state(spark, tmp_path):
    """Digests of earlier runs are remembered when more files arrive."""
    place = "digest string, place struct<no_id:boolean,id:long,file:string,row:long>"
    inbox, state, ledger = (str(tmp_path / x) for x in ("in", "state", "ledger"))
    for ids in ([5, 7], [3, 9]):
        spark.createDataFrame([("d", (False, i, "f", i)) for i in ids], place).write.mode("append").parquet(inbox)
        exact_dedup.update_ledger(spark, inbox, spark.read.parquet(inbox).schema, state, ledger)
    schema = "digest string, keeper struct<no_id:boolean,id:long,file:string,row:long>, copies long, batch int"
    entry, = exact_dedup.read_ledger(spark, ledger, schema).collect()
    assert (entry.keeper.id, entry.copies) == (3, 4)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_bit_sliced_links(radius):
    """Dense balls around a few centres, and fingerprints far from all."""
    rng = random.Random(radius)
    marks = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(marks)[:3]:
        marks |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(200)}
    marks = np.array(sorted(marks, key=lambda _: rng.random()), np.uint64)
    buckets = np.arange(len(marks)) // 300
    a, b = simhash.link_buckets(marks, buckets, radius)
    found = components(range(len(marks)), [(int(np.flatnonzero(marks == x)[0]), int(np.flatnonzero(marks == y)[0])) for x, y in zip(a, b)])
    true = [(i, j) for i, j in combinations(range(len(marks)), 2)
            if buckets[i] == buckets[j] and (int(marks[i]) ^ int(marks[j])).bit_count() <= radius]
    assert found == components(range(len(marks)), true)


def test_large_buckets_are_split(spark):
    """Variants of one template: no task gets them all, and no link is lost."""
    rng = random.Random(8)
    centre = rng.getrandbits(62)
    marks = sorted({centre ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 9))) for _ in range(500)}
                   | {rng.getrandbits(62) for _ in range(50)})
    docs = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    dealt = simhash.dealt_buckets(docs, radius=1, largest=100)
    sizes = dealt.groupBy("pair", "part", "chunks").count()
    assert sizes.agg(F.max("count")).first()[0] < 150
    links = simhash.near_links(docs, radius=1, largest=100).collect()
    true = [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 1]
    assert components(marks, [tuple(r) for r in links]) == components(marks, true)


def test_near_copies(spark, odd_docs, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    base = [rng.choices(words, k=120) for _ in range(6)]
    texts = [" ".join(x if rng.random() > 0.01 else "new" for x in rng.choice(base)) for _ in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    roots = components(range(len(rows)), [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    least = defaultdict(list)
    for i, r in enumerate(rows):
        least[roots[i]].append(r.doc_id)
    expected = sorted((str(r.doc_id), prints[i], min(x for x in least[roots[i]] if x is not None)) for i, r in enumerate(rows))
    found = simhash.near_copies(docs).collect()
    assert sorted((str(r.id), r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(x for x in v if x is not None) for v in least.values())


def test_connected_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(50)]
    star = [(1000, 1001 + i) for i in range(100)]
    links = chain + star + [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)] + [(7, 7)]
    expected = components({x for l in links for x in l}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != r}


@pytest.mark.parametrize("unit", ["line", "paragraph"])
@pytest.mark.parametrize("run_words", [1, 6])
def test_repeated_lines(spark, odd_docs, tmp_path, unit, run_words):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["Aa", "b", "é", "dd"], k=rng.randint(1, 4))) for _ in range(25)]
    texts = [rng.choice(["\n", "\n\n"]).join(rng.choices(lines, k=8)) for _ in range(20)]
    docs = odd_docs.filter("doc_id is not null").select("doc_id", "text").distinct().union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    seen, expected, left = {}, set(), {}
    for doc, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        parts, at = re.split(r"(\n)" if unit == "line" else r"(\n[ \t\r]*\n)", text), 0
        run = []
        for n, part in enumerate([*parts, "", "\0"]):  # the last one ends the last run
            key = " ".join(part.lower().split())
            if n % 2 == 0 and key:
                if key in seen:
                    run.append((n, (doc, at, len(part), *seen[key]), len(key.split())))
                else:
                    if sum(words for _, _, words in run) >= run_words:
                        expected.update(row for _, row, _ in run)
                        for gone, _, _ in run:
                            parts[gone] = ""
                    run = []
                if part != "\0":
                    seen.setdefault(key, (doc, at))
            at += len(part)
        left[doc] = "".join(parts)
    found = line_dedup.repeated_units(docs, unit=unit, run_words=run_words)
    assert {tuple(r) for r in found.collect()} == expected and expected
    assert {r.doc_id: r.text or "" for r in line_dedup.remove_units(docs, found).collect()} == left


def test_passages_go_and_common_lines_stay(spark, tmp_path):
    """Of 300 documents, a third holds a passage of 50 words or more that stands
    in others too, in long lines or short ones.  All hold common short lines."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def lines(count, size):
        return [" ".join(rng.choices(words, k=size)) for _ in range(count)]

    common = ["Read more", "All rights reserved", *lines(6, 5)]
    passages = [lines(4, 15) for _ in range(8)] + [lines(14, 4) for _ in range(8)]
    texts, shared, seen = [], set(), set()
    for i in range(300):
        parts = lines(4, 12) + rng.sample(common, 3)
        rng.shuffle(parts)
        if i % 3 == 0:
            which = rng.randrange(len(passages))
            parts[2:2] = passages[which]
            shared.update([i] if which in seen else [])
            seen.add(which)
        texts.append((i, "\n".join(parts)))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    cut = defaultdict(int)
    for r in line_dedup.find_repeated_lines(spark, str(tmp_path)).collect():
        cut[r.doc_id] += r.length
    assert all(cut[i] > 300 for i in shared) and len(shared) > 70
    assert sum(i in cut for i in range(300) if i not in shared) == 0


def test_passages_within_lines(spark, tmp_path):
    """A passage of five sentences stands in the middle of other lines.  Its first
    sentence follows on from theirs; the other four, 48 words, repeat."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def sentences(count):
        return " ".join(" ".join(rng.choices(words, k=12)) + rng.choice(".!?") for _ in range(count))

    passage = sentences(5)
    rest = passage[re.search(r"[.!?] ", passage).end():]
    texts = [f"{sentences(2)}\n{sentences(1)} {words[i]} {passage if i % 2 else sentences(5)} and {sentences(2)}" for i in range(10)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = defaultdict(list)
    for r in sorted(line_dedup.find_repeated_lines(spark, str(tmp_path)).collect()):
        assert r.first_doc_id == 1
        found[r.doc_id].append(texts[r.doc_id][r.start:r.start + r.length])
    assert {i: " ".join(parts) for i, parts in found.items()} == {i: rest for i in (3, 5, 7, 9)}


def test_short_sentences_join_the_next():
    text = "No. Not. One two three. Then five more words follow! Yes.\nSo. "
    found = [text[start:start + length] for start, length, *_ in line_dedup.units(text, "sentence")]
    assert found == ["No. Not. One two three.", "Then five more words follow!", "Yes.", "So. "]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh", "éa"])
def test_repeated_strings(spark, odd_docs, tmp_path, alphabet):
    """Short strings over a small alphabet, so that matches begin and end everywhere."""
    rng, length = random.Random(4), 12
    pool = ["".join(rng.choices(alphabet, k=40)) for _ in range(8)]
    texts = []
    for _ in range(60):
        a, b = sorted(rng.choices(range(41), k=2))
        texts.append("".join(rng.choices(alphabet, k=rng.randint(0, 30))) + rng.choice(pool)[a:b] + "".join(rng.choices(alphabet, k=5)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts + ["a" * 70])], "doc_id long, text string"))
    rows = [(str(r.doc_id), (r.text or "").encode()) for r in docs.collect()]
    times = defaultdict(int)
    for _, t in rows:
        for i in range(len(t) - length + 1):
            times[t[i:i + length]] += 1
    expected = []
    for doc, t in rows:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc, len(t), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    found = substring_dedup.remove_repeated_strings(docs, length=length, covers=(4, 10, 12)).collect()
    assert sorted((str(r.id), r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found) == sorted(expected)


def test_stretches_of_one_byte(spark):
    """Rules of dashes and padding of any length repeat themselves and each other."""
    texts = ["-" * 400, "-" * 401, "=" * 800, "_" * 1200, "." * 100_000, "one" + "#" * 800, "two" + "#" * 400 + " end", "*" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = substring_dedup.remove_repeated_strings(docs).collect()
    assert [bytes(r.kept) for r in sorted(found)] == [b"", b"", b"", b"", b"", b"one", b"two end", b"*" * 400]


def test_empty_tables(spark, tmp_path):
    docs = written(spark, tmp_path, [])
    assert exact_dedup.exact_copies(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0
    assert simhash.near_copies(docs).count() == 0
    assert line_dedup.repeated_units(docs).count() == 0
    assert substring_dedup.remove_repeated_strings(docs).count() == 0
