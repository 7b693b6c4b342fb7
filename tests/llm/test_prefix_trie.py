"""The prefix trie against a walk over all prefixes.  All turns are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from shoplens.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(rows):
    """Every node by brute force over the rebuilt conversations."""
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        shared = zlib.crc32(str(c).encode()) % 9
        path = own.get(c - c % 5, [])[:shared] + turns[shared:]
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
        ends[tuple(path)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, convs in members.items())


def found(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.trie_of_conversations(spark, str(tmp_path)).collect())


def conversations(seed, convs=40, deep=0):
    """Few different turns, so that beginnings are shared; repeated rows, equal
    and missing turn numbers, and one long conversation."""
    rng = random.Random(seed)
    rows = [(c, None if rng.random() < .05 else t // rng.choice([1, 1, 1, 2]), rng.choice(["user", None, ""]), rng.choice(["a", "é", None, "a" * 9, ""]), "x")
            for c in rng.sample(range(90), convs) for t in range(rng.randrange(1, 12))]
    rows += [(15, t, "user", str(t % 3), None) for t in range(deep)]
    return rows + rows[:5] + [(None, 1, "user", "of no conversation", None)]


def test_small_trie(spark, tmp_path):
    rows = conversations(1)
    assert found(spark, tmp_path, rows) == expected(rows)


def test_components_split_over_the_cluster_and_long_conversations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 7)
    rows = conversations(2, deep=60)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    turns = trie.branched(trie.ordered_turns(spark.read.parquet(str(tmp_path / "conversations.parquet"))))
    got = trie.prefix_trie(turns, largest=20).select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert sorted(map(tuple, got)) == [(r[0], r[1], *r[3:7]) for r in expected(rows)]


def test_no_conversations(spark, tmp_path):
    assert found(spark, tmp_path, []) == []


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_split_forest(shape):
    import numpy as np

    n = 300
    rng = np.random.default_rng(3)
    parent = {"chain": np.arange(n) - 1, "star": np.where(np.arange(n) == 0, -1, 0),
              "random": np.array([-1 if i % 50 == 0 else rng.integers(i // 50 * 50, i) for i in range(n)])}[shape]
    own, values = rng.integers(1, 5, n), rng.integers(0, 9, (2, n))
    weight, sums = own.copy(), values.copy()
    for i in range(n - 1, -1, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            sums[:, parent[i]] += sums[:, i]
    assert (trie.split_forest(parent, weight, values) == sums).all()
