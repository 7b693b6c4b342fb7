"""The prefix trie of conversations: what a cache of shared beginnings saves.

Every distinct sequence of first turns is a node.  A node is named by the
128-bit combination of its turns' hashes, each hashed with its place, so all
names come from running sums and no conversation is walked turn by turn.

Totals over subtrees come from a centroid decomposition of the edges from nodes
to their parents.  Each component is split at its centroid, the lowest node that
has half of the component's weight below it.  What lies below the centroid is
summed once and added to the nodes on the way from the centroid up to the
component's top.  The parts have at most half of the weight, so the number of
splits a node takes part in is logarithmic, however deep or wide the trie is.
Components too large for a task are split by joins over the whole cluster,
smaller ones within tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored, text_of

#: Turns of a conversation that are ordered and summed in one go.
BLOCK = 4096
#: Weight of the largest component that is split within a task.
LARGEST = 1 << 15


def split_forest(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree sums of the rows of ``values`` over a forest.

    ``parent`` has each node's parent, or -1 for a top; ``weight`` the sum of
    positive node weights in its subtree.  All components are split at once."""
    parent, weight, sums = parent.copy(), weight.copy(), np.zeros_like(values)
    alive = np.arange(len(parent))
    while len(alive):
        top, up = alive_tops(parent, alive), parent[alive]
        heavy = 2 * weight[alive] >= weight[top]  # the way from the top to the centroid
        inner = np.zeros(len(parent), bool)
        inner[up[heavy & (up >= 0)]] = True
        centroid = np.full(len(parent), -1)
        last = heavy & ~inner[alive]
        centroid[top[last]] = alive[last]
        own, way = centroid[top], alive[heavy]
        # Without their links to the centroids, the parts below have tops of their own.
        cut = (up == own) | (alive == own)
        parent[alive[cut]] = -1
        new_top = alive_tops(parent, alive)
        below = np.zeros(len(parent), bool)
        below[alive[cut]] = True
        inside = below[new_top]
        for total, value in zip(sums, values):
            part = np.zeros(len(parent), values.dtype)
            np.add.at(part, own[inside], value[alive[inside]])
            total[way] += part[own[heavy]]
        above = heavy & (alive != own)
        weight[alive[above]] -= weight[own[above]]
        alive = alive[alive != own]
    return sums


def alive_tops(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The top above each of ``nodes``, by doubling the steps taken."""
    up = np.where(parent < 0, np.arange(len(parent)), parent)
    while (up[nodes] != (further := up[up])[nodes]).any():
        up = further
    return up[nodes]


def subtree_sums(nodes: DataFrame, steps: DataFrame, values: Sequence[str], largest: int = LARGEST) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree.

    ``nodes`` has ``node``, ``parent`` (NULL for the root), ``depth``, ``weight``
    (the subtree's sum of positive weights), a path through the node (``path``)
    and ``values``; ``steps`` has every path's nodes: ``path``, ``depth``,
    ``node`` and ``parent``."""
    open_ = nodes.withColumn("part", F.lit(None).cast(nodes.schema["node"].dataType))
    ready, sums = [], []
    while True:
        sizes = open_.groupBy("part").agg(F.max("weight").alias("size"))
        sized = open_.join(sizes, open_["part"].eqNullSafe(sizes["part"])).drop(sizes["part"])
        sized = stored(sized.withColumn("heavy", 2 * F.col("weight") >= F.col("size")), "components")
        ready.append(sized.filter(F.col("size") <= largest).select(nodes.columns + ["part"]))
        large = sized.filter(F.col("size") > largest)
        # One row for each component above the bound.
        centroids = stored(large.filter("heavy").groupBy("part").agg(
            F.max_by(F.struct("node", "depth", "weight"), "depth").alias("c")).select(F.col("part").alias("whole"), "c"), "centroids")
        if centroids.isEmpty():
            break
        # Paths through a centroid, with the node that follows it.
        through = steps.join(centroids, steps["parent"] == F.col("c.node")).select(
            "whole", F.col("path").alias("via"), F.col("node").alias("next"))
        split = (large.join(centroids, large["part"].eqNullSafe(F.col("whole"))).drop("whole")
                 .join(through, F.col("part").eqNullSafe(F.col("whole")) & (F.col("path") == F.col("via")) & (F.col("depth") > F.col("c.depth")), "left")
                 .withColumn("is_centroid", F.col("node") == F.col("c.node")))
        split = stored(split.drop("whole", "via"), "split")
        inside = F.col("is_centroid") | F.col("next").isNotNull()
        totals = split.filter(inside).groupBy(F.col("part").alias("whole")).agg(*[F.sum(v).alias(v) for v in values])
        sums.append(split.filter("heavy").select("node", "part").join(totals, F.col("part").eqNullSafe(F.col("whole"))).select("node", *values))
        smaller = F.when(F.col("heavy"), F.col("weight") - F.col("c.weight")).otherwise(F.col("weight"))
        # The part above keeps its name: NULL, or the node at its top.
        open_ = split.filter("not is_centroid").select(
            *[(smaller if c == "weight" else F.col(c)).alias(c) for c in nodes.columns], F.coalesce("next", "part").alias("part"))
    small = ready[0]
    for more in ready[1:]:
        small = small.union(more)
    # Many small components share a task; their weights bound its size.
    groups = max(1, -(-(small.filter("parent IS NULL OR part = node").agg(F.sum("weight")).first()[0] or 0) // largest))
    columns = ["node", "parent", "part", "weight", *values]

    def split_group(table: pa.Table) -> pa.Table:
        names = [list(zip(*(f.to_pylist() for f in table[c].combine_chunks().flatten()))) for c in ("node", "parent", "part")]
        at = {name: i for i, name in enumerate(names[0])}
        parts = names[2]
        parent = np.array([-1 if (p := at.get(name, -1)) < 0 or parts[p] != parts[i] else p for i, name in enumerate(names[1])], np.int64)
        found = split_forest(parent, table["weight"].to_numpy(), np.array([table[v].to_numpy() for v in values]))
        return pa.table([table["node"], *map(pa.array, found)], ["node", *values])

    schema = f"node {dict(nodes.dtypes)['node']}, " + ", ".join(f"{v} long" for v in values)
    grouped = small.select(*columns).groupBy(F.pmod(F.xxhash64("part"), F.lit(groups)).alias("group"))
    total = grouped.applyInArrow(split_group, schema)
    for more in sums:
        total = total.union(more)
    return total.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 0), ``turns`` (of the conversation), ``hash``
    (two longs) and ``bytes`` of the text for every turn.

    NULL turn numbers come first; equal ones are ordered by role and text, NULL
    counting as empty.  Rows without a conversation id belong to none."""
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), text_of(role_col).alias("role"),
        text_of(text_col).alias("text"), F.coalesce(F.floor(F.col(turn_col) / BLOCK), F.lit(-(1 << 62))).alias("block"))
    within = Window.partitionBy("conv", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = stored(rows.withColumn("nth", F.row_number().over(within) - 1).select(
        "conv", "block", "nth", _hash("role", "text").alias("hash"), F.octet_length("text").cast("long").alias("bytes")), "turns")
    conv = Window.partitionBy("conv")
    blocks = placed.groupBy("conv", "block").agg(F.count("*").alias("n")).select(
        "conv", "block", (F.sum("n").over(conv.orderBy("block")) - F.col("n")).alias("ahead"), F.sum("n").over(conv).alias("turns"))
    return placed.join(blocks, ["conv", "block"]).select(
        "conv", (F.col("ahead") + F.col("nth")).alias("place"), "turns", "hash", "bytes")


def _hash(*columns: str | Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def paths(turns: DataFrame) -> DataFrame:
    """Every node on the way of each conversation: ``path`` (the conversation),
    ``depth``, ``node``, ``parent``, ``length`` (of the path) and ``bytes``.

    ``turns`` has ``conv``, ``place``, ``turns``, ``hash`` and ``bytes``; a row
    with place -1 and hash (0, 0) stands for the root."""
    marked = turns.withColumn("mark", F.when(F.col("place") < 0, F.col("hash")).otherwise(_hash("place", "hash.a", "hash.b"))) \
        .withColumn("block", F.floor(F.col("place") / BLOCK))
    totals = marked.groupBy("conv", "block").agg(F.bit_xor("mark.a").alias("a"), F.bit_xor("mark.b").alias("b"))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = totals.select("conv", "block", *[F.bit_xor(x).over(before).alias(f"ahead_{x}") for x in "ab"]).filter("block > 0")
    so_far = Window.partitionBy("conv", "block").orderBy("place")
    summed = marked.select("*", *[F.bit_xor(f"mark.{x}").over(so_far).alias(f"own_{x}") for x in "ab"])
    node = {x: F.col(f"own_{x}").bitwiseXOR(F.coalesce(f"ahead_{x}", F.lit(0))) for x in "ab"}
    return summed.join(ahead, ["conv", "block"], "left").select(
        F.col("conv").alias("path"), (F.col("place") + 1).alias("depth"), F.struct(*[node[x].alias(x) for x in "ab"]).alias("node"),
        F.when(F.col("place") >= 0, F.struct(*[node[x].bitwiseXOR(F.col(f"mark.{x}")).alias(x) for x in "ab"])).alias("parent"),
        F.col("turns").alias("length"), "bytes")


def prefix_trie(turns: DataFrame, largest: int = LARGEST) -> DataFrame:
    """One row per node of the trie over conversations: ``node``, ``parent``,
    ``conv_id`` (its smallest member), ``depth``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes`` in its subtree.  See :func:`paths` for
    ``turns``.  Without conversations there is no node."""
    steps = stored(paths(turns), "paths")
    nodes = steps.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("path").alias("path"), F.count("*").alias("n_convs"),
        F.first("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")
    sums = subtree_sums(nodes.select("node", "parent", "depth", "path", "weight", "n_leaves", "saved_bytes"), steps,
                        ["n_leaves", "saved_bytes"], largest)
    return nodes.select("node", "parent", F.col("path").alias("conv_id"), "depth", "n_convs", "n_children").join(sums, "node")


def ids_digest(ends: DataFrame, id_col: str = "path") -> DataFrame:
    """``node`` and the SHA-256 of the ids that end there, ascending and joined
    by commas.  Ids are joined in ranges of 4,096 values first; a hash then
    takes one range after the other."""
    from hashlib import sha256

    ranges = ends.groupBy("node", F.floor(F.col(id_col) / BLOCK).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list(id_col)).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in (*batch["node"].flatten(), batch["ids"]))):
                if (a, b) != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(done):
        a, b, ids = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"]),
                                           pa.array(ids, pa.string())], ["node", "sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        digest, "node struct<a: long, b: long>, sha256 string")


#: Conversations in a family, and one more than the most turns taken from its first.
FAMILY, SHARED = 5, 9


def branched(turns: DataFrame) -> DataFrame:
    """Conversations as branches of their families' first ones.

    Every conversation takes the first turns of conversation ``id - id % 5`` and
    goes on with its own after as many; how many is drawn from its id.  Returns
    the columns of :func:`ordered_turns`, with a row at place -1 for each
    conversation."""
    convs = turns.groupBy("conv").agg(F.first("turns").alias("own")).select(
        "conv", "own", (F.col("conv") - F.col("conv") % FAMILY).alias("first"), (F.crc32(F.col("conv").cast("string").cast("binary")) % SHARED).alias("shared"))
    lengths = convs.select(F.col("conv").alias("first"), F.col("own").alias("given"))
    convs = stored(convs.join(lengths, "first", "left").select(
        "conv", "first", "shared", F.least("shared", F.coalesce("given", F.lit(0))).alias("taken"), "own")
        .withColumn("turns", F.col("taken") + F.greatest(F.col("own") - F.col("shared"), F.lit(0))), "branches")
    taken = (turns.filter(F.col("place") < SHARED - 1).withColumnRenamed("conv", "first").drop("turns")
             .join(convs, "first").filter("place < shared").select("conv", "place", "turns", "hash", "bytes"))
    # A long conversation would be one key of this join; its turns are spread by their places.
    spread = convs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("own") / BLOCK))).alias("block"))
    own = (turns.drop("turns").withColumn("block", F.floor(F.col("place") / BLOCK)).join(spread, ["conv", "block"]).filter("place >= shared")
           .select("conv", (F.col("place") - F.col("shared") + F.col("taken")).alias("place"), "turns", "hash", "bytes"))
    zero = F.lit(0).cast("long")
    roots = convs.select("conv", (zero - 1).alias("place"), "turns", F.struct(zero.alias("a"), zero.alias("b")).alias("hash"), zero.alias("bytes"))
    return taken.union(own).union(roots)


def trie_of_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, branched within their families: for
    every node how many conversations share it and what caching it saves."""
    turns = stored(branched(ordered_turns(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))), "branched")
    trie = stored(prefix_trie(turns), "trie")
    ends = paths(turns).filter("depth = length")
    above = trie.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (trie.join(above, "parent", "left").join(ids_digest(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
