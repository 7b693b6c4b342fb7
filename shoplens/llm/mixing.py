"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree, for example domain, language, source.  Each
node's budget is divided among its children by their weights, but no child gets
more than its documents can give in ``max_epochs`` passes.  What one cannot use
goes to its siblings, and only what all siblings together cannot use leaves the
family.

Each leaf is then read in seeded passes (epochs), each in an order of its own:
whole passes while the budget lasts, then the first documents of one more pass.
Where that prefix ends is found from token sums over 4,096 ranges of the order
and the documents of a single range.  The taken copies are then dealt out in the
order of their pass, so that no document stands beside its own copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import WORD, read_documents, stored, text_of

#: Upper bits of the order's hash that number its ranges.
RANGE_BITS = 12

#: The corpus mix: the broad crawl beside the smaller, curated sources, and the
#: languages within each.  Sources of a language have equal weights.
CRAWL_SOURCES = ("src0",)
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
CORPUS_WEIGHTS = {("crawl",): 0.3, ("curated",): 0.7} | {
    (domain, lang): w for domain in ("crawl", "curated") for lang, w in LANGUAGE_WEIGHTS.items()}


def word_count(text: Column) -> Column:
    """Words of a text, the measure of tokens."""
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def _weight(weights: Mapping[tuple[str, ...], float], path: list[str]) -> Column:
    """The node's weight; one that is not listed has weight 1."""
    listed = [x for name, w in weights.items() if len(name) == len(path)
              for x in (F.lit("\x1f".join(name)), F.lit(float(w)))]
    default = F.lit(1.0)
    return F.coalesce(F.create_map(*listed)[F.concat_ws("\x1f", *path)], default) if listed else default


def leaf_budgets(leaves: DataFrame, path: list[str], weights: Mapping[tuple[str, ...], float],
                 total: Column, max_epochs: float) -> DataFrame:
    """``leaves`` (columns ``path`` and ``tokens``) with ``budget``.

    Among siblings sorted by capacity for each unit of weight, the level to
    which all are filled is the largest of (budget - what the earlier ones
    hold) / (weight of the others)."""
    level = leaves.withColumn("budget", total)
    for depth in range(1, len(path) + 1):  # unwanted documents give no room
        level = level.filter(_weight(weights, path[:depth]) > 0)
    for depth in range(1, len(path) + 1):
        parent, node = path[:depth - 1], path[:depth]
        nodes = (level.groupBy(*node).agg((F.sum("tokens") * max_epochs).alias("room"), F.first("budget").alias("given"))
                 .withColumn("weight", _weight(weights, node)))
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        filling = family.orderBy(F.col("room") / F.col("weight"), *node)
        nodes = (nodes
                 .withColumn("held", F.sum("room").over(filling) - F.col("room"))
                 .withColumn("left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
                 .withColumn("height", F.max((F.col("given") - F.col("held")) / F.col("left")).over(family))
                 .select(*node, F.least("room", F.col("weight") * F.col("height")).alias("budget")))
        level = level.drop("budget").join(nodes, node)
    return level


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                size: float = 1.0, max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", epoch_col: str | None = "epoch") -> DataFrame:
    """Documents repeated or left out so that the tokens of the nodes of a tree
    follow ``weights``.

    ``levels`` names the tree's levels from the top with the column that gives a
    document's node; ``weights`` has a weight for each path, compared among
    siblings; unlisted nodes have weight 1.  The whole mix has ``size`` times the tokens
    of ``docs``, or less if the documents cannot give that many.

    Returns the columns of ``docs``, and ``epoch_col`` (0 for a document's first
    copy) unless it is None.  NULL nodes count as one node named "".  Texts
    without words weigh nothing and are taken with the pass they fall into; a leaf
    that has no others gives each of them once.
    Equal rows share their place in the order, so a prefix holds all or none.
    """
    path = [f"level_{i}" for i in range(len(levels))]
    nodes = [F.coalesce(c.cast("string"), F.lit("")).alias(p) for c, p in zip(levels.values(), path)]
    mark = F.xxhash64(id_col, text_col)

    def order(epoch: Column, mark: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, mark)

    rows = stored(docs.select(*nodes, word_count(F.col(text_col)).alias("tokens"), mark.alias("mark")), "tokens")
    leaves = stored(rows.groupBy(*path).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = F.lit(float((leaves.agg(F.sum("tokens")).first()[0] or 0) * size))
    budgets = stored(
        leaf_budgets(leaves, path, weights, total, max_epochs)
        # Without tokens nothing ends the first pass, so it takes all texts of the leaf.
        .withColumn("passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int"))
        .select(*path, "passes", (F.col("budget") - F.col("passes") * F.col("tokens")).alias("rest")), "budgets")
    leaf = Window.partitionBy(*path)
    placed = rows.join(budgets, path).withColumn("place", order(F.col("passes"), F.col("mark"))).withColumn(
        "range", F.shiftright("place", 64 - RANGE_BITS))
    ranges = (placed.groupBy(*path, "range", "rest").agg(F.sum("tokens").alias("tokens"))
              .withColumn("upto", F.sum("tokens").over(leaf.orderBy("range"))))
    last = stored(ranges.filter("upto > rest").groupBy(*path)
                  .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before")), "range").alias("cut"))
                  .select(*path, "cut.*"), "ranges")
    within = (placed.join(last, [*path, "range"])
              .withColumn("upto", F.col("before") + F.sum("tokens").over(leaf.orderBy("place")))
              .filter("upto <= rest").groupBy(*path).agg(F.max("place").alias("place")))
    ends = (budgets.join(last, path, "left").join(within, path, "left")
            .select(*path, "passes", F.coalesce(
                F.col("place"), F.shiftleft(F.col("range").cast("long"), 64 - RANGE_BITS) - 1,
                F.lit((1 << 63) - 1)).alias("end"), (F.col("range") == -(1 << RANGE_BITS - 1)).alias("lowest"),
                F.col("place").isNull().alias("none")))
    ends = stored(ends.select(*path, "passes", F.when(F.col("lowest") & F.col("none"), F.lit(None)).otherwise(
        F.col("end")).alias("end")), "ends")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), *nodes, mark.alias("mark"))
    copies = F.col("passes") + F.coalesce(order(F.col("passes"), F.col("mark")) <= F.col("end"), F.lit(False)).cast("int")
    taken = whole.join(ends, path).withColumn("copies", copies).filter("copies > 0")
    epochs = taken.select("doc", "mark", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    epochs = epochs.withColumn("place", order(F.col("copy"), F.col("mark"))).repartition("place").sortWithinPartitions("copy", "place")
    if epoch_col is None:
        return epochs.select("doc.*")
    return epochs.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != epoch_col], F.col("copy").alias(epoch_col))


def mix_corpus(docs: DataFrame, epoch_col: str | None = "epoch") -> DataFrame:
    """The corpus mix: a quarter more tokens than ``docs`` has, at most two
    passes over any source."""
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")},
                       CORPUS_WEIGHTS, size=1.25, epoch_col=epoch_col)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by domain, language and source to the corpus weights."""
    return mix_corpus(read_documents(spark, folder))
