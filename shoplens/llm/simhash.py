"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has a bit set when more than half of the text's hashed word
shingles have it set.  Two texts are near copies when their fingerprints
differ in few bits.

Candidates.  The 64 bits are cut into ``radius + 2`` blocks.  Fingerprints at
most ``radius`` bits apart agree in at least two blocks, so comparing only
those that share some pair of blocks finds every link.  Many variants of one
template can share a pair of blocks; such a bucket is cut into chunks, and each
two chunks are compared in a task of their own.

Comparison.  Within such a bucket the fingerprints are stored as vertical bit
planes: one 64-bit word holds the same bit of 64 fingerprints.  A fingerprint
is compared with 64 others at a time by adding the differing bits into
carry-save counters, one word per binary digit, and a block is abandoned once
all its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import byte_texts, on_files, read_documents, small_batches_for, stored, without_rows
from shoplens.operators.components import connected_components

_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Pairs of a fingerprint and a word of 64 others that are compared at a time.
CHUNK = 1 << 17
#: Fingerprints that one task holds and compares with each other, about.
LARGEST = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a text: ASCII letters lower-cased, shingles of
    ``shingle_words`` words hashed with XXH64 (seed 42).  A shorter text is one
    shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    votes, count = np.zeros(64, np.int64), len(words) - span
    for at in range(0, count, 1 << 16):
        to = min(count, at + (1 << 16))
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:to].tolist(), ends[at + span:to + span].tolist())], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    rows = small_batches_for(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t, shingle_words) for t in byte_texts(batch["text"])),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(mark, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def _masks(radius: int) -> list[int]:
    """Bit masks of all pairs of blocks."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 of them to a word."""
    bits = np.zeros((-(-len(marks) // 64) * 64, 64), np.uint8)
    bits[:len(marks)] = np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(marks: np.ndarray, planes: np.ndarray, rows: np.ndarray, words: np.ndarray,
           lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, other row) at most ``radius`` bits apart, for each row
    against the fingerprints of a word that ``lanes`` selects.

    The counters start so that a carry leaves the top one exactly when a
    distance passes the radius."""
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(len(rows), _ONES if start >> k & 1 else 0, np.uint64) for k in range(digits)]
    for bit in range(64):
        own = -(marks[rows] >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
        carry = (planes[bit][words] ^ own.view(np.uint64)) & lanes
        for k in range(digits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        lanes = lanes & ~carry
        if bit % 8 == 7:
            alive = lanes != 0
            if not alive.all():
                rows, words, lanes = rows[alive], words[alive], lanes[alive]
                counters = [c[alive] for c in counters]
    found = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(found)
    return rows[at], words[at] * 64 + lane


def merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a label is the group's first row."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels = up


def link_buckets(marks: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints at most ``radius`` bits apart within
    each bucket (equal, adjacent values of ``buckets``): one for each
    fingerprint but the first of its group, not one for each pair."""
    count = len(marks)
    last = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, count)
    ends = last[np.searchsorted(last, np.arange(count), side="right")]
    planes, labels = bit_planes(marks), np.arange(count)
    first_word = np.arange(1, count + 1) // 64
    spans = np.where(ends > np.arange(count) + 1, (ends - 1) // 64 - first_word + 1, 0)
    total = np.concatenate(([0], np.cumsum(spans)))
    at = 0
    while at < count:
        to = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK, side="right")) - 1)
        rows = np.repeat(np.arange(at, to), spans[at:to])
        words = first_word[rows] + np.arange(len(rows)) - (total[rows] - total[at])
        if len(rows):
            # Words whose fingerprints all are in the row's group already add nothing.
            padded = np.append(labels, np.full(-count % 64, labels[-1])).reshape(-1, 64)
            low, high = padded.min(1), padded.max(1)
            open_ = (low[words] != labels[rows]) | (high[words] != labels[rows])
            rows, words = rows[open_], words[open_]
            begin = np.clip(rows + 1 - words * 64, 0, 63).astype(np.uint64)
            over = np.clip(words * 64 + 64 - ends[rows], 0, 63).astype(np.uint64)
            lanes = (_ONES << begin) & (_ONES >> over)
            labels = merge(labels, *within(marks, planes, rows, words, lanes, radius))
        at = to
    moved = np.flatnonzero(labels != np.arange(count))
    return marks[moved], marks[labels[moved]]


def dealt_buckets(marks: DataFrame, radius: int = 4, largest: int = LARGEST) -> DataFrame:
    """The fingerprints of each bucket (``pair``, ``part``, ``chunks``) together
    and in one partition.

    A bucket of more than ``largest`` fingerprints is cut into chunks of half
    that size.  Each two chunks make a bucket, so any two fingerprints still meet."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m).cast("long")).alias("part")) for i, m in enumerate(_masks(radius))]))
    rows = marks.select("fingerprint", keys.alias("key")).select("key.pair", "key.part", "fingerprint")
    large = stored(rows.groupBy("pair", "part").count().filter(F.col("count") > largest)
                   .select("pair", "part", F.ceil(F.col("count") / (largest // 2)).alias("n")), "large")
    tasks = large.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0]
    bucket = ["pair", "part", "chunks"]
    if not tasks:
        whole = rows.select("pair", "part", F.lit(0).cast("long").alias("chunks"), "fingerprint")
        return whole.repartition("pair", "part").sortWithinPartitions(*bucket)
    split = rows.join(large, ["pair", "part"], "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), "n"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda c: c != F.col("own"))
    chunks = F.transform(others, lambda c: F.least(c, "own") * F.col("n") + F.greatest(c, "own"))
    # With a number given, Spark does not merge partitions that are small but take long.
    partitions = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")) + tasks
    return (split.select("pair", "part", F.explode(F.coalesce(chunks, F.array(F.lit(0).cast("long")))).alias("chunks"), "fingerprint")
            .repartition(partitions, *bucket).sortWithinPartitions(*bucket))


def near_links(marks: DataFrame, radius: int = 4, largest: int = LARGEST) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints that connect all
    those at most ``radius`` bits apart.  ``marks`` has the distinct column
    ``fingerprint``."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            bucket = np.cumsum(np.append(0, (rows[:3, 1:] != rows[:3, :-1]).any(0)))
            a, b = link_buckets(np.ascontiguousarray(rows[3]).view(np.uint64), bucket, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            tail = (new[:3] == new[:3, -1:]).all(0)
            if tail.all() and held and (held[-1][:3, -1] == new[:3, 0]).all():
                held.append(new)  # a bucket may span many batches
                continue
            cut = len(tail) - int(tail.sum())
            yield links(np.concatenate([*held, new[:, :cut]], axis=1)) if cut or held else links(new[:, :0])
            held = [new[:, cut:]]
        if held:
            yield links(np.concatenate(held, axis=1))

    return dealt_buckets(marks, radius, largest).mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group near copies: ``id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id reachable over links between fingerprints
    at most ``radius`` bits apart.

    NULL and empty texts have fingerprint 0 and are linked like others.  Rows
    with equal fingerprints share one entry in the search, so exact copies add
    no work.  A group in which no row has an id has a NULL ``component_id``.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies and all its columns:
    the row with the smallest id.  Rows without an id come last, and among rows
    with equal ids the first by file and row number stays."""
    docs = on_files(docs)
    file = docs.metadataColumn("_metadata")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                     file["file_path"].alias("file"), file["row_index"].alias("row"))
    groups = near_copies(docs.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text", shingle_words, radius)
    return without_rows(docs, groups.filter(F.col("id") != F.col("component_id")).select("id.file", "id.row"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies(read_documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
