"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed when it lies in a string of ``length`` bytes (400) that also
starts somewhere else.  Comparing all suffixes of a corpus would move many times
its size, so the work is done block by block over a sample of positions.

*Cover sample.*  A suffix's first 400 bytes contain many shorter strings; the
one with the smallest hash is its cover sample.  Equal 400-byte strings have the
same cover sample at the same distance, as positions of a difference cover have,
but neighbouring suffixes share theirs, so one in about 140 positions is sampled.

*Buckets.*  Neighbouring suffixes with one cover sample form a run, and runs with
equal samples a bucket.  Suffixes of different buckets differ.  A bucket with a
single run is done: nothing in it repeats.

*Long ties.*  A run carries a rank, a hash of all its bytes.  Runs of equal rank
tie in full: all their suffixes repeat, however long the common text is, without
comparing any of it.  Only buckets with runs of different ranks remain.  One run
of each rank goes on to the next, finer cover, where runs are shorter.  At last
a run holds one suffix, or several equal ones where a single byte repeats; its
rank is then the hash of their string alone, so runs of any size tie.

Runs meet by hash joins and sums that combine before the shuffle, so a passage
that a third of all documents share does not land in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import byte_texts, read_documents, small_batches_for, stored, text_of

LENGTH = 400
#: Texts hashed at a time, in bytes: the work arrays then fit a CPU's cache.
BLOCK = 1 << 18
_MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _bytes_to_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _power(base: int, exponent: int) -> np.uint64:
    return np.uint64(pow(base, exponent, 1 << 64))


def string_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on, built from
    the hashes of strings half as long."""
    base = 0x9E3779B97F4A7C15 + 2 * seed
    part, size = _bytes_to_values(seed)[data], 1
    whole, done = None, 0
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                count = len(data) - done - size + 1
                whole = whole[:count] * _power(base, size) + part[done:done + count]
            done += size
        if 2 * size > length:
            break
        count = len(part) - size
        part, size = part[:count] * _power(base, size) + part[size:], 2 * size
    whole = (whole ^ (whole >> np.uint64(32))) * _MIX
    return whole ^ (whole >> np.uint64(29))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:len(values) - size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _repeated_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Start and length of each stretch of values that occur more than once."""
    _, where, times = np.unique(hashes, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (times[where] > 1).astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))


def runs(texts: list[bytes], cover: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text number, first suffix, number of suffixes, bucket and rank of each
    run, for cover samples of ``cover`` bytes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(texts) or len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    short = string_hashes(data, cover, 1)
    samples = sliding_least(short, length - cover + 1)
    whole = string_hashes(data, length, 2)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    change = np.flatnonzero(samples[1:] != samples[:-1]) + 1
    firsts = np.unique(np.concatenate((starts[sizes >= length], change)))
    text = np.searchsorted(ends, firsts, side="right")
    last = np.minimum(np.append(firsts[1:], len(samples)), ends[text] - length + 1)
    inside = last > firsts
    firsts, last, text = firsts[inside], last[inside], text[inside]
    # A run of at most ``length`` suffixes is known by its first and last ones.
    pieces = -(-(last - firsts) // length)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(firsts, pieces) + number * length
    text, last = np.repeat(text, pieces), np.minimum(np.repeat(last, pieces), begin + length)
    count = last - begin
    rank = whole[begin] if cover == length else (
        (whole[begin] * np.uint64(3) + whole[last - 1]) * _MIX + count.astype(np.uint64))
    bucket = samples[begin]
    # Where a cover sample comes again within its run, the text is periodic and
    # the run may repeat itself.  Such stretches are listed twice, as ties.
    again = np.flatnonzero((short[:len(samples) - 1] == samples[:-1]) & (samples[1:] == samples[:-1]))
    more = [(r, *span) for r in np.unique(np.searchsorted(begin, again, side="right") - 1).tolist() if r >= 0
            for span in _repeated_stretches(whole[begin[r]:last[r]]) for _ in range(2)]
    if more:
        run, first, size = np.array(more).T
        text, count = np.append(text, text[run]), np.append(count, size)
        bucket = np.append(bucket, bucket[run] ^ _MIX)
        rank = np.append(rank, whole[begin[run] + first])
        begin = np.append(begin, begin[run] + first)
    return text, begin - starts[text], count, bucket, rank


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.fromiter(map(len, byte_texts(batch["text"])), np.int64, batch.num_rows)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)


def _find_runs(parts: DataFrame, cover: int, length: int) -> DataFrame:
    """All runs of ``parts``: texts known by ``id``, ``mark`` and the offset
    ``base`` in their document."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            text, start, count, bucket, rank = runs(list(byte_texts(block["text"])), cover, length)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [*[block[c].take(rows) for c in ("id", "mark", "base")], pa.array(start), pa.array(count),
                 pa.array(bucket.view(np.int64)), pa.array(rank.view(np.int64))],
                ["id", "mark", "base", "start", "count", "bucket", "rank"])

    kind = dict(parts.dtypes)["id"]
    return parts.mapInArrow(find, f"id {kind}, mark long, base long, start long, count long, bucket long, rank long")


def _same_part(left: DataFrame, right: DataFrame, keys: list[str]):
    on = F.lit(True)
    for k in keys:
        on &= left[k].eqNullSafe(right[k])
    return on


def repeated_spans(docs: DataFrame, length: int = LENGTH, covers: tuple[int, ...] = (128, 368, 400)) -> DataFrame:
    """Spans of bytes (``start``, ``end``) that lie in repeated strings, for
    ``docs`` with ``id``, ``mark`` (a hash of the text) and ``text``; they may
    overlap.  ``covers`` are the sample lengths of successive, finer passes; the
    last is ``length``."""
    parts = docs.select("id", "mark", F.lit(0).cast("long").alias("base"), F.col("text").cast("binary").alias("text"))
    keys, spans = ["id", "mark", "base"], None
    for cover in covers:
        found = stored(_find_runs(parts, cover, length), "runs")
        shared = found.groupBy("bucket").count().filter("count > 1").select("bucket")
        close = stored(found.join(shared, "bucket"), "shared")
        ranks = close.groupBy("bucket", "rank").agg(
            F.count("*").alias("times"), F.min(F.struct(F.col("id").isNull().alias("no_id"), *keys, "start", "count")).alias("one"))
        tied = close.join(ranks.filter("times > 1").select("bucket", "rank"), ["bucket", "rank"])
        more = tied.select("id", "mark", (F.col("base") + F.col("start")).alias("start"),
                           (F.col("base") + F.col("start") + F.col("count") + length - 1).alias("end"))
        spans = more if spans is None else spans.unionByName(more)
        if cover == length:
            break
        # Buckets in which a run has no equal: one run of each rank is looked at more closely.
        mixed = ranks.groupBy("bucket").agg(F.count("*").alias("n"), F.min("times").alias("least")).filter("n > 1 and least = 1")
        wanted = (ranks.join(mixed, "bucket").select("one.*").groupBy(*keys)
                  .agg(F.collect_list(F.struct("start", "count")).alias("runs")))
        piece = F.explode("runs").alias("run")
        parts = stored(
            parts.join(wanted, _same_part(parts, wanted, keys)).select(*[parts[k] for k in keys], "text", piece)
            .select("id", "mark", (F.col("base") + F.col("run.start")).alias("base"),
                    F.substring("text", (F.col("run.start") + 1).cast("int"),
                                (F.col("run.count") + length - 1).cast("int")).alias("text")), "parts")
    return spans


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH, covers: tuple[int, ...] = (128, 368, 400)) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``spans`` (the maximal removed
    runs as ``start`` and ``end`` byte offsets) and ``kept``, the remaining bytes.

    All copies of a repeated string are removed, also those within one document.
    ``kept`` is binary, since a string may begin inside a character.  NULL and
    texts shorter than ``length`` are kept whole.  Repeated rows are copies of
    each other like any others.
    """
    rows = small_batches_for(docs).select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = repeated_spans(rows, length, covers).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = dict(rows.dtypes)["id"]
    span_type = "array<struct<start:long,end:long>>"

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = pa.array([_merged(x) for x in batch["spans"].to_pylist()], batch["spans"].type)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["mark"], merged], ["id", "mark", "spans"])

    cut = spans.mapInArrow(merge, f"id {kind}, mark long, spans {span_type}")
    joined = rows.join(cut, _same_part(rows, cut, ["id", "mark"]), "left").select(
        rows["id"], F.col("text").cast("binary").alias("bytes"), F.coalesce("spans", F.array().cast(span_type)).alias("spans"))
    size = F.length("bytes").cast("long")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(size))
    kept = F.aggregate(F.arrays_zip(begins.alias("a"), ends.alias("b")), F.lit(b""), lambda done, gap: F.concat(
        done, F.substring("bytes", (gap["a"] + 1).cast("int"), (gap["b"] - gap["a"]).cast("int"))))
    return joined.select("id", size.alias("n_bytes"), "spans",
                         F.when(F.size("spans") == 0, F.col("bytes")).otherwise(kept).alias("kept"))


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur
    more than once among all documents: figures, and the remaining text itself.

    Where a removed string began or ended inside a character, the text has a
    replacement character; the checksum is that of the bytes."""
    cut = remove_repeated_strings(read_documents(spark, folder))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.length("kept").cast("long").alias("n_kept"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
