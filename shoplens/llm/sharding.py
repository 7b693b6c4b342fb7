"""Balanced shards by histogram sort.

Rows are put in order of a key.  Where one part must end and the next begin is
found by counting: every round adds up the exact bytes and rows below evenly
spaced key probes, and narrows each border to the cell between two probes that
holds it, until the cell is lighter than the tolerance.  Only these sums reach
the driver, a fixed number for each border.  With the borders known, the rows
move once.

Each shard consists of several parts, so a shard's slots are numbered by many
tasks.  Where one key holds more rows than fit the tolerance, the search goes on
within it along a hash of the row, so that a repeated key cannot swell a shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read_documents, stored, text_of

#: Key bits that a round resolves: in the first round and in the others.
FIRST_BITS, MORE_BITS = 12, 6
#: Bytes that a part should hold, and the most parts that shards are cut into: the
#: driver looks for one border for each.
PART_BYTES, MOST_PARTS = 256 << 20, 256
_LEAST = -(1 << 63)


@dataclass
class _Border:
    """The first (key, tie) of a part, and the bytes and rows below it."""

    key: int
    tie: int
    size: int
    rows: int


def _cell(shift: int) -> list[Column]:
    """A row's cell: by the key's upper bits, and once ``shift`` is below 0 by
    the whole key and the tie's upper bits."""
    if shift >= 0:
        return [F.shiftright("key", shift).alias("upper"), F.lit(0).cast("long").alias("lower")]
    return [F.col("key").alias("upper"), F.shiftright("tie", 64 + shift).alias("lower")]


def find_borders(rows: DataFrame, parts: int, tolerance: float) -> list[_Border]:
    """Borders that cut ``rows`` (``key``, ``tie`` and ``size``) into ``parts``
    ranges of near equal size."""
    low, high, total, count = rows.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).first()
    if not count:
        return []
    targets = {n: (total * n / parts, 0, 0) for n in range(1, parts)}  # size sought, size and rows below its cell
    shift = max(0, (int(high) - int(low)).bit_length() - FIRST_BITS)
    before, cells, found = None, {n: None for n in targets}, {}
    while targets:
        held = rows.select(*_cell(shift), "size", "key", "tie")
        if before is not None:
            wanted = sorted({cells[n] for n in targets})
            listed = rows.sparkSession.range(1).select(F.inline(F.array(*[
                F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in wanted])))
            a, b = _cell(before)
            # One row for each border still sought.
            held = held.join(F.broadcast(listed), (a == F.col("a")) & (b == F.col("b")))
        else:
            held = held.select("*", F.lit(0).alias("a"), F.lit(0).alias("b"))
        sums: dict = {}
        for r in held.groupBy("a", "b", "upper", "lower").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
            sums.setdefault((r.a, r.b) if before is not None else None, []).append((r.upper, r.lower, r.size, r.rows))
        for n, (goal, size, below) in list(targets.items()):
            for upper, lower, more, some in sorted(sums[cells[n]]):
                if size + more >= goal:
                    break
                size, below = size + more, below + some
            targets[n], cells[n] = (goal, size, below), (upper, lower)
            if more <= tolerance * total / parts or shift == -64:
                if goal - size > more / 2:  # the cell's far end is nearer
                    size, below, lower, upper = size + more, below + some, lower + (shift < 0), upper + (shift >= 0)
                key, tie = (upper << shift, _LEAST) if shift >= 0 else (upper, lower << (64 + shift))
                found[n] = _Border(key, tie, size, below)
                del targets[n]
        before, shift = shift, max(0, shift - MORE_BITS) if shift > 0 else max(-64, min(shift, 0) - MORE_BITS)
    return [found[n] for n in sorted(found)]


def _part(borders: list[_Border], first: int = 0) -> Column:
    """The number of borders at or below a row, by binary search."""
    if not borders:
        return F.lit(first)
    mid = len(borders) // 2
    at = borders[mid]
    if at.key >= 1 << 63:  # above every key
        return _part(borders[:mid], first)
    below = F.col("key") < at.key
    if at.tie > _LEAST:
        below |= (F.col("key") == at.key) & (F.lit(at.tie >= 1 << 63) | (F.col("tie") < min(at.tie, (1 << 63) - 1)))
    return F.when(below, _part(borders[:mid], first)).otherwise(_part(borders[mid + 1:], first + mid + 1))


def _parts_for(shard_bytes: float, shards: int) -> int:
    """How many parts to cut each shard into."""
    return max(1, min(math.ceil(shard_bytes / PART_BYTES), MOST_PARTS // shards))


def shard_by_size(rows: DataFrame, key_col: str, size_col: str, shards: int = 8,
                  parts_per_shard: int | None = None, tolerance: float = 0.001) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from
    0 within each shard), in key order, shards having near equal sums of the
    size column.

    The key is a ``long``; rows without one come first.  Equal rows may fall on
    either side of a border only together, other rows with equal keys are told
    apart by a hash.  An empty table gives no rows.  A shard is off its share by
    at most ``tolerance`` of a part, or by half the largest row.  Columns named
    ``shard`` or ``slot`` are replaced.

    Each shard is sorted in ``parts_per_shard`` tasks, by default as many as its
    size asks for (``PART_BYTES``, ``MOST_PARTS``).
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*names).alias("row"), F.coalesce(F.col(key_col), F.lit(_LEAST)).alias("key"),
                        F.xxhash64(*names).alias("tie"), F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"))
    keys = stored(keyed.select("key", "tie", "size"), "keys")
    each = parts_per_shard or _parts_for((keys.agg(F.sum("size")).first()[0] or 0) / shards, shards)
    borders = find_borders(keys, shards * each, tolerance)
    starts = [0, *[b.rows for b in borders]]
    skipped = [start - starts[n // each * each] for n, start in enumerate(starts)]
    dealt = keyed.withColumn("part", _part(borders).cast("int")).repartition(shards * each, "part")
    number = F.row_number().over(Window.partitionBy("part").orderBy("key", "tie"))
    offset = F.element_at(F.array(*[F.lit(x).cast("long") for x in skipped]), F.col("part") + 1)
    return dealt.select("row.*", F.floor(F.col("part") / each).cast("int").alias("shard"),
                        (offset + number - 1).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of near equal bytes, in id order:
    shard and slot of each, with its size and the checksum of its text."""
    text = text_of("text").cast("binary")
    rows = read_documents(spark, folder).select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_size(rows, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
