"""Packing whole documents into as few sequences as possible: minimum bin slack.

Only documents longer than a sequence are cut.  How pieces fit together depends
on their lengths alone, and there are at most as many lengths as a sequence has
tokens.  So Spark counts the pieces of each length, and the packing is worked out
on these counts: for one sequence after the other, a bitset of reachable sums
finds the fullest combination of the lengths that are left, beside the longest of
them.  A combination is used as often as its pieces last.

Each piece then finds its sequence by its number among the pieces of its length,
and all tasks look theirs up on their own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from shoplens.llm.common import byte_texts, read_documents, small_batches, small_batches_for, stored

SEQUENCE_TOKENS, END_ID = 1024, 2
#: Words whose ids a worker remembers.
REMEMBERED = 1 << 19

_SPACES = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level vocabularies split texts before merging bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary with their ids, which must
    follow the order of its merges."""
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    # Printable characters stand for their own bytes, those from 256 on for the other bytes in turn.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(own)))}
    return {bytes(byte[c] for c in token): i for token, i in ids.items() if all(c in byte for c in token) and token != "<|endoftext|>"}


class ByteTokenizer(dict):
    """Token ids of texts for a byte-level vocabulary, whose tokens may begin
    with a blank but do not reach over one.

    Texts are cut before single blanks.  Each word is tokenised once, with the
    blank before it, and remembered here; words that have not recurred for long
    are forgotten."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.exact = Tokenizer.from_str(vocabulary)
        self.fast = Encoding("bytes", pat_str=_PARTS, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})
        self.earlier: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        # Names of special tokens and rare letters are left to the vocabulary's own rules.
        if "<|" in text or not text.isascii() and max(text) > "ɏ":
            return array("I", self.exact.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.fast.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            stem = word.rstrip(".,;:!?")
            # Closing punctuation after a letter is a token of its own.
            apart = stem != word and "a" <= stem[-1:] <= "z"
            ids = self[stem] + self._ids(word[len(stem):]) if apart else self._ids(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        first, *words = _BETWEEN_WORDS.split(text) if _SPACES.search(text) else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def tokenizer_for(vocabulary: str) -> ByteTokenizer:
    """One for each Python worker, which keeps its words from task to task."""
    return ByteTokenizer(vocabulary)


def fullest(counts: Mapping[int, int], space: int) -> list[int]:
    """Lengths, none used more often than it is counted, with the largest sum
    that is at most ``space``.  Longer ones are preferred.

    Bit s of a bitset tells whether sum s can be reached."""
    fits, reach, steps = (1 << space + 1) - 1, 1, []
    for length in sorted(counts):
        left, times = min(counts[length], space // length), 1
        while left:  # 1, 2, 4, ... copies at once give every number of them
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & fits
            left, times = left - times, times * 2
        if reach >> space & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_bins(counts: Mapping[int, int], space: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often to use each, so that all counted
    pieces are packed."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest({n: c for n, c in left.items() if c and n <= space - longest}, space - longest)]
        left[longest] += 1
        used = {n: chosen.count(n) for n in set(chosen)}
        times = min(left[n] // k for n, k in used.items())
        plan.append((sorted(chosen, reverse=True), times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens: ``id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``ids`` if wanted, and ``part`` and
    ``nth``, a number among the pieces of that length in the partition.

    A longer document has whole pieces behind a first one with the rest."""
    columns = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = tokenizer_for(vocabulary), TaskContext.get().partitionId(), [0] * (length + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, "text", 4 << 20):
            rows = []
            for i, text in enumerate(byte_texts(batch["text"])):
                all_ids = words.encode(text.decode("utf-8", "replace")) + end
                tokens = len(all_ids) // 4
                borders = [0, *range((tokens - 1) % length + 1, tokens + 1, length)]
                for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                    own = all_ids[4 * a:4 * b]
                    rows.append((i, piece, a, b - a, zlib.crc32(own), part, seen[b - a], own)[:7 + ids])
                    seen[b - a] += 1
            doc, *rest = zip(*rows) if rows else [()] * len(columns)
            kinds = [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(doc, pa.int64())), *map(pa.array, rest, kinds)], columns)

    return docs.mapInArrow(cut, f"id {dict(docs.dtypes)['id']}, piece int, start long, length long, ids_crc32 long, part int, nth long"
                                + ", ids binary" * ids)


def pack_whole(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
               length: int = SEQUENCE_TOKENS, end_id: int = END_ID, ids: bool = True) -> DataFrame:
    """One row per piece of a document: ``id``, ``piece``, ``start`` (its
    document's tokens before it), ``length``, ``ids_crc32``, ``ids`` if wanted
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in that
    sequence.

    ``vocabulary`` is the text of a ``tokenizers`` file.  ``end_id`` follows each
    document, so NULL and empty texts are one token.  Repeated rows are packed as
    often as they occur."""
    rows = small_batches_for(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    cut = stored(pieces(rows, vocabulary, length, end_id, ids), "pieces")
    counts = stored(cut.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    # At most as many rows as a sequence has tokens.
    plan = plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    # For each length in a combination: the first number that belongs to it, then
    # its sequences, the length's places in each and where they begin.
    uses, taken, sequence = [], dict.fromkeys(range(1, length + 1), 0), 0
    for chosen, times in plan:
        for n in sorted(set(chosen)):
            uses.append((n << 50 | taken[n], sequence, chosen.count(n), sum(m for m in chosen if m > n)))
            taken[n] += chosen.count(n) * times
        sequence += times
    first, base, each, begin = np.array(sorted(uses) or [(0, 0, 1, 0)], np.int64).T

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["length"].to_numpy()
            number = size << 50 | batch["number"].to_numpy()
            use = np.searchsorted(first, number, side="right") - 1
            at = number - first[use]
            kept = [batch[c] for c in kinds]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(base[use] + at // each[use]), pa.array(begin[use] + at % each[use] * size)],
                                             [*kinds, "sequence_id", "offset"])

    ahead = counts.select("part", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("ahead"))
    numbered = cut.join(ahead, ["part", "length"]).withColumn("number", F.col("ahead") + F.col("nth")).drop("ahead", "nth", "part")
    kinds = {c: kind for c, kind in numbered.dtypes if c != "number"}
    return numbered.mapInArrow(place, ", ".join(f"{c} {kind}" for c, kind in kinds.items()) + ", sequence_id long, offset long")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, by default the byte-level vocabulary in the
    folder that TOKENIZER_DIR names.  It travels with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into sequences of 1024 tokens."""
    packed = pack_whole(read_documents(spark, folder), read_vocabulary(), ids=False)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
