"""Mining phrases whose words belong together, in every language.

A phrase counts when it occurs often enough in its language.  Counting every run
of words over the whole corpus would move more data than the corpus holds, so it
is mined shard by shard (SON): a phrase that is frequent overall reaches, in some
shard, the share of the support that falls on a shard.  Each shard is mined
completely at that lower support, growing phrases word by word from frequent
shorter ones.  What any shard finds frequent is united, and these candidates are
counted exactly over all texts.

Shards pass on 64-bit hashes, which become a bit filter; a collision only adds a
candidate.  Final counts go by the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import byte_texts, read_documents, small_batches, small_batches_for, stored

SUPPORT, LONGEST, BEST = 30, 4, 2000
#: Bytes of text that a task mines at a time.
SHARD_BYTES = 64 << 20
#: Bits of the candidates' filter: for each candidate, and at most.
BITS_EACH, MOST_BITS = 16, 1 << 30
_BLOCK_BITS = 1 << 16

#: Ends of pieces become a byte that no text has.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PIECES = _LOWER.translate(bytes.maketrans(b".,;:!?\n\v\f\r", b"\xff" * 10))


class Shard:
    """The words of some texts as numbers, by language; 0 stands between pieces."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__)
        self.numbers[b"\xff"] = 0
        self.found: dict[str, list[np.ndarray]] = defaultdict(list)
        self.bytes = 0

    def add(self, lang: str, text: bytes) -> None:
        text, at, self.bytes = text.translate(_PIECES), 0, self.bytes + len(text)
        while at < len(text):
            end = text.find(b"\xff", at + (1 << 20)) + 1 or len(text)
            words = (text[at:end] + b"\xff").replace(b"\xff", b" \xff ").split()
            self.found[lang].append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            at = end

    def langs(self) -> Iterator[tuple[str, np.ndarray]]:
        for lang in list(self.found):
            yield lang, np.concatenate(self.found.pop(lang))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))[self._order()]

    def words(self) -> np.ndarray:
        return np.array(list(self.numbers), object)[self._order()]

    def _order(self) -> np.ndarray:
        return np.argsort(np.fromiter(self.numbers.values(), np.int64, len(self.numbers)))


def phrase_hash(words: np.ndarray, hashes: np.ndarray, starts: np.ndarray, length: int, lang: str) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at ``starts``."""
    total = np.full(len(starts), xxhash.xxh64_intdigest(lang), np.uint64)
    for k in range(length):
        total = (total ^ hashes[words[starts + k]]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def repeated(words: np.ndarray, longest: int, support: int,
             allowed: Callable[[np.ndarray, int], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where every phrase with at least ``support`` occurrences
    begins first, and its count.

    ``allowed`` picks the starts worth counting.  A phrase is counted only if
    the shorter ones in it were found."""
    names = words  # of the phrase that begins at each place; 0 for none
    open_ = words > 0
    for length in range(1, longest + 1):
        if length > 1:
            open_ = np.zeros(len(words), bool)
            last = max(0, len(words) - length + 1)
            open_[:last] = (names[:last] > 0) & (names[1:last + 1] > 0) & (words[length - 1:] > 0)[:last]
        longer, named, firsts, counts = np.zeros(len(words), np.int32), 0, [], []
        slices = 1 + (np.count_nonzero(open_) >> 19)  # sorted one after the other to save memory
        for one in range(slices):
            at = np.flatnonzero(open_ & (words % slices == one)).astype(np.int32)
            at = at[allowed(at, length)]
            keys = names[at].astype(np.int64) << 32 | words[at + length - 1]
            order = np.argsort(keys, kind="stable").astype(np.int32)
            keys = keys[order]
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            times = np.diff(np.append(begins, len(keys)))
            kept = times >= support
            firsts.append(at[order[begins[kept]]])
            counts.append(times[kept])
            name = np.where(kept, np.cumsum(kept) + named, 0)
            longer[at[order]] = np.repeat(name.astype(np.int32), times)
            named += int(kept.sum())
        names = longer
        yield length, np.concatenate(firsts), np.concatenate(counts)


def shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Shard]:
    """The rows of a task in shards of at least ``size`` bytes, but for the last.
    With ``size`` 0, each run of rows of one language is a shard."""
    shard, last = Shard(), None
    for batch in small_batches(batches, "text", 4 << 20):
        for lang, text in zip(batch["lang"].to_pylist(), byte_texts(batch["text"])):
            if shard.bytes > size > 0 or size == 0 and lang != last:
                yield shard
                shard, last = Shard(), lang
            shard.add(lang, text)
    yield shard


class Filter:
    """A set of hashes as bits, two for each; it may hold others too."""

    def __init__(self, hashes: DataFrame, most_bits: int = MOST_BITS):
        wanted = BITS_EACH * max(1, hashes.count())
        self.size = min(most_bits, max(_BLOCK_BITS, 1 << (wanted - 1).bit_length()))
        self.bits = np.zeros(self.size // 8, np.uint8)
        at = F.explode(F.array(*[F.pmod(F.shiftright("hash", s), F.lit(self.size)) for s in (0, 32)]))
        blocks = hashes.select(at.alias("bit")).groupBy(F.floor(F.col("bit") / _BLOCK_BITS).alias("block"))

        def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            own = np.zeros(_BLOCK_BITS, bool)
            own[table["bit"].to_numpy() % _BLOCK_BITS] = True
            return pa.table({"block": [key[0].as_py()], "bits": [np.packbits(own).tobytes()]})

        # As many bytes as the filter has, however many hashes there are.
        for row in blocks.applyInArrow(fill, "block long, bits binary").toLocalIterator():
            self.bits[row["block"] * _BLOCK_BITS // 8:][:_BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for shift in (0, 32):
            bit = (hashes.view(np.int64) >> shift) & (self.size - 1)
            found &= (self.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def _mined(docs: DataFrame, lengths: range, support: int, shard_bytes: int, known: Filter | None) -> DataFrame:
    """``hash`` and ``n`` of the phrases of ``lengths`` found ``support`` times
    in a shard.  Shorter ones must be in ``known``."""

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            hashes = shard.hashes()
            for lang, words in shard.langs():
                def allowed(starts: np.ndarray, length: int) -> np.ndarray:
                    if length in lengths:
                        return np.ones(len(starts), bool)
                    return known.holds(phrase_hash(words, hashes, starts, length, lang))

                for length, first, n in repeated(words, lengths[-1], support, allowed):
                    if length in lengths:
                        yield pa.RecordBatch.from_arrays([pa.array(phrase_hash(words, hashes, first, length, lang).view(np.int64)), pa.array(n)], ["hash", "n"])

    return docs.mapInArrow(mine, "hash long, n long")


def _counted(docs: DataFrame, longest: int, shard_bytes: int, known: Filter) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases in ``known``, in parts to be
    summed; the phrase "" counts all words."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            hashes, names = shard.hashes(), shard.words()
            for lang, words in shard.langs():
                yield rows(lang, [b""], [np.count_nonzero(words)])
                for length, first, n in repeated(words, longest, 1, lambda s, k: known.holds(phrase_hash(words, hashes, s, k, lang))):
                    for at in range(0, len(first), 1 << 16):
                        parts = [names[words[first[at:at + (1 << 16)] + k]] for k in range(length)]
                        yield rows(lang, map(b" ".join, zip(*parts)), n[at:at + (1 << 16)])

    def rows(lang: str, phrases: Iterable[bytes], n: Sequence[int]) -> pa.RecordBatch:
        phrases = pa.array(list(phrases), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return docs.mapInArrow(tally, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", support: int = SUPPORT,
                     longest: int = LONGEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang``, ``phrase`` (words joined by blanks) and ``n`` of every phrase of
    at most ``longest`` words that occurs at least ``support`` times in its
    language; the phrase "" has the number of all words.

    ASCII letters are lower-cased.  Phrases do not cross ``.,;:!?`` or line
    breaks.  A NULL language is ``und``, a NULL text has no words."""
    docs = small_batches_for(docs).select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, support // 2)
    if size <= parts * shard_bytes:
        # One shard for each task and language, and few enough of them that a frequent
        # phrase occurs more than once in one.  In all others it was missed once at most.
        local, missed, steps, mined_bytes = -(-support // parts), parts * (-(-support // parts) - 1), [range(1, longest + 1)], 0
        mined = docs.repartition(parts).sortWithinPartitions("lang")
    else:
        # A shard's share of the support is below one: everything it has counts.
        # Pairs come first, so that longer phrases are built from frequent ones.
        local, missed, mined_bytes, mined = 1, 0, shard_bytes // 2, docs
        steps = [r for r in (range(1, min(longest, 2) + 1), range(3, longest + 1)) if r]
    known, candidates = None, None
    for lengths in steps:
        new = _mined(mined, lengths, local, mined_bytes, known).groupBy("hash").agg(
            F.sum(F.col("n") - local + 1).alias("n")).filter(F.col("n") + missed >= support).select("hash")
        candidates = stored(new if candidates is None else new.union(candidates), "candidates")
        known = Filter(candidates)
    return _counted(mined, longest, mined_bytes, known).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= support) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", support: int = SUPPORT,
                 longest: int = LONGEST, best: int = BEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``best`` phrases of two words or more of each language.

    A phrase's score is 2,000,000 * a / (l + r), rounded down, where a, l and r
    count the phrase and its parts before and after a cut; the cut with the
    lowest score counts (of equal ones the first).  Phrases that mostly, in 80 %
    of cases, stand in one longer phrase are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``."""
    counts = stored(frequent_phrases(docs, lang_col, text_col, support, longest, shard_bytes), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    part = {x: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(x)) for x, name in (("l", "first"), ("r", "rest"))}
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.join(part["l"], ["lang", "first"]).join(part["r"], ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " "))))
    within = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    decimal = "decimal(20, 0)"
    kept = scored.join(within, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast(decimal) * 100 < F.col("a").cast(decimal) * 80))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # Most phrases of a language drop out in parts of it, before its best are ranked.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = kept.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    total = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_documents(spark, folder))
