"""Packing documents into fixed windows of token ids: concatenate and cut.

Documents are tokenised once and written in place.  A prefix sum within each
partition gives a document's offset there, and a second one over the partitions'
token totals turns it into an offset in the whole corpus.  Every document then
knows where the fixed windows cut it, so all tasks cut on their own and no token
is shuffled.  A document crossing a border gives one record for each side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from shoplens.llm.common import byte_texts, read_documents, small_batches, small_batches_for
from shoplens.session import run_folder

SEQUENCE_TOKENS, END_ID = 2048, 1
#: Words whose ids a worker remembers.
REMEMBERED = 1 << 19
#: New words tokenised in one call.
TOGETHER = 4096
#: Bytes of text whose words are looked up together.
TEXT_TOGETHER = 1 << 20


def _flags(**kinds: bytes) -> bytes:
    """For each byte, a sum of 1 (``space``), 2 (``letter``), 4 (``digit``), 8
    (``symbol``) and 16 (``accented``), for the kinds that name it."""
    bits = {"space": 1, "letter": 2, "digit": 4, "symbol": 8, "accented": 16}
    return bytes(sum(bits[kind] for kind, members in kinds.items() if byte in members) for byte in range(256))


_SPACES, _DIGITS = b" \t\n\v\f\r", b"0123456789"
_LOWER, _UPPER = bytes(range(97, 123)), bytes(range(65, 91))
_SYMBOLS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII, but no apostrophe, which begins "'s"
#: Last bytes of U+00C0 to U+00FF that are letters; the first byte is 0xC3.
_ACCENTED = bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7})
#: A word ends between two bytes if the flags of the first in ``_BEFORE`` and of
#: the second in ``_AFTER`` have a bit in common.
_BEFORE = _flags(space=_SPACES, letter=_LOWER + _UPPER, digit=_DIGITS, symbol=_SYMBOLS, accented=_ACCENTED)
_AFTER = _flags(space=bytes(set(range(256)) - set(_SPACES)), letter=_DIGITS + _SYMBOLS, digit=_LOWER + _UPPER + _DIGITS + _SYMBOLS,
                symbol=_LOWER + _UPPER + _DIGITS, accented=_DIGITS + _SYMBOLS)
_BEFORE_SPACED = _flags(space=_SPACES)
#: Lower-case words of Latin, Greek and Cyrillic letters alone.
_LETTERS = re.compile("[a-zß-öø-ȳα-ωа-џ]+")
#: What a token that ends a word ends with.
_WORD_END = "</w>"


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the white space after it, and the
    number of each text's first word.  Words end at white space and where ASCII
    letters, digits and symbols meet."""
    lower, before = [], []
    for text in texts:
        named = b"<|" in text  # names of special tokens are read as they stand
        lower.append(text if named else text.lower())
        before.append(text.translate(_BEFORE_SPACED if named else _BEFORE))
    data = b" ".join([*lower, b""])  # a space, whose flag is 1, follows each text
    first = np.frombuffer(b"\1".join([*before, b""]), np.uint8)
    cuts = np.flatnonzero(first[:-1] & np.frombuffer(data.translate(_AFTER), np.uint8)[1:]) + 1
    accented = np.flatnonzero(first[cuts - 1] == 16)
    cuts = np.delete(cuts, accented[np.frombuffer(data, np.uint8)[cuts[accented] - 2] != 0xC3])
    begins = np.concatenate(([0], cuts))
    starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    offsets = np.append(begins, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(begins, starts)


class WordTokenizer:
    """Token ids of texts for a lower-case vocabulary of words: its tokens cross
    neither white space nor the border of letters and punctuation.

    Each word is tokenised once and remembered, as words recur; words that have
    not recurred for long are forgotten.  Arrow finds the distinct words of many
    texts, so only these are looked up one by one.  New words are tokenised as
    one text, and their ids told apart by position.  Words of letters alone need
    no search for borders within them, and their ids are told apart by the last
    token of each."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text; their words are looked up together."""
        if not texts:
            return []
        words, firsts = split_words(texts)
        distinct = words.dictionary_encode()
        ids = self._ids_of(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()).take(distinct.indices)
        _, ends, data = ids.buffers()
        at = np.frombuffer(ends, np.int32)[[*firsts.tolist(), len(words)]].tolist()
        data = memoryview(data) if data else b""
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        words, known, earlier = list(map(bytes.strip, words)), self.known, self.earlier
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = {words[i] for i in missing}
        known.update([(w, earlier[w]) for w in new if w in earlier])
        new = [w for w in new if w not in known]
        for at in range(0, len(new), TOGETHER):
            self._learn(new[at:at + TOGETHER])
        for i in missing:
            found[i] = known[words[i]]
        if len(known) > REMEMBERED:
            self.known, self.earlier = {}, known
        return pa.array(found, pa.binary())

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        forms = self.normal.normalize_str(" ".join(texts)).split(" ")
        plain = [(w, form) for w, form in zip(words, forms) if _LETTERS.fullmatch(form)]
        if plain:
            found, = self.letters.encode_batch_fast([" ".join([form for _, form in plain])], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(plain):
                self._remember([w for w, _ in plain], ids, [0, *cuts.tolist()])
        rest = [(w, text) for w, text in zip(words, texts) if w not in self.known]
        if rest:
            found = self.tokenizer.encode(" ".join([text for _, text in rest]), add_special_tokens=False)
            begins = np.cumsum([0, *(len(text) + 1 for _, text in rest)])
            cuts = np.searchsorted([start for start, _ in found.offsets], begins)
            self._remember([w for w, _ in rest], np.array(found.ids, "<u4"), cuts.tolist())

    def _remember(self, words: list[bytes], ids: np.ndarray, cuts: list[int]) -> None:
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))


@lru_cache(1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which remembers words from task to task."""
    return WordTokenizer(vocabulary)


def tokenise(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Ids of every document in its partition's order: ``part``, ``place`` and
    ``before`` (the tokens ahead of it in the partition), ``tokens`` and
    ``ids``.  ``docs`` has ``id`` and ``text``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, place, before = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, "text", 4 << 20):
            ids = [x + end for some in small_batches([batch], "text", TEXT_TOGETHER) for x in words.encode_all(list(byte_texts(some["text"])))]
            tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            upto = np.cumsum(tokens) + before
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(place + np.arange(len(ids))),
                 pa.array(upto - tokens), pa.array(tokens), pa.array(ids, pa.binary())],
                ["id", "part", "place", "before", "tokens", "ids"])
            place, before = place + len(ids), int(upto[-1]) if len(ids) else before

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(encode, f"id {kind}, part int, place long, before long, tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: ``id``, ``start`` (its document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    ``vocabulary`` is the text of a ``tokenizers`` file.  ``end_id`` follows each
    document, so NULL and empty texts are one token.  All sequences are full but
    the last.  Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "tokens")
    rows = tokenise(small_batches_for(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), vocabulary, end_id)
    rows.write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    totals = written.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    # One row for each partition of the input.
    ahead = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("ahead"))
    placed = written.join(F.broadcast(ahead), "part").select("id", (F.col("ahead") + F.col("before")).alias("at"), "tokens", "ids")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids"):
            at, tokens = batch["at"].to_numpy(), batch["tokens"].to_numpy()
            pieces = (at + tokens - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + number
            begin = np.maximum(at[doc], sequence * length)
            end = np.minimum(at[doc] + tokens[doc], (sequence + 1) * length)
            ids, start = [memoryview(x.as_buffer()) for x in batch["ids"]], begin - at[doc]
            parts = [bytes(ids[d][4 * a:4 * b]) for d, a, b in zip(doc.tolist(), start.tolist(), (end - at[doc]).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc)), pa.array(start), pa.array(end - begin), pa.array(parts, pa.binary()),
                 pa.array(tokens[doc]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, f"id {dict(placed.dtypes)['id']}, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, by default the word vocabulary in the
    folder that TOKENIZER_DIR names.  It is read once here and travels with the
    tasks, so executors need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_corpus(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2048 tokens, with the checksum of
    their ids."""
    return pack(docs, read_vocabulary(vocabulary_path)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_corpus(read_documents(spark, folder))
