"""Removal of sentences, lines or paragraphs that repeat across documents.

Each unit is normalised and reduced to a 128-bit digest.  Digests are grouped
over the whole corpus; the occurrence that ranks first (smallest document id,
then smallest offset) stays and later ones are removed.  Short lines that many
authors write are no copies by themselves, so a later occurrence goes only as part
of a run of consecutive repeated units that is long enough together.  A passage
copied into the middle of a line repeats no whole line; its sentences do.  Removed
units are reported with their offsets in the original text, so that a removal can
be traced and undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import byte_texts, read_documents, small_batches, small_batches_for, stored

#: Words that a run of repeated units needs to be removed.
RUN_WORDS = 20

#: A shorter sentence is one unit with the next in its line: many texts hold the
#: same one or two words.
SENTENCE_WORDS = 5

#: What ends a unit.  Lines end sentences too.
BREAKS = {"sentence": re.compile(r"\n|(?<=[.!?])[ \t\r]+"), "line": re.compile(r"\n"), "paragraph": re.compile(r"\n[ \t\r]*\n")}


def units(text: str, unit: str = "line") -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Start and length in characters, number, words up to its start and its end
    and digest of each unit with a word.  Case and the amount of white space do not
    count."""
    start, number, before = 0, 0, 0
    ends = [m.span() for m in BREAKS[unit].finditer(text)] + [(len(text), len(text))]
    for end, following in ends:
        words = text[start:end].lower().split()
        if len(words) < SENTENCE_WORDS and end < len(text) and "\n" not in text[end:following]:
            continue
        if words:
            number, before = number + 1, before + len(words)
            yield start, end - start, number, before - len(words), before, hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
        start = following


def repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   unit: str = "line", run_words: int = RUN_WORDS) -> DataFrame:
    """One row for each unit to remove: ``id``, ``start`` and ``length`` in
    characters of the original text, and ``first_id`` and ``first_start`` of the
    occurrence that stays.

    Every unit with a word is looked up.  Repeats are removed where consecutive
    ones have at least ``run_words`` words together; 1 removes all of them.

    NULL and empty texts have no units.  Rows with equal ids count as one
    document: a unit at the same offset in both is the same occurrence.  Rows
    without an id rank last.
    """
    rows = small_batches_for(docs).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).cast("string").alias("text"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [(i, *u) for i, text in enumerate(byte_texts(batch["text"]))
                     for u in units(text.decode("utf-8", "replace"), unit)]
            at, *numbers, digest = zip(*found) if found else [()] * 7
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["mark"].take(rows), *[pa.array(n, pa.int64()) for n in numbers], pa.array(digest, pa.binary())],
                ["id", "mark", "start", "length", "number", "before", "upto", "digest"])

    kind = dict(rows.dtypes)["id"]
    found = stored(rows.mapInArrow(split, f"id {kind}, mark long, start long, length long, number long, before long, upto long, digest binary"), "units")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "start")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).filter("times > 1")
    repeats = found.join(first, "digest").filter(place != F.col("first"))
    # In a run of consecutive units, numbers grow as fast as ranks.
    text = Window.partitionBy("id", "mark")
    run = Window.partitionBy("id", "mark", "run")
    return (repeats.withColumn("run", F.col("number") - F.dense_rank().over(text.orderBy("number")))
            .withColumn("words", F.max("upto").over(run) - F.min("before").over(run)).filter(F.col("words") >= run_words)
            .select("id", "start", "length", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start")))


def remove_units(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of ``removed`` (from :func:`repeated_units`) cut
    out of the texts; the line breaks or blanks around them stay."""
    spans = removed.groupBy(F.col("id").alias(id_col)).agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("_spans"))
    text = F.col(f"_doc.{text_col}")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("_spans", lambda s: s["start"] + s["length"]))
    begins = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.length(text).cast("long")))
    parts = F.transform(F.arrays_zip(ends.alias("a"), begins.alias("b")),
                        lambda p: F.substring(text, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")))
    cut = F.when(F.col("_spans").isNull(), text).otherwise(F.array_join(parts, ""))
    whole = docs.select(F.col(id_col), F.struct(*docs.columns).alias("_doc")).join(spans, id_col, "left")
    return whole.select(*[(cut if c == text_col else F.col("_doc")[c]).alias(c) for c in docs.columns])


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, whole or in part, that stand in an earlier document or earlier in
    their own, in runs of 20 words or more: where each sentence of them is and
    where it occurred first."""
    found = repeated_units(read_documents(spark, folder), unit="sentence")
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.col("first_id").alias("first_doc_id"), "first_start")
