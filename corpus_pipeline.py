"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written before the next begins, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import read_documents, stored
from shoplens.llm.exact_dedup import drop_exact_copies
from shoplens.llm.mixing import mix_corpus
from shoplens.llm.packing import pack_corpus
from shoplens.llm.quality_rules import keep_good
from shoplens.llm.simhash import drop_near_copies


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and symbol-ridden texts."""
    return keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def drop_variants(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mix_corpus(docs, epoch_col=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return pack_corpus(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_repetitive),
    ("exact copies", drop_copies),
    ("near copies", drop_variants),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
