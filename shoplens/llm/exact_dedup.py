"""Exact deduplication with a streaming query's keyed state.

Every document is reduced to a SHA-256 digest of its normalised text, its id
and a content locator (file and row number).  A streaming aggregation keeps,
per digest, the smallest id seen, where that document's content lies and how
many copies arrived.  The state lives in RocksDB on the executors' disks, has
no watermark and so never expires, and partial aggregation combines a group's
rows before the shuffle, so a text with millions of copies is no hot spot.

A digest seen more than once is a *hit*: the full texts behind hits are
compared, and texts that differ in spite of equal digests are told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import SPACE, on_files, read_documents, stored, text_of, without_rows
from shoplens.session import run_folder

#: State on disk.  Each shuffle partition has a store of its own, so stores do
#: not reserve disk space ahead.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Most bits of the Bloom filter that keeps texts without copies from being moved
#: (64 MB).  With over some hundred million hits it lets more of them pass.
MOST_FILTER_BITS = 1 << 29


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _bloom_filter_for(items: int) -> dict[str, str]:
    """Have Spark filter the larger side of a join by the ``items`` keys of the
    other before it is shuffled, whatever the sizes of both."""
    size = {"expectedNumItems": items, "maxNumItems": items, "numBits": 10 * items, "maxNumBits": MOST_FILTER_BITS,
            "creationSideThreshold": 1 << 60, "applicationSideScanSizeThreshold": 0, "enabled": "true"}
    return {f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value) for name, value in size.items()}


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one blank."""
    return F.regexp_replace(text_of(text), SPACE, " ")


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    # Never NULL, so that a join needs no test for it, which would hash twice.
    return F.coalesce(F.sha2(text.cast("binary"), 256), F.lit(""))


def _located(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, normalised text and locator of every row.  A frame that is not a
    plain file scan has no locators, so it is written to files first."""
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           place["file_path"].alias("file"), place["row_index"].alias("row"))
        rows.schema
    except AnalysisException:
        kept = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "content")
        return _located(kept, "id", "text")
    return rows.withColumn("text", normalised(F.col("text")))


def update_ledger(spark: SparkSession, arrivals: str, schema, state: str, ledger: str) -> None:
    """Feed the fingerprints that arrived in the folder ``arrivals`` through
    the keyed state and append the changed entries to ``ledger``.

    Running it again with the same ``state`` processes only new files and
    continues from the digests seen before."""
    with _settings(spark, _STATE_CONF):
        changed = (
            spark.readStream.schema(schema).parquet(arrivals)
            .groupBy("digest")
            .agg(F.min("place").alias("keeper"), F.count("*").alias("copies"))
        )

        def append(rows: DataFrame, batch: int) -> None:
            rows.write.mode("overwrite").parquet(f"{ledger}/batch={batch}")

        (changed.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", state).trigger(availableNow=True).start()
         .awaitTermination())


def read_ledger(spark: SparkSession, ledger: str, schema) -> DataFrame:
    """The latest entry of every digest."""
    entry = F.struct("keeper", "copies")
    return (spark.read.schema(schema).option("basePath", ledger).parquet(ledger)
            .groupBy("digest").agg(F.max_by(entry, "batch").alias("entry"))
            .select("digest", "entry.keeper", "entry.copies"))


def _differing_digests(rows: DataFrame, seen: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests shared by different texts: the full texts behind hits compared.

    Only these texts are moved, and copies collapse before they are compared, so a
    large group is not gathered."""
    hits = seen.filter("copies > 1").select("digest")
    with _settings(rows.sparkSession, _bloom_filter_for(max(1, hits.count()))):
        texts = rows.join(hits, "digest").select("text").distinct()
        found = texts.groupBy(digest(F.col("text")).alias("digest")).count().filter("count > 1").select("digest")
        return stored(found, "differing")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find groups of equal texts: one row per input row with ``id``,
    ``digest``, ``file``, ``row``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they match after each run of white space became one
    blank; NULL is an empty text.  The row with the smallest id stays; rows
    without an id come last, and among rows with equal ids the first by file
    and row number stays, so exactly one row of a group is kept.  An empty
    table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    rows = _located(docs, id_col, text_col).withColumn("digest", digest(F.col("text")))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")
    prints = stored(rows.select("digest", place.alias("place")), "fingerprints")
    base = run_folder(spark, "seen")
    arrivals = prints.inputFiles()
    if not arrivals:
        return _answer(prints.withColumn("keeper", F.col("place")).withColumn("copies", F.lit(1).cast("long")))
    update_ledger(spark, arrivals[0].rsplit("/", 1)[0], prints.schema, f"{base}/state", f"{base}/ledger")
    types = dict(prints.dtypes)
    # Written, so that joins with it can split a text with very many copies.
    seen = stored(read_ledger(
        spark, f"{base}/ledger", f"digest {types['digest']}, keeper {types['place']}, copies long, batch int"), "latest")
    differing = _differing_digests(rows, seen, digest)
    answer = prints.join(seen, "digest")
    if differing.isEmpty():
        return _answer(answer)
    mixed = rows.join(differing, "digest").select("digest", place.alias("place"), "text")
    groups = mixed.groupBy("digest", "text").agg(F.min("place").alias("keeper"), F.count("*").alias("copies"))
    apart = mixed.join(groups, ["digest", "text"]).select("digest", "place", "keeper", "copies")
    return _answer(answer.join(differing, "digest", "left_anti").unionByName(apart))


def _answer(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("place.id").alias("id"), "digest", F.col("place.file").alias("file"),
                       F.col("place.row").alias("row"), F.col("keeper.id").alias("keep_id"),
                       F.col("copies").alias("group_size"), (F.col("place") == F.col("keeper")).alias("kept"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns."""
    docs = on_files(docs)
    return without_rows(docs, exact_copies(docs, id_col, text_col).filter("not kept").select("file", "row"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text of ``documents``: every document
    with the id of the one that stays, the number of copies and the digest."""
    return exact_copies(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
