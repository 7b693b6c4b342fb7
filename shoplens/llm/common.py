"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import stored

#: White space that separates words: blank, tab, line feed, vertical tab, form
#: feed and carriage return.  ``bytes.split()`` splits on the same six bytes.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def small_batches_for(docs: DataFrame) -> DataFrame:
    """Have Spark hand texts to Python a thousand rows at a time, so that a
    worker holds megabytes of text even where texts are long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def text_of(column: str | Column = "text") -> Column:
    """The text as a string; NULL counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("string")


def on_files(docs: DataFrame) -> DataFrame:
    """``docs`` as a scan of files, whose rows have a lasting place (file and row
    number).  Anything else is written first."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"]).schema
        return docs
    except AnalysisException:
        return stored(docs, "content")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, a scan of files, without the rows at the places (``file`` and
    ``row``) in ``dropped``.

    These are written first: by their size Spark then knows whether to send them to
    the documents or to move both."""
    dropped = stored(dropped, "dropped")
    place = docs.metadataColumn("_metadata")
    return docs.join(dropped, (place["file_path"] == dropped["file"]) & (place["row_index"] == dropped["row"]), "left_anti")


def byte_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; NULL gives ``b""``."""
    for value in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()):
        yield value.as_py() or b""


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that none holds much more than ``max_bytes`` of
    text (a single longer text stays whole)."""
    for batch in batches:
        rows = batch.num_rows
        size = max(1, batch.column(column).nbytes)
        step = max(1, rows * max_bytes // size)
        for start in range(0, rows, step):
            yield batch.slice(start, step)
