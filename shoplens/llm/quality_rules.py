"""Quality rules on the repetition within a text.

Word sequences of several lengths are hashed with a rolling hash, and the
characters inside sequences and lines that occurred before in the same text are
measured.  A text that consists of repetitions to a large part is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read_documents, small_batches_for

#: Largest share of a text's characters inside word sequences that occurred
#: before, by the sequence's length in words.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that occurred before.
MAX_REPEATED_LINES = 0.2
#: Largest number of symbols for each word.
MAX_SYMBOLS = 0.1
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, WINDOW = 50, 3

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "repeated_line_share": "double", "repeated_word_share": "double",
          "base_failed": "boolean", "kept": "boolean"}
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _covered(hits: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in one of the sequences that start where ``hits`` is true."""
    steps = np.zeros(words + 1, np.int64)
    steps[:len(hits)] += hits
    steps[length:length + len(hits)] -= hits
    return np.cumsum(steps[:-1]) > 0


def _occurrences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    twice, again = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def _chars(part: bytes) -> int:
    return len(part.decode("utf-8", "replace"))


def measure(text: bytes) -> tuple:
    """The values of ``FIELDS`` for one UTF-8 text."""
    words = text.split()
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0, 0.0, 0.0, True, False
    chars = _chars(b"".join(words))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    lines = line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            lines += 1
            line_chars += _chars(b"".join(line.split()))
        elif line.strip():
            seen.add(line)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    repeat_words, share = 0, 0.0
    if n >= WINDOW:
        codes = ids
        for k in range(1, WINDOW):  # exact numbers for sequences, not hashes
            codes = np.unique(codes[:-1], return_inverse=True)[1] if len(numbers) > 1 << 20 else codes[:-1]
            codes = codes * len(numbers) + ids[k:]
        twice, again = _occurrences(codes)
        repeat_words = int(_covered(twice, WINDOW, n).sum()) if again.any() else 0
        if again.any():
            lengths = np.fromiter(map(_chars, words), np.int64, n)
            values = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            values ^= values >> np.uint64(29)
            rolling = values
            for length in range(2, min(n, max(MAX_REPEATED)) + 1):
                rolling = rolling[:-1] * _BASE + values[length - 1:]
                if length in MAX_REPEATED:
                    again = _occurrences(rolling)[1]
                    if not again.any():
                        break  # nor can longer sequences repeat
                    part = lengths[_covered(again, length, n)].sum() / chars
                    share = max(share, part / MAX_REPEATED[length])
    failed = n < MIN_WORDS or 100 * repeat_words > 50 * n
    kept = not failed and share <= 1 and line_chars <= MAX_REPEATED_LINES * chars and symbols <= MAX_SYMBOLS * n
    return n, chars, symbols, lines, repeat_words, line_chars / chars, float(share), failed, kept


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure((t or "").encode()) for t in texts], columns=list(FIELDS))


def quality_measures(text: Column) -> Column:
    """A struct of ``FIELDS`` for a text column.

    ``repeated_word_share`` is the worst share of characters in repeated word
    sequences over its limit, so more than 1 rejects.  NULL is an empty text;
    texts without words have zeros and are rejected."""
    fields = ", ".join(f"{k} {v}" for k, v in FIELDS.items())
    return F.pandas_udf(_measures, fields)(text.cast("string"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all columns."""
    return small_batches_for(docs).filter(quality_measures(F.col(text_col))["kept"])


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    rated = small_batches_for(read_documents(spark, folder)).select("doc_id", quality_measures(F.col("text")).alias("rated"))
    return rated.select("doc_id", "rated.*")
