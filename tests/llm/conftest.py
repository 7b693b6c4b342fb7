"""Fixtures for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the package from the checkout too.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

ODD_TEXTS = [None, "", "  \n\t ", "a", "one two", "one  two", "one\ttwo ", "one two", "été  x", "x " * 30000,
             "same line here\nsame line here\nother", "café café café café", "One TWO three four five", "one two three four five"]


@pytest.fixture
def odd_docs(spark, tmp_path):
    """Texts with nulls, repeats and a very long one; a NULL id, a repeated
    row, and columns named like those the operators use themselves."""
    rows = [(i, t, "src", "en", i, "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "a", None, None, None, None), (None, "a", "src", None, 1, None), (None, None, None, None, None, None)]
    return written(spark, tmp_path, rows, "doc_id long, text string, source string, lang string, n_chars long, id string")


def written(spark, tmp_path, rows, schema="doc_id long, text string"):
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)
