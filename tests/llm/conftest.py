"""Helpers for tests of the text operators."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, an empty text, repeats and a long text, and a column name that operators use."""
    rows = [(1, "The cat sat on the mat, and the dog lay by the door.", 7), (2, None, 1), (3, "", None), (4, "   \n\t ", 2),
            (5, "same words here", 3), (6, "same words here", 3), (6, "same words here", 3), (None, "no number", 4),
            (7, "Ärger über “Öl” — 12,5 %  <|endoftext|> ½ \U0001f600", 5), (8, "word " * 9000 + "end.", 6)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int")
