"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def docs(spark):
    def make(texts, first=0):
        rows = [(first + i, t, "made up", 7) for i, t in enumerate(texts)]
        # n_tokens and slot clash with names of result columns
        return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, slot int")
    return make
