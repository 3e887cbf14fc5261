"""Helpers for operators over texts and vectors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark: SparkSession):
    """Builds a documents table from texts; ids count from 0."""

    def build(texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
