"""Shared rows: a few documents with every odd shape that the operators have to take."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose() -> str:
    """Made-up text of 200 different words."""
    return " ".join(f"w{i * 7919 % 1000}x{i}" for i in range(200))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from texts; ids count from 1."""

    def make(*texts: str | None, sources: tuple[str | None, ...] = ()):
        rows = [(i + 1, t, "en", sources[i] if i < len(sources) else "src", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make
