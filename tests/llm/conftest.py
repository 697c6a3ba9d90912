from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests: null, empty, blank, wordless, repeated, very long, in several scripts, with clashing column names."""
    long_text = " ".join(f"w{i * 7919 % 5003}" for i in range(60_000))
    texts = [None, "", "  \n", "!?", "one", "Ein Satz über Äpfel, 漢字 und 😀 don't", "one", long_text, long_text + " end", "x" * 5000, None]
    rows = [(None if i == 10 else i, t, "a", "b", 1, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, spans string, n_links int, _key string")
