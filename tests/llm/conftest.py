"""Tables that the tests of corpus operators build. All texts here are made up."""

from __future__ import annotations

import os
import random

import pytest

from tessera.llm.common import share_package

DOCS = "doc_id long, text string, lang string, count long"


@pytest.fixture(autouse=True)
def _workers_import(spark):
    share_package(spark)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def sentence(seed: int, words: int) -> str:
    """Words that other seeds hardly repeat."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = sentence(1, 9000)
    return [None, "", " ", "  two  spaces ", "a<|endoftext|>b </s>", "don't ΣΑΣ İstanbul é é ﬁ", "\x1cfoo\x1dbar ▁ x", "x\ny\n\n z\t", "日本語 text 🙂🙂", long, long, "Repeated row.", "Repeated row."]


@pytest.fixture()
def odd(spark):
    """Documents with odd texts, a null and a repeated key, and a column whose name clashes."""
    texts = odd_texts()
    rows = [(i, t, None, 1) for i, t in enumerate(texts)] + [(None, "no key", "en", 2), (2, " ", None, 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], DOCS)
