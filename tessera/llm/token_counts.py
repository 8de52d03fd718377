"""Token counts of whole texts by a whole-token shortcut.

The vocabulary (a sentencepiece BPE model) writes a space as ``▁`` and holds
no piece with ``▁`` after another character, so no merge crosses the start
of a word and every word can be counted alone. Vocabulary strings that are
shown to encode as exactly one token count as 1 without running the merges;
only the other words are merged, once a worker while they are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

SPACE = "▁"
MEMORY = 500_000
_SPACED = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Tokens of a word that follows one space; learns what it is asked for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separate = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and SPACE not in p[1:]]
        alone = self.model.encode(words, num_threads=1)
        self.whole = {w: 1 for w, ids in zip(words, alone, strict=True) if len(ids) == 1}
        self.whole[""] = len(self.model.encode(f"x {SPACE}x")) - len(self.model.encode("x x"))
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > MEMORY:
            self.clear()
            self.update(self.whole)
        n = self[word] = len(self.model.encode(word))
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text, as the library gives them without added tokens."""
        if not self.separate:
            return len(self.model.encode(text))
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[run[1:]] for run in _SPACED.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=4)
def word_counts(path: str) -> WordCounts:
    """One table a model and worker process, kept between tasks."""
    return WordCounts(path)


def count_tokens(docs: DataFrame, model: str, *, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens. Null and repeated keys
    keep their rows; other columns are ignored. Needs no shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_counts(model)
        for batch in batches:
            batch["n_tokens"] = [table.count(t) for t in batch.pop("text")]
            yield batch

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one context of 4096."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents"), model)
