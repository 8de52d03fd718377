"""Toxicity scores from class-conditional Kneser-Ney language models.

One model is counted on toxic and one on ordinary documents. Each discounts
its word counts, both by the same frequency, and gives the mass to
continuation counts that they share: the number of different words that a
word follows. So a rare expression says little for either class. Every word
has a difference of log-likelihoods; toxic texts are mostly ordinary
text, so a document's evidence is the mean over its most telling hundredth,
and a logistic curve turns it into a score.

Counts are keyed by hashed words in tables of a fixed size. The curve is fit
on labelled documents that the models haven't counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import likely, read, saved, slices

BITS = 20
DISCOUNT = 2.0
FIT_ROWS = 20_000
TELLING = 0.01
THRESHOLD = 0.7
_BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_buckets(text: str) -> np.ndarray:
    """A table row for every word of a text, lower-cased and without punctuation."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_BREAKS).split()
    return np.fromiter(map(crc32, words), np.int64, len(words)) & ((1 << BITS) - 1)


class Models:
    """Log-likelihood of each word in toxic against ordinary text, from its counts."""

    def __init__(self, words: pd.DataFrame):
        """``words``: bucket, n0 and n1 (counts by class), contexts (words it follows)."""
        at = words["bucket"].to_numpy(np.int64)
        shared = np.full(1 << BITS, 0.5)
        shared[at] += words["contexts"].to_numpy(float)
        shared /= shared.sum()
        counts = np.zeros((2, 1 << BITS))
        counts[:, at] = words[["n0", "n1"]].to_numpy(float).T
        totals = np.maximum(counts.sum(axis=1), 1)
        likely = []
        for n, total in zip(counts, totals, strict=True):
            left = np.maximum(n - DISCOUNT * total / totals.min(), 0)
            likely.append((left + (total - left.sum()) * shared) / total)
        self.ratio = np.log(np.maximum(likely[1], 1e-12) / np.maximum(likely[0], 1e-12)).astype(np.float32)

    def evidence(self, text: str) -> float:
        """Mean ratio of the most telling hundredth of the words, of two at least; 0 without words."""
        ratios = self.ratio[word_buckets(text)]
        n = max(2, int(len(ratios) * TELLING))
        return float((np.partition(ratios, -n)[-n:] if len(ratios) > n else ratios).sum(dtype=float) / n)


def count_models(rows: DataFrame) -> Models:
    """Models of the labelled texts in ``rows`` (text, label): counted by Spark, tables of a fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 2000):
            keys = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = word_buckets(text)
                before = np.concatenate([[1 << BITS], words[:-1]])[: len(words)]
                keys.append((before << BITS | words) << 1 | int(label))
            found, n = np.unique(np.concatenate(keys), return_counts=True) if keys else ([], [])
            yield pd.DataFrame({"key": found, "n": n})

    label, key = F.col("key").bitwiseAND(F.lit(1)), F.shiftright("key", 1)
    seen = rows.mapInPandas(count, "key long, n long")
    by_class = [F.sum(F.when(label == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)]
    pairs = seen.groupBy(key.alias("pair")).agg(*by_class)
    word = F.col("pair").bitwiseAND(F.lit((1 << BITS) - 1)).alias("bucket")
    return Models(pairs.groupBy(word).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.count("*").alias("contexts")).toPandas())


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, the two classes weighing the same.

    Without both classes there is nothing to learn, and every score is 0.5.
    """
    if label.min(initial=1) == label.max(initial=0) or not len(label):
        return 0.0, 0.0
    scale = max(float(evidence.std()), 1e-9)
    x = np.stack([evidence / scale, np.ones(len(evidence))])
    weight = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -40, 40)))
        slope = x @ (weight * (label - p)) - 1e-4 * fit
        bend = (x * (weight * p * (1 - p))) @ x.T + 1e-4 * np.eye(2)
        fit = fit + np.linalg.solve(bend, slope)
    return float(fit[0] / scale), float(fit[1])


def _fold(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 3


def toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Column:
    """The score of a row of ``docs`` as an expression on its text; training runs in this call.

    Labels of rows whose crc32(key) mod 3 is 1 are never read. Those with 0
    feed the models, those with 2 the curve (at most FIT_ROWS, chosen by hash). Null texts
    are empty and get the score of no evidence. Labels other than 0 and 1 are
    ignored; a key labelled both ways is toxic; no labels at all give 0.5.
    """
    spark = docs.sparkSession
    usable = labels.filter((_fold(F.col(key)) != 1) & F.col(label).isin(0, 1))
    marked = usable.groupBy(F.col(key).alias("id")).agg(F.max(label).cast("int").alias("label"))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    fold = _fold(F.col("id"))
    counted = marked.filter(fold == 0)
    # Chosen by ids alone, so that only the texts of the sample are shuffled.
    chosen = rows.filter(fold == 2).select("id").join(marked, "id").distinct().orderBy(F.xxhash64("id")).limit(FIT_ROWS)
    chosen = saved(chosen, "toxicity-sample")
    known = likely(rows.filter(fold == 0), counted).join(counted, "id")
    models = spark.sparkContext.broadcast(count_models(known.select("text", "label")))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([models.value.evidence(t) for t in texts], dtype=float)

    sample = likely(rows.filter(fold == 2), chosen).select("id", evidence("text").alias("x")).join(chosen, "id")
    fit = sample.orderBy(F.xxhash64("id"), "x").limit(FIT_ROWS).select("x", "label").toPandas()
    slope, offset = fit_curve(fit["x"].to_numpy(float), fit["label"].to_numpy(int))
    return 1 / (1 + F.exp(-(F.lit(slope) * evidence(F.coalesce(F.col(text), F.lit(""))) + F.lit(offset))))


def score_documents(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(key, held_out, score, predicted) for every row of ``docs``; see :func:`toxicity`."""
    held_out = F.coalesce(_fold(F.col(key)) == 1, F.lit(False))
    scored = docs.select(key, held_out.alias("held_out"), toxicity(docs, labels, key=key, text=text, label=label).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by the labelled ones."""
    return score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
