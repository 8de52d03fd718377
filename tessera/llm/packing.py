"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents of one length are interchangeable, and there are at most as many
lengths as a sequence has tokens, however many documents there are. So the
matching works on runs: lengths with counts, and open gaps with counts, both
in order of size. In each sweep the longest documents left go to the smallest
gap that holds them (its successor); when more documents than gaps compete,
the lowest ranks win and the rest go on to the next gap; then the gaps shrink
and the sweep repeats. The runs become documents again by rank: Spark ranks
the documents of each length and every document looks up the place of its rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import lots, read, saved
from tessera.llm.tokens import encoder

END_ID = 1
BUCKET_ROWS = 50_000


def cut_pieces(docs: DataFrame, tokenizer: str, *, size: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): whole texts as ids, cut only where longer than ``size``.

    A null text is empty and has the end id alone. Null and repeated keys stay.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in lots(batches):
            rows = []
            for key, ids in zip(batch["key"], known.encode(batch["text"].tolist()), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((key, n, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])
        known.forget()

    # The key travels as text, so that large whole numbers stay exact beside nulls.
    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cut = rows.mapInPandas(pieces, "key string, piece int, start long, length long, ids_crc32 long")
    return cut.withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)


def plan_places(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Places for runs of equal lengths: (length, rank, sequence, offset, n).

    The n documents of a length from ``rank`` on go to the n sequences from
    ``sequence`` on, each at ``offset``. Work and result depend on the number
    of lengths, at most ``size``, and not on the number of documents.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # by gap size: (first sequence, number of sequences)
    places, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left // (size // length))
                leave(size, opened, n)
                opened += n
                continue
            gap = gaps[at]
            first, free = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            n = min(left, free)
            places.append((length, rank, first, size - gap, n))
            leave(gap - length, first, n)
            leave(gap, first + n, free - n)
            rank, left = rank + n, left - n
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "offset", "n"], dtype="int64")


def ranked(pieces: DataFrame, by: list[str]) -> DataFrame:
    """``pieces`` with a rank from 0 within each length; no length has to fit one task."""
    buckets = pieces.count() // BUCKET_ROWS + 1
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    sizes = rows.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*by)) - 1
    return rows.withColumn("within", within).join(bases, ["length", "bucket"]).withColumn("rank", F.col("base") + F.col("within")).drop("bucket", "within", "base")


def pack(pieces: DataFrame, *, size: int = 4096, by: list[str]) -> DataFrame:
    """``pieces`` with the sequence they go to and their offset in it.

    ``pieces`` has a ``length`` of 1 to ``size`` and is read more than once;
    ``by`` names the columns that tell its rows apart. No rows: no sequences.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_places(counts, size).sort_values(["length", "rank"])
    starts = [plan[c].to_numpy() for c in ("length", "rank", "sequence", "offset")]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, sequence, offset = starts
        wide = np.int64(1) << 44
        at = np.searchsorted(lengths * wide + ranks, length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - ranks[at], "offset": offset[at]})

    placed = ranked(pieces, by).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents as pieces of training sequences of 4096 tokens, as few as best fit finds."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(cut_pieces(docs, tokenizer), "pieces")
    return pack(pieces, by=["doc_id", "piece", "ids_crc32"])


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed_documents(spark, read(spark, folder, "documents"))
