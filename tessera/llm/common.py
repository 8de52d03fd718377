"""What the corpus operators share: saved tables, workers' imports, word hashes."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
BATCH_ROWS = 1000
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder; Python workers can import this library afterwards."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import the library where it runs from a source folder, and send them texts in smaller batches.

    On a cluster the package comes with ``--py-files`` or an install. Spark's
    own batches of 10,000 rows suit numbers; whole texts take too much memory then.
    """
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(batch)) <= BATCH_ROWS:
        spark.conf.set(batch, BATCH_ROWS)
    env = spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([PACKAGE_ROOT, *filter(None, paths)])


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared work folder that no other run uses."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Cuts the lineage like a checkpoint, in a columnar form that survives the
    loss of executors.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks, and Arrow and the C library would keep
    what the largest step needed while other steps run in the same executor.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows in smaller tables, so that results of few texts are held at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)
        give_back()


def lots(batches: Iterator[pd.DataFrame], column: str = "text", size: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """The same rows in tables of ``size`` characters or a little more, for steps that cost less on many texts at once."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += int(batch[column].str.len().sum())
        if n >= size:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
            give_back()
    if held:
        yield pd.concat(held, ignore_index=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, from two differently seeded checksums."""
    low = np.fromiter(map(crc32, words), np.uint64, len(words))
    high = np.fromiter(map(crc32, words, repeat(0x9E3779B9)), np.uint64, len(words))
    length = np.fromiter(map(len, words), np.uint64, len(words))
    return mix(low | (high + length * np.uint64(0x85EBCA6B)) << np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)


def bitmap(hashes: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """2**bits flags (2 MB by default, whatever the input) set by the low bits of a long column.

    A first filter before an exact join; see :func:`flagged`.
    """
    at = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    word = F.shiftright(at, 5).alias("word")
    bit = F.expr(f"shiftleft(1L, cast({column} & 31 as int))")
    rows = hashes.filter(F.col(column).isNotNull()).groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 5), np.uint32)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def among(ids: DataFrame, column: str = "id", *, of: Column | None = None) -> Column:
    """Whether a row's ``column`` (or ``of``) may be in ``ids``: true for all that are, false for most others."""
    flags = ids.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64(column).alias("hash")), "hash"))

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(flagged(flags.value, hashes.to_numpy(np.int64).view(np.uint64)))

    return known(F.xxhash64(column if of is None else of))


def likely(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """``rows`` that may have their ``column`` in ``ids``; before a join, this keeps the other texts out of the shuffle."""
    return rows.filter(among(ids, column))


def flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that set the flags."""
    at = hashes.astype(np.uint64) & np.uint64(32 * len(flags) - 1)
    return (flags[(at >> np.uint64(5)).astype(np.int64)] >> (at & np.uint64(31)).astype(np.uint32) & 1).astype(bool)
