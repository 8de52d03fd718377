"""Token ids as length-delimited binary records with an offset index.

A record is framed as::

    payload length   8 bytes, unsigned, little-endian
    masked checksum  4 bytes, of the length field
    payload
    masked checksum  4 bytes, of the payload
    line feed        1 byte, ends the record

and its payload holds one document: a byte that is 1 if it has a key, the key
(8 bytes, signed) and its ids (2 bytes each if the vocabulary allows, else 4).
A checksum is the CRC-32 rotated right by 15 bits plus a constant, so that
stored checksums of checksummed data don't cancel out. Files come in ascending key order.
The index, a Parquet table beside them, gives each record's file and byte
offset, so readers can visit records in any order. Spark's own writer and
commit protocol write the files; a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import lots, new_folder, read
from tessera.llm.tokens import encoder

END_ID = 1
FILE_BYTES = 16 << 20
_HEAD, _HEAD_BYTES = "<QI", 12
_KEY, _KEY_BYTES = "<?q", 9
INDEX = "file string, offset long, n_bytes long, key long, n_tokens long"


class CorruptRecord(ValueError):
    """A frame whose length or payload doesn't match its checksum."""


def masked(data: bytes) -> int:
    """The checksum as it is stored."""
    c = crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: bytes) -> bytes:
    """One record without its closing line feed, which the text writer adds."""
    payload = struct.pack(_KEY, key is not None, key or 0) + ids
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframe(data: bytes, at: int = 0) -> tuple[int | None, bytes, int]:
    """(key, ids, offset of the next record) of the record at an offset."""
    if at + _HEAD_BYTES > len(data):
        raise CorruptRecord(f"cut off at byte {at}")
    size, check = struct.unpack_from(_HEAD, data, at)
    start = at + _HEAD_BYTES
    if check != masked(data[at : at + 8]) or start + size + 5 > len(data):
        raise CorruptRecord(f"bad length at byte {at}")
    payload = data[start : start + size]
    if struct.unpack_from("<I", data, start + size)[0] != masked(payload):
        raise CorruptRecord(f"bad payload at byte {at}")
    has_key, key = struct.unpack_from(_KEY, payload)
    return (key if has_key else None), payload[_KEY_BYTES :], start + size + 5


def id_type(tokenizer: str) -> str:
    """Two bytes an id where every id fits, else four."""
    return "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def write_records(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with END_ID, and write ``path/data`` and ``path/index``.

    Null texts are empty and have the end id alone. A null key comes first;
    repeated keys keep all their rows, ordered by text. No rows: no records.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("key"), whole.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = id_type(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = encoder(tokenizer), np.array([END_ID], kind).tobytes()
        for batch in lots(batches):
            ids = (np.frombuffer(i, "<u4").astype(kind).tobytes() for i in known.encode(batch["text"].tolist()))
            keys = (None if k is None else int(k) for k in batch["key"])
            yield pd.DataFrame({"record": [frame(k, i + end) for k, i in zip(keys, ids, strict=True)]})
        known.forget()

    ordered = rows.repartitionByRange(total // FILE_BYTES + 1, "key").sortWithinPartitions("key", "text")
    keyed = ordered.select(F.col("key").cast("string").alias("key"), "text")  # whole numbers stay exact beside nulls
    records = keyed.mapInPandas(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(f"{path}/data")
    index_records(docs.sparkSession, f"{path}/data", kind).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")


def index_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The offset index of a folder of record files, from the frames' heads alone."""
    width = np.dtype(kind).itemsize

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["file"], batch["content"], strict=True):
                at, rows = 0, []
                while at < len(data):
                    size, check = struct.unpack_from(_HEAD, data, at)
                    if check != masked(data[at : at + 8]):
                        raise CorruptRecord(f"bad length at byte {at} of {file}")
                    has_key, key = struct.unpack_from(_KEY, data, at + _HEAD_BYTES)
                    rows.append((file, at, size + 17, key if has_key else None, (size - _KEY_BYTES) // width))
                    at += size + 17
                out = pd.DataFrame(rows, columns=["file", "offset", "n_bytes", "key", "n_tokens"])
                yield out.astype({"key": "Int64"})

    return _files(spark, path).mapInPandas(heads, INDEX)


def read_records(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """(key, start, n_tokens, ids) of every record, checksums verified.

    ``start`` counts the ids of all records before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    kind = id_type(tokenizer)
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, base in zip(batch["content"], batch["base"], strict=True):
                at, start, rows = 0, base, []
                while at < len(data):
                    key, ids, at = unframe(data, at)
                    ids = np.frombuffer(ids, kind).astype("<u4")
                    rows.append((key, start, len(ids), ids.tobytes()))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    def _table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids"]).astype({"key": "Int64"})

    # One row a file goes to the contents, which are too large to be shuffled.
    framed = _files(spark, f"{path}/data").join(F.broadcast(starts), "file")
    return framed.select("content", "base").mapInPandas(records, "key long, start long, n_tokens long, ids binary")


def document_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token records, read them back, and describe each one."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_folder(spark, "records")
    write_records(read(spark, folder, "documents"), path, tokenizer)
    found = read_records(spark, path, tokenizer)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
