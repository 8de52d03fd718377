"""Near-duplicate documents by order MinHash and alignment.

A document's shingles (runs of five words) are labelled with how often they
occurred before, so each is unique in it. Every sketch samples the shingles
with the smallest hashes and keeps them in text order; documents that agree
in a sketch share a bucket. Within a bucket documents first meet a few pivots, which
joins most copies at little cost. Members of a bucket that are in different groups
after that all meet: short signatures leave those that may be like another, long ones the
pairs that are nearly alike enough, and these are aligned on the spot until their groups are joined. A pair is linked if the banded alignment of the two
shingle sequences covers at least 0.8 of their union.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import give_back, likely, mix, read, saved, shingle_hashes, slices, word_hashes
from tessera.llm.groups import components

WORDS = 5
SIMILARITY = 0.8
SKETCHES, SAMPLED = 16, 3
# Estimates from signatures of so many parts stray by about 0.035 and 0.0125, so a pair of SIMILARITY is hardly ever below these.
PARTS, ALIKE = 128, 0.62
LONG_PARTS, LONG_ALIKE = 1024, 0.745
BLOCK = 1000
LOT_BYTES = 8 << 20


def labelled_shingles(text: str) -> np.ndarray:
    """A hash for each run of five words and its number of earlier occurrences, in text order.

    Shorter texts are one shingle.
    """
    words = text.lower().encode("utf-8", "surrogatepass").split()
    found = shingle_hashes(word_hashes(words), min(WORDS, len(words))) if words else np.empty(0, np.uint64)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.ones(len(found), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return found
    at = np.arange(len(found))
    earlier = np.empty(len(found), np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(found + earlier * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """A key for each sketch: the sampled shingles, joined in text order."""
    seeds = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    hashed = (shingles[None, :] ^ seeds[:, None]) * (seeds[:, None] | np.uint64(1))
    hashed ^= hashed >> np.uint64(32)
    if len(shingles) > SAMPLED:
        at = np.sort(np.argpartition(hashed, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    else:
        at = np.broadcast_to(np.arange(len(shingles)), (SKETCHES, len(shingles)))
    keys = seeds.copy()
    for column in at.T:
        keys = mix(keys + shingles[column])
    return keys


def signature(shingles: np.ndarray, parts: int = PARTS) -> bytes:
    """A byte of the smallest hash in each of ``parts`` (a power of two) shares of the hash range, 0 where there is none."""
    hashed = np.sort(mix(shingles))
    part, first = np.unique(hashed >> np.uint64(65 - parts.bit_length()), return_index=True)
    out = np.zeros(parts, np.uint8)
    out[part.astype(np.int64)] = hashed[first] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def aligned(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in the same order, over all shingles of both; 0 where ``least`` is out of reach.

    Labelled shingles are unique, so the alignment is the longest rising run
    of matched positions. Matches farther apart than the number of unmatched
    shingles that ``least`` allows lie outside the band.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= (1 - least) / (1 + least) * total + 1
    to = right[near][np.argsort(left[near])]
    if len(to) < least / (1 + least) * total - 1e-9:
        return 0.0
    if (to[1:] > to[:-1]).all():
        n = len(to)
    else:
        ends: list[int] = []
        for x in to.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        n = len(ends)
    return n / (total - n)


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, group_id, kept) for every row: the smallest key of its group, and whether it is that one.

    Rows equal in all words form one class first. Null, empty and wordless
    texts, and rows without a key, are like nothing else: a group of their own.
    Repeated keys share their group. Upper and lower case are alike.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            digests, keys, signatures = [], [], []
            for t in batch["text"]:
                digests.append(blake2b(" ".join(t.lower().split()).encode("utf-8", "surrogatepass"), digest_size=16).digest())
                shingles = labelled_shingles(t)
                keys.append(order_sketches(shingles).view(np.int64))
                signatures.append(signature(shingles))
            yield pd.DataFrame({"id": batch["id"], "digest": digests, "keys": keys, "signature": signatures})

    usable = F.col(key).isNotNull() & F.col(text).rlike(r"\S")
    rows = docs.filter(usable).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = saved(rows.mapInPandas(sketch, "id long, digest binary, keys array<long>, signature binary"), "sketches")
    classes = sketched.groupBy("digest").agg(F.min("id").alias("rep"))
    copies = sketched.select("id", "digest").join(classes, "digest").select("id", "rep")
    reps = sketched.join(classes.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
    members = saved(reps.select("id", F.posexplode("keys").alias("sketch", "bucket")).distinct(), "buckets")
    pairs = saved(pivot_pairs(members), "pairs")
    links = saved(verified(pairs, rows), "verified")
    signatures = reps.select("id", "signature").dropDuplicates(["id"])
    others = joining_links(members, signatures, components(links), rows)
    grouped = components(links.union(others).union(copies.filter("id <> rep")))
    found = docs.select(F.col(key)).join(grouped.withColumnRenamed("id", key), key, "left")
    group = F.coalesce("component", F.col(key))
    return found.select(key, group.alias("group_id"), F.coalesce(group == F.col(key), F.lit(True)).alias("kept"))


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a document and the pivots of its buckets.

    Pivots are the member that shares most buckets with others, which is the
    text that the others vary, and the first and last in a random order.
    """
    bucket = ["sketch", "bucket"]
    shared = members.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
    held = members.join(shared, bucket)
    weight = held.groupBy("id").agg(F.sum("n").alias("weight"))
    order = F.xxhash64("id")
    picks = [F.max(F.struct("weight", "id")).alias("p"), F.min(F.struct(order, "id")).alias("q"), F.max(F.struct(order, "id")).alias("r")]
    pivots = held.join(weight, "id").groupBy(*bucket).agg(*picks).select(*bucket, F.array("p.id", "q.id", "r.id").alias("pivots"))
    met = held.join(pivots, bucket).select("id", F.explode("pivots").alias("pivot")).filter("id <> pivot")
    return met.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def _alike(mine: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of ``others`` have signatures like ``mine``: by the short one, then by the long one if there is one."""
    at = np.arange(len(others))
    for part, least in ((slice(PARTS), ALIKE), (slice(PARTS, None), LONG_ALIKE)):
        own, theirs = mine[part], others[at, part]
        equal = np.count_nonzero((theirs == own) & (own > 0), axis=1)
        at = at[equal >= least * np.count_nonzero(theirs | own, axis=1)]
    return at


def _meetings(lot: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a lot with the later rows of its bucket and blocks that are in other groups and alike."""
    marks = np.frombuffer(b"".join(lot["signature"]), np.uint8).reshape(len(lot), -1)
    component, block = lot["component"].to_numpy(), lot["block"].to_numpy()
    for (_, _, i, j), rows in lot.groupby(["sketch", "bucket", "i", "j"]).indices.items():
        left, right = rows[block[rows] == i], rows[block[rows] == j]
        for k, row in enumerate(left):
            to = right[k + 1 :] if i == j else right
            to = to[component[to] != component[row]]
            yield row, to[_alike(marks[row], marks[to])]


def _partnered(lot: pd.DataFrame) -> pd.DataFrame:
    """The members of a lot that are like another."""
    found = np.zeros(len(lot), bool)
    for row, to in _meetings(lot):
        found[to] = True
        found[row] |= len(to) > 0
    return lot.loc[found, ["sketch", "bucket", "id", "component"]].drop_duplicates()


def _joining(lot: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the groups of a lot: of all pairs that align, no more than it takes.

    A pair that shares several buckets is aligned in the first of them.
    """
    ids, sketch, component = (lot[c].tolist() for c in ("id", "sketch", "component"))
    keys = np.frombuffer(b"".join(lot["keys"]), np.uint64).reshape(len(lot), -1)
    shingles = [np.frombuffer(s, np.uint64) for s in lot["shingles"]]
    above: dict[int, int] = {}
    found = []

    def top(group: int) -> int:
        while (up := above.get(group, group)) != group:
            above[group] = group = above.get(up, up)
        return group

    for row, to in _meetings(lot):
        earlier = slice(sketch[row])
        for other in to[~(keys[to, earlier] == keys[row, earlier]).any(axis=1)].tolist():
            a, b = top(component[row]), top(component[other])
            if a != b and aligned(shingles[row], shingles[other]) >= SIMILARITY:
                above[max(a, b)] = min(a, b)
                found.append((ids[row], ids[other]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _meet(held: DataFrame, signatures: DataFrame, size: int, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` finds among the members of every bucket (sketch, bucket, id, component) with several groups.

    Large buckets are cut into blocks, and every two blocks meet in a task of their own.
    ``signatures`` has an id and whatever ``compare`` needs of it, about ``size`` bytes.
    """
    bucket = ["sketch", "bucket"]
    several = held.groupBy(*bucket).agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    several = several.select(*bucket, F.expr(f"int(ceil(n / {BLOCK}))").alias("blocks"))
    lots = held.count() * size // LOT_BYTES + 1
    held = held.join(several, bucket).join(signatures, "id")
    held = held.withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = held.select(*bucket, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "component", *signatures.columns)
    lot = F.pmod(F.xxhash64(*bucket), F.lit(lots))
    return met.groupBy(lot.alias("lot"), "i", "j").applyInPandas(compare, schema)


def joining_links(members: DataFrame, signatures: DataFrame, grouped: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) that join all groups of which two members share a bucket and align.

    Long signatures are made only for documents that have a partner by the short ones.
    """
    held = members.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left = saved(_meet(held, signatures, PARTS, _partnered, "sketch int, bucket long, id long, component long").distinct(), "partnered")

    @F.pandas_udf("signature binary, keys binary, shingles binary")
    def compared(texts: pd.Series) -> pd.DataFrame:
        give_back()  # what the last batch needed
        parts = [(signature(s) + signature(s, LONG_PARTS), order_sketches(s).tobytes(), s.tobytes()) for s in map(labelled_shingles, texts)]
        return pd.DataFrame(parts, columns=["signature", "keys", "shingles"])

    longer = saved(likely(rows, left).select("id", compared("text").alias("x")).select("id", "x.*").dropDuplicates(["id"]), "shingles")
    size = longer.agg(F.avg(F.octet_length("shingles"))).first()[0] or 0
    return _meet(left, longer, PARTS + LONG_PARTS + int(size), _joining, "a long, b long")


@lru_cache(maxsize=64)
def _recent_shingles(text: str) -> np.ndarray:
    return labelled_shingles(text)


def verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs whose texts align; only texts that are in a pair are read a second time."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    texts = likely(rows, wanted).join(wanted, "id", "left_semi").dropDuplicates(["id"])

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        give_back()
        return pd.Series([aligned(_recent_shingles(x), _recent_shingles(y)) for x, y in zip(a, b, strict=True)], dtype=float)

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").filter(similarity("text_a", "text_b") >= SIMILARITY).select("a", "b")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
