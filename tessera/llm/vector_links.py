"""Links between nearly equal embeddings of one label, by neighbour descent.

Every vector keeps a short list of near neighbours. The lists start from
sorted random-projection codes, where near vectors stand close together, and are refined by joining
neighbours of neighbours until no new link joins two groups. Lists of vectors
in dense groups are saturated: there more neighbours lie above the threshold than the list holds.
They are enlarged to the whole group, whose members are compared in blocks
that only count links, so a group of a third of all vectors yields no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, saved
from tessera.llm.groups import components

THRESHOLD = 0.98
REACH = 0.9
NEIGHBOURS = 8
TABLES, CODE_BITS = 12, 30
SPAN = 256
BLOCK = 1024


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal size in double precision, scaled to length 1."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def comparable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, space, vector) of the vectors that can have links; those of one label and size share a space."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & fine)
    space = F.xxhash64(F.col(label), F.size(vector))
    return rows.select(F.col(key).cast("long").alias("id"), space.alias("space"), F.col(vector).cast("array<double>").alias("vector")).dropDuplicates(["id"])


def first_lists(rows: DataFrame) -> DataFrame:
    """(a, b, cosine): for each vector the nearest of those beside it in any of the sorted code tables."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                x = units(same["vector"])
                planes = np.random.default_rng(x.shape[1]).standard_normal((TABLES, x.shape[1], CODE_BITS))
                bits = np.einsum("nd,tdb->ntb", x, planes, optimize=True) > 0
                yield same.assign(codes=list((bits @ (1 << np.arange(CODE_BITS)[::-1])).astype(np.int64)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(["table", "space"], sort=False):
                ids, x = same["id"].to_numpy(), units(same["vector"])
                for at in range(0, len(ids), SPAN):
                    near = x[at : at + SPAN] @ x[at : at + 2 * SPAN].T
                    near[np.tril_indices(len(near), 0, near.shape[1])] = -1
                    a, b = np.nonzero(near >= REACH)
                    cosine = near[a, b]
                    order = np.lexsort((-cosine, a))
                    a, b, cosine = a[order], b[order], cosine[order]
                    rank = np.arange(len(a)) - np.searchsorted(a, a)
                    best = rank < NEIGHBOURS
                    yield pd.DataFrame({"a": ids[at + a[best]], "b": ids[at + b[best]], "cosine": cosine[best]})

    coded = rows.mapInPandas(codes, "id long, space long, vector array<double>, codes array<long>")
    spread = coded.select("id", "space", "vector", F.posexplode("codes").alias("table", "code"))
    ordered = spread.repartitionByRange("table", "space", "code", "id").sortWithinPartitions("table", "space", "code", "id")
    found = ordered.select("table", "space", "id", "vector").mapInPandas(compare, "a long, b long, cosine double")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine").dropDuplicates(["a", "b"])


def neighbours_of_neighbours(lists: DataFrame, groups: DataFrame, rows: DataFrame) -> DataFrame:
    """New pairs with a common neighbour that are in different groups so far, with their cosine."""
    both = lists.select("a", "b").union(lists.select("b", "a"))
    of = groups.select(F.col("id").alias("b"), "component")
    named = both.join(of, "b", "left").select("a", "b", F.coalesce("component", "b").alias("of"))
    # One member of each group stands for it at a common neighbour.
    seen = named.groupBy("a", "of").agg(F.min("b").alias("b"))
    many = seen.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
    near = seen.join(many, "a")
    other = near.select("a", F.col("b").alias("c"), F.col("of").alias("of_c"))
    pairs = near.join(other, "a").filter("of < of_c").select(F.least("b", "c").alias("a"), F.greatest("b", "c").alias("b")).distinct()
    pairs = pairs.join(lists, ["a", "b"], "left_anti")

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([float(u @ v) for u, v in zip(units(x), units(y), strict=True)] if len(x) else [], dtype=float)

    left = rows.select(F.col("id").alias("a"), F.col("vector").alias("x"))
    right = rows.select(F.col("id").alias("b"), F.col("vector").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", cosine("x", "y").alias("cosine")).filter(F.col("cosine") >= REACH)


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links) within each component of ``members`` (id, component, vector), in blocks of pairs."""

    def count(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in block.groupby("component"):
            ids, part, x = same["id"].to_numpy(), same["part"].to_numpy(), units(same["vector"])
            first = part == same["low"].iloc[0]
            if first.all():
                n = (x @ x.T >= threshold).sum(axis=1) - (np.einsum("ij,ij->i", x, x) >= threshold)
            else:
                linked = x[first] @ x[~first].T >= threshold
                n = np.zeros(len(ids), np.int64)
                n[first], n[~first] = linked.sum(axis=1), linked.sum(axis=0)
            out.append(pd.DataFrame({"id": ids, "n": n}))
        return pd.concat(out)

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    split = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    meets = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meets = meets.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # Small groups share a task's table; each block of a large one has its own.
    lot = F.when(F.col("parts") > 1, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(997)))
    counted = meets.select(lot.alias("lot"), "component", "id", "part", "low", "vector").groupBy("lot")
    return counted.applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def link_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Only vectors of equal, non-null label and equal size are compared. Null and zero
    vectors, those with null or non-finite components, and rows without a key
    have no links and are kept. Repeated keys count as one vector.
    """
    rows = saved(comparable(vectors, key, vector, label), "vectors")
    lists = saved(first_lists(rows), "neighbours")
    while True:
        groups = saved(components(lists.filter(F.col("cosine") >= threshold)), "groups")
        more = saved(neighbours_of_neighbours(lists, groups, rows), "neighbours")
        if more.filter(F.col("cosine") >= threshold).isEmpty():
            break
        lists = saved(lists.union(more), "neighbours")
    linked = groups.join(count_links(groups.join(rows, "id"), threshold), "id")
    out = vectors.select(F.col(key)).join(linked.withColumnRenamed("id", key), key, "left")
    component = F.coalesce("component", F.col(key))
    return out.select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return link_vectors(read(spark, folder, "embeddings"))
