"""Ranked lexical search: the documents that best match each of many texts.

Every search is a text; its terms are looked up in all documents. Documents
that hold the same of its terms form one group, named by a bit mask. A group
can't score more than the sum of its terms' best values, so groups are scored
from the highest such bound down, until no bound reaches the worst score kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, saved, share_package

TOP = 10
# Texts searched for in one pass over the documents, and documents grouped at a time.
SEARCH_BYTES, GROUP_ROWS = 4 << 20, 8192
# Share of the document length in the weight of a term, in hundredths.
LENGTH_SHARE = 75
NO_ID = 2**63 - 1

# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_POSTINGS = "doc_id long, n long, terms array<int>, tfs array<int>"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _postings(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document with any term: their number, and how often it holds each searched one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], np.zeros(batch.num_rows, np.int64)
            for i, text in enumerate(batch.column("text")):
                words = terms(text.as_py())
                sizes[i] = len(words)
                found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
            key = np.concatenate(found) if found else np.empty(0, np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            key, times = np.unique((owner * len(vocabulary) + key)[key >= 0], return_counts=True)
            kept = sizes > 0
            held = np.bincount(key // max(1, len(vocabulary)), minlength=len(sizes))[kept]
            ends = pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (key % max(1, len(vocabulary)), times)]
            ids = batch.column("doc_id").filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes[kept]), *lists], ["doc_id", "n", "terms", "tfs"])

    return run


class _Documents:
    """Some documents' terms, by document and by term, with the value of each."""

    def __init__(self, batches: list[pa.RecordBatch], n_docs: int, n_terms: int):
        table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        self.ids = table.column("doc_id").to_numpy()
        # Exact integers: a length times all documents may pass 64 bits.
        whole = [LENGTH_SHARE * n * n_docs // n_terms for n in table.column("n").to_pylist()]
        self.ends = np.concatenate([[0], np.cumsum(table.column("terms").value_lengths().to_numpy())]).astype(np.int64)
        self.terms = table.column("terms").flatten().to_numpy()
        tf = table.column("tfs").flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.values = 1_000_000_000 * tf // (1000 * tf + 8 * (100 - LENGTH_SHARE + np.array(whole, np.int64))[docs])
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.by_term = docs[order], self.terms[order]
        self.term_values = self.values[order]

    def masks(self, wanted: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document its group's number, and for each group the highest score it may reach."""
        starts, ends = (np.searchsorted(self.by_term, wanted, side) for side in ("left", "right"))
        bits = np.zeros((len(self.ids), -(-len(wanted) // 64)), np.uint64)
        best = np.zeros(bits.shape[1] * 64, np.int64)
        for j, (a, b) in enumerate(zip(starts, ends, strict=True)):
            if a < b:
                bits[self.docs[a:b], j // 64] |= np.uint64(1 << j % 64)
                best[j] = weights[j] * self.term_values[a:b].max()
        groups, group = np.unique(bits[:, 0], return_inverse=True) if bits.shape[1] == 1 else np.unique(bits, axis=0, return_inverse=True)
        held = np.unpackbits(groups.reshape(len(groups), -1).astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return group.reshape(-1), held @ best

    def scores(self, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The exact scores of a few documents."""
        sizes = self.ends[docs + 1] - self.ends[docs]
        at = np.repeat(self.ends[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        running = np.concatenate([[0], np.cumsum(weight[self.terms[at]] * self.values[at])])
        ends = np.cumsum(sizes)
        return running[ends] - running[ends - sizes]


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _search(searches: list[tuple[np.ndarray, np.ndarray]], size: int, n_docs: int, n_terms: int, top: int):
    """The best documents of each partition for every search, as (search, doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(searches)
        weight = np.zeros(size, np.int64)
        for some in _gathered(batches):
            docs = _Documents(some, n_docs, n_terms)
            for i, (wanted, weights) in enumerate(searches):
                group, bound = docs.masks(wanted, weights)
                order = np.argsort(-bound[group], kind="stable")
                bounds = bound[group][order]
                weight[wanted] = weights
                at, step = 0, 4 * top
                while at < len(order) and bounds[at] > 0:
                    scores, ids = best[i]
                    if len(scores) == top and bounds[at] < scores[-1]:
                        break
                    chosen = order[at : at + step]
                    found = docs.scores(chosen, weight)
                    hit = found > 0
                    best[i] = _best(np.append(scores, found[hit]), np.append(ids, docs.ids[chosen][hit]), top)
                    at, step = at + step, 2 * step
                weight[wanted] = 0
        sizes = [len(s) for s, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([b[k] for b in best]) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["search", "doc_id", "score"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= GROUP_ROWS:
            yield held
            held = []
    if held:
        yield held


def ranked_search(docs: DataFrame, items: DataFrame, *, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item's text.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. A term weighs the more the fewer documents hold it, and counts less
    the longer the document is. Equal scores are ranked by doc_id, and a
    document without an id comes after those with one.

    Null and empty texts have no terms: such documents are never found, such
    items find nothing. Repeated document rows are documents of their own.
    Equal item rows count once; different texts with one item_id are searched
    as one text. Empty tables give no rows. Texts are read whole, however long.
    """
    spark = docs.sparkSession
    share_package(spark)
    items = items.select("item_id", "text").filter("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEARCH_BYTES
    found = [_search_block(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Search for items whose texts together have a bounded size."""
    spark = docs.sparkSession
    wanted: dict[int | None, Counter] = {}
    for row in items.collect():
        wanted.setdefault(row.item_id, Counter()).update(terms(row.text.encode()))
    wanted = {item: times for item, times in wanted.items() if times}
    id_type = items.schema["item_id"].dataType.simpleString()
    if not wanted:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    postings = saved(texts.filter("text is not null").mapInArrow(_postings(vocabulary), _POSTINGS), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    searches = []
    for times in wanted.values():
        ids = np.array(sorted(vocabulary[t] for t in times), np.int64)
        repeats = {vocabulary[t]: n for t, n in times.items()}
        searches.append((ids, weight[ids] * np.array([repeats[i] for i in ids], np.int64)))
    hits = postings.filter(F.size("terms") > 0).mapInArrow(
        _search(searches, len(vocabulary), n_docs, n_terms, top), "search long, doc_id long, score long"
    )
    names = spark.createDataFrame(list(enumerate(wanted)), f"search long, item_id {id_type}")
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id"))
    ranked = hits.withColumn("rank", place).filter(F.col("rank") <= top)
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
    return ranked.join(F.broadcast(names), "search").select("item_id", "rank", doc_id, "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
