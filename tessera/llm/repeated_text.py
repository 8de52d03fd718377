"""Removal of text that an earlier document already holds, byte for byte.

Every string of 50 bytes contains an anchor: the 20 bytes in it with the
smallest hash. Equal strings have equal anchors, so anchors deal out the
comparison. First the anchors of all documents meet by hash, with a digest of
the bytes around them. An anchor that one document alone has is settled, and
so is one whose surroundings an earlier document has in full. A common string also
holds the 15 bytes before its anchor or those after it, so anchors that share
neither with others are settled as well. What is left are
the edges of repeated passages. Their surroundings are sent to shards, one
anchor's all to the same, and each shard sorts its suffixes (Larsson-Sadakane
refinement, in numpy); neighbours with a common prefix of 50 bytes are equal
strings, and those of later documents are marked. An anchor with many surroundings
has a shard of its own. Where they are more than a shard takes, all are first compared with those in its smallest document. What they
share with it is settled. Their other strings hold the first byte that differs, on one side
or the other, so they are dealt anew by the bytes up to there; few of them meet again.
Crowds that outlast this are spread over shards of any content; each looks up its strings, by
binary search, among those that an earlier document has in another shard. Where a document has the
same surroundings more than once, one place is compared and the others get its marks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import among, likely, mix, read, saved, slices

LENGTH, GRAM = 50, 20
SPAN = LENGTH - GRAM + 1
SIDE = (LENGTH - GRAM) // 2  # every string of LENGTH bytes holds this many on one side of its anchor
LOT_BYTES = 4 << 20
SHARD_PIECES = 8_000
CROWD = 1500  # surroundings of one anchor that a shard takes beside others
ROUNDS = 6  # of comparing a crowd with its smallest document
FACTOR = 0x5851F42D4C957F2D
ANCHORS = {"anchor": "u4", "around": "u8", "at": "u4", "short": "u1", "doc": "i8", "text_id": "i4", "before": "u2", "after": "u2"}
SETTLED = 128  # flag beside ``short``, which is less than LENGTH: a run of bytes to remove, from ``at`` to ``anchor``
MARKS = "doc long, text_id int, start int, end int, anchor long, core int, lead_text int, lead_start int"
PIECES = "anchor long, doc long, text_id int, start int, size int, shift int, core int, common int, piece binary"
SPANS = "array<struct<start:int,end:int>>"
EDGES = "doc long, lead_text int, lead_start int, size int, first int, last int"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2**64."""
    up = np.full(size, FACTOR, np.uint64)
    down = np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every SPAN neighbouring values."""
    width = 1
    while 2 * width <= SPAN:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = SPAN - width
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """Places of the text's anchors, their hashes, and digests of all 50-byte strings around each and of the nearest bytes before and after it."""
    n = len(text)
    if n < LENGTH:
        none = np.empty(0, np.uint64)
        return none.astype(np.int64), none, none, none, none
    up, down = _powers(1 << max(17, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * up[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least = np.zeros(n - LENGTH + 1 + 2 * (SPAN - 1), np.uint64)
    least[SPAN - 1 : 1 - SPAN] = _slide(grams, np.minimum)
    at = np.flatnonzero(_slide(least, np.maximum) == grams)
    start, end = np.maximum(at - SPAN + 1, 0), np.minimum(at + LENGTH, n)
    around = (sums[end] - sums[start]) * down[start] + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = np.maximum(at - SIDE, 0), np.minimum(at + GRAM + SIDE, n)
    before, after = mix((sums[at] - sums[left]) * down[left]), mix((sums[right] - sums[at]) * down[at])
    return at, mix(grams[at]), mix(around + (end - start).astype(np.uint64)), before, after


def _repeats(around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which anchors have the same surroundings in a smaller document; ``doc`` ascends."""
    order = np.argsort(around, kind="stable")
    new = np.append(True, around[order][1:] != around[order][:-1])[: len(order)]
    out = np.empty(len(order), bool)
    out[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    return out


def _joined(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of touching spans begin and end; spans come by text, with ascending starts and ends."""
    new = np.append(True, (text[1:] != text[:-1]) | (start[1:] > end[:-1]))[: len(text)]
    return np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(text)])


def _pack(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(packed: Iterable[bytes], kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(size, -1).T.ravel().view(kind) for p in packed])


def _deal_anchors(rows: DataFrame, lots: int) -> DataFrame:
    """All anchors, as one binary column a field, in lots by hash.

    Those that repeat within a batch are settled there. They go on as merged runs, spread over all
    lots, so a passage of very many documents doesn't fill the lot of its anchor.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 2000):
            batch = batch.sort_values("doc")
            parts: list[tuple] = []
            for row, text in enumerate(batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                at, *digests = anchors(data)
                parts.append((at, np.maximum(at + LENGTH - len(data), 0), np.full(len(at), row), *digests))
            at, short, row, anchor, around, before, after = (np.concatenate(c) for c in zip(*parts, strict=True))
            docs, text_ids = batch["doc"].to_numpy(), batch["text_id"].to_numpy()
            settled = _repeats(around, docs[row])
            start, end = np.maximum(at - SPAN + 1, 0)[settled], (at + LENGTH - short)[settled]
            first, last = _joined(row[settled], start, end)
            runs, left = row[settled][first], ~settled
            none = np.zeros(len(runs), np.uint64)
            lot = np.append(anchor[left] >> np.uint64(32), mix(docs[runs] ^ text_ids[runs])) % np.uint64(lots)
            row = np.append(row[left], runs)
            anchor, at = np.append(anchor[left], end[last].astype(np.uint64)), np.append(at[left], start[first])
            around, before, after = (np.append(c[left], none) for c in (around, before, after))
            others = around, at, np.append(short[left], np.full(len(runs), SETTLED)), docs[row], text_ids[row], before, after
            order = np.argsort(lot, kind="stable")
            cuts = np.searchsorted(lot[order], np.arange(lots + 1))
            fields = [c[order].astype(t) for c, t in zip((anchor, *others), ANCHORS.values(), strict=True)]
            found = [(k, *(_pack(f[a:b]) for f in fields)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pd.DataFrame(found, columns=["lot", *ANCHORS])

    return rows.mapInPandas(deal, "lot int, " + ", ".join(f"{c} binary" for c in ANCHORS))


def _settle(lot: pd.DataFrame) -> pd.DataFrame:
    """Marks of one lot's anchors: what is repeated for certain, and (with ``anchor``) what shards have to compare."""
    x = {c: _unpack(lot[c], t) for c, t in ANCHORS.items()}
    settled = x["short"] >= SETTLED
    left = np.flatnonzero(~settled)
    order = left[np.lexsort([x[c][left] for c in ("at", "text_id", "doc", "around", "anchor")])]
    anchor, around, doc = (x[c][order] for c in ("anchor", "around", "doc"))
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])[: len(order)]
    new_class = new_anchor | np.append(True, around[1:] != around[:-1])[: len(order)]
    group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_class) - 1
    first_of_class = doc[new_class]
    first_of_anchor = np.minimum.reduceat(doc, np.flatnonzero(new_anchor))
    covered = doc > first_of_class[kind]
    # The first of each class leads it where an earlier document has the anchor in other surroundings.
    open_class = first_of_class > first_of_anchor[group[new_class]]
    open_anchor = np.zeros(len(first_of_anchor), bool)
    open_anchor[group[new_class][open_class]] = True
    shared = np.zeros(len(first_of_class), bool)
    for side in ("before", "after"):
        keys = group[new_class] << 16 | x[side][order][new_class]
        _, which, classes = np.unique(keys, return_inverse=True, return_counts=True)
        shared |= classes[which] > 1
    asked = ~covered & open_anchor[group] & shared[kind]
    keep = covered | asked
    chosen, lead = order[keep], order[np.flatnonzero(new_class)[kind[keep]]]
    at, lead_at = x["at"][chosen].astype(np.int64), x["at"][lead].astype(np.int64)
    out = pd.DataFrame({"doc": x["doc"][chosen], "text_id": x["text_id"][chosen], "start": np.maximum(at - SPAN + 1, 0), "end": at + LENGTH - x["short"][chosen]})
    out["anchor"] = np.where(asked[keep], anchor[keep].astype(np.int64), -1)
    out = out.assign(core=np.minimum(at, SPAN - 1), lead_text=x["text_id"][lead], lead_start=np.maximum(lead_at - SPAN + 1, 0))
    runs = pd.DataFrame({"doc": x["doc"][settled], "text_id": x["text_id"][settled], "start": x["at"][settled], "end": x["anchor"][settled]})
    return pd.concat([out, runs.assign(anchor=-1, core=0, lead_text=0, lead_start=0)])


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros beyond the end."""
    wide = np.zeros(len(text) + 8, np.uint64)
    wide[: len(text)] = text
    key = np.zeros(len(text), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | wide[k : k + len(text)]
    return key


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``depth`` bytes or more.

    Starts from the first eight bytes and doubles the depth, each time sorting only
    the groups that are still tied by the ranks of what follows.
    """
    n, key = len(text), _eights(text)
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    done = 8
    while done < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        rows = order[tied]
        group, after = rank[rows], rank[np.minimum(rows + done, n)]
        sort = np.lexsort((after, group))
        order[tied], group, after = rows[sort], group[sort], after[sort]
        new[tied] = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0)) + 1
        done *= 2
    return order


def equal_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has ``length`` (8 or more) bytes in common with the one before it in ``order``."""
    key = _eights(text)
    same = np.append(False, np.ones(max(0, len(order) - 1), bool))
    for k in [*range(0, length - 8, 8), length - 8]:
        at = np.flatnonzero(same)
        same[at] = key[order[at] + k] == key[order[at - 1] + k]
    return same


class Strings:
    """The 50-byte strings of a shard's pieces: their places in sorted order, and for each different one its smallest document."""

    def __init__(self, shard: pd.DataFrame):
        pieces = shard["piece"].tolist()
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.piece = np.repeat(np.arange(len(pieces)), self.sizes)
        order = suffix_array(self.text, LENGTH)
        self.order = order[order + LENGTH <= (self.begin + self.sizes)[self.piece[order]]]  # strings that end in their piece
        self.doc = shard["doc"].to_numpy()[self.piece[self.order]]
        self.starts = np.flatnonzero(~equal_neighbours(self.text, self.order, LENGTH))
        self.least = np.minimum.reduceat(self.doc, self.starts) if len(self.starts) else self.doc

    def digests(self) -> np.ndarray:
        """A hash of each different string."""
        n, at = len(self.text), self.order[self.starts]
        up, down = _powers(1 << max(17, n.bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[self.text] * up[:n]))
        return mix((sums[at + LENGTH] - sums[at]) * down[at]).view(np.int64)


def _least_documents(shard: pd.DataFrame) -> pd.DataFrame:
    """Each different string of a shard with its smallest document."""
    strings = Strings(shard)
    return pd.DataFrame({"lot": shard["lot"].iloc[0], "digest": strings.digests(), "doc": strings.least})


def _compare_all(shard: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    """Like :func:`_compare`, with the strings (digest, least) that smaller documents have in other shards."""
    strings = Strings(shard)
    earlier = earlier.sort_values("digest")
    known, least = earlier["digest"].to_numpy(np.int64), earlier["least"].to_numpy(np.int64)
    digests = strings.digests()
    at = np.searchsorted(known, digests)
    found = np.flatnonzero(np.append(known, 0)[at] == digests)
    found = found[at[found] < len(known)]
    strings.least[found] = np.minimum(strings.least[found], least[at[found]])
    return _runs(shard, strings)


def _compare(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs of each piece in a shard, from its start, whose 50-byte strings a smaller document has too."""
    return _runs(shard, Strings(shard))


def _runs(shard: pd.DataFrame, strings: Strings) -> pd.DataFrame:
    counts = np.diff(np.append(strings.starts, len(strings.order)))
    later = np.sort(strings.order[strings.doc > np.repeat(strings.least, counts)])
    sizes, begin, of = strings.sizes, strings.begin, strings.piece
    row = of[later]
    begins = np.append(True, (row[1:] != row[:-1]) | (later[1:] > later[:-1] + LENGTH))[: len(later)]
    ends = np.append(begins[1:], True)[: len(later)]
    row, first, last = row[begins], later[begins], later[ends] + LENGTH
    return _edges(shard.iloc[row], first - begin[row], last - begin[row])


def _edges(pieces: pd.DataFrame, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    """Runs in pieces, counted from where the surroundings begin of which a piece may be a part."""
    found = {"doc": pieces["doc"], "lead_text": pieces["text_id"], "lead_start": pieces["start"], "size": pieces["size"]}
    return pd.DataFrame(found | {"first": first + pieces["shift"], "last": last + pieces["shift"]})


def _alike(some: list[bytes], others: list[bytes]) -> np.ndarray:
    """How many bytes each pair has in common from its start."""
    width = max(map(len, some + others), default=0) + 1
    a, b = (np.frombuffer(b"".join(x.ljust(width, b"\0") for x in side), np.uint8).reshape(-1, width) for side in (some, others))
    differ = a != b
    differ[:, -1] = True
    return np.minimum(differ.argmax(axis=1), [min(len(x), len(y)) for x, y in zip(some, others, strict=True)])


def _part(crowds: DataFrame) -> DataFrame:
    """Pieces compared with the one of their anchor's smallest document.

    Returns the runs they share with it (``first`` and ``last``, no ``piece``) and
    the parts that hold their other strings, with the bytes common to these as their new anchor.
    """
    pivots = crowds.groupBy("anchor").agg(F.min(F.struct("doc", "text_id", "start", "shift", "core", "piece")).alias("pivot"))
    pivots = pivots.select("anchor", F.col("pivot.doc").alias("least"), F.col("pivot.core").alias("pivot_core"), F.col("pivot.piece").alias("pivot"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = list(zip(batch["piece"], batch["core"], batch["pivot"], batch["pivot_core"], strict=True))
            core, size = batch["core"].to_numpy(), batch["piece"].str.len().to_numpy()
            last = core + _alike([p[c:] for p, c, _, _ in pairs], [q[d:] for _, _, q, d in pairs])
            first = core - _alike([p[:c][::-1] for p, c, _, _ in pairs], [q[:d][::-1] for _, _, q, d in pairs])
            shared = (batch["doc"] > batch["least"]).to_numpy() & (last - first >= LENGTH)
            runs = batch[shared].assign(piece=None, first=first[shared], last=last[shared])
            # Strings that go on after the shared run, and those that begin before it.
            begin, end = np.maximum(last + 1 - LENGTH, 0), np.minimum(first - 1 + LENGTH, size)
            later = batch.assign(piece=[p[0][b:] for p, b in zip(pairs, begin, strict=True)], shift=batch["shift"] + begin, core=core - begin, common=last + 1 - core)
            sooner = batch.assign(piece=[p[0][:e] for p, e in zip(pairs, end, strict=True)], core=first - 1, common=batch["common"] + core - first + 1)
            rest = pd.concat([later[(last < size) & (size - begin >= LENGTH)], sooner[(first > 0) & (end >= LENGTH)]])
            yield pd.concat([runs, rest.assign(first=0, last=0)])[columns]

    schema = f"{PIECES}, first int, last int"
    columns = [c.split()[0] for c in schema.split(", ")]
    parts = crowds.join(F.broadcast(pivots), "anchor").mapInPandas(compare, schema)
    return parts.withColumn("anchor", F.xxhash64("anchor", F.expr("substring(piece, core + 1, common)")))


def repeated_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``spans``: the maximal runs of bytes to remove, as (start, end) in order.

    A byte goes if a 50-byte string over it also starts in a row with a
    smaller key. Rows with the same key never remove each other's text; null keys
    and null or shorter texts keep everything.
    """
    # Only rows that share their key need an id of their text to be told apart.
    several = saved(docs.select(F.col(key).cast("long").alias("doc")).groupBy("doc").count().filter("count > 1").select("doc"), "repeated-keys")
    doc, text_id = F.col(key).cast("long"), F.lit(0)
    if not several.isEmpty():
        text_id = F.when(among(several, "doc", of=doc), F.hash(text)).otherwise(0)
    rows = docs.select(doc.alias("doc"), text_id.alias("text_id"), F.col(text).alias("text")).filter("doc is not null and text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _deal_anchors(rows, int(total // LOT_BYTES) + 1)
    marks = saved(dealt.groupBy("lot").applyInPandas(_settle, MARKS), "anchor-marks")

    places = marks.filter("anchor >= 0")
    leads = places.filter("text_id = lead_text and start = lead_start").select("doc", "text_id", "start", "end", "anchor", "core")
    pieces = saved(_pieces(rows, leads), "pieces")
    groups = saved(pieces.groupBy("anchor").count().filter(F.col("count") > CROWD), "crowded-anchors")
    fits, shared = F.col("count") <= SHARD_PIECES, []
    crowded = groups.filter(~fits)
    few, many = pieces.join(crowded, "anchor", "left_anti").join(groups, "anchor", "left"), pieces.join(crowded, "anchor", "left_semi")
    for _ in range(ROUNDS):
        if crowded.isEmpty():
            break
        parts = saved(_part(many), "parted-crowds")
        shared.append(parts.filter("piece is null").selectExpr("doc", "text_id as lead_text", "start as lead_start", "size", "first + shift as first", "last + shift as last"))
        parts = parts.filter("piece is not null").drop("first", "last")
        groups = parts.groupBy("anchor").agg(F.count("*").alias("count"), F.min("doc").alias("least"), F.max("doc").alias("most"))
        groups = saved(groups.filter("least < most"), "crowds")
        crowded = groups.filter(~fits)
        few = few.unionByName(parts.join(groups.filter(fits).select("anchor", "count"), "anchor"))
        many = parts.join(crowded, "anchor", "left_semi")
    runs = reduce(DataFrame.union, shared, _shards(few, pieces.count(), "anchor", alone=F.col("count") > CROWD).applyInPandas(_compare, EDGES))
    if not crowded.isEmpty():
        shards = _shards(many, crowded.agg(F.sum("count")).first()[0], "doc", "text_id", "start")
        strings = saved(shards.applyInPandas(_least_documents, "lot long, digest long, doc long"), "crowded-strings")
        least = strings.groupBy("digest").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most")
        earlier = strings.join(least, "digest").filter("doc > least").select("lot", "digest", "least")
        runs = runs.union(shards.cogroup(earlier.groupBy("lot")).applyInPandas(_compare_all, EDGES))
    edges = places.withColumn("size", F.expr("end - start")).join(runs, ["doc", "lead_text", "lead_start", "size"])
    edges = edges.selectExpr("doc", "text_id", "start + first as start", "start + last as end")
    certain = marks.filter("anchor < 0").select("doc", "text_id", "start", "end")
    spans = certain.union(edges).groupBy(F.col("doc").alias("_doc"), F.col("text_id").alias("_text_id"))
    merged = saved(spans.agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")).withColumn("spans", merge_spans("spans")), "spans")
    texts = docs.withColumns({"_doc": F.col(key).cast("long"), "_text_id": text_id})
    marked = among(merged, "_doc")
    found = texts.filter(marked).join(merged, ["_doc", "_text_id"], "left").select(*docs.columns, "spans")
    whole = texts.filter(~marked).select(*docs.columns, F.lit(None).cast(SPANS).alias("spans"))
    return found.union(whole).withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def _pieces(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes at ``places`` (doc, text_id, start, end, anchor, core) as PIECES: ``core`` is where the ``common`` bytes of an anchor begin."""
    asked = places.groupBy("doc", "text_id").agg(F.collect_set(F.struct("start", "end", "anchor", "core")).alias("asked"))

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, of in zip(texts, spans, strict=True):
            data = t.encode("utf-8", "surrogatepass")
            out.append([data[s["start"] : s["end"]] for s in of])
        return pd.Series(out, dtype=object)

    held = likely(rows, places, "doc").join(asked, ["doc", "text_id"]).select("doc", "text_id", "asked", cut("text", "asked").alias("pieces"))
    pieces = held.select("doc", "text_id", F.explode(F.arrays_zip("asked", "pieces")).alias("x"))
    pieces = pieces.selectExpr("x.asked.anchor", "doc", "text_id", "x.asked.start", "x.asked.end - x.asked.start as size", "0 as shift", "x.asked.core", f"{GRAM} as common", "x.pieces as piece")
    return pieces.dropDuplicates(["doc", "text_id", "start", "size", "anchor"])


def _shards(pieces: DataFrame, n: int, *by: str, alone: Column | None = None) -> GroupedData:
    """``n`` pieces in groups (``lot``) of about SHARD_PIECES, dealt by some columns; where ``alone`` holds, equal ones have a group to themselves."""
    key = F.xxhash64(*by)
    lot = F.pmod(key, F.lit(n // SHARD_PIECES + 1))
    return pieces.withColumn("lot", lot if alone is None else F.when(alone, key).otherwise(lot)).groupBy("lot")


def merge_spans(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""

    @F.pandas_udf(SPANS)
    def merge(column: pd.Series) -> pd.Series:
        out = []
        for of in column:
            merged: list[list[int]] = []
            for s in of:
                if merged and s["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                else:
                    merged.append([s["start"], s["end"]])
            out.append([{"start": a, "end": b} for a, b in merged])
        return pd.Series(out, dtype=object)

    return merge(spans)


def remaining(text: str, spans) -> bytes:
    """The bytes of a text outside its spans."""
    data, out, at = text.encode("utf-8", "surrogatepass"), [], 0
    for s in spans:
        out.append(data[at : s["start"]])
        at = s["end"]
    return b"".join([*out, data[at:]])


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated text; a character of which a part is removed goes whole, null stays null."""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(s) else remaining(t, s).decode("utf-8", "ignore") for t, s in zip(texts, spans, strict=True)], dtype=object)

    # Kept in one column, so that no other column's name can clash with those used here.
    whole = docs.select(key, text, F.struct(*docs.columns).alias("_row"))
    found = repeated_spans(whole, key=key, text=text)
    return found.select(*[rest(text, "spans").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses as repeated text, and a digest of what it keeps."""
    docs = read(spark, folder, "documents").select("doc_id", "text")

    @F.pandas_udf("string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([sha256(remaining(t, s)).hexdigest() for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = repeated_spans(docs)
    whole = F.coalesce("text", F.lit(""))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), digest(whole, "spans").alias("kept_sha256"))
