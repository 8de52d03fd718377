"""Benchmark questions in documents, found through their templates.

Numbers, units and names become typed placeholders, so that a question asked
again with other values keeps its template; a name or number of several words is
one placeholder. Windows of eight template words are
hash-joined with those of the benchmark. A document leaks an item if a
passage of it holds most of the item's windows, words put in or left out between them aside, and the values in the slots were
replaced consistently: equal values by equal ones, different by different.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bitmap, flagged, mix, read, shingle_hashes, slices

WINDOW = 8
COVERAGE = 0.5
MEMORY = 500_000
WORD, NUMBER, UNIT, CAPITAL = range(4)
_NUMBER = re.compile(r"[+\-$€£#]*\d[\d.,:/\-]*(?:st|nd|rd|th|%)?")
_EDGES = ".,;:!?\"'()[]{}*#$%&|“”„«»¿¡…"
# Number words and common units of measure.
NUMBER_WORDS = frozenset(
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty "
    "thirty forty fifty sixty seventy eighty ninety hundred thousand million".split()
)
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces pound pounds "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres cent cents dollar dollars euro euros mph kmh percent degrees".split()
)


class Template(dict):
    """Maps a word to its lower-case hash, kind and whether it ends a sentence, packed in one number."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMORY:
            self.clear()
        core = word.strip(_EDGES)
        low = core.lower()
        if _NUMBER.fullmatch(core) or all(part in NUMBER_WORDS for part in low.split("-")):
            kind = NUMBER
        elif low in UNITS:
            kind = UNIT
        else:
            kind = CAPITAL if core[:1].isupper() and not core[1:2].isupper() else WORD
        data = low.encode("utf-8", "surrogatepass")
        ends = not core or word.rstrip("\"')”»")[-1:] in (".", "!", "?", ":")
        packed = self[word] = ((crc32(data) << 24 ^ crc32(data, 7)) & (1 << 56) - 1) << 3 | kind << 1 | ends
        return packed


@lru_cache(maxsize=1)
def template() -> Template:
    return Template()


def windows(text: str) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Hashes of the text's template windows, its words, and which of these are slots.

    Neighbouring words of one name or number count as one word. A capital letter marks a name unless it begins a sentence. Windows with
    more slots than words are taken literally, as they would fit anything.
    """
    words = text.split()
    packed = np.fromiter(map(template().__getitem__, words), np.uint64, len(words))
    kind, literal = (packed >> np.uint64(1) & np.uint64(3)).astype(np.int8), packed >> np.uint64(3)
    starts = np.ones(len(words), bool)
    starts[1:] = packed[:-1] & np.uint64(1) == 1
    slot = (kind == NUMBER) | (kind == UNIT) | ((kind == CAPITAL) & ~starts)
    joined = np.zeros(len(words), bool)
    joined[1:] = slot[1:] & slot[:-1] & (kind[1:] == kind[:-1]) & (kind[1:] != UNIT)
    if joined.any():
        first = np.flatnonzero(~joined)
        ends = np.append(first[1:], len(words))
        words = [words[a] if b == a + 1 else " ".join(w.strip(_EDGES) for w in words[a:b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
        kind, slot, literal = kind[first], slot[first], np.where(ends == first + 1, literal[first], np.add.reduceat(mix(literal), first))
    general = shingle_hashes(np.where(slot, kind.astype(np.uint64), literal), WINDOW)
    if not len(general):
        return general, words, slot
    slots = np.convolve(slot, np.ones(WINDOW, int), "valid")
    return np.where(2 * slots > WINDOW, shingle_hashes(literal, WINDOW), general), words, slot


def template_windows(rows: DataFrame, flags=None) -> DataFrame:
    """(id, at, hash, slots) for the windows of ``rows`` (id, text) that ``flags`` lets through."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                hashes, words, slot = windows(text)
                at = np.arange(len(hashes)) if flags is None else np.flatnonzero(flagged(flags.value, hashes))
                for a in at.tolist():
                    values = [words[a + k].strip(_EDGES).lower() for k in np.flatnonzero(slot[a : a + WINDOW]).tolist()]
                    found.append((i, a, int(hashes[a].astype(np.int64)), values))
            yield pd.DataFrame(found, columns=["id", "at", "hash", "slots"])

    return rows.mapInPandas(spread, "id long, at int, hash long, slots array<string>")


def best_passage(runs: list, total: int) -> tuple[float, bool] | None:
    """The largest share of an item's windows in one passage and whether one has the item's own values; None without a leak.

    ``runs`` are the windows found at one distance each from the item's places. Words
    put in or left out change the distance, so runs at most half an item apart
    belong together if their values agree.
    """
    found = []
    runs = [(r["shift"], set(r["places"]), {(v["x"], v["y"]) for v in r["values"]}) for r in runs]
    for shift, places, values in runs:
        if not _consistent(values):
            continue
        places, values = set(places), set(values)
        near = [r for r in runs if 0 < abs(r[0] - shift) <= (total + WINDOW - 1) // 2]
        for _, more, others in sorted(near, key=lambda r: (-len(r[1]), abs(r[0] - shift), r[0])):
            if not more <= places and _consistent(values | others):
                places |= more
                values |= others
        if len(places) >= COVERAGE * total:
            found.append((len(places) / total, all(x == y for x, y in values)))
    return (max(c for c, _ in found), any(e for _, e in found)) if found else None


def _consistent(values: set[tuple]) -> bool:
    return len({x for x, _ in values}) == len({y for _, y in values}) == len(values)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """(key, item, coverage, exact) for every document and benchmark item that it leaks.

    ``coverage`` is the share of the item's windows found in one passage,
    ``exact`` whether its values are the item's own. Null keys and texts, texts of
    fewer than eight words and items of fewer are never in a leak. Repeated rows count once.
    """
    spark = docs.sparkSession
    asked = template_windows(_rows(benchmark, item, text)).distinct()
    total = asked.groupBy("id").agg(F.countDistinct("at").alias("total"))
    asked = asked.join(total, "id").select(F.col("id").alias("item"), F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots"), "total")
    flags = spark.sparkContext.broadcast(bitmap(asked, "hash"))
    met = template_windows(_rows(docs, key, text), flags).join(asked, "hash")
    run = ["id", "item", "total", (F.col("at") - F.col("item_at")).alias("shift")]
    values = F.arrays_zip(F.col("item_slots").alias("x"), F.col("slots").alias("y"))
    runs = met.groupBy(*run).agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    passages = runs.groupBy("id", "item", "total").agg(F.collect_list(F.struct("shift", "places", "values")).alias("runs"))
    passages = passages.filter(F.size(F.array_distinct(F.flatten("runs.places"))) >= COVERAGE * F.col("total"))

    @F.pandas_udf("struct<coverage: double, exact: boolean>")
    def judge(runs: pd.Series, total: pd.Series) -> pd.DataFrame:
        found = [best_passage(r, t) or (None, None) for r, t in zip(runs, total, strict=True)]
        return pd.DataFrame(found, columns=["coverage", "exact"]).astype({"coverage": float, "exact": "boolean"})

    leaks = passages.select("id", "item", judge("runs", "total").alias("leak")).select("id", "item", "leak.*").filter("coverage is not null")
    return leaks.select(F.col("id").alias(key), F.col("item").alias(item), "coverage", "exact")


def _rows(table: DataFrame, key: str, text: str) -> DataFrame:
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.filter(F.col("id").isNotNull() & F.col("text").isNotNull())


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
