"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tests.llm.conftest import sentence
from tessera.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs: list, items: dict, top: int = 10) -> list:
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        scored = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in words(text) if t in c
            )
            scored += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_ranking_equals_every_documents_score(spark):
    r = random.Random(5)
    common = sentence(1, 90).split()
    rare = sentence(2, 600).split()
    docs = [(i, " ".join(r.choices(common, k=r.randint(1, 60)) + r.choices(rare, k=r.randint(0, 5)))) for i in range(3000)]
    docs += [(5000 + i, docs[i][1]) for i in range(40)] + [(9000, "É" + "x" * 50_000 + " É é 10-20 " * 9000), (9001, ""), (9002, None)]
    items = {i: " ".join(r.choices(common, k=20) + r.choices(rare, k=2)) for i in range(12)}
    items |= {20: " ".join(sorted({*common, *rare[:70]})), 21: "É é 20", 22: "no such terms", 23: "", 24: None, 25: docs[3][1].upper()}
    got = ranked_search.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([*items.items(), (21, "É é 20")], "item_id long, text string"),
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items)


def test_searches_in_several_blocks(spark, monkeypatch):
    docs = [(i, sentence(i % 7, 30)) for i in range(50)]
    items = {i: sentence(i, 12) for i in range(9)}
    monkeypatch.setattr(ranked_search, "SEARCH_BYTES", 200)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items.items(), "item_id long, text string")
    assert sorted(map(tuple, ranked_search.ranked_search(*frames, top=3).collect())) == expected(docs, items, 3)


def test_odd_rows_are_searched_too(spark, odd, none):
    items = spark.createDataFrame([(None, "repeated ROW", 1), (None, "row", 2), (3, None, 3)], "item_id long, text string, score int")
    got = sorted(ranked_search.ranked_search(odd, items).collect(), key=lambda r: r.rank)
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(None, 1, 11), (None, 2, 12)]
    keys = spark.createDataFrame([(1, "key")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.ranked_search(odd, keys).collect()] == [None]
    assert ranked_search.ranked_search(none, items).count() == ranked_search.ranked_search(odd, items.limit(0)).count() == 0
