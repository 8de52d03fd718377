"""Spelling variants against words compared one by one."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.conftest import sentence
from tessera.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> list:
    out = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        form = near[0] if near and -near[0][0] >= 10 * n else None
        out[w] = (form and form[1], n, len(near), form and -form[0])
    rows = []
    for w, (form, n, near, form_n) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.append((w, form, root, n, near, form_n))
    return sorted(rows)


def some_words(seed: int, count: int) -> dict[str, int]:
    """Words of few letters, so that many are one edit apart, and one chain of ever commoner forms."""
    r = random.Random(seed)
    words = {"".join(r.choices("abé", k=r.randint(7, 10))): r.choice([2, 3, 25, 400]) for _ in range(count)}
    return words | {"x" * 400: 2, "x" * 401: 30, "x" * 399 + "y": 2, "zzzzzzz": 2, "zzzzzzzz": 20, "zzzzzzzzz": 200, "zzzzzzzzzz": 2000}


def test_variants_equal_all_comparisons(spark):
    words = some_words(3, 700)
    texts = [(" ".join([w] * n)) for w, n in words.items()] + [None, "", "once upon ONCEONLY", "×aaaaaaa1short"]
    want = Counter(words) + Counter({"zzzzzzz": 0})
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == expected(want)


def test_large_groups_are_divided(spark, monkeypatch):
    words = some_words(4, 500)
    monkeypatch.setattr(spelling, "GROUP_WORDS", 12)
    monkeypatch.setattr(spelling, "LIST_WORDS", 300)
    got = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted((r.word, r.near, r.near_n) for r in got) == sorted((w, v, words[v]) for w in words for v in words if one_edit(w, v))


def test_odd_texts_are_counted(spark, odd, none):
    got = {r.word: r.n for r in spelling.spelling_variants(odd).collect()}
    assert got["repeated"] == 2 and "istanbul" not in got
    assert set(got) - {"repeated"} <= set(sentence(1, 9000).split())
    assert spelling.spelling_variants(none).count() == 0
