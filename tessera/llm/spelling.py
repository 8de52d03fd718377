"""Spelling variants: words one edit apart, each led to the common form it was likely meant to be.

Two words one edit apart agree before and after some part of the shorter one.
So words that share all but such a part meet in one group, and very large
groups are divided by smaller parts. A group is a sorted list: words with a
common beginning lie side by side, so that one row of the edit matrix serves
all of them, and a beginning more than one edit away drops them all at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved, share_package

MIN_LENGTH, MIN_COUNT = 7, 2
# A form is this many times as frequent as the word that it stands for.
FORM_RATIO = 10
# Parts of a word that may hold the edit, while all else agrees.
PARTS = 3
# Words of a group that are compared without dividing it, and words in one task's list.
GROUP_WORDS, LIST_WORDS = 20_000, 200_000
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often all texts together hold each word of Latin letters; A-Z in lower case."""
    share_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: Counter = Counter()
            for text in batch["text"]:
                held.update(WORD.findall(text.encode().lower().decode()))
            long = [(w, n) for w, n in held.items() if len(w) >= min_length]
            yield pd.DataFrame(long, columns=["word", "n"])

    counts = docs.select("text").filter("text is not null").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _grouped(words: DataFrame, parts: str) -> DataFrame:
    """Each word once for every part of it that may hold the edit, with a key over all else.

    ``parts`` is an array of (size, i, of): the i-th of so many parts of the
    shorter word, whose length is size.
    """
    rows = words.select("word", "n", F.expr(f"inline({parts})"))
    rows = rows.withColumns({"a": F.expr("size * i div of"), "b": F.expr("size * (i + 1) div of")}).filter("b > a")
    # The substring after the part is as long in either word of a pair.
    return rows.withColumn("key", F.expr("xxhash64(size, i, of, substring(word, 1, int(a)), right(word, int(size - b)))"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): both directions of every two words one letter apart, each once.

    ``words`` has distinct words with their counts n. One letter is put in,
    left out or replaced. A group of more than ``GROUP_WORDS`` words that agree
    around a part is divided by halves of that part, so no task compares an
    unbounded group and no pair is lost.
    """
    share_package(words.sparkSession)
    sizes = "array(length(word) - 1, length(word))"
    rows = _grouped(words, f"flatten(transform({sizes}, s -> transform(sequence(0, {PARTS - 1}), i -> struct(bigint(s) as size, bigint(i) as i, {PARTS}L as of))))")
    links = []
    while True:
        rows = saved(rows, "word-groups")
        large = saved(rows.groupBy("key").count().filter(F.col("count") > GROUP_WORDS).select("key"), "large-groups")
        divided = not large.isEmpty()
        small = rows.join(large, "key", "left_anti").unionByName(rows.filter("b - a = 1").join(large, "key", "left_semi")) if divided else rows
        lists = 1 + rows.count() // LIST_WORDS
        links.append(
            small.withColumn("list", F.pmod("key", F.lit(lists)))
            .groupBy("list").applyInPandas(_near_in_list, "word string, near string, near_n long")
        )
        if not divided:
            break
        halves = "transform(sequence(0, 1), h -> struct(size, 2 * i + h as i, 2 * of as of))"
        again = rows.filter("b - a > 1").join(large, "key", "left_semi").select("word", "n", F.expr(halves).alias("halves"))
        rows = _grouped(again, "halves")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _near_in_list(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare every word of a list with those that share its key."""
    rows = rows[rows.duplicated("key", keep=False)].sort_values(["key", "word"], ignore_index=True)
    if rows.empty:
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    a, b = _one_edit(rows["word"].tolist(), *(rows[c].to_numpy(np.int64) for c in ("key", "size", "a", "b")))
    word = rows["word"].to_numpy()
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": rows["n"].to_numpy()[b]})


def _shared_beginnings(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each word, the number of letters it shares with the one before it; -1 where a group starts."""
    shared = np.full(len(starts), -1, np.int64)
    at = np.flatnonzero(key[1:] == key[:-1]) + 1
    depth = 0
    while len(at):
        shared[at] = depth
        at = at[(lengths[at] > depth) & (lengths[at - 1] > depth)]
        at = at[text[starts[at] + depth] == text[starts[at - 1] + depth]]
        depth += 1
    return shared


def _one_edit(words: list[str], key: np.ndarray, size: np.ndarray, part: np.ndarray, part_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (word, other) of words of one key that are one edit apart within their part.

    ``words`` are sorted within each key. Those of the shorter length look for
    their neighbours, which serves both directions. A state is a word with a range of the
    list that shares its first ``depth`` letters, and the edit distances from
    these to the word's first depth - 1, depth and depth + 1 letters.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    text = np.frombuffer("".join([*words, "\0\0"]).encode("utf-32-le"), "<i4")
    shared = _shared_beginnings(text, starts, lengths, key)
    first = np.flatnonzero(shared < 0)
    last = np.append(first[1:], len(words))
    # All words of a group share its least common beginning, so the search starts there.
    common = np.minimum.reduceat(np.where(shared < 0, np.iinfo(np.int64).max, shared), first)
    order = np.argsort(common, kind="stable")
    begins = common[order]
    by_shared = np.argsort(shared, kind="stable")
    shared_sorted = shared[by_shared]

    def letter(word: np.ndarray, at: int | np.ndarray) -> np.ndarray:
        there = (at >= 0) & (at < lengths[word])
        return np.where(there, text[np.where(there, starts[word] + at, 0)], -1)

    found: list[tuple[np.ndarray, np.ndarray]] = []
    none = np.empty(0, np.int64)
    word = low = high = same = none
    rows = np.empty((3, 0), np.int64)
    depth, done = int(begins[0]), 0
    while len(word) or done < len(begins):
        if not len(word):
            depth = int(begins[done])
        until = np.searchsorted(begins, depth, "right")
        if until > done:  # groups whose words part at this depth
            group = order[done:until]
            counts = last[group] - first[group]
            new = np.repeat(first[group] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shorter = lengths[new] == size[new]
            new = new[shorter]
            low, high = (np.append(old, np.repeat(bound[group], counts)[shorter]) for old, bound in ((low, first), (high, last)))
            word = np.append(word, new)
            same = np.append(same, np.full(len(new), depth))
            edge = np.where(lengths[new] > depth, 1, 9)
            rows = np.concatenate([rows, [np.full(len(new), 1 if depth else 9), np.zeros(len(new), np.int64), edge]], axis=1)
            done = until
        # A word that ends here comes first in its range.
        ends = lengths[low] == depth
        over = lengths[word] - depth
        hit = ends & (abs(over) <= 1)
        hit[hit] = rows[np.clip(over[hit] + 1, 0, 2), np.flatnonzero(hit)] == 1
        a, b, p = word[hit], low[hit], same[hit]
        # The edit lies in one part of the shorter word, so each pair counts in one group only.
        right = (lengths[b] >= size[a]) & (p >= part[a]) & ((p < part_end[a]) | (p == size[a]) & (part_end[a] == size[a]))
        found.append((a[right], b[right]))
        low = low + ends
        # Divide each range by the next letter.
        cuts = np.sort(by_shared[slice(*np.searchsorted(shared_sorted, [depth, depth + 1]))])
        begin, end = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high, "left")
        live = low < high
        word, low, high, same, rows, begin, end = word[live], low[live], high[live], same[live], rows[:, live], begin[live], end[live]
        parts = end - begin + 1
        of = np.repeat(np.arange(len(word)), parts)
        step = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = np.append(cuts, 0)
        low = np.where(step == 0, low[of], cuts[np.minimum(begin[of] + step - 1, len(cuts) - 1)])
        high = np.where(step == parts[of] - 1, high[of], cuts[np.minimum(begin[of] + step, len(cuts) - 1)])
        word, same, (less, even, more) = word[of], same[of], rows[:, of]
        # The next row of the edit matrix, three cells wide.
        x, rest = letter(low, depth), lengths[word] - depth
        less = np.where(rest >= 0, np.minimum(less + (letter(word, depth - 1) != x), even + 1), 9)
        even = np.where(rest >= 1, np.minimum(np.minimum(even + (letter(word, depth) != x), more + 1), less + 1), 9)
        more = np.where(rest >= 2, np.minimum(more + (letter(word, depth + 1) != x), even + 1), 9)
        depth += 1
        same = np.where(even == 0, depth, same)
        near = (np.minimum(np.minimum(less, even), more) <= 1) & ~((high - low == 1) & (low == word))
        word, low, high, same, rows = word[near], low[near], high[near], same[near], np.array([less, even, more])[:, near]
    a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    longer = lengths[b] > lengths[a]
    return np.append(a, b[longer]), np.append(b, a[longer])


def spelling_variants(docs: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Words are runs of the letters A-Z and À-ÿ, A-Z in lower case, of at
    least ``min_length`` letters and ``min_count`` occurrences n. ``form`` is the
    most frequent word one edit away (equals: the first in code-point order) if
    it is ``FORM_RATIO`` times as frequent, ``root`` the end of the chain of
    forms, and ``n_near`` the number of words one edit away.

    Null and empty texts have no words. Repeated rows count each time. Words
    and texts may be of any length. Only the column text is read. An empty
    table gives no rows.
    """
    words = saved(word_counts(docs, min_length=min_length, min_count=min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = saved(found, "forms")
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")), found.agg(F.max("n")).first()[0] or 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): the end of each chain, by doubling the steps taken.

    Every step goes to a word ``FORM_RATIO`` times as frequent, which bounds the length of a chain.
    """
    steps = max(1, math.ceil(math.log(most, FORM_RATIO)))
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        forms = saved(forms.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "roots")
    return forms
