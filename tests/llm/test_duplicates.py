"""Near-duplicates, repeated text and vector links against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import sentence
from tessera.llm import groups, near_duplicates, repeated_text, vector_links


def _edited(text: str, edits: int, seed: int) -> str:
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = "edit" + str(r.random())[2:8]
    return " ".join(words)


def test_near_duplicates_form_groups(spark, odd, none):
    base = sentence(11, 400)
    rows = [(10 + i, _edited(base, i % 4, i)) for i in range(60)] + [(5, base), (6, base.upper())]
    rows += [(100 + i, sentence(100 + i, 200)) for i in range(40)] + [(200, _edited(base, 200, 1)), (201, None), (202, ""), (203, "a b"), (204, "a b"), (203, "a b")]
    got = {r.doc_id: (r.group_id, r.kept) for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i][0] for i in (5, 6, *range(10, 70))} == {5}
    assert all(got[i] == (i, True) for i in (*range(100, 140), 200, 201, 202, 203)) and got[204] == (203, False)
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_are_found_among_many_that_share_most_text(spark, monkeypatch):
    """Any two texts align to 0.79, the two of a pair to 0.82."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 60)
    common = sentence(20, 357)
    rows = [(2 * i + k, f"{common} {sentence(3000 + i, 8)} {sentence(4000 + 2 * i + k, 39)}") for i in range(80) for k in (0, 1)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i in range(160)}


def test_a_family_is_joined_by_few_links():
    texts = [_edited(sentence(30, 400), 3, i) for i in range(200)]
    shingles = [near_duplicates.labelled_shingles(t) for t in texts]
    keys = [near_duplicates.order_sketches(s) for s in shingles]
    rows = [(k, int(keys[i][k] >> np.uint64(1)), 0, 0, 0, i, i, keys[i].tobytes(), s.tobytes()) for i, s in enumerate(shingles) for k in range(len(keys[i]))]
    lot = pd.DataFrame(rows, columns=["sketch", "bucket", "i", "j", "block", "id", "component", "keys", "shingles"])
    marks = [near_duplicates.signature(s) + near_duplicates.signature(s, near_duplicates.LONG_PARTS) for s in shingles]
    links = near_duplicates._joining(lot.assign(signature=[marks[i] for i in lot["id"]]))
    assert len(links) == 199 and set(links["a"]) | set(links["b"]) == set(range(200))


def test_alignment_is_order_aware():
    a = near_duplicates.labelled_shingles(sentence(1, 100))
    assert near_duplicates.aligned(a, a) == 1
    assert near_duplicates.aligned(a, a[::-1].copy()) < 0.1
    assert near_duplicates.aligned(a, np.delete(a, [3, 50])) == 94 / 96


@settings(max_examples=100, deadline=None)
@given(text=st.lists(st.sampled_from([97, 98]), min_size=1, max_size=300).map(lambda x: np.array(x, np.uint8)))
def test_suffixes_are_sorted_to_the_depth(text):
    order = repeated_text.suffix_array(text, 50)
    data = bytes(text)
    starts = [data[i : i + 50] for i in order]
    assert sorted(order.tolist()) == list(range(len(data))) and starts == sorted(starts)


def _brute(rows: list[tuple]) -> dict:
    seen: dict[bytes, int] = {}
    for doc, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            w = data[p : p + 50]
            seen[w] = min(doc, seen.get(w, doc))
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if seen[data[p : p + 50]] < doc:
                gone[p : p + 50] = True
        out[doc] = hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()
    return out


def test_repeated_text_matches_brute_force(spark, odd, none):
    r = random.Random(8)
    passages = [sentence(50 + i, 14) for i in range(6)] + ["ab" * 60, "z" * 130, "é" * 40]
    rows = []
    for i in range(120):
        parts = [sentence(500 + i, r.randint(0, 12)), r.choice(passages)[r.randint(0, 9) :], sentence(900 + i, 3), r.choice(passages)]
        rows.append((i * 3 % 120 if i % 3 else 1000 + i, " ".join(parts)))
    rows = list(dict(rows).items()) + [(2000, None), (2001, "x" * 49), (2002, "x" * 50), (2003, "x" * 50)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: hashlib.sha256(repeated_text.remaining(x.text or "", x.spans)).hexdigest() for x in found} == _brute(rows)
    rest = repeated_text.remove_repeats(odd)
    assert rest.columns == odd.columns and rest.count() == odd.count()
    assert repeated_text.remove_repeats(none).count() == 0


def test_a_crowded_anchor_is_compared_across_shards(spark, monkeypatch):
    """One line stands in very many different surroundings, some of which two documents share in part."""
    monkeypatch.setattr(repeated_text, "CROWD", 5)
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", 20)
    line = sentence(80, 9)
    rows = [(i * 7 % 120, f"{sentence(700 + i, 4)} {sentence(800 + i % 9, 3)} {line} {sentence(900 + i % 7, 2)} {sentence(990 + i, 4)}") for i in range(120)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: hashlib.sha256(repeated_text.remaining(x.text, x.spans)).hexdigest() for x in found} == _brute(rows)


def test_a_passage_with_many_continuations_sends_no_single_strings(spark, monkeypatch):
    """What each document adds after a common passage is its own, so it must not be listed string by string."""
    monkeypatch.setattr(repeated_text, "CROWD", 5)
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", 5)
    steps, saved = [], repeated_text.saved
    monkeypatch.setattr(repeated_text, "saved", lambda df, name: steps.append(name) or saved(df, name))
    rows = [(i, f"{sentence(81, 12)} {sentence(600 + i, 12)}") for i in range(40)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert "crowded-anchors" in steps and "parted-crowds" in steps and "crowded-strings" not in steps
    assert {x.doc_id: hashlib.sha256(repeated_text.remaining(x.text, x.spans)).hexdigest() for x in found} == _brute(rows)


def test_a_crowd_that_fits_a_shard_is_compared_there(spark, monkeypatch):
    """It needs no rounds of its own, which would make several rows of each of its surroundings."""
    monkeypatch.setattr(repeated_text, "CROWD", 5)
    steps, saved = [], repeated_text.saved
    monkeypatch.setattr(repeated_text, "saved", lambda df, name: steps.append(name) or saved(df, name))
    line = sentence(82, 9)
    rows = [(i * 7 % 40, f"{sentence(700 + i % 9, 3)} {line} {sentence(900 + i % 7, 2)} {sentence(990 + i, 4)}") for i in range(40)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert "parted-crowds" not in steps
    assert {x.doc_id: hashlib.sha256(repeated_text.remaining(x.text, x.spans)).hexdigest() for x in found} == _brute(rows)


def test_text_repeated_within_a_document_goes_at_every_place(spark):
    line, around = sentence(70, 14) + "\n", sentence(71, 20) + "\n"
    rows = [(1, sentence(72, 9) + line + sentence(73, 9)), (2, (around + line) * 3 + sentence(74, 9)), (3, "ab" * 90 + sentence(75, 9)), (4, "xab" + "ab" * 200), (5, line * 4)]
    rows += [(6, "q" * 300), (7, "q" * 70 + "r" + "q" * 90)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: hashlib.sha256(repeated_text.remaining(x.text, x.spans)).hexdigest() for x in found} == _brute(rows)


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.standard_normal((30, 16))
    vectors = np.concatenate([centres.repeat(12, axis=0) + 0.02 * r.standard_normal((360, 16)), r.standard_normal((300, 16))]).astype(np.float32)
    labels = r.integers(0, 3, len(vectors))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [None] + [1.0] * 15, 1), (9003, [float("nan")] * 16, 1), (9004, rows[0][1], None), (9005, [1.0, 2.0], 1)]
    got = {x.vec_id: x for x in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k, _, _ in odd)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(none).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(80)] + [(700, 700)]
    got = {r.id: r.component for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{500 + i: 500 for i in range(80)}}


def test_any_column_name_may_stand_beside_the_text(spark):
    passage = sentence(77, 40)
    rows = [(i, f"{sentence(i, 9)} {passage}", i, "x", i) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long, _doc string, _text_id long")
    got = repeated_text.remove_repeats(docs)
    assert got.columns == docs.columns
    assert [(r.spans, r._doc, passage in r.text) for r in sorted(got.collect())] == [(0, "x", True), (1, "x", False), (2, "x", False)]


def test_a_short_phrase_in_other_surroundings_is_not_compared(spark):
    """Thirty equal bytes alone never make a common string of fifty, so no text has to be sent for them."""
    phrase = "the quick brown fox jumps over"
    rows = [(i, 0, f"{sentence(700 + i, 12)} {phrase} {sentence(900 + i, 12)}") for i in range(60)]
    dealt = repeated_text._deal_anchors(spark.createDataFrame(rows, "doc long, text_id int, text string").repartition(4), 3)
    assert dealt.groupBy("lot").applyInPandas(repeated_text._settle, repeated_text.MARKS).count() == 0


def test_rows_that_share_their_key_keep_their_own_spans(spark):
    passage = sentence(40, 12)
    rows = [(1, passage), (2, f"{passage} {sentence(41, 5)}"), (2, f"{sentence(42, 9)} {passage}"), (3, sentence(43, 20)), (None, passage)]
    found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {(x.doc_id, x.text): repeated_text.remaining(x.text, x.spans).decode() for x in found}
    assert kept == {r: r[1].replace(passage, "") if r[0] == 2 else r[1] for r in rows}
