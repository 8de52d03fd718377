"""Token counts, records and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing, records, token_counts
from tessera.llm.common import lots
from tessera.llm.tokens import ChunkEncoder, encoder


@pytest.fixture(scope="module")
def library(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=200, deadline=None)
@given(text=st.text(max_size=60))
def test_any_text_gives_the_libraries_ids_and_counts(tokenizers, text):
    words = encoder(f"{tokenizers}/word_bpe_49k.json")
    assert words.encode([text]) == words._whole([text])
    pieces = token_counts.word_counts(f"{tokenizers}/piece_bpe_32k.model")
    assert pieces.count(text) == len(pieces.model.encode(text))


def test_words_of_a_large_vocabulary_are_encoded_once(tokenizers):
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéñ"
    words = ["".join(w) for w in product(letters, repeat=4)][:800_000]
    texts = [", ".join(words[at : at + 100_000]) for at in range(0, len(words), 100_000)]
    encoder = ChunkEncoder(f"{tokenizers}/word_bpe_49k.json")
    first = [encoder.encode([t]) for t in texts]
    encoder.tokenizer = None  # from here on, only what it remembers
    assert [encoder.encode([t]) for t in texts] == first


def test_workers_keep_no_words_after_a_task(spark, tokenizers):
    """Else these take memory from whatever runs in the same processes next."""
    path = f"{tokenizers}/word_bpe_49k.json"
    docs = spark.createDataFrame([(i, f"some words of document {i}") for i in range(64)], "doc_id long, text string").repartition(16)
    assert packing.cut_pieces(docs, path).agg({"length": "sum"}).first()[0] > 64

    def kept(batches):
        for batch in batches:
            yield batch.assign(id=len(encoder(path).known))

    assert {x.id for x in spark.range(0, 64, 1, 64).mapInPandas(kept, "id long").collect()} == {0}


def test_lots_gather_batches_and_keep_all_rows():
    batches = [pd.DataFrame({"doc": [n, n], "text": ["x" * n, "y"]}) for n in range(10)]
    found = list(lots(iter(batches), size=12))
    assert [int(f["text"].str.len().sum()) for f in found] == [15, 13, 17, 10]
    assert pd.concat(found, ignore_index=True).equals(pd.concat(batches, ignore_index=True))


def test_counts_of_odd_rows(odd, none, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter(tuple(r) for r in token_counts.count_tokens(odd, model).collect())
    want = Counter((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 4096) for r in odd.collect())
    assert got == want
    assert token_counts.count_tokens(none, model).count() == 0


def test_records_come_back_as_written(spark, odd, none, tokenizers, library, tmp_path):
    model = f"{tokenizers}/word_bpe_49k.json"
    records.write_records(odd, str(tmp_path / "odd"), model)
    got = sorted(records.read_records(spark, str(tmp_path / "odd"), model).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    assert Counter((r.key, bytes(r.ids)) for r in got) == Counter((r.doc_id, np.array(library(r.text), "<u4").tobytes()) for r in odd.collect())
    keys = [r.key for r in got]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
    index = spark.read.parquet(str(tmp_path / "odd/index")).collect()
    one = next(r for r in index if r.key == 7)
    data = open(one.file.removeprefix("file:"), "rb").read()
    assert records.unframe(data, one.offset)[0] == 7
    records.write_records(none, str(tmp_path / "none"), model)
    assert records.read_records(spark, str(tmp_path / "none"), model).count() == 0


def test_damaged_records_are_refused():
    data = bytearray(records.frame(5, b"\x01\x00\x02\x00") + b"\n")
    assert records.unframe(bytes(data)) == (5, b"\x01\x00\x02\x00", len(data))
    for at in range(len(data) - 1):
        bad = bytearray(data)
        bad[at] ^= 1
        with pytest.raises(records.CorruptRecord):
            records.unframe(bytes(bad))


def test_packed_pieces_fill_sequences_without_gaps(odd, none, tokenizers, library):
    model = f"{tokenizers}/word_bpe_49k.json"
    pieces = packing.cut_pieces(odd, model, size=512).cache()
    rows = packing.pack(pieces, size=512, by=["doc_id", "piece", "ids_crc32"]).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total // 512 + 2
    want = Counter()
    for r in odd.collect():
        ids = library(r.text)
        want.update((r.doc_id, n, at, crc32(np.array(ids[at : at + 512], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 512)))
    assert Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == want
    assert packing.pack(packing.cut_pieces(none, model), by=["doc_id"]).count() == 0


@settings(max_examples=100, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 64), st.integers(1, 200), min_size=1))
def test_plans_place_every_document_once(counts):
    plan = packing.plan_places(counts, 64)
    assert plan.groupby("length")["n"].sum().to_dict() == counts
    used: Counter = Counter()
    for p in plan.itertuples():
        used.update({s: p.length for s in range(p.sequence, p.sequence + p.n)})
    assert max(used.values()) <= 64


def test_letters_whose_lower_case_holds_a_mark(tokenizers, library):
    letters = "".join(c for c in map(chr, range(0x100, 0x2FFF)) if c.isalpha() and len(c.lower()) > 1)
    texts = ["KEDİ.", "İ, İ; aİ!", *[f"Word{c}. {c}x, {c}{c}! a{c}" for c in letters + "ǅẞΣÅK"]]
    got = encoder(f"{tokenizers}/word_bpe_49k.json").encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library(t)[:-1] for t in texts]


def test_record_files_are_read_without_a_shuffle_of_their_contents(spark, tokenizers, tmp_path):
    model = f"{tokenizers}/word_bpe_49k.json"
    docs = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string")
    records.write_records(docs, str(tmp_path / "r"), model)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = records.read_records(spark, str(tmp_path / "r"), model)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
