"""Personal data against patterns applied text by text. All persons, numbers and secrets here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.conftest import sentence
from tessera.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str | None) -> list[str]:
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            out += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")] if good else []
    return [s for _, _, s in sorted(out)]


def awkward_texts() -> list[str | None]:
    r = random.Random(8)
    parts = ["4111 1111-1111 1111", "4111111111111112", "1.2.3.4", "999.1.1.1", "001.0.00255.000", "+49 (30) 123.456-78", "+1", "a.b@c.de", "@", ".", "-", " ", "x_y", "🙂", "é", "0", "12", "+", "\n", "a@b", "1.2.3.4.5.6.7.8"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 14))) for _ in range(600)]
    return [*texts, "a@b.c_d@e.f_g@h.i", "7" * 3000, "a." * 2000 + "@", "1 " * 3000, "a@b.cd " * 3000, "+1" + "-" * 3000, None, "", "a@b.c"]


def test_base_spans_equal_the_patterns(spark):
    texts = awkward_texts()
    docs = spark.createDataFrame([(i % 500, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = personal_data.find_personal_data(docs).collect()
    listed = [(r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in BASE]) for r in got]
    assert sorted(listed) == sorted((i % 500, base_spans(t)) for i, t in enumerate(texts))


def test_very_long_runs_take_linear_time(spark):
    runs = ["7" * 300_000, "a." * 300_000 + "@", "1 " * 300_000, "+1" + "-" * 300_000, "1." * 300_000, "Ab" * 300_000, "a@" * 300_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(runs)], "doc_id long, text string")
    found = {r.doc_id: {s.kind for s in r.spans} for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(runs) and found[4] == {"ip"} and not any(found[i] & {"email", "card", "phone"} for i in found)


def test_digests_and_counts(spark, tmp_path):
    text = "Write to ann@example.org or call +1 (555) 010-9999, card 4111 1111 1111 1111."
    rows = [(1, text), (2, None), (None, "10.0.0.1")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    want = ",".join(base_spans(text))
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 0, 1, 1)
    assert got[1].spans == want and got[1].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[2].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[None].n_ip == 1


def test_votes_are_weighed_by_how_often_they_agree():
    counts = {(1, 1, 0): 300, (-1, -1, 0): 700, (1, 0, 1): 40, (-1, 1, -1): 5, (0, 0, 0): 5000, (0, 0, 1): 60}
    p = personal_data.estimate(counts)
    assert p[1, 1, 0] > 0.9 and p[-1, -1, 0] < 0.1 and p[0, 0, 1] > p[0, 0, 0] > p[0, 0, -1]
    assert personal_data.estimate({})[()] == pytest.approx(personal_data.PRIOR)


def test_added_spans_are_learnt(spark, odd, none):
    r = random.Random(4)
    names = [n.capitalize() for n in personal_data.GIVEN_NAMES]
    docs, persons, others = [], {}, {}
    for i in range(1200):
        before, after = sentence(i, 12), sentence(5000 + i, 6)
        if i % 3 == 0:  # a third of the persons has a name that no list holds
            first = r.choice(names) if i % 9 else sentence(9000 + i, 1).capitalize()
            text, span = f"{before} written by {r.choice(['Mr ', 'Dr ', ''])}{first} Qvist {after}", f"{first} Qvist"
            persons[i] = f"name:{text.index(span)}:{text.index(span) + len(span)}"
        elif i % 3 == 1:
            secret = "".join(r.choices("0123456789abcdef", k=40))
            text = f'{before} token = "{secret}" {after}'
            persons[i] = f"secret:{text.index(secret)}:{text.index(secret) + 40}"
        else:
            text = f"{before} in {r.choice(['New', 'North', 'Lake'])} Harbour {after} and some-long-hyphened-words-here"
            others[i] = text
        docs.append((i, text))
    got = {d.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in d.spans] for d in personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sum(got[i] == [span] for i, span in persons.items()) >= 0.95 * len(persons)
    assert sum(got[i] == [] for i in others) >= 0.99 * len(others)
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(none).count() == 0
