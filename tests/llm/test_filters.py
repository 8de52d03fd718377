"""URL rules, page text, toxicity and benchmark leaks on small rows."""

from __future__ import annotations

import random

from tests.llm.conftest import sentence
from tessera.llm import benchmark_leaks, main_text, toxicity, url_rules


def test_url_rules_follow_hosts_paths_and_length(spark):
    want = {
        "https://a.Example.NET/en/x?q=/de/": ("example.net/en/", "allow"),
        "http://example.net/en": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "http://www.example.com/de/": ("example.com/de/", "block"),
        "http://myexample.com/de/": (None, "allow"),
        "x://b.org/fr/a#t": ("org/fr/", "allow"),
        "net/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, u, 0) for i, u in enumerate(want)]
    pages = spark.createDataFrame([*rows, rows[0], (None, "http://x.net/", 1)], "page_id long, url string, rule int")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(rows) + 2
    urls = dict(enumerate(want))
    for r in got:
        assert (r.rule, r.verdict) == (want[urls[r.page_id]] if r.page_id is not None else ("net/", "block"))
    assert {r.host for r in got if r.page_id == 0} == {"a.example.net"} and {r.path for r in got if r.page_id == 1} == {"/en"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_rules_need_not_end_at_a_directory(spark):
    rules = spark.createDataFrame([("a.com", "/x/ab", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x/abc"), (2, "http://a.com/x/a")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {1: "block", 2: "allow"}


def test_main_text_is_the_article_alone(spark):
    body = "<h1>A &amp; B</h1><p>First  <b>para</b>graph,\n long enough to count.<p>No.</p><p>Last one &#8212; with text in it.</p>"
    noise = '<nav><a href=/>Home</a> <a>News</a></nav><div class="cookie-notice">We use cookies on all pages, read on to learn why.</div>'
    after = '<div id="comments"><p>A reader wrote this long comment about it all.</p></div><form>Name <input></form><footer>&copy; us</footer><script>var a="<p>no</p>"</script>'
    want = "A & B First paragraph, long enough to count. No. Last one — with text in it."
    for page in (f"<body>{noise}<article>{body}</article>{after}</body>", f"<html><body>{noise}<div>{body}</div>{after}", f"{noise}<main>{body}{after}"):
        assert main_text.extract(page) == want
    pages = spark.createDataFrame([(1, None, None), (1, "u", ""), (2, "u", "<p>x &lt; y")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_pages(pages).collect()) == [("", 0), ("", 0), ("x < y", 5)]


def test_main_text_keeps_an_article_in_two_blocks():
    lead, rest = "The lead tells in a few words what happened. " * 2, "The body goes on about it at length, with all details. " * 5
    page = f"<body><nav><a href=/>Home</a></nav><div><div><p>{lead}</p></div><div><p>{rest}</p></div></div><footer>us</footer></body>"
    assert main_text.extract(page) == (lead + rest).strip()


def test_toxicity_is_learnt_and_held_out(spark, odd, none):
    r = random.Random(3)
    common = sentence(5, 60).split()
    rows, labels = [], []
    for i in range(900):
        words = r.choices(common, k=60) + sentence(1000 + i, 5).split()
        if i % 5 == 0:
            words[r.randrange(60)] = words[r.randrange(60)] = "nastyword"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_documents(docs, marks).collect()
    held = [x for x in got if x.held_out]
    assert 200 < len(held) < 400
    assert sum(x.predicted == (x.doc_id % 5 == 0) for x in held) >= 0.97 * len(held)
    assert toxicity.score_documents(odd, marks).count() == odd.count()
    assert {x.score for x in toxicity.score_documents(odd, marks.limit(0)).collect()} == {0.5}
    assert toxicity.score_documents(none, marks).count() == 0


def test_leaks_are_found_with_other_values(spark, odd, none):
    question = "How many apples does farmer Alice have if she buys 12 apples and gives 5 apples to her neighbour Bob on the way home"
    other = question.replace("Alice", "Clara").replace("12", "90").replace("5", "31").replace("Bob", "Hugo")
    mixed = question.replace("12", "90").replace("farmer Alice", "farmer Bob")
    docs = [(1, f"{sentence(1, 80)}. {question}. {sentence(2, 80)}"), (2, f"{sentence(3, 50)}. {other}."), (3, mixed), (4, sentence(4, 300)), (5, question[:50]), (6, None), (1, question)]
    bench = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in got) == [(1, 7, True), (2, 7, False)]
    assert benchmark_leaks.find_leaks(odd, bench).count() == benchmark_leaks.find_leaks(none, bench).count() == 0


def test_leaks_are_found_with_longer_values_and_added_words(spark):
    question = "How many apples does farmer Alice have if she buys 25 apples and gives 5 apples to her neighbour Bob on the way home"
    longer = question.replace("Alice", "Mary Ann").replace("25", "twenty five")
    added = "On the last day of the fair a baker sells 40 loaves before noon and then really twice as many loaves after lunch so how many loaves were sold"
    docs = [(1, f"{sentence(1, 40)}. {longer}. {sentence(2, 40)}"), (2, f"{sentence(3, 30)}. {added}"), (3, f"{longer}. {question}")]
    bench = spark.createDataFrame([(7, question), (8, added.replace("really ", ""))], "item_id long, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in got) == [(1, 7, False), (2, 8, True), (3, 7, True)]


def test_long_urls_are_judged_quickly(spark):
    rules = spark.createDataFrame([("x.com", "/a/b/", "block")], "host string, path string, verdict string")
    urls = ["http://" + "s." * 20_000 + "x.com/a/b/" + "c/" * 20_000, "http://x.com/a/" + "b/" * 20_000, "http://x.com/a" + "/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {0: "block", 1: "block", 2: "allow"}
