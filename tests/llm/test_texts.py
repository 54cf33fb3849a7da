"""Operators that judge or change one text at a time, against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from kinlink.llm import decontaminate, html_text, personal_data, quality_model, quality_rules
from kinlink.llm.suffix_array import suffix_array

ODD = [None, "", " ", "\n\n\n", "one", "a b c a b c a b c", "x\ny\nx\n\ny", "É é ß 😀 \x01 \x00", "w " * 5000, "z" * 30000, "#*$ | <a> & %"]


def documents(spark, texts, first=0):
    """Rows with null languages, a repeated row and a column named like one of ours."""
    rows = [(first + k, t, "en" if k % 2 else None, "s", k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], "doc_id long, text string, lang string, verdict string, n_words long")


def test_base_counts(spark):
    found = quality_rules.judge(documents(spark, ODD), ["doc_id", "verdict", "n_words"]).select("doc_id", "verdict.*").collect()
    assert len(found) == len(ODD) + 1
    for row in found:
        text = ODD[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [*zip(words, words[1:], words[2:])]
        often = Counter(runs)
        repeated = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rules_reject_another_make_up(spark):
    rng = np.random.default_rng(1)
    words = np.array("the a of and to in river stone walks quietly under green hills while birds sing".split())
    clean = [" ".join(rng.choice(words, 150)) + f" {k}." for k in range(60)]
    shouted = " ".join(w.upper() + "!!" for w in clean[0].split())
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*clean, shouted])], "doc_id long, text string, lang string")
    rules = quality_rules.Rules(max_repeat_percent=100)
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, rules).collect()} == set(range(60))


def test_references_do_not_depend_on_partitions(spark):
    texts = ["river " + " ".join(f"w{k}x{i}" for i in range(99)) for k in range(40)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    rules = quality_rules.Rules()
    one, many = (quality_rules.language_references(docs.repartition(n), rules)["en"] for n in (1, 40))
    assert len(one["common"]) == 1 and all(np.array_equal(one[k], many[k]) for k in one)


def test_benchmark_words(spark, monkeypatch):
    item = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = documents(spark, ["start " + item.upper() + " end", item[:40], "short-item here", None, "", "clean text " * 50])
    items = spark.createDataFrame([(2, item), (10, "short item"), (3, None), (3, "--")], "item_id long, text string")
    for block in (decontaminate.BLOCK_BYTES, 1):  # one pass, or one for each item
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = {r["doc_id"]: r["overlap"] for r in decontaminate.find(docs, ["doc_id"], items).collect()}
        assert [(found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) for k in range(6)] == [
            (16, 14, ["2"]), (8, 0, []), (3, 2, ["10"]), (0, 0, []), (0, 0, []), (100, 0, [])]
        assert [found[k]["contaminated"] for k in range(6)] == [True, False, True, False, False, False]


def test_main_text():
    weights = html_text.learn_weights(["<body><nav><a>Home</a></nav><article><p>Some words of text</p></article></body>"] * 3)
    page = """<header><h2>Site</h2></header><div id="cookie-notice">We use cookies and many words to say so.</div>
      <div class="post"><h1>Title &amp; more</h1><p>First <b>bold</b>text\n with words.<p>Second:<ul><li>One<li>Two</ul>
      <div class="ad-box">Buy now</div><form><p>Name</p></form><script>var p = "<p>no</p>";</script><p>Last.</div>
      <div class="comments"><p>I like this very much and write a lot about it</p></div><footer>us</footer>"""
    assert html_text.main_text(page, weights) == "Title & more\n\nFirst boldtext with words.\n\nSecond:\n\nOne\n\nTwo\n\nLast."
    assert [html_text.main_text(x, weights) for x in (None, "", "<p", "plain words", "<br><img>")] == ["", "", "", "plain words", ""]


@pytest.mark.parametrize("around", [
    "form", 'div class="site has-sidebar"', 'div class="no-sidebar"', 'div id="search-results"', 'div class="comments-open"'])
@pytest.mark.parametrize("content", ["article", "main", "div"])
def test_main_text_inside_forms_and_marked_elements(around, content):
    weights = html_text.learn_weights(["<body><nav><a>Home</a></nav><article><p>Some words of text</p></article></body>"] * 3)
    page = f"""<body><{around}><nav><a>Home</a></nav><div class="sidebar">Read this too</div>
      <{content}><p>The text of this page has more words than all that stands around it.</p></{content}>
      <form><label>Name</label><input><button>Send</button></form><label>Mail</label>
      <div id="comments"><article class="comment">I like it</article></div></{around.split()[0]}></body>"""
    page = page if around == "form" else page.replace("<label>Mail</label>", "")
    assert html_text.main_text(page, weights) == "The text of this page has more words than all that stands around it."


def test_main_text_in_several_blocks():
    weights = {"": 0.9, "?": -3.0}
    page = """<body><div><a>Home</a> <a>All the news of today</a></div><div class="x"><div><h1><a>A headline</a></h1></div>
      <div>Opening words.</div><div><p>The longest block has many more words than all of the others, and so it has the best run.</p></div>
      <div>Last words.</div><ul><li><a>More</a><li><a>Next page</a></ul></div><div>The end.</div><div class="footer">us</div></body>"""
    assert html_text.main_text(page, weights).split("\n\n") == [
        "A headline", "Opening words.", "The longest block has many more words than all of the others, and so it has the best run.",
        "Last words.", "The end."]


def test_long_comments_are_no_main_text():
    weights = html_text.learn_weights(["<body><nav><a>Home</a></nav><article><p>Some words of text</p></article></body>"] * 3)
    comments = '<div id="comments">' + '<article class="comment"><p>I like this and write a lot about it</p></article>' * 30 + "</div>"
    page = f'<div class="has-sidebar"><article><p>A short text.</p></article>{comments}</div>'
    assert html_text.main_text(page, weights) == "A short text."


def test_character_references_of_any_length():
    assert html_text.decoded("&#65;&#x42;&amp;" + "&#" + "0" * 9000 + "67;" + "&#" + "1" * 9000 + "; &#000000000;") == "AB&C\ufffd \ufffd"


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<article><p>Some words here</p></article>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert {tuple(r) for r in html_text.extract(pages, ["page_id", "text"]).collect()} == {(1, "Some words here"), (2, "")}
    assert html_text.extract(pages.limit(0), ["page_id"]).collect() == []


def base_spans(text):
    """The always reported spans, by Python's own pattern matching."""
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and check, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data(spark):
    # all of these are made up for the test
    texts = ["a@b.c_d@e.f x.y@z a@b.c-d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1 0000000000001.2.3.4",
             "+1 (234) 555-1234, +12 call +44 20 7946 0958.", "😀 mail me@é.com \x01a.b@c.de\x01 x",
             "4111 1111 1111 1111 and 4111-1111-1111-1112 3782 822463 10005", "1.2.3.4 " * 700, "x@y" + ".a" * 3000, *ODD,
             'password token = "0123456789abcdef0123456789abcdef01234567"']
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find(documents(spark, texts), ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        assert [s for s in found[k] if s[0] in personal_data.BASE] == base_spans(text or "")
    assert found[len(texts) - 1] == [("secret", 18, 58)]
    assert personal_data.find(documents(spark, []), ["doc_id"]).collect() == []


def test_secrets_of_any_length(spark):
    # these tokens are made up for the test
    tokens = [("eyJ0aB3_x-" * 1000)[:n] for n in (19, 20, 200, 201, 342, 9000)]
    texts = [f'auth token = "{t}"' for t in tokens]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find(documents(spark, texts), ["doc_id"]).collect()}
    assert found == {k: [("secret", 14, 14 + len(t))] if len(t) >= 20 else [] for k, t in enumerate(tokens)}


def test_quality_model_on_unseen_documents(spark):
    rng = np.random.default_rng(3)
    words = np.array("the river walks quietly under green hills while birds sing of rain and far towns".split())
    good = [" ".join(rng.choice(words, rng.integers(60, 400))) for _ in range(80)]
    bad = [" ".join(w + "###" for w in rng.choice(words, rng.integers(60, 400))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, int(k < 80)) for k in range(160)), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.train(docs, labels, usable=labels["doc_id"] % 2 == 0)
    scores = {r["doc_id"]: r["quality"]["score"] for r in quality_model.score(docs, ["doc_id"], model).collect()}
    assert len(scores) == 162 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k < 80) for k in range(1, 160, 2)]) > 0.95


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array(letters):
    rng = np.random.default_rng(letters)
    for size in [*range(12), 50, 300]:
        for _ in range(20):
            symbols = [*map(int, rng.integers(1, letters + 1, size)), 0]
            assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda k: symbols[k:])
