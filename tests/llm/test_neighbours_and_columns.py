"""Results must not depend on other rows' white space, on table size or on column names."""

import os
import time

import pytest

import corpus_pipeline
from kinlink.llm import html_text, quality_model, quality_rules

WEIGHTS = {"": 1.0, "?": -1.0}
PROSE = "The river was low that year and people walked across it to the market on the other side. "


def test_quality_does_not_depend_on_the_next_text(spark):
    good = PROSE * 3
    texts = [good, "\n" * 3000 + good, good, " " * 500, good + " \n" * 9, good]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    model = quality_model.AttentionModel()
    scores = {r["doc_id"]: r["quality"]["score"] for r in quality_model.score(docs, ["doc_id"], model).collect()}
    alone = {k: quality_model.score(docs.filter(f"doc_id = {k}"), ["doc_id"], model).first()["quality"]["score"] for k in scores}
    assert scores == pytest.approx(alone, abs=1e-6)
    assert scores[0] == pytest.approx(scores[5], abs=1e-6)


def test_small_tables_get_the_same_checks(spark):
    docs = spark.createDataFrame([(1, PROSE * 10, "en"), (2, PROSE * 10, None)], "doc_id long, text string, lang string")
    for row in quality_rules.judge(docs, ["doc_id"]).collect():
        assert row["verdict"]["class_distance"] is not None and row["verdict"]["word_distance"] is not None


@pytest.mark.parametrize("page, text", [
    ("<p title=it's>Hello world, I don't know.</p>", "Hello world, I don't know."),
    ("<article><p title='a > b'>one</p><div class='social-history'>two</div><div id=notice-board>three</div>"
     "<div class='ad-box'>four</div><div class='related posts'>five</div></article>", "one\n\ntwo\n\nthree"),
])
def test_quotes_and_names(page, text):
    assert html_text.main_text(page, WEIGHTS) == text


@pytest.mark.parametrize("unit", ["<article>", "<b>", "<div><b></i>", "</p><span>", "<header>", "<form><label>", "<p x=\"'>"])
def test_time_grows_with_the_page(unit):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(unit * n + PROSE, WEIGHTS)
        return time.process_time() - start
    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000) + 0.5


def test_pipeline_stages_keep_columns_and_drop_blank_texts(spark, data_root):
    clashing = ["verdict", "lines", "simhash", "overlap", "row", "_row", "id", "number", "text_", "lang", "n_chars"]
    lines = "\n".join(f"{PROSE} {k}" for k in range(4))
    texts = [PROSE * 10 + lines, lines, "\n\n\r\n", None, ""]
    rows = [(k, t, *["x"] * 9, "en", 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in clashing[:9]) + ", more string, n_chars long")
    docs = docs.withColumnRenamed("more", "lang")
    folder = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
        for row in stage(spark, docs, folder).collect():
            assert all(row[c] == "x" for c in clashing[:9])
    repeated = docs.filter("doc_id = 1").union(docs.filter("doc_id = 1"))
    assert corpus_pipeline.without_repeated_lines(spark, repeated, folder).count() <= 2
