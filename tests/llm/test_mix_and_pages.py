"""Source mixing and page text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm import mixing, site_templates


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_reaches_every_index_once(size):
    out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
    assert sorted(out.tolist()) == list(range(size))


def test_mix_meets_targets_and_never_takes_a_word_more_than_three_times(spark):
    rows = [(k, " ".join(f"w{k}_{j}" for j in range(10 + 37 * (k % 23))), s) for k, s in enumerate("aaaaaaaaaaaaaaaaaaaaaaaaaaaaaabbbbbbbbbbc")]
    rows += [(90, None, "b"), (91, "  \n", None), (92, "null source words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    goals = mixing.targets(sizes)
    pieces = mixing.mix(sizes, goals)
    want = {r.source: (r.source_size, r.target) for r in goals.collect()}
    taken = {r.source: r.n for r in pieces.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert sum(t for _, t in want.values()) == pytest.approx(sum(s for s, _ in want.values()))
    assert all(t <= 3 * s for s, t in want.values()) and all(abs(taken[s] - t) < 1 for s, (_, t) in want.items())
    per_doc = pieces.groupBy("doc_id").agg(F.sum("words").alias("n")).join(sizes, "doc_id")
    assert per_doc.where("n > 3 * size").count() == 0
    texts = mixing.mixed_documents(docs, pieces)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(mixing.n_words(F.col("text")))).first()[0] == sum(taken.values())


def test_mix_of_no_documents(spark):
    sizes = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix(sizes, mixing.targets(sizes)).count() == 0


def page(article: str, more: str = "") -> str:
    return f'<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>{more}<article>{article}</article><footer>c</footer>'


def test_text_of_one_page():
    assert site_templates.main_text(page("<h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four<p>five")) == "A & B onetwo three four five"
    assert site_templates.main_text(page("<p>text</p><div class='comments'><p>me too</p></div><form>f</form>")) == "text"
    assert site_templates.main_text("<div class='cookie-notice'>ok?</div><div><p>just text") == "just text"
    assert site_templates.main_text(None) == site_templates.main_text("") == ""


def test_words_about_the_layout_drop_no_article():
    assert site_templates.main_text("<main class='has-sidebar'><p>text</p></main>") == "text"
    assert site_templates.main_text("<div class='layout no-sidebar'><article class='tag-social'>text</article></div>") == "text"
    post = "<main><div class='no-sidebar'><article>text</article><div class='comments'><article>me too</article></div></div></main>"
    assert site_templates.main_text(post) == "text"


def test_subtrees_that_recur_on_a_host_go(spark):
    teaser = "<div><p>Read our other pages</p></div>"
    rows = [(k, f"https://a.example/{k}", f"<body>{teaser}<div><p>own text {k}</p></div>") for k in range(8)]
    rows += [(20, "https://b.example/", rows[0][2]), (21, None, None), (22, "not a url", "<p>x")]
    got = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in got.collect()}
    assert got[3] == "own text 3" and got[20] == "Read our other pages own text 0" and got[21] == "" and got[22] == "x"


def test_blocks_that_recur_inside_articles_go_and_copied_articles_stay(spark):
    block = "<div><p>Thank you for reading our paper</p></div>"
    rows = [(k, f"https://a.example/{k}", page(f"<p>own text {k} of <b>New York</b> city</p>{block}")) for k in range(8)]
    rows += [(k, f"https://b.example/{k}", page("<h1>Copied</h1><p>the same text</p>", f"<div>visit {k}</div>")) for k in range(10, 18)]
    got = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in got.collect()}
    assert all(got[k] == f"own text {k} of New York city" for k in range(8))
    assert all(got[k] == "Copied the same text" for k in range(10, 18))


def test_a_block_on_few_of_many_pages_of_a_host_goes(spark):
    menu = "<div><p>More from this section</p></div>"
    rows = [(k, f"https://a.example/{k}", page(f"<p>own text {k}</p>{menu if k < 6 else ''}")) for k in range(200)]
    got = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert all(r.text == f"own text {r.page_id}" for r in got.collect())


def test_mixed_documents_keep_a_column_named_like_an_internal_one(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "x"), (2, "d e", "t", None)], "doc_id long, text string, source string, pass string")
    sizes = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    texts = mixing.mixed_documents(docs, mixing.mix(sizes, mixing.targets(sizes)))
    assert texts.columns == docs.columns and {r["pass"] for r in texts.collect()} <= {"x", None}


def test_paragraphs_and_headings_that_articles_share_stay(spark):
    recipe = "<h2>Ingredients</h2><p>{} eggs</p><h2>Method</h2><p>Preheat the oven to 180 degrees.</p>"
    rows = [(k, f"https://a.example/{k}", page(recipe.format(k) + "<div><p>Read more recipes</p></div>")) for k in range(8)]
    got = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert all(r.text == f"Ingredients {r.page_id} eggs Method Preheat the oven to 180 degrees." for r in got.collect())
