"""Classifiers by held-out accuracy, neighbours by recall, page texts by known articles."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from martlens.llm import language, neighbours, pages, quality
from text_fixtures import texts


def test_quality_on_held_out_documents(spark, texts):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.97
    few = quality.score_quality(texts([(1, None), (2, ""), (3, "some words")]), labels.limit(0)).collect()
    assert len(few) == 3 and all(0 <= r.score <= 1 for r in few)


def test_language_of_held_out_documents(spark, texts):
    documents = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    model = language.learn_languages(documents)
    rows = language.predict_languages(documents, model).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.98
    odd = language.predict_languages(texts([(1, None), (2, ""), (3, "123 !?"), (4, "the house")]), model).collect()
    assert [r.lang_pred for r in sorted(odd)][:3] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    assert language.predict_languages(texts([(1, "the house")]), None).first().lang_pred == "und"


def test_neighbours_find_nearly_all_nearest(spark):
    folder = data_dir("sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, x = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    got = neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0").toPandas()
    hits = 0
    for query, near in got.groupby("query_id"):
        products = x @ x[ids == query][0]
        products[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -products))[:20]]) & set(near.vec_id))
        assert near["rank"].tolist() == list(range(1, 21))
    assert hits / len(got) > 0.95


@pytest.mark.parametrize("centres", [0, 100])
def test_windows_widen_until_they_hold_the_neighbours(spark, centres):
    draw = np.random.default_rng(5)
    x = draw.standard_normal((6000, 32))
    if centres:
        x = 0.05 * x + draw.standard_normal((centres, 32))[np.arange(6000) % centres]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, "vec_id % 20 = 0", block_rows=60).toPandas()
    hits = 0
    for query, near in got.groupby("query_id"):
        products = x @ x[query]
        products[query] = -np.inf
        hits += len(set(np.argsort(-products)[:20]) & set(near.vec_id))
    assert hits >= 0.9 * 20 * 300


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0]), (3, [3.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, "vec_id in (0, 4, 5)").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 3.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5)]
    assert neighbours.nearest_neighbours(table.limit(0), "true").collect() == []


def test_articles_of_whole_pages(spark):
    folder = data_dir("sf0.01")
    got = {r.page_id: r.text for r in pages.page_texts(spark, folder).collect()}
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search(r"<article>(.*?)</article>", page.html, re.DOTALL)[1].replace("<br>", " ")
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[page.page_id] == "\n".join(b for b in blocks if b)


def test_most_articles_are_found_without_their_element():
    stored = pq.read_table(f"{data_dir('sf0.01')}/pages.parquet", columns=["html"]).column("html").to_pylist()
    same = [pages.main_text(page) == pages.main_text(re.sub(r"<(/?)article>", r"<\1div>", page)) for page in stored]
    assert sum(same) > 0.9 * len(same)


def test_page_without_an_article_element():
    long_one = "The cat was in the house and it is of the kind that we were told about by you, for all of the long days."
    page = f"""<div class="top-header">Site</div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><h1>Title &amp; more</h1>
    <p>{long_one}<p>Short one.<p>{long_one}<div id=comments><p>I like it</div><script>var x="<p>no</p>"</script><footer>&copy;</footer>"""
    assert pages.main_text(page) == f"Title & more\n{long_one}\nShort one.\n{long_one}"
    assert pages.main_text("") == ""


def test_teasers_do_not_replace_the_main_text():
    long_one = "The cat was in the house and it is of the kind that we were told about by you, for all of the long days."
    teasers = "<article><h3><a href=x>Other news</a></h3><p>Read on.</article>" * 2
    assert pages.main_text(f"<div><h1>Title</h1><p>{long_one}<p>Short one.<p>{long_one}</div>{teasers}") == f"Title\n{long_one}\nShort one.\n{long_one}"
    assert pages.main_text(teasers) == "Other news\nRead on.\nOther news\nRead on."
