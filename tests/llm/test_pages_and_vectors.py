"""Main text of small invented pages, and vector search against brute force."""

from __future__ import annotations

import numpy as np

from cohortlab.llm import page_text, vector_search

ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
<article><h1>Head&amp;line</h1><p>One <b>bo</b>ld<br>word<p>Two&nbsp; &eacute;<script>var t="</p>"</script><div class="comments">Me too</div></p></article>
<footer>&copy; Us</footer></body></html>"""
PLAIN = "<body><div>Site name</div><p>{}</p><p>Read more here</p></body>"


def test_main_text(spark):
    pages = [(1, "http://a.example/x/1", ARTICLE), (2, "http://b.example/n/1", PLAIN.format("First story")),
             (3, "http://b.example/n/2", PLAIN.format("Second story")), (4, "http://c.example/1", PLAIN.format("Alone")),
             (5, None, None), (6, "", ""), (7, "http://d.example/", "plain < text"), (2, "http://b.example/n/1", None)]
    got = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    text = {(r.page_id, r.url): r.text for r in got if r.page_id != 2}
    assert text == {(1, pages[0][1]): "Head&line One bold word Two é", (3, pages[2][1]): "Second story", (4, pages[3][1]):
                    "Site name Alone Read more here", (5, None): "", (6, ""): "", (7, pages[6][1]): "plain < text"}
    assert len(got) == len(pages) and "" in {r.text for r in got if r.page_id == 2}
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_articles_inside_elements_named_after_the_frame(spark):
    html = {
        1: '<div class="layout has-sidebar"><div class="sidebar">Menu</div><article><div class="article-header"><h1>Title</h1></div><p>Text</p>'
           '<div class="comments">Me too</div></article><p>Newsletter</p></div><footer>Us</footer>',
        2: '<article><header><h1>Title</h1><nav>Up</nav></header><p class="share">Share</p><p>Text</p></article>'
           '<div class="related"><article>Teaser</article></div>',
        3: '<aside><article>Teaser</article></aside><p>Text</p>',
        4: '<div id="page-header"><main>Title<div class="ad">Buy</div></main>Late</div>Text',
    }
    pages = spark.createDataFrame([(i, f"http://{i}.example/", h) for i, h in html.items()], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(pages).collect()} == {1: "Title Text", 2: "Title Text", 3: "Text", 4: "Title"}


def test_copies_of_a_page_do_not_delete_each_other(spark):
    rows = [(1, "a/1", "First"), (2, "a/1?print", "First"), (3, "a/1?second", "First"), (4, "a/2", "Other"), (5, "b/1", "Alone"), (6, "b/1", "Alone")]
    pages = spark.createDataFrame([(i, f"http://{u}", PLAIN.format(t)) for i, u, t in rows], "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert got[4] == "Other" and got[3] == "First" and all(t in got[i] for i, _, t in rows)


def test_shared_lines_keep_order():
    assert page_text.shared_lines(list("abcxd"), list("bacd")) in ({0, 2, 4}, {1, 2, 4})
    assert page_text.shared_lines(list("aab"), list("ab")) == {0, 2} and page_text.shared_lines([], ["a"]) == set()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[7]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] + [1.0] * 15), (9200, [1.0, 2.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query in range(0, 1500, 50):
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        true = np.lexsort((np.arange(1500), -score))[:5].tolist()
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own["score"], (unit @ unit[query])[own["vec_id"]])
        found += len(set(true) & set(own["vec_id"]))
        if 100 <= query < 400:
            assert own["vec_id"].tolist() == true
    assert found >= 0.9 * 150 and got["query_id"].nunique() == 30
    few = vector_search.nearest_neighbours(frame.where("vec_id < 3"), frame.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert vector_search.nearest_neighbours(frame.limit(0), frame).count() == 0
