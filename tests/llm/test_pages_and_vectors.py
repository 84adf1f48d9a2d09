"""Page and vector operators against brute-force versions and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from agroweather.llm import exact_topk, vector_search, warc
from agroweather.llm.main_text import main_text
from agroweather.llm.storage import written


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; short", "plain & short"),
    ("<nav><a href=x>Home</a></nav><article><h1>T&eacute;st</h1><p>One\n  two<br>three<p>End.</article><footer>c</footer>",
     "Tést\nOne two three\nEnd."),
    ("<div class='ad'>Buy this now</div><p>" + "long text " * 20 + "</p><p>Bye.</p><div class=comments><p>First!</p></div>",
     ("long text " * 20).strip() + "\nBye."),
    ("<script>var a='</p>'</script><style>p{}</style><!-- x --><p>Text", "Text"),
])
def test_main_text(html, text):
    assert main_text(html) == text


ARTICLE = "<article><h1>Head</h1><p>" + "long text " * 20 + "</p></article>"
ARTICLE_TEXT = "Head\n" + ("long text " * 20).strip()


@pytest.mark.parametrize("html, text", [
    (f"<form id=aspnetForm><nav>Menu</nav>{ARTICLE}</form>", ARTICLE_TEXT),
    (f"<div class='content has-sidebar'>{ARTICLE}<div class=sidebar>Side</div></div>", ARTICLE_TEXT),
    (f"<div class=sidebar>{ARTICLE}</div>", ARTICLE_TEXT),
    ("<p>Intro</p><form><p>" + "long text " * 20 + "</p></form>", "Intro\n" + ("long text " * 20).strip()),
    ("<main><section id=search-tips><h2 id='related-work'>Tips</h2><p>" + "long text " * 20 + "</p></section></main>",
     "Tips\n" + ("long text " * 20).strip()),
    (f"<main>{ARTICLE}<div class=comments-area><article class=comment>" + "I disagree. " * 40 + "</article></div></main>",
     ARTICLE_TEXT),
    ("<article><div class=ad>Buy<p>" + "long text " * 20 + "</article><div></div></div>",
     "Buy\n" + ("long text " * 20).strip()),
])
def test_no_element_with_the_article_is_left_out(html, text):
    assert main_text(html) == text


LONG = ("long text " * 20).strip()


@pytest.mark.parametrize("html, text", [
    (f"<article><h1>Head</h1><p>Short.</p><div id=comments><p>{LONG}</p></div></article>", "Head\nShort."),
    (f"<article><p>Short.</p><footer>{LONG}</footer><div class=sidebar>{LONG}</div></article>", "Short."),
    (f"<h1>Head</h1><p>Short.</p><div id=comments>{LONG}</div><footer>{LONG}</footer>", "Head\nShort."),
    (f"<div class=widget><h1>Head</h1><p>{LONG}</p></div><footer>Imprint</footer>", f"Head\n{LONG}"),
    ("<nav><a href=x>Home</a></nav><footer>Imprint</footer>", ""),
])
def test_long_comments_and_footers_are_no_article(html, text):
    assert main_text(html) == text


def test_short_text_below_a_heading_is_kept_without_an_article_element():
    links = "".join(f"<li><a href=x>Link {i}</a></li>" for i in range(9))
    html = f"<ul>{links}</ul><h2>Head</h2><p>One.</p><p>Two.</p><ul>{links}</ul><p>{LONG}</p><h3>Recent</h3><ul>{links}</ul>"
    found = main_text(html).split("\n")
    assert found[:3] == ["Head", "One.", "Two."] and LONG in found and "Link 8" not in found


def test_every_line_of_an_article_is_kept():
    long = ("long text " * 20).strip()
    links = [f"Link {i}" for i in range(6)]
    html = (f"<article><h1>Head</h1><div class=share>Share</div><p>{long}</p><ul>"
            + "".join(f"<li><a href=x>{link}</a></li>" for link in links)
            + "</ul><aside>Advert</aside><p>The end.</p></article><footer>Imprint</footer>")
    assert main_text(html).split("\n") == ["Head", long, *links, "The end."]


def test_archives_give_back_every_page(spark):
    long = "<p>é" + "0123456789" * 20_000
    rows = [(3, "http://a", "<p>same"), (1, "http://b", "<p>same"), (2, None, None), (4, "http://d\nx: y", ""),
            (5, "e", long), (6, "f", "WARC/1.1\r\n\r\n"), (7, "g", long)]
    pages = written(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), "test-pages")
    path = tempfile.mkdtemp(prefix="archives-") + "/all"
    warc.write_archives(pages, path, date="2025-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7] and all(r.complete for r in found.values())
    assert {k for k, r in found.items() if r.type == "revisit"} == {3, 4, 7}
    for page, _, html in rows:
        sha = hashlib.sha1((html or "").encode()).digest()
        assert found[page].payload_digest == base64.b32encode(sha).decode()
        if found[page].type == "response":
            assert bytes(found[page].payload) == (html or "").encode()
    assert found[3].refers_to_record == found[1].record_id


def test_cut_off_messages_have_no_payload():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.http_payload(head + b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.http_payload(head + b"3\r\nab") is None and warc.http_payload(b"none") is None


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 12)).round(2)
    x[100:180] = x[0]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [None] * 12), (1003, [float("nan")] * 12), rows[5]]
    return rows, written(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "test-vectors")


def best(rows, query, answers):
    x = np.array([v for _, v in rows])
    scores = x @ x[query]
    order = [i for i in np.lexsort((np.arange(len(x)), -scores.round(9))) if i != query]
    return order[:answers], scores


def test_exact_top_matches_all_scores(vectors):
    rows, table = vectors
    whole = [(i, np.floor(256 * np.array(v))) for i, v in rows]
    steps = table.where("vec_id < 1000").select("vec_id", exact_topk.whole_steps("embedding").alias("embedding"))
    found = exact_topk.exact_top(steps, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    wanted = [(q, n, i, int(scores[i])) for q in range(0, 700, 50) for order, scores in [best(whole, q, 5)]
              for n, i in enumerate(order, 1)]
    assert [tuple(r) for r in found] == wanted
    assert exact_topk.exact_top(steps.limit(0), F.lit(True), 5).count() == 0


def test_neighbours_are_found(vectors):
    rows, table = vectors
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 700, 20):
        order, scores = best(rows, q, 10)
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(order))
    assert hits >= 0.9 * 350
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True), 10).count() == 0


def test_many_lists_hold_the_neighbours_and_few_are_probed(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((40, 32))[rng.integers(0, 40, 3000)] * 2 + rng.standard_normal((3000, 32))
    x[7] *= 3
    sample, longest = x[::2], float(np.sqrt((x ** 2).sum(1).max()))
    index = vector_search.ListIndex(sample, longest, len(x), 10, 0.97, list_rows=75)
    assert len(index.centres) == 40 and index.probes <= 30
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = written(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "test-clusters")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 10, list_rows=75).collect()
    hits = sum(len({r.vec_id for r in found if r.query_id == q} & set(best(rows, q, 10)[0])) for q in range(0, 3000, 50))
    assert len(found) == 600 and hits >= 0.9 * 600


def test_a_list_gives_its_queries_a_score_to_beat():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 64))
    index = vector_search.ListIndex(vectors, float(np.sqrt((vectors ** 2).sum(1).max())), 2000, 10, 0.97)
    points, query = index.rotated(vectors), vectors[:1] * 2
    point = index.rotated(query, query=True)[0]
    beat = vector_search.score_to_beat(vectors, points, query[0], point, 11)
    scores = vectors @ query[0]
    assert (scores >= beat).sum() >= 11
    kept = vector_search.adaptive_scan(points, point, float(point @ point) + 1 - 2 * beat / index.longest ** 2)
    assert len(kept) < 1500 and len(set(kept) & set(np.argsort(-scores)[:11])) >= 10
    assert vector_search.score_to_beat(vectors[:5], points[:5], query[0], point, 11) == -np.inf


def test_adaptive_scan_gives_up_far_points_only():
    rng = np.random.default_rng(1)
    points, query = rng.standard_normal((3000, 64)).astype(np.float32), np.zeros(64, np.float32)
    far = (points ** 2).sum(1)
    limit = float(np.sort(far)[30])
    kept = vector_search.adaptive_scan(points, query, limit)
    assert set(kept) <= set(np.flatnonzero(far <= limit * 1.001)) and len(kept) >= 28
