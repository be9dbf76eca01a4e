"""Main texts and revisits on made-up pages and records."""

import datetime as dt
import time

import pytest

from loglens.llm.main_text import extract, extract_main_text, learn_weights
from loglens.llm.warc import resolve_revisits

PAGE = """<html><head><title>Site</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/">Home page</a></li></ul></nav>
<div class="ad">Buy this very good thing now</div>%s<h1>A &amp; B</h1><p>First   <b>bold</b>
paragraph.<aside>See also other things</aside><p>Last one%s<section id=comments><p>Nice post</p></section><footer>&copy; Us</footer></body>"""


def test_article_text_without_its_surroundings(spark):
    rows = [(1, PAGE % ("<article>", ".</article>"), "x"), (2, PAGE % ("<div>", ".</div>"), "y"), (3, None, "z"), (4, "", None), (5, "<p", "t")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r[0]: r[2] for r in extract_main_text(pages, learn_weights(pages)).collect()}
    article = "A & B\nFirst bold paragraph.\nLast one."
    assert got == {1: article, 2: article, 3: "", 4: "", 5: ""}


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article class="post share-on">%s</article><div class="sidebar">Side bits</div></div>',
    '<div class="sidebar-left"><main>%s</main></div>',
    '<div id="masthead">Site name</div><div class="post">%s</div><ol class="commentlist"><li>Nice post</li></ol><div class="widget-area">Recent</div>',
    '<article>%s</article><section><article class="comment"><p>A long and winding reply to the text above</p></article></section>',
    '<div class="cookieBanner">We use cookies</div><div>%s</div><div role="contentinfo">All rights reserved</div>',
])
def test_layouts(spark, page):
    """Made-up pages whose names tell more or less about their parts."""
    weights = learn_weights(spark.createDataFrame([], "html string"))
    advert = f'<div class="ad-slot">{"buy " * 300}</div>'
    body = f'<header class="entry-header"><h1>Title</h1></header><p>First paragraph of it.</p>{advert}<p>Second one.</p>'
    assert extract(f"<html><body class='has-sidebar'>{page % body}</body></html>", weights) == "Title\nFirst paragraph of it.\nSecond one."


def test_loose_text_beside_articles_says_nothing_of_pages_without_one(spark):
    """Made-up pages."""
    named = "<body>By A. Writer, on the first of May, in the city<article><p>%s</p></article></body>" % ("word " * 50)
    weights = learn_weights(spark.createDataFrame([(named,)] * 20, "html string"))
    assert extract("<body><div><h1>Title</h1><p>First paragraph of it.</p></div></body>", weights) == "Title\nFirst paragraph of it."
    assert extract(named, weights) == " ".join(["word"] * 50)


@pytest.mark.parametrize("page", [
    '<form id="aspnetForm"><div class="menu">Home page</div><article>%s</article></form>',
    '<form id="aspnetForm"><div class="menu">Home page</div><div>%s</div></form>',
    '<main><form>%s</form></main>',
    '<nav><ul><li>Home page</ul><article>%s</article><div id="comments"><article>Nice post</article></div>',
    '<div class="ad">Buy this<article>%s</article>',
    '<div>%s</div><aside><article>See also</article></aside>',
    '<article>%s</article><aside><article>See also</article></aside><form>Your name and your reply</form>',
    '<article>%s</article><section id="comments"><article>A reply that has many more words than the short text above it has</article></section>',
])
def test_articles_inside_other_elements(spark, page):
    """Made-up pages, some with elements that are never closed."""
    beside = "<body>By A. Writer, on the first of May<article>A few words</article></body>"
    weights = learn_weights(spark.createDataFrame([(beside,)] * 50, "html string"))
    assert extract(f"<body>{page % '<h1>Title</h1><p>First paragraph of it.</p>'}</body>", weights) == "Title\nFirst paragraph of it."


def test_names_that_tell_of_an_articles_subject(spark):
    """A made-up page whose ids come from its headings."""
    weights = learn_weights(spark.createDataFrame([], "html string"))
    kept = ['<h2 id="discussion">%s</h2>', '<section id="related-work"><p>%s</p></section>', '<h2 id="social-impact">%s</h2>',
            '<section id="discussion"><p>%s</p></section>', '<div id="notice" class="section level2"><p>%s</p></div>', '<p class="share-price">%s</p>']
    dropped = ['<section id="comments"><p>%s</p></section>', '<div class="related-posts">%s</div>', '<div id="div-gpt-ad-300x250">%s</div>',
               '<div class="share-buttons">%s</div>', '<div class="newsletter">%s</div>']
    parts = [p % f"kept {i}" for i, p in enumerate(kept)] + [p % "Dropped" for p in dropped] + ["<p>The end</p>"]
    page = f'<article class="post category-comment">{"".join(parts)}</article>'
    assert extract(page, weights).split("\n") == [f"kept {i}" for i in range(len(kept))] + ["The end"]


def test_very_long_page(spark):
    weights = learn_weights(spark.createDataFrame([], "html string"))
    assert extract("<article>" + "<p>a word</p>" * 50_000, weights).count("\n") == 49_999


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        (1, "http://www.Example.com/a/?utm_source=x#top", day(1), 200, {"ETag": '"1"', "Content-Type": "text/html", "Age": "0"}, "p1"),
        (2, "https://example.com/a", day(2), 304, {"etag": 'W/"1"', "Content-Length": "0", "Age": "5"}, None),
        (3, "example.com/a", day(3), 200, {"ETag": '"2"'}, "p2"), (4, "example.com/a", day(4), 304, {"ETag": '"1"'}, None),
        (5, "example.com/a", day(5), 304, {}, "p2"), (6, "example.com/b", day(1), 304, {}, None), (7, None, day(2), 304, None, None),
        (8, "example.com/a", day(6), 500, {}, "p3"), (9, "example.com/a", day(7), 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, date timestamp, status int, headers map<string,string>, digest string")
    got = {r.record_id: (r.verdict, r.source_id) for r in resolve_revisits(records).collect()}
    assert got == {2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("no response", None), 7: ("no response", None), 9: ("unchecked", 3)}
    merged = resolve_revisits(records).filter("record_id = 2").first().merged_headers
    assert merged == {"etag": 'W/"1"', "content-type": "text/html", "age": "5"}
    assert resolve_revisits(records.filter("false")).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<article><p>First<p class="related-posts">See also<p>Last</article>', "First\nLast"),
    ('<article><ul><li>First<li class="share-buttons">Share it<li>Last</ul></article>', "First\nLast"),
    ('<article><table><tr><td>One<td class="ad">Buy this<td>Two<tr><td>Three</table></article>', "One\nTwo\nThree"),
    ('<article><ul><li><p>First<ul><li>Inner</ul>rest<li class="ad-slot"><p>Buy this<li>Last</ul></article>', "First\nInner\nrest\nLast"),
    ('<div><div><a href="/">Home</a> <a href="/a">About</a> <a href="/c">Contact</a></div><div><p>The text of the page, with <a href="/x">a link</a> '
     'in it and one at its <a href="/y">very end</a></p></div><div><a href="/t">Terms</a> <a href="/p">Privacy</a></div></div>',
     "The text of the page, with a link in it and one at its very end"),
])
def test_closing_tags_left_out_and_unnamed_menus(spark, page, text):
    """Made-up pages."""
    assert extract(f"<body>{page}</body>", learn_weights(spark.createDataFrame([], "html string"))) == text


def test_long_pages_take_linear_time(spark):
    weights = learn_weights(spark.createDataFrame([], "html string"))
    for part in ("<p>some <b>bold</b> and <i>other</i> words", "<div>some <b>bold</b> words", "<ul><li>some words"):
        start = time.process_time()
        assert extract(f"<article>{part * 50_000}</article>", weights).count("some") == 50_000
        assert time.process_time() - start < 6
