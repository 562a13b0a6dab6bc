"""Articles come out, everything around them doesn't; all pages are made up for the test."""

from __future__ import annotations

import time

from aerolith.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>No</ul></nav><!-- <p>no</p> -->
<div class="ad-box">No</div><div id='cookie-notice'>No</div>
<article><header><h1>Caf&eacute;  &amp; more</h1></header><p><b>First
  line<br>goes on<p>Second &lt;b&gt; <a title="a > b" href=x>link</a>.</p><aside>No</aside><form><p>No</p></form>
<ul><li>one<li>two</ul><section class="comments"><p>No</p></section></article><footer>&copy; No</footer>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE, set()) == "Café & more\nFirst line goes on\nSecond <b> link.\none\ntwo"


def test_wrappers_named_like_other_parts():
    text = lambda body: html_text.main_text(f"<html><body>{body}</body></html>", set())
    for name in ("main", "article"):
        story = f"<{name}><p>Story</p><div class='share'>No</div></{name}>"
        assert text(f"<div class='content-sidebar-wrap'>{story}<div>No</div></div>") == "Story"
        assert text(f"<div id='search'><aside>{story}</aside></div><p>Else</p>") == "Else"
    related = "<div class='related'><article><p>No</p></article></div>"
    comments = "<div class='comments'><article class='comment-body'>No</article></div>"
    assert text(f"{related}<main><article>Story</article>{related}</main>{comments}") == "Story"
    assert text(f"<main><h1>Title</h1><div class='has-sidebar'><article>Story</article></div>{comments}</main>") == "Title\nStory"
    assert text(f"<article>Story{related}{comments}</article>") == "Story"


def test_names_inside_an_article():
    text = lambda body: html_text.main_text(f"<body><article>{body}<p>End</article></body>", set())
    assert text("<header class='entry-header'><h1 class='entry-title'>Title</h1></header>") == "Title\nEnd"
    for kept in ("h2 id='related-work'", "h2 id='navigation-in-birds'", "section id='comments-on-method'", "p id=search",
                 "div data-id='ad' class='story'"):
        assert text(f"<{kept}>Kept</{kept.split()[0]}>") == "Kept\nEnd"
    for gone in ("div class='related-posts'", "div id='comments'", "ul class='share-buttons big'", "div role=navigation"):
        assert text(f"<{gone}>No</{gone.split()[0]}>") == "End"


def test_broken_markup():
    text = lambda page: html_text.main_text(page, set())
    assert text("<p title='it's'>First</p><p class=a'b>Second</p>") == "First\nSecond"
    assert text("1 < 2 <3 </> <!doctype><a b=>x</a ><a href='/?a=1>2'>y</a></nothing>") == "1 < 2 <3 xy"
    assert text("<p>Before <a href='x>never closed</a>") == "Before"
    # Made up to take time in proportion to the square of its length: none of these may.
    for part in ("<div>", "<div class='a'>", "<a ", "<a b='", "<a b='\"", "<article>", "<p></b>", "<!-", "</a ", "<a =", "<a b ="):
        start = time.process_time()
        text("<i>" * 20_000 + part * 40_000)
        assert time.process_time() - start < 4


def test_subheadings_that_all_articles_share(spark):
    page = "<body><main><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} carrots</p><h2>Method</h2><p>Boil {0}.</p></main>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Soup {i}\nIngredients\n{i} carrots\nMethod\nBoil {i}." for i in range(8)}


def test_template_of_a_host_without_article_markup(spark):
    page = "<html><body><div class='top'><p>Welcome to Example</p></div><div class='c'><p>{}</p></div><div>All rights</div>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Story {i} &amp; more"), 1) for i in range(12)]
    rows += [(20, "http://b.example/x", page.format("Alone"), 1), (21, None, PAGE, 1), (22, "http://a.example", None, 1),
             (23, "nothing", "", 1), (None, "http://a.example/12", page.format("No id"), 1), (0, *rows[0][1:3], 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(((r["page_id"], r["text"]) for r in html_text.extract_main_text(df).collect()), key=str)
    want = [(i, f"Story {i} & more") for i in range(12)] + [
        (0, "Story 0 & more"), (20, "Welcome to Example\nAlone\nAll rights"), (21, html_text.main_text(PAGE, set())),
        (22, ""), (23, ""), (None, "No id")]
    assert got == sorted(want, key=str)
    assert html_text.extract_main_text(df.limit(0)).collect() == []


def test_copies_of_an_article_are_no_template(spark):
    page = "<html><body><div><p>Welcome</p></div><div class='c'><p>{}</p><p>{}</p></div><div>All rights</div>"
    rows = [(i, f"http://a.example/{i}", page.format(*(("Copied", "twice") if i % 2 else (f"Story {i}", f"End {i}"))))
            for i in range(16)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: "Copied\ntwice" if i % 2 else f"Story {i}\nEnd {i}" for i in range(16)}


def test_fixed_texts_inside_an_article(spark):
    page = "<html><body><main><p>Read our guide first.</p><p>Story {}</p><p>Write to us.</p></main><p>All rights</p>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i}" for i in range(8)}
