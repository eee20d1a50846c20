import pytest

from postlens.llm.html_text import article_text, main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Home</a> <p>Site</p></header><nav><ul><li><a href="/x">X</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy now</div>
<div class="post post-17"><h1>Head &amp; tail</h1><p>First <b>bold</b>
 line<br>next.<p>Second &lt;p&gt; &eacute;</p><ul><li>One<li>Two</ul><!-- <p>gone</p> -->
<script>var a = "<p>no</p>";</script><form><p>Send</p></form><div class="comments"><p>Nice post!</p></div></div>
<aside><p>More to read, a lot more to read here</p></aside><footer>&copy; us</footer></body></html>"""
TEXT = "Head & tail\n\nFirst bold line next.\n\nSecond <p> é\n\nOne\n\nTwo"


def test_article_without_surroundings(spark):
    pages = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("post-17", "post-8").replace("First", "Last")),
             (3, None, None), (4, "not a url", ""), (5, "http://b.example", "plain words"), (6, "http://a.example/3", "<p>cut <b>off</b> <a href='x")]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in main_text(rows).collect()}
    assert found == {1: TEXT, 2: TEXT.replace("First", "Last"), 3: "", 4: "", 5: "plain words", 6: "cut off"}
    assert main_text(rows.limit(0)).count() == 0


def test_menus_without_a_name_lose_the_vote(spark):
    page = "<div class=x{0}><a href=/>Home</a> <a href=/b>Other pages</a> {1}</div><div class=y><p>Text {0}</p><ul><li><a href=/c>A source</a></ul></div>"
    rows = [(i, "http://a.example/", page.format(i, "here and there" if i == 3 else "")) for i in range(9)] * 2
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((i, f"Text {i}\n\nA source") for i, _, _ in rows)


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">{}</h2>', '<section id="search-algorithm">{}</section>', '<div class="share-price">{}</div>',
    '<p id="comments-on-law">{}</p>', '<p class="notice">{}</p>', '<div class="lead">{}</div>', '<div data-class="ads">{}</div>'])
def test_article_parts_with_telling_names_stay(part):
    short, long = "Short part", "The long text of the article. " * 50
    for page in ("<body><article>{}<p>{}</p></article>", "<body><div class=top-story>{}</div><div class=body><p>{}</p></div>",
                 "<body><form action=/page.aspx>{}<div><p>{}</p></div></form>"):
        blocks = page_blocks(page.format(part.format(short), long) + "<form><p>Your name</p></form>")
        assert article_text(blocks, None) == f"{short}\n\n{long.strip()}"


@pytest.mark.parametrize("part", [
    '<div class="site-footer">{}</div>', '<ul><li class="comment">{}</li></ul>', '<div class="x cookie-notice">{}</div>',
    '<section role="navigation">{}</section>', '<div class="related-posts">{}</div>', '<form>{}</form>', "<aside>{}</aside>"])
def test_surroundings_go(part):
    assert article_text(page_blocks("<body><div><p>A text of some length</p></div>" + part.format("Not this")), None) == "A text of some length"


def test_layout_classes_do_not_drop_the_article():
    page = """<html class="no-cookies"><body class="post has-sidebar has-header"><div class="sidebar">Aside</div><main id="search">
        <article class="post share"><p>Body text</p><article class="comment"><p>Nice post!</p></article></article></main></body></html>"""
    assert article_text(page_blocks(page), None) == "Body text"


def test_article_over_several_containers_stays_whole(spark):
    parts = ["Opening words of the article. " * 3, "The long middle part of it. " * 20, "And what follows at the end. " * 5]
    page = "<body><div class=page><div class=intro><p>{}</p></div><div class=text><p>{}</p></div><div class=more><p>{}</p></div></div>"
    table = "<body><div class=page><p>{}</p><table>" + "<tr><td>{}</td></tr>" + "</table><p>{}</p></div>"
    rows = [(1, "http://a.example/1", page.format(*parts)), (2, "http://a.example/2", page.format(*parts)),
            (3, "http://b.example/1", table.format(*parts))]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["\n\n".join(x.strip() for x in parts)] * 3


def test_very_long_page():
    text = "<p>Many words.</p>" * 50_000
    assert article_text(page_blocks(text), []).count("Many words.") == 50_000
