"""Main texts of pages that the tests build; all pages are made up."""

import pytest

from tickledger.llm.main_text import Page, main_texts

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head>
<body class="with-sidebar"><header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies.</div>{}<div class="side7"><p>{}</div>
<aside><p>Aside</aside><section id="comments"><article><p>First!</article></section>
<form><p>Write to us<textarea>now</textarea></form><footer>&copy; us</footer></body></html>"""


def own_text(html: str) -> str:
    page = Page(html)
    return page.text(page.container()[0])


def test_only_the_article():
    article = """<div class="post post-12"><header><h1>Ti&shy;tle &amp; more</h1><p>by me</p></header>
    <p>One <b>two\n\t three&nbsp;four<p>Fi<i>ve</i>.<br>Six &lt;b&gt; <a href="x>y">seven</a><span class="ad">Buy!</span>
    <ul><li>a<li>b</ul><table><tr><td>c<td>d</table><div class="share">Share</div></div>"""
    lines = ["Ti\xadtle & more", "One two three four", "Five. Six <b> seven", "a", "b", "c", "d"]
    assert own_text(AROUND.format(article, "")) == "\n".join(lines)
    assert own_text(AROUND.format(article.replace("div", "article", 1).removesuffix("</div>") + "</article>", "")) == "\n".join(lines)


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just a < b text", "just a < b text"),
        ("<p>a<!-- <p>no --><!--> b", "a b"),
        ("<article><p>cut off <b", "cut off"),
        ("<script>never ends <p>a", ""),
        ("<form action=x><article><h1>In a form</h1></article>", "In a form"),
        ("</p></div></b>stray<div>ends", "stray\nends"),
    ],
)
def test_broken_pages(html, text):
    assert own_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "<b>", "<!--", "<a href='", "<", "&", "<p></b>", "<i></i></div>"])
def test_long_broken_pages(part):
    own_text("<div>" * 20_000 + part * 50_000)


def test_pages_of_a_host_agree(spark):
    """The text around outweighs the article on one page, which the other pages of its host put right."""
    article = '<div class="c{}"><h2>Title {}</h2><p>{}</div>'
    pages = [(i, f"http://a.example/{i}", AROUND.format(article.format(i, i, "long " * 50), "Also here")) for i in range(3)]
    short, chrome = AROUND.format(article.format(9, 9, "Short."), "popular " * 200), "popular " * 200
    pages += [(9, "https://u:p@A.example:80/9", short), (10, "http://b.example/", short), (11, None, short)]
    pages += [(12, "http://a.example/other", "<p>Another layout"), (13, "http://a.example/", None), (14, None, None), (None, "x", "<p>b")]
    frame = spark.createDataFrame([(*page, 1) for page in [*pages, pages[0]]], "page_id long, url string, html string, host int")
    found = [(row.page_id, row.url, row.text) for row in main_texts(frame).collect()]
    texts = {page_id: text for page_id, _, text in found}
    assert len(found) == len(pages) + 1
    assert texts[0] == "Title 0\n" + " ".join(["long"] * 50)
    assert texts[9] == "Title 9\nShort."
    assert texts[10] == texts[11] != texts[9] and chrome.strip() in texts[10]
    assert (texts[12], texts[13], texts[14], texts[None]) == ("Another layout", "", "", "b")


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
