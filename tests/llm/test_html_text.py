"""Main text of made-up pages, and of whole tables against the article element cut out by hand."""

import os
import re
from html import unescape

from bazaar.llm import html_text, queries

ODD = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="no-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><nav><a href="/">Menu</a></nav>
<div class="post-12"><header><h2>Ti<b>tle</b></h2></header><p>One &amp; two<br>three&nbsp;&#233;<p>Four <a href='x>y'>link</a>
<script>var a = "<p>no</p>";</script><!-- <p>no</p> --><ul><li>five<li>six</ul><div id="comments"><p>First!</p></div></div>
<aside>Side</aside><form>Name <input></form><footer>&copy; x</footer></body></html>"""


def test_blocks():
    assert html_text.text_under(None, ODD).split("\n") == ["One & two three é", "Four link", "five", "six"]
    assert html_text.text_under("/html/body.no-sidebar/div.post-#", ODD).count("\n") == 3
    in_article = ODD.replace('<div class="post-12">', "<article>").replace("</div></div>", "</div></article>")
    assert html_text.text_under(None, in_article).startswith("Title\nOne & two")
    for page, text in {"": "", "plain": "plain", "a < b": "a < b", "<p>a<p>b": "a\nb", "<p>x</p><!-- cut": "x", "<p>x<scr": "x", "<div>": ""}.items():
        assert html_text.text_under(None, page) == text
    assert html_text.text_under(None, "<div>" * 3000 + "deep" + "<b " * 3000).startswith("deep")


def test_articles_in_parts_stay_whole():
    short, long = "<p>" + "first part of it " * 20 + "</p>", "<p>" + "second part of it " * 32 + "</p>"
    both = [("first part of it " * 20).strip(), ("second part of it " * 32).strip()]
    side = "<div class='sidebar-left'><p>" + "beside the article " * 5 + "</p></div>"
    for tag in ("section", "div"):
        parts = f"<{tag}>{short}</{tag}><{tag}>{long}</{tag}>"
        for page in (f"<article>{parts}</article>", f"<main>{parts}</main>", f"<div class='post'>{parts}</div>"):
            assert html_text.text_under(None, f"<body>{side}{page}</body>").split("\n") == both
    for title in ("<h1>Title</h1>", "<h2>Title</h2>", "<div><h1>Title</h1></div>"):
        for tag in ("article", "main", "div"):
            page = f"<body>{side}<{tag}>{title}<div>{long}</div></{tag}></body>"
            assert html_text.text_under(None, page).split("\n") == ["Title", both[1]]


def test_names_that_only_mention_a_part():
    text, side = "words of the article " * 20, "<div class='widget-area'><p>beside the article</p></div>"
    for name in ("content has-sidebar", "site no-sidebar", "elementor-widget elementor-widget-theme-post-content", "sidebar", "widget"):
        for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            page = f"<body><div class='{name}'>{inner}{side}</div><div id='comments'><article><p>{text * 3}</p></article></div></body>"
            assert html_text.text_under(None, page) == text.strip(), page[:90]
    assert html_text.text_under(None, f"<form class='widget'><p>{text}</p></form><div class='ad'>Buy</div>") == text.strip()


def test_comments_by_any_name():
    text, said = "words of the article " * 20, "what readers say about it " * 40
    for name in ("user-comments", "comment-body", "post-comments", "reader-comments", "wp-block-comment-list"):
        comments = f"<div class='{name}'><p>{said}</p></div>"
        for page in (f"<article><p>{text}</p>{comments}</article>", f"<div><p>{text}</p></div>{comments}", f"<article><p>{text}</p></article><article class='{name}'><p>{said}</p></article>"):
            assert html_text.text_under(None, f"<body>{page}</body>") == text.strip(), page[:60]
    for name in ("comments-open", "has-comments", "post-with-comments"):
        assert html_text.text_under(None, f"<body><div class='{name}'><p>{text}</p></div></body>") == text.strip()
    for name in ("newsletter-signup", "gdpr-notice", "ad-slot"):
        assert html_text.text_under(None, f"<article><p>{text}</p><div class='{name}'><p>{text}</p></div></article>") == text.strip()


def test_tags_end_where_they_do():
    page = "<p>One.</p><p data-x='it's'>It's the second.</p><p title=\"a>b\" x>Three</p><p a = 'c>d'>Four</p><p class=\"x>Five</p>"
    assert html_text.text_under(None, page).split("\n") == ["One.", "It's the second.", "Three", "Four", "Five"]


def test_hosts_agree(spark):
    page = lambda article, side: f"<body><div class='side'>{side}</div><div class='main'><p>{article}</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page("long article " * 40, "links"), "old") for i in range(4)]
    rows += [(9, "https://a.example/9", page("brief", "much longer text beside it " * 20), "old"), (10, None, None, None), (11, "https://b.example", "<p>own", "old")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.main_text(df).collect()}
    assert got[9] == "brief" and got[10] == "" and got[11] == "own" and len(got) == 7
    assert html_text.main_text(df.limit(0)).count() == 0


def test_whole_table(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    got = {r.page_id: r for r in queries.page_texts(spark, folder).collect()}
    assert got.keys() == html.keys()
    for k, page in html.items():
        article = re.search(r"(?s)<article>(.*)</article>", page)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[k].text == "\n".join(b for b in blocks if b) and got[k].n_chars == len(got[k].text)
