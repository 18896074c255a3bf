import re
from html import unescape

from tickflow.llm import jobs
from tickflow.llm.main_text import extract_main_text

PROSE = "The harbour was rebuilt after the storm and opened again in spring with a small market on its quay"

# Pages made up for the test, each with the text to expect.
PAGES = [
    (None, ""),
    ("", ""),
    ("<nav><a href='/'>Home</a></nav><footer>&copy; 2020 All rights reserved by the harbour office</footer>", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><header><h2>Site name</h2></header><article><header><h1>A &amp; B</h1>"
     f"</header><p>{PROSE}<p>Short.\n\n  <b>bo</b>ld&nbsp;x<br>y<script>var t='</p>'</script><div class='ad-box'>Buy {PROSE}</div>"
     f"<aside>{PROSE}</aside></article><section id='comments'><p>{PROSE}</p></section><form>Mail {PROSE}</form></body></html>",
     f"A & B {PROSE} Short. bold x y"),
    (f"<div class=menu><ul><li><a>One</a><li><a>Two</a></ul></div><div id='content'><p>{PROSE}</p><p>{PROSE} again</p></div>"
     f"<div class='cookie-notice'>We use cookies. {PROSE}</div>", f"{PROSE} {PROSE} again"),
    (f"<article><p>{PROSE} &lt;b&gt; 1 < 2 &am", f"{PROSE} <b> 1 < 2 &am"),
    (f"<article><!-- <p>no</p> --><p>{PROSE}</p><p class='un", PROSE),
]

# Wrappers around a whole page, with names or elements that elsewhere mark what isn't its text.
WRAPPERS = [
    "<div class='content has-sidebar'>{}</div>", "<div class='page-with-menu'>{}</div>", "<body class=x><div id=a class='comments-open'>{}</div>",
    "<form action='/'><nav><a href='/'>Home</a></nav>{}</form>", "<div class='sidebar-left'><article>{}</article></div>",
    "<form><main>{}</main></form>", "<html><head><title>T</title><body>{}</body></html>", "<html><head><meta charset=utf-8><div>{}</div>",
]


def test_wrappers_keep_the_text(spark):
    comment = f"<section id='comments'><article class='comment'><p>{PROSE}</p></article></section>"
    pages = [wrapper.format(f"<p>{PROSE}</p><p>{PROSE} again</p>") for wrapper in WRAPPERS]
    pages.append(f"<article><p>{PROSE}</p><p>{PROSE} again</p></article>{comment}")
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got == dict.fromkeys(range(len(pages)), f"{PROSE} {PROSE} again")


def test_pages_without_an_article(spark):
    links = lambda *names: "".join(f"<li><a href='/'>{name}</a></li>" for name in names)
    pages = {  # made-up pages whose markup says little
        f"<ul>{links('Home', 'News', 'Contact us')}</ul><p>{PROSE}</p><p>{PROSE} too</p><p><a href='/'>Imprint</a></p>": f"{PROSE} {PROSE} too",
        f"<article><p class='share-price'>{PROSE}</p><section id='related-work'><p>{PROSE} too</p></section></article>": f"{PROSE} {PROSE} too",
        f"<article><div class='notice-of-results'><p>{PROSE}</p></div><div class='share-buttons'>Send it</div></article>": PROSE,
        f"<div>{links('Home', 'Shop')}</div><h1>The harbour after the storm</h1><div>{PROSE}</div><div>{PROSE * 3}</div>": f"The harbour after the storm {PROSE} {PROSE * 3}",
        f"<ul>{links('One', 'Two', 'Three', 'Four', 'Five')}</ul>": "",
        f"<article><p>{PROSE} </p></article>" + f"<ul>{links(*'abc')}</ul>" * 3000: PROSE,
        f"<p>{PROSE}</p>" * 5000: " ".join([PROSE] * 5000),
    }
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got == dict(enumerate(pages.values()))


def test_made_up_pages(spark):
    frame = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(PAGES)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES)}
    assert extract_main_text(frame.where("false")).count() == 0


def test_whole_table(spark, medium_dir):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    for r in jobs.page_texts(spark, medium_dir).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", html[r.page_id] or "", re.S)
        want = re.sub(r"<[a-z/][^>]*(>|\Z)", lambda m: "" if m[0] in ("<b>", "</b>") else " ", article[1]) if article else ""
        assert r.text == " ".join(unescape(want).split()) and r.n_chars == len(r.text)
