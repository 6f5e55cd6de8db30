"""Main text of web pages: wrappers match all pages of their host, and articles come out whole."""

import random
import re
import time

from towerflow.llm import main_text

# Made-up pages.
PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar"><nav><ul><li><a href="/a">{n}'
    '</a><li><a href="/b">B</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy {n}</div><article><header><h1>Title &amp; {n}</h1></header><p><b>First\n line<br>goes on'
    '<p>Second <span class="ad">Buy!</span> &lt;b&gt; a < b<ul><li>one<li>two</ul><div class="notice">Note</div><aside>Aside</aside><section id="comments"><p>Nice!</section>'
    "<p>Last {n}</p></article><footer>Foot</footer>"
)
TEXT = "Title & {n}\n\nFirst line goes on\n\nSecond <b> a < b\n\none\n\ntwo\n\nLast {n}"


def plain_page(n):
    """A page without any element or name that marks its article."""
    links = "".join(f'<td><a href="/{i}">Part {i + n}</a>' for i in range(n % 3 + 1))
    return f"<table><tr>{links}</table><div>Shop of the year</div><div><h2>Head {n}</h2><p>Body {n}</p><p>More {n}</p></div><center>All rights reserved</center>"


def extracted(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string, wrapper string")
    return {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}


def test_articles_without_their_surroundings(spark):
    rows = [(n, f"https://user@A.example.com:80/{n}", PAGE.format(n=n), "x", "y", "z") for n in range(5)]
    rows += [(100 + n, f"http://b.example.com/{n}", plain_page(n), None, None, None) for n in range(15)]
    odd = {200: None, 201: "", 202: "just words", 203: "<p>a<!-- open", 204: '<p>a</p><a href="x>b', 205: "<script>x", 206: "<article></article>"}
    rows += [(i, None, html, None, None, None) for i, html in odd.items()]
    found = extracted(spark, rows)
    assert all(found[n] == TEXT.format(n=n) for n in range(5))
    assert all(found[100 + n] == f"Head {n}\n\nBody {n}\n\nMore {n}" for n in range(15))
    assert [found[i] for i in odd] == ["", "", "just words", "a", "a", "", ""]


def test_no_pages(spark):
    assert extracted(spark, []) == {}


def test_wrappers_match_every_page_in_any_order_of_merging():
    chance = random.Random(1)
    for _ in range(300):
        pages = [[(name, name, 0) for name in chance.choices("abcdef", k=chance.randrange(1, 9))] for _ in range(chance.randrange(1, 7))]
        parts = []
        for page in pages:
            if not parts or chance.random() < 0.4:
                parts.append(main_text.Wrapper())
            chance.choice(parts).add_page(page)
        while len(parts) > 1:
            parts[0].merge(main_text.Wrapper.from_json(parts.pop(chance.randrange(1, len(parts))).to_json()))
        expression = parts[0].expression()
        assert "|" not in expression
        for page in pages:
            assert re.fullmatch(expression, "".join(f"{name}\n" for name, _, _ in page)), (pages, expression)


def test_malformed_pages_take_linear_time():
    started = time.process_time()
    for piece in ("<p>", "<div>", "</div>", "<ul><li>", '<a "', "<!--", "<script>", "<", "<b>x", "<div class='", "</p", "<span class=ad>", "&amp"):
        main_text.blocks(piece * 100_000)
    assert time.process_time() - started < 20
