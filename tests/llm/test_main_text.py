"""Articles of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from settlekit.llm.main_text import extract_main_text, main_text

LONG = "A sentence of the article, with commas, that goes on for a while, as sentences do."

CASES = {
    "article": (f"<nav><ul><li><a>Home</a></ul></nav><div class='ad'>Buy, now, here!</div><article><h1>T &amp; U</h1><p><b>a\n b<br>c<p>{LONG}</article><footer>&copy; x</footer>",
                f"T & U\na b c\n{LONG}"),
    "no article element": (f"<body class='has-sidebar'><div id=header><h1>Site</h1></div><div id='content'><h1>T</h1><div class='text'><p>{LONG}</p></div>"
                           f"<div class='text'><p>Short.</p></div><div class='comments'><p>{LONG * 9}</p></div></div><div class='sidebar'><p>{LONG}</p></div></body>",
                           f"T\n{LONG}\nShort."),
    "frame named after a part": (f"<div class='with-sidebar'><div class='content'><p>{LONG}</p><p>More.</p></div><div class='sidebar'>no</div></div>", f"{LONG}\nMore."),
    "menu inside": (f"<main><p>{LONG}</p><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul><p>See <a>this</a>.</p></main>", f"{LONG}\nSee this."),
    "hidden, forms and raw text": (f"<script>'<p>no</p>'</script><style>p{{}}</style><article><p>{LONG}<form><p>Name?</p></form><p hidden>no</p><!-- <p>no --><p>1 < 2 <3</article>",
                                   f"{LONG}\n1 < 2 <3"),
    "list and table": ("<article><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></article>", "x\ny\n1\n2"),
    "no markup": ("just text &lt;b&gt;", "just text <b>"),
    "cut short": (f"<article><p>{LONG}</p><p>end <a href='x", f"{LONG}\nend"),
    "only a menu": ("<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul>", ""),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    page, text = CASES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<div>", '<a "', "<!--", "</p", "<script>", "<p>x</b>", "<", "<div>x</i>", "&amp"])
def test_time_grows_with_the_page_whatever_is_left_open(piece):
    start = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - start < 30


def test_all_rows_come_back(spark):
    rows = [(i, f"u{i}", page) for i, (page, _) in enumerate(CASES.values())]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, "x")], "page_id long, url string, html string").withColumnRenamed("url", "text_url")
    found = extract_main_text(pages, carried=("page_id", "text_url"))
    assert sorted((r["page_id"], r["text"]) for r in found.where("page_id is not null").collect()) == sorted(
        [(i, text) for i, (_, text) in enumerate(CASES.values())] + [(0, CASES["article"][1])])
    assert found.count() == len(rows) + 2 and extract_main_text(pages.limit(0), carried=("page_id",)).count() == 0
