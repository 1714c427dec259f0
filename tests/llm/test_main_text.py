"""Main text of web pages of several layouts; all pages are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest

from tabprep.llm.corpus import read_corpus
from tabprep.llm.main_text import extract_main_text, main_text

STORY = ["The river rose quickly, and by noon the lower road was gone.",
         "Nobody had expected it; the last flood, in spring, had been a small one. The mill closed.",
         "Short.", "By evening, though, the rain had stopped, and people came out to look at the damage."]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul>"
REMARKS = "".join(f"<p>I agree, and I was there, too. Number {i}, a long remark, goes here.</p>" for i in range(6))
WANTED = "\n".join(["Flood", *STORY])

LAYOUTS = {
    "article": f"<nav>{MENU}</nav><article><h1>Flood</h1>{PARAGRAPHS}</article><footer>&copy; Paper. All rights, all of them.</footer>",
    "classes": f'<div id="top-menu">{MENU}</div><div class="post"><h1>Flood</h1>{PARAGRAPHS}</div><div class="sidebar">{REMARKS}</div>',
    "remarks": f'<div class="post"><h2>Flood</h2>{PARAGRAPHS}</div><section class="reader-comments">{REMARKS}</section>',
    "unnamed": f"<div>{MENU}</div><div><h1>Flood</h1><div>{PARAGRAPHS}</div></div><div>{MENU}</div>",
    "flat": f"{MENU}<h1>Flood</h1>{PARAGRAPHS}<div><a href=/a>About us</a> | <a href=/b>Terms</a></div>",
    "header": f"<header><p>The Paper, since 1900.</p></header><article><header><h1>Flood</h1></header>{PARAGRAPHS}"
              f"<aside>Read more, now.</aside></article><div class='cookie-notice'><p>We use cookies, as all do. Accept?</p></div>",
    "broken": "<p><b>Sale, today!</b><article><h1>Flood</h1>" + "".join(f"<p><i>{p}<br>" for p in STORY),
    "form": f"<form action=/s><p>Your name, please.</p><input></form><main><h1>Flood</h1>{PARAGRAPHS}</main>",
    "scripts": f'<script>var a = "<article><p>No, not this.</p>";</script><style>p{{}}</style><!-- <p>Nor, ever, this. --><article>'
               f'<h1 title="a > b">Flood</h1>{PARAGRAPHS}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = f"<!DOCTYPE html><html class='no-sidebar'><head><title>Flood, the Paper</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == WANTED


def test_odd_pages():
    assert main_text("") == main_text("<html></html>") == main_text("<p>") == main_text("<") .replace("<", "") == ""
    assert main_text("just  text,\n no tags &lt;b&gt; &eacute;&nbsp;x") == "just text, no tags <b> é x"
    assert main_text("<article><p>One<br>two</p><ul><li>a</li><li>b<li>c</ul></article>") == "One two\na\nb\nc"
    deep = "<div>" * 3000 + "<p>deep, down</p>"
    assert main_text(deep) == "deep, down"


def test_table(spark, odd_tables):
    """Every page of the table, against the content of its article element."""
    pages = read_corpus(spark, odd_tables, "pages").withColumnRenamed("url", "text2")
    found = extract_main_text(pages.unionByName(pages.limit(3)), "page_id", "html", "text2").collect()
    source = {r.page_id: r.html or "" for r in pages.collect()}
    assert len(found) == pages.count() + 3
    for row in found:
        article = re.search(r"<article>(.*?)(?:</article>|<footer>|$)", source[row.page_id], re.DOTALL)
        blocks = re.split(r"</?(?:h1|p)>", article[1] if article else "")
        texts = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))).split()) for b in blocks]
        assert row.text == "\n".join(t for t in texts if t)


def test_names_and_no_rows(spark):
    df = spark.createDataFrame([(None, None, 1), (1, "<p>Yes, it is.</p>", 2), (1, "<p>Yes, it is.</p>", 2)], "page_id long, html string, text int")
    assert sorted(map(tuple, extract_main_text(df).collect()), key=str) == [(1, "Yes, it is."), (1, "Yes, it is."), (None, "")]
    assert extract_main_text(df.limit(0)).count() == 0
