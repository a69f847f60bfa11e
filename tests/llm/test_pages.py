"""Web archive round trip and main text of pages. All pages are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from pollpulse.llm.extraction import extract_text, main_text
from pollpulse.llm.warc import read_records, write_archive

pytest_plugins = ["corpus_tables"]

BIG = "<p>" + "long page " * 200 + "</p>"
PAGES = [(1, "http://a/1", BIG), (2, "http://a/2", BIG), (9, "http://a/\r\n9", BIG), (3, None, "small"), (4, "http://a/4", "small"),
         (5, "http://a/5", None), (6, "http://ä/6", ""), (None, "http://a/n", BIG), (7, "http://a/7", "ß" * 499), (8, "http://a/8", "ß" * 499),
         (9, "http://a/\r\n9", BIG)]


def test_records_come_back_from_the_archive(spark):
    pages = spark.createDataFrame([(*p, "other") for p in PAGES], "page_id long, url string, html string, payload string")
    archive = write_archive(pages)
    records = read_records(archive).collect()
    assert archive.payloads.count() == len({p[2] or "" for p in PAGES})
    html = {i: (h or "").encode() for i, _, h in PAGES}
    assert len(records) == len(PAGES)
    for r in records:
        assert bytes(r["payload"]) == html[r["page_id"]]
        assert r["payload_digest"] == hashlib.sha1(html[r["page_id"]]).hexdigest()
        revisit = r["page_id"] in (1, 2, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        header, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and rest == (b"" if revisit else html[r["page_id"]]) + b"\r\n\r\n"
    assert read_records(write_archive(pages.limit(0))).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain  text &amp; more", "plain text & more"), ("<p>", ""), ("a < b", "a < b"),
    ("<body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p><b>One\n two<br><p>Three &eacute;</article><footer>End</footer>",
     "Title\nOne two\nThree é"),
    ("<div class='menu'><ul><li><a>x</a><li><a>y</a></ul></div><div id=main><div>First part is long.</div><div>Second part, too.</div></div>"
     "<div class=\"comments\"><p>Great text, thanks a lot for it, really!</p></div>", "First part is long.\nSecond part, too."),
    ("<script>var a='<p>no</p>';</script><!-- <p>no</p> --><p>yes</p><style>p{}", "yes"),
    ("<article><section><p>One is here.</p><p>Two is here.</p></section><section><p>Three is here.</p><p>Four is here.</p></section></article>",
     "One is here.\nTwo is here.\nThree is here.\nFour is here."),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<body><form id=f><input name=q><label>Name</label><select><option>x</select><div><h1>Title</h1><p>The text of the page.</p></div>"
     "<button>Send</button></form></body>", "Title\nThe text of the page."),
    ("<body><div class='has-sidebar'><p>The text of the page.</p><div class='sidebar'>Other</div></div></body>", "The text of the page."),
    ("<body><div class='widget'><p>The text of the page.</p><nav>Home</nav></div></body>", "The text of the page."),
    ("<article><h1 class='entry-header'>Title</h1><p>The text of the page.</p></article>", "Title\nThe text of the page."),
    ("<div><p>The text of the page.</p></div><form><p>Your name</p></form>", "The text of the page."),
    ("<div><p>Short text.</p></div><div class=comments><p>A much longer comment on the text.</p></div>", "Short text."),
])
def test_wrappers_with_the_text_are_kept(page, text):
    assert main_text(page) == text


LONG = "A long paragraph of the article, with many more words than all others. " * 5


@pytest.mark.parametrize(("page", "text"), [
    ("<body><div><p>{0}</p></div><div><p>Short end.</p></div></body>", "{0}\nShort end."),
    ("<main><h1>Title</h1><div>{0}</div><div>Short end.</div><table><tr><td>1<td>2</table></main>", "Title\n{0}\nShort end.\n1\n2"),
    ("<article><h1><a href=/>Title</a></h1><p>By A. Writer</p><div><p>{0}</p><p>More of it.</p></div></article>",
     "Title\nBy A. Writer\n{0}\nMore of it."),
    ("<body><div><a href=/>Home</a> | <a href=/a>About</a><div><p>{0}</p></div></div><ul><li><a href=/b>Other</a></ul></body>", "{0}"),
    ("<body><div>We changed our terms.</div><article><p>{0}</p></article><div>All rights reserved.</div></body>", "{0}"),
    ("<body><div class='cookie-bar'>We use cookies.</div><p>{0}</p><div class='footer-links'>Imprint</div><div id=leftSidebar>Tip</div></body>", "{0}"),
    ("<body><div class='post-header'>Title</div><p>{0}</p><div class='no-ads'>End.</div></body>", "Title\n{0}\nEnd."),
])
def test_thin_parts_of_the_article_are_kept(page, text):
    assert main_text(page.format(LONG)) == text.format(LONG.strip())


def test_very_long_and_broken_pages(spark):
    assert main_text("<b" * 50_000) is not None
    assert len(main_text("<p>word word</p>" * 20_000)) == 20_000 * 10 - 1
    assert main_text("<div>" * 3000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "<p>a</p>", "t"), (1, None, "<p>a</p>", "t"), (None, "u", None, "t")], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).fillna(0).collect() if r["text"]) == [(1, None, "a", 1)] * 2
