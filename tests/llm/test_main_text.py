"""Main text of made-up pages, and of all landed pages against the article that they mark."""

from __future__ import annotations

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from lakeshore.llm.main_text import extract_text, extract_text_job, main_text

LONG = "This is a sentence of running text, with some more words to read. " * 4


def test_made_up_pages():
    text = LONG.strip()
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(9)) + "</ul>"
    page = f"<html><body><nav>{menu}</nav><article><h1>A &amp; B</h1><p>{LONG}<b>bold<p>x  y<br>z</article><footer>(c)</footer>"
    assert main_text(page.encode()) == f"A & B {text} bold x y z"
    page = f"<body><div class='x comments'>{LONG}</div><div id=story><p>{LONG}</p><p>{LONG}</p><p>wo<i>r</i>d</p></div><form>Name</form></body>"
    assert main_text(page.encode()) == f"{text} {text} word"
    page = f"<article><p>{LONG}</p><div class='cookie-notice'>Accept</div><section id=comments><p>Nice!</p></section><script>a='</p>'</script></article>"
    assert main_text(page.encode()) == text
    assert main_text(b"") == main_text(b"<<<>") .replace("<<<>", "") == ""
    assert main_text(b"just text &lt;3") == "just text <3"


def test_names_that_tell_of_another_element_or_hold_the_article():
    text = LONG.strip()
    for page in (f"<div class='content has-sidebar'><article><p>{LONG}</article><div class='sidebar'>Side words</div></div>",
                 f"<div id=page class='no-sidebar'><div><p>{LONG}</div></div><div class='site-footer'>Imprint</div>",
                 f"<div class='sidebar'><article><p>{LONG}</article></div><p>x</p>",
                 f"<form id=all><div><p>{LONG}</div></form>",
                 f"<article><p>{LONG}</article><ol class='comment-list'><li><article class='comment-body'><p>{LONG * 3}</article></ol>"):
        assert main_text(f"<body>{page}</body>".encode()) == text


def test_pages_without_article_elements_or_telling_names():
    text = LONG.strip()
    links = "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(9))
    story, advert = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>", "<div><a href='/buy'>Buy now!</a> Only today</div>"
    cells = "".join(f"<a href='/{i}'>Part {i}</a><br>" for i in range(5))
    for page in (f"<ul>{links}</ul><div>{story}</div>{advert}", f"<ul>{links}</ul>{story}<div><a href='/a'>Home</a> <a href='/b'>News</a></div>",
                 f"<table><tr><td>{cells}<td>{story}<td>{cells}</table>",
                 f"<div>{links}</div><h1>Title</h1><div><p>{LONG}</p></div>{advert}<div><p>{LONG}</p></div><div>{links}</div>"):
        assert main_text(f"<body>{page}</body>".encode()) == f"Title {text} {text}"
    page = f"<body><div><p>{LONG * 3}<p>{LONG * 3}</div><div><p>{LONG}<p>A short end.</div></body>"
    assert main_text(page.encode()) == " ".join([text] * 7) + " A short end."


def test_all_of_an_article_stays():
    """Lists of sources, paragraphs that are mostly a link, and subheadings in an element named like a header."""
    text = LONG.strip()
    sources = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(5))
    page = (f"<body><ul>{sources}</ul><article><h1>Title</h1><p>{LONG}</p><div class='header'>Subheading</div><p>See <a href='/x'>the full text "
            f"of the new regulation</a>.</p><p>{LONG}</p><ul>{sources}</ul><div class='ad'>Buy</div></article></body>")
    assert main_text(page.encode()) == (f"Title {text} Subheading See the full text of the new regulation. {text} "
                                        + " ".join(f"Source {i}" for i in range(5)))


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a "><b \'>', "<div>", "<div><p>", "<p><button>", "<li><span>", "<script></script ", "<!-", "</a", "<ul><li>",
                                  "<div class='ad-1_1-1_1-1_1-1_1-1_1-1_1-1_1-1_1-1_1-1_1-1_1-1_1x'>", "<div class='advert_advert_advert_advert_advert-x!'>"])
def test_time_grows_with_the_page_however_broken(part):
    def seconds(size):
        start = time.process_time()
        main_text((part * (size // len(part))).encode())
        return time.process_time() - start

    seconds(10_000)
    assert seconds(400_000) < 20 * seconds(100_000) + 1 and seconds(400_000) < 10


def test_whole_tables(spark, sf_mid, odd_dir):
    pages = {r["page_id"]: r["html"] for r in pq.read_table(f"{sf_mid}/pages.parquet").to_pylist()}
    for r in extract_text_job(spark, sf_mid).collect():
        article = re.search("(?s)<article>(.*?)</article>", pages[r.page_id])
        want = " ".join(html.unescape(re.sub("<[^>]*>", " ", article[1])).split())
        assert r.text == want and r.n_chars == len(want)
        # The same page without its telling elements and names. Very short articles weigh no more than what is around them.
        bare = re.sub("<(/?)(?:nav|article|footer)>", r"<\1div>", pages[r.page_id]).replace(' class="ad"', "")
        assert want in (found := main_text(bare.encode())) and (found == want or len(want) < 240)
    assert extract_text_job(spark, odd_dir).count() == pq.read_table(f"{odd_dir}/pages.parquet").num_rows
    odd = spark.createDataFrame([(None, 1), ("", 2)], "html string, text int")
    assert [r.main_text for r in extract_text(odd).collect()] == ["", ""]
    assert extract_text(odd.limit(0)).count() == 0
