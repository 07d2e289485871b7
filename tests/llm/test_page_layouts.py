"""Main text of pages whose markup is unusual, all made up for the tests."""

import re

import pytest

from urbanlake.llm.page_text import extract

PROSE = "The old harbour was built by the people of the town and it is still in use. It has been there for as long as anyone can remember."
BODY = f"<p>{PROSE}</p><p>{PROSE}</p>"
TEXT = f"{PROSE}\n\n{PROSE}"
POLISH = "Stary port został zbudowany przez mieszkańców miasteczka i nadal działa, choć minęło wiele długich lat."
JAPANESE = "古い港は町の人々によって建てられ、今も使われています。" * 4

PAGES = {
    "name says it has a sidebar": (f'<div class="content has-sidebar"><article>{BODY}</article><div class="sidebar">{PROSE}</div></div>', TEXT),
    "search result page": (f'<div class="search-result-page"><div class="search">Find</div>{BODY}</div>', TEXT),
    "all in one form": (f'<form action="/page"><nav>Home</nav>{BODY}<input></form>', TEXT),
    "form beside the text": (f"{BODY}<form><p>{PROSE}</p></form>", TEXT),
    "language without known stop words": (f"<div><p>{POLISH}</p><p>{POLISH}</p></div>", f"{POLISH}\n\n{POLISH}"),
    "language without spaces": (f"<div><p>{JAPANESE}</p></div>", JAPANESE),
    "break opportunity": (f"<p>{PROSE} super<wbr>market</p>", f"{PROSE} supermarket"),
    "teaser card": (f'{BODY}<a href="/x"><div>Ten more harbours that you have to see when you are in the north of it this year</div></a>', TEXT),
    "link that never ends": (f'<div><a href="/x">More</div>{BODY}', TEXT),
    "longer comments": (f'{BODY}<div class="comments">{BODY * 5}</div>', TEXT),
    "longer advert": (f'<div class="ad">{BODY * 3}</div><article><h1>Harbour</h1></article>', "Harbour"),
    "short last line before the footer": (f"<div>{BODY}<p>By.</p><p>The end.</p></div><footer>{PROSE}</footer>", f"{TEXT}\n\nBy.\n\nThe end."),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    page, text = PAGES[name]
    assert extract(page) == text


def test_most_pages_keep_their_text_without_an_article_element(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    same = sum(extract(p) == extract(re.sub(r"<(/?)(article|main)\b", r"<\1div", p or "")) for p in pages)
    assert same > 0.9 * len(pages)
