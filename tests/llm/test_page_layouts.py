"""Main text of pages in layouts that are easily mistaken; all pages are made up for the test."""

import pytest

from tokenledger.llm.html_text import extract_text, main_text, parse

STORY = "A story that goes on for a while, and then for a while longer, until it has been told."


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=aspnet><div class=menu>Home</div><div><p>{STORY}</p></div></form></body>",
        f"<body><form><div class='layout with-sidebar'><p>{STORY}</p><div class=sidebar>Latest</div></div></form></body>",
        f"<body><div class='layout with-sidebar'><article><p>{STORY}</p></article><div class=sidebar>Latest</div></div></body>",
        f"<body><article><p>{STORY}</p></article><article class=comment><p>I do not agree.</p></article></body>",
        f"<body><main><p>{STORY}</p><article class=ad><p>Buy this.</p></article></main></body>",
        f"<body><form class=search><label>Search</label></form><div><p>{STORY}</p></div><div class=comments>{STORY * 20}</div></body>",
    ],
)
def test_only_the_story(page):
    assert main_text(parse(page)) == STORY


def test_what_recurs_on_a_site_is_deleted(spark):
    """The expected text is found by counting, for each block, the pages that hold it."""
    blocks = ["Our office is open from nine to five.", "Written by people.", "Only here and there."]
    rows = []
    for i in range(40):
        shown = [text for k, text in enumerate(blocks) if k < 2 or i < 3]
        rows.append((i, "https://site.test/p", f"<form><div><p>{STORY} Part {i}.</p></div>" + "".join(f"<div><b>{text}</b></div>" for text in shown) + "</form>"))
    found = {row.page_id: row.text for row in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, _, page in rows:
        kept = [text for text in blocks if text in page and sum(text in other for *_, other in rows) < 5]
        assert found[i] == " ".join([f"{STORY} Part {i}.", *kept])
