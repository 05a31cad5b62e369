"""Main text of made-up pages with a known article, also through Spark."""

import random
import time

import pytest

from etlforge.llm.html_text import extract, main_text

LONG = "A long enough paragraph, with commas, and many words, to be taken for an article. " * 2
BODY = f"<p>{LONG}</p><p>And a short one.</p>"
WANT = f"{LONG.strip()}\nAnd a short one."


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article>{}</article><div class=sidebar>Aside</div></div>",
    "<div id='page-with-nav'><nav>Menu</nav><main>{}</main></div>",
    "<body><nav><a href=x>Home</a></nav><div class='post social-science'>{}</div><footer>Site</footer></body>",
    "<form id=aspnet><div class=menu><a href=x>Home</a></div><div>{}</div><input value=q></form>",
    "<p>Log in to read more</p><article>{}</article><p>Copyright 2024, Site</p>",
    "<article>{}</article><div class=comments><article><p>Nice post, really, truly, so good, yes, and longer than the text. </p></article></div>",
    "<article>{}</article><div class=related><article><p><a href=x>Other news, here</a></p></article></div>",
    "<div class='widget social'><div class='no-sidebar share'>{}</div></div>",
])
def test_names_of_the_layout_dont_lose_the_article(page):
    assert main_text(page.format(BODY)) == WANT


def test_sections_in_separate_wrappers_stay():
    page = f"<div><div class=a><div><p>{LONG}One</p></div></div><div class=ad>Buy</div><div class=b><div><p>{LONG}Two</p></div></div><div><a href=x>More</a></div></div>"
    assert main_text(page) == f"{LONG}One\n{LONG}Two"
    assert main_text(f"<section><article><p>{LONG}1</p></article><article><p>{LONG}2</p></article></section>") == f"{LONG}1\n{LONG}2"


@pytest.mark.parametrize("tag", ["div", "b", "p", "li", "div class=nav"])
def test_deep_nesting_takes_no_longer_than_its_length(tag):
    began = time.process_time()
    assert main_text(f"<{tag}>" * 50_000 + LONG + "</p></span>" * 1000).startswith("A long")
    assert time.process_time() - began < 3


def test_random_pages_keep_exactly_their_article():
    rng = random.Random(3)
    around = ["<nav><ul><li><a href=x>Menu, item</a></ul></nav>", "<header><h1>Site</h1></header>", "<aside>See, also, this</aside>", "<footer>&copy; Site, 2024</footer>",
              "<div class='ad-box'>Buy, now</div>", "<div id=comments><p>First, comment, here</p></div>", "<script>var a = '<p>';</script>", "<form><label>Name</label><input></form>"]
    for _ in range(200):
        texts = [" ".join(rng.choice(["word", "and,", "more", "é", "x"]) for _ in range(rng.randrange(5, 60))) for _ in range(rng.randrange(1, 6))]
        inside = "".join(f"<{t}>{x}</{t}>" + rng.choice(["", "\n", around[4]]) for x in texts for t in [rng.choice(["p", "h2", "blockquote", "li"])])
        pages = rng.sample(around, 4)
        page = "".join(pages[:2]) + f"<article>{inside}</article>" + "".join(pages[2:])
        assert main_text(rng.choice(["{}", "<div class=with-sidebar>{}</div>", "<html><body>{}</body></html>"]).format(page)) == "\n".join(texts)


def test_extract_keeps_rows_and_columns(spark):
    rows = [(1, BODY, "mine"), (1, BODY, "mine"), (2, None, None), (3, "", ""), (None, "no markup", "x")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [(r.page_id, r.text) for r in extract(table).collect()]
    assert found == [(1, WANT), (1, WANT), (2, ""), (3, ""), (None, "no markup")]
    assert extract(table.limit(0)).count() == 0 and extract(table).columns == table.columns
