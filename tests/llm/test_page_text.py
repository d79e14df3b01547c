"""Main text of pages, and the minimum cut behind it. All pages are made up for the tests."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opsframe.llm.min_cut import cut_labels
from opsframe.llm.page_text import extract_text, main_text


def cost_of(labels, evidence, links):
    own = sum(max(e, 0) if not keep else max(-e, 0) for e, keep in zip(evidence, labels))
    return own + sum(cost for a, b, cost in links if labels[a] != labels[b])


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_cut_is_the_cheapest_of_all_labellings(data):
    n = data.draw(st.integers(0, 8))
    evidence = data.draw(st.lists(st.integers(-12, 12), min_size=n, max_size=n))
    node = st.integers(0, max(n - 1, 0))
    links = data.draw(st.lists(st.tuples(node, node, st.integers(0, 9)), max_size=14)) if n else []
    found = cut_labels(evidence, links)
    costs = {labels: cost_of(labels, evidence, links) for labels in itertools.product([False, True], repeat=n)}
    best = [labels for labels, cost in costs.items() if cost == min(costs.values())]
    assert tuple(found) in best
    assert sum(found) == min(map(sum, best))


STORY = "<h1>Rain at last</h1><p>It rained all night, and the river rose by a metre.</p><p>Good.</p>" \
        "<p>Farmers said that the wheat was saved, though barley was not.</p>"
STORY_TEXT = "Rain at last\nIt rained all night, and the river rose by a metre.\nGood.\n" \
             "Farmers said that the wheat was saved, though barley was not."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<body><nav>{MENU}</nav><article>{STORY}</article><footer>&copy; The Paper. All rights reserved, as always.</footer>",
    f"<div id='header'>{MENU}</div><div class='post-content'>{STORY}</div><div id=sidebar><p>Most read: a long list of "
    "other things that happened.</p></div>",
    f"<body class='has-sidebar'><main>{STORY}<form><label>Your mail</label><input name=m><button>Send</button></form></main>",
    f"<article>{STORY}<section class='comments'><h2>2 comments</h2><article><p>I was there, and it was wetter than you "
    "say it was.</p></article></section></article>",
    f"<div class='cookie-notice'><p>We and our 800 partners value your privacy, so please accept.</p></div>"
    f"<div class=wrapper><div>{STORY}</div></div>",
    f"<article><header><h1>Rain at last</h1></header>{STORY.partition('</h1>')[2]}<aside>Read also: sun in May, and "
    "what it did to the wheat.</aside></article>",
    f"<article>{STORY.replace('<p>Good', '<div class=ad>Buy rain coats, now at half the price!</div><p>Good')}</article>",
    f"<script>var s = '</p><article>no</article>';</script><style>p {{}}</style><article>{STORY}<script>x()</script>",
])
def test_layouts(page):
    assert main_text(page) == STORY_TEXT


def test_spaces_and_references():
    page = "<article><p> Tom\n &amp; <b>Je</b>rry<br>&lt;run&gt; <p>\t</p><p>a &eacute;&#233; b</article>"
    assert main_text(page) == "Tom & Jerry <run>\na éé b"


@pytest.mark.parametrize("page", [None, "", "  \n", "<", "<!--", "<script>", "</p></div>", "<nav>Home</nav>"])
def test_pages_without_text(page):
    assert main_text(page).strip("<") == ""


def test_very_long_page_is_kept_whole():
    paragraphs = [f"Part {i}." for i in range(30_000)]
    page = "<article>" + "".join(f"<p>{p}" for p in paragraphs) + "</article>"
    assert main_text(page) == "\n".join(paragraphs)


def test_rows_of_a_table(spark):
    rows = [(1, "u", f"<article>{STORY}</article>", "x"), (1, "u", f"<article>{STORY}</article>", "x"),
            (None, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "u", STORY_TEXT, len(STORY_TEXT))] * 2 + [(None, None, "", 0), (3, "v", "", 0)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
