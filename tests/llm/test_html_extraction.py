import html
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import html_extraction, queries
from tests.llm.corpus import generate_text, collect_dicts
from tests.support import read_input_rows

STORY = generate_text(1, 60)
MORE = generate_text(2, 40)
OTHER = generate_text(3, 80)
MENU_HTML = "".join(f'<li><a href="/">{word}</a>' for word in "home news sport".split())
PAGE_CASES = [
    (
        f"<nav>{MENU_HTML}</nav><article><h1>Head</h1><p>{STORY}<p>End.</article>{OTHER}",
        f"Head {STORY} End.",
    ),
    (
        f'<main><p>{STORY}</p><div class="ad-slot">{OTHER}</div><p>End.</p></main>',
        f"{STORY} End.",
    ),
    (
        f'<article>{STORY}<div id="comments"><article>{OTHER}</article></div></article>',
        STORY,
    ),
    (
        f'<div><ul>{MENU_HTML}</ul></div><div><p><a href="/">See</a> {STORY}</p><p>{MORE}</p></div>'
        "<div><div>All rights reserved</div></div>",
        f"See {STORY} {MORE}",
    ),
    (
        f'<form class="with-sidebar"><h1>Head</h1><p>{STORY}</p><aside>{MORE}</aside></form>',
        f"Head {STORY}",
    ),
    (
        "<head><title>T</title><p>a &amp; b&#33;\n <b>c</b>d<br>e<script>'</p>'</script>",
        "a & b! cd e",
    ),
    (f"<p hidden>{OTHER}</p><!-- {OTHER} --><![odd]><p>{MORE}</b></i></div>", MORE),
    ("<div>" * 5000 + STORY, STORY),
    (f"<footer>{OTHER}</footer>", ""),
    ("", ""),
    (
        f'<article class="post has-comments"><h1>Head</h1><p>{STORY}</p></article>',
        f"Head {STORY}",
    ),
    (f'<div class="page comments-open"><article><p>{STORY}</p></article></div>', STORY),
    (
        f'<div class="content with-sidebar"><h2>Head</h2><p>{STORY}</p></div>',
        f"Head {STORY}",
    ),
    (
        f"<nav>{MENU_HTML * 9}</nav><form><h2>Head</h2><p>{STORY}</p></form>",
        f"Head {STORY}",
    ),
    (
        f'<article><p>{STORY}</p><section id="related-work"><p>{MORE}</p></section>'
        '<h2 id="binary-search">Binary search</h2><p>End.</p></article>',
        f"{STORY} {MORE} Binary search End.",
    ),
    (f"<div>{OTHER}</div><article><p>Read this too</p></article>", OTHER),
    (
        f'<div><p>{MORE}</p></div><div class="comment-list">{f"<p>{OTHER}" * 90}</div>',
        MORE,
    ),
    (f'<div><p>{MORE}</p></div><div class="acme-sidebar"><p>{OTHER}</p></div>', MORE),
    (
        f"<p>{MORE}</p><aside><ul>{MENU_HTML * 4}</ul></aside><p>The end.</p>",
        f"{MORE} The end.",
    ),
    (
        f'<article><header><h1>Head</h1></header><div itemprop="articleBody"><p>{STORY}</p></div>',
        f"Head {STORY}",
    ),
    (
        f"<div><h1>My site</h1></div><nav>{MENU_HTML}</nav><div><p>{STORY}</p></div>",
        STORY,
    ),
    (
        "<article><p>first tie</p></article><article><p>second tie</p></article>",
        "first tie",
    ),
]


@pytest.fixture(scope="module", params=["learned", "prior"])
def weights(request, spark, sample_dir):
    if request.param == "prior":
        return html_extraction.TokenWeights()
    return html_extraction.fit_token_weights(
        queries.load_table(spark, sample_dir, "pages")
    )


@pytest.mark.parametrize("page, text", PAGE_CASES, ids=range(len(PAGE_CASES)))
def test_extracts_article_from_varied_layouts(weights, page, text):
    assert weights.extract(pa.array([page])) == [[text]]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = html_extraction.find_max_subarray(scores)
    indices = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in indices for b in indices
    )


def extract_article_text(page: str) -> str:
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_word_weights_are_positive_and_tag_weights_negative(weights):
    for token_type, weight in weights.table().items():
        assert weight > 0 if token_type.endswith("word") else weight < 0


def test_finds_main_region_without_article_tags(weights, sample_dir):
    weight_table = weights.table()
    for page in (row["html"] for row in read_input_rows(sample_dir, "pages")):
        region = html_extraction.find_main_region(
            page.replace("article>", "div>"), weight_table
        )
        assert (
            " ".join(token.text or "" for token in region).split()
            == extract_article_text(page).split()
        )


def test_training_counts_shift_content_boundary():
    page = pa.array([f"<div><p>{STORY}</p></div><div><p>Last words.</p></div>"])
    layout_tolerant_weights = html_extraction.TokenWeights({"layout": (1000, 0)})
    assert html_extraction.TokenWeights().extract(page) == [[STORY]]
    assert layout_tolerant_weights.extract(page) == [[f"{STORY} Last words."]]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_input_rows(sample_dir, "pages")
    }
    results = collect_dicts(queries.page_main_texts(spark, sample_dir))
    assert {row["page_id"]: row["text"] for row in results} == expected
