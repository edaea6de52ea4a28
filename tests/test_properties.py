"""Properties: entry totals, parser round trips, plan shape, partition independence."""

from __future__ import annotations

import html as htmlmod

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from aerolens.sources.html_pages import (
    NODE_COLUMNS,
    parse_review_page,
    parse_review_page_stdlib,
)
from tests.conftest import data_dir, duck_for


# Made-up node texts: any printable text, including markup characters.
node_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")),
                    min_size=1, max_size=20)


def _render(review):
    esc = htmlmod.escape
    body = "<br>".join(esc(t, quote=False) for t in review["body_nodes"])
    cells = "".join(f'<td class="review-value ">{esc(t, quote=False)}</td>'
                    for t in review["review_value"])
    return (
        '<article itemprop="review">'
        f'<h2 class="text_header">{esc(review["header_nodes"][0], quote=False)}</h2>'
        '<h3 class="text_sub_header userStatusWrapper">x<span itemprop="name">'
        f'{esc(review["name_nodes"][0], quote=False)}</span>'
        f'{esc(review["country_nodes"][0], quote=False)}<time itemprop="datePublished">'
        f'{esc(review["time_nodes"][0], quote=False)}</time></h3>'
        f'<div class="text_content ">{body}</div>'
        f'<span itemprop="ratingValue">{esc(review["rating_nodes"][0], quote=False)}</span>'
        f'<table><tr>{cells}</tr></table></article>')


@settings(max_examples=60, deadline=None)
@given(st.lists(st.fixed_dictionaries({
    "header_nodes": st.lists(node_text, min_size=1, max_size=1),
    "name_nodes": st.lists(node_text, min_size=1, max_size=1),
    "country_nodes": st.lists(node_text, min_size=1, max_size=1),
    "time_nodes": st.lists(node_text, min_size=1, max_size=1),
    "rating_nodes": st.lists(node_text, min_size=1, max_size=1),
    "body_nodes": st.lists(node_text, min_size=1, max_size=3),
    "review_value": st.lists(node_text, min_size=0, max_size=5),
}), min_size=0, max_size=4))
def test_parser_recovers_rendered_nodes(reviews):
    page = "<html><body>" + "".join(_render(r) for r in reviews) + "</body></html>"
    for parse in (parse_review_page, parse_review_page_stdlib):
        got = parse(page)
        assert len(got) == len(reviews)
        for want, have in zip(reviews, got):
            for c in NODE_COLUMNS:
                assert have[c] == want[c], c


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fast_tokenizer_matches_standard_parser(folder):
    con = duck_for(data_dir(folder))
    pages = con.execute("SELECT html FROM review_pages "
                        "WHERE http_status = 200 AND html <> ''").fetchall()
    assert pages
    for (page,) in pages:
        assert parse_review_page(page) == parse_review_page_stdlib(page)
