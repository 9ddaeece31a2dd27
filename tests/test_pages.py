"""Tests for parsing HTML page snapshots. The malformed markup is synthetic."""

import re
import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.operators import pages
from lotwatch.sources.markup import Page
from lotwatch.sources.tables import SNAPSHOTS
from tests.market import (
    BASE_URL,
    make_card_html,
    make_dataframe,
    make_history_row_html,
    make_item_html,
    url,
    values,
)


def extract_by_id(html, extractor):
    """Apply ``extractor`` to the element with id "x", asserting that ``whole_rows`` does not affect the result."""
    parsed_pages = Page(html), Page(html, whole_rows=True)
    result, whole_rows_result = (
        None if page.with_id("x") is None else extractor(page, page.with_id("x"))
        for page in parsed_pages
    )
    assert result == whole_rows_result
    return result


def get_text_by_id(html):
    return extract_by_id(html, Page.text)


def get_rows_by_id(html):
    return extract_by_id(html, lambda page, element: list(page.rows(element)))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ('<p id="x"> a \n <b>b</b><!-- c --><br>d </p>e', "a bd"),
        ('<p id="x">&amp;lt; &#8381;&nbsp;&laquo;</p>', "&lt; ₽\xa0«"),
        ('<p id="x">&am<b></b>p;</p>', "&amp;"),
        ("<P ID=x>a</p >b", "a"),
        ("<p title='a > b' id = 'x'>a</p>", "a"),
        ('<p id="&#120;">a</p>', "a"),
        ('<div id="x">a<div>b</div>c</div>d', "abc"),
        ('<div><span id="x">a</div>b', "a"),
        ('<p id="x">a<p>b', "a"),
        ('<p id="x">a</i>b</p>', "ab"),
        ('<p id="x">1 < 2 <3', "1 < 2 <3"),
        ('<p id="x">a<script>"</p>"</script><style>b{}</style>c</p>', "ac"),
        ('<p id="x">a<b class="cut', "a"),
        ('<input id="x">a', ""),
        ('<p id="x">a</p><p id="x">b</p>', "a"),
        ('<tr><td>a</td><td><b id="x">b</b></td></tr>', "b"),
        ('<div id="x"><table><tr><td>a</td> <td>b</td></tr></table></div>', "a b"),
        (f'<p id="x">&#{"9" * 5000};</p>', "\N{REPLACEMENT CHARACTER}"),
        (f'<p id="x">&#{"0" * 5000}53;&#00000000;</p>', "5\N{REPLACEMENT CHARACTER}"),
        ('<p id="x">100 ₽<div>за 1 шт</div>', "100 ₽"),
        ('<p id="x"><b>a<ul><li>b</ul>', "a"),
        ('<p id="x">a<button><div>b</div></button>c<hr>d', "abc"),
        (
            '<textarea><p id="x">a</p></textarea><TITLE><p id="x">b</title ><p id="x">c</p>',
            "c",
        ),
        (
            '<textarea id="x" title="<>">a<b>&lt;<!-- c --></textarea>d',
            "a<b><<!-- c -->",
        ),
        ('<!-- <textarea> --><script>"<title>"</script><p id="x">a</p>', "a"),
        ('<textarea><p id="x">a</p>', None),
        (
            '<p id="xx">a</p><p id="X">a</p><p data-id="x">a</p><p id="y" id="x">a</p>',
            None,
        ),
        ("<p title=\"<b id='x'>a</b>\">b</p>", None),
        ('<!-- <p id="x">a</p> --><SCRIPT>"<p id=x>"</SCRIPT><!-- <p id="x">', None),
        ("", None),
    ],
)
def test_element_text(html, expected):
    assert get_text_by_id(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<table id="x"><tr><td style=" s ">a<td>b<td>c<tr><td>d<td></table>e',
            [("a", "b", " s "), ("d", "", None)],
        ),
        (
            '<table id="x"><tr><td>a<td>b<tr><td>c</td><td>d</td></tr></table>',
            [("a", "b", None), ("c", "d", None)],
        ),
        ('<table id="x"><tr><th>a</th><td>b</td></tr><tr></tr></table>', [None, None]),
        ('<table><tbody id="x"><tbody><tr><td>a</td><td>b</td></tr></table>', []),
        (
            '<table id="x"><tr><td style>a<table><tr><td>b</table></td><td>c</td></tr></table>',
            [("ab", "c", ""), None],
        ),
        ('<table id="x"><tr><td>a</td><td>b', [("a", "b", None)]),
        (
            '<div><table id="x"><tr><td>a<td>b<tr><td>c</div></td><td>d</body></tr></div><tr><td>e<td>f</table></div>',
            [("a", "b", None), ("c", "d", None), ("e", "f", None)],
        ),
        (
            '<table id="x"><tr><td>a<table></tr></td></table><td>b</table>',
            [("a", "b", None)],
        ),
    ],
)
def test_table_rows(html, expected):
    assert get_rows_by_id(html) == expected


def test_block_element_closes_card_name_paragraph():
    page = Page('<p class="nameItemText">Болт<div>редкий</div>')
    assert list(map(page.text, page.with_class("nameItemText"))) == ["Болт"]


@pytest.mark.parametrize("unmatched", ["<i></b>", "<i><li>", "<title>", "<td></p>"])
def test_large_page_with_unmatched_tags_parses_quickly(unmatched):
    start_time = time.process_time()
    Page(unmatched * (300_000 // len(unmatched)), whole_rows=True)
    assert time.process_time() - start_time < 1


CELL_TEXTS = st.text("ab<>&;\"' \n\t\xa0\0₽#1", max_size=12)
WRAPPERS = st.sampled_from(
    [
        "{}",
        "<b>{}</b>",
        '<span class="sum">{}</span><!-- c -->',
        "<i><u>{}</u></i>",
        "{}<br>",
    ]
)
ROW_TEMPLATES = st.sampled_from(
    [
        '<tr><td style="{}">{}</td><td>{}</td></tr>',
        '<tr class="lot">\n<td class="when" style="{}">{}</td>\n<td>{}</td>\n</tr>',
        "<TR><TD STYLE='{}'>{}<TD>{}",
        '<!-- <tr><td>0</td><td>0</td></tr> --><tr><td style="{}">{}</td><td title=">">{}</td><td>more</td></tr>',
    ]
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ROW_TEMPLATES, WRAPPERS, CELL_TEXTS, CELL_TEXTS, CELL_TEXTS),
        max_size=6,
    )
)
def test_rendered_rows_round_trip(rows):
    def normalize_whitespace(text):
        return re.sub("[ \n\t]+", " ", text).strip(" ")

    markup = "".join(
        template.format(
            escape(style), wrapper.format(escape(label)), wrapper.format(escape(price))
        )
        for template, wrapper, style, label, price in rows
    )
    html = f'<table><tbody id="x">{markup}</tbody></table><table><tr><td>0</td><td>0</td></tr></table>'
    assert get_rows_by_id(html) == [
        (normalize_whitespace(label), normalize_whitespace(price), style)
        for _, _, style, label, price in rows
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&!-; a",
                "<td",
                "<tr>",
                "</tr>",
                "</td>",
                "<script",
                "<!--",
                "&#",
                " id=x",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    html = '<table id="x">' + "".join(fragments)
    assert get_text_by_id(html) is not None
    assert all(row is None or len(row) == 3 for row in get_rows_by_id(html))


def test_page_statuses(spark):
    history_rows = [make_history_row_html("a", "b")]
    expected = {
        make_item_html("1", history_rows): "ok",
        make_item_html("цена скрыта", ["<tr><td>конец</td></tr>"], 'hidden=""'): "ok",
        make_item_html("\xa0", history_rows, 'style="top: 0; DISPLAY : none"'): "ok",
        make_item_html("1", history_rows).replace("modelWaitRequest", "other"): "ok",
        make_item_html("", [], ""): "rate_limited",
        make_item_html(
            "1", history_rows, 'aria-hidden="true" class="hidden"'
        ): "rate_limited",
        make_item_html(" \n", history_rows): "no_quote",
        "": "no_quote",
        make_item_html("1", []): "no_history",
    }
    snapshots = [
        *({"url": url("a"), "html": html} for html in expected),
        {"url": BASE_URL, "html": make_item_html("1", history_rows)},
    ]
    actual = values(
        pages.classify_snapshots(make_dataframe(spark, SNAPSHOTS, snapshots)),
        "page_id",
        "page_status",
    )
    assert [status for _, status in actual] == [*expected.values(), "catalog"]


def test_long_history_is_not_truncated(spark):
    rows = [
        "<tr><td>ранее</td></tr>",
        *(make_history_row_html(str(i), "1") for i in range(70_000)),
    ]
    snapshots_df = make_dataframe(
        spark, SNAPSHOTS, [{"url": url("a"), "html": make_item_html(rows=rows)}]
    )
    extracted_df = pages.extract_deal_rows(pages.parse_item_pages(snapshots_df))
    assert values(extracted_df, "row_pos", "label_text") == [
        (i, str(i)) for i in range(70_000)
    ]


def test_catalog_cards(spark):
    html = (
        '<div class="contentItemHeader"><span class="nameItemText">Название</span></div>'
        + make_card_html("a1", "Медная  катушка")
        + make_card_html("a2", None)
        + make_card_html(None, "")
        + '<table><tr class="x contentItem"><td class="nameItemText">Болт</td><td></td></tr></table>'
    )
    cards_df = pages.extract_catalog(
        make_dataframe(
            spark, SNAPSHOTS, [{"html": html}, {"url": url("a"), "html": html}]
        ),
        "site",
    )
    assert values(cards_df, "card_pos", "item_id", "name", "item_url") == [
        (0, "a1", "Медная катушка", "site?item=a1"),
        (1, "a2", None, "site?item=a2"),
        (2, None, "", None),
        (3, None, "Болт", None),
    ]
