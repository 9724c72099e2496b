"""Tests for main text extraction on synthetic pages with known article content."""

import html
import re

import pytest

from shopsignal.llm.main_text import extract_main_text, main_text
from shopsignal.llm.queries import page_main_text
from tests.helpers import get_dataset_path, get_query_plan, stored_table
from tests.llm.helpers import with_clashing_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower road was closed. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Pumps ran all day. By evening, the water had fallen by a metre, and the first shops opened again."
UNRELATED_TEXT = "Some other words, which are not part of the story."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All of the news, every day</a></ul>'
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<div><span>reader</span><p>{UNRELATED_TEXT}</p></div>" * 5


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{UNRELATED_TEXT * 9}</footer>",
        f'<div class="x1">{MENU_HTML}</div><div class="y">{ARTICLE_HTML}</div><div class="z"><p>{UNRELATED_TEXT}</div><div>{UNRELATED_TEXT}</div>',
        f'<div class="k">{ARTICLE_HTML}</div><div class="q">{COMMENTS_HTML}</div>',
        f'<main>{ARTICLE_HTML}<section id="comments">{COMMENTS_HTML * 9}</section><form><p>{UNRELATED_TEXT}</p></form></main>',
        f'<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<div class="adSlot">{UNRELATED_TEXT}</div><p>{SECOND_PARAGRAPH}</div>',
        f'<div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{UNRELATED_TEXT * 9}</p></div></div>',
        f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table><div>{UNRELATED_TEXT}</div>",
        f'<div class="a"><h2>Flood</h2><div class="b"><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div></div><p>{UNRELATED_TEXT}</p>',
        f'<form><main>{ARTICLE_HTML}<p hidden>{UNRELATED_TEXT}</p></main></form><div class="cookie-notice"><p>{UNRELATED_TEXT * 9}</p></div>',
        f"<title>{UNRELATED_TEXT}</title><style>p {{}}</style>{ARTICLE_HTML}<script>'<p>{UNRELATED_TEXT}</p>'</script><!-- {UNRELATED_TEXT} -->",
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><ul><li>Pumps ran all day.</ul><blockquote>{SECOND_PARAGRAPH[19:]}</blockquote></div>",
        f"<div><p>{UNRELATED_TEXT}</p></div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML * 2}</div><div><p>{UNRELATED_TEXT}</p></div>",
        f'<div class="c1"><p>{UNRELATED_TEXT * 5}</p></div><div class="c3ad4">{ARTICLE_HTML}</div>',
        f'<div><h1>Flood</h1><div id="a"><p>{FIRST_PARAGRAPH}</div><div id="b"><p>{SECOND_PARAGRAPH[:18]}</div><p>{SECOND_PARAGRAPH[19:]}</div>',
        f'<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><div class="footer"><p>{UNRELATED_TEXT}</p></div></form>',
        f"<div><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><div><h2>More</h2><p>{UNRELATED_TEXT}</div>",
    ],
    ids=range(16),
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="menu"><button>Open</div><article>{ARTICLE_HTML}</article>',
        f"<form><select><option>a<option>b</form><article>{ARTICLE_HTML}</article>",
        f'<article class="post comments-open">{ARTICLE_HTML}</article><div id="comments">{COMMENTS_HTML * 9}</div>',
        f'<div class="post tag-social category-menu">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML * 9}</div>',
        f'<div class="sidebar-right"><article>{ARTICLE_HTML}</article><div class="sidebar"><p>{UNRELATED_TEXT * 9}</p></div></div>',
        f'<div><h1 id="social-notice">Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>',
        f'<body style="display: none"><img hidden><input hidden>{ARTICLE_HTML}</body>',
    ],
    ids=range(7),
)
def test_extracts_article_despite_unclosed_tags_and_misleading_attributes(page):
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "unseen",
    [
        f"<template><template></template><p>{UNRELATED_TEXT}</p></template>",
        f'<span style="display: none"><span>x</span> {UNRELATED_TEXT}</span>',
        f"<span hidden>{UNRELATED_TEXT}</span>",
        f'<p style="DISPLAY: NONE">{UNRELATED_TEXT}</p><p style="visibility:hidden">{UNRELATED_TEXT}</p>',
        f"<cookie-banner><p>{UNRELATED_TEXT}</p></cookie-banner>",
    ],
    ids=range(5),
)
def test_removes_hidden_elements_and_banners_within_article(unseen):
    assert (
        main_text(
            f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}{unseen}<p>{SECOND_PARAGRAPH}</article>"
        )
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML.replace(UNRELATED_TEXT, UNRELATED_TEXT * 9) * 3}</div></div>",
        f"<main><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML}</div></main>",
        f"<article>{ARTICLE_HTML}<section><h2>Readers</h2>{COMMENTS_HTML.replace('div', 'article')}</section></article>",
    ],
    ids=range(3),
)
def test_removes_reader_comments_without_class_or_id_hints(page):
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_interviews_and_live_reports_are_not_treated_as_comments():
    assert (
        main_text(f"<article>{ARTICLE_HTML}{COMMENTS_HTML}</article>").count(
            UNRELATED_TEXT
        )
        == 5
    )
    assert (
        main_text(
            f"<article><h1>Flood</h1>{COMMENTS_HTML.replace('div', 'article')}</article>"
        ).count(UNRELATED_TEXT)
        == 5
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> caf&eacute; &amp;amp;\n\t&#8364;5 <b>bo</b>ld<br>next <a href=x>a</a> 1 < 2<p>last"
    assert main_text(page) == "café &amp; €5 bold next a 1 < 2 last"


@pytest.mark.parametrize(
    "noise",
    ["<div>" * 20_000, "</div></p>" * 5_000, "<![x]>", "<li><td><dd>" * 3_000],
    ids=range(4),
)
def test_tolerates_malformed_html(noise):
    assert main_text(f"{noise}<p>{FIRST_PARAGRAPH}") == FIRST_PARAGRAPH


def test_returns_one_row_per_input_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "v", f"<nav>{MENU_HTML}</nav>"),
        *[(3, "w", "plain " * 50_000)] * 2,
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    long_text = " ".join(["plain"] * 50_000)
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "v", ""),
        *[(3, "w", long_text)] * 2,
    ]
    assert extract_main_text(pages.withColumn("text", pages.url)).collect() == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_article_text_without_shuffle(spark):
    data_dir, expected = get_dataset_path("sf0.1"), []
    for page in stored_table(data_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_main_text(spark, data_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert "Exchange" not in get_query_plan(result)
