"""Main text of made-up pages whose layout names, headings or nesting could mislead."""

from __future__ import annotations

import time

import pytest

from lexlink.llm.main_text import main_text

PARAGRAPH = "Made-up words of a story that goes on for quite a while here. " * 6
STORY = f"<h1>Headline</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
TEXT = "\n".join(["Headline", PARAGRAPH.strip(), PARAGRAPH.strip()])
MENU = "<ul>" + "<li><a href='/x'>Some link</a></li>" * 8 + "</ul>"


@pytest.mark.parametrize("wrapper", [
    "class='elementor-widget-container'", "class='content-with-sidebar'", "class='right-sidebar'", "class='sidebar'",
    "class='post comments-open'", "class='story ad-free'", "class='search-result-page'", "class='social-news'",
    "data-id='share'"])
def test_layout_names_do_not_lose_the_article(wrapper):
    for page in (f"<nav>{MENU}</nav><div {wrapper}>{STORY}</div><footer>Address</footer>",
                 f"<nav>{MENU}</nav><article><div {wrapper}>{STORY}</div></article>"):
        assert main_text(f"<html><body>{page}</body></html>") == TEXT
    assert main_text(f"<body>{MENU}<div {wrapper}><p>{PARAGRAPH}</p></div></body>") == PARAGRAPH.strip()


def test_text_in_many_named_blocks_stays():
    blocks = "".join(f"<div class='widget'><p>{PARAGRAPH}</p></div>" for _ in range(4))
    assert main_text(f"<body><h1>T</h1><div>{blocks}</div></body>").count("Made-up") == 4 * 6


def test_density_finds_the_text_without_telling_names():
    page = f"<div><div>{MENU}</div><div><div>{STORY}</div></div><div>{MENU}<a href='/y'>More</a></div></div>"
    assert main_text(f"<body>{page}</body>") == TEXT


@pytest.mark.parametrize("comments", [
    "<section class='responses'><p>Nice</p></section>", "<section class='x1'><h3>3 Comments</h3><p>Nice</p></section>",
    "<div class='x2'><h4>Responses (12)</h4><p>Nice</p></div>", "<div class='comments'>" + "<p>Nice</p>" * 900 + "</div>"])
def test_reader_comments_go(comments):
    assert main_text(f"<body><article>{STORY}{comments}</article></body>") == TEXT
    assert main_text(f"<body><div><div>{STORY}</div>{comments}</div></body>") == TEXT


def test_a_heading_about_comments_in_the_article_stays():
    assert "Comments\nmore" in main_text(f"<body><article>{STORY}<h2>Comments</h2><p>more</p></article></body>")


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert main_text("<div>" * 60_000 + "text" + "</span></p></section>" * 60_000) == "text"
    assert time.process_time() - start < 20
