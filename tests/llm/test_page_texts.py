"""Main texts of made-up pages: links inside the article, and markup that never ends."""

from __future__ import annotations

import time

import pytest

from custsight.llm.html_text import main_text

TOWN = "The old town lies by the river, and most of the houses in it are as old as the bridge that leads to it."


@pytest.mark.parametrize("mark", ["article", "main"])
def test_linked_text_of_a_marked_article_stays(mark):
    page = (f"<body><nav><a href=/>Home</a></nav><ul><li><a href=/x>Elsewhere</a></ul><{mark}><h2><a href=#t>Town</a></h2>"
            f"<p>{TOWN}</p><p><a href=/b>{TOWN}</a></p><h3>Sources</h3><ul><li><a href=/1>Town records</a>"
            f"<li><a href=/2>Bridge papers</a></ul></{mark}><p><a href=/more>More</a></p></body>")
    assert main_text(page) == f"Town\n\n{TOWN}\n\n{TOWN}\n\nSources\n\nTown records\n\nBridge papers"


def test_links_still_speak_against_unmarked_blocks():
    assert main_text(f"<body><p><a href=/b>{TOWN}</a></p><p>{TOWN}</p></body>") == TOWN


def test_unfinished_markup():
    start = f"<article><p>{TOWN}</p>"
    assert main_text(f"{start}<a href='x><p>End</p>") == f"{TOWN}\n\nEnd"
    assert main_text(f"{start}<p>1 <b and more") == f"{TOWN}\n\n1 <b and more"
    assert main_text(f"{start}<!-- <p>hidden</p>") == main_text(f"{start}<script>a = '<p>b</p>'") == TOWN


@pytest.mark.parametrize("part", ["<a ", "<div x='", "<!-- ", "</a ", "<?", "<a b='>"])
def test_a_megabyte_of_unfinished_markup_ends_soon(part):
    start = time.monotonic()
    main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_stray_end_tags_in_deep_nesting():
    start = time.monotonic()
    assert main_text("<div>" * 100_000 + "</nav>" * 100_000 + TOWN) == TOWN
    assert time.monotonic() - start < 20
