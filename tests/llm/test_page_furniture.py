"""Classes that name parts without main text, on made-up pages."""

from __future__ import annotations

import pytest

from gearlake.llm.site_text import text_blocks


@pytest.mark.parametrize("html, text", [
    ("<div class='content has-sidebar'><p>Text</p></div><div class='sidebar'>no</div>", ["Text"]),
    ("<main class='no-sidebar'><p>Text</p></main>", ["Text"]),
    ("<article class='post comments-open'><p>Text</p></article>", ["Text"]),
    ("<article class='post widget'><p>Text</p></article>", ["Text"]),
    ("<div class='widget'><div id=share><main><p>Text</p></main></div>no</div>", ["Text"]),
    ("<article><p>Text</p><div class='comments'><article><p>no</p></article></div></article>", ["Text"]),
    ("<div class=\"box ad\">no</div><div role=navigation>no</div><p>Text</p>", ["Text"]),
])
def test_only_named_parts_are_hidden(html, text):
    assert [block for block, _ in text_blocks(html)] == text


def test_story_beside_teasers_in_article_elements():
    """The made-up page uses article elements for teasers only; the story stands in a plain element."""
    story = "The story goes on for many words and tells all there is to tell. " * 5
    page = f"<div><p>{story}</p></div><article><p>Teaser one</p></article><article><p>Teaser two</p></article>"
    assert story.strip() in [block for block, _ in text_blocks(page)]
