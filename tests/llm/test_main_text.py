"""Main text of pages whose markup names parts of the article like parts of a layout."""

from __future__ import annotations

import random
import time

from tillgate.llm.main_text import main_text


def article(*blocks: str) -> str:
    return f"<body><nav><a href=/>Home</a></nav><article><h1>On and on</h1><p>First line, still first.</p>{''.join(blocks)}</article></body>"


def test_names_made_from_headings_keep_their_text():
    for block, text in (
            ('<h2 id="related-work">Related work</h2>', "Related work"), ('<h2 id="search">Search</h2>', "Search"),
            ('<section id="search"><p>It was found, at last.</p></section>', "It was found, at last."),
            ('<p>Some <span class="ad-hoc">hasty, early</span> words.</p>', "Some hasty, early words."),
            ('<figure class="widget-image"><figcaption>A map, drawn by hand.</figcaption></figure>', "A map, drawn by hand."),
            ('<p data-id="comments">No comment, none.</p>', "No comment, none.")):
        assert main_text(article(block)) == f"On and on\nFirst line, still first.\n{text}"


def test_parts_beside_the_article_still_go():
    for block in ('<div id="comments"><p>Nice, really.</p></div>', '<div class="share-buttons"><p>Tell all, now.</p></div>',
                  '<span class="ad">Buy this, now.</span>', '<div class="related-posts"><h2>More, and more</h2></div>', "<aside><p>By the way, no.</p></aside>"):
        assert main_text(article(block)) == "On and on\nFirst line, still first."


def test_broken_attributes():
    assert main_text(article("<p data-x=it's>One line.<p data-y='>'>Two lines.")).endswith("\nOne line.\nTwo lines.")
    assert main_text('<p title=">One line, and more.') == "One line, and more."


def test_generated_articles_come_back_whole():
    rnd = random.Random(8)
    line = lambda: " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 7))) for _ in range(rnd.randint(4, 30))) + ", so."
    for _ in range(200):
        lines = [line() for _ in range(rnd.randint(2, 12))]
        tags = [rnd.choice(["p", "h2", "blockquote", "li", "div"]) for _ in lines[1:]]
        body = f"<p>{lines[0]}</p>" + "".join(f"<{t} id='{rnd.choice(['menu', 'x', 'share'])}'>\n {text.replace(' ', rnd.choice([' ', '  ', chr(10)]))}</{t}>" for t, text in zip(tags, lines[1:]))
        page = f"<div class=menu><a>{line()}</a></div><main><article>{body}</article></main><footer><p>{line()}</footer>"
        assert main_text(page) == "\n".join(lines)


def test_time_grows_with_length_not_depth():
    page = "<div>some, text. " * 40_000
    start = time.perf_counter()
    assert main_text(page).count("\n") == 39_999
    assert time.perf_counter() - start < 30
