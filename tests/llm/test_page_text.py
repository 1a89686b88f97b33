"""Articles of pages that do not name their parts, and pages with broken markup. All made up."""

from __future__ import annotations

import time

from pointscope.llm.html_text import article_span, main_text

PARAGRAPHS = [f"Paragraph {i} tells at some length what happened that day, " * (i % 3 + 2) + "and ends." for i in range(8)]


def test_the_height_of_surge_and_dive_finds_an_unnamed_article():
    menu, rest = "".join(f"<div>Item {i % 9}</div>" for i in range(12)), "".join(f"<div>Tag {i % 9}</div>" for i in range(12))
    page = f"<body>{menu}{''.join(f'<p>{p}</p>' for p in PARAGRAPHS)}{rest}</body>"
    text = main_text(page, low=0.05)
    assert text == "\n".join(PARAGRAPHS)
    assert main_text(page, low=0.0) != text  # without heights, any text near the article counts


def test_the_element_around_the_text_trims_stray_lines():
    stray = "A notice of middling length that stands right beside the article."
    page = f"<div>{stray}</div><div><h1>A title</h1>{''.join(f'<p>{p}</p>' for p in PARAGRAPHS)}<p>Short.</p></div><div>{stray}</div>"
    assert main_text(page) == "\n".join(["A title", *PARAGRAPHS, "Short."])


def test_spans_end_where_a_window_is_low():
    import numpy as np

    lengths = np.array([5, 5, 5, 400, 300, 2, 500, 5, 5, 5, 5])
    assert article_span(lengths, 3, 0.02) == (3, 7)
    assert article_span(np.zeros(4, int)) == (0, 0)


def test_unclosed_elements_take_linear_time():
    start = time.monotonic()
    for tags in (['<span class="ad">', "<li>"], ["<h1>"], ['<b id="menu">', "<td>", "<dd>"]):
        main_text("".join(tag * 50_000 for tag in tags) + "text")
    assert time.monotonic() - start < 30
