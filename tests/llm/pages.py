"""Synthetic web pages with random layouts, each paired with its expected main text."""

from __future__ import annotations

import random

from tests.llm.corpus import random_text

# Maps each page section to the HTML element and CSS class that can identify it.
PAGE_SECTIONS = {
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "story": ("article", "post"),
    "side": ("aside", "sidebar"),
    "talk": ("section class=comments", "comments"),
    "foot": ("footer", "site-footer"),
}


def random_page(seed: int, markup_style: str) -> tuple[str, str]:
    """Return (HTML, expected main text), with sections marked by "tags", "classes" or "nothing"."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.randint(min_words, max_words), rng.getrandbits(32))

    def make_links(count: int) -> str:
        return f"<ul>{''.join(f'<li><a href=/>{make_text(1, 4)}</a>' for _ in range(count))}</ul>"

    def make_section(name: str, inner_html: str) -> str:
        tag, css_class = PAGE_SECTIONS[name]
        opening_tag = {"tags": tag, "classes": f"div class={css_class}"}.get(
            markup_style, "div class=x1"
        )
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    title = make_text(3, 8)
    tag = rng.choice(("p", "p", "div"))
    paragraphs = [f"{make_text(3, 70)}." for _ in range(rng.choice((1, 2, 4, 8, 16)))]
    blocks = [f"<{tag}>{paragraph}</{tag}>" for paragraph in paragraphs]
    nesting = rng.choice(("flat", "flat", "wrapped", "sections"))
    if nesting == "sections":
        blocks = [
            f"<div>{''.join(blocks[i : i + 2])}</div>" for i in range(0, len(blocks), 2)
        ]
    article_html = (
        f"<div>{''.join(blocks)}</div>" if nesting == "wrapped" else "".join(blocks)
    )
    comments = (
        f"<div><b>{make_text(1, 2)}</b><p>{make_text(5, 60)}.</p></div>"
        for _ in range(seed % 7)
    )
    content_html = make_section(
        "story", f"<h1>{title}</h1>{article_html}"
    ) + make_section("talk", "".join(comments))
    sections = [
        make_section("notice", f"{make_text(10, 30)}."),
        make_section("menu", make_links(6)),
        rng.choice(("{}", "<div>{}</div>")).format(content_html),
        make_section(
            "side",
            f"<h3>{make_text(1, 2)}</h3><p>{make_text(10, 30)}.</p>{make_links(4)}",
        ),
        make_section("foot", f"{make_text(5, 20)}. <a href=/>{make_text(1, 2)}</a>"),
    ]
    return f"<html><body>{''.join(sections)}</body></html>", "\n".join(
        [title, *paragraphs]
    )
