"""Synthetic websites, each with its own layout and a mix of conventional and random class names."""

import random

from tests.llm.support import prose

_SECTION_TAGS = {
    "menu": ["nav", "div class=menu", "div"],
    "notice": ["div class=cookie-notice", "div role=alert"],
    "article": ["article", "main", "div class=post", "div id=content"],
    "advert": ["div class=ad-slot", "aside"],
    "sidebar": ["aside", "div id=sidebar", "div class=rail"],
    "comments": ["section id=comments", "div class=comment-list", "div class=talkback"],
    "footer": ["footer", "div class=site-footer", "div"],
    "wrapper": ["div", "form", "div class='page sidebar-left'"],
}


def generate_site_page(site_id: int, page_number: int) -> tuple[str, str]:
    """Return the HTML and the expected article text for one page of a site."""
    layout_rng = random.Random(site_id)
    page_rng = random.Random(f"{site_id} {page_number}")
    tags = {
        section: layout_rng.choice(
            [
                *common_tags,
                f"div class={''.join(layout_rng.choices('bcdfghjkqvwxz', k=5))}",
            ]
        )
        for section, common_tags in _SECTION_TAGS.items()
    }

    def make_text(min_words: int, max_words: int) -> str:
        return prose(page_rng.getrandbits(32), page_rng.randint(min_words, max_words))

    def wrap(section: str, inner_html: str) -> str:
        return f"<{tags[section]}>{inner_html}</{tags[section].split()[0]}>"

    def make_links() -> str:
        return f"<ul>{''.join(f'<li><a href=/x>{make_text(1, 4)}</a>' for _ in range(page_rng.randint(2, 9)))}</ul>"

    headline = make_text(3, 9)
    paragraphs = [make_text(4, 80) for _ in range(page_rng.randint(1, 8))]
    body = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    body.insert(
        page_rng.randrange(len(body)),
        wrap("advert", make_text(3, 25)) if layout_rng.random() < 0.6 else "",
    )
    heading_level = layout_rng.choice("1112")
    container = layout_rng.choice(["{}", "<div>{}</div>"])
    article = f"<h{heading_level}>{headline}</h{heading_level}>{container.format(''.join(body))}"
    comments = wrap(
        "comments",
        "".join(
            f"<div><p>{make_text(5, 60)}</p></div>"
            for _ in range(page_rng.randint(0, 8))
        ),
    )
    columns = [
        (
            wrap("article", article + comments)
            if layout_rng.random() < 0.3
            else wrap("article", article) + comments
        )
    ]
    columns.insert(
        layout_rng.randrange(2),
        wrap(
            "sidebar",
            f"<h3>{make_text(1, 3)}</h3>{make_links()}<p>{make_text(5, 40)}</p>",
        ),
    )
    header = wrap("menu", make_links()) + wrap("notice", make_text(10, 25))
    footer = wrap("footer", f"{make_links()}<p>{make_text(4, 15)}</p>")
    return (
        f"<body>{header}{wrap('wrapper', ''.join(columns))}{footer}</body>",
        "\n".join([headline, *paragraphs]),
    )
