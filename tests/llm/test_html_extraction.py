"""All test pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from hireloom.llm import html_extraction
from hireloom.llm.html_extraction import (
    best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
    pseudo_label_pages,
)
from hireloom.llm.html_tokens import parse_page
from hireloom.llm.queries import TABLES, page_main_text, read
from tests.llm.sites import generate_site_page
from tests.llm.support import to_multiset, prose, with_conflicting_columns

FIRST = prose(1, 40)
SECOND = prose(2, 30)
NOISE = prose(3, 90)
ARTICLE = f"Big news\n{FIRST}\n{SECOND}\nEnd."
BODY = f"<h1>Big news</h1><p>{FIRST}</p><p>{SECOND}<p>End."
LINKS = "<ul>" + "<li><a href='/x?a>b'>Some other page</a>" * 8 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><article>{BODY}</article><aside><p>{NOISE}</aside><footer>c",
    "classes": f"<div id=topNav>{LINKS}</div><div class=post>{BODY}</div><div class='user-comments'><p>{NOISE}</div>",
    "bare": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}<div>All rights reserved</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td><a href=/>Imprint</a></table>",
    "interrupted": f"""<main><article><header><h1>Big news</h1><div class="share">{LINKS}</div></header>
        <p>{FIRST}</p><div class="ad-slot"><p>{NOISE}</p></div><script>let p = "</p><p>no";</script>
        <section><p>{SECOND}</p><form><label>Mail</label><input><button>Go</button></form><p>End.</p></section>
        <section id="comments"><article><p>{NOISE}</p></article></section></article></main><div><p>{NOISE}</div>""",
    "wrapped": f"<body class=sidebar><form><div class='layout sidebar-left'><article class=tag-social>{BODY}</article>",
    "nameless": f"<div class=a1><p>{SECOND}</div><div class=b2>{BODY}</div><div class=c3><h3>Talk</h3><p>{NOISE}</div>",
    "nameless site name": f"<div><h1>Site</h1></div><article>{BODY.replace('h1', 'h2')}</article><div>Imprint</div>",
    "long standfirst": f"""<article><div class=entry-header><h1>Big news</h1><p>{FIRST}</div>
        <div class=entry-content><p>{SECOND}<p>End.</div></article>""",
    "run together": f"<div id=main><header>Site</header><div id=mainmenu>Menu</div>{BODY}<ol class=commentlist>{NOISE}",
    "nested": f"<article>{BODY}<article class=comment><p>{NOISE}</article></article>",
    "sidebar layout": f"<nav>{LINKS}</nav><div class='page sidebar-right'><div id=content>{BODY}</div></div><p>Imprint",
    "open for comments": f"<div class='post comments-open'>{BODY}</div><div id=comments>{f'<p>{NOISE}' * 9}</div>",
    "in a form": f"<form><div>{LINKS}</div><div id=content>{BODY}</div></form>",
    "site name above": f"<header><h1>The Daily Site</h1></header><div>{BODY.replace('h1', 'h2')}</div><p>Imprint",
    "hidden": f"<div class=has-sidebar>{BODY}<p hidden>{NOISE}<p style='display: none'>{NOISE}<!-- <p>{NOISE}",
    "roles": f"""<article>{BODY}<ins class=adsbygoogle>Buy</ins><div aria-hidden=true>{NOISE}</div>
        <div role=alert>Sign in</div><div role=search>Find</div></article>""",
    "split": f"""<div><h1>Big news</h1><div class=article-body><p>{FIRST}</div><div class=ad>{NOISE}</div>
        <div class=article-body><p>{SECOND}<p>End.</div></div><div>All rights reserved</div>""",
    "marked paragraphs": f"""<div class=story><h2>Big news</h2><p class=story-text>{FIRST}
        <p class=story-text>{SECOND}<p class=story-text>End.</div><div>All rights reserved</div>""",
    "boxed headline": f"""<div>{LINKS}</div><div><div><div><h1>Big news</h1></div></div><div class=ad>Buy</div>
        <div><div><p>{FIRST}<p>{SECOND}<p>End.</div></div></div>""",
    "unnamed menus": f"<article><ol>{'<li><a href=#part>Part</a>' * 3}</ol>{BODY}<div>{LINKS}</div></article>",
    "teasers": f"""<article>{BODY}<section id=related-posts><h3><a href=/next>Next</a></h3><p>{NOISE}</section>
        <p id=share-this>Share this on <a href=https://example.org>Example</a></article>""",
    "adverts before the end": f"""<div><h1>Big news</h1><p>{FIRST}</p><p>{SECOND}</p>
        {'<div class=ad>Buy</div>' * 9}<p>End.</p><hr><p>Copyright 2025</p></div>""",
}


@pytest.fixture(scope="module")
def learned(spark, test_data):
    return fit_weights(
        pseudo_label_pages(
            read(spark, str(test_data / "sf0.01"), "pages"), sample_size=100
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, learned):
    assert extract_page_text(LAYOUTS[layout], learned) == ARTICLE
    assert extract_page_text(LAYOUTS[layout], {}) == ARTICLE


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<h2 id=side-effects>Side effects</h2>", "Side effects"),
        ("<h2 id=cookies>Cookies</h2>", "Cookies"),
        ("<p id=side-effects>None known.</p>", "None known."),
        ("<div id=side-effects>None known.</div>", "None known."),
        (
            f"<section id=discussion><h2>Discussion</h2><p>{SECOND}</section>",
            f"Discussion\n{SECOND}",
        ),
        (f"<article><time>10:04</time><p>{SECOND}</article>", f"10:04\n{SECOND}"),
        *(
            (f"<ul>{'<li><a href=/part>Part</a>' * n}</ul>", "\n".join(["Part"] * n))
            for n in (2, 3, 30)
        ),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<table><tr class=header><th>Year<tr><td>2020</table>", "Year\n2020"),
        (
            "<blockquote><p>Be brief.<footer>Anonymous</footer></blockquote>",
            "Be brief.\nAnonymous",
        ),
        (
            f"<section id=related-work><h2>Related work</h2><p>{SECOND}</section>",
            f"Related work\n{SECOND}",
        ),
        (f"<p id=side-effects>{SECOND} <a href=/more>more</a></p>", f"{SECOND} more"),
        (
            f"<ul>{'<li><a href=https://example.org/paper>Source</a>' * 3}</ul>",
            "Source\nSource\nSource",
        ),
        (
            f"<ol>{'<li>Add <a href=/salt>salt</a>' * 3}</ol>",
            "Add salt\nAdd salt\nAdd salt",
        ),
    ],
)
def test_preserves_content_resembling_boilerplate(markup, text, learned):
    for tag in ("article", "div"):
        page = f"<nav>{LINKS}</nav><{tag}><h1>Big news</h1><p>{FIRST}</p>{markup}<p>{NOISE}</p></{tag}>"
        assert extract_page_text(page, learned) == f"Big news\n{FIRST}\n{text}\n{NOISE}"


def test_large_data_table_does_not_split_unmarked_article(learned):
    table = "<table><tr><th>Year<th>Rate" + "<tr><td>2020<td>7" * 200 + "</table>"
    page = f"<div>{LINKS}</div><div><h1>Big news</h1><p>{FIRST}</p>{table}<p>{SECOND}</p>{table}</div>"
    cells = "Year\nRate" + "\n2020\n7" * 200
    assert (
        extract_page_text(page, learned)
        == extract_page_text(page, {})
        == f"Big news\n{FIRST}\n{cells}\n{SECOND}\n{cells}"
    )


def test_words_score_positive_and_tags_negative(learned, monkeypatch):
    page = f"<nav>{LINKS}</nav>{LAYOUTS['interrupted']}"
    scores = []
    monkeypatch.setattr(
        html_extraction,
        "best_region",
        lambda values: scores.extend(values) or best_region(scores),
    )
    assert extract_page_text(page, learned) == ARTICLE
    scored_tokens = list(zip(parse_page(page).tokens, scores, strict=True))
    tag_scores = {
        token.element.tag: score
        for token, score in reversed(scored_tokens)
        if token.text is None
    }
    assert all(score > 0 for token, score in scored_tokens if token.n_words)
    assert (
        all(score < 0 for token, score in scored_tokens if token.text is None)
        and tag_scores["nav"] < tag_scores["p"]
    )


def test_fitted_weights_handle_layout_misclassified_by_priors(spark):
    def make_labelled_page(seed):
        lines = [prose(seed + offset, 12) for offset in (0, 1000, 2000)]
        return f"<div>{'</div><div>'.join(lines)}</div><hr><p>{NOISE}</p>", "\n".join(
            lines
        )

    labelled_pages = [*map(make_labelled_page, range(200)), (None, "x"), ("<p>x", None)]
    weights = fit_weights(
        spark.createDataFrame(labelled_pages, "html STRING, text STRING")
    )
    unseen_page, article = make_labelled_page(500)
    assert extract_page_text(unseen_page, {}) != article
    assert extract_page_text(unseen_page, weights) == article


def test_best_region_returns_first_maximum_subarray():
    assert best_region([2, -3, 4, -1, 2, -9, 5]) == slice(2, 5)
    assert best_region([-1, 0]) == best_region([]) == slice(0, 0)


def test_best_region_matches_brute_force():
    for seed in range(500):
        scores = random.Random(seed).choices(range(-5, 5), k=seed % 25)
        intervals = [(0, 0), *combinations(range(len(scores) + 1), 2)]
        start, end = max(
            intervals,
            key=lambda interval: (
                sum(scores[slice(*interval)]),
                -interval[1],
                interval[0],
            ),
        )
        assert best_region(scores) == slice(start, end)


def test_query_requires_fitted_weights_and_region_selection(
    spark, tmp_path, monkeypatch
):
    def make_article(seed):
        return f"<h1>{prose(seed, 4)}</h1><p>{prose(seed + 100, 50)}</p>"

    promotion = f"<div class=zq><p>{NOISE}</p></div>"
    unmarked_page = f"<div>{LINKS}</div>{make_article(99)}{promotion}"
    pages = [
        *(
            f"<div>{LINKS}</div><article>{make_article(seed)}</article>{promotion}"
            for seed in range(40)
        ),
        unmarked_page,
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(pages)], TABLES["pages"]
    )
    pages_df.coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")

    def extract_unmarked_page() -> str:
        return page_main_text(spark, str(tmp_path)).filter("page_id = 40").first().text

    assert extract_unmarked_page() == f"{prose(99, 4)}\n{prose(199, 50)}"
    assert NOISE in extract_page_text(unmarked_page, {})
    monkeypatch.setattr(
        html_extraction, "best_region", lambda scores: slice(0, len(list(scores)))
    )
    assert NOISE in extract_unmarked_page()


def word_precision_and_recall(pages, weights) -> tuple[float, float]:
    counts = [
        (Counter(extract_page_text(page, weights).split()), Counter(text.split()))
        for page, text in pages
    ]
    n_correct = sum((actual & expected).total() for actual, expected in counts)
    return n_correct / sum(actual.total() for actual, _ in counts), n_correct / sum(
        expected.total() for _, expected in counts
    )


def test_word_precision_and_recall_on_held_out_pages_and_sites(spark):
    labelled_pages = [
        generate_site_page(site, page_number)
        for site in range(40)
        for page_number in range(10)
    ]
    weights = fit_weights(
        spark.createDataFrame(labelled_pages, "html STRING, text STRING")
    )
    precision, recall = word_precision_and_recall(
        [generate_site_page(site, 10) for site in range(40)], weights
    )
    assert precision > 0.98 and recall > 0.98
    precision, recall = word_precision_and_recall(
        [generate_site_page(site, 0) for site in range(40, 340)], weights
    )
    assert precision > 0.85 and recall > 0.98


def test_handles_html_entities_whitespace_and_inline_markup():
    page = f"<article><p> a&nbsp;&amp;\n\tb<b>c</b> &lt;p&gt; 1 < 2 <a href=x>li</a>nk&#233; &#{'9' * 5000};<br>d</p>"
    assert extract_page_text(page, {}) == "a & bc <p> 1 < 2 linké \ufffd\nd"


def test_query_returns_article_text_for_each_page(spark, test_data):
    def reference_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    data_dir = str(test_data / "sf0.1")
    expected = {
        row.page_id: reference_article_text(row.html)
        for row in read(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_main_text(spark, data_dir).collect()
    } == expected


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    long_text = prose(4, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain \U0001f600": "plain \U0001f600",
        "<p>cut <a href='x": "cut",
    }
    cases |= {"<div>" * 50_000 + long_text: long_text, "<" * 50_000 + "a": "<" * 49_999}
    pages_df = spark.createDataFrame(
        [(None, page, "mine") for page in 2 * list(cases)],
        "url STRING, html STRING, text STRING",
    )
    pages_df = with_conflicting_columns(pages_df)
    extracted_df = extract_main_text(
        pages_df, fit_weights(pseudo_label_pages(pages_df))
    )
    assert to_multiset(extracted_df, "text", "n_chars") == Counter(
        2 * [(text, len(text)) for text in cases.values()]
    )
    assert (
        extract_main_text(
            pages_df.limit(0), fit_weights(pseudo_label_pages(pages_df.limit(0)))
        ).collect()
        == []
    )
