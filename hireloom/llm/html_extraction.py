"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Weights learned from labelled pages give each token a probability ``p`` of belonging to the article. Words score
``-log(1 - p)`` and tags score ``log p``, which rewards prose and penalizes the markup separating it from menus and
footers. A linear scan finds the contiguous token span with the highest total. Within that span, the same weights
filter out elements more likely to be boilerplate than content, such as an ad between two paragraphs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import with_columns, select_columns
from hireloom.llm.html_scores import (
    CONTENT,
    PRIOR,
    WITHIN,
    Weights,
    extract_element_features,
    find_anchor,
    fit,
    compute_log_odds,
)
from hireloom.llm.html_tokens import Token, parse_page
from hireloom.llm.rows import TEXT
from hireloom.session import repartition_for_compute, materialize

_HTML = "make_valid_utf8(html)"
_EXAMPLES_SCHEMA = "ARRAY<STRUCT<model: INT, features: ARRAY<STRUCT<name: STRING, value: DOUBLE>>, label: BOOLEAN>>"


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the article from ``html`` and add ``text`` and ``n_chars`` columns, without a shuffle.

    Blocks are joined with a newline, with HTML entities decoded and whitespace collapsed. Null, empty and
    boilerplate-only pages produce an empty string. If regions tie on score, the first is used. Duplicate rows
    are preserved.
    """
    text_col = apply_row_udf(
        lambda html: extract_page_text(html, weights), "STRING", _HTML, is_pure=False
    )
    return with_columns(
        pages.withColumn("text", text_col), n_chars="bigint(length(text))"
    )


def fit_weights(labelled_pages: DataFrame, sample_size: int = 2_000) -> Weights:
    """Fit feature weights on at most ``sample_size`` distinct rows of ``labelled_pages(html, text)``.

    If the optional ``is_region`` column is true, the text only locates the article and may include boilerplate.
    Examples are deduplicated per page so that large pages do not dominate training. Rows missing ``html`` or
    ``text`` are ignored. Returns ``PRIOR`` if there are no labels.
    """
    is_region_expr = "is_region" if "is_region" in labelled_pages.columns else "false"
    sample = _sample_by_hash(
        select_columns(labelled_pages, "html text", is_region=is_region_expr),
        sample_size,
    )
    examples = sample.select(
        F.inline(
            apply_row_udf(training_examples, _EXAMPLES_SCHEMA, _HTML, TEXT, "is_region")
        )
    )
    example_counts = sorted(examples.groupBy(examples.columns).count().collect())
    return fit(
        [
            (model, dict(features), label, n_pages)
            for model, features, label, n_pages in example_counts
        ]
    )


def pseudo_label_pages(pages: DataFrame, sample_size: int = 2_000) -> DataFrame:
    """Sample at most ``sample_size`` unlabelled pages and label each with the text of its ``<article>`` element."""
    labelled_pages = _sample_by_hash(pages.select("html"), sample_size).withColumn(
        "text", apply_row_udf(_marked_text, "STRING", _HTML)
    )
    return materialize(with_columns(labelled_pages, is_region="true"))


def extract_page_text(html: str | None, weights: Weights) -> str:
    """Extract the article text from a single page, falling back to ``PRIOR`` if ``weights`` is empty."""
    page, weights = parse_page(html), weights or PRIOR
    root = page.elements[0]
    # Cap each element's log-odds at those of its ancestors, and scale its tag score by its parent's probability.
    article_log_odds = {root: math.inf}
    is_content = {root: True}
    tag_scores = {}
    for element, features in extract_element_features(
        page, find_anchor(page, weights, page.tokens)
    ):
        within, content = compute_log_odds(features, weights)
        article_log_odds[element] = min(
            article_log_odds[element.parent], within, content
        )
        is_content[element] = is_content[element.parent] and content > 0
        tag_scores[element] = _log_sigmoid(within) * math.exp(
            _log_sigmoid(article_log_odds[element.parent])
        )

    region = best_region(
        (
            tag_scores[element]
            if text is None
            else n_words and -n_words * _log_sigmoid(-article_log_odds[element])
        )
        for element, _, text, n_words in page.tokens
    )
    if not region.stop:
        return ""
    block_range = range(
        page.tokens[region.start].block_number,
        page.tokens[region.stop - 1].block_number + 1,
    )
    content_tokens = (
        token
        for token in page.tokens
        if token.block_number in block_range and is_content[token.element]
    )
    return "\n".join(_extract_block_texts(content_tokens).values())


def best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_slice = slice(start, position + 1)
            best_total = total
    return best_slice


def training_examples(
    html: str | None, text: str | None, is_region: bool = False
) -> list[tuple]:
    """Build distinct ``(model, features, label)`` examples by aligning the lines of ``text`` with the page's blocks.

    Only elements whose parent contains article text produce examples. Features are also extracted with the article
    container's boundaries ignored, so the model learns to rely on element names, as it must on pages without
    article markup.
    """
    page = parse_page(html if text else None)
    lines = {" ".join(line.split()) for line in (text or "").split("\n")}
    matched_blocks = {
        block_number
        for block_number, block_text in _extract_block_texts(page.tokens).items()
        if block_text in lines
    }
    positions = [
        position
        for position, token in enumerate(page.tokens)
        if token.n_words and token.block_number in matched_blocks
    ]
    if not positions:
        return []
    content_elements = {page.tokens[position].element for position in positions}
    for element in reversed(page.elements[1:]):
        if element in content_elements:
            content_elements.add(element.parent)

    anchor = find_anchor(page, PRIOR, (page.tokens[position] for position in positions))
    examples = set()
    for ignore_container in (False, True):
        for element, features in extract_element_features(
            page, anchor, ignore_container
        ):
            if element.parent in content_elements:
                feature_pairs = tuple(
                    (name, round(float(value), 1))
                    for name, value in features.items()
                    if value
                )
                is_within = (
                    positions[0] <= element.last and element.first <= positions[-1]
                )
                examples.add((WITHIN, feature_pairs, is_within))
                if is_within and element.n_words and not is_region:
                    examples.add((CONTENT, feature_pairs, element in content_elements))
    return list(examples)


def _sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` distinct rows by hashing ``html``."""
    sampled = rows.filter(f"pmod(xxhash64(html), {max(rows.count(), 1)}) < {size}")
    return repartition_for_compute(
        sampled.distinct().orderBy(F.xxhash64(*rows.columns)).limit(size)
    )


def _log_sigmoid(log_odds: float) -> float:
    return min(log_odds, 0) - math.log1p(math.exp(-abs(log_odds)))


def _extract_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, keyed by block number."""
    blocks = groupby(
        (token for token in tokens if token.text), attrgetter("block_number")
    )
    texts = {
        block_number: " ".join("".join(token.text for token in block_tokens).split())
        for block_number, block_tokens in blocks
    }
    return {block_number: text for block_number, text in texts.items() if text}


def _marked_text(html: str | None) -> str | None:
    """Return the text of the innermost ``<article>`` containing the page's anchor, or None if there is none."""
    page = parse_page(html)
    element = find_anchor(page, PRIOR, page.tokens)
    while element and element.tag != "article":
        element = element.parent
    return element and "\n".join(
        _extract_block_texts(page.tokens[element.first : element.last + 1]).values()
    )
