"""Score HTML elements with two linear models that share a feature set.

The *within* model gives the log-odds that an element is inside the article region. The *content* model gives the
log-odds that an element in that region is content rather than boilerplate, such as an ad between two paragraphs.
Features are the element's tag, class and id words, link density, and position relative to the page's *anchor*: the
headline or, failing that, the most likely paragraph. The anchor's ancestors contain the article regardless of their
names, so their name features are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

from hireloom.llm.html_tokens import ARTICLE_TAGS, Element, Page, Token

type Features = dict[str, float]
type Odds = tuple[float, float]
type Weights = Mapping[str, Odds]

WITHIN, CONTENT = 0, 1

# Class and id keywords: boilerplate inside an article, layout around it, and words that may also be its topic.
_INLINE_BOILERPLATE_NAMES = """ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo byline tags hidden
    newsletter subscribe signup login cookie cookies consent gdpr notice banner popup modal dialog"""
_LAYOUT_BOILERPLATE_NAMES = """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
    logo brand branding footer copyright disclaimer sidebar aside widget teaser posts articles stories
    comment comments reply replies respond"""
_AMBIGUOUS_BOILERPLATE_NAMES = (
    "foot side related recommended share sharing social responses"
)
_BOILERPLATE_ROLES = "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar"

# Prior (within, content) weights, used before any training. Unlisted features default to zero.
PRIOR: Weights = {
    "element": (5, 6),
    "around the anchor": (25, 25),
    "linked words": (-16, 0),
    "under an article's mark": (5, 0),
    "before the headline": (-7, 0),
    "beside the anchor's prose": (-24, 0),
    "beside the article element": (-30, 0),
    "<section>": (14, 0),
    "<hr>": (-17, 0),
    **{f"<{tag}>": (0, -14) for tag in ("form", "button", "select", "label", "dialog")},
    **{f"<{tag}>": (-8, -14) for tag in ("nav", "menu", "header", "footer", "aside")},
    **{
        f"{prefix}{word}": (0, -14)
        for prefix in ".#"
        for word in _INLINE_BOILERPLATE_NAMES.split()
    },
    **{
        f"{prefix}{word}": (-8, -14)
        for prefix in ".#"
        for word in _LAYOUT_BOILERPLATE_NAMES.split()
    },
    **{
        f"{prefix}{word}": (0, weight)
        for prefix, weight in ((".", -10), ("#", -4))
        for word in _AMBIGUOUS_BOILERPLATE_NAMES.split()
    },
    **{
        f"@{word}": (-8, 0)
        for word in f"share sharing {_INLINE_BOILERPLATE_NAMES} {_LAYOUT_BOILERPLATE_NAMES}".split()
    },
    **{f"role {role}": (-8, -14) for role in _BOILERPLATE_ROLES.split()},
    **{f"{name} of an article": (8, 14) for name in ("<header>", ".header", "#header")},
    **{f"in <{tag}>": (8, 14) for tag in ("pre", "blockquote", "figure")},
    **{f"<{tag}>": (0, 10) for tag in ("thead", "tr", "th")},
}

# Score bonuses for anchor candidates, and the maximum penalty from an enclosing element's names.
_HEADING_BONUS = {"h1": 18, "h2": 10}
_PARAGRAPH_MERIT = 2
_ARTICLE_MERIT = 9
_MOST_DOUBT = 14
# Added to the page's word count when computing an element's share, since ratios are unreliable on short pages.
_SMOOTHING_WORDS = 50
_PRIOR_PRECISION = 0.02
_FITTING_STEPS = 400


def find_anchor(
    page: Page, weights: Weights, candidate_tokens: Iterable[Token]
) -> Element | None:
    """Return the candidate paragraph or heading most likely to be in the article, or None if none scores above zero.

    Each candidate takes the largest name penalty among itself and its ancestors. An element's penalty decreases as
    its share of the page's unlinked words grows.
    """
    root, *descendants = page.elements
    penalties = {root: 0.0}
    for element in descendants:
        outside_fraction = 1 - element.n_unlinked / (root.n_unlinked + _SMOOTHING_WORDS)
        name_penalty = min(
            -min(compute_log_odds(_name_features(element), weights)), _MOST_DOUBT
        )
        penalties[element] = max(
            penalties[element.parent], outside_fraction * name_penalty
        )

    def score_candidate(element: Element) -> float:
        bonus = (
            _HEADING_BONUS.get(element.tag, _PARAGRAPH_MERIT)
            + _ARTICLE_MERIT * element.in_article
        )
        return bonus + math.log1p(element.n_unlinked) - penalties[element]

    best = max(
        dict.fromkeys(
            token.element.paragraph for token in candidate_tokens if token.n_words
        ),
        key=score_candidate,
        default=None,
    )
    return best if best and score_candidate(best) > 0 else None


def extract_element_features(
    page: Page, anchor: Element | None, ignore_container: bool = False
) -> Iterator[tuple[Element, Features]]:
    """Yield ``(element, features)`` for every element except the root.

    If ``ignore_container`` is true, omit features that depend on the boundaries of the anchor's container.
    """
    anchor_path = [anchor] if anchor else []
    while anchor_path and anchor_path[-1].parent:
        anchor_path.append(anchor_path[-1].parent)

    # For each ancestor of the anchor, compute the features shared by its children outside the anchor path.
    sibling_features = {}
    exited_article = False
    exited_marker = False
    has_article = any(element.tag == "article" for element in anchor_path)
    for child, parent in zip(anchor_path, anchor_path[1:]):
        n_prose_words = child.n_unlinked - anchor.n_unlinked
        exited_article = exited_article or child.tag in ARTICLE_TAGS
        exited_marker = exited_marker or child.marks_article and n_prose_words
        if exited_article:
            sibling_features[parent] = {"beside the article element": 1}
        elif not has_article and (exited_marker or not child.in_article):
            sibling_features[parent] = {
                "beside the anchor's prose": n_prose_words
                and n_prose_words / (parent.n_unlinked - anchor.n_unlinked)
            }

    path_elements = set(anchor_path)
    for element in page.elements[1:]:
        if element.paragraph in path_elements:
            yield element, {"element": 1, "around the anchor": 1}
            continue
        features = {"element": 1} | _name_features(element, ignore_container)
        if element.block is element and element.n_unlinked < element.n_words:
            features["linked words"] = 1 - element.n_unlinked / element.n_words
        if (
            element.parent in path_elements
            and anchor.tag == "h1"
            and element.first < anchor.first
        ):
            features["before the headline"] = 1
        if not ignore_container:
            features |= sibling_features.get(
                element.parent, {"under an article's mark": element.in_article}
            )
        yield element, features


def compute_log_odds(features: Features, weights: Weights) -> Odds:
    within = content = 0.0
    for name, value in features.items():
        if weight := weights.get(name):
            within = within + value * weight[WITHIN]
            content = content + value * weight[CONTENT]
    return within, content


def fit(examples: Sequence[tuple[int, Features, bool, int]]) -> Weights:
    """Fit logistic regression on ``(model, features, label, n_pages)`` rows, regularized towards ``PRIOR``.

    Each step minimizes a quadratic bound on the loss. Class and id words use a higher learning rate than tags,
    whose usage varies between sites, so that site-specific patterns are attributed to site-specific features.
    """
    feature_names = sorted(
        {*PRIOR, *(name for _, features, _, _ in examples for name in features)}
    )
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    sparse_entries = [
        (row, 2 * feature_indices[name] + model, value)
        for row, (model, features, _, _) in enumerate(examples)
        for name, value in features.items()
    ]
    if not sparse_entries:
        return PRIOR
    rows, columns, values = map(np.array, zip(*sparse_entries))
    labels, counts = np.array([example[2:] for example in examples], float).T
    prior = np.array([PRIOR.get(name, (0, 0)) for name in feature_names], float).ravel()
    learning_rates = np.repeat(
        [1 if name[0] in ".#@" else 0.25 for name in feature_names], 2
    )
    hessian_bound = (
        np.bincount(
            columns, values * (counts * np.bincount(rows, values))[rows] / 4, len(prior)
        )
        + _PRIOR_PRECISION
    )

    weights = prior.copy()
    for _ in range(_FITTING_STEPS):
        errors = counts * (
            np.exp(-np.logaddexp(0, -np.bincount(rows, values * weights[columns])))
            - labels
        )
        gradient = np.bincount(
            columns, values * errors[rows], len(prior)
        ) + _PRIOR_PRECISION * (weights - prior)
        weights -= learning_rates * gradient / hessian_bound
    return dict(
        zip(feature_names, map(tuple, weights.reshape(-1, 2).round(3).tolist()))
    )


def _name_features(element: Element, ignore_container: bool = False) -> Features:
    in_article_names = (
        [f"{name} of an article" for name in element.names]
        if element.in_article and not ignore_container
        else []
    )
    return dict.fromkeys([*element.names, *in_article_names], 1)
