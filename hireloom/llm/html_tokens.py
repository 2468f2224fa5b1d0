"""Parse HTML into a flat sequence of tag and text tokens, plus an element tree with names and word counts.

Only invisible content is removed here: scripts, styles, comments and hidden markup. Malformed HTML is handled roughly
as in a browser, tolerating missing or unmatched end tags and truncated pages. Parsing takes linear time and uses no
recursion, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

INLINE_TAGS = frozenset(
    {
        "a",
        "abbr",
        "b",
        "bdi",
        "bdo",
        "big",
        "cite",
        "code",
        "data",
        "del",
        "dfn",
        "em",
        "font",
        "i",
        "ins",
        "kbd",
        "mark",
        "nobr",
        "q",
        "rp",
        "rt",
        "ruby",
        "s",
        "samp",
        "small",
        "span",
        "strike",
        "strong",
        "sub",
        "sup",
        "time",
        "tt",
        "u",
        "var",
        "wbr",
        "img",
        "picture",
        "source",
        "svg",
        "button",
        "input",
        "label",
        "select",
    }
)
VOID_TAGS = frozenset(
    {
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    }
)
# Raw-text elements, which contain neither markup nor visible page text.
RAW_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
NON_TEXT_TAGS = frozenset({"template", "svg", "canvas", "object", "audio", "video"})
TEXT_TAGS = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
ARTICLE_TAGS = frozenset({"article", "main"})

# Tags, classes and ids that mark an element as an article container.
_ARTICLE_NAMES = frozenset(
    "<article> <main> .article .articlebody .post .entry .story #article #post #story".split()
)
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"hidden=|aria-hidden=true|style=.*display *: *none", re.DOTALL
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that also match as a prefix or suffix of a compound name, such as "topnav" or "commentlist".
_COMPOUND_NAME_AFFIX = re.compile(
    "^(?:cookie|advert|comment(?!ar)|sidebar|footer)(?!s$)|(?:nav|menu|banner|sidebar|footer)$"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|no|with|without|tag|category)[-_]\S*")
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_BY |= {"tr": ("td", "th", "tr"), "body": ("head",)}
# Used to estimate word counts for languages written without spaces.
_MAX_CHARS_PER_WORD = 12


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A node in the HTML element tree.

    ``names`` holds ``<tag>``, ``in <tag>`` for the enclosing block, ``.word`` for classes and ``#word`` for ids.
    Heading and paragraph ids are usually link targets generated from the text, so they use ``@word`` instead.
    Word counts include all descendants. ``first`` and ``last`` are the element's inclusive token indices.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    block: Element | None = None
    depth: int = 0
    is_hidden: bool = False
    marks_article: bool = False
    in_article: bool = False
    in_link: bool = False
    n_words: int = 0
    n_unlinked: int = 0
    first: int = 0
    last: int = 0

    @property
    def paragraph(self) -> Element:
        """The enclosing block if it is a paragraph or heading, otherwise the element itself."""
        return self.block if self.block.tag in TEXT_TAGS else self


class Token(NamedTuple):
    """A start tag, end tag or text node of ``element``. ``text`` is None for tags."""

    element: Element
    block_number: int
    text: str | None = None
    n_words: int = 0


class Page(NamedTuple):
    """A parsed page: visible elements in pre-order, starting at a synthetic root, and tokens in document order."""

    elements: list[Element]
    tokens: list[Token]


def parse_page(html: str | None) -> Page:
    root = Element("body")
    root.block = root
    elements, tokens, block_number = [root], [], 0
    for element, text, is_start in _iter_parse_events(html or "", root):
        if element.is_hidden:
            continue
        if is_start:
            element.first = len(tokens)
            elements.append(element)
        element.last = len(tokens)
        n_words = _word_count(text) if text else 0
        element.n_words += n_words
        element.n_unlinked += 0 if element.in_link else n_words
        block_number += text is None and element.block is element
        tokens.append(Token(element, block_number, text, n_words))
    for element in reversed(elements[1:]):
        element.parent.n_words += element.n_words
        element.parent.n_unlinked += element.n_unlinked
        element.parent.last = max(element.parent.last, element.last)
    return Page(elements, tokens)


def _word_count(text: str) -> int:
    return max(len(text.split()), len(text.strip()) // _MAX_CHARS_PER_WORD)


def _lex(html: str) -> Iterator[str | re.Match]:
    """Yield decoded text and tag matches, skipping comments, declarations and raw-text elements such as scripts."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield _decode_entities(html[position : markup.start()])
        position = markup.end()
        if (
            markup["name"]
            and not markup["slash"]
            and (raw_end := _RAW_END.get(markup["name"].lower()))
        ):
            position = (
                position
                if markup[0].endswith("/>")
                else raw_end.search(html, position).end()
            )
        elif markup["name"]:
            yield markup
    yield _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points need at most seven.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _iter_parse_events(
    html: str, root: Element
) -> Iterator[tuple[Element, str | None, bool]]:
    """Yield ``(element, text, is_start)`` for each start tag, text node and end tag.

    Text directly inside a block other than a paragraph or heading is wrapped in a synthetic ``<span>``.
    """
    current, open_by_tag = root, defaultdict(list)

    def close_element(element: Element) -> Iterator[tuple[Element, None, bool]]:
        nonlocal current
        while current.depth >= element.depth:
            yield open_by_tag[current.tag].pop(), None, False
            current = current.parent

    for lexeme in _lex(html):
        if isinstance(lexeme, str):
            is_bare_text = (
                current.block is current
                and current.tag not in TEXT_TAGS
                and bool(lexeme.strip())
            )
            yield (
                _create_child(current, "span", "") if is_bare_text else current
            ), lexeme, is_bare_text
            continue
        tag = lexeme["name"].lower()
        is_inline = tag in INLINE_TAGS
        if (lexeme["slash"] or tag == "a") and open_by_tag[tag]:
            open_element = open_by_tag[tag][-1]
            if (
                not is_inline
                or open_element.block is current.block
                or _can_contain_blocks(open_element)
            ):
                yield from close_element(open_element)
        if lexeme["slash"]:
            continue
        tags_to_close = (
            ()
            if is_inline or tag == "br"
            else ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ()))
        )
        while current.block.tag in tags_to_close and not _can_contain_blocks(current):
            yield from close_element(current.block)
        current = _create_child(current, tag, lexeme["attributes"])
        open_by_tag[tag].append(current)
        yield current, None, True
        if tag in VOID_TAGS or lexeme[0].endswith("/>") and tag != "a":
            current = open_by_tag[tag].pop().parent


def _can_contain_blocks(element: Element) -> bool:
    """Return whether an inline element can contain blocks without closing the enclosing paragraph."""
    return (
        element.tag in ("svg", "button", "label", "select")
        or element.is_hidden
        and not element.block.is_hidden
    )


def _create_child(parent: Element, tag: str, attribute_text: str) -> Element:
    names = [f"<{tag}>", f"in <{parent.block.tag}>"]
    is_hidden = parent.is_hidden or tag in NON_TEXT_TAGS
    prefixes = {
        "class": ".",
        "itemprop": ".",
        "role": "role ",
        "id": "@" if tag in TEXT_TAGS else "#",
    }
    for attribute, *values in (
        _ATTRIBUTE.findall(attribute_text) if tag not in ("html", "body") else ()
    ):
        attribute, value = attribute.lower(), "".join(values)
        if attribute in prefixes:
            words = [
                word.lower()
                for word in _NAME_PART.findall(_MODIFIER_CLASS.sub("", value))
            ]
            words += [
                affix for word in words for affix in _COMPOUND_NAME_AFFIX.findall(word)
            ]
            names += [prefixes[attribute] + word for word in words]
        elif _HIDDEN_ATTRIBUTE.match(f"{attribute}={value}"):
            is_hidden = True
    child = Element(
        tag,
        tuple(dict.fromkeys(names)),
        parent,
        parent.block,
        parent.depth + 1,
        is_hidden,
    )
    if tag not in INLINE_TAGS:
        child.block = child
    child.marks_article = not _ARTICLE_NAMES.isdisjoint(names)
    child.in_article = parent.in_article or parent.marks_article
    child.in_link = parent.in_link or tag == "a"
    return child
