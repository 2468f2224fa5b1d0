"""HTML parsing into an ``ElementTree``, with the subset of CSS selectors needed for job board layouts."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from html.entities import html5
from itertools import batched, filterfalse
from xml.etree.ElementTree import Element, TreeBuilder

from hireloom.functions.text import WHITE_SPACE

_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset("a b em font i label small span strong u".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol p pre section table ul".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "head": BLOCK_TAGS | {"body"},
    "p": BLOCK_TAGS | {"td", "th", "tr"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_IMPLICIT_CLOSE_TAGS = frozenset().union(*_IMPLICITLY_CLOSED_BY.values())

# Matches markup between text nodes: a script or style with its content, a tag, a comment or a declaration.
# Splitting a page with one regex is about three times as fast as the standard library's HTML parser.
_MARKUP = re.compile(
    r"""<(?: (script|style)(?=[\s/>]) [^>]*+ >? (.*?) (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*"[^"]*+" | =\s*'[^']*+' | =)*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+ >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHAR_REFERENCE = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]++)(;|(?!=)))")


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree with entities decoded. Tolerates missing and unmatched end tags; never raises."""
    builder, open_tags = TreeBuilder(), ["#document"]
    root = builder.start("#document", {})

    def close_tag(tag: str) -> None:
        while builder.end(open_tags.pop()).tag != tag:
            pass

    leading_text, *parts = _MARKUP.split(html)
    builder.data(_decode_entities(leading_text))
    for raw_text_tag, raw_text, is_end_tag, tag, attributes, trailing_text in batched(
        parts, 6
    ):
        if raw_text_tag:
            builder.start(raw_text_tag.lower(), {})
            builder.data(raw_text)
            builder.end(raw_text_tag.lower())
        elif is_end_tag:
            if (tag := tag.lower()) in open_tags and tag not in ("body", "html"):
                close_tag(tag)
        elif tag:
            if (tag := tag.lower()) in _IMPLICIT_CLOSE_TAGS:
                while tag in _IMPLICITLY_CLOSED_BY.get(
                    enclosing_tag := next(
                        filterfalse(_INLINE_TAGS.__contains__, reversed(open_tags))
                    ),
                    (),
                ):
                    close_tag(enclosing_tag)
            builder.start(tag, _parse_attributes(attributes) if attributes else {})
            open_tags.append(tag)
            if tag in _VOID_TAGS:
                close_tag(tag)
        if trailing_text:
            builder.data(_decode_entities(trailing_text))
    close_tag("#document")
    return root


def _parse_attributes(text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(text))
    return {
        name.lower(): _CHAR_REFERENCE.sub(_decode_attribute_entity, "".join(values))
        for name, *values in matches
    }


def _decode_attribute_entity(reference: re.Match) -> str:
    """Decode a character reference in an attribute value.

    Unlike in text, only a complete name not followed by "=" is decoded, so ``?a=1&region=x&copy=2`` is preserved.
    """
    return (
        html5.get(reference[1] + reference[2], reference[0])
        if reference[1]
        else _decode_entities(reference[0])
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        return text


class SelectorIndex:
    """Index of an element's descendants, built once, for CSS selectors such as ``a.title, .heading a, h3``."""

    def __init__(self, root: Element) -> None:
        self._elements = list(root.iter())[1:]
        self._index: defaultdict[str, set[Element]] = defaultdict(set)
        for element in self._elements:
            self._index[element.tag].add(element)
            for class_name in element.get("class", "").split():
                self._index[f".{class_name}"].add(element)
                self._index[f"{element.tag}.{class_name}"].add(element)

    def all(self, selectors: str) -> list[Element]:
        """Return all matching elements in document order."""
        matches: set[Element] = set()
        for ancestor_selector, *descendant_selectors in _parse_selectors(selectors):
            if candidates := self._index.get(ancestor_selector):
                for selector in descendant_selectors:
                    descendants = {
                        element
                        for ancestor in candidates
                        for child in ancestor
                        for element in child.iter()
                    }
                    candidates = descendants & self._index[selector]
                matches |= candidates
        return (
            [element for element in self._elements if element in matches]
            if len(matches) > 1
            else list(matches)
        )

    def first(self, selectors: str) -> Element:
        """Return the first match, or a placeholder element with no text or attributes."""
        matches = self.all(selectors)
        return matches[0] if matches else Element("missing")


def _parse_selectors(selectors: str) -> list[list[str]]:
    return [selector.split() for selector in selectors.split(",") if selector]


def tidy(text: str | None) -> str | None:
    """Return the trimmed text, or None if it is blank."""
    return (text or "").strip(WHITE_SPACE) or None


def text_of(element: Element) -> str:
    return "".join(element.itertext())


def lines_of(element: Element) -> str:
    """Return an element's text with line breaks between blocks. A label ending in a colon is joined to its value."""
    for node in element.iter():
        if node.tag in BLOCK_TAGS or node.tag in ("br", "tr", "td", "th"):
            node.text, node.tail = f"\n{node.text or ''}", f"\n{node.tail or ''}"
    lines = (tidy(_SPACES.sub(" ", line)) for line in text_of(element).split("\n"))
    return re.sub(r":\n(?![^\n]*:\s)", ": ", "\n".join(filter(None, lines)))


def line_of(element: Element) -> str | None:
    """Return an element's text as a single line, or None if it is blank."""
    return tidy(_SPACES.sub(" ", text_of(element)))
