"""Render HTML email as formatted plain text."""

from __future__ import annotations

import re
import textwrap
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.markup import BLOCK_TAGS, parse_html
from hireloom.functions.sql import with_columns_no_pushdown
from hireloom.operators.mail import decode_base64url, mime_depth

_SKIPPED_TAGS = frozenset("head title script style noscript template img svg".split())
# Block elements that are not separated by a blank line.
_SINGLE_SPACED_TAGS = frozenset("div li tr dt dd".split())


class _TextRenderer:
    """Buffers inline text and flushes it as wrapped lines at each block boundary."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.lines: list[str] = []
        self.words: list[str] = []
        self.marker = ""

    def end_line(self, indent: str, blank_after: bool = False) -> None:
        text, self.words = " ".join("".join(self.words).split()), []
        if text:
            # Reserve half the width for text in deeply nested quotes and lists by dropping the outermost prefixes.
            indent = indent[-(self.width // 2) :]
            initial_indent = indent[: len(indent) - len(self.marker)] + self.marker
            self.lines += textwrap.wrap(
                text,
                self.width,
                initial_indent=initial_indent,
                subsequent_indent=indent,
                break_on_hyphens=False,
            )
            self.marker = ""
        if blank_after and self.lines and self.lines[-1]:
            self.lines.append("")

    def add_verbatim(self, text: str) -> None:
        for line in text.strip("\r\n").splitlines():
            self.lines += re.findall(f".{{1,{self.width}}}", line.rstrip()) or [""]


def render_html_as_text(html: str, width: int) -> str:
    """Render paragraphs, lists, quotes and table rows as wrapped text, omitting images, scripts and link targets."""
    renderer = _TextRenderer(width)
    # Visit each element on entry and on exit using an explicit stack, so deep nesting needs no recursion.
    stack: list[tuple[Element, str, str, bool]] = [(parse_html(html), "", "", False)]
    while stack:
        element, outer_indent, marker, is_exit = stack.pop()
        tag = element.tag
        inner_indent = outer_indent + (
            "> " if tag == "blockquote" else " " * len(marker)
        )
        if tag in BLOCK_TAGS or tag == "tr":
            needs_blank_line = tag not in _SINGLE_SPACED_TAGS and not (
                outer_indent and tag in ("ul", "ol")
            )
            renderer.end_line(
                inner_indent if is_exit else outer_indent, blank_after=needs_blank_line
            )
        if is_exit:
            renderer.words += [" " if tag in ("td", "th") else "", element.tail or ""]
            continue
        stack.append((element, outer_indent, marker, True))
        if tag == "br":
            renderer.end_line(
                outer_indent, blank_after=not "".join(renderer.words).strip()
            )
        elif tag == "pre":
            renderer.add_verbatim("".join(element.itertext()))
        elif tag not in _SKIPPED_TAGS:
            renderer.marker = marker or renderer.marker
            renderer.words.append(element.text or "")
            items = [child for child in element if child.tag == "li"]
            markers = {
                item: f"{number}. " if tag == "ol" else "* "
                for number, item in enumerate(items, 1)
            }
            stack += [
                (child, inner_indent, markers.get(child, ""), False)
                for child in reversed(element)
            ]
    renderer.end_line("")
    return "\n".join(renderer.lines).strip("\n")


def render_html_bodies(messages: DataFrame, width: int = 130) -> DataFrame:
    """Render distinct HTML parts as ``text`` wrapped at ``width`` columns, one row per fetched message with HTML."""

    def render_parts(parts: list[str]) -> str:
        return "\n\n".join(
            filter(None, (render_html_as_text(html, width) for html in parts))
        )

    parts = _html_parts("payload", mime_depth(messages))
    with_html = with_columns_no_pushdown(
        messages, html=f"array_distinct(array_remove({parts}, ''))"
    )
    return with_html.filter("size(html) > 0").select(
        "seq", apply_row_udf(render_parts, "STRING", "html").alias("text")
    )


def _html_parts(part: str, remaining_depth: int) -> str:
    part_html = f"array(if(lower({part}.mime_type) = 'text/html', {decode_base64url(f'{part}.data')}, ''))"
    if not remaining_depth:
        return part_html
    child = f"child_{remaining_depth}"
    descendant_html = f"flatten(transform({part}.children, {child} -> {_html_parts(child, remaining_depth - 1)}))"
    return f"concat({part_html}, coalesce({descendant_html}, array()))"
