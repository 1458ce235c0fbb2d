"""Extract the visible text, title, meta tags and links from a web page, tolerating malformed HTML.

Every pattern accepts end of input in place of a closing delimiter, so parsing time is linear in the page length.
"""

import re
from html import unescape
from typing import NamedTuple

# Elements whose content is not rendered, and elements that start a new line.
HIDDEN_ELEMENTS = ("script", "style", "template", "noscript", "title")
BLOCK_ELEMENTS = frozenset(
    (
        "address",
        "article",
        "aside",
        "blockquote",
        "body",
        "br",
        "caption",
        "dd",
        "details",
        "div",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "header",
        "hr",
        "li",
        "main",
        "nav",
        "ol",
        "option",
        "p",
        "pre",
        "section",
        "summary",
        "table",
        "td",
        "th",
        "tr",
        "ul",
    )
)
# The attribute that holds the URL for each element that links to another resource.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "audio": "src",
    "embed": "src",
    "iframe": "src",
    "img": "src",
    "script": "src",
    "source": "src",
    "video": "src",
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | ({"|".join(HIDDEN_ELEMENTS)})(?![^\s/>])({_ATTRIBUTES_PATTERN})>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


class ParsedPage(NamedTuple):
    """The content and links of a page. ``text`` has one line per block element, with whitespace collapsed."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page. Link URLs are not resolved or normalized; anchors also include their anchor text."""
    leading_text, *parts = _MARKUP_RE.split(html)
    text_parts = [leading_text]
    title = None
    metas = []
    links = []
    line_starts, open_anchor = [0], None
    for (
        hidden_tag,
        hidden_attributes,
        hidden_content,
        tag,
        attributes,
        trailing_text,
    ) in zip(*[iter(parts)] * 6):
        name = (tag or hidden_tag or "").lower()
        if name.lstrip("/") in BLOCK_ELEMENTS:
            line_starts.append(len(text_parts))
        if open_anchor and name in ("a", "/a"):
            open_anchor[0]["text"], open_anchor = (
                _normalize_text("".join(text_parts[open_anchor[1] :])),
                None,
            )
        if name in LINK_ATTRIBUTES:
            url = _parse_attributes(attributes or hidden_attributes or "").get(
                LINK_ATTRIBUTES[name]
            )
            if url is not None:
                links.append(
                    {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
                )
                open_anchor = (
                    (links[-1], len(text_parts)) if name == "a" else open_anchor
                )
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title" and title is None:
            title = _normalize_text(hidden_content)
        text_parts.append(trailing_text)
    lines = (
        _normalize_text("".join(text_parts[start:stop]))
        for start, stop in zip(line_starts, [*line_starts[1:], None])
    )
    return ParsedPage("\n".join(filter(None, lines)), title, metas, links)


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Decode character references. If one exceeds Python's integer digit limit, return the text unchanged."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE_RE.findall(text):
        attributes.setdefault(name.lower(), _unescape("".join(values)))
    return attributes
