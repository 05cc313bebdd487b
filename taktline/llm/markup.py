"""Parse an HTML page into text blocks and their containers, in linear time even for malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their role in text extraction.
_NON_TEXT_TAGS = "script|style|title|noscript|template|textarea|select|iframe|svg"
_BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog button".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "main article section div table td ul ol dl blockquote figure center".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd tr th caption figcaption address summary body".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {"li": ("p", "li"), "td": ("p", "td"), "tr": ("p", "td", "tr")}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_TEXT_TAGS})(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+>?
    | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Parts that vary between pages with the same template: numeric IDs, and classes for a page's state or topic.
_NUMERIC_ID = re.compile(r"(?<=[-_])\d{2,}|\d{4,}")
_TRANSIENT_CLASS = re.compile(r"(?:has|is|no|with|tag|category)[-_]")


class TagInfo(NamedTuple):
    """Element metadata parsed from a start tag. ``step`` is its path segment: the normalized tag and classes."""

    step: bytes
    classes: str
    furniture: bool
    article: bool


@dataclass(eq=False, slots=True)
class Element:
    """An element spanning the page's blocks ``first:stop``. ``path`` is the hash of its path from the root."""

    tag: str
    look: TagInfo
    parent: Element | None
    path: int
    first: int
    stop: int = 0


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    element: Element


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> TagInfo:
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }
    classes = " ".join(
        sorted(
            name
            for name in attrs.get("class", "").split()
            if not _TRANSIENT_CLASS.match(name)
        )
    )
    names = (
        f"{classes} {attrs.get('id', '')} {attrs.get('role', '')}".replace("_", " ")
        .replace("-", " ")
        .split()
    )
    # Skip auto-generated names, which mix letters and digits and only contain words by accident.
    words = {
        part.lower()
        for name in names
        if name.rstrip("0123456789").isalpha()
        for part in _NAME_PART.findall(name)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return TagInfo(
        step=f"{tag}.{_NUMERIC_ID.sub('#', classes or attrs.get('id', ''))}".encode(),
        classes=classes,
        furniture=bool(
            tag in _BOILERPLATE_TAGS or is_hidden or words & _BOILERPLATE_WORDS
        ),
        article=tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody",
    )


class Outline:
    """A page's ``blocks`` and ``elements`` (containers, paragraphs with a class, and boilerplate) in document order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", _parse_start_tag("", ""), None, 0, 0)]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._block_tag = ""
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        for _, closing, tag, attributes, text in _TOKEN.findall(html):
            if text:
                self._text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        for element in self._open:
            element.stop = len(self.blocks)

    def _text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text) if "&" in text else text)
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())
        self._after_break = self._after_break and text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open[-1].tag)
            self._end_block()
            self._block_tag = tag
            tag_info = _parse_start_tag(tag, attributes)
            if (
                tag in _CONTAINER_TAGS
                or tag != "body"
                and (tag_info.furniture or tag == "p" and tag_info.classes)
            ):
                self._push(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag != "html":
            self._in_link = self._in_link or tag == "a"
            if (
                self._open_tags[tag]
                or attributes
                and _parse_start_tag(tag, attributes).furniture
            ):
                self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        tag_info = _parse_start_tag(tag, attributes)
        parent = self._open[-1]
        is_inline = tag not in _CONTAINER_TAGS and tag not in _PARAGRAPH_TAGS
        path_hash = xxh3_64_intdigest(tag_info.step, parent.path) >> 1
        self._open.append(
            Element(
                tag,
                tag_info,
                parent,
                path_hash,
                len(self.blocks),
                len(self._pieces) if is_inline else 0,
            )
        )
        self.elements.append(self._open[-1])
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if not is_block:
                # Drop the text of inline boilerplate without splitting the surrounding block.
                del self._pieces[
                    element.stop if element.first == len(self.blocks) else 0 :
                ]
            element.stop = len(self.blocks)
            if element.tag == tag:
                self._in_link = self._in_link and not (
                    is_block and element.look.furniture
                )
                break

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        min(self._link_chars, len(text)),
                        self._block_tag,
                        self._open[-1],
                    )
                )
            self._pieces, self._link_chars = [], 0
        self._block_tag, self._after_break = "", False


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing decimal references of more than eight digits with U+FFFD.

    Such numbers are not valid code points and could exceed Python's integer parsing limit.
    """
    return unescape(re.sub(r"&#\d{9,};?", "�", text) if "&#" in text else text)
