"""Extract text lines and their layout context from HTML, tolerating malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar, or tag-social on a post, describe the surrounding layout or the
# topic of the text rather than the element itself.
_LAYOUT_HINT = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S+|content[-_]sidebar\S*|comments[-_](?:open|closed)"
)
_TOPIC = re.compile(r"(?<!\S)(?:category|tag|topic)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Raw text elements, whose content is neither parsed as markup nor rendered in the page.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
_CAPTION_TAGS = _HEADING_TAGS - {"h1"} | {"div", "p"}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_BLOCK_TAGS |= set(
    "address details dialog dl fieldset figure hr menu ol summary table tr ul".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that bound the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "main": ({"aside", "footer", "header", "nav"}, {"template"}),
}
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = """
    ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr
    login masthead menu modal nav navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing side signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
# A boilerplate keyword with an optional layout prefix or suffix, as in topnav and commentlist.
_BOILERPLATE_NAME = re.compile(
    rf"(?:main|page|side|site|sub|top)?({'|'.join(_BOILERPLATE_WORDS)})"
    r"(?:area|bar|block|box|form|links|list|slot|unit|wrap)?"
)
# Captions that introduce comments, related links or ads, in English, German, French and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"""(?:\d+\ |reader\ )?(?:comments|kommentare|commentaires|comentarios)(?:\ \(\d+\))?:?
    | \d+\ (?:comment|reply|replies|responses?) | leave\ a\ (?:comment|reply)
    | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like
    | advertisement | sponsored(?:\ content|\ links)? | anzeige | publicité | publicidad""",
    re.IGNORECASE | re.VERBOSE,
)
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 256


class Line(NamedTuple):
    text: str
    # IDs of the enclosing layout containers, outermost first.
    boxes: list[int]
    # The enclosing block as "tag", or "tag.class" if it has a class.
    style: str


class Outline(NamedTuple):
    title: str
    # Whether the page declares an article or main element. If so, only its lines are included.
    declared: bool
    lines: list[Line]


@dataclass(eq=False)
class _Element:
    tag: str
    style: str
    # The semantic tag: the one implied by the element's role, or else its own.
    kind: str
    box: int = 0
    furniture: bool = False
    # Boilerplate hints from names and captions. Some whole-page wrappers have them too.
    marks: set[str] = field(default_factory=set)
    is_header: bool = False
    in_article: bool = False
    has_headline: bool = False
    # Total text length, and the kinds of the blocks containing that text, including this element.
    size: int = 0
    holds: set[str] = field(default_factory=set)


class _Block(NamedTuple):
    text: str
    # Number of characters inside links.
    linked: int
    # The enclosing block elements, outermost first.
    path: list[_Element]


def is_prose(line: Line) -> bool:
    """Return whether the line is a paragraph, heading or similar block with no CSS class."""
    return line.style in _PROSE_TAGS


def extract_outline(html: str) -> Outline:
    """Extract a page's lines, dropping those its markup identifies as boilerplate or navigation."""
    title, blocks = _parse_blocks(html)
    _compute_element_stats(blocks)
    headline = _find_headline(title, blocks)
    blocks = [block for block in blocks if not _is_boilerplate(block, headline)]
    has_content_root = False
    for kind in ("main", "article"):
        if root := _find_content_root(blocks, kind):
            has_content_root, blocks = True, list(
                _iter_blocks_within(root, blocks, headline)
            )
    lines = [
        Line(
            text,
            [element.box for element in path if element.tag in _CONTAINER_TAGS],
            path[-1].style,
        )
        for text, _, path in blocks
    ]
    return Outline(title, has_content_root, lines)


def _compute_element_stats(blocks: list[_Block]) -> None:
    """Accumulate text lengths and block kinds; flag elements opening with a boilerplate caption."""
    for text, _, path in blocks:
        if path[-1].tag in _CAPTION_TAGS and _BOILERPLATE_CAPTION.fullmatch(text):
            for element in path[-1:] if path[-1].tag in _CONTAINER_TAGS else path[-2:]:
                if not element.size and element.kind in _CAPTION_TAGS | {"section"}:
                    element.marks.add("caption")
        nested_kinds = set()
        for element in reversed(path):
            nested_kinds.add(element.kind)
            element.size += len(text)
            element.holds |= nested_kinds


def _find_headline(title: str, blocks: list[_Block]) -> _Element | None:
    """Return the page's only ``h1``, if its text makes up at least half of the title."""
    headings = [block for block in blocks if block.path[-1].tag == "h1"]
    if (
        len(headings) == 1
        and headings[0].text in title
        and 2 * len(headings[0].text) >= len(title)
    ):
        return headings[0].path[-1]
    return None


def _is_boilerplate(block: _Block, headline: _Element | None) -> bool:
    text, link_chars, path = block
    page, leaf = path[0], path[-1]
    in_content = leaf.in_article or any(element.kind == "main" for element in path)
    # A header directly under the body is the site header, regardless of its text.
    is_title = (in_content and leaf.tag in _HEADING_TAGS) or (
        leaf is headline and not path[1].is_header
    )
    in_header = any(
        element.tag == "header"
        or (element.is_header and not _contains_article(element, page))
        for element in path
    )
    outer_article, *nested_articles = [
        element for element in path if element.kind == "article"
    ] or [page]
    return (
        any(element.marks and not _contains_article(element, page) for element in path)
        or (in_header and not is_title)
        or any(
            article.size < outer_article.size and "h1" not in article.holds
            for article in nested_articles
        )
        or (
            2 * link_chars > len(text)
            and not (is_title or (in_content and leaf.tag == "p"))
        )
    )


def _contains_article(element: _Element, page: _Element) -> bool:
    """Return whether an element with a boilerplate-like name actually contains the article."""
    has_article_content = {"h1", "p"} <= element.holds or (
        element.marks == {"side"}
        and "article" in element.holds
        and "h1" not in page.holds
    )
    return "main" in element.holds or (
        has_article_content and 2 * element.size > page.size
    )


def _find_content_root(blocks: list[_Block], kind: str) -> _Element | None:
    """Return the only element of ``kind``, or else the only one with an ``h1`` and a paragraph."""
    candidates, titled_candidates = set(), set()
    for _, _, path in blocks:
        ancestors = [element for element in path if element.kind == kind]
        candidates.update(ancestors)
        if ancestors and path[-1].tag == "h1" and "p" in ancestors[-1].holds:
            titled_candidates.add(ancestors[-1])
    roots = candidates if len(candidates) == 1 else titled_candidates
    return roots.pop() if len(roots) == 1 else None


def _iter_blocks_within(
    root: _Element, blocks: list[_Block], headline: _Element | None
) -> Iterator[_Block]:
    """Yield the blocks under ``root``, with paths starting there, plus any headline outside it."""
    for block in blocks:
        if root in block.path:
            yield block._replace(path=block.path[block.path.index(root) :])
        elif block.path[-1] is headline:
            yield block._replace(path=[headline])


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``text``, ``raw``, ``start`` and ``end`` events as (event, tag, text or attributes)."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", html[position : match.start()]
        position = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            yield "raw", tag, html[position : end_match.start()]
            position = end_match.end()
        elif tag:
            yield "end" if closing else "start", tag, attributes
    yield "text", "", html[position:]
    yield "start", "br", ""


def _parse_blocks(html: str) -> tuple[str, list[_Block]]:
    """Return the page title and the visible text blocks, skipping definite boilerplate."""
    title = ""
    blocks = []
    text_parts = []
    link_chars = 0
    stack = [_Element("body", "body", "body")]
    container_ids = {}

    def close_element(tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in boundary_tags:
                return

    for position, (event, tag, content) in enumerate(_tokenize_html(html)):
        if event == "text":
            if not stack[-1].furniture:
                text_parts.append(_unescape_html(content))
                link_chars += len(text_parts[-1].strip()) * any(
                    element.tag == "a" for element in stack
                )
            continue
        if text_parts and (tag in _BLOCK_TAGS or tag == "br"):
            if text := " ".join("".join(text_parts).split()):
                path = stack[:1] + [
                    element for element in stack if element.tag in _BLOCK_TAGS
                ]
                blocks.append(_Block(text, link_chars, path))
            text_parts, link_chars = [], 0
        if event == "raw":
            title = title or content * (tag == "title")
        elif event == "end":
            close_element(
                {tag},
                set() if tag in _BLOCK_TAGS or stack[-1].furniture else _BLOCK_TAGS,
            )
        elif tag not in ("html", "head", "body"):
            if tag in _BLOCK_TAGS:
                close_element(_HEADING_TAGS | {"p"}, _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                close_element(*_IMPLIED_END_TAGS[tag])
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or tag == "a" or not content.endswith("/")
            ):
                del stack[_MAX_DEPTH:]
                parent = stack[-1]
                element = _build_element(tag, content, parent)
                parent.has_headline |= tag == "h1" and parent.tag in _CONTAINER_TAGS
                # Same-style sections that are siblings or under one headline share a container ID.
                shares_container = (
                    element.style != tag or tag == "section" or parent.has_headline
                )
                container_key = parent.box, (
                    element.style if shares_container else position
                )
                element.box = container_ids.setdefault(
                    container_key, len(container_ids) + 1
                )
                stack.append(element)
    return " ".join(_unescape_html(title).split()), blocks


def _build_element(tag: str, raw_attrs: str, parent: _Element) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    kind = _classify_element(tag, attrs, parent)
    words = _extract_class_and_id_words(tag, attrs)
    boilerplate_hints = {
        match[1] for match in map(_BOILERPLATE_NAME.fullmatch, words) if match
    }
    if kind in ("article", "main"):
        boilerplate_hints &= {"comment"}
    elif tag == "form" or (tag in _BLOCK_TAGS and attrs.get("aria-hidden") == "true"):
        boilerplate_hints.add(tag)
    is_boilerplate = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        or (
            bool(boilerplate_hints)
            and tag not in _BLOCK_TAGS
            and parent.tag not in ("code", "pre")
        )
    )
    return _Element(
        tag,
        f"{tag}.{attrs['class']}" if attrs.get("class") else tag,
        kind,
        furniture=is_boilerplate,
        marks=boilerplate_hints,
        is_header=tag == "header" or "header" in words,
        in_article=parent.in_article or kind == "article",
    )


def _classify_element(tag: str, attrs: dict[str, str], parent: _Element) -> str:
    if tag in ("div", "section", "td"):
        if attrs.get("role") in ("article", "main"):
            return attrs["role"]
        if attrs.get("itemprop") == "articleBody" and not parent.in_article:
            return "article"
    return tag


def _extract_class_and_id_words(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the lowercase words in the ``class`` and ``id`` attributes.

    Heading IDs and long section IDs are ignored because they are slugs of the element's text.
    """
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    if not classes and not element_id:
        return set()
    if tag in _HEADING_TAGS or (tag == "section" and element_id.count("-") > 2):
        element_id = ""
    if {"entry", "hentry", "post"}.intersection(classes.split()):
        classes = _TOPIC.sub("", classes)
    return set(
        map(
            str.lower,
            _NAME_WORD.findall(_LAYOUT_HINT.sub("", f"{classes} {element_id}")),
        )
    )


def _unescape_html(text: str) -> str:
    """Decode character references, replacing any that exceed Python's integer conversion limit."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
