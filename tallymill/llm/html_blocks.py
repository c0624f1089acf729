"""Split a page's HTML into lines of text and classify each line by its markup.

Pages are often malformed, so the parser never fails and runs in linear time. It tolerates missing
or unmatched end tags, and an unclosed tag, comment or script extends to the end of the input.
"""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line classes: site boilerplate, bare text, a paragraph-like block, and a paragraph-like block
# inside an article.
FRAME, BARE, PARAGRAPH, PROSE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that identify site boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)
_SITE_HEADER_WORDS = frozenset("header page site top".split())
# Words indicating that a name such as `has-sidebar` describes the page, not the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with".split())


class Line(NamedTuple):
    """A block's text, class (`standing`) and two innermost named containers (`boxes`, 0 if none).

    `reach` holds the first and last line index of its container's series. `joint` is the number of
    ancestors below the body that it shares with the previous line.
    """

    text: str
    standing: int
    is_headline: bool = False
    boxes: tuple[int, int] = (0, 0)
    reach: tuple[int, int] = (0, 0)
    joint: int = 0


class _Element(NamedTuple):
    """An open element on the parser stack.

    `frames` counts the enclosing boilerplate elements. `depth` is 2 inside an article and 1 inside
    the main element. `series` identifies a group of elements that form one text: an article, the
    main element, sibling sections, or sibling containers whose names start with the same word.
    `level` is the nesting level, 0 for the body.
    """

    tag: str = ""
    block: str = ""
    depth: int = 0
    frames: int = 0
    in_link: bool = False
    boxes: tuple[int, int] = (0, 0)
    in_section: bool = False
    series: int = 0
    level: int = 0


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks, with entities decoded and whitespace collapsed.

    If the page has an article or main element, everything outside it is boilerplate, except for a
    headline when the element has none. Apart from headlines and article prose, a block with high
    link density is treated as navigation.
    """
    blocks, series_ranges = _parse_blocks(html)
    elements = [elem for _, elem, _, _ in blocks]
    headlines = [elem for elem in elements if elem.block == "h1"]
    # Elements enclosing an article and its headline are wrappers, even if marked as boilerplate.
    n_wrappers = min((elem.frames for elem in headlines if elem.depth == 2), default=0)
    max_depth = max(
        (elem.depth for elem in elements if elem.frames <= n_wrappers), default=0
    )
    has_headline = any(
        elem.depth == max_depth and elem.frames <= n_wrappers for elem in headlines
    )

    def classify(elem: _Element, link_density: float) -> int:
        is_outside = elem.depth < max_depth and (has_headline or elem.block != "h1")
        if elem.frames > n_wrappers or is_outside:
            return FRAME
        if elem.depth == 2 and elem.block in _PROSE_TAGS:
            return PROSE
        if link_density > 0.8 and elem.block != "h1":
            return FRAME
        return PARAGRAPH if elem.block in _PROSE_TAGS else BARE

    return [
        Line(
            text,
            classify(elem, link_density),
            elem.block == "h1",
            elem.boxes,
            series_ranges[elem.series],
            common_level,
        )
        for text, elem, link_density, common_level in blocks
    ]


def _parse_blocks(
    html: str,
) -> tuple[list[tuple[str, _Element, float, int]], dict[int, tuple[int, int]]]:
    """Return the text blocks and the first and last block index of each non-empty series.

    Each block is a tuple of its text, the element it ends in, its link density and the nesting
    level of its lowest common ancestor with the previous block.
    """
    stack, open_tags = [_Element()], Counter()
    blocks, fragments, link_fragments = [], [], []
    series_ranges, parent_series, common_level = {}, {}, 0

    def flush_block() -> None:
        nonlocal common_level
        if text := " ".join("".join(fragments).split()):
            link_density = (
                _count_alphanumeric("".join(link_fragments))
                / max(_count_alphanumeric(text), 1)
                if link_fragments
                else 0
            )
            extend_range(elem.series, len(blocks), len(blocks))
            blocks.append((text, elem, link_density, common_level))
            common_level = min(elem.level, stack[-1].level)
        fragments.clear()
        link_fragments.clear()

    def extend_range(series: int, first: int, last: int) -> None:
        current_range = series_ranges.get(series, (first, last))
        series_ranges[series] = min(first, current_range[0]), max(
            last, current_range[1]
        )

    def close_element(tag: str) -> None:
        nonlocal common_level
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        common_level = min(common_level, stack[-1].level)

    parts = iter([*_MARKUP_PATTERN.split(html), None, "/", "html", ""])
    for text, _, closing, tag, attributes in zip(*[parts] * 5):
        # Drop inline boilerplate, such as a button label, without splitting the surrounding line.
        if text and not (fragments and stack[-1].frames > elem.frames):
            if fragments and stack[-1].frames < elem.frames:
                flush_block()
            elem = stack[-1]
            fragments.append(_decode_entities(text))
            if elem.in_link:
                link_fragments.append(fragments[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and fragments:
            flush_block()
        if closing:
            close_element(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            while tag in _BLOCK_TAGS and stack[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_element(stack[-1].block)
            stack.append(_open_element(tag, attributes, stack[-1]))
            open_tags[tag] += 1
            parent_series.setdefault(stack[-1].series, stack[-2].series)
    for series, parent in reversed(parent_series.items()):
        if series in series_ranges:
            extend_range(parent, *series_ranges[series])
    return blocks, series_ranges


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references first.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attr_values = {
        name.lower(): "".join(groups).lower()
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    tag_and_role = (tag, attr_values.get("role"))
    name = attr_values.get("class") or attr_values.get("id")
    depth = max(
        parent.depth, 2 if "article" in tag_and_role else int("main" in tag_and_role)
    )
    n_boilerplate = (
        0
        if "main" in tag_and_role
        else parent.frames + _is_boilerplate(tag, attr_values, parent.depth)
    )
    block = parent.block
    containers = parent.boxes
    series = parent.series
    if tag in _BLOCK_TAGS:
        block = tag
        if parent.depth < 2 and (
            depth > parent.depth or (name and tag in ("div", "section", "td"))
        ):
            containers = (
                zlib.crc32(f"{tag} {name}".encode(), containers[0]),
                containers[0],
            )
        if depth > parent.depth:
            series = containers[0]
        elif not (depth or parent.in_section) and (
            tag == "section" or containers != parent.boxes
        ):
            prefix = "" if tag == "section" else re.match("[a-z]*", name)[0]
            series = zlib.crc32(f"{tag} {prefix}".encode(), series)
    in_link = parent.in_link or (tag == "a" and "href" in attr_values)
    in_section = parent.in_section or tag == "section"
    level = 0 if tag in ("html", "body") else parent.level + 1
    return _Element(
        tag, block, depth, n_boilerplate, in_link, containers, in_section, series, level
    )


def _is_boilerplate(tag: str, attr_values: dict[str, str], depth: int) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not depth):
        return True
    if not attr_values or tag in ("html", "body"):
        return False
    names = f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    parts = (re.findall("[a-z]+", name) for name in names)
    words = {
        word for part in parts if _MODIFIER_WORDS.isdisjoint(part) for word in part
    }
    return (
        attr_values.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or (not depth and "header" in words and words <= _SITE_HEADER_WORDS)
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    )
