"""Parse an HTML page into text lines and blank lines, removing markup and the boilerplate it identifies."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Every branch can terminate at the end of input, so malformed markup cannot make the scan quadratic.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) [^>]*+ (?:(?<=/)> | .*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" and "tag-cookies" describe an element's contents or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,});?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hr li menu ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Like browsers, flatten nesting deeper than a few hundred elements. No text is lost.
_MAX_DEPTH = 256


@dataclass(eq=False)
class Element:
    tag: str
    classes: str = ""
    is_furniture: bool = False
    has_headline: bool = False
    holds_prose: bool = False
    length: int = 0

    @property
    def is_page(self) -> bool:
        return self.tag in ("body", "html")


@dataclass(eq=False)
class Line:
    """The text of one block, with its enclosing layout containers (`boxes`) and block elements (`ancestors`).

    `is_marked` is true if the line is inside the page's primary `<article>` or `<main>` element.
    """

    text: str
    tag: str
    link_length: int
    ancestors: tuple[Element, ...]
    boxes: tuple[Element, ...]
    is_marked: bool = False

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1"

    @property
    def is_prose(self) -> bool:
        return self.tag == "p" or self.tag in _HEADING_TAGS

    @property
    def plain_length(self) -> int:
        return max(len(self.text) - self.link_length, 1)


def strip_markup(html: str) -> list[Line | None]:
    """Return one line per block, replacing boilerplate and link-heavy lines with blanks (None).

    Each layout tag also emits a blank line, as does each block tag between it and the next text.
    """
    parsed_lines = _LineParser().read(html)
    lines = list(filter(None, parsed_lines))
    for line in lines:
        length = line.plain_length
        is_headline = line.is_headline
        for element in line.ancestors:
            element.length += length
            element.has_headline |= is_headline
        if line.is_prose and line.boxes and not line.boxes[-1].is_page:
            line.boxes[-1].holds_prose = True

    total_length = sum(line.plain_length for line in lines)
    elements = {element for line in lines for element in line.ancestors}
    # A form or "sidebar-layout" that wraps <main>, or the headline and most of the text, is not boilerplate.
    boilerplate = {
        e
        for e in elements
        if e.is_furniture and not (e.has_headline and 2 * e.length > total_length)
    }
    for line in lines:
        tags = [element.tag for element in line.ancestors]
        if "main" in tags:
            boilerplate.difference_update(line.ancestors[: tags.index("main")])
    lines = [line for line in lines if boilerplate.isdisjoint(line.ancestors)]
    lines = [
        line
        for line in lines
        if line.is_prose or 3 * line.link_length < 2 * len(line.text)
    ]

    total_length = sum(line.plain_length for line in lines)
    for tag in ("article", "main"):
        main_elements = {
            e
            for e in elements
            if e.tag == tag and (e.has_headline or 2 * e.length > total_length)
        }
        if main_lines := [
            line for line in lines if not main_elements.isdisjoint(line.ancestors)
        ]:
            for line in main_lines:
                line.is_marked = True
            break
    content_lines = set(lines)
    return [line if line in content_lines else None for line in parsed_lines]


def is_same_content_group(boundary_line: Line, line: Line) -> bool:
    """Return whether two lines share an article or prose container, or have containers with equal tags and classes."""
    shared_containers = [
        container
        for container, other in zip(boundary_line.boxes, line.boxes)
        if container is other
    ]
    # Text directly inside an element is grouped with that element's nested blocks.
    parents = (boundary_line.ancestors[-1], line.ancestors[-1])
    if any(
        e.tag == "article" or e.holds_prose or e in parents and not e.is_page
        for e in shared_containers
    ):
        return True
    # Text-only cells of the same table are tabular data; cells used for layout contain block elements.
    if (
        boundary_line.tag in ("td", "th")
        and line.tag in ("td", "th")
        and _table(boundary_line) is _table(line)
    ):
        return True
    boundary_path, line_path = (
        [(e.tag, e.classes) for e in item.boxes[len(shared_containers) :]]
        for item in (boundary_line, line)
    )
    return boundary_path == line_path and (
        any(classes or tag == "section" for tag, classes in line_path)
        or not line_path
        and line.is_prose
    )


def _table(line: Line) -> Element | None:
    return next(
        (element for element in reversed(line.ancestors) if element.tag == "table"),
        None,
    )


class _LineParser:
    """HTML parser that tracks the stack of open elements and tolerates malformed markup like a browser."""

    def __init__(self) -> None:
        self._open: list[Element] = []
        self._lines: list[Line | None] = []
        self._pieces: list[str] = []
        self._link_length = 0

    def read(self, html: str) -> list[Line | None]:
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag:
                tag = tag.lower()
                if tag in _BLOCK_TAGS:
                    self._end_line()
                    if tag in _LAYOUT_TAGS or self._lines[-1:] == [None]:
                        self._lines.append(None)
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._text(html[position:])
        self._end_line()
        return self._lines

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        if tag in _BLOCK_TAGS:
            parent_tag = next(
                (
                    element.tag
                    for element in reversed(self._open)
                    if element.tag in _BLOCK_TAGS
                ),
                "",
            )
            if (
                parent_tag == "p"
                or parent_tag == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(parent_tag)
        elif tag in _IMPLICITLY_CLOSED_TAGS:
            self._close(tag)
        if len(self._open) < _MAX_DEPTH:
            self._open.append(self._element(tag, attributes))

    def _close(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def _element(self, tag: str, attributes: str) -> Element:
        if not attributes and tag != "header" or tag in ("html", "body", "main"):
            return Element(tag, is_furniture=tag in _BOILERPLATE_TAGS)
        attr_values = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE.findall(attributes)
        }
        classes = attr_values.get("class", "")
        # A heading's id is usually a slug of its text, so it says nothing about the element's role.
        names = (
            classes
            if tag in _HEADING_TAGS
            else f"{classes} {attr_values.get('id', '')}"
        )
        name_tokens = {
            token.lower()
            for token in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", names))
        }
        is_header = tag == "header" or "header" in name_tokens
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_header
            and not any(element.tag in ("article", "main") for element in self._open)
            or not name_tokens.isdisjoint(_BOILERPLATE_WORDS)
            or attr_values.get("role", "").lower() in _BOILERPLATE_ROLES
            or "hidden" in attr_values
            or attr_values.get("aria-hidden") == "true"
            or _INVISIBLE.search(attr_values.get("style", "")) is not None
        )
        return Element(tag, classes, is_boilerplate)

    def _text(self, text: str) -> None:
        in_link = False
        for element in self._open:
            if element.is_furniture and element.tag not in _BLOCK_TAGS:
                return
            in_link |= element.tag == "a"
        if "&" in text:
            # Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
            text = unescape(
                _OVERLONG_REFERENCE.sub(
                    lambda match: f"&#{match[1].lstrip('0')[:8] or 0};", text
                )
            )
        self._pieces.append(text)
        self._link_length += len(" ".join(text.split())) if in_link else 0

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            blocks = [
                element for element in self._open if element.tag in _BLOCK_TAGS
            ] or [Element("body")]
            containers = tuple(
                element for element in blocks if element.tag in _LAYOUT_TAGS
            )
            self._lines.append(
                Line(text, blocks[-1].tag, self._link_length, tuple(blocks), containers)
            )
        self._pieces, self._link_length = [], 0
