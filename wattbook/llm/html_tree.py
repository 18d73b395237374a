"""Parse the visible content of an HTML page into a tree, inserting omitted optional tags.

Any input is parsed into a tree in linear time. Scripts are not run and linked stylesheets are not fetched.
"""

import re
from collections import defaultdict
from html import unescape

from wattbook.llm.html_styles import (
    HIDING_VALUES_BY_PROPERTY,
    Cascade,
    MatchState,
    computed_style,
)

# Element categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS
BLOCK_TAGS |= frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
INDENTED_TAGS = frozenset(("blockquote", "dd", "li"))

# Content nested inside this many indented elements and table parts is flattened; otherwise padding would grow
# quadratically with page length. Other elements can nest to any depth.
MAX_DEPTH = 128

_ROOT_TAGS = ("html", "body")
_NESTING_TAGS = INDENTED_TAGS | TABLE_PART_TAGS | {"table"}
_TABLE_SCOPE_TAGS = frozenset(("table", "template"))
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"button", "caption", "object"}
_STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _STRUCTURAL_TAGS - HEADING_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.A
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I | re.A) for tag in RAW_TEXT_TAGS
}
_LAYOUT_ATTRIBUTE_PATTERN = re.compile(
    "hidden|style|span|start|value|open|reversed", re.I
)
_INHERIT_KEYWORDS = ("inherit", "unset", "revert")


class Element:
    """Tree node whose `children` are elements and strings. Whitespace is collapsed later, unless `preformatted`.

    `visible` is None when inherited. `depth` counts the indented elements and table parts from the root to this node.
    """

    __slots__ = (
        "tag",
        "attributes",
        "children",
        "block",
        "displayed",
        "visible",
        "preformatted",
        "depth",
        "ended",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        style: dict[str, str],
        parent: "Element | None",
    ):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.block = tag in _STRUCTURAL_TAGS or tag in ("option", "textarea")
        self.displayed = True
        self.visible = None
        self.ended = False
        self.depth = 0 if parent is None else parent.depth + (tag in _NESTING_TAGS)
        self.preformatted = (
            tag in PREFORMATTED_TAGS or parent is not None and parent.preformatted
        )
        if display := style.get("display"):
            self.displayed = display != "none"
            self.block = not display.startswith(("inline", "contents"))
        if (visibility := style.get("visibility", "inherit")) not in _INHERIT_KEYWORDS:
            self.visible = visibility not in HIDING_VALUES_BY_PROPERTY["visibility"]
        if (
            white_space := style.get("white-space", "inherit")
        ) not in _INHERIT_KEYWORDS:
            self.preformatted = white_space.startswith(("pre", "break-spaces"))
        if tag in NON_RENDERED_TAGS or parent is not None and not parent.shows(tag):
            self.displayed = False

    def shows(self, child_tag: str | None) -> bool:
        is_collapsed = (
            self.tag == "details"
            and "open" not in self.attributes
            and child_tag != "summary"
        )
        return self.displayed and not is_collapsed


def parse(html: str) -> Element:
    """Return a tree of the page's displayed elements and visible text.

    A stylesheet also applies to the content before it, so pages whose stylesheets affect the text are parsed twice.
    Styles that hide the whole page are ignored, since authors only use them until a script has run.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    unstyled_builder = _Builder(Cascade())
    _feed_html(html, unstyled_builder)
    styled_builder = _Builder(cascade := Cascade(unstyled_builder.sheets))
    if not cascade.size:
        return unstyled_builder.root
    for tag in _ROOT_TAGS:
        styled_builder.start(tag, unstyled_builder.root_attributes.get(tag, ""))
    _feed_html(html, styled_builder)
    return styled_builder.root


def _feed_html(html: str, builder: "_Builder") -> None:
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(tag, raw_attributes)
        if tag in RAW_TEXT_TAGS and builder.is_current(tag):
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            builder.text(html[position:end], escaped=tag != "xmp")
            if tag == "style":
                builder.add_sheet(_parse_attributes(raw_attributes), html[position:end])
            position = end
    builder.text(html[position:])


class _Builder:
    """Tree builder. Stacks of open-element indices, such as one per tag, give constant-time lookups at any depth.

    An `ended` element that still contains open blocks stays on the stack until they close, so indices never shift.
    """

    def __init__(self, cascade: Cascade):
        self.root = Element("", {}, {}, None)
        self.sheets = []
        self.root_attributes = {}
        self._cascade, self._open, self._matches, self._deepest = (
            cascade,
            [self.root],
            [MatchState()],
            self.root,
        )
        self._places = defaultdict(list)
        self._blocks = []
        self._visibility = []

    def is_current(self, tag: str) -> bool:
        return self._open[-1].tag == tag

    def add_sheet(self, attributes: dict[str, str], css: str) -> None:
        if not self._places["template"] and attributes.get("type", "").lower() in (
            "",
            "text/css",
        ):
            self.sheets.append((attributes.get("media", ""), css))

    def text(self, text: str, escaped: bool = True) -> None:
        is_visible = not self._visibility or self._open[self._visibility[-1]].visible
        if text and is_visible and self._open[-1].shows(None):
            self._append(_unescape_html(text) if escaped and "&" in text else text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        """Handle a start tag. `head` is skipped: its valid content is already hidden, and anything else closes it."""
        if tag in _ROOT_TAGS:
            self.root_attributes.setdefault(tag, raw_attributes)
        if tag == "head" or tag in _ROOT_TAGS and self._places[tag]:
            return
        if tag in TABLE_PART_TAGS and not self._places["table"]:
            self.start("table")
        if tag in BLOCK_TAGS and self._places["p"]:
            self._close_outermost({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in CELL_TAGS and self._innermost({"tr"}, _TABLE_SCOPE_TAGS) is None:
            self.start("tr")
        if tag == "tr" and self._cascade.size and self.is_current("table"):
            self.start("tbody")

        attributes = (
            _parse_attributes(raw_attributes)
            if raw_attributes
            and (self._cascade.size or _LAYOUT_ATTRIBUTE_PATTERN.search(raw_attributes))
            else {}
        )
        is_styled = attributes or self._cascade.size or tag == "dialog"
        match_state, style = self._style(tag, attributes) if is_styled else (None, {})
        element = Element(tag, attributes, style, self._open[-1])
        if element.displayed:
            self._append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in ("svg", "math") or self._places["svg"] or self._places["math"]
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._push(element, match_state)

    def end(self, tag: str) -> None:
        if tag in _ROOT_TAGS:
            return
        if self.is_current(tag):
            self._close_from(len(self._open) - 1)
            return
        scope = (
            _TABLE_SCOPE_TAGS
            if tag in TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS - {"button"}
        )
        index = self._innermost(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            () if tag == "template" else scope,
        )
        if index is None:
            if tag in ("br", "p") and self._open[-1].shows(tag):
                self._append(Element(tag, {}, {}, self._open[-1]))
        elif (
            tag in _STRUCTURAL_TAGS
            or tag in NON_RENDERED_TAGS
            or not self._blocks
            or self._blocks[-1] < index
        ):
            self._close_from(index)
        else:
            self._end_around_blocks(index)

    def _end_around_blocks(self, index: int) -> None:
        """Close an inline element but keep its nested blocks open. If it hid them, reopen them outside it."""
        parent, inline = self._open[index - 1 : index + 1]
        if inline.displayed or not parent.displayed:
            self._mark_ended(inline)
            return
        descendants = self._open[index + 1 :]
        self._close_from(index)
        for element in descendants:
            if element.tag in BLOCK_TAGS:
                self.start(element.tag)

    def _style(
        self, tag: str, attributes: dict[str, str]
    ) -> tuple[MatchState | None, dict[str, str]]:
        match_state, matched_styles = (
            self._cascade.match(tag, attributes, self._matches[-1])
            if self._cascade.size
            else (None, [])
        )
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        style = computed_style(matched_styles, attributes.get("style", ""), is_hidden)
        if tag in _ROOT_TAGS:
            style = {
                name: value
                for name, value in style.items()
                if value not in HIDING_VALUES_BY_PROPERTY[name]
            }
        return match_state, style

    def _append(self, child: Element | str) -> None:
        parent = self._open[-1]
        (parent if parent.depth < MAX_DEPTH else self._deepest).children.append(child)

    def _push(self, element: Element, match_state: MatchState | None) -> None:
        index = len(self._open)
        if self._open[-1].depth < MAX_DEPTH:
            self._deepest = element
        self._open.append(element)
        self._matches.append(match_state)
        self._places[element.tag].append(index)
        if element.tag in BLOCK_TAGS:
            self._blocks.append(index)
        if element.visible is not None:
            self._visibility.append(index)

    def _mark_ended(self, element: Element) -> None:
        """Mark an element as ended. It must be the innermost with its tag and, if a block, the innermost block."""
        element.ended = True
        self._places[element.tag].pop()
        if element.tag in BLOCK_TAGS:
            self._blocks.pop()
        while self._visibility and self._open[self._visibility[-1]].ended:
            self._visibility.pop()

    def _last_place(self, tags) -> int:
        return max(
            (indices[-1] for indices in map(self._places.get, tags) if indices),
            default=0,
        )

    def _innermost(self, tags, scope) -> int | None:
        index = self._last_place(tags)
        return index if index and index >= self._last_place(scope) else None

    def _close_outermost(self, tags, scope) -> None:
        while (index := self._innermost(tags, scope)) is not None:
            self._close_from(index)

    def _close_from(self, index: int) -> None:
        while len(self._open) > index or self._open[-1].ended:
            if not self._open[-1].ended:
                self._mark_ended(self._open[-1])
            element, _ = self._open.pop(), self._matches.pop()
            if (
                self._open[-1].depth >= MAX_DEPTH
                and element.block
                and element.displayed
            ):
                self._append(Element("div", {}, {}, None))


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse an attribute string into a dict, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _unescape_html(text: str) -> str:
    """Decode character references. Numbers too long for Python to parse exceed the Unicode range and become U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text) if "&#" in text else text)
