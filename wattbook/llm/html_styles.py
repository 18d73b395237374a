"""Resolve `display`, `visibility` and `white-space` from a page's embedded stylesheets and `style` attributes.

Declarations are ranked by importance, specificity and source order, as in a browser. A rule is *uncertain*
(`_DOUBTFUL`) if it depends on something that cannot be evaluated here, such as the viewport width or a pseudo-class.
An uncertain rule can make an element visible but never hide it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Maps each CSS property relevant to text extraction to the values that hide text.
HIDING_VALUES_BY_PROPERTY = {
    "display": ("none",),
    "visibility": ("hidden", "collapse"),
    "white-space": (),
}

_NEVER, _DOUBTFUL, _CERTAIN = range(3)

_STRING_PATTERN = r""""(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?"""
_IDENTIFIER_PATTERN = r"(?:[\w-]|[^\x00-\x7f]|\\[0-9a-fA-F]{1,6}\s?|\\.)++"
_COMMENT_PATTERN = re.compile(rf"({_STRING_PATTERN})|/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
_STATEMENT_PATTERN = re.compile(
    rf"((?:{_STRING_PATTERN}|\\.|[^{{}};])*+)([{{}};]|\Z)", re.S
)
_ESCAPE_PATTERN = re.compile(r"\\([0-9a-fA-F]{1,6})\s?|\\(.)")
_SELECTOR_PART_PATTERN = re.compile(
    rf"\s*+(?P<link>[>+~,])\s*+|(?P<blank>\s++)|(?P<sigil>[.#]|::?|)(?P<name>{_IDENTIFIER_PATTERN})"
    rf"|\[\s*+(?P<key>{_IDENTIFIER_PATTERN})\s*+(?:(?P<test>[~|^$*]?=)\s*+(?P<value>{_STRING_PATTERN}|{_IDENTIFIER_PATTERN})\s*+)?]"
    rf"|\[(?:{_STRING_PATTERN}|[^]])*+]?|{_STRING_PATTERN}|."
)
_ATTRIBUTE_MATCHERS = {
    None: lambda actual, _: True,
    "=": str.__eq__,
    "~=": lambda actual, expected: expected in actual.split(),
    "|=": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^=": lambda actual, expected: expected and actual.startswith(expected),
    "$=": lambda actual, expected: expected and actual.endswith(expected),
    "*=": lambda actual, expected: expected and expected in actual,
}
_LEGACY_PSEUDO_ELEMENTS = ("after", "before", "first-letter", "first-line")


class Declaration(NamedTuple):
    """A CSS declaration. Fields are ordered so that declarations sort by cascade precedence."""

    important: bool
    inline: bool
    specificity: tuple
    order: int
    name: str
    value: str
    certain: bool


class _SelectorStep(NamedTuple):
    """A compound selector and the combinator (`link`) that connects it to the previous step."""

    link: str
    names: set[str]
    attributes: list[tuple]


class MatchState:
    """Bitmasks of the selector steps matched by an element (`own`), by it or its `ancestors`, and by its children."""

    __slots__ = ("own", "ancestors", "last_child", "children")

    def __init__(self, own: int = 0, ancestors: int = 0):
        self.own = own
        self.ancestors = ancestors
        self.last_child = 0
        self.children = 0


class Cascade:
    """CSS rules from (media, text) stylesheets. Elements are matched at their start tag, so each is visited once."""

    def __init__(self, stylesheets: Iterable[tuple[str, str]] = ()):
        self._steps, self.size = defaultdict(list), 0
        rules = (
            rule
            for media, text in stylesheets
            for rule in _parse_rules(text, _evaluate_media_queries(media))
        )
        for order, (selectors, certainty, (name, value, important)) in enumerate(rules):
            for steps, specificity, is_supported in _parse_selectors(selectors):
                is_certain = is_supported and certainty == _CERTAIN
                declaration = Declaration(
                    important, False, specificity, order, name, value, is_certain
                )
                for step in steps:
                    self._steps[min(step.names, default="*")].append(
                        (self.size, step, step is steps[-1] and declaration)
                    )
                    self.size += 1

    def match(
        self, tag: str, attributes: dict[str, str], parent: MatchState
    ) -> tuple[MatchState, list[Declaration]]:
        """Record an element as the next child of `parent` and return its match state and matching declarations."""
        names = {
            "*",
            tag,
            "#" + attributes.get("id", ""),
            *("." + class_name for class_name in attributes.get("class", "").split()),
        }
        masks_by_combinator = {
            " ": parent.ancestors,
            ">": parent.own,
            "+": parent.last_child,
            "~": parent.children,
        }
        match_mask, declarations = 0, []
        for bit, step, declaration in (
            entry for name in names for entry in self._steps.get(name, ())
        ):
            attribute_matches = (
                key in attributes and matcher(attributes[key], expected)
                for key, matcher, expected in step.attributes
            )
            if (
                (not step.link or masks_by_combinator[step.link] >> bit - 1 & 1)
                and step.names <= names
                and all(attribute_matches)
            ):
                match_mask |= 1 << bit
                declarations += [declaration] if declaration else []
        parent.last_child, parent.children = match_mask, parent.children | match_mask
        return MatchState(match_mask, parent.ancestors | match_mask), declarations


def computed_style(
    declarations: list[Declaration], inline_style: str, hidden_by_default: bool
) -> dict[str, str]:
    """Return the cascaded value of each property, starting from `display: none` if `hidden_by_default` is set."""
    parsed_inline = (
        filter(
            None,
            (_parse_declaration(text) for text, _ in _split_statements(inline_style)),
        )
        if inline_style
        else ()
    )
    inline_declarations = [
        Declaration(important, True, (), order, *name_value, True)
        for order, (*name_value, important) in enumerate(parsed_inline)
    ]
    style = {"display": "none"} if hidden_by_default else {}
    for declaration in sorted(declarations + inline_declarations):
        if (
            declaration.certain
            or declaration.value not in HIDING_VALUES_BY_PROPERTY[declaration.name]
            and _may_hide(declaration.name, style)
        ):
            style[declaration.name] = declaration.value
    return style


def _may_hide(name: str, style: dict[str, str]) -> bool:
    """Return whether the property may hide the element. Visibility is inherited, so it may do so even if undeclared."""
    return (
        style.get(name) != "visible"
        if name == "visibility"
        else style.get(name) in HIDING_VALUES_BY_PROPERTY[name]
    )


def _split_statements(css: str) -> list[tuple[str, str]]:
    return _STATEMENT_PATTERN.findall(_COMMENT_PATTERN.sub(r"\1", css))


def _parse_declaration(text: str) -> tuple[str, str, bool] | None:
    name, _, rest = text.lower().partition(":")
    value, _, priority = rest.partition("!")
    return (
        (name.strip(), value.strip(), "important" in priority)
        if name.strip() in HIDING_VALUES_BY_PROPERTY and value.strip()
        else None
    )


def _parse_rules(stylesheet: str, certainty: int) -> Iterator[tuple[str, int, tuple]]:
    """Yield (selectors, certainty, declaration) tuples. Nested or malformed rules are marked uncertain with an `&`."""
    block_stack = [("", certainty)]
    for text, delimiter in _split_statements(stylesheet):
        (selectors, certainty), text = block_stack[-1], text.strip()
        if delimiter == "{" and text.startswith("@"):
            at_rule_certainty = (
                _evaluate_media_queries(text[6:])
                if text[:6].lower() == "@media"
                else _DOUBTFUL
            )
            block_stack.append((selectors, min(certainty, at_rule_certainty)))
        elif delimiter == "{":
            is_well_formed = all(
                selector.strip(" \t\n\f>+~") == selector.strip() != ""
                for selector in text.split(",")
            )
            block_stack.append(
                (
                    (
                        f"{text}&".replace(",", "&,")
                        if selectors or not is_well_formed
                        else text
                    ),
                    certainty,
                )
            )
        elif (
            selectors
            and certainty != _NEVER
            and (declaration := _parse_declaration(text))
        ):
            yield selectors, certainty, declaration
        if delimiter == "}" and len(block_stack) > 1:
            block_stack.pop()


def _evaluate_media_queries(queries: str) -> int:
    def evaluate_query(query: str) -> int:
        tokens = [token for token in query.split() if token != "only"] or ["all"]
        if tokens[0] == "not":
            return _CERTAIN - evaluate_query(
                " ".join(token for token in tokens if token != "not")
            )
        if tokens[0] in ("all", "screen"):
            return _DOUBTFUL if tokens[1:] else _CERTAIN
        return _NEVER if tokens[0].isalpha() else _DOUBTFUL

    return max(map(evaluate_query, queries.lower().split(",")))


def _parse_selectors(text: str) -> Iterator[tuple[list[_SelectorStep], tuple, bool]]:
    """Yield (steps, specificity, is_supported) for each selector, skipping those that target pseudo-elements.

    Unsupported syntax is assumed to match. If it could contain nested selectors, it is given maximum specificity.
    """
    steps = [_SelectorStep("", set(), [])]
    specificity = [0, 0, 0]
    is_supported = True
    targets_element = True
    paren_depth = 0
    for token in _SELECTOR_PART_PATTERN.finditer(f"{text},"):
        paren_depth += (token[0] == "(") - (token[0] == ")")
        if paren_depth or token[0] in ("*", ")"):
            continue
        if token["link"] == ",":
            yield from (
                [(steps, tuple(specificity), is_supported)] if targets_element else []
            )
            steps = [_SelectorStep("", set(), [])]
            specificity = [0, 0, 0]
            is_supported = True
            targets_element = True
        elif token["link"] or token["blank"]:
            steps.append(_SelectorStep(token["link"] or " ", set(), []))
        elif token["key"]:
            expected = _unescape_css((token["value"] or "").strip("\"'"))
            steps[-1].attributes.append(
                (token["key"].lower(), _ATTRIBUTE_MATCHERS[token["test"]], expected)
            )
            specificity[1] += 1
        elif token["sigil"] in ("#", ".", ""):
            steps[-1].names.add(
                token["sigil"] + _unescape_css(token["name"])
                if token["sigil"]
                else token["name"].lower()
            )
            specificity[("#", ".", "").index(token["sigil"])] += 1
        elif token["sigil"] == "::" or token["name"] in _LEGACY_PSEUDO_ELEMENTS:
            targets_element = False
        else:
            is_supported = False
            is_simple_pseudo_class = token["sigil"] and not text.startswith(
                "(", token.end()
            )
            specificity[1 if is_simple_pseudo_class else 0] += (
                1 if is_simple_pseudo_class else math.inf
            )


def _unescape_css(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: match[2] or chr(min(int(match[1], 16), 0x10FFFF)), text
    )
