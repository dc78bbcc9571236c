"""Resolve the embedded and inline CSS that controls whether and how an element's text is rendered."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

from txrisk.llm.html_tree import Element

# CSS properties that affect text extraction, mapped to the values that hide an element.
HIDING_VALUES = {
    "display": {"none"},
    "opacity": {"0", "0.0", "0%"},
    "visibility": {"hidden", "collapse"},
    "white-space": (),
}

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]++")
_COMBINATOR_PATTERN = re.compile(r"[\s>+~]")
_COMPOUND_SELECTOR_PATTERN = re.compile(rf"(?:{_SIMPLE_SELECTOR_PATTERN.pattern})++")
# Specificity is the count of (ids, classes, simple selectors). Inline styles outrank every selector.
_INLINE_SPECIFICITY = (math.inf,)


def apply_styles(root: Element, stylesheets: Iterable[str]) -> None:
    """Set each element's ``style`` by applying the CSS cascade to ``stylesheets`` and its inline style.

    Supports tag, class, id and compound selectors such as ``div.ad``. Ambiguous cases keep the text: a
    stylesheet rule that hides an element is ignored if an unsupported selector or a media query might show it.
    Opacity set in a stylesheet is also ignored, because pages use it to prepare fade-in animations.
    """
    rules = defaultdict(dict)
    possible_overrides = set()
    for source_order, (selector, is_nested, declarations) in enumerate(
        _parse_rules(stylesheets)
    ):
        simple_selectors = [
            name if name[0] in ".#" else name.lower()
            for name in _SIMPLE_SELECTOR_PATTERN.findall(
                _COMBINATOR_PATTERN.split(selector)[-1]
            )
        ]
        for prop, (important, value) in declarations.items():
            if (
                not is_nested
                and _COMPOUND_SELECTOR_PATTERN.fullmatch(selector)
                and prop != "opacity"
            ):
                candidate = (
                    important,
                    (selector.count("#"), selector.count("."), len(simple_selectors)),
                    source_order,
                    value,
                )
                candidates = rules[simple_selectors[-1]]
                rule_key = (frozenset(simple_selectors), prop)
                candidates[rule_key] = max(
                    candidate, candidates.get(rule_key, candidate)
                )
            elif value not in HIDING_VALUES[prop]:
                possible_overrides.update((name, prop) for name in simple_selectors)

    @cache
    def match_declarations(simple_selectors: frozenset[str]) -> list[tuple[tuple, str]]:
        ambiguous_props = {
            prop
            for prop in HIDING_VALUES
            if any((name, prop) in possible_overrides for name in simple_selectors)
        }
        return [
            (candidate, prop)
            for name in simple_selectors
            for (required_selectors, prop), candidate in rules.get(name, {}).items()
            if required_selectors <= simple_selectors
            and not (prop in ambiguous_props and candidate[-1] in HIDING_VALUES[prop])
        ]

    stack = [root]
    while stack:
        element = stack.pop()
        stack += [child for child in element.children if isinstance(child, Element)]
        if element is not root and (rules or "style" in element.attributes):
            inline_declarations = _parse_declarations(
                element.attributes.get("style", "")
            )
            inline_candidates = [
                ((important, _INLINE_SPECIFICITY, 0, value), prop)
                for prop, (important, value) in inline_declarations.items()
            ]
            element.style = {
                prop: candidate[-1]
                for candidate, prop in sorted(
                    match_declarations(_get_simple_selectors(element))
                    + inline_candidates
                )
            }


def _get_simple_selectors(element: Element) -> frozenset[str]:
    classes = [f".{name}" for name in element.attributes.get("class", "").split()]
    return frozenset([element.tag, f"#{element.attributes.get('id', '')}", *classes])


def _parse_rules(
    stylesheets: Iterable[str],
) -> Iterator[tuple[str, bool, dict[str, tuple[bool, str]]]]:
    """Yield ``(selector, is_nested, declarations)`` for each selector whose rule sets a supported property."""
    for stylesheet in stylesheets:
        open_blocks = []
        for text, brace in _UP_TO_BRACE_PATTERN.findall(
            _COMMENT_PATTERN.sub(" ", stylesheet)
        ):
            if brace == "{":
                open_blocks.append(text.rpartition(";")[2])
            elif open_blocks:
                selectors, declarations = open_blocks.pop().split(
                    ","
                ), _parse_declarations(text)
                yield from (
                    (selector.strip(), bool(open_blocks), declarations)
                    for selector in selectors
                    if declarations
                )


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each supported property in a declaration block to ``(is_important, value)``."""
    declarations = {}
    for prop, _, raw_value in (
        part.partition(":") for part in block.lower().split(";")
    ):
        prop, (value, important_flag, _) = prop.strip(), raw_value.partition("!")
        if prop in HIDING_VALUES and (
            important_flag or not declarations.get(prop, (False,))[0]
        ):
            declarations[prop] = bool(important_flag), value.strip()
    return declarations
