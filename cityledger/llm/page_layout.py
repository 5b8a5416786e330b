"""Classify a page's lines from its own markup, before any cross-page comparison.

Semantic tags and roles such as ``nav`` or ``article`` are authoritative. A class name or id is only a hint: the lines
under it form one block keyed by that name, so that neighbouring pages can confirm it as boilerplate even when its text
varies, as with adverts and comments. Hints on elements that wrap the main content are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntEnum
from itertools import compress, groupby
from typing import NamedTuple

from cityledger.llm.html_lines import BoilerplateHint, Line, extract_visible_lines

_MIN_LIST_LINES = 3


class BlockRole(IntEnum):
    """A block's layout role: ``OUTSIDE`` the main content by its tags; explicitly ``NAMED`` as boilerplate; ``SUSPECT``
    from a keyword in its name; a standalone ``LINK``; an ``ARTICLE`` paragraph or heading; or otherwise ``FREE``.
    """

    OUTSIDE, NAMED, SUSPECT, LINK, FREE, ARTICLE = range(6)


class Block(NamedTuple):
    """A single line, or all lines under a hint. Blocks are matched across pages by ``key``."""

    lines: list[str]
    key: str
    role: BlockRole


def _non_link_text_length(lines: Iterable[Line]) -> int:
    return sum(len(line.text) for line in lines if not line.links)


def _find_main_article_hints(lines: list[Line]) -> tuple[BoilerplateHint, ...] | None:
    """Return the hints enclosing the main article, or None if there are no articles or only teasers by a longer story."""
    article_lengths = Counter()
    for line in lines:
        if line.place.article:
            article_lengths[line.place.article] += len(line.text)
    if not article_lengths:
        return None
    main_article = max(
        article_lengths,
        key=lambda article: (
            not any(hint.is_plain for hint in article.hints),
            article_lengths[article],
        ),
    )
    unmarked_lines = [
        line for line in lines if not (line.place.article or line.place.hints)
    ]
    story_length = _non_link_text_length(
        line
        for line in unmarked_lines
        if line.place.in_story or line.place.in_paragraph
    )
    return main_article.hints if article_lengths[main_article] >= story_length else None


def _find_wrapper_hints(lines: list[Line]) -> set[BoilerplateHint]:
    """Return the hints that wrap most of the text. Explicit hints are excluded if a paragraph lies outside all hints."""
    length_by_hint = Counter()
    total_length = _non_link_text_length(lines)
    for line in lines:
        length_by_hint.update(
            dict.fromkeys(line.place.hints, _non_link_text_length([line]))
        )
    has_unhinted_paragraph = any(
        line.place.in_paragraph and not line.place.hints for line in lines
    )
    return {
        hint
        for hint, length in length_by_hint.items()
        if 2 * length > total_length and not (hint.is_plain and has_unhinted_paragraph)
    }


def _classify_lines(
    lines: list[Line],
) -> Iterator[tuple[BlockRole, BoilerplateHint | None]]:
    has_main = any(line.place.in_main and not line.is_furniture for line in lines)
    eligible = [
        not line.is_furniture and line.place.in_main == has_main for line in lines
    ]
    article_hints = _find_main_article_hints(list(compress(lines, eligible)))
    has_main_article = article_hints is not None
    if has_main_article or any(
        line.place.in_story and not line.place.article for line in lines
    ):
        eligible = [
            is_eligible and bool(line.place.article) == has_main_article
            for line, is_eligible in zip(lines, eligible)
        ]
    ignored_hints = _find_wrapper_hints(list(compress(lines, eligible))).union(
        article_hints or ()
    )
    for line, is_eligible in zip(lines, eligible):
        hints = [hint for hint in line.place.hints if hint not in ignored_hints]
        hint = max(hints, key=lambda hint: hint.is_plain, default=None)
        if not is_eligible:
            yield BlockRole.OUTSIDE, hint
        elif hint:
            yield BlockRole.NAMED if hint.is_plain else BlockRole.SUSPECT, hint
        elif has_main_article:
            yield (
                BlockRole.ARTICLE
                if line.place.in_paragraph or line.place.in_heading
                else BlockRole.FREE
            ), None
        else:
            yield (
                BlockRole.LINK
                if line.links and not line.place.in_heading
                else BlockRole.FREE
            ), None


def extract_blocks(html: str) -> Iterator[Block]:
    """Yield all visible text of a page as blocks, in document order."""
    lines = list(extract_visible_lines(html))
    classified = (
        (role, hint and hint.name, line)
        for (role, hint), line in zip(_classify_lines(lines), lines)
    )
    for (role, name), group in groupby(classified, lambda item: item[:2]):
        group_lines = [line for *_, line in group]
        if role is BlockRole.LINK and (
            len(group_lines) >= _MIN_LIST_LINES
            or all(line.links > 1 for line in group_lines)
        ):
            role, name = BlockRole.NAMED, "a list of links"
        if name:
            yield Block([line.text for line in group_lines], f"\n{name}", role)
        else:
            yield from (Block([line.text], line.text, role) for line in group_lines)
