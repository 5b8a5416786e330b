"""Extract the visible text lines of an HTML page, with the markup context used for boilerplate detection."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML elements, grouped by layout and parsing behaviour.
_BLOCK_TAGS = _words(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul"""
)
_HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _words("blockquote caption dd dt figcaption li p pre td th")
_CODE_TAGS = _words("code kbd pre samp")
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _words("iframe noembed noframes noscript script style textarea title")
_NON_TEXT_TAGS = _words("audio button canvas datalist object select svg template video")
_SIBLING_CLOSED_TAGS = _HEADING_TAGS | _words("a dd dt li td th tr")

# Tags and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = _words("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _words(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Class and id keywords for boilerplate, layout, article content, and state modifiers that describe something else.
_BOILERPLATE_WORDS = _words(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"""
)
_LAYOUT_WORDS = _words(
    """area articles bar block bottom box buttons container icons item left links list main page panel posts reader
    right section site slot stories thread top unit user wrapper"""
)
_ARTICLE_WORDS = _words("article entry post story")
_STATE_WORDS = _words("category has no tag with without")
_MAX_HINTS = 8

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?
    |<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(NamedTuple):
    """An element whose class or id contains a boilerplate keyword.

    ``is_plain`` is true if ``name`` contains only boilerplate and layout keywords.
    """

    element: int
    name: str
    is_plain: bool


class Article(NamedTuple):
    """An outermost article element, with its own and its inherited boilerplate hints."""

    element: int
    hints: tuple[BoilerplateHint, ...]


class ElementContext(NamedTuple):
    """An element's state, including what it inherits from its ancestors. Elements are numbered in document order."""

    tag: str = ""
    article: Article | None = None
    hints: tuple[BoilerplateHint, ...] = ()
    link: int = 0
    in_furniture: bool = False
    in_main: bool = False
    in_story: bool = False
    in_paragraph: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_form: bool = False
    in_code: bool = False
    unseen: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether tags or roles mark this as boilerplate. Headers count, except for the main content's heading."""
        is_title = self.in_heading and bool(
            self.article or self.in_main or self.in_story
        )
        return self.in_furniture or self.in_form or (self.in_header and not is_title)


class Line(NamedTuple):
    """A visible line of text. ``links`` is its link count if all its words are inside links, and 0 otherwise."""

    text: str
    place: ElementContext
    links: int

    @property
    def is_furniture(self) -> bool:
        return self.place.is_furniture


def _tokenize_class_and_id(attributes: dict[str, str]) -> list[list[str]]:
    """Split each class and id into lowercase words, skipping state modifiers such as ``has-sidebar``."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return [words for words in tokenized if _STATE_WORDS.isdisjoint(words)]


def _detect_boilerplate_hint(
    element: int, names: list[list[str]]
) -> BoilerplateHint | None:
    matches = (words for words in names if not _BOILERPLATE_WORDS.isdisjoint(words))
    hints = (
        BoilerplateHint(
            element, " ".join(words), set(words) - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
        )
        for words in matches
    )
    return max(hints, key=lambda hint: hint.is_plain, default=None)


def _build_child_context(
    parent: ElementContext, element: int, tag: str, attribute_text: str
) -> ElementContext:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = (
        _tokenize_class_and_id(attributes)
        if attributes and tag not in ("html", "body", "main", *_HEADING_TAGS)
        else []
    )
    role = attributes.get("role")
    hint = _detect_boilerplate_hint(element, names)
    in_article = bool(parent.article or parent.in_story)
    is_main = "main" in (tag, role)
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    # Inside an article, names such as related-work denote sections rather than boilerplate.
    use_hint = (
        hint
        and tag in _BLOCK_TAGS
        and not parent.in_code
        and (hint.is_plain or not in_article)
    )
    hints = (
        ()
        if is_main or (tag == "h1" and in_article)
        else (parent.hints + (hint,) * bool(use_hint))[-_MAX_HINTS:]
    )
    # An inline element only counts as a widget if it has an unambiguous multi-word name such as share-bar.
    is_widget = (
        hint
        and hint.is_plain
        and " " in hint.name
        and tag not in _BLOCK_TAGS
        and parent.in_paragraph
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_hidden = (
        is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        or (is_widget and not parent.in_code)
    )
    return ElementContext(
        tag,
        article=parent.article or (Article(element, hints) if is_article else None),
        hints=hints,
        link=element if tag == "a" else parent.link,
        in_furniture=parent.in_furniture
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        in_main=parent.in_main or is_main,
        in_story=parent.in_story
        or (tag in _BLOCK_TAGS and not all(map(_ARTICLE_WORDS.isdisjoint, names))),
        in_paragraph=parent.in_paragraph or tag in _PARAGRAPH_TAGS,
        in_header=parent.in_header or tag == "header",
        in_heading=parent.in_heading or tag in _HEADING_TAGS,
        in_form=(parent.in_form or tag == "form") and not (is_main or is_article),
        in_code=parent.in_code or tag in _CODE_TAGS,
        unseen=parent.unseen or tag in _NON_TEXT_TAGS or bool(is_hidden),
    )


class _OpenElementStack:
    """The stack of currently open elements. As in a browser, some are closed implicitly without an end tag."""

    def __init__(self):
        self._stack = [ElementContext()]
        self._counts = Counter()
        self._numbers = count(1)

    @property
    def innermost(self) -> ElementContext:
        return self._stack[-1]

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self.innermost.tag == tag:
            self.close(tag)
        self._stack.append(
            _build_child_context(
                self.innermost, next(self._numbers), tag, attribute_text
            )
        )
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and its descendants. Unmatched end tags are ignored."""
        while self._counts[tag]:
            closed_tag = self._stack.pop().tag
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _iter_text_blocks(page: str) -> Iterator[list[tuple[str, ElementContext]]]:
    """Yield each block's visible text runs, each paired with the context of its innermost element."""
    stack, runs, pos = _OpenElementStack(), [], 0
    while pos < len(page):
        markup = _MARKUP_PATTERN.search(page, pos)
        text = page[pos : markup.start() if markup else None]
        if text and not stack.innermost.unseen:
            runs.append((_unescape_html(text), stack.innermost))
        if not markup:
            break
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in _BLOCK_TAGS and runs:
            yield runs
            runs = []
        if markup[1]:
            stack.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = (
                pos
                if markup[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
            )
        elif tag:
            stack.open(tag, markup[3])
    yield runs


def extract_visible_lines(page: str) -> Iterator[Line]:
    """Yield one line per block in document order, with character references decoded and whitespace collapsed.

    Malformed markup never raises. Inline boilerplate, such as a share bar, is stripped from content lines.
    """
    for runs in _iter_text_blocks(page):
        content_runs = [
            (text, context) for text, context in runs if not context.is_furniture
        ]
        for candidate_runs in (content_runs, runs):
            if nonblank_runs := [
                (text, context)
                for text, context in candidate_runs
                if text and not text.isspace()
            ]:
                has_unlinked_words = any(
                    not context.link and any(map(str.isalnum, text))
                    for text, context in nonblank_runs
                )
                n_links = (
                    0
                    if has_unlinked_words
                    else len({context.link for _, context in nonblank_runs} - {0})
                )
                yield Line(
                    " ".join("".join(text for text, _ in candidate_runs).split()),
                    nonblank_runs[0][1],
                    n_links,
                )
                break
