"""A lenient, linear-time HTML tokenizer that produces a flat sequence of tag and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Tag names grouped by role. Unknown tags are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b button cite code em font i img input label mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in a class, id or role that indicate boilerplate around the main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Keywords that describe a boilerplate element's shape, position or owner, as in "ad-slot" and "site-footer".
_LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box buttons col column container content form global google inline inner item "
    "items left links list main media page panel post posts primary reader right section side signup site slot stories "
    "text thread top unit user widget wrap wrapper".split()
)
# Keywords that mean a name only describes a layout or topic, as in "with-sidebar" and "tag-cookies".
_MODIFIER_NAMES = frozenset("category has no tag with".split())
# A content wrapper contains a top-level heading and paragraphs with more than this fraction of the non-link words.
_WRAPPER_SHARE = 0.5

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Context(NamedTuple):
    """A token's DOM context. ``article`` is the 1-based index of its outermost article element, or 0 if there is none.

    ``is_furniture`` marks boilerplate. ``is_suspect`` marks ambiguous names that contain a boilerplate keyword but
    could also describe a topic, such as "related-work".
    """

    element: str = ""
    block: str = "body"
    in_link: bool = False
    article: int = 0
    is_furniture: bool = False
    is_suspect: bool = False


class Token(NamedTuple):
    """A tag, or a text span of ``count`` words. Block-level tags have a single space as their ``text``."""

    feature: str
    count: int
    text: str
    context: Context

    @property
    def is_tag(self) -> bool:
        """Whether this token is a tag rather than text."""
        return self.feature[0] == "<"


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts, styles and the title. Character references are decoded."""
    tokens, boilerplate_spans = _parse_html(html, wrappers=frozenset())
    wrappers = _wrappers(tokens, boilerplate_spans)
    return _parse_html(html, wrappers)[0] if wrappers else tokens


def visible_text(tokens: Iterable[Token]) -> str:
    """Return the non-boilerplate text, with words and blocks separated by single spaces."""
    return " ".join(
        "".join(
            token.text
            for token in tokens
            if token.is_tag or not token.context.is_furniture
        ).split()
    )


def _parse_html(
    html: str, wrappers: frozenset[int]
) -> tuple[list[Token], dict[int, int | None]]:
    tokens = []
    stack = _OpenElements(wrappers)
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            tokens.append(_words(html[position : markup.start()], stack.context))
        position = markup.end()
        if markup["name"]:
            name, index = markup["name"].lower(), len(tokens)
            context = (
                stack.close(name, index)
                if markup["slash"]
                else stack.open(name, markup["attributes"], index)
            )
            feature_tag = name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"
            tokens.append(
                Token(
                    f"<{markup['slash']}{feature_tag}>",
                    1,
                    " " * (name in BLOCK_TAGS),
                    context,
                )
            )
    if position < len(html):
        tokens.append(_words(html[position:], stack.context))
    return tokens, stack.furniture


def _wrappers(
    tokens: list[Token], boilerplate_spans: dict[int, int | None]
) -> frozenset[int]:
    """Return the start indices of content wrappers misclassified as boilerplate, e.g. a page-wide form or unclosed menu.

    The result is empty if the page has an article element or a top-level heading outside its boilerplate.
    """
    top_heading = min(
        {token.feature for token in tokens} & {"<h1>", "<h2>", "<h3>"}, default=None
    )
    if any(
        not token.context.is_furniture and token.feature in ("<article>", top_heading)
        for token in tokens
    ):
        return frozenset()
    n_headings = [0, *accumulate(token.feature == top_heading for token in tokens)]
    n_words = [
        0,
        *accumulate(
            token.count * token.feature.startswith(("p ", "suspect "))
            for token in tokens
        ),
    ]
    threshold = _WRAPPER_SHARE * sum(
        token.count
        for token in tokens
        if not token.is_tag and not token.context.in_link
    )
    spans = (
        (start, len(tokens) if end is None else end)
        for start, end in boilerplate_spans.items()
    )
    return frozenset(
        start
        for start, end in spans
        if n_headings[end] > n_headings[start]
        and n_words[end] - n_words[start] > threshold
    )


def _words(raw_text: str, context: Context) -> Token:
    text = (
        unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )
    n_words = len(text.split())
    length_bucket = "short" if n_words < 5 else "medium" if n_words < 20 else "long"
    context_label = (
        "a" if context.in_link else "suspect" if context.is_suspect else context.block
    )
    return Token(f"{context_label} {length_bucket}", n_words, text, context)


class _OpenElements:
    """The stack of open elements. Unmatched end tags are ignored, and missing ones are implied.

    Elements are identified by the token index of their start tag. ``furniture`` maps each boilerplate element to its
    end index, or to None if it is unclosed. Elements in ``wrappers`` are never recorded as boilerplate.
    """

    def __init__(self, wrappers: frozenset[int]):
        self.context = Context()
        self.furniture: dict[int, int | None] = {}
        self._wrappers = wrappers
        self._outer: list[tuple[int, Context]] = []
        self._n_open: Counter[str] = Counter()
        self._n_articles = 0

    def open(self, name: str, attributes: str, position: int) -> Context:
        block = self.context.block
        if (block == "p" and name in BLOCK_TAGS and name != "br") or (
            block == name and name in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(block, position)
        parent = self.context
        if name in _VOID_TAGS or (
            _SELF_CLOSING.search(attributes[-2:]) and name != "a"
        ):
            return parent
        starts_article = name == "article" and not parent.article
        self._n_articles += starts_article
        is_boilerplate, is_suspect = _detect_boilerplate(name, attributes, parent)
        if is_boilerplate and position not in self._wrappers:
            self.furniture[position] = None
        self.context = Context(
            name,
            name if name in BLOCK_TAGS else parent.block,
            parent.in_link or name == "a",
            self._n_articles if starts_article else parent.article,
            name not in ("html", "body", "main")
            and (parent.is_furniture or position in self.furniture),
            name not in ("html", "body", "main", "article")
            and (parent.is_suspect or is_suspect),
        )
        self._outer.append((position, parent))
        self._n_open[name] += 1
        return self.context

    def close(self, name: str, position: int) -> Context:
        closed = self.context
        while self._n_open[name]:
            closed, (start, self.context) = self.context, self._outer.pop()
            self._n_open[closed.element] -= 1
            if start in self.furniture:
                self.furniture[start] = position
            if closed.element == name:
                break
        return closed


def _detect_boilerplate(
    name: str, attributes: str, parent: Context
) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_suspect)`` for an element. Hidden elements count as boilerplate.

    A header inside an article is exempt because it contains the article's title.
    """
    exempt_names = {"header"} if parent.article else set()
    is_suspect = False
    for attribute, value in _ATTRIBUTE.findall(attributes.lower()):
        if attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "")
        ):
            return True, False
        if attribute in ("class", "id", "role"):
            for keywords in (
                set(re.findall("[a-z]+", label)) - exempt_names
                for label in value.split()
            ):
                if keywords & _BOILERPLATE_NAMES and _MODIFIER_NAMES.isdisjoint(
                    keywords
                ):
                    if keywords - _BOILERPLATE_NAMES <= _LAYOUT_NAMES:
                        return True, False
                    is_suspect = True
    return name in _BOILERPLATE_TAGS and name not in exempt_names, is_suspect
