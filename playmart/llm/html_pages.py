"""Parse HTML into a flat list of text and tag tokens, annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role on a page.
NON_RENDERED_TAGS = frozenset(
    "head title script style template noscript svg iframe object canvas".split()
)
CONTROL_TAGS = frozenset("button select textarea dialog menu".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PARAGRAPH_TAGS = frozenset(["p", "blockquote", "pre", *HEADING_TAGS])
# Tags that structure body text, as opposed to page layout.
TEXT_TAGS = PARAGRAPH_TAGS | frozenset(
    "br section figure figcaption ul ol li dl dt dd table thead tbody tr th td".split()
)
HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate user comments or other boilerplate.
COMMENT_HINTS = frozenset(
    "comment comments replies reply respond discussion disqus".split()
)
BOILERPLATE_HINTS = COMMENT_HINTS | frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright
    sidebar aside complementary widget related recommended share sharing social cookie cookies
    consent notice alert popup modal dialog newsletter subscribe signup login search""".split()
)
# Keywords that describe an element's state or topic rather than its role, as in "has-comments".
HINT_QUALIFIERS = frozenset(
    "has with without no and tag category open closed enabled disabled".split()
)

_HINT_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None"
    # Hints that identify the element's role, and whether its class, id or role contains any hint.
    hints: frozenset[str] = frozenset()
    hinted: bool = False
    unseen: bool = False
    declares_article: bool = False
    holds_headline: bool = False
    words: int = 0
    prose_words: int = 0
    # The outermost boilerplate element among this element and its ancestors.
    furniture: "Element | None" = None
    in_link: bool = False
    in_paragraph: bool = False
    in_content: bool = False
    # Whether this element or an ancestor sits between two sibling paragraphs.
    inset: bool = False


@dataclass(slots=True)
class Token:
    """A text node inside ``element``, or its start or end tag when ``text`` is None."""

    element: Element
    text: str | None = None
    words: int = 0


def _extract_hints(element: Element, attributes: dict[str, str]) -> None:
    """Record the boilerplate hints in the element's class, id and role.

    Ids, qualified names and names on articles or headings often describe a topic, so they only
    count if they consist entirely of hints.
    """
    is_content = element.declares_article or element.tag in HEADING_TAGS
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            words = frozenset(map(str.lower, _HINT_WORD_RE.findall(name)))
            may_be_topic = (
                is_content or attribute == "id" or not words.isdisjoint(HINT_QUALIFIERS)
            )
            element.hinted |= not words.isdisjoint(BOILERPLATE_HINTS)
            if words <= BOILERPLATE_HINTS or not may_be_topic:
                element.hints |= words & BOILERPLATE_HINTS


class _PageParser(HTMLParser):
    """Lenient HTML parser that builds elements and tokens, implicitly closing unclosed tags."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("html", None)]
        self.tokens: list[Token] = []
        self._current = self.elements[0]
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._current.tag == "head" and tag not in HEAD_CONTENT_TAGS:
            self.handle_endtag("head")
        if (
            self._open["p"]
            and tag not in INLINE_TAGS | VOID_TAGS | NON_RENDERED_TAGS | CONTROL_TAGS
        ):
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self.handle_endtag(self._current.tag)
        element = Element(
            tag, self._current, unseen=tag in NON_RENDERED_TAGS or tag in CONTROL_TAGS
        )
        element.declares_article = tag in ("article", "main")
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            element.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
            )
            element.declares_article |= attributes.get("role") in ("article", "main")
            element.declares_article |= attributes.get("itemprop") == "articleBody"
            _extract_hints(element, attributes)
        element.unseen |= self._current.unseen
        self.elements.append(element)
        self.tokens.append(Token(element))
        if tag not in VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self.tokens.append(Token(closed))
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self.tokens.append(Token(self._current, data, len(data.split())))
            self._current.words += self.tokens[-1].words

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)


def _is_boilerplate(element: Element, page_word_count: int) -> bool:
    if element.tag in ("html", "body", "main"):
        return False
    if element.tag in ("nav", "aside", "footer") or not element.hints.isdisjoint(
        COMMENT_HINTS
    ):
        return True
    if element.tag == "header" or element.hints == {"header"}:
        return not (element.parent.in_content and element.holds_headline)
    # A form, or an element with a name like "sidebar-left", may wrap the whole page.
    word_fraction = element.words / max(page_word_count, 1)
    if (
        element.holds_headline
        and word_fraction > 0.5
        or element.tag == "form"
        and word_fraction > 0.9
    ):
        return False
    return element.tag == "form" or bool(element.hints)


def _mark_insets(elements: list[Element]) -> None:
    paragraph_counts = Counter(
        element.parent for element in elements if element.tag in PARAGRAPH_TAGS
    )
    paragraphs_seen = Counter()
    for element in elements:
        parent = element.parent
        element.inset = (
            parent.inset or 0 < paragraphs_seen[parent] < paragraph_counts[parent]
        )
        paragraphs_seen[parent] += element.tag in PARAGRAPH_TAGS


@dataclass(frozen=True)
class Page:
    """A page's elements and visible tokens, both in document order."""

    elements: list[Element]
    tokens: list[Token]

    def declared_article(self) -> set[Element]:
        """Return the subtree of the innermost article element with over half the page's prose."""
        for token in self.tokens:
            if not (token.element.furniture or token.element.in_link):
                token.element.prose_words += token.words
        for element in reversed(self.elements):
            element.parent.prose_words += element.prose_words
        subtree = set()
        threshold = self.elements[0].parent.prose_words / 2 if self.elements else 0
        for element in self.elements:
            if element.declares_article and element.prose_words > threshold:
                subtree = {element}
            elif element.parent in subtree:
                subtree.add(element)
        return subtree


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, tolerating malformed markup."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    root, *elements = parser.elements
    heading_tags = {element.tag for element in elements if element.tag in HEADING_TAGS}
    headline_tag = min(heading_tags, default=None)
    for element in reversed(elements):
        element.holds_headline |= (
            element.tag == headline_tag or element.declares_article
        )
        element.parent.holds_headline |= element.holds_headline
        element.parent.words += element.words
    for element in elements:
        parent = element.parent
        if parent.furniture or _is_boilerplate(element, root.words):
            element.furniture = parent.furniture or element
        element.in_link = parent.in_link or element.tag == "a"
        element.in_paragraph = parent.in_paragraph or element.tag in PARAGRAPH_TAGS
        element.in_content = parent.in_content or element.declares_article
    _mark_insets(elements)
    return Page(
        elements, [token for token in parser.tokens if not token.element.unseen]
    )
