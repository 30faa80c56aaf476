"""Split an HTML page into text blocks and compute numeric features for each block.

The parser is lenient and single-pass. It runs in linear time, even on malformed or deeply nested
markup.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np

FEATURE_NAMES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "region",
    "in_wordiest_box",
    "is_paragraph",
    "is_headline",
)

# Values of a block's `region` feature:
#   FLAT: the page's markup neither marks nor groups its text.
#   FURNITURE: inside an element marked as boilerplate.
#   OUTSIDE: outside the page's marked content.
#   UNMARKED: the page has no marked content.
#   CONTENT: inside the page's marked content.
FLAT, FURNITURE, OUTSIDE, UNMARKED, CONTENT = range(5)

# HTML tags, grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _TEXT_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address details dl fieldset figure hgroup legend ol table tr ul".split()
    )
)
_NON_TEXT_TAGS = frozenset("audio canvas datalist object svg template video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and roles that identify boilerplate and article content.
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsense adslot advert advertisement advertising adverts alert alertdialog aside
    banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
    cookie cookiebar cookies copyright dialog disqus foot footer gdpr masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing sidebar sidenav signup social sponsor sponsored subscribe
    toolbar topbar topnav widget""".split()
)
_MAIN, _ARTICLE, _MAIN_ARTICLE = 1, 2, 3
_CONTENT_RANKS = {
    **dict.fromkeys(("content", "main"), _MAIN),
    **dict.fromkeys(("article", "entry", "post", "story"), _ARTICLE),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's contents, not its
# role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _Container:
    """An element spanning blocks `[first, end)`. `words` excludes nested containers."""

    first: int
    end: float = float("inf")
    words: float = 0.0


@dataclass(slots=True)
class _Furniture:
    """A boilerplate element at position `number`. `words` counts the marked content inside it."""

    number: int
    outer: "_Furniture | None"
    outer_rank: int
    words: float = 0.0
    has_title: bool = False


@dataclass(slots=True)
class _Element:
    """An open element and the state inherited from its ancestors."""

    tag: str
    block_depth: int
    box: _Container
    in_link: bool = False
    unseen: bool = False
    furniture: _Furniture | None = None
    in_form: bool = False
    in_main: bool = False
    content_rank: int = 0


def extract_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return the visible text blocks in document order, and a row of `FEATURE_NAMES` for each.

    Block elements and line breaks end a block. Character references are decoded, and consecutive
    whitespace is collapsed to a single space.
    """
    page = _parse_page(html, set())
    if wrappers := page.find_wrappers():
        page = _parse_page(html, wrappers)
    return page.texts, page.features()


def _parse_page(html: str, wrappers: set[int]) -> "_Page":
    page, position = _Page(wrappers), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            page.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
    page.add_text(html[position:])
    page.end_block()
    return page


class _Page:
    """Parser state for one page. Elements numbered in `wrappers` never count as boilerplate."""

    def __init__(self, wrappers: set[int]):
        self.texts: list[str] = []
        self._wrappers = wrappers
        self._elements = 0
        self._furniture: list[_Furniture] = []
        self._has_article = False
        self._traits: list[tuple] = []
        self._wordiest = _Container(0)
        self._open = [_Element("", 0, self._wordiest)]
        self._depths_of: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_words = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF.sub("�", text))
            self._parts.append(text)
            if element.in_link:
                self._linked_words += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        while tag in _BLOCK_TAGS and self._block().tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self._block().tag)
        self._depths_of[tag].append(len(self._open))
        self._open.append(self._describe(tag, attributes))

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        depths = self._depths_of.get(tag)
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            for _ in range(depths[-1], len(self._open)):
                element = self._open.pop()
                self._depths_of[element.tag].pop()
                if element.tag in _CONTAINER_TAGS:
                    element.box.end = len(self.texts)

    def end_block(self) -> None:
        if words := self._parts and "".join(self._parts).split():
            block = self._block()
            link_density = min(self._linked_words / len(words), 1.0)
            boilerplate = block.furniture
            rank = block.content_rank
            is_boilerplate = bool(boilerplate or block.in_form)
            tag_flags = (
                block.tag in _TEXT_TAGS and block.tag != "li",
                block.tag == "h1" and not is_boilerplate,
            )
            self.texts.append(" ".join(words))
            self._traits.append(
                (len(words), link_density, is_boilerplate, rank, *tag_flags)
            )
            if boilerplate and rank > boilerplate.outer_rank:
                title_tags = ("h1", "h2", "h3") if rank >= _ARTICLE else ("h1",)
                boilerplate.has_title |= block.tag in title_tags
                boilerplate.words += len(words) * (1 - link_density)
            if not is_boilerplate:
                self._has_article |= rank > 0 or block.tag == "h1"
                block.box.words += len(words) * (1 - link_density)
                if block.box.words > self._wordiest.words:
                    self._wordiest = block.box
        self._parts, self._linked_words = [], 0

    def find_wrappers(self) -> set[int]:
        """Find elements that look like boilerplate (e.g. "sidebar-left") but wrap the article.

        This applies only if no article is found outside the boilerplate, and the titled content
        inside it has more words than any container outside it.
        """
        candidates = (element for element in self._furniture if element.has_title)
        wrapper = max(candidates, key=lambda element: element.words, default=None)
        wrapper_ids = set()
        if wrapper and not self._has_article and wrapper.words > self._wordiest.words:
            while wrapper:
                wrapper_ids.add(wrapper.number)
                wrapper = wrapper.outer
        return wrapper_ids

    def features(self) -> np.ndarray:
        if not self.texts:
            return np.zeros((0, len(FEATURE_NAMES)))
        # Pad both ends with an empty block so that every block has two neighbours.
        padded = np.array([(0,) * 6, *self._traits, (0,) * 6], float)
        current = padded[1:-1]
        before = padded[:-2, :2]
        after = padded[2:, :2]
        is_boilerplate = current[:, 2] > 0
        rank = current[:, 3]
        index = np.arange(len(current))
        in_largest_container = (
            (self._wordiest.first <= index)
            & (index < self._wordiest.end)
            & ~is_boilerplate
        )
        is_outside = rank < rank[~is_boilerplate].max(initial=0)
        is_flat = (
            in_largest_container.sum() == 1 < (~is_boilerplate).sum()
            and not rank[~is_boilerplate].any()
        )
        in_largest_container &= not is_flat
        unmarked_region = FLAT if is_flat else UNMARKED
        region = np.select(
            [is_boilerplate, is_outside, rank == 0],
            [FURNITURE, OUTSIDE, unmarked_region],
            CONTENT,
        )
        return np.column_stack(
            [
                current[:, :2],
                before,
                after,
                region,
                in_largest_container,
                current[:, 4:],
            ]
        )

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _describe(self, tag: str, attributes: str) -> _Element:
        parent = self._open[-1]
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        hidden = (
            "hidden" in values
            or "style" in values
            and _HIDDEN_STYLE.search(values["style"])
        )
        element = _Element(
            tag,
            len(self._open) if tag in _BLOCK_TAGS else parent.block_depth,
            _Container(len(self.texts)) if tag in _CONTAINER_TAGS else parent.box,
            parent.in_link or tag == "a" and "href" in values,
            bool(
                parent.unseen
                or tag in _NON_TEXT_TAGS
                or hidden
                and tag not in ("html", "body")
            ),
            parent.furniture,
            parent.in_form,
            parent.in_main,
            parent.content_rank,
        )
        self._elements += 1
        is_boilerplate = (
            tag in _BLOCK_TAGS and tag != "body" and _classify(element, values)
        )
        if is_boilerplate and self._elements not in self._wrappers:
            element.furniture = _Furniture(
                self._elements, parent.furniture, parent.content_rank
            )
            self._furniture.append(element.furniture)
        return element


def _classify(block: _Element, attributes: dict[str, str]) -> bool:
    """Update a block's content state from its tag and attributes. Return True for boilerplate."""
    tag = block.tag
    # Ignore the id of a heading or paragraph, since it is an anchor derived from the text.
    keys = (
        ("class", "role") if tag in _TEXT_TAGS else ("class", "id", "role", "itemprop")
    )
    names = _MODIFIER_CLASS.sub("", " ".join(attributes.get(key, "") for key in keys))
    tokens = {tag, *map(str.lower, _NAME_WORD.findall(names))}
    is_page_header = (
        "header" in tokens and not block.content_rank and tag not in _TEXT_TAGS
    )
    if tag == "main" or attributes.get("role") == "main":
        block.furniture, block.in_form, block.in_main = None, False, True
        block.content_rank = max(block.content_rank, _MAIN)
        return False
    if tag == "form":
        block.in_form = True
    elif tag in _CONTAINER_TAGS and (
        rank := max(_CONTENT_RANKS.get(token, 0) for token in tokens)
    ):
        # Some sites wrap the whole page in one form.
        block.in_form = False
        if rank > block.content_rank:
            block.content_rank = _MAIN_ARTICLE if block.in_main else rank
    return (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not tokens.isdisjoint(_BOILERPLATE_WORDS)
    )
