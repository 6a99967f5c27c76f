"""Parse the block structure of an HTML page, tolerating missing and misplaced tags."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import xxhash

# Block-level elements, which start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Void elements have no content. Implicit elements exist on every page, even if the tag is omitted.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICIT_TAGS = frozenset({"html", "head", "body"})
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# For these tags, a few same-label siblings are treated as layout regions, and many as list items.
_CONTAINER_TAGS = frozenset("div section table td ul".split())
_MAX_LAYOUT_CHILDREN = 8


@dataclass(eq=False)
class Element:
    """A structural element of the page. Inline markup only contributes to its style.

    Attributes:
        label: The tag name followed by its class, id and role tokens.
        is_furniture: Whether its markup identifies it as boilerplate.
        key: A hash of its DOM path, shared by corresponding elements on other pages.
        n_characters, n_linked: The length of its direct text, and how much of that is link text.
    """

    tag: str
    label: str
    parent: "Element | None"
    is_furniture: bool = False
    key: int = 0
    n_characters: int = 0
    n_linked: int = 0
    children: list["Element"] = field(default_factory=list)
    inline_tags: set[str] = field(default_factory=set)


@dataclass
class Page:
    """A parsed page, with `elements` in pre-order and `blocks` as (element, text) pairs."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    def styles(self) -> dict[int, int]:
        """Map each element key to a hash of its elements' child labels and inline tags."""
        markup = defaultdict(set)
        for element in self.elements:
            labels = [
                label for label, _ in groupby(child.label for child in element.children)
            ]
            markup[element.key].add(" ".join([*labels, *sorted(element.inline_tags)]))
        return {
            key: fingerprint("/".join(sorted(variants)))
            for key, variants in markup.items()
        }


def parse_html(html: str) -> Page:
    """Parse a page's structure and visible text, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    for element in parser.page.elements:
        if element.children:
            _assign_child_keys(element)
    return parser.page


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _assign_child_keys(parent: Element) -> None:
    children_by_label: dict[str, list[Element]] = {}
    for child in parent.children:
        children_by_label.setdefault(child.label, []).append(child)
    for label, children in children_by_label.items():
        is_layout = (
            children[0].tag in _CONTAINER_TAGS and len(children) <= _MAX_LAYOUT_CHILDREN
        )
        for index, child in enumerate(children):
            child.key = fingerprint(
                f"{label} {index}" if is_layout else label, parent.key
            )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", "", None)
        self.page = Page([root], [])
        self._text = []
        self._holder = root
        # Stack of open tags, each with the element that contains its text, or None if it is hidden.
        self._open: list[tuple[str, Element | None]] = [("", root)]
        self._n_open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLICIT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        container = self._open[-1][1]
        attributes = dict(attrs)
        if (
            container is None
            or tag in _INVISIBLE_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            container = None
        else:
            # Inside <pre>, class names such as "comment" are only used for syntax highlighting.
            tokens = (
                _tokenize_attributes(attributes)
                if attributes and not self._n_open["pre"]
                else []
            )
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
            )
            if is_boilerplate or tag in _BLOCK_TAGS:
                self.end_block()
                element = Element(
                    tag, ".".join([tag, *tokens]), container, is_boilerplate
                )
                container.children.append(element)
                self.page.elements.append(container := element)
            else:
                container.inline_tags.add(tag)
        self._open.append((tag, container))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                continue
        elif tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if container := self._open[-1][1]:
            self._text.append(data)
            self._holder = container
            container.n_characters += (length := len(data.strip()))
            container.n_linked += length if self._n_open["a"] else 0

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.page.blocks.append((self._holder, text))
            self._text = []

    def _close_innermost(self) -> str:
        tag, container = self._open.pop()
        self._n_open[tag] -= 1
        if container and container is not self._open[-1][1]:
            self.end_block()
        return tag

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (container := self._open[-1][1]) and (
            container.tag == "p" or container.tag in tags_to_close
        ):
            self.handle_endtag(container.tag)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[str]:
    text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return [token.lower() for token in _ATTRIBUTE_TOKEN_PATTERN.findall(text)]
