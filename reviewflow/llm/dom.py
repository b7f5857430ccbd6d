"""Parse HTML into a tree of visible elements, tolerating malformed markup."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
TABLE_PARTS = frozenset("table tbody td tfoot th thead tr".split())
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav "
    "search section".split()
)
BLOCKS = TEXT_BLOCKS | TABLE_PARTS | CONTAINERS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_PARAGRAPH_SCOPE_TAGS = ("button", "noscript", "object", "svg", "template", "video")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its attributes and children (elements and decoded text)."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def elements(self) -> list[Element]:
        return [child for child in self.children if not isinstance(child, str)]

    @property
    def own_chars(self) -> int:
        """The total stripped length of this element's direct text nodes."""
        return sum(
            [len(child.strip()) for child in self.children if isinstance(child, str)]
        )

    def walk(
        self, should_visit: Callable[[Element], bool] | None = None
    ) -> Iterator[Element]:
        """Traverse this subtree in document order, pruning branches that fail ``should_visit``."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack.extend(filter(should_visit, reversed(element.elements)))


def parse_body(html: str) -> Element:
    """Parse the page body, dropping comments, scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(html)
    # A truncated page can leave a partial tag or comment in the buffer. Don't flush it as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.body


def extract_text_blocks(
    root: Element, should_visit: Callable[[Element], bool]
) -> list[str]:
    """Return the whitespace-normalized text under ``root``, split at blocks and ``<br>`` tags."""
    lines: list[list[str]] = [[]]
    stack: list[Element | str | None] = [root]
    while stack:
        node = stack.pop()
        if node is None:
            lines.append([])
        elif isinstance(node, str):
            lines[-1].append(node)
        else:
            children = (
                reversed(node.children) if node is root or should_visit(node) else ()
            )
            breaks_line = node.tag in BLOCKS or node.tag == "br"
            stack.extend([None, *children, None] if breaks_line else children)
    return [" ".join(words) for line in lines if (words := "".join(line).split())]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = Element("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self._end(("p",), _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs))
        if not _is_hidden(element):
            self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADINGS if tag in HEADINGS else (tag,))

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, like browsers; older Pythons raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )


def _is_hidden(element: Element) -> bool:
    if element.tag in _NON_CONTENT_TAGS or "hidden" in element.attributes:
        return True
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    return "display:none" in style or "visibility:hidden" in style
