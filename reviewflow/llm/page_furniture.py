"""Markup-based removal of boilerplate such as menus, adverts, notices and reader comments.

Text density cannot distinguish a long comment or cookie notice from an article, so elements marked
up as boilerplate are removed before density is measured.
"""

import re

from reviewflow.llm.dom import HEADINGS, Element

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Keywords matched against class names and ids.
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_POST_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _POST_WORDS | {"content", "main"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")


def remove_boilerplate(body: Element) -> None:
    """Remove elements marked up as boilerplate from a page, in place.

    A header inside the article is kept because it contains the headline. Wrappers around the
    article and most of the page's text are also kept, such as a page-wide form or
    ``class="with-sidebar"``.
    """
    name_tokens = {element: _extract_name_tokens(element) for element in body.walk()}
    wrappers = _find_article_wrappers(body, name_tokens)
    stack = [(body, False)]
    while stack:
        parent, in_article = stack.pop()
        boilerplate = set()
        for child in parent.elements:
            child_in_article = (
                in_article
                or is_article(child)
                or bool(name_tokens[child] & _POST_WORDS)
            )
            markers = _boilerplate_markers(child, name_tokens[child]) - (
                {"header"} if child_in_article else set()
            )
            if markers and child not in wrappers:
                boilerplate.add(child)
            else:
                stack.append((child, child_in_article))
        parent.children = [
            child for child in parent.children if child not in boilerplate
        ]


def is_article(element: Element) -> bool:
    """Return whether the element is marked up as an article or the page's main content."""
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _find_article_wrappers(
    body: Element, name_tokens: dict[Element, set[str]]
) -> set[Element]:
    """Find the elements that contain the article, even if they have boilerplate markers."""
    char_counts: dict[Element, int] = {}
    with_headline, with_content = set(), set()
    for element, tokens in reversed(name_tokens.items()):
        children = element.elements
        char_counts[element] = element.own_chars + sum(
            char_counts[child] for child in children
        )
        if element.tag in ("h1", "main") or not with_headline.isdisjoint(children):
            with_headline.add(element)
        has_content = tokens & _ARTICLE_WORDS or not with_content.isdisjoint(children)
        if has_content and tokens.isdisjoint(_COMMENT_WORDS):
            with_content.add(element)
    return set(filter(is_article, with_headline)) | {
        element
        for element in with_headline | with_content
        if 2 * char_counts[element] > char_counts[body]
        and (element.tag == "form" or element.tag not in _BOILERPLATE_TAGS)
    }


def _boilerplate_markers(element: Element, tokens: set[str]) -> set[str]:
    role = {element.attributes.get("role")}
    return (
        (tokens & _BOILERPLATE_WORDS)
        | ({element.tag} & _BOILERPLATE_TAGS)
        | (role & _BOILERPLATE_ROLES)
    )


def _extract_name_tokens(element: Element) -> set[str]:
    """Return the tag plus class and id tokens. Heading ids are skipped as they repeat the text."""
    labels = element.attributes.get("class") or ""
    if element.tag not in HEADINGS:
        labels += " " + (element.attributes.get("id") or "")
    return {element.tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(labels))}
