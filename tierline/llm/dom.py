"""Lenient HTML parsing into a flat node list in document order, with text density counts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that contain paragraphs and may be the body of an article.
CONTAINER_TAGS = frozenset("body main article section div td center form".split())
# Elements that delimit a text block. All others are inline.
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup blockquote pre address figure figcaption details summary
    ul ol li dl dt dd table caption thead tbody tfoot tr th br hr
    header footer nav aside menu dialog fieldset legend""".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select textarea label".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar widget
    ad ads advert adverts advertisement sponsor sponsored promo banner
    notice cookie cookies consent popup modal newsletter subscribe signup
    comment comments replies related share social""".split()
)
# A class that starts with one of these describes the element's content, not its role.
_MODIFIERS = frozenset("has with no tag category".split())
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element with counts for its subtree. ``tags`` excludes the element itself."""

    tag: str
    parent: Node | None = field(repr=False)
    classes: str = ""
    children: list[Node] = field(default_factory=list, repr=False)
    is_furniture: bool = False
    is_hinted: bool = False
    is_unseen: bool = False
    in_link: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) signature shared by elements generated from the same template."""
        return self.tag, self.classes


def parse(html: str) -> tuple[list[Node], list[tuple[Node, Node, int, str]]]:
    """Return the elements in document order, body first, and the visible text fragments.

    Each fragment is a tuple of (element, nearest block element, block number, text).
    Parsing is iterative, so nesting depth is unlimited.
    """
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    _mark_boilerplate(builder.nodes)
    _compute_subtree_counts(builder.nodes)
    return builder.nodes, builder.pieces


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Mark hinted nodes as boilerplate, except content wrappers like a form around the article."""
    content_chars = {node: 0 if node.in_link else node.own_chars for node in nodes}
    for node in reversed(nodes[1:]):
        if not node.is_furniture:
            node.parent.has_title |= node.has_title
            content_chars[node.parent] += content_chars[node]
    for node in nodes[1:]:
        is_wrapper = (
            node.has_title and 4 * content_chars[node] > content_chars[nodes[0]]
        )
        node.is_furniture |= node.parent.is_furniture or (
            node.is_hinted and not is_wrapper
        )


def _compute_subtree_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        # Count boilerplate as link text, since neither is main content.
        is_link = node.in_link or node.is_furniture
        node.chars += node.own_chars
        node.link_chars += node.own_chars * is_link
        if (parent := node.parent) and not node.is_unseen:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + is_link


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        body = Node("body", None)
        self.nodes, self.pieces = [body], []
        self._open = [body]
        self._open_blocks = [body]
        self._block_number = 0
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self._block_number += 1
            if tag != "br":
                self._close_from(self._depth(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        node = self._describe(tag, {name: value or "" for name, value in attrs})
        self.nodes.append(node)
        node.parent.children.append(node)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(node)
            if tag in BLOCK_TAGS:
                self._open_blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._block_number += tag in BLOCK_TAGS and not self._open[-1].is_unseen
        self._close_from(self._depth((tag,)))

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if not node.is_unseen:
            node.own_chars += len(" ".join(data.split()))
            self.pieces.append((node, self._open_blocks[-1], self._block_number, data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser can fail on it."""
        return self.parse_bogus_comment(i)

    def _describe(self, tag: str, attributes: dict[str, str]) -> Node:
        parent = self._open[-1]
        node = Node(tag, parent, attributes.get("class", ""))
        node.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        node.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS
        node.is_furniture, node.is_hinted = tag in _BOILERPLATE_TAGS, tag == "form"
        words = _extract_class_and_id_words(attributes) if attributes else set()
        if attributes:
            hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            )
            node.is_unseen |= bool(hidden)
            node.is_furniture |= attributes.get("role") in _BOILERPLATE_ROLES
            node.is_hinted |= not _BOILERPLATE_WORDS.isdisjoint(words)
        if (tag == "header" or "header" in words) and not self._depth(
            ("article", "main")
        ):
            node.is_furniture |= tag == "header"
            node.is_hinted = True
        node.has_title = tag in ("h1", "main") and not node.is_unseen
        return node

    def _depth(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 (the body) if none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            node = self._open.pop()
            self._depths[node.tag].pop()
            if node is self._open_blocks[-1]:
                self._open_blocks.pop()
                self._block_number += not node.is_unseen


def _extract_class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Split class names and ids, such as ``cookieNotice`` or ``ad-slot``, into lowercase words."""
    keywords = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _MODIFIERS:
            keywords.update(words)
    return keywords
