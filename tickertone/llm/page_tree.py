"""Parse HTML into a block tree, merging repeated siblings so that pages sharing a template have similar trees."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BARE_TEXT = "#text"
PROSE_TAGS = HEADINGS | {
    BARE_TEXT,
    *"p pre blockquote address figure ul ol li dl dt dd".split(),
}
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_LINE_BREAKS = frozenset(("br", "hr"))
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg math iframe object canvas audio video button select textarea".split()
)
# A start tag implicitly closes an open element of the same group, unless a scope element was opened inside it.
_SIBLING_SCOPES = {
    ("li",): ("ul", "ol", "menu"),
    ("dt", "dd"): ("dl",),
    ("td", "th"): ("table",),
    ("tr",): ("table",),
    tuple(HEADINGS): (),
}
_IMPLICIT_CLOSE_RULES = {
    tag: (group, scope_tags)
    for group, scope_tags in _SIBLING_SCOPES.items()
    for tag in group
}

# Boilerplate markers. Tags and roles identify boilerplate explicitly (FURNITURE); classes and ids are only hints.
UNMARKED, HINTED, HINTED_COMMENTS, FURNITURE = range(4)

# Tags, ARIA roles and keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
_BOILERPLATE_HINT_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs consent cookie cookies dialog footer"
    " masthead menu nav navbar navigation newsletter notice pagination popup promo related search share sidebar social"
    " sponsor sponsored subscribe widget widgets".split()
)
# Position and container keywords. A class or id is a hint only if it consists entirely of these and the words above.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons col column container content entry form global header"
    " icons inline inner item items left link links list main mobile outer page panel post posts primary reader right"
    " secondary section side signup site slot sticky stories top unit user wrap wrapper".split()
)
# A header is part of the article if its class or id contains an article word, or an ancestor's contains a story word.
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A block element, or a group of merged siblings with the same label. Tree alignment compares by ``label``."""

    def __init__(
        self,
        tag: str,
        name: str = "",
        marker: int = UNMARKED,
        merge_siblings: bool = False,
    ):
        self.tag = tag
        self.name = name
        self.mark = marker
        self.folds = merge_siblings or tag in PROSE_TAGS
        self.label = tag, name, marker
        self.children: list[Node] = []
        self._folded: dict[tuple, Node] = {}

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def child(self, tag: str, name: str = "", marker: int = UNMARKED) -> "Node":
        """Get or create a child node. Mergeable siblings with the same label, such as paragraphs, share one node."""
        node = self._folded.get((tag, name, marker))
        if node is None:
            self.children.append(node := Node(tag, name, marker, self.folds))
            if node.folds:
                self._folded[node.label] = node
        return node


class Block(NamedTuple):
    node: Node
    text: str
    link_chars: int


class Page(NamedTuple):
    root: Node
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Return the tree and visible text blocks in document order, with entities decoded and whitespace collapsed."""
    last_tag_end = html.rfind(">") + 1
    # Match browser behaviour: drop an unterminated final tag and decode oversized numeric references as U+FFFD.
    html = (
        html[:last_tag_end]
        + re.split(r"<[A-Za-z/!?]", html[last_tag_end:], maxsplit=1)[0]
    )
    builder = _TreeBuilder()
    builder.feed(re.sub(r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_block()
    return builder.page


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page(Node("body"), [])
        # Stack of open block elements. Hidden elements have no node.
        self._open: list[tuple[str, Node | None]] = [("", self.page.root)]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._within_story: set[Node] = set()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _LINE_BREAKS:
            self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self.end_block()
            self._close_implied(tag)
        parent = self._open[-1][1]
        if is_hidden or parent is None:
            self._enter(tag, None)
        elif tag not in _INLINE_TAGS:
            self._enter(tag, self._node_for(parent, tag, attributes))
        elif (
            tag == "a"
            and "href" in attributes
            and not (parent.tag in HEADINGS and attributes["href"][:1] == "#")
        ):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._open_depths[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, since HTML has no marked sections. The base method fails on unknown ones."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        node = self._open[-1][1]
        if self._pieces and node is not None:
            if text := " ".join("".join(self._pieces).split()):
                text_node = node if node.tag in PROSE_TAGS else node.child(BARE_TEXT)
                self.page.blocks.append(
                    Block(text_node, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, node: Node | None) -> None:
        self._open_depths[tag].append(len(self._open))
        self._open.append((tag, node))

    def _close_implied(self, tag: str) -> None:
        if self._open[-1][0] == "p":
            self._close_innermost()
        if tag in _IMPLICIT_CLOSE_RULES:
            group, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            depths = [
                depth
                for name in (*group, *scope_tags)
                for depth in self._open_depths[name][-1:]
            ]
            innermost_tag, _ = self._open[max(depths, default=0)]
            if innermost_tag in group:
                self.handle_endtag(innermost_tag)

    def _close_innermost(self) -> str:
        self.end_block()
        tag, _ = self._open.pop()
        self._open_depths[tag].pop()
        if len(self._open) < (self._link_depth or 0):
            self._link_depth = None
        return tag

    def _node_for(self, parent: Node, tag: str, attributes: dict[str, str]) -> Node:
        """Return the element's node, named after its first class or its id with digits removed.

        Heading ids are ignored because they only repeat the heading text.
        """
        names = attributes.get("class", "").split() + (
            [] if tag in HEADINGS else attributes.get("id", "").split()
        )
        name_tokens = [
            {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            for name in names
        ]
        words = set().union(*name_tokens)
        in_story = (
            parent in self._within_story
            or tag in ("article", "main")
            or words & _STORY_WORDS
        )
        marker = _classify_boilerplate(
            tag,
            attributes.get("role", "").lower(),
            name_tokens,
            bool(in_story or words & _ARTICLE_WORDS),
        )
        node = parent.child(tag, re.sub(r"\d", "", names[0]) if names else "", marker)
        if in_story:
            self._within_story.add(node)
        return node


def _classify_boilerplate(
    tag: str, role: str, name_tokens: list[set[str]], in_article: bool
) -> int:
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tag == "header"
        and not in_article
    ):
        return FURNITURE
    words = set().union(
        *(
            tokens
            for tokens in name_tokens
            if not tokens - _BOILERPLATE_HINT_WORDS - _LAYOUT_WORDS
        )
    )
    if words & _COMMENT_WORDS:
        return HINTED_COMMENTS
    return (
        HINTED
        if words & _BOILERPLATE_HINT_WORDS or "header" in words and not in_article
        else UNMARKED
    )
