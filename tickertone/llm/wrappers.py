"""Wrapper induction: infer the template shared by a site's pages and locate the article content."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tickertone.llm.page_tree import (
    FURNITURE,
    HEADINGS,
    HINTED,
    PROSE_TAGS,
    Block,
    Node,
    Page,
)
from tickertone.llm.tree_matching import SubtreeIndex, simple_tree_matching

MIN_SUPPORT = 3
CONSTANT_SHARE = 0.9
# A lone comment has no repeated structure to detect, so a slot counts as comments if over this share of pages flag it.
_COMMENT_VOTE_SHARE = 0.25
_BYLINE_CHARS = 60
_LINK_LIST_SHARE = 0.8
_SIZEABLE_SHARE = 0.25
# A boilerplate mark can only be overridden if the element contains one of these tags.
_ARTICLE_INDICATOR_TAGS = HEADINGS | {"main", "p"}


def serialize_shape(root: Node) -> str:
    """Serialize a tree's structure, without text, as ASCII JSON. Pages with the same shape share one alignment."""
    return json.dumps(
        [(*node.label, len(node.children)) for node in root.walk()],
        separators=(",", ":"),
    )


def parse_shape(shape: str, ignored_names: Collection[str] = ()) -> Node:
    """Deserialize a shape into a tree, clearing any node name in ``ignored_names``."""
    sentinel = Node("")
    stack = [(sentinel, 1)]
    for tag, name, mark, child_count in json.loads(shape):
        while len(stack[-1][0].children) == stack[-1][1]:
            stack.pop()
        stack[-1][0].children.append(
            node := Node(tag, "" if name in ignored_names else name, mark)
        )
        stack.append((node, child_count))
    return sentinel.children[0]


def text_hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


class Alignment(NamedTuple):
    """The template *slot* of each node in document order, and the slot of the largest unmatched subtree (0 if none)."""

    slots: list[int]
    layout: int


def align_tree(
    tree: Node, reference: Node, reference_slots: Sequence[int] | None
) -> Alignment:
    """Give matched nodes the reference tree's slots. If it has none yet, derive them from its own structure."""
    known_slots = (
        dict(zip(reference.walk(), reference_slots))
        if reference_slots
        else _assign_new_slots(reference, {})
    )
    matched = {
        node: known_slots[ref_node]
        for node, ref_node in simple_tree_matching(tree, reference).items()
    }
    slots = _assign_new_slots(tree, matched)
    subtrees = SubtreeIndex(tree)
    unmatched = [
        (subtrees.sizes[subtrees.of[node]], slots[node])
        for node in tree.walk()
        if node not in matched
    ]
    return Alignment(
        [slots[node] for node in tree.walk()], max(unmatched, default=(0, 0))[1]
    )


def _assign_new_slots(root: Node, matched: Mapping[Node, int]) -> dict[Node, int]:
    """Hash new slots from the parent slot, label and previous same-label sibling, so they agree across tasks."""
    slots = {root: 0, **matched}
    for parent in root.walk():
        used_slots = {matched.get(child) for child in parent.children}
        last_slot_by_label = {}
        for child in parent.children:
            while child not in slots:
                slot = text_hash(
                    ascii(
                        (
                            slots[parent],
                            child.label,
                            last_slot_by_label.get(child.label),
                        )
                    )
                )
                if slot not in used_slots:
                    slots[child] = slot
                last_slot_by_label[child.label] = ~slot
            last_slot_by_label[child.label] = slots[child]
    return slots


class TextOccurrence(NamedTuple):
    """A distinct text at one page node, summed over its repeats. Page counts are 0 except on a node's first text."""

    node_no: int
    text_hash: int
    pages: int
    comment_pages: int
    chars: int
    link_chars: int


def extract_text_occurrences(page: Page) -> list[TextOccurrence]:
    sizes_by_node = defaultdict(dict)
    comment_nodes = _find_comment_nodes(page)
    for node, text, link_chars in page.blocks:
        prev_chars, prev_link_chars = sizes_by_node[node].get(text, (0, 0))
        sizes_by_node[node][text] = prev_chars + len(text), prev_link_chars + link_chars
    return [
        TextOccurrence(
            node_no,
            text_hash(text),
            int(idx == 0),
            int(idx == 0 and node in comment_nodes),
            *sizes,
        )
        for node_no, node in enumerate(page.root.walk())
        for idx, (text, sizes) in enumerate(sizes_by_node[node].items())
    ]


def _find_comment_nodes(page: Page) -> set[Node]:
    """Find comments: same-structure siblings with a short byline and more text, no heading, and no paragraph after."""
    char_counts, last_block_idx = Counter(), {}
    for idx, block in enumerate(page.blocks):
        char_counts[block.node] += len(block.text)
        last_block_idx[block.node] = idx

    def has_byline(fields: list[Node]) -> bool:
        has_heading = any(field.tag in HEADINGS for field in fields)
        return (
            len(fields) > 1
            and char_counts[fields[0]] <= _BYLINE_CHARS
            and not has_heading
        )

    comment_nodes = set()
    subtrees = SubtreeIndex(page.root)
    for parent in page.root.walk():
        siblings_by_shape = defaultdict(list)
        for child in parent.children:
            if child.tag in ("div", "article"):
                siblings_by_shape[subtrees.of[child]].append(child)
        prose_end = max(
            (
                last_block_idx.get(child, 0)
                for child in parent.children
                if child.tag == "p"
            ),
            default=0,
        )
        for items in siblings_by_shape.values():
            fields = [
                [node for node in item.walk() if node in char_counts]
                for item in items
                if len(items) > 1
            ]
            if (
                fields
                and all(map(has_byline, fields))
                and prose_end < last_block_idx[fields[-1][-1]]
            ):
                comment_nodes.update(*fields)
    return comment_nodes


class SlotStats(NamedTuple):
    """Statistics for one slot across a site's distinct pages. ``constant`` holds the hashes of its template texts."""

    pages: int = 0
    comment_pages: int = 0
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0
    constant: Collection[int] = ()


def extract_article_blocks(page: Page, stats: Mapping[Node, SlotStats]) -> list[str]:
    """Return the text blocks of a page's article, given the slot statistics for each node."""
    varying_chars = {
        node: stats[node].varying_chars / max(1, stats[node].pages)
        for node, _, _ in page.blocks
    }
    link_lists = {
        node
        for node in varying_chars
        if stats[node].link_chars > _LINK_LIST_SHARE * stats[node].chars
    }
    comments = {
        node
        for node in varying_chars
        if stats[node].comment_pages > _COMMENT_VOTE_SHARE * stats[node].pages
    }
    blocks = drop_marked_blocks(page, HINTED, varying_chars).blocks
    blocks = [
        block
        for block in blocks
        if block.node.tag == "h1" or block.node not in link_lists
    ]
    blocks = [block for block in blocks if block.node not in comments] or blocks
    outline = _Outline(
        page.root, {node: varying_chars[node] + 1 for node, _, _ in blocks}
    )
    parts = outline.article(page.root)
    article_nodes = _find_reachable_nodes(
        [*parts, *outline.further_parts(page.root, parts)]
    )
    blocks = [block for block in blocks if block.node in article_nodes]
    content = [
        block
        for block in blocks
        if text_hash(block.text) not in stats[block.node].constant
    ]
    # If most of the article is constant, the pages are versions of one article, so that text is not boilerplate.
    # Check the article's core too, or a long notice next to a short article would be mistaken for content.
    if 2 * _size(content, article_nodes) < _size(blocks, article_nodes):
        core_nodes = _find_reachable_nodes(outline.article(page.root, with_lead=False))
        if 2 * _size(content, core_nodes) < _size(blocks, core_nodes):
            content = blocks
    return [block.text for block in content]


def _size(blocks: Sequence[Block], nodes: Collection[Node]) -> int:
    return sum(len(block.text) for block in blocks if block.node in nodes)


def drop_marked_blocks(
    page: Page, min_mark: int = FURNITURE, weights: Mapping[Node, float] | None = None
) -> Page:
    """Drop blocks inside elements with a boilerplate mark of at least ``min_mark``, unless their content overrides it.

    ``weights`` is the amount of varying text per node, and defaults to all of this page's non-link text. Any mark is
    overridden if the element contains the page's ``main``, or its headline and article. A hinted element or a form is
    also kept if it contains the page's only article. A hinted element is also kept if its heading and text vary and it
    is a section or has the same structure as its unmarked siblings.
    """
    marked = _find_reachable_nodes(
        node for node in page.root.walk() if node.mark >= min_mark
    )
    if _ARTICLE_INDICATOR_TAGS.isdisjoint(node.tag for node in marked):
        return Page(
            page.root, [block for block in page.blocks if block.node not in marked]
        )
    if weights is None:
        weights = Counter()
        for block in page.blocks:
            weights[block.node] += len(block.text) - block.link_chars
    outline = _Outline(page.root, weights)
    unmarked = _find_reachable_nodes(
        [page.root],
        lambda parent: (child for child in parent.children if not child.mark),
    )
    unmarked_tags = _Outline(
        page.root, {node: weights.get(node, 0) for node in unmarked}
    ).tags[page.root]

    def contains_article(node: Node) -> bool:
        tags = outline.tags[node]
        has_most_text = (
            "p" in tags and 2 * outline.weight[node] > outline.weight[page.root]
        )
        if "main" in tags or "h1" in tags and ("article" in tags or has_most_text):
            return True
        has_other_candidate = unmarked_tags & {
            "article",
            "h1" if "article" in tags else "p",
        }
        return (
            (node.mark == HINTED or node.tag == "form")
            and has_most_text
            and not has_other_candidate
        )

    def is_content_section(node: Node) -> bool:
        has_own_heading = any(
            first.tag in HEADINGS and outline.weight[first]
            for first in node.children[:1]
        )
        return node.mark == HINTED and has_own_heading and outline.body_weight[node] > 0

    def iter_retained_children(parent: Node) -> Iterator[Node]:
        def get_signature(node: Node) -> tuple:
            return node.tag, (
                node.children[0].tag
                if parent.tag == "article" and node.children
                else node.name
            )

        unmarked_signatures = {
            get_signature(child) for child in parent.children if not child.mark
        }
        for child in parent.children:
            is_section = (
                child.tag == "section" or get_signature(child) in unmarked_signatures
            )
            if (
                child.mark < min_mark
                or contains_article(child)
                or is_section
                and is_content_section(child)
            ):
                yield child

    retained_nodes = _find_reachable_nodes([page.root], iter_retained_children)
    return Page(
        page.root, [block for block in page.blocks if block.node in retained_nodes]
    )


def _find_reachable_nodes(
    roots: Iterable[Node],
    get_children: Callable[[Node], Iterable[Node]] = attrgetter("children"),
) -> set[Node]:
    visited, stack = set(), list(roots)
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += get_children(node)
    return visited


class _Outline:
    """Per-subtree statistics for a page: total text weight, weight excluding headings, and tags that contain text."""

    def __init__(self, root: Node, node_weights: Mapping[Node, float]):
        self.weight = {}
        self.body_weight = {}
        self.tags = {}
        for node in reversed(list(root.walk())):
            own_weight = node_weights.get(node, 0)
            self.weight[node] = own_weight + sum(
                self.weight[child] for child in node.children
            )
            body_weight = own_weight + sum(
                self.body_weight[child] for child in node.children
            )
            self.body_weight[node] = 0 if node.tag in HEADINGS else body_weight
            own_tag = {node.tag} if self.weight[node] > 1 else set()
            self.tags[node] = own_tag.union(
                *(self.tags[child] for child in node.children)
            )

    def article(self, node: Node, with_lead: bool = True) -> list[Node]:
        """Find the article's subtrees by descending towards the varying text until another step would split it."""
        leads = []
        while best := self._next_step(node):
            children = [child for child in node.children if self.weight[child]]
            is_section = best.name or best.tag in ("section", "article")
            sections = [
                child
                for child in children
                if child is best or is_section and child.label == best.label
            ]
            first, last = children.index(sections[0]), children.index(sections[-1])
            headline_indices = [
                idx for idx in range(first) if "h1" in self.tags[children[idx]]
            ]
            if with_lead and headline_indices and "h1" not in self.tags[best]:
                leads += children[headline_indices[-1] : first]
                leads += (child for child in children[last:] if child.tag in PROSE_TAGS)
            if first != last:
                return children[first : last + 1] + leads
            node = best
        return [node, *leads]

    def _next_step(self, node: Node) -> Node | None:
        """Return the child container to descend into (the first on ties), or None if the node itself is the article."""
        children = [child for child in node.children if self.weight[child]]
        min_weight = _SIZEABLE_SHARE * self.weight[node]
        prose_weight = sum(
            self.body_weight[child] for child in children if child.tag in PROSE_TAGS
        )
        containers = [child for child in children if child.tag not in PROSE_TAGS]
        if node.tag == "article" or not containers:
            return None

        def get_article_signals(child: Node) -> tuple[bool, bool, bool]:
            tags = self.tags[child]
            has_body = self.body_weight[child] >= min_weight
            return (
                "main" in tags,
                "h1" in tags and (has_body or "article" in tags),
                "article" in tags and has_body,
            )

        best = max(
            containers,
            key=lambda child: (get_article_signals(child), self.weight[child]),
        )
        return (
            best
            if prose_weight < min_weight or any(get_article_signals(best))
            else None
        )

    def further_parts(self, root: Node, parts: list[Node]) -> Iterator[Node]:
        """Yield the enclosing ``main`` and sibling sections, unless an ``article`` element already bounds the parts."""
        for part in parts:
            min_weight = _SIZEABLE_SHARE * self.weight[part]
            if any(
                node.tag == "article" and self.weight[node] >= min_weight
                for node in part.walk()
            ):
                return
        containers = set(parts)
        for node in reversed(list(root.walk())):
            child_containers = containers.intersection(node.children)
            if child_containers and node.tag == "main":
                yield node
            elif child_containers:
                containers.add(node)
                if any(
                    child.tag == "section" and "main" not in self.tags[child]
                    for child in child_containers
                ):
                    section_indices = [
                        idx
                        for idx, child in enumerate(node.children)
                        if child.tag == "section"
                    ]
                    nonempty_indices = [
                        idx
                        for idx in section_indices
                        if self.weight[node.children[idx]]
                    ]
                    yield from node.children[
                        nonempty_indices[0] : nonempty_indices[-1] + 1
                    ]
