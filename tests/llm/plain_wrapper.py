"""In-memory, pure-Python reference implementation of wrapper induction for the pages of a single host."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from tickertone.llm import wrappers
from tickertone.llm.page_tree import HINTED, parse_page
from tickertone.llm.wrappers import TextOccurrence, SlotStats, text_hash


def reference_extract_texts(html_pages: Iterable[str]) -> list[str]:
    pages = [wrappers.drop_marked_blocks(parse_page(html)) for html in html_pages]
    shapes = [wrappers.serialize_shape(page.root) for page in pages]
    contents = [
        tuple(block.text for block in wrappers.drop_marked_blocks(page, HINTED).blocks)
        for page in pages
    ]
    slots = _assign_slots(Counter(shape for shape, _ in set(zip(shapes, contents))))

    pages_by_content = defaultdict(list)
    occurrences_by_slot = defaultdict(list)
    for page, shape, content in zip(pages, shapes, contents):
        pages_by_content[content].append(
            (text_hash(shape), wrappers.extract_text_occurrences(page), shape)
        )
    for _, occurrences, shape in map(min, pages_by_content.values()):
        for occurrence in occurrences:
            occurrences_by_slot[slots[shape][occurrence.node_no]].append(occurrence)
    stats = defaultdict(
        SlotStats,
        {
            slot: _aggregate_slot_stats(group)
            for slot, group in occurrences_by_slot.items()
        },
    )
    return [
        "\n".join(
            wrappers.extract_article_blocks(
                page,
                {
                    node: stats[slot]
                    for node, slot in zip(page.root.walk(), slots[shape])
                },
            )
        )
        for page, shape in zip(pages, shapes)
    ]


def _assign_slots(page_counts: Counter) -> dict[str, list[int]]:
    names = {
        shape: {node.name for node in wrappers.parse_shape(shape).walk()}
        for shape in page_counts
    }
    doc_freq = Counter(
        name for shape in page_counts.elements() for name in names[shape]
    )
    trees = {
        shape: wrappers.parse_shape(
            shape, {name for name in names[shape] if doc_freq[name] == 1}
        )
        for shape in names
    }

    def typicality_key(shape: str) -> tuple[int, ...]:
        return (
            sum(2 * doc_freq[name] - page_counts.total() for name in names[shape]),
            page_counts[shape],
            text_hash(shape),
        )

    alignments = dict.fromkeys(sorted(page_counts, key=typicality_key), (None, 0))
    for _ in ("by host", "by layout"):
        templates = {
            layout: (trees[shape], slots)
            for shape, (slots, layout) in alignments.items()
        }
        alignments = {
            shape: wrappers.align_tree(trees[shape], *templates[layout])
            for shape, (_, layout) in alignments.items()
        }
    return {shape: slots for shape, (slots, _) in alignments.items()}


def _aggregate_slot_stats(occurrences: Sequence[TextOccurrence]) -> SlotStats:
    _, hashes, *metrics = zip(*occurrences)
    totals = list(map(sum, metrics))
    min_count = max(wrappers.MIN_SUPPORT, wrappers.CONSTANT_SHARE * totals[0])
    constant_hashes = {
        hash_value
        for hash_value, count in Counter(hashes).items()
        if count >= min_count
    }
    varying_chars = sum(
        occ.chars - occ.link_chars
        for occ in occurrences
        if occ.text_hash not in constant_hashes
    )
    return SlotStats(*totals, varying_chars, constant_hashes)
