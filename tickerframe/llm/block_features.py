"""Features of HTML leaf blocks for main-content extraction, based on ancestors, text and position in the page."""

from bisect import bisect_right
from collections import Counter

from tickerframe.llm.html_blocks import HINT_KEYWORDS, Block, Element

_ANCESTORS = (
    *"article main section nav header footer aside form button li table blockquote pre figure p h1".split(),
    "nested article",
    ".hidden",
    *(f".{hint}" for hint in HINT_KEYWORDS),
)
_BOILERPLATE_MARKERS = frozenset(
    [
        "nav",
        "menu",
        "footer",
        "aside",
        "form",
        "button",
        "label",
        "dialog",
        "nested article",
        ".hidden",
    ]
    + [f".{hint}" for hint in HINT_KEYWORDS if hint not in ("content", "header")]
)
_HEADER_MARKERS = frozenset(["header", ".header"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_WORD_STEPS = (2, 4, 8, 16, 32)
_LINK_STEPS = (0.01, 0.4, 0.8)

FEATURES = (
    "same parent as the last block",
    "any block",
    *_ANCESTORS,
    *(f"words {bucket}" for bucket in range(len(_WORD_STEPS) + 1)),
    *(f"links {bucket}" for bucket in range(len(_LINK_STEPS) + 1)),
    "ends a sentence",
    "copyright sign",
    "heading",
    "in furniture",
    "in a header",
    "heading of an article",
    "nearest hint is content",
    "outside the page's article",
    "outside the page's main",
    "outside the page's .content",
    "in the fullest element",
    "before the headline",
    "beside the headline",
    "away from the headline",
    "alone in its element",
)
_FEATURE_BITS = {name: 1 << i for i, name in enumerate(FEATURES)}


def extract_block_features(blocks: list[Block]) -> list[int]:
    """Return a bitmask for each block of a page, with one bit per entry of ``FEATURES``."""
    # Ignore boilerplate markers shared by every block, such as a form that wraps the page: they carry no signal.
    page_markers = (
        _BOILERPLATE_MARKERS.intersection(*(block.element.marks for block in blocks))
        if len(blocks) > 4
        else frozenset()
    )
    block_markers = [block.element.marks - page_markers for block in blocks]
    is_candidate = [
        markers.isdisjoint(_BOILERPLATE_MARKERS) and markers.isdisjoint(_HEADER_MARKERS)
        for markers in block_markers
    ]
    candidate_markers = frozenset().union(
        *(
            markers
            for markers, keep in zip(block_markers, is_candidate, strict=True)
            if keep
        )
    )
    text_lengths = _count_child_text(
        [block for block, keep in zip(blocks, is_candidate, strict=True) if keep]
    )
    largest_element = max(text_lengths, key=text_lengths.get, default=None)

    def score_headline(i: int) -> tuple[bool, bool, float]:
        """Rank a heading by sibling text, which site names lack, and by level, since widget titles use lower levels."""
        parent_text_length = text_lengths[blocks[i].element.parent]
        return (
            parent_text_length > len(blocks[i].text),
            "h1" in block_markers[i],
            parent_text_length,
        )

    heading_indices = (
        i
        for i, markers in enumerate(block_markers)
        if is_candidate[i] and not markers.isdisjoint(["h1", "h2"])
    )
    headline_index = max(heading_indices, key=score_headline, default=None)
    headline_parent = (
        None if headline_index is None else blocks[headline_index].element.parent
    )
    blocks_per_parent = Counter(block.element.parent for block in blocks)
    ancestor_bits = {
        markers: _encode_ancestor_bits(markers, candidate_markers)
        for markers in set(block_markers)
    }

    features = []
    for i, (text, link_density, element) in enumerate(blocks):
        text_bits = (
            _FEATURE_BITS["words 0"] << bisect_right(_WORD_STEPS, text.count(" ") + 1)
            | _FEATURE_BITS["links 0"] << bisect_right(_LINK_STEPS, link_density)
            | _FEATURE_BITS["ends a sentence"] * (text[-1] in '.!?"”。')
            | _FEATURE_BITS["copyright sign"] * ("©" in text)
        )
        follows_sibling = (
            i > 0
            and is_candidate[i - 1]
            and blocks[i - 1].element.parent is element.parent
        )
        position_bits = (
            _FEATURE_BITS["same parent as the last block"] * follows_sibling
            | _FEATURE_BITS["nearest hint is content"] * (element.hints == {".content"})
            | _FEATURE_BITS["in the fullest element"]
            * _contains_block(largest_element, i)
            | _FEATURE_BITS["before the headline"] * (i < (headline_index or 0))
            | _FEATURE_BITS["beside the headline"] * _contains_block(headline_parent, i)
            | _FEATURE_BITS["away from the headline"]
            * (headline_index is not None and not _contains_block(headline_parent, i))
            | _FEATURE_BITS["alone in its element"]
            * (blocks_per_parent[element.parent] == 1)
        )
        # Only content candidates get position features: an ad is no more likely to be content for appearing mid-article.
        features.append(
            ancestor_bits[block_markers[i]]
            | text_bits
            | position_bits * is_candidate[i]
        )
    return features


def _encode_ancestor_bits(
    markers: frozenset[str], candidate_markers: frozenset[str]
) -> int:
    names = ["any block", *markers.intersection(_ANCESTORS)]
    names += [
        f"outside the page's {marker}"
        for marker in (candidate_markers & {"article", "main", ".content"}) - markers
    ]
    for name, marker_group in (
        ("in furniture", _BOILERPLATE_MARKERS),
        ("in a header", _HEADER_MARKERS),
        ("heading", _HEADING_TAGS),
    ):
        if not markers.isdisjoint(marker_group):
            names.append(name)
    if "heading" in names and "article" in markers and "in furniture" not in names:
        names.append("heading of an article")
    return sum(_FEATURE_BITS[name] for name in names)


def _count_child_text(blocks: list[Block]) -> Counter[Element]:
    """Sum the length of non-link text in the children of each element."""
    text_lengths = Counter()
    for text, link_density, element in blocks:
        text_lengths[element.parent or element] += len(text) * (1 - link_density)
    return text_lengths


def _contains_block(element: Element | None, block_index: int) -> bool:
    return element is not None and element.opened <= block_index < element.closed
