"""Main content extraction from HTML using tag path ratios (based on Wu et al., 2013 and 2016).

An article's paragraphs share a tag path, which holds long, well-punctuated text under few parent
elements. Menus and teasers have little punctuation, and comments are spread over many containers.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from wardcast.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    Label,
    extract_text_blocks,
)
from wardcast.llm.workers import apply_text_kernel

# A block is content if its smoothed score is at least this fraction of the best path's score.
THRESHOLD = 0.5

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
# Score multiplier, applied once if the markup labels a path as content and again if the path directly
# follows the headline. The headline boost decays over about _MAX_HEADLINE_DISTANCE characters.
_BOOST = 4.0
_MAX_HEADLINE_DISTANCE = 300
# Per-block decay factor for propagating a paragraph's score back to a heading.
_HEADING_DECAY = 0.8


def extract_main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract the article text from the full page, one block per line, in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A page that is null, empty, or only links and boilerplate yields an empty string. Paths with
    tied scores are all kept.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return apply_text_kernel(html, extract_batch, "string")


def extract_article(html: str, threshold: float = THRESHOLD) -> str:
    blocks = [
        block
        for block in extract_text_blocks(html)
        if _is_content_candidate(block.element)
    ]
    scores = _smooth_scores(blocks, _score_paths(blocks))
    return "\n".join(
        block.text for block, score in zip(blocks, scores) if score >= threshold
    )


def _is_content_candidate(element: Element) -> bool:
    if element.label == Label.HEADER:
        return element.in_named_content and element.tag in HEADING_TAGS
    return element.label == Label.NONE


@dataclass(slots=True)
class _PathStats:
    prior: float
    chars: int = 0
    plain_chars: int = 0
    punctuation: int = 0
    chars_by_parent: Counter[Element] = field(default_factory=Counter)

    @property
    def plain_share(self) -> float:
        return self.plain_chars / self.chars

    def fused(self) -> float:
        """Score the path by the geometric mean of its text and punctuation per parent and per record.

        A record is a parent that also contains other text, such as a comment's author and date.
        """
        n_records = sum(
            parent.chars > chars for parent, chars in self.chars_by_parent.items()
        )
        denominator = len(self.chars_by_parent) * max(n_records, 1)
        numerator = self.plain_chars * (1 + self.punctuation)
        return self.prior * self.plain_share * math.sqrt(numerator / denominator)


def _score_paths(blocks: list[Block]) -> dict[int, tuple[float, float]]:
    """Return each path's fused score relative to the best path, and its fraction of non-link text."""
    path_stats: dict[int, _PathStats] = {}
    headline_distance = math.inf
    for block in blocks:
        element = block.element
        if element.path not in path_stats:
            prior = 1 + (_BOOST - 1) * math.exp(
                -headline_distance / _MAX_HEADLINE_DISTANCE
            )
            path_stats[element.path] = _PathStats(
                prior * (_BOOST if element.in_named_content else 1)
            )
        stats = path_stats[element.path]
        stats.chars += len(block.text)
        stats.plain_chars += block.plain_chars
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
        stats.chars_by_parent[element.parent or element] += len(block.text)
        headline_distance = (
            0 if element.tag == "h1" else headline_distance + block.plain_chars
        )
    max_score = max((stats.fused() for stats in path_stats.values()), default=0) or 1
    return {
        path: (stats.fused() / max_score, stats.plain_share)
        for path, stats in path_stats.items()
    }


def _smooth_scores(
    blocks: list[Block], path_scores: dict[int, tuple[float, float]]
) -> list[float]:
    """Propagate scores from surrounding paths to short article blocks, excluding links.

    Lists, quotes and subheadings inherit the highest score in their container. Prose in a nested
    container inherits from the outer container if that has text both before and after it. A
    headline inherits the score of the blocks shortly after it.
    """
    max_scores = defaultdict(float)
    first_index = {}
    last_index = {}
    container_counts = Counter(
        element.path for element in {block.element.container for block in blocks}
    )
    for index, block in enumerate(blocks):
        element = block.element
        # Containers used as paragraphs also contribute their score to the enclosing container.
        inner = element.parent if container_counts[element.path] > 1 else element
        for container in (element.container, inner.container):
            max_scores[container] = max(
                max_scores[container], path_scores[element.path][0]
            )
            first_index.setdefault(container, index)
            last_index[container] = index

    scores, lookahead_score = [], 0.0
    for index, block in reversed(list(enumerate(blocks))):
        element, container = block.element, block.element.container
        path_score, plain_share = path_scores[element.path]
        inherited_score = max_scores[container]
        outer = container.parent and container.parent.container
        is_prose = element is not container or element.tag == "td"
        if (
            is_prose
            and outer in first_index
            and first_index[outer] < index < last_index[outer]
        ):
            inherited_score = max(inherited_score, max_scores[outer])
        inherited_score *= plain_share
        if element.tag == "h1" and (element.in_named_content or plain_share):
            inherited_score = max(inherited_score, lookahead_score)
        elif element.tag in HEADING_TAGS and scores and index == last_index[container]:
            inherited_score = max(inherited_score, scores[-1] * plain_share)
        scores.append(max(path_score, inherited_score))
        lookahead_score = (
            0.0
            if element.tag == "h1"
            else max(scores[-1], lookahead_score * _HEADING_DECAY)
        )
    return scores[::-1]
