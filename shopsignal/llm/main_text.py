"""Extract the main text of web pages using tag-path ratios, in a single pass with no shuffle.

An article's paragraphs share a tag path with a lot of text and punctuation under few parent elements.
These features are combined into a score per path. Scores are then smoothed over the path tree so that
an article's paragraphs boost its title, lists and quotes, and text is extracted from paths above a threshold.
See Wu et al., "Web news extraction via path ratios" (2013).
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tag_paths import (
    HEADINGS,
    PROSE_TAGS,
    Block,
    TagPath,
    extract_text_blocks,
)
from shopsignal.llm.texts import id_column, flat_map_rows, text_column

THRESHOLD = 0.55

# Sentence and clause punctuation in Latin and East Asian scripts.
_PUNCTUATION = ".,;:!?。、，；：！？"

_OWN_WEIGHT = 0.4
_MAX_LINK_DENSITY = 0.6
_WEAK_EDGE_WEIGHT = 0.7
_OUTSIDE_ARTICLE_WEIGHT = 0.1
_HEADLINE_DISTANCE_WEIGHTS = {"h1": 0.1, "h2": 0.5}
_BYLINE_CHARS = 40
_MIN_ARTICLE_BLOCKS = 3

_MAIN_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page, joining its article blocks with spaces in document order.

    `threshold` is the minimum path score, as a fraction of the page's highest score. The text is empty if `html`
    is null or contains only boilerplate such as menus and scripts. Malformed HTML is parsed on a best-effort basis.
    """

    def extract_row(page_id: int | None, url: str | None, html: str) -> list[tuple]:
        return [(page_id, url, main_text(html, threshold))]

    input_df = pages.select(
        id_column("page_id"), F.make_valid_utf8("url").alias("url"), text_column("html")
    )
    return flat_map_rows(input_df, extract_row, _MAIN_TEXT_SCHEMA, "html")


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    root, blocks = extract_text_blocks(html)
    totals = defaultdict(_PathTotals)
    for block in blocks:
        totals[block.path].add(block)
    content = {
        path: stats
        for path, stats in totals.items()
        if path.holds_headline or not stats.is_mostly_links()
    }
    wrapper = _find_page_wrapper(content)
    if not (
        content := {
            path: stats for path, stats in content.items() if path.frame is wrapper
        }
    ):
        return ""
    tree = _PathTree(root.top_down(), content)
    if comment_paths := tree.threads():
        tree = _PathTree(
            root.top_down(),
            {
                path: stats
                for path, stats in content.items()
                if path not in comment_paths
            },
        )
    scores = tree.smoothed(tree.fused())
    return " ".join(
        block.text for block in blocks if scores.get(block.path, 0) >= threshold
    )


@dataclass
class _PathTotals:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    parents: set[int] = field(default_factory=set)

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.marks += sum(map(block.text.count, _PUNCTUATION))
        self.parents.add(block.parent_no)

    def is_mostly_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * self.chars

    def strength(self) -> float:
        """Score text length and punctuation, each as the geometric mean of its total and its per-parent average.

        This penalises comments and teasers, which spread their text over many parents. Punctuation has a lower
        weight because some articles have none.
        """
        text_length = 1 + self.chars - self.link_chars
        punctuation_count = 1 + self.marks
        parent_factor = 1 / math.sqrt(len(self.parents))
        return (
            text_length * parent_factor * math.sqrt(punctuation_count * parent_factor)
        )


def _find_page_wrapper(totals: dict[TagPath, _PathTotals]) -> TagPath | None:
    """Return the form or layout element that wraps the headline and most of the text. Most pages have none."""
    chars = Counter()
    for path, stats in totals.items():
        chars[path.frame] += 0 if path.tag in HEADINGS else stats.chars
    candidates = (
        frame
        for frame in chars
        if frame and frame.holds_headline and 2 * chars[frame] > chars.total()
    )
    return next(
        (frame for frame in candidates if frame.tag in ("form", "div", "article")), None
    )


class _PathTree:
    """Scores the tag paths that contain text. `paths` must list all paths, with parents before their children."""

    def __init__(self, paths: list[TagPath], totals: dict[TagPath, _PathTotals]):
        self._paths, self._totals = paths, totals
        self._blocks_below = Counter(
            {path: stats.blocks for path, stats in totals.items()}
        )
        for path in reversed(paths):
            self._blocks_below[path.parent] += self._blocks_below[path]
        self._around = [path for path in paths if path.holds_headline]
        self._home = next(
            (path for path in reversed(self._around) if self._blocks_below[path] > 1),
            paths[0],
        )
        self._near = set(self._home.top_down())

    def threads(self) -> set[TagPath]:
        """Return the paths of reader comments and their heading, or an empty set if too little article would remain."""
        posts = {
            path.parent
            for path, stats in self._totals.items()
            if self._is_in_posts(path, len(stats.parents))
        }
        if not posts:
            return posts
        sections = (
            post.parent
            for post in posts
            if self._blocks_below[post.parent] <= self._blocks_below[post] + 1
        )
        comment_paths = posts | {path for path in sections if not path.holds_headline}
        for path in self._paths:
            if path.parent in comment_paths:
                comment_paths.add(path)
        remaining_blocks = sum(
            self._totals[path].blocks
            for path in (self._near - comment_paths) & self._totals.keys()
        )
        return comment_paths if remaining_blocks >= _MIN_ARTICLE_BLOCKS else set()

    def _is_in_posts(self, path: TagPath, parent_count: int) -> bool:
        """Check for comment paragraphs: those in nested articles, or outside the article with a byline per post."""
        if path.tag != "p" or parent_count < 2:
            return False
        post = path.parent
        if post in self._near:
            return post.tag == self._home.tag == "article"
        others = (
            other
            for other in (post, *post.children.values())
            if other is not path and other.tag not in HEADINGS
        )
        totals = filter(None, map(self._totals.get, others))
        return any(
            stats.blocks >= parent_count and stats.chars <= _BYLINE_CHARS * stats.blocks
            for stats in totals
        )

    def fused(self) -> dict[TagPath, float]:
        """Return path scores normalised by the maximum, favouring paths in article markup or near the headline."""
        near_headline = self._near
        penalty = (
            _HEADLINE_DISTANCE_WEIGHTS[self._around[-1].tag] if self._around else 1
        )
        scores = {
            path: stats.strength()
            * (1 if path.in_article else _OUTSIDE_ARTICLE_WEIGHT)
            * (1 if path in near_headline else penalty)
            for path, stats in self._totals.items()
        }
        max_score = max(scores.values())
        return {path: score / max_score for path, score in scores.items()}

    def smoothed(self, scores: dict[TagPath, float]) -> dict[TagPath, float]:
        """Blend each path's score with the highest container score among its ancestors."""
        container_scores = self._held(scores)
        ancestor_max = {None: 0.0}
        child_max = {}
        for path in self._paths:
            ancestor_max[path] = max(container_scores[path], ancestor_max[path.parent])
            child_max[path] = max(
                (container_scores[child] for child in path.children.values()),
                default=0.0,
            )

        def get_context_score(path: TagPath) -> float:
            if path.tag == "h1" and path.holds_headline:
                return 1.0
            if path.tag in HEADINGS and path.parent.parent:
                # A heading is often a sibling of the element that contains the paragraphs.
                return max(ancestor_max[path], child_max[path.parent])
            return ancestor_max[path] * (
                1 if path.tag in PROSE_TAGS else _WEAK_EDGE_WEIGHT
            )

        return {
            path: score + (1 - _OWN_WEIGHT) * max(0, get_context_score(path) - score)
            for path, score in scores.items()
        }

    def _held(self, scores: dict[TagPath, float]) -> dict[TagPath, float]:
        """Return the highest score in each paragraph container and article, skipping single-block wrappers."""
        container_scores = defaultdict(float)
        containers = {}
        articles = {}
        for path in self._paths:
            is_wrapper = (
                self._blocks_below[path] == 1 and path.parent and path.parent.parent
            )
            containers[path] = containers[path.parent] if is_wrapper else path
            articles[path] = (
                path if path.tag in ("article", "main") else articles.get(path.parent)
            )
        for path, score in scores.items():
            container = (
                containers[path.parent] if path.parent and not path.children else path
            )
            for target in (container, articles[path] or container):
                container_scores[target] = max(container_scores[target], score)
        return container_scores
