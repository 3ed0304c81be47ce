"""Extract the main content of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's blocks share a few tag paths, and those paths contain long, punctuated text. Text length and punctuation
counts are aggregated per path, smoothed so that headings and lists inherit the scores of nearby prose, combined into
one score and compared with a threshold. Paths marked up as boilerplate, such as menus and adverts, are excluded.
"""

import math
import re
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame

from strikebook.llm.batches import with_batch_columns, make_rowwise_kernel, encode_utf8
from strikebook.llm.html_blocks import HEADING_TAGS, TextBlock, TagPath, parse_page

# Sentence and clause punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?،؟।。、，；：！？]")
# Decay factor for ratios outside a marked-up article, or propagated through the top level of the page.
_DECAY = 0.15
_LINK_DENSITY_THRESHOLD = 0.6


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the main content of each page's full `html` into `text`, overwriting any existing column of that name.

    A block is kept if its path scores at least `threshold` times the page's highest path score, so all ties are kept.
    Character references are decoded, whitespace in a block is collapsed, and blocks are separated by a blank line.
    A page that is null, empty or has no article yields an empty string. Rows are processed independently, so
    duplicates are preserved and no shuffle is needed.
    """
    return with_batch_columns(
        pages,
        make_rowwise_kernel(partial(_extract_page_text, threshold)),
        "text string",
        encode_utf8("html"),
    )


def _extract_page_text(threshold: float, html: bytes) -> tuple[str]:
    paths, blocks = parse_page(html.decode("utf-8-sig", errors="replace"))
    boilerplate_paths = _find_boilerplate_paths(paths)
    blocks = [block for block in blocks if block.path not in boilerplate_paths]
    scores = _score_paths(paths, blocks)
    min_score = threshold * max(scores.values(), default=0)
    return (
        "\n\n".join(
            block.text for block in blocks if scores.get(block.path, -1) >= min_score
        ),
    )


def _find_boilerplate_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths marked as boilerplate and their descendants. Markers on article wrappers are ignored."""
    h1_ancestors = set()
    wrappers = set()
    boilerplate_paths = set()
    for path in reversed(paths):
        if path.tag == "h1" or path in h1_ancestors:
            h1_ancestors.add(path.parent)
        if (
            path.tag == "main"
            or path in wrappers
            or (path in h1_ancestors and path.tag in ("article", "form"))
        ):
            wrappers.update((path, path.parent))
    for path in paths:
        if path.parent in boilerplate_paths or (
            path.is_furniture and path not in wrappers
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _score_paths(paths: list[TagPath], blocks: list[TextBlock]) -> dict[TagPath, float]:
    """Compute a combined length and punctuation score for each path, excluding link lists."""
    block_counts = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    punctuation_counts = Counter()
    for path, text, link_length in blocks:
        block_counts[path] += 1
        text_lengths[path] += len(text)
        link_lengths[path] += link_length
        punctuation_counts[path] += len(_PUNCTUATION_PATTERN.findall(text))
    prose_paths = [
        path
        for path in block_counts
        if link_lengths[path] < _LINK_DENSITY_THRESHOLD * text_lengths[path]
    ]
    max_priority = max((path.standing for path in prose_paths), default=0)

    # Dividing by the square root of the block count gives equal weight to a path's total and its per-block average.
    weights = {
        path: _DECAY ** (max_priority - path.standing) / math.sqrt(block_counts[path])
        for path in prose_paths
    }
    length_scores = _smooth_ratios(
        paths,
        {
            path: (text_lengths[path] - link_lengths[path]) * weights[path]
            for path in prose_paths
        },
        max_priority,
    )
    punctuation_scores = _smooth_ratios(
        paths,
        {path: (punctuation_counts[path] + 1) * weights[path] for path in prose_paths},
        max_priority,
    )
    article_text_paths = [
        path
        for path in block_counts
        if path.standing and (path.tag == "p" or path.tag in HEADING_TAGS)
    ]
    return {
        path: math.sqrt(length_scores[path] * punctuation_scores[path])
        for path in (*prose_paths, *article_text_paths)
    }


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float], max_priority: int
) -> dict[TagPath, float]:
    """Assign each path the highest ratio propagated to its region through the path tree.

    A ratio propagates to ancestor and descendant regions. It propagates between sibling regions only within
    an element that has the page's highest content priority, `max_priority`.
    """
    body, *regions = (path for path in paths if path.region is path)
    top_down = dict.fromkeys((body, *regions), 0.0)
    for path, ratio in ratios.items():
        top_down[path.region] = max(top_down[path.region], ratio)
    bottom_up = dict(top_down)
    for region in reversed(regions):
        parent = region.parent.region
        bottom_up[parent] = max(
            bottom_up[parent], bottom_up[region] * (_DECAY if parent is body else 1)
        )
    for region in regions:
        parent = region.parent.region
        inherited_ratio = max(
            top_down[parent],
            bottom_up[parent] if parent.standing >= max(max_priority, 1) else 0,
        )
        top_down[region] = max(
            top_down[region], inherited_ratio * (_DECAY if parent is body else 1)
        )
    return {path: max(top_down[path.region], bottom_up[path.region]) for path in paths}
