"""Extract the main text of web pages by scoring tag paths on text length and punctuation.

An article's paragraphs share a path from the root, and are long and full of punctuation; menus and
notices are not. See Wu et al., "Web News Extraction via Path Ratios" (2013), and "Web News
Extraction via Tag Path Feature Fusion Using DS Theory" (2016).
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ordermart.llm.batches import make_scalar_udf, sanitize_utf8
from ordermart.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADINGS,
    MAIN_TAGS,
    TEXT_TAGS,
    TagPath,
    parse_blocks,
)

PUNCTUATION = ".,;:!?。、，；：！？"
# Fraction of a path's feature values that smoothing propagates across one layout boundary.
DAMPING = 0.5
# Weight of paths outside the main content, on pages that mark it explicitly.
OUTSIDE_MAIN_WEIGHT = 0.1
# A path near the title counts as body text if it reaches this fraction of the top score.
# When such a path exists, distant paths are down-weighted.
NEAR_TITLE_THRESHOLD = 0.15
FAR_FROM_TITLE_WEIGHT = 0.1


def with_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add a `text` column with the main content of each page's full `html`, one line per block.

    Character references are decoded, and whitespace in a block, including `<br>`, is collapsed to
    one space. All paths scoring at least `threshold` times the page's top score are kept.

    Null, empty or boilerplate-only pages produce an empty string. Rows are processed independently,
    so duplicates are preserved and empty input returns no rows. An existing `text` column is
    overwritten.
    """
    extract_udf = make_scalar_udf(
        partial(extract_main_text, threshold=threshold), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_utf8("html")))


def extract_main_text(html: str, threshold: float = 0.4) -> str:
    paths, blocks = parse_blocks(html)
    totals = [[0, 0, 0] for _ in paths]
    for path, text in blocks:
        path_totals = totals[path]
        path_totals[0] += 1
        path_totals[1] += len(text)
        path_totals[2] += sum(map(text.count, PUNCTUATION))
    n_blocks, lengths, n_punctuation = np.array(totals, float).T

    eligible = (
        (n_blocks > 0) & ~_is_menu(paths, lengths) & ~_in_boilerplate(paths, lengths)
    )
    weights = eligible.astype(float)
    in_main = np.array([path.in_main for path in paths])
    if (eligible & in_main).any():
        weights[~in_main] *= OUTSIDE_MAIN_WEIGHT

    sums = np.column_stack([lengths, n_punctuation + 1]) * weights[:, None]
    features = np.hstack([sums, sums / np.maximum(n_blocks, 1)[:, None]])
    is_title = eligible & [path.tag == "h1" for path in paths]
    scores = _geometric_mean(
        _smooth_features(paths, _weight_by_title_proximity(paths, is_title, features))
    )
    selected = (eligible & (scores >= threshold * scores.max())).tolist()
    return "\n".join(block.text for block in blocks if selected[block.path])


def _geometric_mean(features: np.ndarray) -> np.ndarray:
    return features.prod(axis=1) ** (1 / features.shape[1])


def _weight_by_title_proximity(
    paths: list[TagPath], is_title: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """If body text is near the title, copy its features to the title and down-weight far paths."""
    scores = _geometric_mean(features)
    proximity = _smooth_features(paths, is_title[:, None].astype(float))[:, 0]
    is_body = ~is_title & (scores >= NEAR_TITLE_THRESHOLD * scores.max())
    if (max_proximity := proximity[is_body].max(initial=0)) >= DAMPING**2:
        features[is_title] = features[is_body & (proximity == max_proximity)].max(
            axis=0
        )
        features[proximity < DAMPING * max_proximity] *= FAR_FROM_TITLE_WEIGHT
    return features


def _is_menu(paths: list[TagPath], lengths: np.ndarray) -> np.ndarray:
    """Flag link paths with more text than their parent, unless it is a paragraph or heading."""
    prose_tags = HEADINGS | {"p"}
    return np.array(
        [
            path.tag == "a"
            and paths[path.parent].tag not in prose_tags
            and length > lengths[path.parent]
            for path, length in zip(paths, lengths)
        ]
    )


def _in_boilerplate(paths: list[TagPath], lengths: np.ndarray) -> np.ndarray:
    """Flag paths inside a menu, header, footer, sidebar, notice, ad, form or comment.

    An element containing the title and most of the page's text is treated as a page wrapper,
    regardless of its class, id or role.
    """
    subtree_lengths = lengths.tolist()
    has_title = [path.tag in ("h1", "main") for path in paths]
    has_main = [path.tag in MAIN_TAGS for path in paths]
    for i in range(len(paths) - 1, 0, -1):
        parent = paths[i].parent
        subtree_lengths[parent] += subtree_lengths[i]
        has_title[parent] |= has_title[i]
        has_main[parent] |= has_main[i]
    is_boilerplate = [False] * len(paths)
    for i, path in enumerate(paths):
        may_wrap = has_main[i] or path.tag == "form" or path.tag not in BOILERPLATE_TAGS
        is_wrapper = (
            may_wrap and has_title[i] and subtree_lengths[i] > subtree_lengths[0] / 2
        )
        is_boilerplate[i] = is_boilerplate[path.parent] or (
            path.furniture and not is_wrapper
        )
    return np.array(is_boilerplate)


def _smooth_features(paths: list[TagPath], features: np.ndarray) -> np.ndarray:
    """Propagate maximum feature values between neighboring paths, damped at each boundary.

    This lets headings, lists and short lines inherit the scores of adjacent paragraphs.
    """
    decay = [DAMPING ** _boundary_strength(path, paths[path.parent]) for path in paths]
    for i in range(len(paths) - 1, 0, -1):
        parent_features = features[paths[i].parent]
        np.maximum(parent_features, decay[i] * features[i], out=parent_features)
    for i, path in enumerate(paths):
        np.maximum(features[i], decay[i] * features[path.parent], out=features[i])
    return features


def _boundary_strength(path: TagPath, parent: TagPath) -> int:
    """Return how strongly an element is separated from its parent, as a damping exponent."""
    if path.tag in MAIN_TAGS:
        return 3
    if path.tag in TEXT_TAGS or parent.in_main:
        return 0
    return 2 if path.parent == 0 else 1
