"""Extract the main text of web pages by tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios").

Article content is concentrated in a few tag paths with long, punctuated text, while menus and notices are short,
unpunctuated or mostly links. For each page:

1. **Aggregate** text length, punctuation count and text node count per root-to-leaf tag path. Paths marked up as
   boilerplate, comment threads and link text are excluded.
2. **Smooth** these features over the path tree, so that headings, lists and short paragraphs inherit features from
   the surrounding prose.
3. **Fuse** the totals and the per-node ratios into one score.
4. **Threshold** the scores relative to the page's highest score, and keep the text nodes of the paths that pass.
"""

import re
from collections import Counter
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.html_paths import TagPath, TextNode, parse_page
from tallyhouse.llm.runtime import flat_map

THRESHOLD = 0.7

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_LAYOUT_TAGS = {"article", "center", "div", "main", "section"} | _BOILERPLATE_TAGS
_POST_TAGS = {"article", "div", "li"}
_TITLE_TAGS = {"caption", "dt", "figcaption", "h1", "h2", "h3", "h4", "summary", "th"}

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？؟،।]")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+[0-9]*|[A-Z]+|[0-9]+[a-z0-9]*")
_STATE_NAMES = re.compile(r"\b(?:has|with|no|is|tag|category)-\S+")

# Damping factors for features propagated into and out of a nested container.
_INWARD, _OUTWARD = 0.6, 0.25
# Weight of text outside the article or main element, if the page has one.
_OUTSIDE_WEIGHT = 0.25
# Score multiplier for headlines, which are often just outside the container of the article text.
_HEADLINE = 2
# A group of blocks above this link density is treated as a link list.
_MAX_LINK_DENSITY = 0.8
# Maximum length in characters of a label block, such as an author name and date. Longer blocks count as prose.
_LABEL_LENGTH = 50


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Whitespace within a block is collapsed, and blocks are joined with a single space in page order. Null, empty and
    boilerplate-only pages produce an empty string. Duplicate rows and null ids are passed through.
    """
    html_df = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    return flat_map(
        html_df,
        ["page_id", "url"],
        lambda html: [(extract_page_text(html, threshold),)],
        "text string",
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of the paths that score at least ``threshold`` times the page's highest score."""
    paths, nodes = parse_page(html)
    scores = score_paths(paths, [node for node in nodes if node.text.strip()])
    content_paths = {path for path, score in scores.items() if score >= threshold}
    content_nodes = (
        node for node in nodes if node.path in content_paths or node.text.isspace()
    )
    blocks = (
        "".join(node.text for node in block)
        for _, block in groupby(content_nodes, lambda node: node.block)
    )
    return " ".join(" ".join(blocks).split())


def score_paths(paths: list[TagPath], nodes: list[TextNode]) -> dict[TagPath, float]:
    """Return the fused score of each candidate path with text, normalized by the highest score."""
    roles = _assign_roles(paths, nodes)
    comment_paths = _find_comment_paths(paths, nodes, roles)
    nodes = [
        node
        for node in nodes
        if not roles[node.path].furniture and node.path not in comment_paths
    ]
    max_priority = max((roles[node.path].standing for node in nodes), default=0)

    features = {path: np.zeros(3) for path in paths}
    text_lengths, link_lengths = Counter(), Counter()
    for path, _, text in nodes:
        length = len(text.strip())
        text_lengths[roles[path].block] += length
        if roles[path].linked:
            link_lengths[roles[path].block] += length
        else:
            weight = 1 if roles[path].standing == max_priority else _OUTSIDE_WEIGHT
            features[path] += (
                weight * length,
                weight * len(_PUNCTUATION.findall(text)),
                weight,
            )

    smoothed = _smooth_features(paths, features, roles)
    link_lists = {
        block
        for block, length in text_lengths.items()
        if link_lengths[block] > _MAX_LINK_DENSITY * length
    }
    candidate_paths = {
        node.path for node in nodes if roles[node.path].block not in link_lists
    }
    fused = {path: _fuse_features(*smoothed[path]) for path in candidate_paths}
    best = max(fused.values(), default=0) or 1
    return {
        path: score / best * (_HEADLINE if roles[path].block.tag == "h1" else 1)
        for path, score in fused.items()
    }


class _Role(NamedTuple):
    """A path's markup role. ``standing`` is its content priority: 2 in ``article``, 1 elsewhere in ``main``, else 0."""

    block: TagPath
    linked: bool
    furniture: bool
    standing: int


def _assign_roles(paths: list[TagPath], nodes: list[TextNode]) -> dict[TagPath, _Role]:
    root, lengths = paths[0], Counter()
    for node in nodes:
        lengths[node.path] += len(node.text)
    for path in reversed(paths[1:]):
        lengths[path.parent] += lengths[path]
    # Text length of the longest main element or headline parent in each path's subtree.
    content_lengths = Counter()
    for path in reversed(paths[1:]):
        candidate_length = (
            lengths[path.parent]
            if path.tag == "h1"
            else lengths[path] if path.tag == "main" else 0
        )
        content_lengths[path.parent] = max(
            content_lengths[path.parent], content_lengths[path], candidate_length
        )

    roles = {root: _Role(root, False, False, 0)}
    for path in paths[1:]:
        parent_role = roles[path.parent]
        # An element that wraps the main content is not boilerplate, regardless of its tag or attributes.
        is_boilerplate = (
            _is_boilerplate(path.tag, path.names)
            and 2 * content_lengths[path] <= lengths[root]
        )
        roles[path] = _Role(
            parent_role.block if path.inline else path,
            parent_role.linked or path.tag == "a",
            parent_role.furniture or is_boilerplate,
            max(parent_role.standing, {"article": 2, "main": 1}.get(path.tag, 0)),
        )
    return roles


def _find_comment_paths(
    paths: list[TagPath], nodes: list[TextNode], roles: dict[TagPath, _Role]
) -> set[TagPath]:
    """Return the paths inside reader comments, detected by structure rather than by class or id.

    Comments are repeated posts that each start with a non-title label, in a container that follows prose and holds no
    other prose. Inside an article, such elements are treated as steps or quotes unless they are articles themselves.
    """
    repeated = (
        path
        for path in paths[1:]
        if path.tag in _POST_TAGS and path.elements > path.parent.elements
    )
    posts = {
        path for path in repeated if roles[path].standing < 2 or path.tag == "article"
    }
    containers = {paths[0]: paths[0]}
    post_by_path = {paths[0]: None}
    for path in paths[1:]:
        containers[path] = path if path.tag in _LAYOUT_TAGS else containers[path.parent]
        post_by_path[path] = post_by_path[path.parent] or (
            path if path in posts else None
        )
    lengths = Counter()
    for node in nodes:
        if not roles[node.path].furniture:
            lengths[roles[node.path].block] += len(node.text.strip())
    prose = Counter(
        {
            block: length
            for block, length in lengths.items()
            if length > _LABEL_LENGTH * block.elements
        }
    )

    bylines, follows_prose = {}, False
    for block in lengths:
        is_byline = (
            follows_prose and block not in prose and block.tag not in _TITLE_TAGS
        )
        bylines.setdefault(post_by_path[block], block if is_byline else None)
        follows_prose = follows_prose or block in prose
    for path in reversed(paths[1:]):
        prose[path.parent] += prose[path]
    bylined_posts = (
        post
        for post, byline in bylines.items()
        if post and byline and byline.elements == post.elements
    )
    comments = {
        post
        for post in bylined_posts
        if 0 < prose[post] == prose[containers[post.parent]]
    }
    return {path for path, post in post_by_path.items() if post in comments}


@lru_cache(maxsize=4096)
def _is_boilerplate(tag: str, names: str) -> bool:
    words = _NAME_WORDS.findall(_STATE_NAMES.sub("", names))
    return tag in _BOILERPLATE_TAGS or any(
        word.lower().rstrip("0123456789") in _BOILERPLATE_WORDS for word in words
    )


def _smooth_features(
    paths: list[TagPath],
    features: dict[TagPath, np.ndarray],
    roles: dict[TagPath, _Role],
) -> dict[TagPath, np.ndarray]:
    """Propagate features through the path tree bottom-up, then top-down, damping them at each container boundary."""

    def get_damping(path: TagPath) -> tuple[float, float]:
        is_boundary = path.tag in _LAYOUT_TAGS or (
            path.tag == "td" and bool(path.names)
        )
        parent_priority = roles[path.parent].standing
        if (
            not is_boundary
            or parent_priority == 2
            or (parent_priority == 1 and path.tag == "section")
        ):
            return 1, 1
        return _OUTWARD if path.parent is paths[0] else _INWARD, _OUTWARD

    subtotals = dict(features)
    for path in reversed(paths[1:]):
        subtotals[path.parent] = (
            subtotals[path.parent] + get_damping(path)[1] * subtotals[path]
        )
    smoothed = {paths[0]: subtotals[paths[0]]}
    for path in paths[1:]:
        inward, outward = get_damping(path)
        smoothed[path] = subtotals[path] + inward * np.maximum(
            smoothed[path.parent] - outward * subtotals[path], 0
        )
    return smoothed


def _fuse_features(length: float, punctuation: float, node_count: float) -> float:
    """Return the geometric mean of length, punctuation and their per-node ratios.

    Punctuation is smoothed so that unpunctuated text still gets a nonzero score.
    """
    if node_count <= 0:
        return 0
    smoothed_punctuation = punctuation + length / 200
    return (
        length
        * smoothed_punctuation
        * (length / node_count)
        * (smoothed_punctuation / node_count)
    ) ** 0.25
