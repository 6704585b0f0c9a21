"""Extract the main text of web pages using tag path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013). Article text is
concentrated in long, well-punctuated blocks on a few tag paths, whereas boilerplate (menus,
teasers, notices) consists of short blocks spread over many paths.

1. For each root-to-leaf path, compute the total text length and punctuation count outside links,
   and the per-block average of each.
2. Fuse the four features into one score, their geometric mean. Penalize paths outside the page
   title's container, which distinguishes a short article from long unlabeled comments.
3. Smooth the scores over the path tree. Each container takes the maximum score of its descendants
   and propagates it back down, so headings, lists and short paragraphs are kept with the
   surrounding prose. Scores decay at each container on the way up, except within an article.
4. Keep the blocks whose paths score close to the page's maximum and are not mostly links.

Paths that the markup labels as non-content, such as navigation or reader comments, are not scored.
Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.llm.columns import expand_struct
from gateline.llm.markup import TextBlock, TagPath, parse_blocks

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
# Elements that contain body text. All others are treated as layout containers.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_PAGE_TAGS = ("", "html", "body")
# Score multipliers: decay per container level, and penalty for paths outside the title's container.
_FADE, _OFF_TITLE = 0.25, 0.125
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the HTML is null or empty, or the page has no article. Malformed markup is parsed on a
    best-effort basis in linear time. Duplicate rows get the same result, and empty input produces
    empty output. An existing ``text`` column is replaced and all others pass through.

    Args:
        threshold: Minimum path score (inclusive), as a fraction of the page's highest score.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            (parse_main_text(page.as_py() or "", threshold) for page in html_pages),
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf(html))


def extract_all_text(
    pages: DataFrame, threshold: float = 0.6, *, html: str = "html"
) -> DataFrame:
    """Add ``text`` (see ``extract_main_text``) and ``surroundings``, parsing each page once.

    ``surroundings`` contains the distinct visible lines outside the article, such as menus, ads
    and footers. Hidden elements are excluded from both columns.
    """

    @F.arrow_udf("struct<text: string, surroundings: string>")
    def all_text_udf(html_pages: pa.Array) -> pa.Array:
        result_type = pa.struct({"text": pa.string(), "surroundings": pa.string()})
        return pa.array(
            (parse_all_text(page.as_py() or "", threshold) for page in html_pages),
            result_type,
        )

    return expand_struct(pages, all_text_udf(html))


def parse_main_text(page: str, threshold: float = 0.6) -> str:
    """Return the article text of a single HTML page."""
    blocks, paths, _ = parse_blocks(page)
    return "\n\n".join(_select_article_blocks(blocks, paths, threshold))


def parse_all_text(page: str, threshold: float = 0.6) -> tuple[str, str]:
    """Return the article text and the remaining visible lines of a single HTML page."""
    blocks, paths, visible_lines = parse_blocks(page)
    article_blocks = _select_article_blocks(blocks, paths, threshold)
    return "\n\n".join(article_blocks), "\n".join(
        sorted(set(visible_lines).difference(article_blocks))
    )


def _select_article_blocks(
    blocks: list[TextBlock], paths: list[TagPath], threshold: float
) -> list[str]:
    blocks = [
        block for block in blocks if not (block.path.is_aside or block.path.is_frame)
    ]
    fused_scores = _compute_fused_scores(blocks)
    title = next((path for path in fused_scores if path.tag == "h1"), None)
    paths_under_title = (
        _find_paths_under_title(title, fused_scores, paths) if title else set()
    )
    fused_scores = {
        path: score * (1 if path in paths_under_title else _OFF_TITLE)
        for path, score in fused_scores.items()
    }
    smoothed_scores = _smooth_scores(
        fused_scores, paths, Counter(block.path for block in blocks)
    )
    min_score = threshold * max(fused_scores.values(), default=0)
    selected_paths = {
        path for path in fused_scores if smoothed_scores[path] >= min_score
    }
    if selected_paths & paths_under_title:
        selected_paths.add(title)
    return [block.text for block in blocks if block.path in selected_paths]


def _compute_fused_scores(blocks: list[TextBlock]) -> dict[TagPath, float]:
    """Score each path within the link density limit. Article titles may be links and are exempt."""
    block_counts = Counter()
    char_counts = Counter()
    link_char_counts = Counter()
    punctuation_counts = Counter()
    for block in blocks:
        block_counts[block.path] += 1
        char_counts[block.path] += len(block.text)
        link_char_counts[block.path] += block.link_chars
        punctuation_counts[block.path] += len(_PUNCTUATION.findall(block.text))
    scores = {}
    for path, count in block_counts.items():
        link_density = link_char_counts[path] / char_counts[path]
        if link_density <= _MAX_LINK_DENSITY or path.tag == "h1" and path.in_article:
            length = (1 - link_density) * char_counts[path]
            punctuation = (1 - link_density) * punctuation_counts[path] + 1
            scores[path] = (
                length * (length / count) * punctuation * (punctuation / count)
            ) ** 0.25
    return scores


def _find_paths_under_title(
    title: TagPath, fused_scores: dict[TagPath, float], paths: list[TagPath]
) -> set[TagPath]:
    """Return the paths in the title's nearest container that also has other text.

    Returns an empty set if that container is the whole page.
    """
    paths_with_text = set(fused_scores) - {title}
    for path in reversed(paths):
        if path in paths_with_text:
            paths_with_text.add(path.parent)
    container = title
    while container.parent and container not in paths_with_text:
        container = container.parent
    subtree = set() if container.tag in _PAGE_TAGS else {container}
    for path in paths:
        if path.parent in subtree:
            subtree.add(path)
    return subtree


def _smooth_scores(
    fused_scores: dict[TagPath, float], paths: list[TagPath], block_counts: Counter
) -> dict[TagPath, float]:
    scores = {path: fused_scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        # Treat any leaf path with multiple text blocks as a paragraph, regardless of its tag.
        is_paragraph = block_counts[path] > 1 and not path.children
        is_prose = (
            path.tag in _PROSE_TAGS
            or is_paragraph
            and path.parent.tag not in _PAGE_TAGS
        )
        decay_factor = 1.0 if is_prose or path.parent.in_article else _FADE
        scores[path.parent] = max(scores[path.parent], decay_factor * scores[path])
    for path in paths[1:]:
        scores[path] = max(scores[path], scores[path.parent])
    return scores
