"""Extract the main text of web pages by minimum-cut labelling.

A log-linear classifier assigns each text block a cost for the content label and a cost for the boilerplate label.
These become its edge capacities to the two terminals of a flow network. Blocks that are consecutive, or close in the
DOM tree, are connected by edges that penalize different labels. The minimum cut is the lowest-cost labelling of the
whole page: a short line or a link between paragraphs is kept, and an isolated sentence in a menu is dropped.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cashtide.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from cashtide.llm.min_cut import find_source_partition

# Default feature weights for the log-odds that a block is content. They can also be trained on labelled pages.
WEIGHTS = {
    "bias": -3.5,
    "log_words": 0.3,
    "ends_sentence": 0.3,
    "paragraph": 0.7,
    "links": -5.0,
    "links_in_paragraph": 2.0,
    "in_link_box": -3.0,
    "notice_wording": -2.5,
    "title": 4.5,
    "in_article": 5.5,
    "in_main_region": 0.5,
    "in_furniture": -12.0,
}
# Penalties for labelling a block differently from the previous block (at tree distance 1) and from its sibling.
ADJACENCY_COST = 1.0
SIBLING_COST = 0.3
CAPACITY_UNITS = 1000

# Markers of boilerplate (page furniture) and the main region: tags, ARIA roles, and tokens in class names and ids.
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav search".split())
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
FURNITURE_WORDS = ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs byline comment commentlist comments consent cookie cookies copyright "
    "discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup recommended related replies reply respond share sharing side sidebar signup social subscribe "
    "toolbar topbar widget".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())
# A class such as has-sidebar or tag-social describes the page, not the element's own role.
QUALIFIERS = frozenset("category has no tag with without".split())
CONTAINER_TAGS = frozenset(
    ("", "article", "body", "center", "div", "form", "main", "section", "td")
)

_NOTICE = re.compile(
    r"©|\b(?:advertisement|cookies|log in|privacy policy|sign up|sponsored|subscribe)\b",
    re.I,
)
_FURNITURE_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"(?:advert(?:isement)?|sponsored(?: content| links?)?):?", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
MAX_NOTICE_CHARS = 200
MAX_SIGNATURE_CHARS = 50
MIN_POSTS = 3
LEVELS_UP = 4
TITLE_BONUS, MAIN_REGION_BONUS = 4, 2
# Weight applied to the prose score of notices and comments when locating the article.
ASIDE_WEIGHT = 1 / 8


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Replace the ``html`` column with ``text``, the article extracted from the full page, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and reader comments
    are removed. Character references are decoded, whitespace is collapsed, and blocks are joined in document order
    with a single space. When both labellings cost the same, a block is labelled boilerplate.

    Null or empty HTML, or a page without an article, yields an empty string. Pages may have any length or depth. Rows
    are processed independently, including duplicates. An existing ``text`` column is overwritten, all other columns
    are preserved, and empty input returns an empty DataFrame.
    """
    weights = {**WEIGHTS, **weights}

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", weights) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract("html")).drop("html")


def extract_page_text(html: str, weights: Mapping[str, float] = WEIGHTS) -> str:
    """Extract the article text from a single page."""
    blocks, features = extract_block_features(html)
    log_odds = [
        sum(weights[name] * value for name, value in block_features.items())
        for block_features in features
    ]
    is_content = find_source_partition(
        [_negative_log_probability(-value) for value in log_odds],
        [_negative_log_probability(value) for value in log_odds],
        _build_block_edges(blocks),
    )
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def extract_block_features(html: str) -> tuple[list[Block], Iterator[dict[str, float]]]:
    """Return a page's blocks and an iterator of per-block features with the same keys as ``WEIGHTS``."""
    blocks, elements = parse_blocks(html, ADVERT_WORDS)
    layout = _Layout(blocks, elements)
    return blocks, (_compute_features(block, layout) for block in blocks)


def _negative_log_probability(log_odds: float) -> int:
    """Convert a label's log-odds to a negative log-probability in integer capacity units."""
    return round(
        CAPACITY_UNITS * (max(-log_odds, 0) + math.log1p(math.exp(-abs(log_odds))))
    )


def _compute_features(block: Block, layout: "_Layout") -> dict[str, float]:
    is_paragraph = (
        block.box.tag in ("p", "pre", "blockquote") or block.box.tag in HEADINGS
    )
    return {
        "bias": 1,
        "log_words": math.log(min(block.text.count(" ") + 1, 200)),
        "ends_sentence": block.text[-1] in ".!?。",
        "paragraph": is_paragraph,
        "links": block.link_share,
        "links_in_paragraph": block.link_share * is_paragraph,
        "in_link_box": block.box.parent in layout.link_boxes
        and block.box.tag not in HEADINGS,
        "notice_wording": _is_notice(block),
        "title": block is layout.title,
        "in_article": block.box in layout.article,
        "in_main_region": block.box in layout.main_region,
        "in_furniture": block.box in layout.furniture,
    }


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges between siblings and between consecutive blocks, the latter decaying with tree distance."""
    last_child, prev_ancestors = {}, []
    for index, block in enumerate(blocks):
        ancestors = _get_ancestors(block.box)
        if common_ancestor := next(
            (elem for elem in ancestors if elem in prev_ancestors), None
        ):
            distance = max(
                ancestors.index(common_ancestor),
                prev_ancestors.index(common_ancestor),
                1,
            )
            yield index - 1, index, round(CAPACITY_UNITS * ADJACENCY_COST / distance**2)
        if block.box.parent in last_child:
            yield last_child[block.box.parent], index, round(
                CAPACITY_UNITS * SIBLING_COST
            )
        last_child[block.box.parent], prev_ancestors = index, ancestors


def _get_ancestors(elem: Element, max_levels: float = LEVELS_UP) -> list[Element]:
    ancestors = [elem]
    while ancestors[-1].parent and len(ancestors) <= max_levels:
        ancestors.append(ancestors[-1].parent)
    return ancestors


class _Layout:
    """A page's elements grouped into boilerplate (``furniture``), declared ``main_region`` and inferred ``article``.

    ``link_boxes`` are the containers with no text outside links.
    """

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self.furniture: set[Element] = set()
        self.main_region: set[Element] = set()
        prose_scores = _sum_by_subtree(
            elements, ((block.box, _score_prose(block)) for block in blocks)
        )
        self.link_boxes = {
            elem
            for elem in elements
            if elem.tag in CONTAINER_TAGS and not prose_scores[elem]
        }
        wrappers = _find_article_wrappers(elements, prose_scores)
        flagged = _find_boilerplate_sections(blocks, elements) | _find_labelled_adverts(
            blocks, prose_scores
        )
        for elem in elements:
            tokens = _names(elem)
            is_marked = (
                elem.tag in FURNITURE_TAGS
                or elem.attributes.get("role") in FURNITURE_ROLES
                or elem in flagged
            )
            if elem.parent in self.main_region or tokens & MAIN_WORDS:
                self.main_region.add(elem)
            elif "header" in tokens:
                is_marked = True
            if (
                elem.parent in self.furniture
                or (is_marked or tokens & FURNITURE_WORDS)
                and elem not in wrappers
            ):
                self.furniture.add(elem)

        candidates = [block for block in blocks if block.box not in self.furniture]
        # An h1 followed by a menu is the site name, unless it is in the main region.
        before_menu = {
            block.box
            for block, next_block in pairwise(blocks)
            if next_block.link_share > 0.5
        } - self.main_region
        titles = [
            block
            for block in candidates
            if block.box.tag == "h1" and block.box not in before_menu
        ]
        self.title = max(
            titles,
            key=lambda block: (block.box in self.main_region, _score_prose(block)),
            default=None,
        )
        article_root = self._core(candidates, elements)
        self.article = (
            _expand_to_content_siblings(article_root, elements)
            if article_root
            else set()
        )
        for elem in elements:
            if elem.parent in self.article:
                self.article.add(elem)

    def _core(self, candidates: list[Block], elements: list[Element]) -> Element | None:
        """Return the container with the highest depth-weighted prose score, or its enclosing article element."""
        n_blocks = _sum_by_subtree(elements, ((block.box, 1) for block in candidates))
        nearest_container = {None: None}
        nearest_article = {None: None}
        for elem in elements:
            nearest_container[elem] = (
                elem if elem.tag in CONTAINER_TAGS else nearest_container[elem.parent]
            )
            nearest_article[elem] = (
                elem if elem.tag == "article" else nearest_article[elem.parent]
            )
        if self.title and nearest_article[self.title.box]:
            return nearest_article[self.title.box]

        scores: Counter[Element] = Counter()
        comments = _find_comment_containers(candidates)
        for block in candidates:
            is_aside = (
                block.box in comments
                or block.box.parent in comments
                or _is_notice(block)
            )
            prose_score = _score_prose(block) * (ASIDE_WEIGHT if is_aside else 1)
            is_standalone = (
                n_blocks[block.box] == 1
                and not block.has_breaks
                and block.box.tag in ("div", "td")
            )
            elem = nearest_container[
                (
                    block.box.parent
                    if is_standalone and not _names(block.box) & MAIN_WORDS
                    else block.box
                )
            ]
            for level in range(LEVELS_UP):
                scores[elem] += (
                    prose_score
                    * (MAIN_REGION_BONUS if elem in self.main_region else 1)
                    / 2**level
                )
                if not (elem := nearest_container[elem.parent]):
                    break
        if self.title:
            # The article contains its title, or directly follows it when the title has its own wrapper element.
            after_title = next(
                (
                    next_block
                    for block, next_block in pairwise(candidates)
                    if block is self.title
                ),
                self.title,
            )
            first_block = (
                self.title if n_blocks[self.title.box.parent] > 1 else after_title
            )
            ancestors = (
                elem
                for elem in _get_ancestors(first_block.box, math.inf)
                if n_blocks[elem] > 1 and elem in scores
            )
            scores[next(ancestors, elements[0])] *= TITLE_BONUS
        best = max(scores, key=scores.get, default=None)
        return nearest_article[best] or best


def _expand_to_content_siblings(root: Element, elements: list[Element]) -> set[Element]:
    """Return ``root`` and its content siblings: those with the same class, and sections with paragraphs or headings.

    A section with a class is not grouped with other sections unless they are children of the ``main`` element.
    """
    siblings = [elem for elem in elements if elem.parent is root.parent]
    css_class = root.attributes.get("class")
    parts = {root} | {
        elem
        for elem in siblings
        if css_class is not None and elem.attributes.get("class") == css_class
    }
    text_containers = {
        elem.parent for elem in elements if elem.tag == "p" or elem.tag in HEADINGS
    } | {root}
    sections = {
        elem for elem in text_containers.intersection(siblings) if elem.tag == "section"
    }
    peer_sections = {
        elem
        for elem in sections
        if "class" not in elem.attributes or elem.parent.tag == "main"
    }
    return parts | peer_sections if root in peer_sections else parts


def _find_article_wrappers(
    elements: list[Element], prose_scores: Counter[Element]
) -> set[Element]:
    """Find elements that enclose the article, which are not boilerplate regardless of their tag or attributes."""
    n_titles = _sum_by_subtree(
        elements, ((elem, elem.tag == "h1") for elem in elements)
    )
    n_main = _sum_by_subtree(
        elements,
        (
            (elem, elem.tag == "main" or elem.tag == "article" and n_titles[elem])
            for elem in elements
        ),
    )
    dominant = {
        elem
        for elem in elements
        if n_titles[elem]
        and 2 * prose_scores[elem] > prose_scores[elements[0]]
        and "header" not in _names(elem)
    }
    return dominant | {elem for elem in elements if n_main[elem]}


def _find_boilerplate_sections(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find sections introduced by headings such as "12 comments".

    Includes the heading, the element it opens, and its siblings up to the next heading of the same or higher level.
    """
    headings = {
        block.box
        for block in blocks
        if block.box.tag in HEADINGS and _FURNITURE_HEADING.fullmatch(block.text)
    }
    flagged = {
        elem
        for elem, next_elem in pairwise(elements)
        if next_elem in headings and next_elem.parent is elem
    }
    active_heading: dict[Element, str] = {}
    for elem in elements if headings else ():
        if elem.tag in HEADINGS and elem.tag <= active_heading.get(elem.parent, ""):
            del active_heading[elem.parent]
        if elem in headings and elem.tag != "h1":
            active_heading.setdefault(elem.parent, elem.tag)
        if elem.parent in active_heading:
            flagged.add(elem)
    return flagged


def _find_comment_containers(blocks: list[Block]) -> set[Element]:
    """Find likely comments: sibling containers that start with a short non-heading line, such as a name or date."""
    comments, seen = [], set()
    for block, next_block in pairwise(blocks):
        enclosing = (block.box, block.box.parent)
        container = next_block.box.parent
        is_byline = (
            len(block.text) <= MAX_SIGNATURE_CHARS and block.box.tag not in HEADINGS
        )
        if (
            is_byline
            and container
            and container.tag in CONTAINER_TAGS
            and container in enclosing
            and container not in seen
        ):
            comments.append(container)
        seen.update(enclosing)
    n_comments = Counter(comment.parent for comment in comments)
    return {comment for comment in comments if n_comments[comment.parent] >= MIN_POSTS}


def _find_labelled_adverts(
    blocks: list[Block], prose_scores: Counter[Element]
) -> set[Element]:
    """Find labels such as "Advertisement", plus each label's parent if it is a small part of the page."""
    labels = {block.box for block in blocks if _ADVERT_LABEL.fullmatch(block.text)}
    max_score = min(MAX_NOTICE_CHARS, max(prose_scores.values(), default=0) / 4)
    return {
        elem
        for label in labels
        for elem in _get_ancestors(label, 1)
        if prose_scores[elem] <= max_score
    }


def _names(elem: Element) -> set[str]:
    """Return the element's tag and the tokens in its id, class, role and itemprop attributes."""
    tokens = {elem.tag}
    if elem.attributes and elem.tag not in ("html", "body"):
        # Skip heading ids, which are usually generated from the heading text.
        attrs = (
            ("class", "role", "itemprop")
            if elem.tag in HEADINGS
            else ("id", "class", "role", "itemprop")
        )
        for name in " ".join(elem.attributes.get(attr, "") for attr in attrs).split():
            words = [
                word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)
            ]
            if QUALIFIERS.isdisjoint(words[:-1]):
                tokens.update(words)
    return tokens


def _is_notice(block: Block) -> bool:
    return len(block.text) <= MAX_NOTICE_CHARS and bool(_NOTICE.search(block.text))


def _score_prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share) ** 2


def _sum_by_subtree(
    elements: list[Element], values: Iterator[tuple[Element, float]]
) -> Counter[Element]:
    """Sum the values over each element and its descendants."""
    totals: Counter[Element] = Counter()
    for elem, value in values:
        if value:
            totals[elem] += value
    for elem in reversed(elements):
        if elem in totals:
            totals[elem.parent] += totals[elem]
    return totals
