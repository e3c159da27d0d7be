"""Extract the main text of web pages using line-based text density.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries. Text density is the sum
of line lengths over a sliding window: it rises above a threshold where body text begins and drops to zero where it
ends. The text in between is kept. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import map_texts
from tieout.llm.tables import read_corpus

# HTML elements grouped by role: inline, layout boundary, or void (no content). Other elements start a new line.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling of the same type.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar sponsor sponsored subscribe toolbar".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Semantic elements that identify a page's main content. A higher rank is more specific.
_CONTENT_RANKS = {"main": 1, "article": 2}
# Density weight of text outside the main content element.
_UNMARKED_WEIGHT = 0.25

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|noscript|template|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _ElementContext(NamedTuple):
    """Parser state for an open element, including the state inherited from its ancestors."""

    name: str = ""
    in_furniture: bool = False
    in_form: bool = False
    rank: int = 0
    in_byline: bool = False
    in_link: bool = False


class _Line(NamedTuple):
    text: str
    length: int
    place: _ElementContext
    after_gap: bool


def extract_main_text(
    pages: DataFrame, window_size: int = 3, min_density: int = 80
) -> DataFrame:
    """Add the main ``text`` of each row's full ``html`` and its ``n_chars``, replacing columns of the same name.

    A segment is kept if ``window_size`` consecutive lines contain at least ``min_density`` characters. On pages
    that never reach this threshold, the peak density is used instead. All qualifying segments, including ties, are
    kept in page order. Menus, headers, footers, sidebars, ads, notices, forms, reader comments, hidden text and
    copyright lines outside the article are excluded. Short blocks next to long ones are kept, even in a separate
    ``div``. If the page marks up its main content, the densest segment of that content is always kept, and text
    outside it is weighted by 0.25. Only the headings are kept from the article's own header.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Malformed or truncated markup is parsed on a best-effort basis. Null input and pages without text produce
    an empty string.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line.")

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(source, window_size, min_density)
                for source in sources.to_pylist()
            ],
            pa.string(),
        )

    extracted = pages.withColumn("text", map_texts(extract_batch, "string", "html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def _extract_page_text(source: str, window_size: int, min_density: int) -> str:
    lines = [line for line in _strip_markup(source) if not line.place.in_form]
    lines = [line for line in lines if line.place.rank or not line.text.startswith("©")]
    content_rank = _select_content_rank(lines, min_density)
    # Compute density per region so that windows do not cross the boundaries of the main content.
    line_groups = groupby(lines, key=lambda line: line.place.rank >= content_rank)
    regions = [
        (is_main, _compute_text_density(list(region), window_size))
        for is_main, region in line_groups
    ]
    peak_density = max(
        (density for is_main, curve in regions if is_main for density, _ in curve),
        default=0,
    )

    content_blocks = []
    for is_main, curve in regions:
        weight, threshold = (
            (1, min(min_density, peak_density))
            if is_main
            else (_UNMARKED_WEIGHT, min_density)
        )
        for _, points in groupby(curve, key=lambda point: point[0] > 0):
            densities, segment_texts = zip(*points)
            if weight * max(densities) >= max(1, threshold):
                content_blocks += filter(None, segment_texts)
    return "\n\n".join(content_blocks)


def _compute_text_density(
    lines: list[_Line], window_size: int
) -> list[tuple[int, str]]:
    """Return (density, text) per line, where density is the total length of the window starting at that line.

    Each layout section is preceded by half a window of blank lines, which alone never drops the density to zero.
    A section containing only links is treated as blank lines.
    """
    texts, lengths = [], []
    section_starts = [
        index for index, line in enumerate(lines) if line.after_gap or not index
    ]
    for start, end in pairwise([*section_starts, len(lines)]):
        section = lines[start:end]
        has_text = any(line.length for line in section)
        padding = window_size // 2 if has_text else 0
        texts += [""] * padding + [line.text if has_text else "" for line in section]
        lengths += [0] * padding + [line.length for line in section]
    return [
        (sum(lengths[start : start + window_size]), text)
        for start, text in enumerate(texts)
    ]


def _select_content_rank(lines: list[_Line], min_chars: int) -> int:
    """Return the highest content rank with at least ``min_chars`` characters, else the lowest present, else 0."""
    chars_by_rank = Counter()
    for line in lines:
        chars_by_rank[line.place.rank] += line.length
    content_ranks = chars_by_rank.keys() - {0}
    return max(
        (rank for rank in content_ranks if chars_by_rank[rank] >= min_chars),
        default=min(content_ranks, default=0),
    )


def _strip_markup(source: str) -> Iterator[_Line]:
    """Yield non-boilerplate text blocks. Link text outside the main content does not count toward line length."""
    stack = [_ElementContext()]
    open_counts = Counter()
    parts, length, offset, after_gap = [], 0, 0, False
    for tag in (*_MARKUP.finditer(source), None):
        context = stack[-1]
        raw_text = source[offset : tag.start() if tag else None]
        if raw_text and not context.in_furniture and not context.in_byline:
            parts.append(html.unescape(raw_text))
            length += (
                len(parts[-1].strip()) if context.rank or not context.in_link else 0
            )
        offset, name = (
            (tag.end(), (tag["name"] or "").lower()) if tag else (offset, "body")
        )
        if name == "br":
            parts.append(" ")
        elif name == "hr" or (
            name and name not in _INLINE_TAGS and name not in _VOID_TAGS
        ):
            if text := " ".join("".join(parts).split()):
                yield _Line(text, length, context, after_gap)
                after_gap = False
            parts, length = [], 0
            after_gap |= name in _LAYOUT_TAGS and not context.rank

        if (
            not tag
            or not name
            or name in _VOID_TAGS
            or tag["attributes"].endswith(('"/', "'/", " /"))
        ):
            continue
        if open_counts[name] and (
            tag["end"]
            or name == "p"
            or (name in _OPTIONAL_END_TAGS and name == context.name)
        ):
            while (closed_name := stack.pop().name) != name:
                open_counts[closed_name] -= 1
            open_counts[name] -= 1
        if not tag["end"]:
            stack.append(_enter_element(stack[-1], name, tag["attributes"]))
            open_counts[name] += 1


def _enter_element(
    parent: _ElementContext, name: str, attributes: str
) -> _ElementContext:
    boilerplate_markers = {name} & _BOILERPLATE_TAGS
    # On <html> and <body>, a class such as "has-sidebar" describes the page rather than the element.
    if attributes and name not in ("html", "body"):
        boilerplate_markers |= _find_boilerplate_keywords(attributes)
    is_article_header = (
        boilerplate_markers == {"header"} and parent.rank == _CONTENT_RANKS["article"]
    )
    return _ElementContext(
        name,
        in_furniture=name != "main"
        and (
            parent.in_furniture or (bool(boilerplate_markers) and not is_article_header)
        ),
        # Some sites wrap the whole page, article included, in one form.
        in_form=name == "form" or (parent.in_form and name not in _CONTENT_RANKS),
        rank=max(parent.rank, _CONTENT_RANKS.get(name, 0)),
        in_byline=(parent.in_byline or is_article_header) and name not in _HEADINGS,
        in_link=parent.in_link or name == "a",
    )


def _find_boilerplate_keywords(attributes: str) -> set[str]:
    """Return the boilerplate keywords in an element's attributes, handling both ``side-nav`` and ``sideNav``."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        return {"hidden"}
    words = set()
    for label in re.findall(
        r"[\w-]+", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    ):
        parts = [part.lower() for part in _LABEL_WORD.findall(label)]
        if parts and parts[0] not in ("has", "no", "with"):
            words.update(parts, re.findall("[a-z]+", label.lower()))
    return words & _BOILERPLATE_KEYWORDS
