"""Main text of web pages, by classifying flat blocks of text.

A page is cut into blocks at its block-level tags. Each block is described by its word
count and link density, those of its neighbours, the kind of section it stands in, and
whether that is marked like a margin. A small decision tree, trained on the labelled
blocks below, keeps the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is inside a tag after its name. Quotes enclose a value only after an equals sign.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
#: A comment, an element whose content is no text, a tag, or a declaration; unclosed ones reach to the end.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(script|style|title|noscript|template|textarea|select|button|iframe|svg|object)\b{ATTRIBUTES}>
        .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][a-z0-9]*)({ATTRIBUTES})(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""", re.I | re.S | re.X)
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
SECTIONS = frozenset("article aside body details dialog div fieldset figure footer form header main menu nav section "
                     "table ul ol".split())
MARGINS = frozenset("aside dialog fieldset footer menu nav".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names that begin or end with one of these words are those of margins, as in "left-sidebar" or "cookie-notice" ...
COMMENTS = "comments?|commentlist|disqus|respond|replies"
MARGIN_WORDS = (f"{COMMENTS}|ads?|advert|adverts|advertisement|advertising|banner|breadcrumbs?|consent|cookies?|footer|menu|modal|nav|navbar|"
                "navigation|newsletter|notice|pagination|popup|promo|promotion|recommended|recommendations|related|share|sharing|"
                "sidebar|social|sponsor|sponsored|subscribe|toolbar")
#: ... but not "has-sidebar", "category-social" or "comments-open", which describe what is around them.
DESCRIBES = re.compile(r"(?:has|with|without|no|is|category|tag|layout)-.*|.*-(?:open|closed|enabled|disabled|on|off|none)")
MARGIN_NAME = re.compile(rf"(?:{MARGIN_WORDS}|widget)(?:-.*)?|.*-(?:{MARGIN_WORDS})")
COMMENT_NAME = re.compile(rf"(?:{COMMENTS})(?:-.*)?|.*-(?:{COMMENTS})")

FEATURES = ("section", "marked", "words", "link_density", "words_before", "link_density_before", "words_after",
            "link_density_after")
#: Neighbours, as words and link density.
NONE, LINKS, SHORT, LONG = ((0, 0.0),), ((1, 1.0), (14, 0.7)), ((1, 0.0), (14, 0.3)), ((25, 0.0), (90, 0.3))
TEXT = SHORT + LONG
ANY = NONE + LINKS + TEXT
FEW, MANY, PLAIN, LINKED = (1, 4, 10), (15, 40, 160), (0.0, 0.3), (0.7, 1.0)
#: Labelled blocks, one kind a line: section, marked, words, link densities, neighbours before and after, and 1 for
#: article text or 0 for the rest. Section is 1 in an article or main element, -1 in a menu, footer or the like, 0 if
#: neither is known. A form or the name of a margin marks what is in it.
KINDS = (
    (-1, (0, 1), FEW + MANY, PLAIN + LINKED, ANY, ANY, 0),
    # Text and linked headings in an article, but no lists of links.
    (1, (0,), FEW + MANY, PLAIN, ANY, ANY, 1),
    (1, (0,), FEW + MANY, LINKED, NONE + TEXT, NONE + TEXT, 1),
    (1, (0,), FEW + MANY, LINKED, LINKS, ANY, 0),
    (1, (0,), FEW + MANY, LINKED, NONE + TEXT, LINKS, 0),
    # Elsewhere few words are article text beside other text or alone, not among links.
    (0, (0,), MANY, PLAIN, ANY, ANY, 1),
    (0, (0,), FEW, PLAIN, TEXT, ANY, 1),
    (0, (0,), FEW, PLAIN, NONE + LINKS, TEXT, 1),
    (0, (0,), FEW, PLAIN, NONE, NONE, 1),
    (0, (0,), FEW, PLAIN, LINKS, NONE + LINKS, 0),
    (0, (0,), FEW, PLAIN, NONE, LINKS, 0),
    (0, (0,), FEW, LINKED, NONE + TEXT, LONG, 1),
    (0, (0,), FEW, LINKED, LINKS, ANY, 0),
    (0, (0,), FEW, LINKED, NONE + TEXT, NONE + LINKS + SHORT, 0),
    (0, (0,), MANY, LINKED, ANY, ANY, 0),
    # Notices, adverts, sidebars and comments of any length.
    ((0, 1), (1,), FEW + MANY, PLAIN + LINKED, ANY, ANY, 0),
)


@dataclass(eq=False)
class Section:
    name: str
    kind: int
    marked: bool
    comments: bool
    outer: Section | None
    blocks: int = 0


@dataclass
class Block:
    text: str
    section: Section
    marked: bool
    words: int
    link_density: float


@lru_cache(maxsize=10_000)
def marks_of(attributes: str) -> tuple[bool, bool]:
    """Whether the names in a tag's class, id and role are those of a margin, and of comments."""
    names = " ".join(map("".join, NAMES.findall(attributes)))
    names = re.sub(r"(?<=[a-z])(?=[A-Z])|_+", "-", names).lower().split()
    names = [name for name in names if not DESCRIBES.fullmatch(name)]
    return any(map(MARGIN_NAME.fullmatch, names)), any(map(COMMENT_NAME.fullmatch, names))


def blocks_of(html: str) -> list[Block]:
    """The page's blocks in order: text with single spaces, the section they stand in, marks, words and link density.

    The first article and the first main element clear the marks of all that is around them, unless that holds comments.
    A section that encloses all blocks of a page loses its mark too.
    """
    blocks: list[Block] = []
    open_sections = [Section("", 0, False, False, None)]
    sections: list[Section] = []
    parts: list[str] = []
    linked, in_link, end, line_marked, found = 0, False, 0, False, set()

    def close_block() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), open_sections[-1], line_marked, len(words), min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for tag in MARKUP.finditer(html):
        take(html[end:tag.start()])
        end, name, closing = tag.end(), (tag[3] or "").lower(), bool(tag[2])
        if name == "a":
            in_link = not closing
        elif name in ("br", "wbr", "img"):
            parts.append(" " if name == "br" else "")
        elif name in BLOCKS:
            close_block()
            in_link = line_marked = False
            if name not in SECTIONS:
                line_marked = not closing and marks_of(tag[4])[0]
            elif not closing:
                sections.append(section_of(name, tag[4], open_sections[-1]))
                open_sections.append(sections[-1])
                if name in ("article", "main") and name not in found and not any(s.comments or s.kind < 0 for s in open_sections):
                    found.add(name)
                    for section in open_sections:
                        section.marked = False
            elif any(name == section.name for section in open_sections):
                while open_sections.pop().name != name:
                    pass
    take(html[end:])
    close_block()
    for block in blocks:
        block.section.blocks += 1
    for section in reversed(sections):  # inner ones come first
        section.outer.blocks += section.blocks
        section.marked &= section.comments or section.blocks < max(2, len(blocks))
    for section in sections:
        section.marked |= section.outer.marked
    for block in blocks:
        block.marked |= block.section.marked
    return blocks


def section_of(name: str, attributes: str, outer: Section) -> Section:
    """Of kind 1 for article text, -1 for margins and what is in them, else as the section around it."""
    marked, comments = marks_of(attributes) if name != "body" else (False, False)
    marked |= name == "form"
    if outer.kind < 0 or name in MARGINS or name == "header" and outer.kind < 1:
        return Section(name, -1, marked, comments, outer)
    return Section(name, 1 if name in ("article", "main") else outer.kind, marked, comments, outer)


def features_of(blocks: list[Block]) -> np.ndarray:
    """Neighbours count if they stand in the same kind of section and are marked alike."""
    own = np.array([(b.section.kind, b.marked, b.words, b.link_density) for b in blocks], float)
    alike = (own[1:, :2] == own[:-1, :2]).all(axis=1)[:, None]
    none = np.zeros((1, 2))
    return np.column_stack([own, np.vstack([none, own[:-1, 2:] * alike]), np.vstack([own[1:, 2:] * alike, none])])


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A decision tree as nested (feature, threshold, at most, above), split by Gini impurity until leaves are pure."""
    values = [np.unique(column) for column in x.T]
    splits = [(f, middle) for f, v in enumerate(values) for middle in (v[1:] + v[:-1]) / 2]
    if y.min() == y.max() or not splits:
        return bool(y.mean() >= 0.5)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    f, threshold = min(splits, key=lambda s: impurity(y[x[:, s[0]] <= s[1]]) + impurity(y[x[:, s[0]] > s[1]]))
    low = x[:, f] <= threshold
    return f, threshold, grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


@cache
def article_tree() -> tuple | bool:
    table = np.array([(section, marked, words, links, *before, *after, label)
                      for sections, *kinds, label in KINDS
                      for section, marked, words, links, before, after in product(np.atleast_1d(sections), *kinds)], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_article(row: np.ndarray, node: tuple | bool) -> bool:
    while not isinstance(node, bool):
        feature, threshold, low, high = node
        node = low if row[feature] <= threshold else high
    return node


def main_text(html: str) -> str:
    """The article's blocks, joined by line ends."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    return "\n".join(b.text for b, row in zip(blocks, features_of(blocks).tolist()) if is_article(row, article_tree()))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: id, url, text and n_chars (code points).

    Character references are decoded and white space inside a block becomes one space.
    Null or empty pages and pages without an article give an empty text. Broken markup
    is read as far as it goes. Repeated rows get equal texts.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extracted, f"id {types['id']}, url {types['url']}, text string, n_chars long"
                           ).withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
