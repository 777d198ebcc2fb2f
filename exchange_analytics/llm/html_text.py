"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each under its path of tags from the root.
Text length and punctuation are added up per path, so that a paragraph counts
with all the page's paragraphs; the ratios are fused, smoothed along the page
and held against a threshold. The paths that pass tell where the content is: the
innermost container that holds most of their text is the page's content node, and
all that stands in it is kept, short lines and linked ones too, except what the
page itself marks as something else, such as menus, forms, adverts and comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices

# Elements whose text is never part of a page's visible prose.
HIDDEN = "script style noscript template textarea select button iframe object svg canvas audio video title".split()
# Elements that end by themselves.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that surround a page's content.
AROUND = frozenset("nav footer aside form menu dialog head".split())
# A second one of these ends the first.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar form".split())
# Words in class names and ids of elements around the content. The first ones may also name a layout with the content in it.
LAYOUT = frozenset("banner menu modal nav navbar sidebar toolbar widget".split())
HINTS = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|"
    r"replies|respond|share|sharing|sidebar|signup|skyscraper|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)

_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(HIDDEN)})\b{_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+){_ATTRIBUTES}"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile("</?[a-z]", re.IGNORECASE)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")

# Elements nested deeper than this are taken for part of the one around them, as browsers do.
MOST_DEPTH = 200
# Share of the typical score that a path needs, and of the passing text that the content node holds.
THRESHOLD = 0.4
MOST_CONTENT = 0.7
# Elements that are parts of a text rather than containers of one.
PARTS = SIBLINGS | frozenset("h1 h2 h3 h4 h5 h6 ul ol dl table thead tbody tfoot blockquote pre figure figcaption header hgroup".split())


@dataclass
class Element:
    """An open or closed element, as far as it matters to the blocks in it."""

    tag: str
    parent: Element | None = None
    # Whether its tag, role or name, or that of one above it, surrounds content; and names up to here that may.
    around: bool = False
    hints: frozenset[str] = frozenset()
    link: bool = False
    mass: float = 0.0

    def above(self) -> Iterator[Element]:
        """This element and all around it."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """A run of text between block elements."""

    path: tuple[str, ...]
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    in_article = any(e.tag in ("article", "main") for e in parent.above())
    around = parent.around or tag in AROUND or tag == "header" and not in_article
    hints = parent.hints
    if attributes:
        for name, *values in _NAMES.findall(attributes):
            value = "".join(values)
            if name.lower() == "role":
                around = around or value.lower() in ROLES
            elif tag not in ("html", "body", "main", "article"):
                for word in value.lower().split():
                    found = set(HINTS.findall(word))
                    around = around or not found <= LAYOUT
                    hints |= {word} if found else set()
    return Element(tag, parent, around, hints, parent.link or tag == "a")


def _tokens(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """``(start, end, slash, tag, attributes)`` of all markup; it is read forward only, however broken it is."""
    at, quoted, last = 0, True, page.rfind(">")
    while 0 <= (start := page.find("<", at)):
        token = _TOKEN.match(page, start) if quoted or page.startswith("<!--", start) else None
        if token:
            at = token.end()
            yield start, at, token[3] or "", (token[4] or "").lower(), token[5] or ""
        elif start > last:
            return
        elif tag := _TAG.match(page, start):
            # A quote that is never closed: from here on, a tag ends at the next bracket.
            quoted, at = False, page.find(">", start) + 1
            name, _, attributes = page[tag.end() - 1 : at - 1].partition(" ")
            yield start, at, "/" if page[start + 1] == "/" else "", name.lower(), attributes
        else:
            at = start + 1


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order."""
    blocks: list[Block] = []
    stack = [Element("")]
    # The block being read, and beside it those of inline elements that surround the content.
    current: dict[tuple[bool, frozenset[str]], Block] = {}
    at = 0

    def close(depth: int) -> None:
        if any(element.tag not in INLINE for element in stack[depth:]):
            current.clear()
        del stack[depth:]

    def add(raw: str) -> None:
        if not raw:
            return
        element = stack[-1]
        block = current.get((element.around, element.hints))
        if block is None:
            path = tuple(e.tag for e in stack if e.tag not in INLINE)
            block = current[element.around, element.hints] = Block(path, element)
            blocks.append(block)
        block.pieces.append(raw)
        if element.link:
            block.linked += len(raw.strip())

    for start, end, closing, tag, attributes in _tokens(page):
        add(page[at:start])
        at = end
        if not tag:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            elif tag not in INLINE:
                current.clear()
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            # A new block ends an open paragraph; rows, cells and items end their like.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or tag in SIBLINGS and stack[i].tag == tag:
                    close(i)
                    break
                if stack[i].tag not in INLINE:
                    break
            current.clear()
        if tag not in VOID and not attributes.endswith("/") and len(stack) < MOST_DEPTH:
            stack.append(_opened(tag, attributes, stack[-1]))
    add(page[at:])
    for block in blocks:
        block.text = _SPACE.sub(" ", html.unescape("".join(block.pieces))).strip()
    return [block for block in blocks if block.text]


def path_scores(blocks: list[Block]) -> list[float]:
    """Fused and smoothed ratios of text and punctuation of each block's path, less its share of links."""
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for block in blocks:
        total = totals[block.path]
        total[0] += 1
        total[1] += len(block.text)
        total[2] += len(_PUNCTUATION.findall(block.text))
        total[3] += min(block.linked, len(block.text))
    # Logarithms keep a list's short items comparable with long paragraphs.
    fused = {
        path: (math.log1p(length / n) + math.log1p(marks / n)) * (1 - linked / length)
        for path, (n, length, marks, linked) in totals.items()
    }
    scores = [fused[block.path] for block in blocks]
    return [(scores[max(i - 1, 0)] + 2 * score + scores[min(i + 1, len(scores) - 1)]) / 4 for i, score in enumerate(scores)]


def main_text(page: str | None) -> str:
    """The page's main text, one block per line; empty if there is none."""
    blocks = [block for block in text_blocks(page or "") if not block.element.around]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    length = sum(len(block.text) for block in blocks)
    least = THRESHOLD * sum(score * len(block.text) for score, block in zip(scores, blocks)) / length
    mass = [score * len(block.text) if score >= least else 0.0 for score, block in zip(scores, blocks)]
    # A name that most of the content bears belongs to the layout and tells nothing. Articles are content, where there are any.
    articles = [any(e.tag in ("article", "main") for e in block.element.above()) for block in blocks]
    with_articles = any(articles)
    content = [own if article or not with_articles else 0.0 for own, article in zip(mass, articles)]
    named = defaultdict(float)
    for block, own in zip(blocks, content):
        for word in block.element.hints:
            named[word] += own
    telling = {word for word, own in named.items() if own <= sum(content) / 2}
    marked = [bool(block.element.hints & telling) for block in blocks]

    total = sum(own for own, away in zip(mass, marked) if not away)
    node, deepest = None, -1
    for block, own, away in zip(blocks, mass, marked):
        if not away:
            chain = list(block.element.above())
            for depth, element in enumerate(reversed(chain)):
                element.mass += own
                if element.mass >= MOST_CONTENT * total and depth > deepest and element.tag not in PARTS | INLINE:
                    node, deepest = element, depth
    if node is None:
        return ""
    # A headline may stand in the same article, outside the node.
    node = next((element for element in node.above() if element.tag in ("article", "main")), node)
    return "\n".join(b.text for b, away in zip(blocks, marked) if not away and any(e is node for e in b.element.above()))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the page source by ``text``, its main text, and ``n_chars``, its code points.

    A null or empty page has an empty text. All other columns and rows stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html_col, 16_000_000):
            texts = [main_text(page) for page in batch.column(html_col).to_pylist()]
            columns = [batch.column(c) for c in others]
            columns += [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "text", "n_chars"])

    pages = pages.withColumn(html_col, F.col(html_col).cast("string"))
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = pages.select(*others, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*others, html_col).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
