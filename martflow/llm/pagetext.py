"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of their block elements.  A node
whose children and texts vary from page to page carries content; one that
repeats itself is menu, notice or footer.  That importance is an entropy over
the host's pages, computed for every node by grouped sums, and branches of low
importance are cut from each page.  Elements that say what they are come first,
as menus and advertisements often vary as much as articles do: ``nav``,
``aside`` and class names such as "sidebar" count as unimportant anywhere, and
an ``article`` or ``main`` element as content, whatever the names around it.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martflow.llm.frames import prepare, stored

# Elements that start a block of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
# Elements without an end tag, and those that a new one of their kind ends.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}}
# Elements and names of classes, ids and roles that hold no main text.
NOISE_TAGS = frozenset("nav footer aside form menu dialog button select".split())
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Names that tell how a page is laid out, such as "has-sidebar" or "content-sidebar-wrap", not what an element holds.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|(?:content|sidebar)[_-](?:content|sidebar)\S*)", re.I)

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
# Bytes that each element adds to a path: a hash of the elements down to it, so the last step alone tells the node.
STEP = 8
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Element:
    """A block element of a page, with the path that it shares with its like on other pages."""

    __slots__ = ("above", "tag", "path", "named", "aside", "holds", "verdict")

    def __init__(self, above: Element | None, tag: str, label: str, named: bool):
        self.above, self.tag = above, tag
        self.path = b"" if above is None else above.path + blake2b(
            above.path[-STEP:] + label.encode("utf-8", "replace"), digest_size=STEP).digest()
        self.named = named  # its class, id or role is one of noise
        self.aside = tag in NOISE_TAGS or above is not None and above.aside
        self.holds = False  # it is or holds an article or main element
        self.verdict: bool | None = None  # True for content, False for noise, None where elements do not say

    def mark(self) -> None:
        """Note on an article or main element, and on all that hold it, that names do not make them noise."""
        element: Element | None = self
        while element is not None and not element.holds:
            element.holds = True
            element = element.above

    def judge(self) -> None:
        """Set the verdict, once the page is read and the element above has its own."""
        self.verdict = self.above.verdict if self.above else None
        if self.verdict is False or self.tag in ("", "html", "body"):
            return
        if self.tag in NOISE_TAGS or self.named and not self.holds or self.tag == "header" and self.verdict is None:
            self.verdict = False
        elif self.tag in ("article", "main"):
            self.verdict = True


Block = tuple[bytes, str, bool | None]  # path, text, and True for content or False for noise where elements say so


def page_blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of text of a page, in order, each with the path of its block elements."""
    blocks: list[tuple[Element, str]] = []
    stack = [Element(None, "", "", False)]
    elements = stack[:]
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((stack[-1], text))

    at, page = 0, page or ""
    for token in _TOKENS.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while stack[-1].tag in SELF_CLOSING.get(tag, ()) or tag in BLOCKS and stack[-1].tag == "p":
            stack.pop()
        if tag in EMPTY:
            continue
        names = " ".join(value.strip("\"'") for _, value in _NAMES.findall(token[4] or ""))
        label = re.sub(r"\d+", "0", f"{tag}.{names}" if names else tag)
        names = LAYOUT_NAMES.sub(" ", names)
        # Comments and teasers are articles too, named "comment-body"; "category-social" only files an article.
        named = (any(map(NOISE_NAMES.match, names.split())) if tag == "article"
                 else NOISE_NAMES.search(names) is not None)
        stack.append(Element(stack[-1], tag, label, named))
        elements.append(stack[-1])
        if (tag == "main" or tag == "article" and not named) and not stack[-1].aside:
            stack[-1].mark()
    parts.append(page[at:])
    close_block()
    for element in elements:
        element.judge()
    return [(element.path, text, element.verdict) for element, text in blocks]


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)),
                      F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every branch of each host's merged tree: ``host``, ``node``, ``importance``.

    A node's features are its texts and the sequence of blocks it holds.  With m
    pages that have the node, a feature's entropy over the pages, to the base m,
    is 1 if it is spread evenly over all and 0 if only one page has it.  A
    branch's importance is 1 less the mean entropy of all features in it.
    Copies of a page count once, or their main text would look like a template.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                found: Counter = Counter()
                order: dict[bytes, list[bytes]] = {}
                for path, text, _ in page_blocks(page):
                    found[path, zlib.crc32(text.encode("utf-8", "replace"))] += 1
                    order.setdefault(path[:-STEP], []).append(path[-STEP:])
                for path, children in order.items():
                    found[path, zlib.crc32(b"".join(children)) + (1 << 32)] += 1
                rows += [(host, path, feature, n, n * log(n)) for (path, feature), n in found.items()]
                rows += [(host, path, -1, 1, 0.0) for path in {path for path, _ in found}]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                 ["host", "path", "feature", "n", "n_log_n"])

    counted = (pages.select("host", "html").distinct()
               .mapInArrow(features, "host string, path binary, feature long, n long, n_log_n double")
               .groupBy("host", "path", "feature").agg(F.sum("n").alias("n"), F.sum("n_log_n").alias("n_log_n")))
    entropy = F.when(F.col("feature") >= 0, F.log("n") - F.col("n_log_n") / F.col("n"))
    pages_with = F.max(F.when(F.col("feature") < 0, F.col("n")))
    nodes = counted.groupBy("host", "path").agg(
        F.when(pages_with > 1, F.sum(entropy) / F.log(pages_with)).otherwise(0.0).alias("entropy"),
        (F.count("*") - 1).alias("features"))
    steps = F.expr(f"transform(sequence(1, length(path), {STEP}), i -> substring(path, i, {STEP}))")
    return (nodes.where("length(path) > 0").select("host", F.explode(steps).alias("node"), "entropy", "features")
            .groupBy("host", "node").agg((1 - F.sum("entropy") / F.sum("features")).alias("importance")))


def main_text(pages: DataFrame, least: float = 0.3) -> DataFrame:
    """Add ``text``, the page's main text, to ``page_id``, ``url`` and ``html``.

    Blocks are joined by a line break; white space within one becomes a space.
    Branches whose importance on their host is below ``least`` are left out.
    Null and empty pages, and pages without main text, give an empty text.
    Pages with a null url or none that names a host form one site.
    """
    prepare(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", _host().alias("host"))
    low = (style_tree(pages).where(F.col("importance") < least).groupBy("host")
           .agg(F.collect_list("node").alias("low")))
    low = stored(low, "low")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, nodes in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist()):
                cut = frozenset(nodes or ())
                texts.append("\n".join(
                    text for path, text, verdict in page_blocks(page)
                    if verdict or verdict is None and not (cut and _is_cut(path, cut))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("page_id", "url", "html")), pa.array(texts, pa.string())],
                ["page_id", "url", "html", "text"])

    schema = StructType([*pages.drop("host").schema, StructField("text", StringType())])
    return pages.join(low, "host", "left").select("page_id", "url", "html", "low").mapInArrow(extract, schema)


def _is_cut(path: bytes, cut: frozenset[bytes]) -> bool:
    """Whether a block's node or one above it is to be cut."""
    return any(path[at:at + STEP] in cut for at in range(0, len(path), STEP))
