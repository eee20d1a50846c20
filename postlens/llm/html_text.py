"""Main text of web pages by consensus paths of their hosts.

Pages of one host share templates. What a page's tags and class names mark as
menu, footer, advert and the like is left out at once. The containers of the
rest are named by the tags and classes that lead to them, with digits
generalised, and each page votes for its containers by how their text outside
links compares with that in links. Containers that win over all pages of the host
make up the article, in page order; the others are menus that no name gives
away. Nothing else is left out, however short or far from the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.stored import stored
from postlens.session import table_path

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*["']?\s*([^\s"'>]+)""", re.I)

#: Elements that begin and end a block of text.
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre address figcaption caption summary hr".split())
_CONTAINERS = frozenset("html head body main article section div header footer nav aside form fieldset table thead tbody tfoot "
                        "tr td th ul ol dl menu figure blockquote details dialog center".split())
_OUTSIDE = frozenset("head nav footer aside menu dialog".split())
_VOID = frozenset(("hr",))
#: Elements that hold the article; their classes tell of the page's layout, as in <body class="has-sidebar">.
_HOLDERS = frozenset("html body main article".split())
#: Containers that a path names; lists, tables and quotes are part of the container around them.
_NAMED = frozenset("html body main article section div center".split())
#: Words in a class or role that mark what does not belong to the article.
_MARK = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|comments?|disqus|replies|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|footer|contentinfo|complementary|widget|toolbar|social|"
    r"share|sharing|related|recommended|newsletter|subscribe|signup|login|search|popup|modal|overlay")
_TOP = re.compile(r"header|masthead")
#: Words that don't change what a mark says: "site-footer" is a footer, but "share-price" is no share button.
_NEUTRAL = re.compile(
    r"site|page|main|global|primary|secondary|top|bottom|left|right|box|bar|block|area|section|container|wrapper|wrap|inner|"
    r"outer|content|list|items?|links?|buttons?|icons?|form|posts?|articles?|module|group|row|col|\d*")


#: A container is a menu if all over the host its links hold this many characters for each one outside them.
LINKED_PER_PLAIN = 5


def _marked(names: str, mark: re.Pattern) -> bool:
    """Whether a whole class name or role says so, not just a part of it."""
    for name in names.lower().split():
        words = re.split(r"[-_]+", name)
        if any(map(mark.fullmatch, words)) and all(mark.fullmatch(w) or _NEUTRAL.fullmatch(w) for w in words):
            return True
    return False


class Block(NamedTuple):
    """A block of text, the path of its container, its vote for that container, and the number of its form."""

    path: str
    text: str
    vote: int
    form: int


def page_blocks(html: str) -> list[Block]:
    """Blocks of text that may belong to the article, in page order."""
    blocks: list[Block] = []
    # tag, path, outside the article, path ends at an article element, number of the form around
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
    parts: list[str] = []
    linked, links, at, forms = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1][1], text, LINKED_PER_PLAIN * (len(text) - linked) - linked, stack[-1][4]))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(text)
            linked += len(text) if links else 0

    for match in _MARKUP.finditer(html):
        take(html[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["end"] else 1
        elif tag == "br":
            take(" ")
        elif tag in _LEAVES or tag in _CONTAINERS:
            close_block()
            if match["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                continue
            while stack[-1][0] in _LEAVES and (stack[-1][0] != "li" or tag == "li"):
                stack.pop()
            if tag == "body":
                del stack[1:]
            if tag in _VOID:
                continue
            _, path, outside, article, form = stack[-1]
            names = ""
            if tag not in _HOLDERS and (tag in _CONTAINERS or tag == "li") or tag == "article" and any(x[0] == tag for x in stack):
                names = " ".join(x for found in _NAMES.findall(match["attributes"]) for x in found)  # an inner article can be a comment
            outside = (outside or tag in _OUTSIDE or _marked(names, _MARK)
                       or not article and (tag == "header" or _marked(names, _TOP)))
            if tag == "form" and not form:
                forms += 1
                form = forms
            if tag in _NAMED and not article:
                named = _CLASS.search(match["attributes"])
                path += "/" + tag + ("." + re.sub(r"\d+", "#", named[1]).replace("/", "|") if named else "")
            stack.append((tag, path, outside, article or tag in ("article", "main"), form))
    take(html[at:])
    close_block()
    # a form belongs to the article only if it is wrapped around the page
    sizes: dict[int, int] = defaultdict(int)
    for block in blocks:
        sizes[block.form] += len(block.text)
    return [b for b in blocks if not b.form or 2 * sizes[b.form] > sum(sizes.values())]


def article_text(blocks: list[Block], lost: list[str] | None) -> str:
    """Text of all blocks but those in containers that lost their host's vote."""
    return "\n\n".join(b.text for b in blocks if b.path not in (lost or ()))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            for block in page_blocks(html or ""):
                votes[host, block.path] += block.vote
        hosts, paths = zip(*votes, strict=True) if votes else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                          pa.array(votes.values(), pa.int64())], names=["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(page_blocks(html or ""), lost)
                 for html, lost in zip(batch.column("html").to_pylist(), batch.column("lost").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def host_of(url: str) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text.

    Takes page_id, url and html. Blocks come in page order with an empty line
    between them; white space inside a block is one space, and character
    references are decoded. Pages without a host form one group. Null or
    empty pages, and pages without an article, give an empty text. Repeated
    rows come back as often as they are given; pages may be of any length.
    """
    hosted = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    votes = hosted.select("host", "html").mapInArrow(_votes, "host string, path string, score long")
    lost = (votes.groupBy("host", "path").agg(F.sum("score").alias("score")).where("score <= 0")
            .groupBy("host").agg(F.collect_list("path").alias("lost")))
    # once written, the table's size is known; a small one is sent to the pages, not the pages to it
    return (hosted.join(stored(lost, "lost-paths"), "host", "left")
            .mapInArrow(_extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, with its length."""
    return main_text(spark.read.parquet(table_path(data_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
