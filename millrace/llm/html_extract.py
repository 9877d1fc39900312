"""Main text of web pages, without what their site repeats around it.

What a site's template puts on its pages shows in its repetition.  Every page is read
once; the text of every container element, wherever it is on the page, is hashed, Spark
counts the hashes per host, and containers that recur on several different pages of a
host are deleted.  Pages with the same main text count once, so an article that was
published several times keeps its parts.

What is left is judged by the page's own markup: the article is taken if one is marked,
and menus, notices, forms, reader comments and the like go by element and class.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config import work_dir
from millrace.llm.url_filter import url_host
from millrace.llm.words import in_slices

#: A container is a template's if it is on this many different pages of a host.
TEMPLATE_PAGES = 4

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    # Quotes count only around a whole value; others are part of a name or value.
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>])*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold text of their own; others are containers, which a template may repeat.
PASSAGES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption".split())
ASIDE = set("head nav header footer aside form button select dialog menu svg".split())
COMMENT_NAMES = set("comment comments disqus replies respond".split())
ASIDE_NAMES = COMMENT_NAMES | set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "footer gdpr header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: A name with one of these says what is in or around an element, not what it is: ``has-sidebar``.
LAYOUT_NAMES = set("has with no without".split())
#: Before ``header``, these name the heading of a text.
TEXT_NAMES = set("article entry post story".split())
TITLES = {"h1", "h2", "h3"}
#: What an open element of these is closed by, up to the nearest container.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

MODULUS, FACTOR = (1 << 61) - 1, 0x1F3D5B79A2C4E680


@lru_cache(1 << 14)
def _told(attributes: str) -> tuple[frozenset[str], bool]:
    """What the names in a tag tell of asides, and whether they call the element the main one."""
    names, told = " ".join(x for found in NAMES.findall(attributes) for x in found).lower().split(), set()
    for name in names:
        words = set(re.split(r"[_-]+", name))
        if words.isdisjoint(LAYOUT_NAMES):
            told |= words & ASIDE_NAMES - ({"header"} if words & TEXT_NAMES else set())
    return frozenset(told), "main" in names


class Element:
    """An element with its place in the page: the text blocks from ``begin`` to ``end`` are inside."""

    __slots__ = ("tag", "parent", "begin", "end", "told", "main", "article", "titled", "marked", "aside", "hidden")

    def __init__(self, tag: str, attributes: str, parent: Element | None, begin: int):
        self.tag, self.parent, self.begin, self.end, self.titled = tag, parent, begin, -1, False
        self.told, named = _told(attributes) if "=" in attributes else (frozenset(), False)
        self.main = 2 if tag == "article" else 1 if tag == "main" or named else 0
        around = parent.article if parent else None
        self.article = self if self.main else around
        inline = tag in INLINE
        if around:  # a text's own header holds its title
            self.told -= {"header", "masthead"}
        self.marked = not inline and tag not in ("html", "body", "main") and (tag in ASIDE and not (around and tag == "header") or bool(self.told))
        # A telling name on an inline element hides a block only if nothing else is in it.
        self.hidden = bool(parent and parent.hidden) or inline and bool(self.told)
        if tag in TITLES and around:
            around.titled = True


def read_page(page: str) -> tuple[list[str], list[Element], list[bool]]:
    """The text blocks of a page, its elements in order, and which blocks only hold hidden inline elements."""
    blocks, elements, stack, open_tags, hidden = [[]], [], [], Counter(), [True]

    def split() -> None:
        if blocks[-1]:
            blocks.append([])
            hidden.append(True)

    def close(upto: int) -> None:
        if any(x.tag not in INLINE for x in stack[upto:]):
            split()
        for x in stack[upto:]:
            x.end = len(blocks) - (not blocks[-1])
            open_tags[x.tag] -= 1
        del stack[upto:]

    def add(text: str) -> None:
        if text and (blocks[-1] or not text.isspace()):
            blocks[-1].append(html.unescape(text))
            if hidden[-1] and not (stack and stack[-1].hidden) and not text.isspace():
                hidden[-1] = False

    done = 0
    for found in MARKUP.finditer(page):
        add(page[done : found.start()])
        done = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            continue
        if tag in ("br", "hr"):
            add(" ")
        if tag not in INLINE:
            for i in range(len(stack) - 1, -1, -1):
                ends = CLOSED_BY.get(stack[i].tag, ())
                if ends is None or tag in ends:
                    close(i)
                    break
                if stack[i].tag not in INLINE and stack[i].tag not in CLOSED_BY:
                    break
            split()
        if tag in VOID:
            continue
        element = Element(tag, found[4], stack[-1] if stack else None, len(blocks) - 1)
        elements.append(element)
        if not found[4].endswith("/") or tag not in INLINE and tag != "svg":
            stack.append(element)
            open_tags[tag] += 1
    add(page[done:])
    close(0)
    return ["".join(x) for x in blocks], elements, hidden


def _find_asides(elements: list[Element]) -> None:
    for x in elements:
        x.aside = bool(x.marked or x.parent and x.parent.aside)


def _free_main(elements: list[Element], lengths: list[int]) -> None:
    """Unmark what wraps the main part, if its names alone make the only article an aside."""
    mains = [x for x in elements if x.main]
    if not mains or not all(x.aside for x in mains):
        return
    size = lambda x: sum(lengths[x.begin : max(x.end, x.begin)])
    best = max(mains, key=size)
    wrappers, x = [], best
    while x:
        wrappers += [x] if x.marked else []
        x = x.parent
    outside = sum(lengths) - sum(size(x) for x in elements if x.aside and not (x.parent and x.parent.aside))
    if size(best) > outside and all(x.tag not in ASIDE and x.told.isdisjoint(COMMENT_NAMES) for x in wrappers):
        for x in wrappers:
            x.marked = False
        _find_asides(elements)


def _is_comment(x: Element, first: Element) -> bool:
    """Whether an article is a reader's comment: one without a title, after another or after text of the one around it."""
    around = x.parent.article if x.parent else None
    return not x.titled and x is not first and not (around and around.begin == x.begin)


def main_blocks(page: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The text blocks of a page's main part, and the page's containers: their hash and the main blocks they span."""
    texts, elements, hidden = read_page(page)
    texts = [" ".join(x.split()) for x in texts]
    _find_asides(elements)
    _free_main(elements, [len(x) for x in texts])
    mains = [x for x in elements if x.main and not x.aside]
    best = max((x.main for x in mains), default=0)
    mains = [x for x in mains if x.main == best]
    keep = [not mains] * len(texts)
    for x in mains:
        keep[x.begin : x.end] = [best == 1 or not _is_comment(x, mains[0])] * (x.end - x.begin)
    end = 0
    for x in elements:
        if x.aside and x.end > end:  # what is inside an earlier one is done
            keep[x.begin : x.end] = [False] * (x.end - x.begin)
            end = x.end

    # Sums over the blocks so far give the hash of any span, however deep containers are nested.
    number, blocks, sums, count = [0], [], [0], [0]
    for text, kept, unseen in zip(texts, keep, hidden, strict=True):
        if text:
            sums.append((sums[-1] * FACTOR + int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=7).digest())) % MODULUS)
            if kept and not unseen:
                blocks.append(text)
        count.append(len(sums) - 1)
        number.append(len(blocks))
    spans = set()
    for x in elements:
        if not x.main and x.tag not in INLINE and x.tag not in PASSAGES and x.tag not in ("html", "body", "head") and x.begin < x.end:
            spans.add((x.begin, x.end))
    containers = set()
    for begin, end in spans:
        length = count[end] - count[begin]
        if length:
            value = (sums[count[end]] - sums[count[begin]] * pow(FACTOR, length, MODULUS)) % MODULUS
            containers.add((value, number[begin], number[end]))
    return blocks, sorted(containers)


PARSED = "page_id long, url string, blocks array<string>, containers array<struct<hash: long, begin: int, end: int>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in in_slices(batch, "html"):
            found = [main_blocks(page or "") for page in part.column("html").to_pylist()]
            containers = [[dict(zip(("hash", "begin", "end"), x, strict=True)) for x in own] for _, own in found]
            columns = [part.column("page_id"), part.column("url"), pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array(containers, kind)]
            yield pa.record_batch(columns, ["page_id", "url", "blocks", "containers"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of each page, its blocks joined by a line feed.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded and white space within a block becomes one
    space.  A page that is NULL, empty or without text has an empty ``text``.
    Pages without a host are not compared with others.  Every row stays a row, also
    with a NULL or repeated ``page_id``.
    """
    spark, store = pages.sparkSession, work_dir(pages.sparkSession, "html_extract")
    parsed = pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(_read, PARSED)
    parsed = parsed.withColumn("host", url_host(F.col("url"))).withColumn("page", F.xxhash64("blocks"))
    parsed.write.option("compression", "zstd").parquet(f"{store}/pages")
    parsed = spark.read.schema(f"{PARSED}, host string, page long").parquet(f"{store}/pages")

    held = parsed.where("host != ''").select("host", "page", F.explode("containers").alias("container")).select("host", "page", "container.*")
    counts = held.select("host", "page", "hash").distinct().groupBy("host", "hash").agg(F.count("*").alias("pages"))
    template = counts.where(f"pages >= {TEMPLATE_PAGES}").select("host", "hash")
    spans = held.where("begin < end").join(template, ["host", "hash"])
    # Pages of a host with the same main text lose the same parts of it.
    deleted = spans.groupBy("host", "page").agg(F.collect_set(F.struct("begin", "end")).alias("deleted"))
    deleted.write.parquet(f"{store}/deleted")  # its size decides how it is joined
    deleted = spark.read.schema("host string, page long, deleted array<struct<begin: int, end: int>>").parquet(f"{store}/deleted")
    kept = F.expr("filter(blocks, (x, i) -> NOT exists(coalesce(deleted, array()), d -> d.begin <= i AND i < d.end))")
    return parsed.join(deleted, ["host", "page"], "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
