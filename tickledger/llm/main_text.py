"""The main text of web pages, found by what the pages of a host agree on.

Pages of one host share a layout, so where the article lies is a question to all of
them: a page with a short article or long surroundings would be misread on its own.
Every page names the container that holds most of its clean text, as a path of tags
and classes with numbers left out. The path that most pages of a host name wins, and
each page's text is taken from there. Pages that lack it, or have no host, go by
their own container.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.operators.joins import broadcast_if_small
from tickledger.session import ensure_checkpoint_dir

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = set("html body div section article main td center".split())
# Elements without main text, whatever they are called, and those whose content isn't markup.
ASIDE = set(
    "head nav footer aside form script style noscript template iframe object svg math select textarea button dialog menu audio video canvas".split()
)
RAW = set("script style textarea iframe".split())
LINES = set(
    "p li dt dd tr th pre blockquote address figure figcaption caption summary details table tbody thead tfoot ul ol dl hgroup header hr".split()
)
BLOCKS = CONTAINERS | LINES | HEADINGS | ASIDE
IN_HEAD = set("title meta link base style script noscript template".split())
# Blocks that an opening tag ends; any block ends a paragraph.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | {heading: HEADINGS for heading in HEADINGS}

# Words in the class, id or role of elements without main text. The first ones may also name what surrounds an article.
AROUND_NAMES = set(
    "ad ads nav navbar navigation menu sidebar widget widgets banner cookie cookies consent notice modal overlay search login share "
    "sharing social subscribe newsletter footer".split()
)
ASIDE_NAMES = AROUND_NAMES | set(
    "advert adverts advertisement advertising sponsor sponsored promo comment comments respond replies disqus breadcrumb breadcrumbs "
    "pagination pager gdpr popup signup colophon copyright masthead topbar related recommended contentinfo complementary".split()
)

# The share of a page's clean text that its main container holds at least, and how much more text in an article weighs.
MAIN_SHARE = 0.75
ARTICLE_WEIGHT = 3

_TAG = re.compile(r"""(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_LOOSE_TAG = re.compile(r"(/?)([A-Za-z][^\s/>]*)([^>]*)>?")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile("[0-9]+")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Kind(NamedTuple):
    """What an opening tag says about its element."""

    tag: str
    step: str  # in the paths of containers; empty for other elements
    aside: bool
    wraps: bool  # it may hold the article all the same
    header: bool


@lru_cache(maxsize=10_000)
def kind(tag: str, attributes: str) -> Kind:
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = set(map(str.lower, _NAME.findall(" ".join(values.get(name, "") for name in ("class", "id", "role")))))
    classes = sorted(set(_DIGITS.sub("#", values.get("class", "")).replace("/", "").split()))
    unseen = "hidden" in values or bool(_UNSEEN.search(values.get("style", "")))
    if tag in ("html", "body", "main"):
        names, unseen = set(), False
    return Kind(
        tag,
        ".".join([tag, *classes]) if tag in CONTAINERS else "",
        tag in ASIDE or unseen or not ASIDE_NAMES.isdisjoint(names),
        tag == "form" or (tag not in ASIDE and not unseen and names & ASIDE_NAMES <= AROUND_NAMES),
        tag == "header" or "header" in names,
    )


class Page:
    """The elements of a page, numbered in page order, and its text in pieces (element, text, number of the block)."""

    def __init__(self, html: str):
        self.kinds, self.parents, self.blocks = [kind("html", "")], [0], [0]
        self.open, self.count = [0], Counter()
        self.pieces: list[tuple[int, str, int]] = []
        self.block = 0
        skip = ""  # what ends a comment or an element without markup
        first, *parts = html.split("<")
        self.add(first)
        for part in parts:
            if skip == "-->":
                _, ended, part = part.partition(skip)
                if ended:
                    skip = ""
                    self.add(part)
            elif skip and not part[: len(skip)].lower() == skip:
                continue
            elif part.startswith("!--"):
                _, ended, text = part[1:].partition("-->")
                if ended:
                    self.add(text)
                else:
                    skip = "-->"
            elif part[:1] in ("!", "?"):
                self.add(part.partition(">")[2])
            elif found := _TAG.match(part) or _LOOSE_TAG.match(part):
                closing, tag, attributes = found.groups()
                tag, skip = tag.lower(), ""
                if closing:
                    self.end(tag)
                else:
                    self.start(tag, attributes)
                    if tag in RAW:
                        skip = "/" + tag
                        continue
                self.add(part[found.end() :])
            else:
                self.add("<" + part)

    def add(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], unescape(text) if "&" in text else text, self.block))

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, and all within it."""
        while len(self.open) > 1:
            closed = self.kinds[self.open.pop()].tag
            self.count[closed] -= 1
            if closed == tag:
                break

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            inner = self.kinds[self.blocks[self.open[-1]]].tag
            while inner == "p" or inner in ENDS.get(tag, ()) or (inner == "head" and tag not in IN_HEAD):
                self.close(inner)
                inner = self.kinds[self.blocks[self.open[-1]]].tag
        elif tag == "br":
            self.add(" ")
        if tag in VOID:
            return
        above, element = self.open[-1], len(self.kinds)
        self.kinds.append(kind(tag, attributes if tag != "a" or "class" in attributes else ""))
        self.parents.append(above)
        self.blocks.append(element if tag in BLOCKS else self.blocks[above])
        self.open.append(element)
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self.count[tag]:
            block = self.blocks[self.open[-1]]
            # An inline tag closes nothing outside its own block.
            if tag in BLOCKS or self.kinds[next(e for e in reversed(self.open) if e == block or self.kinds[e].tag == tag)].tag == tag:
                self.close(tag)

    def clean(self) -> tuple[list[bool], list[bool]]:
        """Which elements' own text can be main text, and which of them lie in an article."""
        n, kinds, parents = len(self.kinds), self.kinds, self.parents
        holds = [k.tag in ("article", "main", "h1") and not k.aside for k in kinds]
        for e in range(n - 1, 0, -1):
            if holds[e] and (kinds[e].wraps or not kinds[e].aside):
                holds[parents[e]] = True
        clean, article, header = [True] * n, [False] * n, [False] * n
        for e in range(1, n):
            above, k = parents[e], kinds[e]
            clean[e] = clean[above] and (not k.aside or (k.wraps and holds[e]))
            article[e] = clean[e] and (article[above] or k.tag in ("article", "main"))
        articles = any(article)
        for e in range(1, n):
            above = parents[e]
            header[e] = header[above] or kinds[e].header
            if header[e] and kinds[e].tag in HEADINGS:
                # The article's own header holds its title; the page's header lies outside.
                header[e] = not (article[e] if articles else kinds[parents[above]].tag not in ("html", "body"))
        return [a and not b for a, b in zip(clean, header)], article

    def container(self) -> tuple[str, int]:
        """Path of the innermost container with most of the clean text and all main headings, and the text's weight."""
        n, (clean, article) = len(self.kinds), self.clean()
        weight, linked = [0] * n, [False] * n
        titles = [int(k.tag == "h1" and c) for k, c in zip(self.kinds, clean)]
        for e in range(1, n):
            linked[e] = linked[self.parents[e]] or self.kinds[e].tag == "a"
        for e, text, _ in self.pieces:
            if clean[e] and not linked[e]:
                weight[e] += len(text.strip()) * (ARTICLE_WEIGHT if article[e] else 1)
        for e in range(n - 1, 0, -1):
            weight[self.parents[e]] += weight[e]
            titles[self.parents[e]] += titles[e]
        best = 0
        for e in range(1, n):
            if self.kinds[e].step and weight[e] and weight[e] >= MAIN_SHARE * weight[0] and titles[e] == titles[0]:
                best = e
        steps = []
        while best:
            steps.append(self.kinds[best].step)
            best = self.parents[best]
        return "/".join(filter(None, reversed(steps))), weight[0]

    def text(self, path: str) -> str:
        """The clean text in all containers with this path, one line a block; empty if there is none."""
        steps = path.split("/") if path else []
        # How many steps of the path lead to an element, or -1 off the path.
        met = [0] * len(self.kinds)
        for e in range(1, len(met)):
            met[e], step = met[self.parents[e]], self.kinds[e].step
            if step and 0 <= met[e] < len(steps):
                met[e] = met[e] + 1 if step == steps[met[e]] else -1
        clean, _ = self.clean()
        kept = ((text, block) for e, text, block in self.pieces if met[e] == len(steps) and clean[e])
        lines = (" ".join("".join(text for text, _ in block).split()) for _, block in groupby(kept, lambda piece: piece[1]))
        return "\n".join(filter(None, lines))


def page_host(pages: DataFrame) -> DataFrame:
    """The pages with their host in lower case, null if the url has none."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))


def agreed_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each host name; of equal ones, that with more text, then the first by name."""

    def name_container(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html).container() for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([path for path, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                ["host", "path", "weight"],
            )

    named = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html").mapInArrow(name_container, "host string, path string, weight long")
    votes = named.where("weight > 0").groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("weight").alias("weight"))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("pages"), -F.col("weight"), "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page: page_id, url and text, one line for each block of the page.

    Takes page_id, url and html (other columns are ignored), one row for each
    input row. Menus, headers, footers, sidebars, notices, adverts, forms and
    reader comments are left out, white space becomes single spaces, and
    character references are decoded. A null or empty page has an empty text.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = page_host(pages)
    agreed = broadcast_if_small(agreed_paths(pages).checkpoint())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
                page = Page(html or "")
                texts.append((page.text(path) if path is not None else "") or page.text(page.container()[0]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string")
