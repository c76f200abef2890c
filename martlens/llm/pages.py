"""Main text of web pages by two passes of rules over text blocks.

A page is cut into blocks at its block elements.  The first pass decides what it can: blocks inside menus,
footers, adverts, forms and the like are out, as are blocks that consist of links or have hardly any function words;
long blocks with as many function words as running text has are in.  Short and unclear blocks stay open, and the second
pass gives each the decision of its nearest decided neighbours; a menu or footer says nothing of the text next to it.
An article element keeps together: with running text in it,
all its blocks are in; without, it is a teaser, and out if the page has running text elsewhere.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, elements whose content is never text, and single tags.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>"""
    r"""|<(?P<skip>script|style|noscript|template|svg|math|iframe|object|select|textarea|button|head|title)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\s+|/|"[^"]*"|'[^']*'|[^\s'">/])*)>""",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that can hold blocks; paragraphs and list items often lack their end tags.
CONTAINERS = BLOCKS - frozenset("p li dd dt hr h1 h2 h3 h4 h5 h6 tr".split())
OUTSIDE = frozenset("nav aside footer form menu dialog fieldset".split())
# Parts of class, id and role values that name what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login"
    " menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted recommended related replies search"
    " share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget alert respond complementary contentinfo".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")
# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or that the this to was we were which with you"
    " aber als auch auf aus bei das dass dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von werden wie zu zum"
    " au aux avec ce ces dans de du elle en est et il la le les ne nous ont par pas pour qui que sa son sont sur un une"
    " al con como del el entre esta está los las lo más no para pero por se sin su sus una y"
    " che di e gli i nel non per più sono um uma os do da dos das em ao não het een van voor niet zijn op dat".split()
)
SHORT, LONG = 70, 200
FEW = 0.05  # share of function words below which a longer block is no running text


@dataclass
class Block:
    article: int  # number of the article element around it, 0 if there is none
    out: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def is_surrounding(name: str, attributes: str, inside: bool) -> bool:
    """True for elements that hold no part of the article; an article's own header belongs to it."""
    if name in OUTSIDE or (name == "header" and not inside):
        return True
    if "=" not in attributes and "hidden" not in attributes.lower():
        return False
    words = {w.lower() for found in NAMED.findall(attributes) for w in PARTS.findall("".join(found))}
    return bool(words & SURROUNDINGS) or ("header" in words and not inside and name != "body") or bool(HIDDEN.search(attributes))


def page_blocks(page: str) -> list[Block]:
    """All text blocks of a page, in order."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, bool]] = []  # name, article, out
    links, at, articles, current = 0, 0, 0, Block(0, False, False)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            current.parts.append(text)
            current.linked += len(text.strip()) if links else 0

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            links = 0 if tag["close"] else 1
        elif name in ("br", "td", "th", "option", "img"):
            current.parts.append(" ")
        elif name in BLOCKS:
            blocks.append(current)
            links = 0
            _, article, out = open_[-1] if open_ else ("", 0, False)
            if tag["close"]:
                if any(o[0] == name for o in open_):
                    while open_.pop()[0] != name:
                        pass
                _, article, out = open_[-1] if open_ else ("", 0, False)
                current = Block(article, out, False)
            else:
                out = out or is_surrounding(name, tag["attributes"], article > 0)
                if not article and (name == "article" or 'itemprop="articlebody"' in tag["attributes"].lower()):
                    articles += 1
                    article = articles
                if name in CONTAINERS and not tag["attributes"].endswith("/"):
                    open_.append((name, article, out))
                current = Block(article, out, name[0] == "h" and name[1:].isdigit())
    add(page[at:])
    blocks.append(current)
    return [b for b in blocks if b.parts and b.text()]


def main_text(page: str) -> str:
    """The article's blocks, one per line; empty if there is none."""
    blocks = page_blocks(page)
    kept: list[bool | None] = []
    for block in blocks:
        text = block.text()
        if block.out:
            kept.append(False)
        elif block.linked > 0.5 * len(text):
            kept.append(False)
        elif len(text) < SHORT or block.heading:
            kept.append(None)
        else:
            words = [w.lower() for w in WORD.findall(text)]
            density = sum(w in STOP_WORDS for w in words) / max(1, len(words))
            kept.append(True if density >= (0.12 if len(text) >= LONG else 0.2) else False if density < FEW else None)
    running = {block.article for block, decided in zip(blocks, kept, strict=True) if decided}
    for k, block in enumerate(blocks):
        if block.article and not block.out:
            kept[k] = block.article in running or not running
    # Articles are decided as a whole, and marked surroundings by their markup: neither says anything of open blocks nearby.
    silent = [bool(block.article) or block.out for block in blocks]
    before: list[tuple[int, bool]] = []
    last = (-(10**9), False)
    for k, decided in enumerate(kept):
        last = last if decided is None or silent[k] else (k, decided)
        before.append(last)
    following, lines = (10**9, False), []
    for k in reversed(range(len(blocks))):
        if kept[k] is None:
            (b, one), (a, other) = before[k], following
            nearer = one if k - b < a - k else other
            keep = other if blocks[k].heading else (one and other) or (one != other and nearer)
        else:
            following, keep = following if silent[k] else (k, kept[k]), kept[k]
        if keep:
            lines.append(blocks[k].text())
    return "\n".join(reversed(lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text``, the main text, and ``n_chars``; null html has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
