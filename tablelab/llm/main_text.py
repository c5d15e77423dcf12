"""Main text of web pages, from a tree-structured graphical model over their blocks.

A page is read as a tree of block elements. Each block is either content or not; that choice explains the
block's own features (names in its attributes, how much text it has and how much of it is links) and depends, by the
block's kind, on the choice for its parent. Messages passed up the tree and down again give every block's exact probability of
being content. Texts of likely blocks, in page order, are the main text.

The model is trained by counting over pages that label themselves: those that mark up their article as such. What a
few names mean by themselves (menus, notices, forms, comments) is given as prior counts, so that
blocks which the training pages lack are still judged well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import pieces

TRAINING_PAGES = 2000
PRIOR = 200.0
#: Chance of content under a parent that is not, and one that is, before any training page is counted.
INHERITED, ARTICLE, NEVER = (0.08, 0.95), (0.9, 0.98), (0.01, 0.02)

#: Most that the amount of text, or of links, may say about a block: short texts and long ones occur everywhere.
MAX_AMOUNT_ODDS = 1.5

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a page never shows as text, or shows only as controls.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title"
#: Open elements that a new element of the same group ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Names of elements, classes and roles that hold the article, and of those that never do.
CONTENT_NAMES = frozenset("article main articlebody".split())
OTHER_NAMES = frozenset(
    "nav navigation menu footer aside sidebar complementary form search login newsletter subscribe signup ad ads advert advertisement sponsored "
    "promo banner cookie cookies consent notice alert popup modal dialog comment comments disqus reply replies share social related "
    "recommended breadcrumb breadcrumbs pagination pager widget".split()
)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*+(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<names>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Last parts of a name that only say what kind of holder a block is, and first parts of names that tell what a page has.
_HOLDERS = frozenset("area bar block body box buttons container content group inner item items link links list outer panel section slot unit wrap wrapper".split())
_STATES = frozenset("has is no with without".split())


def attribute_names(value: str) -> set[str]:
    """What the names in an attribute call their block.

    A compound name is about its last part: `site-footer` is a footer and `comment-list` holds comments, but `comments-open`
    or `has-sidebar` only describe a block. Their parts count as names without a meaning of their own.
    """
    found = set()
    for name in value.split():
        parts = [part.lower() for part in _PARTS.findall(name)]
        found.update(part for part in parts if part not in OTHER_NAMES | CONTENT_NAMES)
        while len(parts) > 1 and parts[-1] in _HOLDERS:
            parts.pop()
        if parts and parts[0] not in _STATES:
            found.add(parts[-1])
    return found


class Block(NamedTuple):
    """A block element: its parent's place in the list of blocks (-1 for the root), tag and attribute names."""

    parent: int
    tag: str
    names: frozenset[str]

    @property
    def kind(self) -> str:
        """The block's telling name, such as `comments`, or else its tag."""
        telling = (self.names | {self.tag}) & (OTHER_NAMES | CONTENT_NAMES)
        return min(telling & OTHER_NAMES or telling, default=self.tag)


class PageModel(NamedTuple):
    """Log-odds of content for each feature, and by kind of block P(block is content | parent is not, parent is)."""

    features: dict[str, float]
    content: dict[str, tuple[float, float]]


def read_page(page: str) -> tuple[list[Block], list[tuple[int, str, int]]]:
    """The blocks of a page, and its texts in page order as (block, text, characters inside links)."""
    blocks, texts = [Block(-1, "root", frozenset())], []
    open_, held, linked, in_link, last = [0], [], 0, False, 0

    def end_text() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text and len(open_) == 1:
                blocks.append(Block(0, "p", frozenset()))
                texts.append((len(blocks) - 1, text, linked))
            elif text:
                texts.append((open_[-1], text, linked))
            held.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > last:
            held.append(page[last : token.start()])
            linked += in_link * (token.start() - last)
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            end_text()
            if not token["end"]:
                ended = SIBLINGS.get(tag, {"p"})
                while blocks[open_[-1]].tag in ended:
                    open_.pop()
                names = set().union(*(attribute_names("".join(found)) for found in _NAMES.findall(token["names"])))
                blocks.append(Block(open_[-1], tag, frozenset(names)))
                if tag != "hr":
                    open_.append(len(blocks) - 1)
            else:
                depth = next((at for at in range(len(open_) - 1, 0, -1) if blocks[open_[at]].tag == tag), 0)
                if depth:
                    del open_[depth:]
    if last < len(page):
        held.append(page[last:])
    end_text()
    return blocks, texts


def block_features(blocks: list[Block], texts: list[tuple[int, str, int]]) -> list[list[str]]:
    """What the model sees of each block."""
    length, linked = [0] * len(blocks), [0] * len(blocks)
    for at, text, inside in texts:
        length[at] += len(text)
        linked[at] += inside
    return [
        [f"name {name}" for name in block.names - OTHER_NAMES - CONTENT_NAMES]
        + ([f"length {length[at].bit_length() // 2}", f"links {min(4, 4 * linked[at] // length[at])}"] if length[at] else [])
        for at, block in enumerate(blocks)
    ]


def own_labels(blocks: list[Block]) -> list[int] | None:
    """1 for blocks inside a marked-up article and outside menus, notices and the like; None if the page marks up none."""
    labels, found = [0], False
    for block in blocks[1:]:
        names = block.names | {block.tag}
        inside = labels[block.parent] or bool(names & CONTENT_NAMES)
        found |= inside
        labels.append(int(inside and not names & OTHER_NAMES))
    return labels if found else None


def content_chances(model: PageModel, blocks: list[Block], features: list[list[str]]) -> list[float]:
    """Each block's probability of being content given the whole page, by sum-product messages up and down the tree."""
    odds = [exp(max(-30.0, min(30.0, sum(model.features.get(name, 0.0) for name in own)))) for own in features]
    given = [model.content.get(block.kind, INHERITED) for block in blocks]
    up = [(1.0, 1.0)] * len(blocks)
    no, yes = [1.0] * len(blocks), odds
    for at in range(len(blocks) - 1, 0, -1):
        (low, high), total = given[at], no[at] + yes[at]
        a, b = no[at] / total, yes[at] / total
        up[at] = ((1 - low) * a + low * b, (1 - high) * a + high * b)
        parent = blocks[at].parent
        no[parent], yes[parent] = no[parent] * up[at][0], yes[parent] * up[at][1]
        scale = no[parent] + yes[parent]
        no[parent], yes[parent] = no[parent] / scale, yes[parent] / scale
    chances = [0.0] * len(blocks)
    for at in range(1, len(blocks)):
        (low, high), parent = given[at], chances[blocks[at].parent]
        a, b = (1 - parent) / up[at][0], parent / up[at][1]
        content, other = (a * low + b * high) * yes[at], (a * (1 - low) + b * (1 - high)) * no[at]
        chances[at] = content / (content + other)
    return chances


def main_text(model: PageModel, page: str | None) -> str:
    """The texts of likely content blocks, joined by single spaces; empty for a null page."""
    blocks, texts = read_page(page or "")
    chances = content_chances(model, blocks, block_features(blocks, texts))
    return " ".join(text for at, text, _ in texts if chances[at] >= 0.5)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            blocks, texts = read_page(page)
            labels = own_labels(blocks)
            if labels:
                counts.update(
                    (f"kind {block.kind} {labels[block.parent]}", label) for block, label in zip(blocks[1:], labels[1:], strict=True)
                )
                counts.update((name, label) for own, label in zip(block_features(blocks, texts), labels, strict=True) for name in own)
    rows = [(name, label, count) for (name, label), count in counts.items()]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], names=["name", "label", "count"]
    )


def fit_pages(pages: DataFrame, sample_pages: int = TRAINING_PAGES) -> PageModel:
    """Train on about `sample_pages` whole pages, chosen by a hash of their text; pages that label nothing do not count.

    Without any labelled page, the prior counts alone make the model.
    """
    usable = pages.where("html IS NOT NULL").select(F.col("html").cast("string").alias("html"))
    share = sample_pages / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30))
    counted = sample.mapInArrow(_count, "name string, label int, count long").groupBy("name", "label").agg(F.sum("count").alias("count"))
    counts: Counter[tuple[str, int]] = Counter({(row["name"], row["label"]): row["count"] for row in counted.collect()})
    content = {}
    for kind in {name.split()[1] for name, _ in counts if name.startswith("kind ")} | OTHER_NAMES | CONTENT_NAMES:
        before = ARTICLE if kind in CONTENT_NAMES else NEVER if kind in OTHER_NAMES else INHERITED
        seen = [[counts[f"kind {kind} {parent}", label] for label in (0, 1)] for parent in (0, 1)]
        content[kind] = tuple((yes + PRIOR * chance) / (no + yes + PRIOR) for (no, yes), chance in zip(seen, before, strict=True))
    totals = [sum(count for (name, own), count in counts.items() if name.startswith("length ") and own == label) + PRIOR for label in (0, 1)]
    features = {
        name: log((counts[name, 1] + 1) / totals[1]) - log((counts[name, 0] + 1) / totals[0])
        for name in {name for name, _ in counts}
        if not name.startswith("kind ")
    }
    features = {
        name: odds if name.startswith("name ") else max(-MAX_AMOUNT_ODDS, min(MAX_AMOUNT_ODDS, odds))
        for name, odds in features.items()
    }
    return PageModel(features, content)


def extract_main_text(model: PageModel, pages: DataFrame) -> DataFrame:
    """Add the main text of every whole page.

    `pages` needs `page_id`, `url` and `html`; other columns are ignored. Returns one row per input row: `page_id`, `url`, `text`
    (character references decoded, white space inside a block made single spaces, blocks joined by a space) and `n_chars`.
    A null or empty page, or one without content, has an empty text. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = pa.array([main_text(model, page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of `pages`, with a model trained on a sample of them."""
    pages = read_table(spark, base_dir, "pages")
    return extract_main_text(fit_pages(pages), pages)
