"""Main text of web pages: a linear-chain conditional random field over the page's leaf blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import read_table
from rxcost.llm.page_samples import CONTENT, CUES, MARK, REGIONS, labelled_pages

TRAINING_PAGES = 900
# Share of the training pages whose regions have neither telling names nor telling elements.
NAMELESS = 0.3
SEED = 3
STEPS = 150
RATE = 0.15
PENALTY = 1e-3

# Elements inside a line of text; every other element begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
SILENT = frozenset("script style noscript template title svg canvas iframe object select textarea audio video".split())
# Elements that end when one of the listed elements begins.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Elements that keep what they hold from ending elements outside them.
WALLS = frozenset("table ul ol dl body article section div".split())
# For a beginning element, the open ones that it ends; any block ends a paragraph.
ENDS = {tag: {"p"} | {was for was, by in ENDED_BY.items() if tag in by} for tag in set().union(*ENDED_BY.values())}
# Elements that hold one piece of text or a list of them; all others, such as div, hold a region of the page.
PIECES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot caption table ul ol dl blockquote pre figure figcaption hr".split())
# Elements that say something about the text in them.
TELLING = PIECES | frozenset(
    "body main article section div nav header footer aside form fieldset label button details summary menu dialog address legend".split()
)
# Features that tell what kind of region a text lies in; where none is present, its place has to.
KINDS = frozenset(["region", "content", *(f"in {tag}" for tag in "article main nav header footer aside form".split())])
CUE_WORDS = frozenset(re.findall(r"\w{5,}", CUES))
# Blocks longer than this many characters are not searched for words that are typical of menus, notices and footers.
SHORT = 240

# Known names with the features they stand for.
HINTS = {name: {f"name {name}", "content"} for name in CONTENT.split()} | {
    name: {f"name {name}", f"region {kind}", "region"} for kind, names in REGIONS.items() for name in names.split()
}


@lru_cache(maxsize=50_000)
def named_hints(names: str) -> frozenset[str]:
    """Features of the names in an element's class, id and role; long ones count inside longer words too."""
    # Letters between digits come from generated names such as x0ad9.
    words = re.findall(r"(?<![a-z0-9])([a-z]+)\d*(?![a-z0-9])", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    found = set()
    for hint, features in HINTS.items():
        if any(w == hint or len(hint) > 4 and (w.startswith(hint) or w.endswith(hint)) for w in words):
            found |= features
    return frozenset(found)


@dataclass
class Element:
    tag: str
    features: frozenset[str]
    region: int = 0
    silent: bool = False
    main: bool = False


@dataclass
class Block:
    """Text of a leaf block, the features of the elements around it, and its label if the page is marked."""

    text: str
    around: frozenset[str]
    linked: int
    region: int
    main: bool
    place: tuple[str, ...] = ()


@dataclass
class BlockReader(HTMLParser):
    """Cuts a page into leaf blocks in page order, closing what authors leave open.

    The depths of open elements are kept by tag, so a page takes time in proportion to its length, however deep it is.
    """

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", frozenset())]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.holders = [0]  # depths of the open elements that are not inline
        self.regions = [0]  # the region around each region; the page is the first
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = self.open[self.holders[-1]]
                self.blocks.append(Block(text, holder.features, self.linked, holder.region, holder.main))
            self.pieces, self.linked = [], 0

    def begin(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        if element.tag not in INLINE:
            self.holders.append(len(self.open))
        self.open.append(element)

    def close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.depths[element.tag].pop()
            if element.tag not in INLINE:
                self.holders.pop()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
            self._end_implied(ENDS.get(tag, {"p"}))
        if tag in VOID:
            return
        around = self.open[-1]
        if tag in INLINE:
            self.begin(Element(tag, around.features, around.region, around.silent, around.main))
            return
        given = dict(attrs)
        names = " ".join(given[k] for k in ("class", "id", "role") if given.get(k))
        features = named_hints(names) if names else frozenset()
        if tag in TELLING:
            features |= {f"in {tag}"}
        if "hidden" in given:
            features |= {"hidden"}
        features = around.features if features <= around.features else around.features | features
        region = around.region
        if tag not in PIECES:
            self.regions.append(region)
            region = len(self.regions) - 1
        self.begin(Element(tag, features, region, around.silent or tag in SILENT, around.main or MARK in given))

    def _end_implied(self, ends: set[str]) -> None:
        ended = max((self.depths[t][-1] for t in ends if self.depths[t]), default=0)
        if ended and all(not self.depths[t] or self.depths[t][-1] < ended for t in WALLS):
            self.close_to(ended)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        depths = self.depths.get(tag)
        if depths and (tag not in INLINE or depths[-1] > self.holders[-1]):
            self.close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.pieces.append(data)
            if self.depths["a"]:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    place_blocks(reader.blocks, reader.regions)
    return reader.blocks


def place_blocks(blocks: list[Block], around: list[int]) -> None:
    """Tell for each block without a telling name around it how it lies to the region with most of the page's text.

    ``around`` has the region around each region. One that holds a single block counts as part of the region around it.
    """
    held = [0] * len(around)
    for block in blocks:
        held[block.region] += 1
    for region in range(len(around) - 1, 0, -1):
        held[around[region]] += held[region]
    part_of = list(range(len(around)))
    for region in range(1, len(around)):
        if held[region] < 2:
            part_of[region] = part_of[around[region]]
    text, linked = defaultdict(int), defaultdict(int)
    for block in blocks:
        text[part_of[block.region]] += len(block.text)
        linked[part_of[block.region]] += min(block.linked, len(block.text))
    if not blocks:
        return
    prose = {region: size - linked[region] for region, size in text.items()}
    total, largest = sum(prose.values()) or 1, max(prose, key=prose.get)
    inside = [i for i, block in enumerate(blocks) if part_of[block.region] == largest]
    titled = {part_of[block.region] for block in blocks if "in h1" in block.around}
    for i, block in enumerate(blocks):
        if KINDS & block.around:
            continue
        region = part_of[block.region]
        where = "before" if i < inside[0] else "after" if i > inside[-1] else "beside" if region != largest else "in"
        said = block.text.lower() if len(block.text) <= SHORT else ""
        cues = len(CUE_WORDS.intersection(re.findall(r"\w+", said))) + ("(c)" in said)
        block.place = (
            f"{min(2, cues)} cues",
            f"{where} most text",
            f"region with {min(3, 5 * prose[region] // total)} fifths",
            f"region of {min(3, 4 * linked[region] // text[region])} quarters links",
            "with title" if region in titled else "without title",
            f"{where} {'alone' if region != block.region else 'among others'}",
        )


def text_features(block: Block) -> tuple[str, ...]:
    """What the text itself shows. It weighs differently where no telling name is around it."""
    words = block.text.count(" ") + 1
    alone = " unnamed" if block.place else ""
    return (
        *block.place,
        f"words {min(7, words.bit_length())}{alone}",
        f"linked {min(3, 4 * block.linked // len(block.text))}{alone}",
        ("sentence" if block.text[-1] in ".!?:…。\"”" else "no sentence") + alone,
        ("rights" if "©" in block.text else "no rights") + alone,
    )


@dataclass
class ExtractionModel:
    """Weights for "main text" of every feature, and of each label after each other (and at the start)."""

    weights: dict[str, float]
    follows: list[list[float]]
    begins: list[float]

    def __post_init__(self):
        self.known: dict[frozenset[str], float] = {}

    def score(self, block: Block) -> float:
        around = self.known.get(block.around)
        if around is None:
            around = self.known[block.around] = sum(self.weights.get(f, 0.0) for f in block.around)
            if len(self.known) > 50_000:
                self.known.clear()
        return around + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.follows
        out, inside = self.begins
        back = []
        for i, block in enumerate(blocks):
            if i:
                from_out, from_in = out + stay_out >= inside + leave, out + enter > inside + stay_in
                back.append((not from_out, not from_in))
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            inside += self.score(block)
        label = inside > out
        labels = [label]
        for steps in reversed(back):
            label = steps[label]
            labels.append(label)
        return labels[::-1][: len(blocks)]


def train(pages: list[str], steps: int = STEPS) -> ExtractionModel:
    """Fit by gradient ascent on the pages' conditional likelihood; pages mark their main text with ``data-main``."""
    read = [b for b in map(leaf_blocks, pages) if b]
    names = sorted({f for blocks in read for b in blocks for f in (*b.around, *text_features(b))})
    column = {name: i for i, name in enumerate(names)}
    length, count = max(map(len, read)), len(read)
    here = np.zeros((length, count), bool)
    truth = np.zeros((length, count))
    x = np.zeros((length, count, len(names)), np.float32)
    for p, blocks in enumerate(read):
        for i, block in enumerate(blocks):
            here[i, p], truth[i, p] = True, block.main
            x[i, p, [column[f] for f in (*block.around, *text_features(block))]] = 1
    rows, labels = x[here], truth[here]
    pairs = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            pairs[a, b] = (here[1:] & (truth[:-1] == a) & (truth[1:] == b)).sum()
    firsts = np.array([(truth[0] == 0).sum(), (truth[0] == 1).sum()], float)
    size = len(names)
    fitted, mean, square = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, steps + 1):
        scores = np.zeros((length, count))
        scores[here] = rows @ fitted[:size].astype(np.float32)
        inside, moves, start = _expected(scores, here, fitted[size : size + 4].reshape(2, 2), fitted[size + 4 :])
        slope = np.concatenate((rows.T @ (labels - inside[here]), (pairs - moves).ravel(), firsts - start))
        slope = slope / count - PENALTY * fitted
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        fitted += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {n: float(w) for n, w in zip(names, fitted[:size])}
    return ExtractionModel(weights, fitted[size : size + 4].reshape(2, 2).tolist(), fitted[size + 4 :].tolist())


def _expected(scores: np.ndarray, here: np.ndarray, follows: np.ndarray, begins: np.ndarray):
    """Expected labels, label pairs and first labels of all pages at once (forward-backward in logarithms)."""
    length, count = scores.shape
    local = np.stack((np.zeros_like(scores), scores), axis=2)
    forward, backward = np.zeros((length, count, 2)), np.zeros((length, count, 2))
    forward[0] = begins + local[0]
    for i in range(1, length):
        reached = np.logaddexp(forward[i - 1, :, :1] + follows[0], forward[i - 1, :, 1:] + follows[1]) + local[i]
        forward[i] = np.where(here[i][:, None], reached, forward[i - 1])
    for i in range(length - 2, -1, -1):
        ahead = (backward[i + 1] + local[i + 1])[:, None, :] + follows
        backward[i] = np.where(here[i + 1][:, None], np.logaddexp(ahead[..., 0], ahead[..., 1]), 0)
    total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
    chances = np.exp(forward + backward - total[None, :, None])
    moves = forward[:-1, :, :, None] + follows + (local[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None]
    return chances[..., 1], np.exp(np.where(here[1:, :, None, None], moves, -np.inf)).sum(axis=(0, 1)), chances[0].sum(axis=0)


@lru_cache(maxsize=1)
def default_model() -> ExtractionModel:
    return train(labelled_pages(TRAINING_PAGES, SEED, NAMELESS))


def main_text(html: str | None, model: ExtractionModel) -> str:
    """The main blocks in page order, parted by empty lines; empty for a null or empty page."""
    blocks = leaf_blocks(html or "")
    return "\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main) if blocks else ""


def extract_main_text(pages: DataFrame, html_col: str = "html", model: ExtractionModel | None = None) -> DataFrame:
    """``pages`` with the column ``main_text`` in place of ``html_col``, taken from the whole of each page.

    A page without main text, an empty or null one gives an empty text. ``model`` may be trained on pages of
    one's own; the default learns from made-up layouts.
    """
    fitted = model or default_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, fitted) for html in batch], dtype=object)

    others = [F.col(c) for c in pages.columns if c not in (html_col, "main_text")]
    return pages.select(*others, extract(F.col(html_col)).alias("main_text"))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
