"""The main text of web pages, as the maximum-scoring run of their words and tags.

A page becomes a sequence of text blocks.  Words score positive, or negative
where their links or the names of the elements around them mark page furniture,
and every tag costs a little.  One linear scan finds the contiguous run of
blocks with the highest score.  The run is widened to the element that holds it,
and furniture inside it is left out.

A name alone doesn't condemn an element: one that holds most of the page's plain
text along with its article or headline is a wrapper, such as a form around the
whole page or a layout named after its sidebar.  Its name then counts for nothing.

The weights come from labelled pages: those whose own markup labels the article
with exactly one ``article`` element.  Names in FURNITURE weigh at most FURNITURE_WEIGHT,
whatever is learned: many sites put comments and adverts inside that element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.sampling import bounded_sample

#: Names of elements, classes, ids and roles that mark what isn't the article.
FURNITURE = frozenset(
    """ad ads advert adverts advertisement advertisements advertising aside banner breadcrumb breadcrumbs button
    comment comments complementary contentinfo consent cookie cookies copyright dialog discussion disqus footer form
    gdpr head header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promotion reactions recommended related replies reply respond search select share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget""".split()
)
FURNITURE_WEIGHT = -2.0
#: Elements that hold most of a page's text can still be these.
_NEVER_WRAPS = frozenset("comment comments discussion disqus reactions recommended related replies reply respond".split())
_NEVER_WRAPS_TAGS = frozenset("aside footer head nav".split())
#: Names of elements that hold an article and all that belongs to it.
_CONTENT = frozenset("article content entry post story".split())
#: Elements that hold text rather than parts of a page.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
#: Elements that don't end a block of text.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/])(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+(?<=/)>"  # closes itself, so it holds nothing
    r"|<(?P<raw>script|style|template|noscript|svg|math|iframe|object|textarea|select|button)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text without a block boundary: its words, tags before it and the names around it."""

    text: str
    words: int
    linked: int
    tags: int
    element: int
    article: bool
    names: frozenset = frozenset()


@dataclass
class Element:
    """An element that can hold blocks: its parent's number (-1: none), tag, and what its names say."""

    parent: int
    tag: str
    names: frozenset
    content: bool


@dataclass
class Weights:
    """What a word, a linked word and a tag score, and a word inside an element of each name."""

    word: float = 1.0
    linked: float = -1.0
    tag: float = -0.2
    names: dict = field(default_factory=lambda: dict.fromkeys(FURNITURE, FURNITURE_WEIGHT))


def _element(parent: int, tag: str, attributes: str, in_article: bool) -> Element:
    """The element with the names that say what it is for."""
    found, content = set(), tag in ("article", "main")
    if tag in ("html", "body", "main", "article"):
        return Element(parent, tag, frozenset(), content)
    if attributes:
        for groups in _NAMED.findall(attributes):
            for name in "".join(groups).split():
                parts = [p.lower() for p in _NAME_PART.findall(name)]
                content |= bool(_CONTENT & set(parts))
                if tag in _TEXT and not FURNITURE.issuperset(parts):
                    continue  # a paragraph can be about what is furniture elsewhere
                found |= {p for before, p in zip(["", *parts], parts) if before not in ("has", "no", "with", "without")}
        if _HIDDEN.search(attributes):
            found.add("dialog")
    found.discard("head")
    if in_article or content:
        found.discard("header")  # that of the article holds its headline
    elif tag == "header":
        found.add(tag)
    return Element(parent, tag, frozenset(found | ({tag} & FURNITURE - {"header"})), content and not found & FURNITURE)


def _chain(elements: list[Element], element: int) -> list[int]:
    """The element and those around it, from the inside out."""
    chain = []
    while element >= 0:
        chain.append(element)
        element = elements[element].parent
    return chain


def _name_blocks(found: list[Block], elements: list[Element], marks: list[tuple[str, int]]) -> None:
    """Give each block the names around it, without those of wrappers.

    ``marks`` holds the places of articles and headlines.
    """
    chains = {e: _chain(elements, e) for e in {b.element for b in found} | {e for _, e in marks}}
    never = {i for i, e in enumerate(elements) if e.names & _NEVER_WRAPS or e.tag in _NEVER_WRAPS_TAGS}
    plain, total = Counter(), 0
    for block in found:
        if never.isdisjoint(chains[block.element]):
            total += block.words - block.linked
            plain.update(dict.fromkeys(chains[block.element], block.words - block.linked))
    places: dict[str, list[list[int]]] = {}
    for kind, element in marks:
        if never.isdisjoint(chains[element]) and (kind != "h1" or all(elements[e].tag != "header" for e in chains[element])):
            places.setdefault("h1" if kind == "h1" else "article", []).append(chains[element])
    marked = places.get("article") or places.get("h1")
    around = marked and {e for chain in marked for e in chain}
    wrappers = {e for e, n in plain.items() if elements[e].names and 2 * n > total and (not around or e in around)}
    for block in found:
        block.names = frozenset().union(*(elements[e].names for e in chains[block.element] if e not in wrappers))


def blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The page's text blocks in order, and the elements around them."""
    found: list[Block] = []
    elements: list[Element] = []
    stack: list[int] = []
    marks: list[tuple[str, int]] = []
    parts: list[str] = []
    articles = linked = tags = at = 0
    in_link = False

    def close() -> None:
        nonlocal parts, linked, tags
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append(Block(text, text.count(" ") + 1, linked, tags, stack[-1] if stack else -1, articles > 0))
            tags = 0
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for match in _TAG.finditer(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        name = match["name"]
        if not name:
            continue
        name, ends = name.lower(), bool(match["end"])
        if name == "br":
            parts.append(" ")
            continue
        tags += 1
        if name == "a":
            in_link = not ends
        if name in _INLINE and (ends or not match["rest"]):
            if ends and stack and elements[stack[-1]].tag == name:
                close()
                stack.pop()
            continue
        parent = stack[-1] if stack else -1
        if name in _INLINE:
            if name in _VOID or name == "a":
                continue
            own = _element(parent, name, match["rest"], articles > 0)
            if own.names & FURNITURE:
                close()
                stack.append(len(elements))
                elements.append(own)
            continue
        close()
        if ends:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if elements[stack[i]].tag == name), None)
            if depth is not None:
                articles -= sum(elements[e].tag == "article" for e in stack[depth:])
                del stack[depth:]
        elif name not in _VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and elements[parent].tag == name:
                stack.pop()  # its end tag may be left out
                parent = stack[-1] if stack else -1
            stack.append(len(elements))
            elements.append(_element(parent, name, match["rest"], articles > 0))
            articles += name == "article"
            if name in ("article", "main", "h1"):
                marks.append((name, stack[-1]))
    add(page[at:])
    close()
    _name_blocks(found, elements, marks)
    return found, elements


def _name_weight(block: Block, weights: Weights) -> float:
    return min((weights.names.get(n, 0.0) for n in block.names), default=0.0)


def _widened(found: list[Block], elements: list[Element], kept: list[bool], chosen: tuple[int, int]) -> tuple[int, int]:
    """The run ``chosen``, widened within the innermost element that holds nine tenths of its words.

    That takes in what scores too little by itself, such as a short last paragraph
    or a list of links.  Where the element isn't known to hold an article, blocks
    of links alone aren't taken in: they may be a menu.
    """
    inside = Counter()
    chains = {b.element: _chain(elements, b.element) for b in found}
    run = [i for i in range(*chosen) if kept[i]]
    for i in run:
        inside.update(dict.fromkeys(chains[found[i].element], found[i].words))
    words = sum(found[i].words for i in run)
    longest = max((found[i] for i in run), key=lambda b: b.words)
    holder = next((e for e in chains[longest.element] if 10 * inside[e] >= 9 * words and elements[e].tag not in _TEXT), None)
    if holder is None or elements[holder].tag in ("html", "body"):
        return chosen
    own = [i for i, b in enumerate(found) if kept[i] and holder in chains[b.element] and (elements[holder].content or b.words > b.linked)]
    return min(chosen[0], own[0]), max(chosen[1], own[-1] + 1)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the best run of blocks; empty for a page without text or without a positive run."""
    found, elements = blocks(page or "")
    kept = [_name_weight(b, weights) >= 0 for b in found]
    best = run = 0.0
    begin = 0
    chosen = (0, 0)
    for i, block in enumerate(found):
        if kept[i]:
            score = weights.word * (block.words - block.linked) + weights.linked * block.linked + max(weights.tag * block.tags, -0.5)
        else:
            # However long, furniture between two parts of an article costs no more than a word.
            score = max(_name_weight(block, weights) * block.words, -weights.word)
        if run <= 0:
            run, begin = 0.0, i
        run += score
        if run > best:
            best, chosen = run, (begin, i + 1)
    if best > 0:
        chosen = _widened(found, elements, kept, chosen)
    return " ".join(found[i].text for i in range(*chosen) if kept[i])


def learn_weights(pages: DataFrame, sample: int = 2_000) -> Weights:
    """Weights from the labelled pages among a sample of at most ``sample`` pages."""
    some = bounded_sample(pages.select("page_id", "url", "html"), ["page_id", "url"], sample)
    rows = some.filter(F.regexp_count(F.lower("html"), F.lit(r"<article[\s>]")) == 1).select("html").collect()
    inside, outside, words = Counter(), Counter(), Counter()
    for row in rows:
        for block in blocks(row["html"])[0]:
            (inside if block.article else outside).update(dict.fromkeys(block.names, block.words))
            words[block.article, "linked"] += block.linked
            words[block.article, "all"] += block.words
    weights = Weights()
    for name in FURNITURE | {n for n in inside | outside if inside[n] + outside[n] >= 5 * max(20, len(rows) // 20)}:
        prior = 1000 if name in FURNITURE else 1
        odds = math.log((inside[name] + 1) / (outside[name] + prior))
        learned = max(-3.0, odds) if odds < -1 else 0.0
        weights.names[name] = min(learned, FURNITURE_WEIGHT) if name in FURNITURE else learned
    if words[False, "linked"]:
        share = lambda side: (words[side, "linked"] + 1) / (words[side, "all"] + 1)
        weights.linked = max(-2.0, min(-0.2, math.log(share(True) / share(False)) / 2))
    return weights


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """The main text of every page (page_id, url, html), one row for each input row.

    Returns page_id, url, text and n_chars (its characters).  Character references
    are decoded, white space in a block becomes one space, and blocks are joined
    by one space.  A null or empty page has an empty text.  Without ``weights``
    they are learned from the labelled pages in ``pages``.
    """
    bound_batches(pages.sparkSession)
    weights = weights or learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
