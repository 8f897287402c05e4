"""Main text of web pages, told apart by a wrapper inferred for each host.

Pages of one host come from one template.  A wrapper is an expression that all
of them match, made of elements, fixed texts, slots for texts that differ,
optional elements and repeated groups, but no alternatives.  It is inferred by
aligning the token streams of different pages one after another: where two
texts differ, a slot takes their place; where one page goes on with elements
like the last ones, these become a repeated group; and what one page has and
the other lacks is optional.

The wrapper tells which element holds the articles and which texts in it come
from the template.  Where a host has no ``article`` or ``main`` element, the
article is the innermost element of a page that holds all its text outside the
template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import shared_dir

# Different pages of a host that its wrapper is aligned from at most, the ones with the smallest hashes.
WRAPPER_PAGES = 24
# A template shows in so many different pages at least.
FIXED_ON = 3
# Wrappers are sent to all tasks up to this many bytes; beyond, pages are joined to them by shuffle.
BROADCAST_BYTES = 64 << 20
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<dead>script|style|noscript|template|svg|iframe|object|canvas|math)\b.*?(?:</(?P=dead)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)[^>]*+>
      | <[!?/a-z][^>]*+(?:>|\Z)
      | (?P<text>[^<]++|<)""", re.S | re.I | re.X)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same family ends.
_FAMILY = {"p": "p", "li": "li", "td": "td", "th": "td", "dt": "dd", "dd": "dd", "option": "option"}
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dt dd figcaption".split())
_CONTAINERS = frozenset("div section ul ol".split())
# Elements, and words in class, id and role names, of what surrounds an article.
_OUTSIDE = frozenset("head title nav footer aside form button select textarea fieldset label menu dialog".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer login menu nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Elements nested deeper are no part of wrappers; their texts belong to the one around them.
_WRAPPED_DEPTH = 100
# Elements that repeat together, as a term and its description do.
_LONGEST_GROUP = 4
_CLOSE, _OPEN, _ARTICLE, _TEXT = range(4)
_STREAM = np.dtype([("value", "<i8"), ("kind", "u1"), ("chars", "<i4")])


class Element(NamedTuple):
    """An open element: where it is in the markup, and what that says about its text."""
    tag: str
    place: int
    outside: bool = False
    # The article and main elements around it, outermost first, and a part of an article named like furniture.
    articles: tuple[int, ...] = ()
    furniture: int = 0
    holder: tuple | None = None
    depth: int = 0


class Block(NamedTuple):
    element: Element
    text: str


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed & (1 << 64) - 1) - (1 << 63)


def _names(attributes: str) -> tuple[set[str], set[str], str]:
    """Whole names of an element, the words in them, and its classes."""
    found = [(kind.lower(), value.strip("\"'")) for kind, value in _NAMED.findall(attributes)] if "=" in attributes else []
    whole = {name.lower() for _, value in found for name in value.split()}
    return whole, {w.lower() for _, value in found for w in _NAME_PARTS.findall(value)}, " ".join(
        value for kind, value in found if kind == "class")


def _entered(around: Element, tag: str, attributes: str, number: int) -> Element:
    whole, words, classes = _names(attributes)
    place = _hash(f"{tag} {classes}", around.place)
    if tag in ("article", "main"):
        return Element(tag, place, False, (*around.articles[-9:], place), 0, around.holder, around.depth + 1)
    named = not _OUTSIDE_NAMES.isdisjoint(whole)
    outside, furniture = around.outside or tag in _OUTSIDE, around.furniture
    if around.articles:
        # Names alone do not take anything out of an article.
        furniture = furniture or (place if named and tag in _CONTAINERS else 0)
    else:
        outside = outside or tag == "header" or named or tag in _CONTAINERS and not (_OUTSIDE_NAMES | {"header"}).isdisjoint(words)
    # A paragraph or heading is never all of an article.
    holder = around.holder if tag in _PROSE else (number, around.holder, around.holder[2] + 1 if around.holder else 0)
    return Element(tag, place, outside, around.articles, furniture, holder, around.depth + 1)


def parse(html: str | None) -> tuple[list[Block], np.ndarray]:
    """The page's blocks of text in order, and its stream of tokens without what is surely outside an article.

    Markup that is never closed, or cut off, ends where its parent does.
    """
    stack, found, parts, muted, stream = [Element("", 0)], [], [], [], []
    opened, number = Counter(), 0

    def wrapped(element: Element) -> bool:
        return not element.outside and 0 < element.depth <= _WRAPPED_DEPTH

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(stack[-1], text))
            if not stack[-1].outside:
                stream.append((_hash(text, stack[-1].place), _TEXT, len(text)))

    def leave() -> None:
        if wrapped(stack[-1]):
            stream.append((0, _CLOSE, 0))
        opened[stack.pop().tag] -= 1

    for token in _TOKEN.finditer(html or ""):
        text = token["text"]
        if text is not None:
            if not muted:
                parts.append(text)
            continue
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        ends = token["end"] or token["end2"]
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif ends and muted and muted[-1] == tag:
                muted.pop()
            elif not ends and tag not in _EMPTY and (muted or not stack[-1].articles and not _OUTSIDE_NAMES.isdisjoint(
                    _names(token["attributes"] or "")[0])):
                muted.append(tag)
            continue
        end_block()
        muted.clear()
        if ends:
            if opened[tag] > 0:
                while stack[-1].tag != tag:
                    leave()
                leave()
            continue
        while stack[-1].tag == "p" or (tag in _FAMILY and _FAMILY.get(stack[-1].tag) == _FAMILY[tag]) or (
                tag == "tr" and stack[-1].tag in ("td", "th", "tr")):
            leave()
        if tag not in _EMPTY:
            number += 1
            stack.append(_entered(stack[-1], tag, token["attributes"] or "", number))
            opened[tag] += 1
            if wrapped(stack[-1]):
                stream.append((stack[-1].place, _ARTICLE if tag in ("article", "main") else _OPEN, 0))
    end_block()
    while len(stack) > 1:
        leave()
    return found, np.array(stream, _STREAM)


class Part:
    """A part of a wrapper: an element or text, the pages that have it (as bits), and whether it repeats.

    A text with the value None is a slot.
    """

    def __init__(self, place: int, kind: int, pages: int, value: int | None = None, chars: int = 0):
        self.place, self.kind, self.pages, self.value, self.chars = place, kind, pages, value, chars
        self.repeats, self.inner = False, []

    def take_in(self, other: Part, repeats: bool = False) -> None:
        """Widens this part until it matches ``other``, too."""
        self.repeats |= repeats or other.repeats
        self.pages |= other.pages
        self.chars += other.chars
        if self.value != other.value:
            self.value = None
        self.inner = align(self.inner, other.inner)


def read_stream(stream: np.ndarray, page: int) -> list[Part]:
    """A page's tokens as the wrapper that matches only this page."""
    top = Part(0, _OPEN, 1 << page)
    around = [top]
    for value, kind, chars in stream.tolist():
        if kind == _CLOSE:
            around.pop()
        elif kind == _TEXT:
            around[-1].inner.append(Part(0, _TEXT, 1 << page, value, chars))
        else:
            around[-1].inner.append(Part(value, kind, 1 << page))
            around.append(around[-1].inner[-1])
    return top.inner


def _repeated(done: list[Part], ahead: list[Part], at: int) -> int:
    """Folds what comes next into the last parts if it is like them; returns how many parts that took."""
    for n in range(1, min(_LONGEST_GROUP, len(done), len(ahead) - at) + 1):
        if all(a.place == b.place for a, b in zip(done[-n:], ahead[at:at + n], strict=True)):
            for part, other in zip(done[-n:], ahead[at:at + n], strict=True):
                part.take_in(other, repeats=True)
            return n
    return 0


def align(one: list[Part], other: list[Part]) -> list[Part]:
    """The parts that match both sequences.  Where they differ, a repeated group is tried first, then an optional part."""
    done: list[Part] = []
    i = j = 0
    while i < len(one) or j < len(other):
        if i < len(one) and j < len(other) and one[i].place == other[j].place:
            one[i].take_in(other[j])
            done.append(one[i])
            i, j = i + 1, j + 1
        elif j < len(other) and (n := _repeated(done, other, j)):
            j += n
        elif i < len(one) and (n := _repeated(done, one, i)):
            i += n
        else:
            # Whichever side finds the other's next part sooner has optional parts before it.
            here = next((k for k in range(i, len(one)) if j < len(other) and one[k].place == other[j].place), len(one))
            there = next((k for k in range(j, len(other)) if i < len(one) and other[k].place == one[i].place), len(other))
            if j >= len(other) or i < len(one) and here < len(one) and (here - i <= there - j or there == len(other)):
                done += one[i:here]
                i = here
            elif i >= len(one) or there < len(other):
                done += other[j:there]
                j = there
            else:
                done += [one[i], other[j]]
                i, j = i + 1, j + 1
    return done


class Wrapper(NamedTuple):
    """What extraction needs of a wrapper."""
    article: int | None = None
    # Texts of the template, and elements that most pages have.
    fixed: frozenset[int] = frozenset()
    common: frozenset[int] = frozenset()
    pages: int = 0


def infer_wrapper(streams: Iterable[np.ndarray]) -> Wrapper:
    """Aligns different pages of a host one after another."""
    parts: list[Part] = []
    n = 0
    for stream in streams:
        parts = align(parts, read_stream(stream, n))
        n += 1
    fixed, common, articles = set(), set(), Counter()
    left = [(part, ()) for part in parts]
    while left:
        part, around = left.pop()
        most = part.pages.bit_count() >= FIXED_ON and 2 * part.pages.bit_count() > n
        if part.kind == _TEXT:
            articles.update({around[:i + 1]: part.chars for i in range(len(around))})
            if most and part.value is not None:
                fixed.add(part.value)
        else:
            if most:
                common.add(part.place)
            inside = (*around, part.place) if part.kind == _ARTICLE else around
            left += [(inner, inside) for inner in part.inner]
    return Wrapper(_article(articles), frozenset(fixed), frozenset(common), n)


def _article(chars: Counter[tuple[int, ...]]) -> int | None:
    """The innermost article or main element with nearly all text that such elements hold."""
    if not chars:
        return None
    most = max(chars.values())
    return max((a for a, n in chars.items() if n >= 0.9 * most), key=lambda a: (len(a), a))[-1]


def _common_holder(holders: list[tuple | None]) -> tuple | None:
    """The innermost element around all; a holder is a number, the holder around it and its depth."""
    shared = holders[0]
    for holder in holders[1:]:
        while shared is not None and holder is not None and shared[0] != holder[0]:
            if shared[2] >= holder[2]:
                shared = shared[1]
            else:
                holder = holder[1]
        if shared is None or holder is None:
            return None
    return shared


def _is_in(holder: tuple | None, shared: tuple | None) -> bool:
    while shared is not None and holder is not None and holder[2] > shared[2]:
        holder = holder[1]
    return shared is None or holder is not None and holder[0] == shared[0]


def main_text(page: list[Block], wrapper: Wrapper) -> str:
    """The page's article, one block a line."""
    def kept(block: Block) -> bool:
        # Furniture recurs; a host with few pages cannot show that.
        furniture = block.element.furniture
        return not block.element.outside and not (furniture and (wrapper.pages < FIXED_ON or furniture in wrapper.common))

    inner = [b for b in page if kept(b) and wrapper.article is not None and wrapper.article in b.element.articles]
    if not inner:
        chars: Counter[tuple[int, ...]] = Counter()
        for element, text in filter(kept, page):
            chars.update({element.articles[:i + 1]: len(text) for i in range(len(element.articles))})
        article = _article(chars)
        inner = [b for b in page if kept(b) and (article is None or article in b.element.articles)]
    own = [b for b in inner if _hash(b.text, b.element.place) not in wrapper.fixed]
    if not own:
        return "\n".join(b.text for b in inner)
    shared = None if own[0].element.articles else _common_holder([b.element.holder for b in own])
    # Fixed headings and paragraphs within an article are part of it.
    return "\n".join(b.text for b in inner if _is_in(b.element.holder, shared) and (
        b.element.tag in _PROSE or b.element.tag == "" or _hash(b.text, b.element.place) not in wrapper.fixed))


def _streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        streams = [parse(html)[1] for html in batch["html"]]
        content = [xxhash.xxh64_intdigest(s["value"][s["kind"] == _TEXT].tobytes()) - (1 << 63) for s in streams]
        yield pd.DataFrame({"host": batch["host"], "content": content, "stream": [s.tobytes() for s in streams]})


def _infer(pages: pd.DataFrame) -> pd.DataFrame:
    found = infer_wrapper(np.frombuffer(s, _STREAM) for s in pages.sort_values("content")["stream"])
    fixed, common = (np.array(sorted(x), np.int64).tobytes() for x in (found.fixed, found.common))
    return pd.DataFrame({"host": pages["host"][:1], "article": pd.array([found.article], "Int64"), "fixed": [fixed],
                         "common": [common], "pages": [found.pages]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for every ``host``, from up to ``WRAPPER_PAGES`` pages with different texts.

    Copies of one article count as one page, so that they do not make a
    template of their own text.
    """
    streams = pages.mapInPandas(_streams, "host string, content bigint, stream binary").dropDuplicates(["host", "content"])
    place = F.row_number().over(Window.partitionBy("host").orderBy("content"))
    return streams.withColumn("place", place).filter(F.col("place") <= WRAPPER_PAGES).drop("place").groupBy(
        "host").applyInPandas(_infer, "host string, article bigint, fixed binary, common binary, pages int")


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        texts = []
        for row in batch.itertuples():
            if row.host not in wrappers:
                if len(wrappers) >= 1000:
                    wrappers.clear()
                marks = (frozenset(np.frombuffer(x, np.int64).tolist()) for x in (row.fixed, row.common))
                wrappers[row.host] = Wrapper(None if row.article == "" else int(row.article), *marks, row.pages)
            texts.append(main_text(parse(row.html)[0], wrappers[row.host]))
        yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])


def extract_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one
    space.  A page without text, a null or an empty one has an empty text.
    Pages without a readable host are taken as one host's.  Repeated rows all
    come back.
    """
    shared_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"), host.alias("host"))
    # As text, since numbers beside nulls would become floats and lose digits.
    wrappers = infer_wrappers(rows.select("host", "html")).withColumn(
        "article", F.coalesce(F.col("article").cast("string"), F.lit(""))).checkpoint()
    size = wrappers.agg(F.sum(F.length("host") + F.length("fixed") + F.length("common") + 64)).first()[0] or 0
    return rows.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host").mapInPandas(
        _extract, "page_id bigint, url string, text string, n_chars bigint")
