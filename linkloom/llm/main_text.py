"""Extracts the main text of web pages with two passes of block rules.

A page is cut into blocks at its block-level tags; parts of the page marked as
menus, notices, comments and the like are left out. Where only a class, id or
role says so, the part stays if it holds most of the article, or if its id just
repeats its headline. The first pass decides each
block by itself: blocks made of links are bad, blocks with enough text and
enough stop words are good, short or unusual ones stay open. The second pass
gives each open block the label of its nearest decided neighbour. The edges of
an ``article`` or ``main`` element count as good neighbours, so a short article
keeps its headline and its one-word paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags whose text is never shown as prose.
SILENT = frozenset("script style noscript template head title iframe object svg math canvas audio video select textarea button".split())
#: Tags that hold page furniture.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Tags that hold the article.
ARTICLE = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base link meta title script style noscript template".split())
#: Open tags that a new tag closes when the page leaves out their end; every new block closes an open ``p``.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "tfoot"}), "option": {"option"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id and role that hint at page furniture.
FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar aside widget ad ads adv advert adverts advertisement advertising banner "
    "sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login share sharing "
    "social related recommended comment comments reply replies disqus respond toolbar pagination pager search skip contentinfo complementary".split()
)
#: Frequent function words of the languages most pages are written in.
STOP_WORDS = frozenset(
    # English
    "the of and to in a is that it for was on are as with his they at be this have from or had by not but what all were we when your can said there an which she do how their if will "
    # German
    "der die das und ist nicht ein eine zu den von mit sich des auf für im dem als auch es an werden aus er hat dass sie nach wird bei noch wie einem über so zum war haben nur oder aber vor zur bis mehr durch "
    # French
    "le la les de et un une est que qui dans en du pour pas au sur ne se ce il sont plus par avec je tout mais ou son lui nous comme cette "
    # Spanish
    "el los las y del se por con no su para es al lo más o pero sus como fue este ha sí porque esta entre cuando muy sin sobre también me hasta hay donde "
    # Italian, Portuguese and Dutch
    "di che non per sono gli della nel alla più anche questo ma os uma não em mais foi het een van dat niet zijn op te voor met".split()
)

MAX_LINK_DENSITY = 0.35
SHORT = 70
MIN_STOP_DENSITY = 0.2
#: With a smaller share of function words in all its text, a page is taken to be in a language without a list above.
LISTED_DENSITY = 0.1
SENTENCE_END = re.compile(r"[.!?…。！？।؟۔።։]")
WORD = re.compile(r"[^\W\d_]+")
HINT = re.compile(r"[a-z]+")


class _Found(NamedTuple):
    text: str
    linked: int  # characters in links that begin in the block
    carried: int  # characters in a link from before
    carrier: int  # that link
    article: int
    inner: tuple[bool, int]  # the innermost article or main element: whether it is an article, and its number
    hint: int  # the innermost element around it whose attributes hint at furniture, or -1


class _Blocks(HTMLParser):
    """Collects ``(text, characters inside links, number of the article or 0)`` of every block outside page furniture.

    A link ends at its end tag, at the next ``a`` or with the element around
    it. One that is never ended counts only in the block where it begins.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[_Found] = []
        self.open: list[tuple] = []  # tag, then silent, furniture, article, link, inner and hint around it
        self.silent, self.furniture, self.article, self.link = False, False, 0, 0
        self.inner: tuple[bool, int] = (False, 0)
        self.hint = -1
        self.ids: list[list[str]] = []  # for each hint, the words of the id if it comes from the id alone
        self.around: list[int] = []  # for each hint, the next one around it, or -1
        self.articles = self.inners = self.links = 0
        self.over = 0  # links up to this number are over
        self.ended: set[int] = set()  # links with an end tag
        self.parts: list[str] = []
        self.first_link, self.linked, self.carried, self.carrier = 1, 0, 0, 0

    @property
    def blocks(self) -> list[tuple[str, int, int]]:
        furniture = self.hinted_furniture()
        return [(b.text, b.linked + (b.carried if b.carrier in self.ended else 0), b.article) for b in self.found if b.hint not in furniture]

    def hinted_furniture(self) -> set[int]:
        """The hints that hold, or stand in one that does: not those around most of the longest article, or else of the page, nor ids made from a headline."""
        if not self.ids:
            return set()
        sizes: Counter = Counter()
        for block in self.found:
            sizes[block.inner] += len(block.text)
        core = max(sizes, key=lambda inner: (inner[0], sizes[inner]), default=None)
        whole = not core or not core[0]
        inside, first = [0] * len(self.ids), [len(self.found)] * len(self.ids)
        for at, block in enumerate(self.found):
            if block.hint >= 0:
                first[block.hint] = min(first[block.hint], at)
                if whole or block.inner == core:
                    inside[block.hint] += len(block.text)
        # Inner hints have higher numbers, so sums go up from the last and verdicts down from the first.
        for hint in range(len(self.ids) - 1, -1, -1):
            outer = self.around[hint]
            if outer >= 0:
                inside[outer] += inside[hint]
                first[outer] = min(first[outer], first[hint])
        most = (sum(sizes.values()) if whole else sizes[core]) / 2
        holding: set[int] = set()
        for hint, words in enumerate(self.ids):
            headline = self.found[first[hint]].text.lower() if first[hint] < len(self.found) else ""
            if self.around[hint] in holding or inside[hint] <= most and (FURNITURE_WORDS.issuperset(words) or words != HINT.findall(headline)):
                holding.add(hint)
        return holding

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.furniture:
            self.found.append(_Found(text, self.linked, self.carried, self.carrier, self.article, self.inner, self.hint))
        self.parts.clear()
        self.first_link, self.linked, self.carried, self.carrier = self.links + 1, 0, 0, 0

    def close_open(self, tag: str) -> None:
        """Leave the elements whose end tag is left out before ``tag``."""
        closed, found = CLOSES.get(tag, ()), None
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == "p" or name in closed:
                found = at
            elif name not in INLINE:
                break
        if found is not None:
            self.leave(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if tag in VOID:
                return
            if tag == "a":
                self.end_inline("a")
        else:
            self.end_block()
            if tag in VOID:
                return
            if tag not in SILENT:
                self.close_open(tag)
        self.open.append((tag, self.silent, self.furniture, self.article, self.link, self.inner, self.hint))
        if tag == "a":
            self.over = self.links
            names = {name for name, _ in attrs}
            # With a name alone it is the target of links.
            if "href" in names or not names & {"name", "id"}:
                self.links += 1
                self.link = self.links
        if tag in SILENT:
            self.silent = True
        elif tag in FURNITURE or tag == "header" and not self.article:
            self.furniture = True
        if tag in ARTICLE:
            self.inners += 1
            self.inner = (tag == "article", self.inners)
        if tag in ARTICLE and not self.article:
            self.articles += 1
            self.article = self.articles
        elif attrs and tag not in ("html", "body", "article", "main"):
            values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
            if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""):
                self.silent = True
            if tag in HEADINGS:
                return
            named, others = HINT.findall(values.get("id", "")), HINT.findall(values.get("class", "") + " " + values.get("role", ""))
            furniture = FURNITURE_WORDS if self.article else FURNITURE_WORDS | {"header"}
            if not furniture.isdisjoint(named + others):
                self.around.append(self.hint)
                self.hint = len(self.ids)
                self.ids.append(named if furniture.isdisjoint(others) else [])

    def leave(self, at: int) -> None:
        _, self.silent, self.furniture, self.article, self.link, self.inner, self.hint = self.open[at]
        del self.open[at:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def end_inline(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
            if not self.open[at:] or self.open[at][0] not in INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            if self.link > self.over:
                self.ended.add(self.link)
            self.over = self.links
        if tag in INLINE:
            self.end_inline(tag)
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            if self.link > self.over:
                if self.link >= self.first_link:
                    self.linked += len(data.strip())
                else:
                    self.carried += len(data.strip())
                    self.carrier = self.link


def first_pass(blocks: list[tuple[str, int, int]]) -> list[bool | None]:
    """True for main text, False for a block of links, None for one that its neighbours decide.

    Main text has enough function words. Where the page's language has no list of
    them, ends of sentences tell prose from lists; length then counts in bytes,
    as scripts such as Chinese say more with each character.
    """
    labels: list[bool | None] = [False if linked > MAX_LINK_DENSITY * len(text) else None for text, linked, _ in blocks]
    words = [WORD.findall(text.lower()) if label is None else [] for (text, *_), label in zip(blocks, labels)]
    stops = [sum(map(STOP_WORDS.__contains__, own)) for own in words]
    listed = sum(stops) >= LISTED_DENSITY * sum(map(len, words))
    for at, (text, *_) in enumerate(blocks):
        if labels[at] is None and (len(text) if listed else len(text.encode("utf-8", "replace"))) >= SHORT:
            prose = words[at] and stops[at] >= MIN_STOP_DENSITY * len(words[at]) if listed else SENTENCE_END.search(text)
            labels[at] = True if prose else None
    return labels


def _nearest_before(labels: list[bool | None], articles: list[int], alone: bool) -> list[tuple[float, bool]]:
    """Distance and label of the last decided block up to each block, not looking across an article's edge."""
    found, last, inside = [], (float("inf"), alone), 0
    for label, article in zip(labels, articles):
        if article != inside:
            last, inside = (0, True) if article else (float("inf"), alone), article
        last = (last[0] + 1, last[1]) if label is None else (0, label)
        found.append(last)
    return found


def inherit(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided block; of two equally near ones good wins.

    With no decided block in reach, text beside an article is bad, and all
    text of a page that has neither articles nor decided blocks is good.
    """
    alone = not any(articles)
    before = _nearest_before(labels, articles, alone)
    after = _nearest_before(labels[::-1], articles[::-1], alone)[::-1]
    return [min(x, y, key=lambda d: (d[0], not d[1]))[1] for x, y in zip(before, after)]


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty for null, empty and text-free pages."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    keep = inherit(first_pass(blocks), [article for *_, article in blocks])
    return "\n".join(block[0] for block, good in zip(blocks, keep) if good)


def main_text_column(html: Column) -> Column:
    """``main_text`` of every row as a string column, never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
