"""The main text of web pages by two passes of block rules.

The first pass looks at each block alone: how long it is, how much of it is links
and how many of its words are stop words.  That decides clear cases.  In the second
pass undecided blocks, mostly short ones, take the verdict of the nearest decided
neighbours.  Elements that name their purpose, such as nav or a comment list, are left
out, and where a page marks its article, neighbours outside it have no say.  Links speak
against a block only outside a marked article, which may well link its headings and sources.

Names can mislead: a wrapper of the whole page may be called "has-sidebar" or be a form.
So a class name or a form rules nothing out that holds the page's article or most of its
text.

Stop words are known for a few languages.  On a page in any other, length and links decide.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import ship_package

#: Elements whose text is never part of the article.
ASIDE = frozenset("nav footer aside script style noscript template button select textarea "
                  "iframe svg canvas dialog menu object head".split())
MAIN = frozenset(["article", "main"])
#: Elements that hold others; their ends are tracked.
GROUPS = ASIDE | MAIN | frozenset("form header div section ul ol dl table body details figure".split())
BLOCKS = GROUPS | frozenset("html p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre "
                            "address hr fieldset legend summary".split())
#: Words in class and id names, or roles, of what isn't the article.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|sidebar|menu|nav\w*|"
    r"breadcrumbs?|comments?|disqus|replies|share|sharing|social|related|newsletter|subscribe|popup|modal|"
    r"login|footer|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Names of what readers add, which can be longer than the article itself.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
#: The commonest words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it was on are as with be by this from at or an have not "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec "
    "el los del las por con no una su para al lo como más o pero sus y se".split())

#: The languages of these words, as pages declare them.
LISTED = frozenset(["en", "de", "fr", "es"])
#: Characters of scripts that say in one what takes others two or more.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")

LONG_CHARS, SHORT_CHARS = 200, 70
STOPS_GOOD, STOPS_FAIR = 0.3, 0.2
MOST_LINKS = 0.3
#: Least share of a page's running text that has many stop words if the page is in a listed language.
LISTED_SHARE = 0.25


@dataclass
class Block:
    """A run of text without a block element in it."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    main: int = 0
    aside: bool = False
    wrapper: int = 0
    text: str = ""
    verdict: bool | None = None


@dataclass
class Wrapper:
    """An element that its name or type speaks against; the first one stands for the page itself."""

    parent: int = 0
    replies: bool = False
    size: int = 0
    clear: bool = False
    out: bool = False


@dataclass
class Main:
    """An outermost article or main element."""

    tag: str
    wrapper: int
    named: bool
    size: int = 0


class _Blocks(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        self.blocks: list[Block] = [Block()]
        self.wrappers = [Wrapper()]
        self.mains = [Main("", 0, False)]
        self.links = 0
        self.language = ""
        self.opened = Counter()

    def read(self, html: str) -> None:
        """Take a whole page.

        A tag that never ends is left out up to the next ``>``, or is text if there is none.
        A comment or script that never ends takes the rest of the page.
        """
        self.feed(html)
        while (rest := self.rawdata).startswith("<") and not rest.startswith("<!--") and not self.cdata_elem:
            self.rawdata = ""
            end = rest.find(">")
            if end < 0:
                self.handle_data(unescape(rest))
                return
            self.feed(rest[end + 1:])
        if rest.startswith("<") or self.cdata_elem:
            self.rawdata = ""
        self.close()

    def _next(self) -> None:
        _, aside, main, wrapper = self.open[-1]
        self.blocks.append(Block(aside=aside, main=main, wrapper=wrapper))

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            self.language = re.split("[-_]", (dict(attrs).get("lang") or "").strip().lower())[0]
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag in BLOCKS:
            if tag in GROUPS:
                _, aside, main, wrapper = self.open[-1]
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                named = bool(names) and bool(PURPOSE.search(names))
                aside = aside or tag in ASIDE or tag == "header" and not main
                if tag in MAIN:
                    if not main and not aside:
                        main = len(self.mains)
                        self.mains.append(Main(tag, wrapper, named))
                elif not aside and (tag == "form" or named and tag != "body"):
                    self.wrappers.append(Wrapper(wrapper, named and bool(REPLIES.search(names))))
                    wrapper = len(self.wrappers) - 1
                self.open.append((tag, aside, main, wrapper))
                self.opened[tag] += 1
            self.links = 0
            self._next()

    def handle_startendtag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if self.opened[tag]:
            closed = None
            while closed != tag:
                closed = self.open.pop()[0]
                self.opened[closed] -= 1
        if tag in BLOCKS:
            self._next()

    def handle_data(self, data):
        block = self.blocks[-1]
        if not block.aside:
            block.parts.append(data)
            block.linked += len(data) * self.links


def _stops(block: Block) -> float:
    """The share of stop words."""
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)


def _listed(blocks: list[Block], language: str) -> bool:
    """Whether the stop words are those of the page's language.

    Pages often declare their template's language, so the text has to bear it out.
    """
    if language and language not in LISTED:
        return False
    running = [b for b in blocks if len(b.text) >= SHORT_CHARS and b.linked <= MOST_LINKS * len(b.text)]
    good = sum(len(b.text) for b in running if _stops(b) >= STOPS_GOOD)
    return good > 0 and good >= LISTED_SHARE * sum(len(b.text) for b in running)


def _alone(block: Block, listed: bool) -> bool | None:
    """The first pass: True or False where the block itself shows it.

    ``listed`` tells whether stop words count, see _listed.
    """
    size = len(block.text)
    if block.linked > MOST_LINKS * size:
        return None if block.main else False
    if not listed:
        return True if size + len(DENSE.findall(block.text)) >= SHORT_CHARS else None
    if size < SHORT_CHARS:
        return None
    stops = _stops(block)
    if stops >= STOPS_GOOD or stops >= STOPS_FAIR and size >= LONG_CHARS:
        return True
    # Few stop words speak against a block, but a list of terms may belong to a marked article.
    return None if stops >= STOPS_FAIR or block.main else False


def _rule_out(page: _Blocks, blocks: list[Block], listed: bool) -> None:
    """Mark the wrappers whose text isn't the article's."""
    wrappers = page.wrappers
    for block in blocks:
        wrappers[block.wrapper].size += len(block.text)
        page.mains[block.main].size += len(block.text)
    for wrapper in wrappers[:0:-1]:
        wrappers[wrapper.parent].size += wrapper.size
    # A main element is the page's own; of articles it is the longest that isn't named as something else.
    marked = [m for m in page.mains[1:] if m.size and (m.tag == "main" or not m.named)]
    holds = set()
    if marked:
        at = max(marked, key=lambda m: (m.tag == "main", m.size)).wrapper
        while at:
            holds.add(at)
            at = wrappers[at].parent
    else:
        for block in blocks:
            wrappers[block.wrapper].clear |= bool(_alone(block, listed))
    clear = wrappers[0].clear
    for at, wrapper in enumerate(wrappers[1:], 1):
        most = not marked and 2 * wrapper.size > wrappers[0].size
        # Replies can outgrow the article, so they stay out where there is clear text besides them.
        wrapper.out = wrappers[wrapper.parent].out or at not in holds and not (
            most and not (wrapper.replies and clear))
        clear = clear or wrapper.clear and not wrapper.out


def main_text(html: str | None) -> str:
    """The main text: blocks joined by an empty line, white space in a block as one space."""
    page = _Blocks()
    page.read(html or "")
    blocks = []
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text and not block.aside:
            blocks.append(block)
    listed = _listed(blocks, page.language)
    if len(page.wrappers) > 1:
        _rule_out(page, blocks, listed)
        blocks = [b for b in blocks if not page.wrappers[b.wrapper].out]
    if any(b.main for b in blocks):
        blocks = [b for b in blocks if b.main]
    for block in blocks:
        block.verdict = _alone(block, listed)
    kept, before, after = [], [], []
    for order, found in ((blocks, before), (blocks[::-1], after)):
        last, main = None, 0
        for block in order:
            if block.main != main:
                last, main = None, block.main
            last = block.verdict if block.verdict is not None else last
            found.append(last)
    for block, left, right in zip(blocks, before, after[::-1]):
        near = [v for v in (left, right) if v is not None]
        # Neighbours that disagree leave it to where the block stands; so do none at all.
        if block.verdict or block.verdict is None and (all(near) if near and len(set(near)) == 1 else block.main):
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url and ``text``; null or empty html has an empty text.

    Repeated rows are extracted each and other columns are ignored.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    def extracted(html: Column) -> Column:
        return text.asNondeterministic()(html)

    return pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
