"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. What a block looks like and where it stands gives it a cost for either label;
these costs are capacities to two terminals. Neighbouring blocks, and blocks of one parent element, are tied by
further capacities, so that a short paragraph follows its article and a wordy notice its menu. The cheapest
labelling of all blocks is a minimum cut.
"""

from __future__ import annotations

from collections import deque
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("head script style noscript template svg iframe object canvas select textarea button math audio video".split())
CONTENT_TAGS = {"article", "main"}
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
BOILERPLATE_TAGS = set("nav footer aside header form menu dialog".split())
BOILERPLATE_NAMES = set("ad ads advert advertisement banner sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                        "footer header masthead cookie cookies consent notice alert popup modal comment comments disqus reply "
                        "replies related share sharing social subscribe newsletter login signup search pagination copyright".split())
BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
CLOSED_BY_SAME = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class Block(NamedTuple):
    text: str
    parent: int
    in_content: bool
    in_boilerplate: bool
    link_share: float


class Blocks(HTMLParser):
    """Splits a page into blocks: runs of text between tags that are not inline."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool, bool, bool]] = []  # tag, number, in content, in boilerplate, unread
        self.count = self.links = self.linked = 0
        self.parts: list[str] = []

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, content, boilerplate, _ = self.open[-1] if self.open else ("", 0, False, False, False)
            parent = next((number for tag, number, *_ in reversed(self.open) if tag not in INLINE and tag not in CLOSED_BY_SAME
                           and tag not in ("h1", "h2", "h3", "h4", "h5", "h6")), 0)
            self.blocks.append(Block(text, parent, content, boilerplate, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def in_head(self) -> bool:
        """Whether the innermost open element is the head."""
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.in_head() and tag not in HEAD_TAGS):  # </head> may be left out
            self.handle_endtag("head")
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.finish_block()
        if tag in VOID:
            return
        if tag in CLOSED_BY_SAME and any(t[0] == tag for t in self.open[-3:]):
            self.handle_endtag(tag)
        content, boilerplate, unread = self.open[-1][2:] if self.open else (False, False, False)
        given = dict(attributes)
        names = set(f"{given.get('class') or ''} {given.get('id') or ''}".lower().replace("-", " ").replace("_", " ").split())
        named = bool(names & BOILERPLATE_NAMES) or (given.get("role") or "").lower() in BOILERPLATE_ROLES or "hidden" in given
        self.count += 1
        self.links += tag == "a"
        self.open.append((tag, self.count, content or tag in CONTENT_TAGS,
                          boilerplate or (named and tag not in ("html", "body", "article", "main"))
                          or (tag in BOILERPLATE_TAGS and not (tag == "header" and content)), unread or tag in UNREAD))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.links -= sum(t[0] == "a" for t in self.open[i:])
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not (self.open and self.open[-1][4]):
            self.parts.append(data)
            self.linked += len(data.strip()) * (self.links > 0)


def content_odds(block: Block) -> float:
    """How much cheaper (in log odds) the label content is than boilerplate."""
    words = block.text.count(" ") + 1
    return (-0.8 + 2.5 * block.in_content - 6.0 * block.in_boilerplate - 2.5 * block.link_share + min(words, 40) / 16
            + 0.4 * (block.text[-1] in ".!?:;\"'»”"))


def ties(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Capacities between blocks: next to each other, and last seen under the same parent."""
    out: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            out[i - 1, i] = 0.3
        if block.parent in last:
            pair = last[block.parent], i
            out[pair] = out.get(pair, 0.0) + 1.2
        last[block.parent] = i
    return out


def minimum_cut(odds: list[float], between: dict[tuple[int, int], float]) -> list[bool]:
    """The labels (True: on the source's side) that cut the least capacity.

    odds[i] > 0 is a capacity from the source to i, odds[i] < 0 one from i to the sink. A block whose own
    capacity is at least that of all its ties can be labelled at once; its ties then add to its neighbours'
    capacities. Augmenting paths settle what is left.
    """
    odds, near = list(odds), [dict() for _ in odds]
    for (i, j), capacity in between.items():
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + capacity
    label: list[bool | None] = [None] * len(odds)
    queue = deque(range(len(odds)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(odds[i]) >= sum(near[i].values()):
            label[i] = odds[i] > 0
            for j, capacity in near[i].items():
                odds[j] += capacity if label[i] else -capacity
                del near[j][i]
                queue.append(j)
            near[i] = {}
    left = [i for i, own in enumerate(label) if own is None]
    flowing = True
    while flowing:
        flowing = False
        came: dict[int, int | None] = {i: None for i in left if odds[i] > 1e-12}
        queue = deque(came)
        while queue:
            i = queue.popleft()
            if odds[i] < -1e-12:
                path = [i]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path))
                flow = min(odds[path[-1]], -odds[i], *(near[a][b] for a, b in steps))
                odds[path[-1]] -= flow
                odds[i] += flow
                for a, b in steps:
                    near[a][b] -= flow
                    near[b][a] += flow
                flowing = True
                break
            for j, capacity in near[i].items():
                if capacity > 1e-12 and j not in came:
                    came[j] = i
                    queue.append(j)
    for i in left:
        label[i] = i in came
    return label


def main_text(html: str | None) -> str:
    """The blocks labelled content, in page order, joined by line feeds; empty for null."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.finish_block()
    label = minimum_cut([content_odds(b) for b in page.blocks], ties(page.blocks))
    return "\n".join(b.text for b, content in zip(page.blocks, label) if content)


def extract_main_text(html: Column | str) -> Column:
    """The article of each page as text, without menus, notices, adverts, forms, comments and markup."""
    return F.arrow_udf(lambda column: pa.array([main_text(h.as_py()) for h in column], pa.string()), "string")(html)
