"""Web pages as trees of blocks, with the figures by which main text can be told from everything around it.

The reader follows the rules of HTML that matter for text: comments, raw text in scripts and styles, end tags that
authors leave out, and stray ones. Elements that run inside a line, like links and bold type, belong to the block around them.
Each run of text between two block borders is a node of its own.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np

#: Words of element names, classes, ids and roles, by the kind of block that they stand for.
KINDS = {
    "content": "article articlebody body content copy entry main post prose richtext story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc toolbar topnav",
    "header": "branding header hero logo masthead topbar",
    "footer": "colophon contentinfo copyright footer imprint legal",
    "side": "aside complementary more popular rail recommended recommendations related sidebar teaser trending widget widgets",
    "notice": "alert alertdialog banner consent cookie cookies dialog gdpr modal newsletter notice notification overlay paywall popup"
    " privacy subscribe subscription toast",
    "advert": "ad ads adslot adsense advert advertisement advertising adverts dfp outbrain promo promoted promotion sponsor sponsored taboola",
    "form": "button contact fieldset form input label legend login register search signin signup survey",
    "comment": "comment commentlist comments disqus discussion feedback replies reply respond responses",
    "share": "follow share sharing social socials tags",
    "heading": "h1 h2 h3 h4 h5 h6",
    "line": "p li dd dt td th figcaption caption",
    "group": "ul ol dl table tr tbody thead menu blockquote pre figure",
    "hidden": "hidden none",
}
#: Kinds that seldom hold main text.
OUTSIDE = sum(1 << k for k, kind in enumerate(KINDS) if kind not in ("content", "header", "heading", "line", "group"))
BIT_OF = {word: sum(1 << k for k, words in enumerate(KINDS.values()) if word in words.split()) for x in KINDS.values() for word in x.split()}
#: Marks the main text of training pages; it is never a feature.
MAIN = 1 << len(KINDS)
MAIN_MARK = "data-main"

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.
WITHOUT_TEXT = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea title video xmp".split()
)
#: An element of this name also ends open ones of these names, up to the nearest of those that may hold it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
}
HOLDS_OWN_LINES = frozenset("td th button table caption".split())

TAG = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S
)
ATTRIBUTE = re.compile(rf"(?:^|[\s\"'/])(?:(class|id|role|itemprop|aria-label|style)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)|(hidden|{MAIN_MARK})(?=[\s=/]|$))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+\d?|[A-Z]+")
MARKS = re.compile(r"[.,;:!?]")


@lru_cache(maxsize=100_000)
def kinds_of(tag: str, attributes: str) -> int:
    """The kinds that an element's name and attributes speak of, as bits. Those of the whole page say nothing about its parts."""
    bits = BIT_OF.get(tag, 0) if tag not in ("html", "body") else 0
    if not attributes or not bits and tag in ("html", "body"):
        return bits
    for name, value, flag in ATTRIBUTE.findall(attributes):
        if flag:
            bits |= MAIN if flag.lower() == MAIN_MARK else BIT_OF["hidden"]
        elif name.lower() == "style":
            bits |= BIT_OF["hidden"] if re.search(r"display\s*:\s*none", value, re.I) else 0
        else:
            for part in NAME_PART.findall(value):
                bits |= BIT_OF.get(part.lower(), 0) & ~(BIT_OF["h1"] | BIT_OF["p"] | BIT_OF["ul"])
    return bits


class PageNodes:
    """The blocks of some pages, parents before children. Node i holds all nodes before `end[i]`."""

    def __init__(self):
        self.page, self.parent, self.end, self.depth, self.place, self.before = [], [], [], [], [], []
        self.own, self.around, self.chars, self.linked, self.marks, self.text = [], [], [], [], [], []

    def __len__(self) -> int:
        return len(self.parent)

    def _open(self, page: int, parent: int, own: int, last_child: dict[int, int]) -> int:
        i = len(self.parent)
        before = last_child.get(parent, -1)
        last_child[parent] = i
        self.page.append(page)
        self.parent.append(parent)
        self.end.append(i + 1)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.place.append(self.place[before] + 1 if before >= 0 else 0)
        self.before.append(before)
        self.own.append(own)
        self.around.append(self.around[parent] | self.own[parent] if parent >= 0 else 0)
        self.chars.append(0)
        self.linked.append(0)
        self.marks.append(0)
        self.text.append(None)
        return i

    def read(self, page: int, source: str) -> None:
        """Add a page. Its first node stands for the whole page."""
        last_child: dict[int, int] = {}
        run: list[str] = []
        linked = 0
        in_link = False
        open_nodes = [(self._open(page, -1, 0, last_child), "", False)]

        def end_run() -> None:
            nonlocal linked
            text = " ".join("".join(run).split())
            if text:
                i = self._open(page, open_nodes[-1][0], 0, last_child)
                self.text[i], self.chars[i], self.linked[i] = text, len(text), min(linked, len(text))
                self.marks[i] = len(MARKS.findall(text))
            run.clear()
            linked = 0

        def close(count: int) -> None:
            nonlocal in_link
            for _ in range(count):
                node, _, in_link = open_nodes.pop()
                self.end[node] = len(self.parent)

        def close_nearest(names, holders) -> None:
            for back, (_, name, _) in enumerate(reversed(open_nodes), 1):
                if name in names:
                    return close(back)
                if name in holders:
                    return None

        at = 0
        while True:
            found = TAG.search(source, at)
            piece = source[at : found.start()] if found else source[at:]
            if piece:
                piece = html.unescape(piece) if "&" in piece else piece
                run.append(piece)
                linked += len(piece) if in_link else 0
            if not found:
                break
            at = found.end()
            closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if name in WITHOUT_TEXT:
                if not closing and not attributes.endswith("/"):
                    stop = re.compile(f"</{name}[^>]*>", re.I).search(source, at)
                    at = stop.end() if stop else len(source)
            elif name == "a":
                in_link = not closing
            elif name == "br":
                run.append(" ")
            elif name in BLOCKS:
                end_run()
                if closing:
                    close_nearest({name}, ())
                    continue
                if name in ENDS:
                    close_nearest(*ENDS[name])
                if name not in ("button", "label"):
                    close_nearest({"p"}, HOLDS_OWN_LINES)
                if name != "hr":
                    node = self._open(page, open_nodes[-1][0], kinds_of(name, attributes), last_child)
                    open_nodes.append((node, name, in_link))
        end_run()
        close(len(open_nodes))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """A row of `FEATURES` for each node, and whether main text is marked in it (-1 for nodes without any text)."""
        as_array = {x: np.array(getattr(self, x)) for x in ("page", "parent", "end", "depth", "place", "before", "own", "around")}
        page, parent, end, before = (as_array[x] for x in ("page", "parent", "end", "before"))
        index, is_text = np.arange(len(self)), np.array([x is not None for x in self.text])

        def below(values) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return (sums[end] - sums[index]).astype(np.float64)

        chars, linked, marks, texts = map(below, (self.chars, self.linked, self.marks, is_text))
        root = np.flatnonzero(parent < 0)[np.searchsorted(np.unique(page), page)]
        gone = np.concatenate([[0], np.cumsum(self.chars)])[:-1]
        holder = np.maximum(parent, 0)
        after = np.full(len(self), -1)
        after[before[before >= 0]] = np.flatnonzero(before >= 0)
        density, link_share = chars / np.maximum(texts, 1), linked / np.maximum(chars, 1)
        numbers = [chars, link_share, marks / np.maximum(chars, 1), density, end - index, chars / np.maximum(chars[root], 1)]
        numbers += [(gone - gone[root]) / np.maximum(chars[root], 1), as_array["depth"], as_array["place"], is_text]
        numbers += [x[holder] for x in (density, link_share)]
        for beside in (before, after):
            numbers += [np.where(beside >= 0, x[beside], -1) for x in (density, link_share)]
        bits = [(as_array[x] >> k & 1) for x in ("own", "around") for k in range(len(KINDS))]
        outside = (as_array["own"] | as_array["around"]) & OUTSIDE
        bits += [outside != 0, outside & (outside - 1) != 0]
        main = below(np.where(as_array["around"] & MAIN, self.chars, 0)) > 0
        return np.stack([*numbers, *bits], axis=1).astype(np.float32), np.where(chars > 0, main, -1)


FEATURES = [
    "characters below", "share in links", "punctuation", "characters per text", "nodes below", "share of the page", "share of the page before",
    "depth", "place among siblings", "is text", "parent's characters per text", "parent's share in links",
    "characters per text, sibling before", "share in links, sibling before", "characters per text, sibling after", "share in links, sibling after",
    *(f"{kind} {where}" for where in ("by name", "around") for kind in KINDS),
    "in a part outside the main text", "in several of them",
]
