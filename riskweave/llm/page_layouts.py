"""Web pages made from random layouts, with their main text marked, to learn what main text looks like.

Pages differ in how they name and nest their parts, since real ones do. Words are random letters: what is learned
does not depend on a language.
"""

from __future__ import annotations

import random

from riskweave.llm.page_nodes import MAIN_MARK

#: For each part around the main text: its element names, and classes and ids as they are found on real pages.
PARTS = {
    "menu": ("nav nav nav div ul", "menu navbar main-navigation breadcrumbs pagination siteNav top-menu toc"),
    "header": ("header header div", "header site-header masthead top-bar branding pageHeader logo"),
    "footer": ("footer footer div", "footer site-footer colophon copyright page-footer legal"),
    "side": ("aside aside div section", "sidebar widget related-posts recommended trending more-stories popular right-rail"),
    "notice": ("div div section dialog p", "cookie-banner consent notice alert popup newsletter subscribe-box gdpr paywall modal"),
    "advert": ("div div aside p", "ad ads advert advertisement sponsored promo ad-slot ad_top banner-ad"),
    "form": ("form form div", "search-form login signup contact-form survey"),
    "comment": ("section div ol", "comments comment-list disqus discussion responses commentlist"),
    "share": ("div ul", "share social share-buttons follow-us tags"),
}
MAIN_NAMES = "article post entry-content story-body content main-content page-body post-text text"


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        return " ".join(
            "".join(self.draw.choices("abcdefghijklmnopqrstuvwxyzé", k=self.draw.randint(1, 11))) for _ in range(self.draw.randint(least, most))
        )

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.draw.choice("....!?") for _ in range(self.draw.randint(1, most)))

    def links(self, least: int, most: int) -> str:
        each = self.draw.choice(["<li>{}</li>", "<li>{}</li>", "{} ", "<div>{}</div>", "{} | "])
        names = [self.draw.choice([self.words(1, 1), self.words(1, 5), self.words(1, 2) + self.draw.choice(".,!%#"), self.sentences(1)]) for _ in range(most)]
        items = "".join(each.format(f'<a href="/{i}">{name}</a>') for i, name in enumerate(names[: self.draw.randint(least, most)]))
        return f"<ul>{items}</ul>" if each.startswith("<li>") else items

    def named(self, tag: str, names: str, sure: float) -> str:
        """An opening tag; with the chance `sure`, or if the element's own name says nothing, it has a telling class or id."""
        if tag in ("div", "section", "p", "ul", "ol") or self.draw.random() < sure:
            return f'<{tag} {self.draw.choice(["class", "class", "id"])}="{self.draw.choice(names.split())}">'
        return f"<{tag}>"

    def part(self, kind: str) -> str:
        tags, names = PARTS[kind]
        tag = self.draw.choice(tags.split())
        if kind == "comment":
            each = '<{0} class="comment"><p>{1}</p></{0}>' if self.draw.random() < 0.5 else "<{0}><p>{1}</p></{0}>"
            inner = "".join(each.format("li" if tag == "ol" else "div", self.sentences(6)) for _ in range(self.draw.randint(1, 8)))
        elif kind in ("menu", "share"):
            inner = self.links(2, 12)
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif kind == "side":
            inner = f"<h3>{self.words(1, 4)}</h3>" + self.draw.choice([self.links(2, 8), f"<p>{self.sentences(4)}</p>", self.sentences(5)])
        else:
            inner = self.draw.choice([self.sentences(5), f"<p>{self.sentences(4)}</p>", self.words(1, 6) + self.links(1, 4)])
            inner = f"&copy; {inner}" if kind == "footer" and self.draw.random() < 0.5 else inner
        return f"{self.named(tag, names, 0.4)}{inner}</{tag}>"

    def line(self) -> str:
        """Main text of any kind, also what looks unlike prose: single words, numbers, symbols, links."""
        shape = self.draw.random()
        if shape < 0.7:
            return self.sentences(self.draw.choice([1, 3, 8, 20]))
        if shape < 0.8:
            return self.words(1, 3) + self.draw.choice(["", ".", "!", ":"])
        if shape < 0.87:
            return " ".join(str(self.draw.randint(0, 10**6)) + self.draw.choice(["", "%", "###", "-", "/"]) for _ in range(self.draw.randint(1, 30)))
        if shape < 0.94:
            return f'{self.sentences(2)} <a href="#">{self.words(1, 9)}</a> {self.sentences(2)}'
        return f'<a href="#">https://{self.words(1, 1)}.example/{self.words(1, 1)}</a>'

    def main(self) -> str:
        mark = f" {MAIN_MARK}"
        out = []
        if self.draw.random() < 0.8:
            title = f"<h1{mark}>{self.words(2, 14)}</h1>"
            out.append(f"<header>{title}</header>" if self.draw.random() < 0.15 else title)
        plain = self.draw.choice(["p", "p", "p", "p", "div"])
        for _ in range(self.draw.choice([1, 2, 5, 12, 25])):
            shape = self.draw.random()
            if shape < 0.75:
                out.append(f"<{plain}{mark}>{self.line()}</{plain}>")
            elif shape < 0.8:
                out.append(f"<p{mark}><b>{self.line()}<br>")
            elif shape < 0.86:
                out.append(f"<h{self.draw.randint(2, 4)}{mark}>{self.words(1, 8)}</h2>")
            elif shape < 0.92:
                out.append("<ul>" + "".join(f"<li{mark}>{self.line()}</li>" for _ in range(self.draw.randint(1, 8))) + "</ul>")
            elif shape < 0.95:
                out.append(f"<blockquote{mark}>{self.sentences(3)}</blockquote>")
            elif shape < 0.97:
                out.append(f"<figure><img src=x><figcaption{mark}>{self.sentences(1)}</figcaption></figure>")
            else:
                cells = "".join(f"<tr><td{mark}>{self.words(1, 2)}</td><td{mark}>{self.line()}</td></tr>" for _ in range(self.draw.randint(1, 5)))
                out.append(f"<table>{cells}</table>")
        for kind in ("advert", "share", "side", "notice", "form", "comment"):
            if self.draw.random() < 0.12:
                out.insert(len(out) if kind == "comment" else self.draw.randint(1, len(out)), self.part(kind))
        tag = self.draw.choice(["article", "article", "article", "main", "section", "div", "div"])
        opening = self.named(tag, MAIN_NAMES, 0.4) if self.draw.random() < 0.85 else f"<{tag}>"
        return f"{opening}{''.join(out)}</{tag}>"

    def page(self) -> str:
        def around(kinds: str) -> list[str]:
            return [self.part(kind) for kind in kinds.split() if self.draw.random() < 0.5]

        before = around("notice header menu menu advert form side")
        after = around("share side comment advert menu notice form footer footer")
        body = self.main()
        if self.draw.random() < 0.4:
            name = self.draw.choice(["wrapper", "container", "row", "layout-with-sidebar", "page", "content"])
            cut = self.draw.randint(0, len(before)), self.draw.randint(0, len(after))
            body = f'<div class="{name}">{"".join(before[cut[0] :])}{body}{"".join(after[: cut[1]])}</div>'
            before, after = before[: cut[0]], after[cut[1] :]
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>"


def training_page(seed: int) -> str:
    """The same page for the same seed."""
    return _Writer(seed).page()
