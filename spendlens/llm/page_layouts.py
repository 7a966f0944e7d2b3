"""Labelled web pages that the main-text model is fitted on.

The pages are made up: random words in page layouts as sites commonly use
them, with semantic elements, with class names or ids, in the cells of a table, or
with none of these.
Elements marked ``data-main="1"`` hold main text, those marked
``data-main="0"`` inside them do not.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page, by part.
NAMES = {
    "menu": "nav menu navbar navigation topnav main-menu site-nav breadcrumb breadcrumbs toc tabs".split(),
    "header": "header site-header masthead top topbar branding logo page-header".split(),
    "footer": "footer site-footer bottom colophon copyright legal page-footer".split(),
    "sidebar": "sidebar aside side rail widget widgets related recommended trending popular tags".split(),
    "notice": "cookie cookies notice consent banner alert gdpr popup modal overlay disclaimer".split(),
    "advert": "ad ads advert advertisement sponsored promo promotion sponsor adbox teaser".split(),
    "form": "form search login signup subscribe newsletter contact feedback".split(),
    "comments": "comments comment comment-list responses replies discussion disqus reviews".split(),
    "share": "share social sharing follow buttons toolbar pagination pager".split(),
    "main": "article main content post entry story article-body post-content entry-content page-content text maincontent".split(),
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


class Page:
    """Draws one page."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choice(["semantic", "named", "named", "mixed", "plain", "table"])
        self.paragraph = self.random.choice(["p", "p", "p", "p", "div"])

    def words(self, least: int, most: int) -> str:
        n = self.random.randint(least, most)
        words = ["".join(self.random.choices(["an", "the", "ro", "mi", "est", "lo"], k=self.random.randint(1, 4))) for _ in range(n)]
        return " ".join(w + (". " if self.random.random() < 0.1 else "") for w in words).capitalize() + self.random.choice([".", ".", "", "!"])

    def part(self, kind: str, body: str, main: str = "") -> str:
        style = self.random.choice(["semantic", "named"]) if self.style == "mixed" else self.style
        # Without a name, nothing would tell a short advert from a paragraph.
        always = kind in ("advert", "notice")
        name = self.random.choice(NAMES[kind])
        semantic = self.random.choice(["article", "main"]) if kind == "main" else _TAGS.get(kind, "div")
        tag = semantic if style == "semantic" else "div" if style == "table" else self.random.choice(["div", "div", "section"])
        named = always or style == "named" or (style == "semantic" and semantic == "div")
        attributes = self.random.choice([f' class="{name}"', f' id="{name}"', f' class="box {name}"']) if named else ""
        return f"<{tag}{attributes}{main}>{body}</{tag}>"

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="#">{self.words(1, 4)}</a>' for _ in range(self.random.randint(least, most))]
        if self.random.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return " | ".join(items)

    def blurb(self, least: int = 2, most: int = 30) -> str:
        text = self.words(least, most)
        return self.random.choice([text, f"<p>{text}</p>", f"<h3>{self.words(1, 5)}</h3><p>{text}</p>", f'{text} <a href="#">{self.words(1, 3)}</a>'])

    def aside(self, kind: str) -> str:
        if kind == "menu" or kind == "share":
            body = self.links(2, 9)
        elif kind == "form":
            body = f"<label>{self.words(1, 4)}</label><input><p>{self.words(2, 12)}</p>"
        elif kind == "comments":
            body = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p></div>' for _ in range(self.random.randint(1, 5))
            )
        elif kind == "sidebar":
            body = "".join(f"<h4>{self.words(1, 4)}</h4>{self.links(2, 6)}" for _ in range(self.random.randint(1, 3))) + self.blurb()
        elif kind == "footer":
            body = self.random.choice(["&copy; ", "", "&copy; 2020 "]) + self.blurb() + self.random.choice(["", self.links(1, 6)])
        else:
            body = self.blurb()
        return self.part(kind, body, ' data-main="0"')

    def items(self, element: str, most: int = 8, words: int = 15) -> str:
        return "".join(f"<{element}>{self.words(1, words)}</{element}>" for _ in range(self.random.randint(1, most)))

    def block(self) -> str:
        """One block of an article."""
        text = self.words(1, self.random.choice([3, 20, 80, 200]))
        if self.random.random() < 0.2:
            text += f' <a href="#">{self.words(1, 3)}</a> {self.words(1, 20)}'
        kind = self.random.choices(
            ["p", "heading", "list", "quote", "table", "code", "terms", "figure", "loose", "other"], [70, 7, 6, 3, 3, 3, 2, 2, 2, 5]
        )[0]
        if kind == "heading":
            return self.random.choice(["<h2>{}</h2>", "<h3>{}</h3>"]).format(self.words(1, 6))
        if kind == "list":
            return self.random.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(self.items("li", words=self.random.choice([3, 15, 40])))
        if kind == "quote":
            return self.random.choice(["<blockquote>{}</blockquote>", "<blockquote><p>{}</p></blockquote>"]).format(text)
        if kind == "table":
            columns = self.random.randint(2, 4)
            rows = ["".join(f"<td>{self.words(1, 4)}</td>" for _ in range(columns)) for _ in range(self.random.randint(1, 6))]
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if kind == "code":
            return "<pre>" + "\n".join(f"{self.words(1, 2)} = {self.words(1, 3)}" for _ in range(self.random.randint(1, 8))) + "</pre>"
        if kind == "terms":
            return "<dl>" + "".join(f"<dt>{self.words(1, 3)}</dt><dd>{self.words(2, 20)}</dd>" for _ in range(self.random.randint(1, 4))) + "</dl>"
        if kind == "figure":
            return f'<figure><img src="#"><figcaption>{self.words(2, 15)}</figcaption></figure>'
        if kind == "loose":
            return f"<div>{text}</div>"
        if kind == "other":
            return self.aside(self.random.choice(["advert", "share", "form", "sidebar"]))
        return f"<{self.paragraph}>{text}</{self.paragraph}>"

    def article(self) -> str:
        blocks = [self.block() for _ in range(self.random.choice([0, 1, 2, 3, 4, 8, 16]))]
        if self.random.random() < 0.25:
            # Containers of a few blocks each.
            size = self.random.randint(1, 4)
            blocks = ["<div>" + "".join(blocks[k : k + size]) + "</div>" for k in range(0, len(blocks), size)]
        title = self.random.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<div><h1>{}</h1></div>"]).format(self.words(1, 12))
        body = title + "".join(blocks)
        if self.random.random() < 0.3:
            body = f"<div>{body}</div>"
        return self.part("main", body, ' data-main="1"')

    def html(self) -> str:
        before = [k for k in ("header", "menu", "notice", "advert", "menu") if self.random.random() < 0.5]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "notice") if self.random.random() < 0.35]
        parts = [*map(self.aside, before), self.article(), *map(self.aside, after)]
        if self.style == "table":
            # Each part is a cell, alone in its row or beside the one before.
            cells = [f"<td{part[4:-6]}</td>" for part in parts]
            parts = ["<table><tr>", *(self.random.choice(["", "</tr><tr>"]) + cell for cell in cells), "</tr></table>"]
        elif self.random.random() < 0.3:
            parts = ["<div>", *parts, "</div>"]
        return "<html><body>" + "".join(parts) + (self.aside("footer") if self.random.random() < 0.85 else "") + "</body></html>"


def training_pages(n: int) -> list[str]:
    return [Page(seed).html() for seed in range(n)]
