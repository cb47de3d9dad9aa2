"""Made-up web pages whose main text is marked, to train the extraction of main text.

Every page is put together at random from the building blocks of common layouts. Elements with
main text have the attribute ``data-main``.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba co da en fi ga hu in ka lo mi no or pe qui ra so ta un ve".split()


def pages(n: int = 600, seed: int = 3) -> Iterator[str]:
    """``n`` pages, the same for the same ``seed``."""
    for i in range(n):
        yield Page(random.Random(seed * 1_000_003 + i)).html()


class Page:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.plain = rng.random() < 0.25  # layouts without names for their parts

    def words(self, least: int, most: int, end: str = "") -> str:
        n = self.rng.randint(least, most)
        words = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(n)]
        marked = [w + "," * (self.rng.random() < 0.08) for w in words[:-1]] + words[-1:]
        return " ".join(marked).capitalize() + end

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(3, 18, self.rng.choice("....?!")) for _ in range(self.rng.randint(least, most)))

    def link(self) -> str:
        return f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>'

    def element(self, options: str, inner: str) -> str:
        """One of the ``options``, each a tag, or a tag and a name for it."""
        tag, _, name = self.rng.choice(options.split()).partition(".")
        attribute = f' {self.rng.choice(["class", "id"])}="{name}"' if name and not (self.plain and tag != "div") else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def menu(self) -> str:
        items = [self.link() for _ in range(self.rng.randint(2, 9))]
        lines = f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if self.rng.random() < 0.7 else " | ".join(items)
        return self.element("nav nav.main-nav div.menu div.navbar div.navigation nav.breadcrumbs div.breadcrumb", lines)

    def header(self) -> str:
        inner = self.rng.choice([f"<p>{self.words(1, 6)}</p>", f"<div>{self.link()}</div>", f"<h2>{self.words(1, 4)}</h2>"])
        return self.element("header header.site-header div.header div.masthead div.top-bar", inner)

    def paragraphs(self, least: int, most: int) -> str:
        return "".join(f"<p>{self.sentences(1, 5)}</p>" for _ in range(self.rng.randint(least, most)))

    def notice(self) -> str:
        inner = self.rng.choice([self.sentences(1, 3), self.paragraphs(1, 2), f"<p>{self.sentences(1, 2)} {self.link()}</p>"])
        return self.element("div.cookie-notice div.notice div.alert div.popup div.consent section.cookie-banner div.newsletter", inner)

    def advert(self) -> str:
        inner = self.rng.choice([self.sentences(1, 3), self.link(), f"<p>{self.sentences(1, 2)}</p>"])
        return self.element("div.ad div.ads div.advert div.advertisement div.banner div.sponsored div.promo aside.ad", inner)

    def sidebar(self) -> str:
        parts = [f"<h3>{self.words(1, 4)}</h3>", self.rng.choice([self.paragraphs(1, 3), f"<ul>{''.join(f'<li>{self.link()}</li>' for _ in range(5))}</ul>"])]
        return self.element("aside aside.sidebar div.sidebar div.widget div.related section.related-posts aside.secondary", "".join(parts))

    def form(self) -> str:
        inner = f"<label>{self.words(1, 4)}</label><input type=text><p>{self.sentences(1, 2)}</p><button>{self.words(1, 2)}</button>"
        return self.element("form form.search form.subscribe form.login-form form.contact", inner)

    def comments(self) -> str:
        one = lambda: self.element("div.comment li.comment article.comment div.reply p div.comment-body", self.sentences(1, 4) if self.rng.random() < 0.5 else self.paragraphs(1, 3))
        inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(self.rng.randint(1, 6)))
        tag, name = self.rng.choice([("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "commentlist"), ("div", "discussion"), ("section", "responses"), ("div", "replies")])
        return f'<{tag} {self.rng.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def footer(self) -> str:
        inner = self.rng.choice(["&copy; ", "", "&#169; "]) + self.rng.choice([self.sentences(1, 3), self.link(), f"<p>{self.sentences(1, 2)}</p>"])
        return self.element("footer footer.site-footer div.footer div.copyright div.legal", inner)

    def piece(self) -> str:
        """Some of an article between two insertions."""
        kind = self.rng.random()
        if kind < 0.62:
            return self.rng.choice(["<p>{}</p>", "<p><b>{}</b></p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"]).format(self.sentences(1, 8))
        if kind < 0.70:
            return f"<p>{self.words(1, 5, self.rng.choice(['', '.']))}</p>"
        if kind < 0.78:
            return f"<h2>{self.words(1, 7)}</h2>"
        if kind < 0.86:
            return f"<ul>{''.join(f'<li>{self.words(1, 15)}</li>' for _ in range(self.rng.randint(2, 6)))}</ul>"
        if kind < 0.90:
            return f"<blockquote>{self.sentences(1, 3)}</blockquote>"
        if kind < 0.93:
            return f"<pre>{self.words(2, 20)}</pre>"
        if kind < 0.96:
            rows = "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 6)}</td></tr>" for _ in range(3))
            return f"<table>{rows}</table>"
        return f"<p>{self.sentences(1, 2)} {self.link()} {self.sentences(1, 2)}</p>"

    def article(self) -> str:
        tag, _, name = self.rng.choice(
            "article article article.post main main div.content div.article-body div.entry-content div.post div.story section.main div.text div".split()
        ).partition(".")
        attribute = f' {self.rng.choice(["class", "id"])}="{name}"' if name else ""
        title = f"<h1>{self.words(2, 12, self.rng.choice(['', '', '.']))}</h1>"
        mark = lambda html: f"<div data-main>{html}</div>" if self.rng.random() < 0.2 else html.replace(">", " data-main>", 1)
        parts = [mark(title)] * (self.rng.random() < 0.85) + [mark(self.piece()) for _ in range(self.rng.randint(1, 12))]
        for make in (self.advert, self.notice, self.sidebar, self.form):
            if self.rng.random() < 0.12:
                parts.insert(self.rng.randint(1, len(parts)), make())
        if self.rng.random() < 0.15:
            parts.append(self.comments())
        return f"<{tag}{attribute}>{''.join(parts)}</{tag}>"

    def html(self) -> str:
        some = lambda make, chance: make() if self.rng.random() < chance else ""
        before = [some(self.header, 0.5), some(self.menu, 0.8), some(self.notice, 0.3), some(self.advert, 0.5), some(self.form, 0.15), some(self.sidebar, 0.2)]
        after = [some(self.comments, 0.35), some(self.sidebar, 0.35), some(self.advert, 0.25), some(self.notice, 0.2), some(self.form, 0.15), some(self.footer, 0.85)]
        self.rng.shuffle(before)
        end = "</body></html>" if self.rng.random() < 0.9 else ""
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before)}{self.article()}{''.join(after)}{end}"
