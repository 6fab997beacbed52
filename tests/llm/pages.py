"""Synthetic web pages with known article text, randomly assembled from common page components."""

import random
from html import escape

from tests.llm.corpus import generate_text

# Markup styles for page components: semantic tags, descriptive class names, or opaque class names.
STYLES = ("tags", "classes", "unnamed")
TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "story": "article",
    "main": "main",
}


class PageGenerator:
    """Generates random HTML pages in one of the ``STYLES``."""

    def __init__(self, rng: random.Random, style: str):
        self.rng, self.style = rng, style

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and expected article text."""
        article_html, text = self._story()
        column = self._part("story", article_html) + self._perhaps(self._comments())
        columns = [
            self._part("main", column) if self.rng.random() < 0.5 else column,
            self._perhaps(self._sidebar()),
        ]
        self.rng.shuffle(columns)
        notice = self._part(
            "cookie-notice",
            f"<p>We use cookies. {self._sentence()}</p><button>Accept</button>",
        )
        header = self._part(
            "header", f'<a href="/">{self._words(2)}</a><p>{self._words(5)}</p>'
        )
        footer = self._part(
            "footer", f"<p>&copy; {self._sentence()}</p>{self._perhaps(self._links())}"
        )
        top = (
            self._perhaps(notice)
            + self._perhaps(header)
            + self._part("menu", self._links())
        )
        return (
            f"<html><head><title>Us</title></head><body>{top}{''.join(columns)}{footer}</body></html>",
            text,
        )

    def _story(self) -> tuple[str, str]:
        title = self._words(6)
        tag = self.rng.choice(["h1", "h1", "h2"])
        blocks = [(f"<{tag}>{title}</{tag}>", title), self._paragraph()]
        for _ in range(self.rng.randint(0, 6)):
            blocks += [self._insert()] * (self.rng.random() < 0.4) + [self._paragraph()]
        return "".join(markup for markup, _ in blocks), " ".join(
            text for _, text in blocks if text
        )

    def _paragraph(self) -> tuple[str, str]:
        sentences = " ".join(self._sentence() for _ in range(self.rng.randint(1, 4)))
        inline_text = self._words(2)
        markup = self.rng.choice(
            ['<a href="/more">{}</a>', "<em>{}</em>", "{}"]
        ).format(inline_text)
        return f"<p>{escape(sentences)}\n {markup}.</p>", f"{sentences} {inline_text}."

    def _insert(self) -> tuple[str, str]:
        first, second = self._words(3), self._words(2)
        markup = self.rng.choice(
            [
                f"<h2>{first} {second}</h2>",
                f"<ul><li>{first}</li><li>{second}</li></ul>",
                f"<blockquote><p>{first} {second}</p></blockquote>",
                f"<table><tr><td>{first}</td><td>{second}</td></tr></table>",
                f"<pre>{first}\n  {second}</pre>",
                None,
            ]
        )
        if markup:
            return markup, f"{first} {second}"
        label = self._perhaps("<p>Advertisement</p>")
        return (
            self._part(
                "advert", f'{label}<p><a href="/buy">{self._sentence()}</a></p>'
            ),
            "",
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self.rng.choice(['<a href="/user">{}</a>', "<b>{}</b>"]).format(
                self._words(1)
            )
            return self._part(
                "comment", f"{author}<p>{self._sentence()} {self._sentence()}</p>"
            )

        heading = self._perhaps("<h3>Comments</h3>")
        comments = "".join(generate_comment() for _ in range(self.rng.randint(1, 12)))
        return (
            heading + comments
            if heading and self.rng.random() < 0.3
            else self._part("comments", heading + comments)
        )

    def _sidebar(self) -> str:
        about = self._perhaps(f"<p>{self._sentence()} {self._sentence()}</p>")
        return self._part("sidebar", f"<h3>{self._words(2)}</h3>{about}{self._links()}")

    def _links(self) -> str:
        items = (
            f'<li><a href="/{i}">{self._words(2)}</a></li>'
            for i in range(self.rng.randint(2, 8))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, role: str, content: str) -> str:
        if self.style == "tags" and role in TAGS:
            return f"<{TAGS[role]}>{content}</{TAGS[role]}>"
        tag = self.rng.choice(["div", "div", "section"])
        class_name = (
            f"c{self.rng.randrange(10**6)}" if self.style == "unnamed" else role
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _perhaps(self, markup: str) -> str:
        return markup if self.rng.random() < 0.6 else ""

    def _sentence(self) -> str:
        return f"{self._words(self.rng.randint(5, 20))}."

    def _words(self, n_words: int) -> str:
        return generate_text(self.rng, n_words)
