"""Synthetic labelled pages for training the text extractor when no annotated data is available.

Pages are generated randomly from common page components. Markup styles range from semantic tags to
meaningless class names, and some pages have misleading class names or IDs in their main content, so
that the tree model also learns structural features.
"""

from __future__ import annotations

from itertools import batched
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tideline.llm.dom import (
    AMBIGUOUS_WORDS,
    BOILERPLATE_MASK,
    HINT_WORDS,
    HINT_FLAGS,
    LABEL_ATTRIBUTE,
)

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "article": "article",
}
_NEUTRAL_NAMES = "box row col inner wrap container block item x1 c7".split()
_WRAPPER_NAMES = (
    "has-sidebar content-sidebar-wrap with-ads nav-open page-with-comments".split()
)
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
_BOILERPLATE_WORDS = [
    word
    for role, words in HINT_WORDS.items()
    if HINT_FLAGS[role] & BOILERPLATE_MASK
    for word in words.split()
]
_MAIN = f' {LABEL_ATTRIBUTE}="main"'
_OTHER = f' {LABEL_ATTRIBUTE}="other"'


def generate_training_data(
    spark: SparkSession, n_pages: int = 1400, seed: int = 0
) -> DataFrame:
    """Return a DataFrame with an ``html`` column of synthetic pages whose main content is labelled."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.table({"html": [example(rng) for _ in range(n_pages)]})
    )


def example(rng: Random) -> str:
    """Generate one labelled HTML page. Some pages have no article, and some have no boilerplate."""
    return _PageGenerator(rng).page()


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        styles = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 1), (0.5, 0.8), (0, 0.4), (0, 0)]
        self.tag_rate, self.name_rate = rng.choice(styles)
        self.mislead_rate = rng.choice([0, 0, 0.1, 0.4])
        self.clutter = rng.choice([0, 0.3, 0.3, 0.5, 0.5, 0.7, 0.7, 1])
        self.paragraph_tag = rng.choice(["p"] * 8 + ["div", ""])
        self.longest = rng.choice([4, 8, 20, 50, 50, 120, 120])
        self.link_rate = rng.choice([0, 0, 0.02, 0.05, 0.2])

    def page(self) -> str:
        article = self.article() if self.chance(0.95) else ""
        body = (
            self.grid(article)
            if self.tag_rate == 0 and self.clutter and self.chance(0.25)
            else self.flow(article)
        )
        if self.chance(0.1):
            body = self.pick(
                [
                    f"<form>{body}</form>",
                    f'<div class="{self.pick(_WRAPPER_NAMES)}">{body}</div>',
                ]
            )
        return f"<html><head><title>{self.words(3, 8)}</title></head><body>{body}</body></html>"

    def flow(self, article: str) -> str:
        column = (
            self.some(self.advert, self.menu, rate=0.4)
            + article
            + self.some(self.tools, self.comments, self.form)
        )
        if self.chance(0.4):
            column = (
                f"<main>{column}</main>"
                if self.chance(self.tag_rate)
                else self.part("content", column)
            )
        middle = self.wrapped(
            "".join(
                self.random.sample([self.wrapped(column), self.some(self.sidebar)], 2)
            )
        )
        top = self.some(self.notice, rate=0.6) + self.some(
            self.header, self.menu, rate=1.5
        )
        bottom = self.some(self.advert, self.notice, rate=0.3) + self.some(
            self.footer, rate=2
        )
        return self.wrapped(top + middle + bottom)

    def grid(self, article: str) -> str:
        """Generate a table-based layout in which each page component is a cell."""

        def build_row(*parts: str) -> str:
            cells = [
                f"<td{part[4:-6]}" if part.startswith("<div") else f"<td>{part}"
                for part in parts
                if part
            ]
            return f"<tr>{''.join(cells)}</tr>" if cells else ""

        side_column = self.some(self.pick([self.sidebar, self.advert]), rate=1.5)
        middle = build_row(self.some(self.menu, rate=1.5), article, side_column)
        header = self.some(self.header, rate=2)
        footer = self.some(self.footer, rate=2)
        return f"<table>{build_row(header)}{middle}{build_row(self.some(self.comments))}{build_row(footer)}</table>"

    def article(self) -> str:
        level = self.pick([1, 1, 1, 2])
        title = (
            f"<h{level}{_MAIN}>{self.words(1, 12)}</h{level}>"
            if self.chance(0.85)
            else ""
        )
        if self.chance(0.2 * self.name_rate):
            title += (
                f'<p class="byline"{_OTHER}>By {self.link()} {self.words(2, 4)}</p>'
            )
        blocks = [
            self.block() for _ in range(self.pick([1, 1, 1, 2, 2, 3, 4, 6, 9, 14, 40]))
        ]
        if not self.clutter and self.chance(0.5):
            return f"<font{_MAIN}>{title}{''.join(blocks)}</font>"
        if self.chance(0.2):
            blocks = [
                self.section("section", "".join(batch))
                for batch in batched(blocks, self.random.randint(1, 3))
            ]
        title = self.part("header", title) if self.chance(0.25) else self.wrapped(title)
        for factory in (self.advert, self.sidebar, self.form, self.notice, self.menu):
            blocks.insert(
                self.random.randint(0, len(blocks)),
                self.some(factory, rate=0.03 + 0.17 * self.name_rate),
            )
        body = "".join(blocks)
        if self.chance(0.3):
            body = self.part("content", body)
        tail = self.some(
            self.tools, self.footer, self.comments, rate=0.25 * self.name_rate
        )
        role = "article" if self.chance(0.4 + 0.6 * self.tag_rate) else "content"
        if self.chance(0.1):
            return f"<div>{title}{self.part(role, body + tail, _MAIN)}</div>"
        return self.part(role, title + body + tail, _MAIN)

    def block(self) -> str:
        block_type = self.random.choices(range(9), [30, 3, 2, 2, 1, 1, 1, 2, 1])[0]
        if block_type == 1:
            heading = "<h{0}{1}>{2}</h{0}>".format(
                self.pick([2, 3]), self.misnamed(2), self.words(1, 8)
            )
            return heading + self.paragraph()
        if block_type == 2:
            return "<{0}>{1}</{0}>".format(
                self.pick(["ul", "ol"]),
                self.several(lambda: f"<li>{self.words(1, 20)}"),
            )
        if block_type == 3:
            return f"<blockquote>{self.pick([self.paragraph, self.sentences])()}</blockquote>"
        if block_type == 4:
            return f"<pre><code>{self.words(0, 15)} {self.phrase(3) or self.words()} {self.words(0, 15)}</code></pre>"
        if block_type == 5:
            return f"<table>{self.several(lambda: f'<tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}')}</table>"
        if block_type == 6:
            return f"<figure><img src=x><figcaption>{self.words(3, 14)}</figcaption></figure>"
        if block_type == 7:
            return self.section(
                self.pick(["section", "div"]), self.several(self.paragraph, 1, 4)
            )
        return f"<p>{self.words(1, 4)}</p>" if block_type == 8 else self.paragraph()

    def section(self, tag: str, inner_html: str) -> str:
        heading = f"<h2>{self.words(1, 6)}</h2>" * self.chance(0.7)
        return f"<{tag}{self.misnamed(2 * (tag == 'section' or bool(heading)))}>{heading}{inner_html}</{tag}>"

    def phrase(self, rate: float) -> str:
        """Randomly return a short inline element with a boilerplate class name, or an empty string."""
        class_name = self.pick(["{}", "x-{}"]).format(self.pick(_BOILERPLATE_WORDS))
        element = '<{0} class="{1}">{2}</{0}>'.format(
            self.pick(["a", "span", "em"]), class_name, self.words(1, 6)
        )
        return element * self.chance(rate * self.mislead_rate)

    def misnamed(self, rate: float) -> str:
        """Randomly return a boilerplate-like ``id`` or ``class`` attribute for main content, or an empty string."""
        compound = self.pick(["{}-topic", "topic-{}", "category-{}-topic"]).format(
            self.pick(_BOILERPLATE_WORDS)
        )
        name = self.pick(
            [
                compound,
                self.pick(["{}", "{}", "topic-{}"]).format(
                    self.pick(sorted(AMBIGUOUS_WORDS))
                ),
            ]
        )
        return f' {self.pick(["id", "class"])}="{name}"' * self.chance(
            rate * self.mislead_rate
        )

    def paragraph(self) -> str:
        text = " ".join(
            self.link(2) if self.chance(self.link_rate) else word
            for word in self.sentences().split()
        )
        text += self.pick(
            [" share", " comment", " related", " copyright", " all rights reserved"]
        ) * self.chance(0.05)
        if inline_html := self.phrase(0.5):
            text = f"{self.words(0, 9)} {inline_html} {text}"
        tag = self.paragraph_tag
        return (
            f"<{tag}{self.misnamed(0.6 * (tag == 'p'))}>{text}</{tag}>"
            if tag
            else f"{text}<br><br>"
        )

    def menu(self) -> str:
        return self.part("menu", self.links(), _OTHER)

    def header(self) -> str:
        template = self.pick(["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "{}"])
        site_name = template.format(self.pick([self.link, self.words])())
        tagline = f"<p>{self.words(3, 10)}</p>" * self.chance(0.4)
        return self.part("header", site_name + tagline + self.some(self.menu), _OTHER)

    def footer(self) -> str:
        legal_text = self.pick(
            ["&copy; ", "Copyright ", "All rights reserved. ", ""]
        ) + self.words(2, 30)
        return self.part(
            "footer", self.links() * self.chance(0.5) + self.loose(legal_text), _OTHER
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self.chance(0.3 * self.tag_rate) else "div"
            return f"<{tag}><h4>{self.link(8)}</h4><p>{self.words(5, 25)}</p></{tag}>"

        inner_html = self.pick(
            [
                self.links,
                lambda: self.several(build_teaser, 1, 3),
                lambda: self.loose(self.sentences()),
            ]
        )()
        heading = f"<h3>{self.pick(['Related', self.words()])}</h3>" * self.chance(0.7)
        return self.part(
            "sidebar", heading + inner_html + self.links() * self.chance(0.3), _OTHER
        )

    def notice(self) -> str:
        text = self.pick(["We use cookies. ", "Your privacy. ", ""]) + self.words(4, 45)
        return self.part(
            "notice",
            self.loose(text) + self.pick(["<button>OK</button>", self.link(), ""]),
            _OTHER,
        )

    def advert(self) -> str:
        text = self.pick(["Advertisement ", "Sponsored ", "", ""]) + self.pick(
            [self.link(12), self.words(1, 40)]
        )
        return self.part("advert", self.loose(text), _OTHER)

    def form(self) -> str:
        inner_html = self.loose(self.words(2, 25)) + self.several(
            lambda: f"<label>{self.words()}</label><input>", 1, 2
        )
        return (
            f"<form{_OTHER}>{inner_html}</form>"
            if self.chance(0.6)
            else self.part("form", inner_html, _OTHER)
        )

    def tools(self) -> str:
        return self.part("tools", self.pick(["Share ", ""]) + self.links(), _OTHER)

    def comments(self) -> str:
        tag = self.pick(["div", "div", "li", "article" if self.tag_rate else "div"])
        class_attr = ' class="comment"' * self.chance(0.8 * self.name_rate)
        author_template = self.pick(
            [
                "<b>{}</b> says:",
                "<div><a href=x>{}</a></div>",
                "<p>{} wrote:</p>",
                "{}",
                "",
            ]
        )
        reply_link = "<a href=x>Reply</a>" * self.chance(0.4)
        is_nested = self.chance(0.2)

        def build_comment() -> str:
            text = f"<p>{self.words(3, 90)}</p>"
            text = self.part("content", text) if is_nested else text
            return f"<{tag}{class_attr}>{author_template.format(self.words())}{text}{reply_link}</{tag}>"

        return self.part(
            "comments",
            "<h3>Comments</h3>" * self.chance(0.6) + self.several(build_comment, 1, 6),
            _OTHER,
        )

    def part(self, role: str, inner_html: str, label: str = "") -> str:
        if role in _SEMANTIC_TAGS and self.chance(self.tag_rate):
            return "<{0}{1}>{2}</{0}>".format(
                _SEMANTIC_TAGS[role], label + self.misnamed(label == _MAIN), inner_html
            )
        class_name = self.pick(
            HINT_WORDS[role].split() if self.chance(self.name_rate) else _NEUTRAL_NAMES
        )
        if label == _OTHER and self.chance(0.3 * self.name_rate):
            class_name = self.pick(
                [
                    "main-{}",
                    "post-{}",
                    "article-{}",
                    "{}-content",
                    "{}-text",
                    *["x-{}"] * 5,
                ]
            ).format(class_name)
        tag = "section" if self.chance(0.3 * self.tag_rate) else "div"
        return f'<{tag} class="{class_name}"{label}{self.misnamed(label == _MAIN)}>{self.wrapped(inner_html)}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        return (
            self.wrapped(f'<div class="{self.pick(_NEUTRAL_NAMES)}">{inner_html}</div>')
            if self.chance(0.2)
            else inner_html
        )

    def loose(self, text: str) -> str:
        return self.pick(["<p>{}</p>", "{}"]).format(text)

    def links(self) -> str:
        if self.chance(0.5):
            return f"<ul>{self.several(lambda: f'<li>{self.link()}</li>', 2, 6)}</ul>"
        return self.pick([" ", " | ", " &gt; "]).join(
            self.link() for _ in range(self.random.randint(2, 7))
        )

    def link(self, max_words: int = 3) -> str:
        return f"<a href=x>{self.words(1, max_words)}</a>"

    def sentences(self) -> str:
        return self.words(2, self.longest) + "."

    def words(self, min_words: int = 1, max_words: int = 3) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def several(self, factory, min_count: int = 2, max_count: int = 5) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, *factories, rate: float = 0.8) -> str:
        return "".join(
            factory() for factory in factories if self.chance(rate * self.clutter)
        )

    def pick(self, options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
