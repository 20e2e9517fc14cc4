"""A lenient HTML parser that builds a tree of block elements, stored as flat lists in document order."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

LABEL_ATTRIBUTE = "data-label"

# Keywords that hint at an element's purpose when they appear as its tag name or as a class, id or role token.
HINT_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip sitemap",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr dialog alertdialog alert modal popup overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments discussion reply replies respond responses feedback",
    "tools": "share sharing social tags byline",
    "article": "article main",
    "content": "content post entry story text body prose",
}
HINT_FLAGS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}
BOILERPLATE_MASK = (
    sum(HINT_FLAGS.values()) - HINT_FLAGS["article"] - HINT_FLAGS["content"]
)

# Hint words that are just as likely to describe the topic or state of the main content.
AMBIGUOUS_WORDS = frozenset(
    "skip logo foot legal copyright side rail popular trending recommended notice consent alert modal popup overlay"
    " paywall advertising promotion form search login discussion responses feedback sharing social tags".split()
)
# Words that only describe position or layout, and so do not change the meaning of a name.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box col column container global inner item items js left links list mobile module outer page"
    " panel primary right row secondary section site slot top unit wrap wrapper".split()
)
# Provenance of a boilerplate hint. "plain": the name has only hint and layout words. "telling": the hint word is
# unambiguous. "styled": it comes from a tag, class or role rather than an id, as ids are often generated from headings.
ORIGIN_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(("plain", "telling", "styled"), len(HINT_FLAGS))
}

_HINT_FLAG_BY_WORD = {
    word: HINT_FLAGS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img link meta param source track wbr html head body".split()
)
_NON_TEXT_TAGS = (
    "script style title template noscript iframe svg canvas video audio object".split()
)
_NESTABLE_TAGS = ("template", "svg", "object")
_FORM_CONTROL_TAGS = ("input", "button", "select", "textarea")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# A start tag implicitly closes an open tag from its first tuple, unless one from its second tuple was opened later.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("p", *_HEADING_TAGS), (_HEADING_TAGS, ())),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
        | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TAG_BOUNDARY_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![\w-])([^<>]*+)>?", re.IGNORECASE)
    for tag in (*_NON_TEXT_TAGS, *_FORM_CONTROL_TAGS[1:])
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. Truncating is safe: eight already exceed the maximum code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class DomForest:
    """The DOM nodes of multiple pages in preorder. ``ends`` holds the exclusive end index of each node's subtree.

    Block elements become nodes; inline elements do so only if their attributes carry a hint. Each text run
    between them is a leaf with its parent's tag. The text of all other nodes is None. Scripts,
    styles, embedded media, form controls and hidden elements contribute no text.
    """

    roots: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    labelled_main: list[bool] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse and append a page in linear time, tolerating unclosed, unmatched and misnested tags."""
        _PageParser(self).read(html)

    def add_node(
        self,
        parent: int,
        tag: str,
        hints: int,
        is_main: bool,
        text: str | None = None,
        link_chars: int = 0,
    ) -> int:
        """Append a node with no descendants and return its index."""
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.tags.append(tag)
        self.hints.append(hints)
        self.labelled_main.append(is_main)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _PageParser:
    def __init__(self, forest: DomForest):
        self.forest = forest
        forest.roots.append(forest.add_node(len(forest.parents), "body", 0, False))
        # Stack of open elements, each as (tag, index of the node that receives its text, is_hidden).
        self.stack: list[tuple[str, int, bool]] = [("", forest.roots[-1], False)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.never_closed: set[str] = set()
        self.pieces: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self.add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _VOID_TAGS:
                continue
            if tag == "br":
                self.pieces.append(" ")
            elif is_end_tag:
                self.end_element(tag)
            elif tag in _TAG_BOUNDARY_PATTERNS or tag in ("input", "hr"):
                position = self.skip_element(tag, attributes, html, position)
            else:
                self.start_element(tag, attributes)
        self.add_text(html[position:])
        self.close_down_to(0)

    def add_text(self, text: str) -> None:
        if not self.stack[-1][2]:
            self.pieces.append(
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self.depths["a"]:
                self.link_chars += len(self.pieces[-1].strip())

    def end_run(self, ends_block: bool) -> None:
        """Flush the buffered text into a leaf node. Whitespace-only text carries over to the next leaf."""
        text = "".join(self.pieces)
        node = self.stack[-1][1]
        forest = self.forest
        if text and not text.isspace():
            forest.add_node(
                node,
                forest.tags[node],
                0,
                forest.labelled_main[node],
                text,
                self.link_chars,
            )
            text = ""
        self.pieces, self.link_chars = [" "] if text or ends_block else [], 0

    def start_element(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block and self.depths["p"]:
            self.close_down_to(self.depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self.innermost(tags_to_close)) and depth > self.innermost(
                scope_tags
            ):
                self.close_down_to(depth)
        hints, is_hidden, label = (
            _parse_attributes(attributes) if attributes else (0, False, None)
        )
        _, node, is_parent_hidden = self.stack[-1]
        if is_block or hints or label:
            self.end_run(is_block)
            is_main = label == "main" if label else self.forest.labelled_main[node]
            node = self.forest.add_node(
                node, tag, hints | _parse_name_hints([tag], True), is_main
            )
        self.depths[tag].append(len(self.stack))
        self.stack.append((tag, node, is_hidden or is_parent_hidden))

    def end_element(self, tag: str) -> None:
        if self.depths[tag]:
            self.close_down_to(self.depths[tag][-1])
        elif tag not in INLINE_TAGS:
            self.end_run(True)

    def skip_element(self, tag: str, attributes: str, html: str, position: int) -> int:
        """Skip an element that contributes no page text and return the offset at which parsing resumes."""
        if tag in _FORM_CONTROL_TAGS or tag == "hr":
            self.end_run(True)
            self.forest.add_node(
                self.stack[-1][1], "hr" if tag == "hr" else "input", 0, False
            )
        if tag not in _TAG_BOUNDARY_PATTERNS or tag in self.never_closed:
            return position
        depth = 1
        has_self_closing_slash = attributes.endswith("/")
        for tag_match in _TAG_BOUNDARY_PATTERNS[tag].finditer(html, position):
            if has_self_closing_slash and not tag_match[1]:
                return position
            depth += (
                -1
                if tag_match[1]
                else tag in _NESTABLE_TAGS and not tag_match[2].endswith("/")
            )
            if not depth:
                return tag_match.end()
        self.never_closed.add(tag)
        return (
            len(html)
            if tag in ("script", "style") and not has_self_closing_slash
            else position
        )

    def innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def close_down_to(self, depth: int) -> None:
        stack = self.stack
        while len(stack) > depth:
            tag, node, _ = stack[-1]
            if len(stack) == 1 or stack[-2][1] != node:
                self.end_run(tag not in INLINE_TAGS)
                self.forest.ends[node] = len(self.forest.parents)
            del stack[-1], self.depths[tag][-1:]


def _parse_attributes(attributes: str) -> tuple[int, bool, str | None]:
    """Parse an element's attributes into its hint flags, whether it is hidden, and its label (if any)."""
    hints, is_hidden, label = 0, False, None
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for part in value.split():
                hints |= _parse_name_hints(
                    [token.lower() for token in _TOKEN.findall(part)], name != "id"
                )
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value
    return hints, is_hidden, label


def _parse_name_hints(words: list[str], is_styled: bool) -> int:
    """Return the hint flags for the words of a single name, plus origin flags if any hint indicates boilerplate."""
    hints = 0
    origin_flags = ORIGIN_FLAGS["plain"] | ORIGIN_FLAGS["styled"] * is_styled
    for word in words:
        hints |= (hint := _HINT_FLAG_BY_WORD.get(word, 0))
        if hint & BOILERPLATE_MASK and word not in AMBIGUOUS_WORDS:
            origin_flags |= ORIGIN_FLAGS["telling"]
        elif not hint and word not in LAYOUT_WORDS:
            origin_flags &= ~ORIGIN_FLAGS["plain"]
    return hints | origin_flags if hints & BOILERPLATE_MASK else hints
