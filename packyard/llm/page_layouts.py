"""Generate synthetic training pages for the block labeller from corpus words and random layouts.

Block-level labels are rarely available, and a crawl sample may contain only a few templates. The
generated layouts cover the common patterns and mixtures of them: semantic tags, containers with
descriptive class names, and generic containers where only block order identifies the content. The
article and the boilerplate use the same source text, so the model cannot overfit to one language.
"""

import random
import re
from collections.abc import Sequence
from html import escape

from packyard.llm.html_blocks import SECTION_KEYWORDS, Page, parse_page

# Sentinel added to every article block to derive its label, then stripped after parsing.
_ARTICLE_MARKER = "\ue000"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_NEUTRAL_NAMES = [
    "",
    "",
    "container",
    "wrapper",
    "row",
    "col",
    "inner",
    "page",
    "box",
    "c7",
]


def generate_random_page(words: Sequence[str], seed: int) -> tuple[Page, list[bool]]:
    """Return a page built from slices of `words`, and per-block labels (True for article blocks)."""
    page = parse_page(_LayoutGenerator(words, seed).page())
    labels = [_ARTICLE_MARKER in block.text for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.replace(_ARTICLE_MARKER, "")
    return page, labels


class _LayoutGenerator(random.Random):
    def __init__(self, words: Sequence[str], seed: int):
        super().__init__(seed)
        self._words = words
        self._style = self.choices(["semantic", "named", "unnamed"], [4, 3, 3])[0]
        self._named = self._style != "unnamed"
        self._in_tables = self._chance(0.12)
        # Probability that boilerplate outside the article has a descriptive tag or class name.
        # Boilerplate inside the article always has one, unless the style is "unnamed".
        self._named_around = self._named * self.choice([1, 1, 0.6, 0.3, 0])

    def page(self) -> str:
        headline = self._text(2, 12)
        page_top = self._some(notice=0.3, header=0.6, menu=0.7, advert=0.35)
        page_bottom = self._some(
            advert=0.2, form=0.2, menu=0.15, footer=0.9, notice=0.2, hidden=0.1
        )
        below_article = self._some(
            tools=0.2, advert=0.2, sidebar=0.25, comments=0.5, form=0.15
        )
        main_column = (
            self._some(menu=0.15)
            + self._article(headline) * self._chance(0.95)
            + below_article
        )
        if self._chance(0.6):
            main_column = (
                self._content(main_column, "main")
                if self._chance(0.6)
                else self._neutral(main_column)
            )
        page_middle = (
            self._some(sidebar=0.25)
            + main_column
            + self._some(sidebar=0.4, comments=0.1)
        )
        body = (
            page_top
            + (self._neutral(page_middle) if self._chance(0.4) else page_middle)
            + page_bottom
        )
        if self._chance(0.3):
            misleading_tag = self.choice(
                ["form", 'div class="sidebar-left"', 'div class="nav-fixed"']
            )
            body = (
                _wrap_in_tag(misleading_tag, body)
                if self._chance(0.25)
                else self._neutral(body)
            )
        if self._in_tables:
            body = re.sub(
                "</tr></table><table><tr>",
                lambda _: self.choice(["", "</tr><tr>"]),
                body,
            )
        title = self.choice(
            [headline, f"{headline} | {self._text(1, 2)}", self._text(1, 6), ""]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self, headline: str) -> str:
        header = _wrap_in_tag(
            self.choices(["h1", "h2"], [5, 1])[0], _ARTICLE_MARKER + headline
        ) * self._chance(0.9)
        header += self._some(True, tools=0.25 * self._named)
        if header and self._named and self._chance(0.25):
            header = _wrap_in_tag(
                self.choice(["header", 'div class="entry-header"']), header
            )

        paragraph_tag = self.choices(["p", "div", "span"], [6, 1, 1])[0]
        num_parts = self.randint(1, self.choices([3, 10, 25, 120], [25, 55, 18, 2])[0])
        parts = [self._article_part(paragraph_tag) for _ in range(num_parts)]
        for kind in ("advert", "sidebar", "form", "tools", "notice", "hidden"):
            if self._chance(0.15) and (
                self._named or kind in ("form", "tools", "hidden")
            ):
                parts.insert(self.randint(0, len(parts)), self._furniture(kind, True))
        if self._chance(0.15):
            split_idx = self.randint(0, len(parts))
            parts = [
                _wrap_in_tag("section", "".join(section))
                for section in (parts[:split_idx], parts[split_idx:])
            ]
        body = (
            self._content("".join(parts), "div")
            if self._chance(0.3)
            else "".join(parts)
        )
        footer = (
            self._some(True, tools=0.15, footer=0.1, comments=0.15)
            if self._named
            else ""
        )
        container_tag = self.choice(["article", "article", "main"])
        if self._chance(0.08):
            return header + self._content(body + footer, container_tag)
        if self._named_around == 1 and self._chance(0.12):
            return header + body + footer
        return self._content(header + body + footer, container_tag)

    def _article_part(self, paragraph_tag: str) -> str:
        def make_blocks(tag: str, max_words: int, count: int = 1) -> str:
            return "".join(
                _wrap_in_tag(tag, _ARTICLE_MARKER + self._text(1, max_words))
                for _ in range(count)
            )

        match self.choices(
            ["text", "heading", "list", "quote", "table", "other"], [40, 4, 2, 1, 1, 1]
        ):
            case ["heading"]:
                return make_blocks(self.choice(["h2", "h3", "h4"]), 8) + make_blocks(
                    paragraph_tag, 90
                )
            case ["list"]:
                return _wrap_in_tag(
                    self.choice(["ul", "ol"]), make_blocks("li", 25, self.randint(2, 5))
                )
            case ["quote"]:
                return _wrap_in_tag(
                    "blockquote", make_blocks(self.choice(["p", "span"]), 60)
                )
            case ["table"]:
                rows = [
                    _wrap_in_tag("tr", make_blocks(cell_tag, 6, 2))
                    for cell_tag in ("th", "td", "td")
                ]
                return _wrap_in_tag(
                    "table", _wrap_in_tag(self.choice(["tbody", "span"]), "".join(rows))
                )
            case ["other"]:
                definition_list = _wrap_in_tag(
                    "dl", make_blocks("dt", 3) + make_blocks("dd", 20)
                )
                return self.choice(
                    [
                        make_blocks("pre", 40),
                        _wrap_in_tag("figure", make_blocks("figcaption", 15)),
                        definition_list,
                    ]
                )
        link = f" {self._link(1, 4)} {self._text(3, 20)}" * self._chance(0.2)
        return _wrap_in_tag(
            paragraph_tag,
            _ARTICLE_MARKER + self._text(1, self.choice([6, 40, 120, 250])) + link,
        )

    def _some(self, in_article: bool = False, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(self._furniture(kind, in_article) for kind in kinds)

    def _furniture(self, kind: str, in_article: bool) -> str:
        inner_html = self._filling(kind)
        is_named = self._named if in_article else self._chance(self._named_around)
        if kind == "hidden":
            return _wrap_in_tag("div hidden", inner_html)
        if kind == "form" and (not is_named or self._chance(0.7)):
            return _wrap_in_tag("form", inner_html)
        if not is_named:
            return self._neutral(inner_html)
        if self._style == "semantic" and kind in _SEMANTIC_TAGS and self._chance(0.8):
            return _wrap_in_tag(_SEMANTIC_TAGS[kind], inner_html)
        tag = self.choice(
            ["div", "div", "section", "div" if "<" in inner_html else "p"]
        )
        return _wrap_in_tag(
            f'{tag} class="{SECTION_KEYWORDS[kind].split()[0]}"', inner_html
        )

    def _filling(self, kind: str) -> str:
        heading = _wrap_in_tag(
            self.choice(["h2", "h3", "h4"]), self._text(1, 3)
        ) * self._chance(0.6)
        max_words = self.choice([12, 30, 90] if self._named else [12, 20, 50])
        blurb = self.choice(["{}", "<p>{}</p>"]).format(self._text(2, max_words))
        match kind:
            case "menu" | "tools":
                return (
                    self._text(2, 8)
                    if self._named and self._chance(0.2)
                    else self._links(3)
                )
            case "header":
                site_name = self.choice([self._link(1, 3), self._text(1, 3)])
                banner = _wrap_in_tag(self.choice(["h1", "div", "div"]), site_name)
                return banner + self._links(2) * self._chance(0.4)
            case "sidebar":
                return heading + self.choice(
                    [self._links(9), self._links(9) + blurb, blurb]
                )
            case "footer":
                return self._links(3) * self._chance(0.4) + blurb
            case "form":
                return f"{heading}{blurb}<div><input><button>{self._text(1, 2)}</button></div>"
            case "comments":
                return heading + self._comments()
        return self.choice(
            [blurb, blurb, f"{blurb} {self._link(1, 3)}", self._link(3, 12)]
        )

    def _comments(self) -> str:
        tag = self.choice(
            ["div", "div", "li", "span", "article" if self._named else "div"]
        )
        class_attr = ' class="comment"' * (self._named and self._chance(0.6))
        templates = [
            "<div>{who}</div><p>{text}</p>",
            "<b>{who}</b><p>{text}</p>{reply}",
        ]
        template = self.choice([*templates, "<p>{text}</p>", "<b>{who}</b> {text}"])

        def make_comment() -> str:
            text = self._text(3, self.choice([20, 60, 150]))
            return template.format(
                who=self._text(1, 3), text=text, reply=self._link(1, 1)
            )

        comments_html = "".join(
            _wrap_in_tag(tag + class_attr, make_comment())
            for _ in range(self.randint(1, 6))
        )
        return _wrap_in_tag("ol", comments_html) if tag == "li" else comments_html

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self.randint(1, 7))]
        if self._chance(0.3):
            return " | ".join(links)
        return _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))

    def _content(self, inner_html: str, semantic_tag: str) -> str:
        if self._style == "semantic" and semantic_tag != "div":
            return _wrap_in_tag(semantic_tag, inner_html)
        if self._named and self._chance(0.7):
            return _wrap_in_tag(
                f'{self.choice(["div", "div", "section"])} class="content"', inner_html
            )
        return self._neutral(inner_html)

    def _neutral(self, inner_html: str) -> str:
        if self._in_tables:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        return _wrap_in_tag(f'div class="{self.choice(_NEUTRAL_NAMES)}"', inner_html)

    def _link(self, min_words: int, max_words: int) -> str:
        return _wrap_in_tag("a", self._text(min_words, max_words))

    def _text(self, min_words: int, max_words: int) -> str:
        count = self.randint(min_words, max_words)
        start = self.randint(0, max(len(self._words) - count, 0))
        return escape(" ".join(self._words[start : start + count]))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability


def _wrap_in_tag(opening_tag: str, inner_html: str) -> str:
    return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
