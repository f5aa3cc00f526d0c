"""Generate labelled training pages for the main-text model by placing filler text in random layouts.

A layout marks its sections with semantic HTML elements, with class names, or not at all. This teaches the model to
use markup hints when they are present and to fall back on page structure otherwise.
"""

import random

from logweir.llm.dom import HINT_KEYWORDS

_ELEMENTS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NEUTRAL_CLASSES = "wrap container row col box block inner grid page x1 k7".split()
_MISLEADING_CLASSES = (
    "sidebar-right page-with-ads content-sidebar-wrap menu-closed comments-open".split()
)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._rng = random.Random(seed)
        self._naming = self._rng.choices(["elements", "classes", "none"], [3, 2, 4])[0]
        self._clutter = self._rng.choice([0, 0.3, 0.5, 0.5, 0.7, 0.9])
        self._has_article = self._naming == "none" or self._chance(0.93)
        self._is_table = self._naming == "none" and self._chance(0.2)
        self._is_prose = self._chance(0.7)
        self.main_blocks: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate ``min_words`` to ``max_words`` filler words. The count is log-uniform, favouring short texts."""
        count = round(min_words * (max_words / min_words) ** self._rng.random())
        return self._rng.randbytes(3 * count).hex(" ", 3)[self._rng.randint(0, 3) :]

    def _sentence(self, min_words: int = 2, max_words: int = 40) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.85)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.7):
            return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 1, 7)}</ul>"
        links = [self._link(max_words) for _ in range(self._rng.randint(2, 7))]
        return self._rng.choice([" ", " | ", "<br>"]).join(links)

    def _box(self, inner: str) -> str:
        inner = (
            f"<table><tr>{inner}</tr></table>"
            if self._is_table and "</td>" in inner
            else inner
        )
        class_attr = f' class="{self._rng.choice(_NEUTRAL_CLASSES)}"' * self._chance(
            0.6
        )
        return (
            f"<td{class_attr}>{inner}</td>"
            if self._is_table
            else f"<div{class_attr}>{inner}</div>"
        )

    def _part(self, role: str, inner: str, must_name: bool = False) -> str:
        """Wrap a page section in this layout's markup style, occasionally omitting the role hint."""
        inner = f"<div>{inner}</div>" if self._chance(0.15) else inner
        if (
            self._has_article
            and not must_name
            and (self._naming == "none" or self._chance(0.12))
        ):
            return self._box(inner)
        if role in _ELEMENTS and self._naming != "classes" and self._chance(0.8):
            return f"<{_ELEMENTS[role]}>{inner}</{_ELEMENTS[role]}>"
        tag = self._rng.choice(["div", "div", "section"])
        prefix = self._rng.choice(["", "", "site-", "post-", "main-"])
        return f'<{tag} class="{prefix}{self._rng.choice(HINT_KEYWORDS[role].split())}">{inner}</{tag}>'

    def _blurb(self, max_words: int = 50) -> str:
        text = self._sentence(2, max_words) + f" {self._link()}" * self._chance(0.3)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * self._chance(0.6)

    def _comments(self) -> str:
        class_attr = ' class="comment"' * (self._naming != "none" and self._chance(0.7))
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._naming == "elements" else "div"]
        )
        body_template = self._rng.choice(
            [
                "{}",
                "{}",
                '<div class="content">{}</div>' if class_attr else "<div>{}</div>",
            ]
        )
        has_author = self._chance(0.8)
        has_reply = self._chance(0.4)

        def generate_comment() -> str:
            author = (
                f"<div>{self._rng.choice([self._link(), self._words(1, 5)])}</div>"
                * has_author
            )
            text = body_template.format(
                self._several(lambda: f"<p>{self._sentence(3, 150)}</p>", 1, 2)
            )
            return (
                f"<{tag}{class_attr}>{author}{text}{self._link(1) * has_reply}</{tag}>"
            )

        comments = self._several(generate_comment, 1, 6)
        return self._heading() + (f"<ol>{comments}</ol>" if tag == "li" else comments)

    def _teaser(self) -> str:
        tag = "article" if self._naming == "elements" else "div"
        return f"<{tag}><h3>{self._link(9)}</h3><p>{self._sentence(6, 40)}</p></{tag}>"

    def _furniture(self, role: str, must_name: bool = False) -> str:
        if role == "menu":
            inner = self._links()
        elif role == "header":
            tag = self._rng.choice(["div", "div", "h1"])
            site_name = self._rng.choice([self._link(), self._words(1, 4)])
            inner = f"<{tag}>{site_name}</{tag}>{self._blurb(12) * self._chance(0.4)}{self._clutter_of('menu')}"
        elif role == "footer":
            fragments = [
                self._links() * self._chance(0.6),
                self._blurb(70).replace(" ", " &copy; ", self._chance(0.5)),
            ]
            inner = " ".join(self._rng.sample(fragments, 2))
        elif role == "sidebar":
            choices = [
                self._links(9),
                self._several(self._teaser, 1, 4),
                self._several(lambda: self._blurb(90), 1, 3),
            ]
            inner = self._heading() + "".join(
                self._rng.sample(choices, self._rng.randint(1, 2))
            )
        elif role == "form":
            inner = f"{self._heading()}{self._blurb(25)}<label>{self._words(1, 2)}</label><input><button>go</button>"
        elif role == "comments":
            inner = self._comments() + self._clutter_of("form")
        else:
            inner = self._blurb() + "<button>ok</button>" * (
                role == "notice" and self._chance(0.5)
            )
        return self._part(role, inner, must_name)

    def _clutter_of(
        self, *roles: str, rarity: float = 1, must_name: bool = False
    ) -> str:
        return "".join(
            self._furniture(role, must_name)
            for role in roles
            if self._chance(self._clutter / rarity)
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, sometimes containing a link, and record it as main text."""
        text = (
            self._sentence(min_words, max_words)
            if self._is_prose and tag[0] != "h"
            else self._words(min_words, max_words)
        )
        text = "© " * self._chance(0.02) + text
        self.main_blocks.append(text)
        if self._chance(0.15):
            link_end = round(len(text) * min(1.1 * self._rng.random() ** 3, 1))
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str, max_words: int) -> str:
        kind = self._rng.choices(
            ["plain", "heading", "list", "quote", "table", "figure"],
            [24, 3, 2, 2, 1, 1],
        )[0]
        if kind == "heading":
            return self._main("h2", 1, 10) + self._main(paragraph_tag, 3, max_words)
        if kind == "list":
            return f"<ul>{self._several(lambda: self._main('li', 1, 30), 2, 6)}</ul>"
        if kind == "quote":
            return f"<blockquote>{self._several(lambda: self._main('p', 3, 60), 1, 2)}</blockquote>"
        if kind == "table":
            rows = (
                self._several(lambda: self._main("td", 1, 6), 2, 3)
                for _ in range(self._rng.randint(1, 3))
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "figure":
            return f"<figure><img>{self._main('figcaption', 2, 20)}</figure>"
        return self._main(
            paragraph_tag, self._rng.choice([1, min(15, max_words)]), max_words
        )

    def _article(self) -> str:
        paragraph_tag = self._rng.choices(["p", "div", "br"], [7, 1.5, 1.5])[0]
        max_words = self._rng.choice(
            [40, 120, 120, 500, 60 if self._naming == "none" else 6]
        )
        headline = (
            self._main(self._rng.choices(["h1", "h2"], [7, 1])[0], 1, 14)
            if self._chance(0.65)
            else ""
        )
        headline = self._part("header", headline) if self._chance(0.15) else headline

        def generate_passage() -> str:
            boilerplate = self._clutter_of(
                "advert", "sidebar", "form", "notice", rarity=15, must_name=True
            )
            return self._passage(paragraph_tag, max_words) + boilerplate

        def generate_section(tag: str, max_passages: int) -> str:
            boilerplate = self._clutter_of("advert", rarity=2, must_name=True)
            return f"<{tag}>{self._several(generate_passage, 1, max_passages)}</{tag}>{boilerplate}"

        if self._chance(0.15):
            tag, max_passages = self._rng.choice(["section", "div"]), self._rng.choice(
                [1, 5, 5]
            )
            body = self._several(lambda: generate_section(tag, max_passages), 2, 4)
        else:
            body = self._several(
                generate_passage, 1, self._rng.choice([1, 3, 8, 8, 30])
            )
        body = self._part("content", body) if self._chance(0.25) else body
        body += self._clutter_of("menu", rarity=4)
        body += self._clutter_of(
            "sidebar", "footer", "comments", rarity=4, must_name=True
        )
        if self._naming != "classes" and self._chance(0.15):
            return headline + body
        outside, inside = (
            (headline, body) if self._chance(0.08) else ("", headline + body)
        )
        tag = self._rng.choice(["article", "article", "article", "main"])
        return outside + (
            f"<{tag}>{inside}</{tag}>"
            if self._naming == "elements"
            else self._part("content", inside)
        )

    def html(self) -> str:
        article = self._article() if self._has_article else ""
        middle = (
            self._clutter_of("menu", "advert", rarity=2)
            + article
            + self._clutter_of("advert", "comments")
        )
        if self._chance(0.5):
            middle = (
                f"<main>{middle}</main>"
                if self._naming == "elements"
                else self._part("content", middle)
            )
        middle = "".join(self._rng.sample([middle, self._clutter_of("sidebar")], 2))
        middle = self._box(middle) if self._chance(0.4) else middle
        top = self._clutter_of("notice", rarity=2) + self._clutter_of(
            "header", "menu", rarity=0.7
        )
        page = (
            top
            + middle
            + self._clutter_of("form", "notice", rarity=2)
            + self._clutter_of("footer", rarity=0.5)
        )
        if self._chance(0.1):
            tag = self._rng.choice(["div", "div", "form"])
            page = (
                f'<{tag} class="{self._rng.choice(_MISLEADING_CLASSES)}">{page}</{tag}>'
            )
        for _ in range(self._rng.choice([0, 0, 0, 1, 2, 6])):
            page = self._box(page)
        return f"<body>{page}</body>" if self._chance(0.8) else page


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. The output is deterministic for a given ``seed``."""
    page = _SyntheticPage(seed)
    return page.html(), "\n".join(page.main_blocks)
