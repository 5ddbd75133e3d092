"""Generate synthetic pages in common layouts with main content marked, for when no labels exist.

A page identifies its sections with semantic tags, class names, both or neither, so the extractor
learns to use these hints without depending on them. Some class names are misleading because they
describe the article's topic, and some pages have no article at all.
"""

import random
from collections.abc import Callable

from horma.llm.dom import HINT_WORDS, MAIN_CONTENT_ATTRIBUTE

_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "side": ["aside"],
    "form": ["form"],
}
_WORDS = "a of the shoe last leather stitching comfortable walk, sole. and is".split()


def generate_labeled_pages(count: int, seed: int = 0) -> list[str]:
    return [_Layout(random.Random(f"{seed}/{index}")).page() for index in range(count)]


class _Layout:
    def __init__(self, rng: random.Random):
        self._chance = rng
        # Probabilities: semantic sections use their tag, they get a class, other sections get one.
        self._tagging, self._naming, self._names_others = rng.choice(
            [
                (1, 0, 1),
                (1, 0, 0),
                (1, 0.8, 1),
                (0, 1, 1),
                (0, 1, 1),
                (0.5, 0.7, 1),
                (0, 0, 0),
            ]
        )
        self._paragraph = rng.choice(["p"] * 6 + ["div"])
        self._around_block = rng.choice(["{}"] * 7 + ["<div>{}</div>"])
        self._longest = rng.choice(
            [3, 12, 40, 90, 400] if self._names_others else [60, 120]
        )

    def page(self) -> str:
        main = self._article() + self._maybe(0.2, self._comments)
        if self._chance.random() < 0.3:
            main = self._part(
                "content", self._maybe(0.3, self._menu) + main + self._aside()
            )
        if (self._tagging == 1 or self._naming == 1) and self._chance.random() < 0.1:
            main = self._maybe(0.7, self._sidebar)
        columns = [
            main,
            self._maybe(0.5, self._sidebar),
            self._maybe(0.2, self._advert),
        ]
        self._chance.shuffle(columns)
        column_templates = [
            *["{}{}{}"] * 5,
            "<div>{}{}{}</div>",
            '<div class="with-sidebar">{}{}{}</div>',
            "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
        ]
        sections = [
            self._maybe(0.2, self._notice),
            self._maybe(0.5, self._header),
            self._maybe(0.7, self._menu),
            self._maybe(0.4, self._advert),
            self._chance.choice(column_templates).format(*columns),
            self._maybe(0.2, self._comments),
            self._maybe(0.3, self._aside),
            self._maybe(0.85, self._footer),
            self._maybe(0.1, self._notice),
        ]
        body = main if self._chance.random() < 0.04 else "".join(sections)
        page_templates = ["{}"] * 14 + ["<div>{}</div>"] * 5 + ["<form>{}</form>"]
        return self._chance.choice(page_templates).format(body)

    def _article(self) -> str:
        blocks = self._several(self._chance.choice([1, 3, 8, 20]), self._block)
        if self._chance.random() < 0.2:
            wrap_section = self._chance.choice(
                ["<section>{}</section>", "<div>{}</div>"]
            ).format
            blocks = wrap_section(blocks) + self._maybe(0.4, self._advert)
            blocks += self._several(
                2, lambda: wrap_section(self._several(9, self._block))
            )
        blocks += self._maybe(0.25, lambda: self._several(2, self._chapter))
        if self._chance.random() < 0.25:
            blocks = self._part("content", blocks, tagged=False)
        tag = self._chance.choice(["h1"] * 5 + ["h2"])
        title_html = self._chance.choice(["{}"] * 5 + ["<a>{}</a>"]).format(
            self._text(14)
        )
        title = self._maybe(0.8, lambda: _main_content_element(tag, title_html))
        if title and self._chance.random() < 0.15:
            title = self._part("header", title)
        body = (
            title
            + blocks
            + self._maybe(0.2, self._aside)
            + self._maybe(0.1, self._comments)
        )
        if self._chance.random() < 0.15:
            depth = self._chance.randrange(3)
            return "<div>" * depth + body + "</div>" * depth
        return self._part("content", body + self._maybe(0.1, self._footer))

    def _chapter(self) -> str:
        """Generate an article section with a heading. Its class name may resemble boilerplate."""
        tag = self._chance.choice(["section", "section", "div"])
        hint_word = self._chance.choice(" ".join(HINT_WORDS.values()).split())
        class_attr = self._chance.choice([f'class="{hint_word}-topic"', ""])
        body = _main_content_element("h2", self._text(6)) + self._several(
            3, self._block
        )
        return f"<{tag} {class_attr}>{body}</{tag}>" + self._maybe(0.4, self._block)

    def _block(self) -> str:
        def render_items(tag: str) -> str:
            return self._several(4, lambda: f"<{tag}>{self._text(10)}</{tag}>")

        renderer_weights = {
            lambda: _main_content_element(
                self._paragraph, self._prose(self._longest)
            ): 24,
            lambda: _main_content_element("h2", self._text(8)): 3,
            lambda: _main_content_element("ul", render_items("li")): 2,
            lambda: _main_content_element("blockquote", f"<p>{self._text(40)}</p>"): 1,
            lambda: _main_content_element(
                "figure", f"<figcaption>{self._text(12)}</figcaption>"
            ): 0.5,
            lambda: _main_content_element("span", self._prose(self._longest)): 1,
            lambda: _main_content_element(
                "table", self._several(3, lambda: f"<tr>{render_items('td')}</tr>")
            ): 0.5,
            self._aside: 1.5 * self._names_others,
        }
        (render,) = self._chance.choices(
            list(renderer_weights), list(renderer_weights.values())
        )
        return self._around_block.format(render())

    def _aside(self) -> str:
        return self._chance.choice(
            [self._advert, self._form, self._sidebar, self._notice]
        )()

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        template = self._chance.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "{}"]
        )
        tagline = self._maybe(0.4, lambda: self._loose(16))
        return self._part(
            "header",
            template.format(self._text(4)) + tagline + self._maybe(0.5, self._menu),
        )

    def _footer(self) -> str:
        legal_text = self._loose(40, self._chance.choice(["&copy; ", ""]))
        return self._part("footer", self._maybe(0.4, self._links) + legal_text)

    def _sidebar(self) -> str:
        def render_widget() -> str:
            body = self._links() if self._chance.random() < 0.7 else self._loose(60)
            return self._maybe(0.6, lambda: f"<h3>{self._text(3)}</h3>") + body

        return self._part("side", self._several(2, render_widget))

    def _advert(self) -> str:
        return self._part(
            "advert", self._chance.choice([self._loose(40), f"<a>{self._text(9)}</a>"])
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._loose(40) + self._maybe(0.5, lambda: "<a>OK</a>")
        )

    def _form(self) -> str:
        return self._part(
            "form", f"{self._loose(20)}<label>{self._text(2)}</label><input>"
        )

    def _comments(self) -> str:
        tag = self._chance.choice(["div", "div", "li", "article"])
        class_attr = (
            self._chance.choice(['class="comment"', ""]) if self._names_others else ""
        )
        body_template = self._chance.choice(
            ["{}", "{}", '<div class="content">{}</div>' if class_attr else "{}"]
        )
        author_template = self._chance.choice(["<div><a>{}</a></div>", "<b>{}</b>", ""])

        def render_comment() -> str:
            body = author_template.format(self._text(2)) + body_template.format(
                self._loose(70)
            )
            return f"<{tag} {class_attr}>{body}</{tag}>"

        heading = self._maybe(0.6, lambda: f"<h3>{self._text(2)}</h3>")
        thread = self._several(
            5,
            self._chance.choice(
                [render_comment, render_comment, lambda: self._loose(70)]
            ),
        )
        return self._part("comment", heading + thread)

    def _links(self) -> str:
        max_words = self._chance.choice([1, 2, 9])
        if self._chance.random() < 0.6:
            return f"<ul>{self._several(7, lambda: f'<li><a>{self._text(max_words)}</a></li>')}</ul>"
        return self._several(7, lambda: f"<a>{self._text(max_words)}</a> | ")

    def _part(self, hint: str, inner_html: str, tagged: bool = True) -> str:
        tags = _SEMANTIC_TAGS.get(hint) if tagged else None
        tag = (
            self._chance.choice(tags)
            if tags and self._chance.random() < self._tagging
            else "div"
        )
        if tag == "div" and "<" not in inner_html:
            tag = self._chance.choice(["div", "div", "p"])
        if self._chance.random() < (self._naming if tags else self._names_others):
            class_name = self._chance.choice(HINT_WORDS[hint].split())
            noisy_template = "{} about-search" if hint == "content" else "brand-{}"
            class_name = self._chance.choice(
                ["{}"] * 5 + ["site-{}", "main-{}", noisy_template]
            ).format(class_name)
            tag = self._chance.choice([tag] * 4 + ["section"]) if tag == "div" else tag
            return f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _loose(self, max_words: int, prefix: str = "") -> str:
        return self._chance.choice(["{}", "<p>{}</p>"]).format(
            prefix + self._prose(max_words)
        )

    def _prose(self, max_words: int) -> str:
        link = self._maybe(0.2, lambda: f" <a>{self._text(5)}</a> {self._text(10)}")
        return self._text(max_words) + link

    def _text(self, max_words: int) -> str:
        return " ".join(
            self._chance.choices(_WORDS, k=self._chance.randint(1, max_words))
        )

    def _several(self, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._chance.randint(1, max_count)))

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance.random() < probability else ""


def _main_content_element(tag: str, inner_html: str) -> str:
    return f"<{tag} {MAIN_CONTENT_ATTRIBUTE}>{inner_html}</{tag}>"
