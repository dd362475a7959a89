"""Synthetic training pages for users without labelled data: common site layouts filled with placeholder text."""

import random
from collections.abc import Iterator

from parapet.llm.dom import HINT_WORDS


class _PageLayout:
    """Builds one random page, with sections marked by semantic tags, descriptive class names, both or neither."""

    def __init__(self, rng: random.Random):
        self.pick, self.main = rng, []
        self.tags, self.classes = rng.choices(
            [(1, 1), (1, 0), (0, 1), (0, 0)], [5, 1, 3, 1]
        )[0]
        self.is_marked = self.tags or self.classes

    def maybe(self, probability: float, render) -> str:
        return render() if self.pick.random() < probability else ""

    def words(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        count = round(min_words * (max_words / min_words) ** self.pick.random())
        sampled_words = self.pick.choices(
            ["an", "ore", "lumen", "tarvo", "selinor", "quandelis"], k=count
        )
        return " ".join(
            word + "." * (self.pick.random() < period_prob) for word in sampled_words
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words, self.pick.choice([0.0, 0.1, 0.15, 0.3]))

    def kept(self, text: str) -> str:
        self.main.append(text)
        return text

    def box(self, inner: str, hint: str | None = None, tag: str = "div") -> str:
        tag = tag if self.tags else "div"
        use_hint = hint and self.classes and (tag == "div" or self.pick.random() < 0.4)
        return f'<{tag} class="{self.pick.choice(HINT_WORDS[hint].split()) if use_hint else "x1"}">{inner}</{tag}>'

    def paragraph(self, text: str) -> str:
        return self.pick.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(text)

    def links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.pick.randint(1, 7))
        ]
        return (
            " | ".join(links)
            if self.pick.random() < 0.3
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def menu(self) -> str:
        return self.box(self.links(), "navigation", "nav")

    def form(self) -> str:
        return f"<form>{self.paragraph(self.prose(1, 25))}<input name=q><button>Go</button></form>"

    def advert(self) -> str:
        text = self.prose(1, 90 if self.classes else 15)
        is_plain_text = self.classes and self.pick.random() < 0.7
        return self.box(
            self.paragraph(text if is_plain_text else f'<a href="/">{text}</a>'),
            "advert",
        )

    def notice(self) -> str:
        button = self.maybe(0.5 if self.classes else 1, lambda: "<button>OK</button>")
        return self.box(
            self.paragraph(self.prose(4, 60)) + button,
            self.pick.choice(["notice", "notice", "hidden"]),
        )

    def header(self) -> str:
        site_name = self.pick.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>', "{}"]
        ).format(self.words(1, 4))
        inner = (
            site_name
            + self.maybe(0.3, lambda: self.paragraph(self.prose(3, 20)))
            + self.maybe(0.6, self.menu)
        )
        return self.box(inner + self.maybe(0.2, self.form), "frame", "header")

    def sidebar(self) -> str:
        about = self.maybe(
            0.5, lambda: self.paragraph(self.prose(5, 120 if self.is_marked else 25))
        )
        links = self.maybe(
            0.6 if about and self.is_marked else 1, lambda: self.links(9)
        )
        return self.box(
            self.maybe(0.6, self.heading) + about + links, "sidebar", "aside"
        )

    def footer(self) -> str:
        footer_text = self.paragraph(self.prose(2, 90 if self.is_marked else 20))
        return self.box(self.maybe(0.4, self.links) + footer_text, "frame", "footer")

    def comments(self) -> str:
        author_template = self.pick.choice(
            ["", "<b>{}</b>"] * self.classes + ['<div><a href="/">{}</a></div>']
        )
        hint = self.pick.choice(["comments", None])
        tag = self.pick.choice(["div", "div", "article"])
        bodies = [
            self.paragraph(self.prose(3, 150)) for _ in range(self.pick.randint(1, 5))
        ]
        if self.pick.random() < 0.3:
            bodies = [self.box(body, "content") for body in bodies]
        entries = "".join(
            self.box(author_template.format(self.words(1, 2)) + body, hint, tag)
            for body in bodies
        )
        return self.box(
            self.maybe(0.6, self.heading) + entries + self.maybe(0.4, self.form),
            "comments",
        )

    def passage(self, template: str, max_words: int) -> str:
        kind = self.pick.choices(
            ["prose", "linked", "h2", "blockquote", "pre", "list", "table"],
            [28, 4, 3, 1, 1, 2, 1],
        )[0]
        if kind == "prose":
            return template.format(
                self.kept(self.prose(1 if self.is_marked else 12, max_words))
            )
        if kind == "linked":
            parts = self.prose(4, 60), self.words(1, 6), self.prose(1, 30)
            self.kept(" ".join(parts))
            return template.format('{} <a href="/">{}</a> {}'.format(*parts))
        if kind in ("list", "table"):
            items = [
                self.kept(self.prose(1, 25)) for _ in range(self.pick.randint(2, 4))
            ]
            return (
                f"<ul><li>{'<li>'.join(items)}</ul>"
                if kind == "list"
                else f"<table><tr><td>{'<td>'.join(items)}</table>"
            )
        return (
            f"<{kind}>{self.kept(self.prose(2, 10 if kind == 'h2' else 60))}</{kind}>"
        )

    def article(self) -> str:
        title = self.maybe(0.85, lambda: f"<h1>{self.kept(self.prose(1, 14))}</h1>")
        if title and self.tags and self.pick.random() < 0.25:
            title = f"<header>{title}</header>"
        template = self.pick.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        max_words = self.pick.choice([8, 60, 300, 300]) if self.is_marked else 200
        count = self.pick.choice([1, 1, 2, 3, 5, 8, 12, 40]) + 2 * (not self.is_marked)
        boilerplate = [
            self.advert,
            self.advert,
            self.notice,
            self.sidebar,
            self.form,
            self.menu,
        ]
        body = "".join(
            self.passage(template, max_words)
            + self.maybe(0.08, self.pick.choice(boilerplate))
            for _ in range(count)
        )
        if self.pick.random() < 0.3:
            body = self.box(body, self.pick.choice(["content", None]))
        trailing_html = self.maybe(0.1 * self.is_marked, self.footer) + self.maybe(
            0.1 * self.classes, self.comments
        )
        return self.box(
            title + body + trailing_html,
            "content",
            self.pick.choice(["article", "article", "main"]),
        )

    def page(self) -> str:
        content = (
            self.maybe(0.15, self.menu)
            + self.article()
            + self.maybe(0.4, self.comments)
        )
        if self.pick.random() < 0.4:
            content = self.box(content, "content", "main")
        content = (
            self.maybe(0.15, self.sidebar) + content + self.maybe(0.4, self.sidebar)
        )
        if (
            self.pick.random() < 0.3
        ):  # Wrapper elements often have class names like "with-sidebar".
            content = self.box(
                content, self.pick.choice([None, None, "content", "sidebar"])
            )
        top = [
            (0.25, self.notice),
            (0.6, self.header),
            (0.6, self.menu),
            (0.4, self.advert),
        ]
        bottom = [
            (0.2, self.advert),
            (0.15, self.form),
            (0.9, self.footer),
            (0.15, self.notice),
        ]
        body = content.join(
            "".join(self.maybe(*section) for section in sections)
            for sections in (top, bottom)
        )
        return self.pick.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 7, 1]
        )[0].format(body)


def generate_starter_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic (HTML, main text) pairs."""
    rng = random.Random(seed)
    for _ in range(count):
        layout = _PageLayout(rng)
        yield f"<html><body>{layout.page()}</body></html>", "\n".join(layout.main)
