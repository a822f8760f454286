"""Synthetic labelled pages in common layouts, used to train the extractor when no labelled pages are provided.

The text is random, because the model uses only language-independent features: structure, lengths and links.
"""

import random
from collections.abc import Iterator

from riskloom.llm.html_blocks import REGION_WORDS

_LANDMARKS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_CUES = {
    "footer": "&copy; 2024",
    "notice": "We use cookies.",
    "advert": "Sponsored:",
    "form": "Subscribe:",
}


def generate_seed_pages(count: int = 800, seed: int = 42) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for ``count`` synthetic pages."""
    rng = random.Random(seed)
    for _ in range(count):
        layout = _SyntheticPage(rng)
        yield layout.page(), "\n".join(layout.main_blocks)


class _SyntheticPage:
    """A random page marked up with landmark tags, descriptive class names, or neither."""

    def __init__(self, rng: random.Random):
        self._rng = rng
        self._style = rng.choice(("landmarks", "landmarks", "names", "names", "plain"))
        self.main_blocks: list[str] = []

    def page(self) -> str:
        if self._chance(0.03):
            return "".join(
                self._main("p", 3, 40) for _ in range(self._rng.randint(1, 3))
            )
        content = (
            self._article()
            + self._some(0.4, "comments")
            + self._some(0.15, "sidebar", "form", "advert")
        )
        if self._style != "plain" and self._chance(0.4):
            content = (
                f"<main>{content}</main>"
                if self._style == "landmarks"
                else f'<div id="content">{content}</div>'
            )
        columns = [self._some(0.2, "sidebar"), content, self._some(0.4, "sidebar")]
        if self._chance(0.2 if self._style == "plain" else 0.05):
            footer_row = (
                f"<tr><td>{_CUES['footer']} {self._prose(1, 8)}</td></tr>"
                * self._chance(0.5)
            )
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                f"</tr>{footer_row}</table>",
            ]
        top = (
            self._some(0.3, "notice")
            + self._some(0.7, "header", "menu")
            + self._some(0.4, "advert")
        )
        bottom = (
            self._some(0.2, "advert", "form")
            + self._some(0.8, "footer")
            + self._some(0.2, "notice")
        )
        if self._chance(0.06):
            return content
        body = self._wrapped(top + self._wrapped("".join(columns)))
        return f"<html><body>{self._wrapped(body + bottom)}</body></html>"

    def _misleading_name(self) -> str:
        return self._rng.choice(
            REGION_WORDS[
                self._rng.choice(("sidebar", "menu", "footer", "notice", "sharing"))
            ]
        )

    def _wrapped(self, inner_html: str) -> str:
        """Occasionally wrap the HTML in a form, or in a div whose class name suggests boilerplate."""
        wrapper = self._rng.choice(
            (
                "<form>{}</form>",
                *[f'<div class="frame-{self._misleading_name()}">{{}}</div>'] * 3,
            )
        )
        return (
            wrapper.format(inner_html)
            if self._style != "plain" and self._chance(0.07)
            else inner_html
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _prose(self, min_words: int, max_words: int) -> str:
        text = self._rng.randbytes(3 * self._rng.randint(min_words, max_words)).hex(
            " ", 3
        )
        return text + "." * self._chance(0.8 if max_words > 10 else 0.3)

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._prose(1, 4)}</a>'
            for _ in range(self._rng.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._prose(min_words, max_words) + " cookie" * self._chance(0.02)
        self.main_blocks.append(text)
        link_length = self._rng.choice((6, 6, 20, len(text))) * self._chance(0.12)
        return (
            f'<{tag}><a href="/">{text[:link_length]}</a>{text[link_length:]}</{tag}>'
        )

    def _article(self) -> str:
        title = self._main("h1", 1, 10) if self._chance(0.85) else ""
        length_ranges = ((1, 6), (4, 20), (10, 25), (15, 60), (30, 120))[
            : self._rng.choice((3, 5, 5))
        ]
        paragraph_tag = self._rng.choice(("p", "p", "p", "p", "div"))
        body = []
        for _ in range(
            self._rng.choice((1, 1, 2, 3, 5, 8, 12)) + 2 * (self._style == "plain")
        ):
            body.append(self._main(paragraph_tag, *self._rng.choice(length_ranges)))
            if self._chance(0.25):
                body.append(
                    self._rng.choice(
                        (self._heading, self._list, self._table, self._quotation)
                    )()
                )
            if self._style != "plain":
                body.append(
                    self._some(
                        0.025, "advert", "sidebar", "sharing", "form", "notice", "menu"
                    )
                )
        if self._style != "plain" and self._chance(0.15):
            section = self._heading() + "".join(
                self._main("p", 4, 60) for _ in range(self._rng.randint(1, 3))
            )
            body.append(
                f'<section id="{self._misleading_name()}-matters">{section}</section>'
            )
        text = "".join(body)
        if self._chance(0.3):
            text = self._rng.choice(("<section>{}</section>", "<div>{}</div>")).format(
                text
            )
        if self._style == "plain":
            template = self._rng.choice(
                ("<div>{}{}</div>", "<div>{}{}</div>", "{}<div>{}</div>", "{}{}")
            )
            return template.format(title, text)
        if self._chance(0.25):
            title = f"<header>{title}</header>"
        text += self._some(0.15, "sharing", "footer", "comments")
        if self._style == "landmarks":
            return f"<article>{title}{text}</article>"
        class_name = self._rng.choice(REGION_WORDS["article"] + REGION_WORDS["content"])
        outer_title, inner_title = (
            (title, "")
            if self._chance(0.15) and "<header>" not in title
            else ("", title)
        )
        return f'{outer_title}<div class="{class_name}">{inner_title}{text}</div>'

    def _heading(self) -> str:
        return self._main("h2", 1, 8)

    def _quotation(self) -> str:
        return self._main(self._rng.choice(("blockquote", "pre", "figcaption")), 3, 40)

    def _list(self) -> str:
        return f"<ul>{''.join(self._main('li', 1, 14) for _ in range(self._rng.randint(2, 5)))}</ul>"

    def _table(self) -> str:
        return f"<table><tr>{''.join(self._main('td', 1, 4) for _ in range(self._rng.randint(2, 6)))}</tr></table>"

    def _some(self, probability: float, *regions: str) -> str:
        return "".join(
            self._region(region) for region in regions if self._chance(probability)
        )

    def _region(self, region: str) -> str:
        text = f"{_CUES.get(region, '') * self._chance(0.6)} {self._prose(2, self._rng.choice((8, 25, 25, 70)))}"
        text = f"<p>{text}</p>" if self._chance(0.5) else text
        if region in ("menu", "sharing"):
            inner_html = self._links()
        elif region == "comments":
            inner_html = (
                f"<h3>{self._prose(1, 2)}</h3>"
                * (self._style == "plain" or self._chance(0.6))
                + self._comments()
            )
        elif region == "header":
            inner_html = self._rng.choice(
                ("<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>")
            ).format(self._prose(1, 9))
        else:
            heading = f"<h3>{self._prose(1, 4)}</h3>" * self._chance(
                0.6 if region == "sidebar" else 0.1
            )
            inner_html = (
                heading
                + text
                + self._links()
                * self._chance(0.6 if region in ("sidebar", "footer") else 0.2)
            )
        if self._style == "landmarks" and region in _LANDMARKS:
            return f"<{_LANDMARKS[region]}>{inner_html}</{_LANDMARKS[region]}>"
        has_class = self._style != "plain" and not (
            region in ("header", "footer", "notice") and self._chance(0.15)
        )
        return f'<div class="{self._rng.choice(REGION_WORDS[region]) * has_class}">{inner_html}</div>'

    def _comments(self) -> str:
        templates = ["<div>{}<p>{}</p></div>", "<ul><li>{}{}</li></ul>"]
        if self._style != "plain":
            templates += [
                "<article>{}<p>{}</p></article>",
                '{}<div class="content">{}</div>',
                "{}<p>{}</p>",
            ]
        template = self._rng.choice(templates)
        has_author = self._chance(0.6)
        authors = (
            f"<div>{self._prose(1, 3)}</div>" * has_author
            for _ in range(self._rng.randint(1, 5))
        )
        return "".join(
            template.format(author, self._prose(3, 70)) for author in authors
        )
