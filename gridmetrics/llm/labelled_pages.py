"""A small labelled dataset for training the default block classifier.

The pages are synthetic. Each combines typical web page sections of random length in a common markup style.
The classifier ignores the words themselves, so one placeholder is used for content and another for boilerplate.
"""

import re
from random import Random

# Start tag of each page section, by markup style. Sections without an entry have no wrapper element.
_STYLES = {
    "semantic": {
        "banner": "header",
        "menu": "nav",
        "notice": 'div class="cookie-notice"',
        "advert": 'div class="ad"',
        "column": "main",
        "article": "article",
        "comments": 'section id="comments"',
        "comment": "article",
        "sidebar": "aside",
        "footer": "footer",
    },
    "named": {
        "banner": 'div id="header"',
        "menu": 'div class="menu"',
        "notice": 'div class="alert"',
        "advert": 'div class="sponsored"',
        "article": 'div id="content"',
        "comments": 'div class="replies"',
        "comment": "div",
        "sidebar": 'div id="sidebar"',
        "footer": 'div id="footer"',
    },
    "flat": {},
}
_STYLES["anonymous"] = dict.fromkeys(_STYLES["semantic"], "div")
_STORY, _OTHER = "story", "other"


def generate_labelled_pages(n_pages: int = 800, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, text)`` pairs of pages and their main text. The output is deterministic."""
    rng = Random(seed)
    pages = [
        _PageWriter(rng, style).page()
        for _ in range(n_pages // len(_STYLES))
        for style in _STYLES
    ]
    return [(html, " ".join(re.findall(rf"{_STORY}\b", html))) for html in pages]


class _PageWriter:
    def __init__(self, rng: Random, style: str) -> None:
        self._random, self._tags = rng, _STYLES[style]
        self._is_described = style in ("semantic", "named")
        self._clutter = rng.uniform(0.2, 1)

    def page(self) -> str:
        sidebar = self._part(
            "sidebar",
            f"<h3>{self._words(_OTHER, 1, 3)}</h3>{self._links(2, 8)}{self._aside()}",
        )
        leading_sections = [
            self._part("banner", self._paragraph(_OTHER, 1, 6)),
            self._part("notice", self._aside()),
            self._part("menu", self._links(1, 2)),
            self._part("advert", self._aside()),
        ]
        trailing_sections = [
            sidebar,
            self._part("footer", self._links(1, 3) + self._paragraph(_OTHER, 3, 12)),
        ]
        comments = (
            self._part("comments", self._comments())
            if self._tags and self._random.random() < 0.6
            else ""
        )
        title = self._some([f"<h1>{self._words(_STORY, 1, 14)}</h1>"])
        main_column = self._part(
            "column",
            self._part("article", title + self._article(), always=True) + comments,
        )
        return f"<html><body>{self._some(leading_sections)}{main_column}{self._some(trailing_sections)}</body></html>"

    def _article(self) -> str:
        """Generate the article body. It may be short inside a wrapper, but must look like prose on a flat page."""
        builders = [
            self._prose,
            self._prose,
            lambda: f"<h2>{self._words(_STORY, 1, 8)}</h2>{self._prose()}",
            lambda: self._prose() + self._paragraph(_STORY, 1, 9) + self._prose(),
        ]
        boilerplate = []
        if self._tags:
            short_builders = [
                lambda: self._paragraph(_STORY, 1, 3),
                lambda: self._paragraph(_STORY, 1, 25),
                lambda: f"<ul><li>{self._words(_STORY, 1, 12)}<li>{self._words(_STORY, 1, 12)}</ul>",
            ]
            builders = (
                short_builders
                if self._is_described and self._random.random() < 0.4
                else builders + short_builders
            )
            if self._is_described:
                builders.append(lambda: f"<div>{self._paragraph(_STORY, 1, 60)}</div>")
                boilerplate.append(self._part("advert", self._aside(), always=True))
            boilerplate += [
                self._links(1, 7),
                f"<form><label>{_OTHER}</label><button>{_OTHER}</button></form>",
            ]
        body = [
            build()
            for build in self._random.choices(
                builders, k=self._random.randint(1 if self._tags else 2, 8)
            )
        ]
        for block in boilerplate:
            body.insert(self._random.randint(0, len(body)), self._some([block]))
        return "".join(body)

    def _prose(self) -> str:
        """Generate an article paragraph that sometimes contains a link."""
        if self._random.random() < 0.7:
            return self._paragraph(_STORY, 15, 140)
        link = f'<a href="/">{self._words(_STORY, 1, 10)}</a>'
        return (
            f"<p>{self._words(_STORY, 3, 40)} {link} {self._words(_STORY, 2, 20)}</p>"
        )

    def _aside(self) -> str:
        """Generate a boilerplate paragraph. Without a wrapper, only its short length distinguishes it from content."""
        return self._paragraph(
            _OTHER, 3, 120 if self._is_described else 45 if self._tags else 12
        )

    def _comments(self) -> str:
        comments = (
            self._paragraph(_OTHER, 1, 5) + self._aside()
            for _ in range(self._random.randint(1, 4))
        )
        return f"<h3>{_OTHER}</h3>" + "".join(
            self._part("comment", text) for text in comments
        )

    def _links(self, min_words: int, max_words: int) -> str:
        titles = (
            self._words(_OTHER, min_words, max_words)
            for _ in range(self._random.randint(2, 6))
        )
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{title}</a>' for title in titles)
            + "</ul>"
        )

    def _part(self, role: str, content: str, always: bool = False) -> str:
        """Wrap a section in the style's element. Some get a plain div, since real sites don't label every section."""
        if role not in self._tags:
            return content
        tag = self._tags[role] if always or self._random.random() < 0.8 else "div"
        return f"<{tag}>{content}</{tag.split()[0]}>"

    def _some(self, sections: list[str]) -> str:
        return "".join(
            section for section in sections if self._random.random() < self._clutter
        )

    def _paragraph(self, word: str, min_words: int, max_words: int) -> str:
        return f"<p>{self._words(word, min_words, max_words)}</p>"

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))
