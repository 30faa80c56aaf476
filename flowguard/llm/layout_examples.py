"""A small synthetic training set for the default text extractor.

Pages are assembled from common sections in four markup styles. The extractor uses only counts and
structure, so all text is filler: one word for article content and another for boilerplate.
"""

import random

ARTICLE_WORD = "text"
OTHER_WORD = "other"

# Maps each page section to its semantic HTML element and its class name in a div-based layout.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div role=alert", "cookie-notice"),
    "advert": ("div class=ad", "advert"),
    "main": ("main", "main"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section id=comments", "comment-list"),
    "footer": ("footer", "footer"),
}
_STYLES = ("semantic", "named", "bare", "flat")


def generate_example_pages(count: int = 320) -> list[str]:
    """Generate pages in which all article blocks, and no others, start with `ARTICLE_WORD`."""
    return [
        _LayoutGenerator(random.Random(n), _STYLES[n % len(_STYLES)]).page()
        for n in range(count)
    ]


class _LayoutGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._chance, self._style = rng, style
        self._clutter = rng.choice([0.2, 0.6, 0.9])
        # Keep boilerplate short on bare pages: at article length, only markup can distinguish it.
        self._longest_other = 40 if style == "bare" else 160

    def page(self) -> str:
        if self._style == "flat":
            return self._flat_page()
        name = self._link(1, 3) if self._style == "bare" else self._other(1, 8)
        site_name = self._chance.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(name)
        comments = self._several(
            1, 4, lambda: f"<div>{self._other(1, 5)}{self._remark()}</div>"
        )
        fields = (
            f"<p>{self._other(3, 20)}</p><input><button>{self._other(1, 2)}</button>"
        )
        above = [
            self._part("notice", f"<p>{self._other(8, 35)} {self._link(1, 2)}</p>"),
            self._part(
                "header", site_name + self._maybe(f"<p>{self._other(3, 10)}</p>")
            ),
            self._part("menu", self._links()),
            self._advert(),
        ]
        below = [
            self._part("comments", f"<h3>{self._other(1, 3)}</h3>{comments}"),
            f"<form>{fields}</form>",
            self._part("sidebar", self._remark() + self._links()),
            self._advert(),
            self._part("footer", self._other(4, 25) + self._maybe(self._links())),
            f"<div>{self._other(2, 20)}</div>",
            f"<div>{self._remark()}</div>",
        ]
        self._chance.shuffle(below)
        return "".join(
            [*map(self._maybe, above), self._story(), *map(self._maybe, below)]
        )

    def _flat_page(self) -> str:
        """Generate one div per block, leaving only its own and adjacent text to classify it by."""

        def sample_boilerplate() -> list[str]:
            candidates = [self._link(1, 6), self._link(1, 3), self._other(1, 14)]
            return self._chance.sample(candidates, self._chance.randint(0, 3))

        article = []
        for _ in range(self._chance.randint(1, 6)):
            headings = [self._text(1, 12)] * self._chance.randint(0, 1)
            link = self._maybe(f" <a href=/>{self._text(1, 9)}</a>")
            article += [*headings, self._text(20, 120) + link]
        above = [*sample_boilerplate(), self._link(3, 9)]
        below = [*sample_boilerplate(), *sample_boilerplate()]
        return "".join(f"<div>{block}</div>" for block in (*above, *article, *below))

    def _story(self) -> str:
        headline = f"<h1>{self._text(1, 14)}</h1>"
        lead = (
            f"<p>{self._text(50, 90)}</p>" if self._style == "bare" else self._passage()
        )
        body = lead + self._several(0, 9, self._passage)
        if self._chance.random() < 0.2:
            article = headline + self._part("article", body)
        else:
            article = self._part(
                self._chance.choice(["article", "article", "main"]), headline + body
            )
        return self._chance.choice([article, self._part("main", article)])

    def _passage(self) -> str:
        """Generate a fragment of article content or in-article boilerplate."""
        text = self._text
        link = f"<a href=/>{self._text(1, 4)}</a>"
        passages = [
            f"<p>{text(20, 150)}</p>",
            f"<p>{text(1, 20)}</p>",
            f"<p>{text(1, 6)} {link}</p>",
            f"<p>{text(3, 40)} {link} {text(1, 30)}</p>",
            f"<p>{link}</p>",
            f"<h2>{text(1, 8)}</h2><p>{text(10, 80)}</p>",
            f"<ul>{self._several(2, 4, lambda: f'<li>{text(1, 15)}</li>')}</ul>",
            f"<blockquote>{text(4, 40)}</blockquote>",
            f"<div>{text(1, 60)}<br>{text(1, 30)}</div>",
            f"<table><tr><td>{text(1, 3)}</td><td>{text(1, 3)}</td></tr></table>",
            self._links(),
        ]
        if self._style != "bare":
            passages += [self._advert(), f"<section><p>{text(20, 200)}</p></section>"]
        return self._chance.choice(passages)

    def _part(self, section: str, content: str) -> str:
        element, class_name = _PAGE_SECTIONS[section]
        start_tags = {
            "semantic": element,
            "named": f"div class={class_name}",
            "bare": "div",
        }
        start_tag = start_tags[self._style]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _remark(self) -> str:
        return f"<p>{self._other(2, self._longest_other)}</p>"

    def _advert(self) -> str:
        return self._part(
            "advert", self._other(2, 18) + self._maybe(" " + self._link(1, 3))
        )

    def _links(self) -> str:
        links = [self._link(1, 6) for _ in range(self._chance.randint(3, 6))]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._chance.choice(
            [list_html, list_html, f"<div>{' '.join(links)}</div>"]
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._other(min_words, max_words)}</a>"

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join([ARTICLE_WORD] * self._chance.randint(min_words, max_words))

    def _other(self, min_words: int, max_words: int) -> str:
        return " ".join([OTHER_WORD] * self._chance.randint(min_words, max_words))

    def _maybe(self, markup: str) -> str:
        return markup if self._chance.random() < self._clutter else ""

    def _several(self, min_count: int, max_count: int, make_fragment) -> str:
        return "".join(
            make_fragment() for _ in range(self._chance.randint(min_count, max_count))
        )
