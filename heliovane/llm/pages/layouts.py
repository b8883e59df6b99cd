"""Generate synthetic articles with random boilerplate, for training when no labelled pages are available.

The features depend on structure, names and lengths but rarely on words, so the text is filler. Pages variously use
semantic tags, descriptive class names and meaningless class names, so that the model learns to handle all three cases.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each page region to its semantic tag, if any, and its common class names.
_REGIONS = {
    "article": (
        "article",
        "article post entry-content story content main post-body article-text",
    ),
    "main": ("main", "main content main-content page-content"),
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "footer": ("footer", "footer site-footer copyright legal entry-footer"),
    "sidebar": ("aside", "sidebar related widget related-posts trending more-stories"),
    "advert": (
        "",
        "ad ads advert ad-slot sponsored promo banner-ad sponsored-content text-ad banner",
    ),
    "notice": ("", "cookie-notice consent cookie-banner notice modal alert paywall"),
    "comments": ("", "comments comment-list discussion responses post-comments"),
    "comment": ("", "comment reply comment-body comment-content"),
    "social": ("", "share social share-buttons tags"),
    "form": ("form", "newsletter search login subscribe-box"),
}
# Each style is (probability that a region uses its semantic tag, whether class names are descriptive).
_STYLES = (
    (1, True),
    (1, True),
    (0.5, True),
    (0, True),
    (0, True),
    (1, False),
    (0.5, False),
    (0, False),
    (0, False),
)
_WRAPPER_CLASSES = "page wrap container row layout inner with-sidebar has-nav content-sidebar-wrap".split()
# Boilerplate keywords that also occur in topics and style names within an article.
_AMBIGUOUS_NAMES = """search form social share follow tags related popular more side rail hidden legal bottom top head brand
    menu tabs skip notice alert dialog response feedback thread discussion ad""".split()
_BLOCK_TAG_PATTERN = re.compile("<(?!/?a[ >])")
_FILLER_WORDS = ("an", "and", "word", "other", "filler", "anything", "end,")
_BOILERPLATE_CUES = (
    "©",
    "All rights reserved.",
    "We use cookies.",
    "Subscribe",
    "Advertisement",
    "Reply",
    "Comments",
    "Log in",
)


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 3600, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of ``html``, one per seed, with the article labelled by ``data-main`` attributes."""

    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array([SyntheticPage(seed).page() for seed in seeds.to_pylist()])

    return spark.range(first_seed, first_seed + n_pages).select(
        F.arrow_udf(generate_html, "string")("id").alias("html")
    )


class SyntheticPage:
    """Seeded generator for a single random HTML page."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(_STYLES)
        self._busy = self._random.choice([0, 0.2, 0.4, 0.4, 0.6, 0.6, 0.8, 1])
        # Many writing systems, and much informal text, use neither full stops nor commas.
        self._punctuated = self._chance(0.75)

    def page(self) -> str:
        """Generate the HTML for the full page."""
        if self._chance(0.03):
            return f"<span data-main>{self._random.choice(['', '<p>', '<div>', '<article>'])}{self._prose(15)}"
        if self._chance(0.04):
            return self._flat_page()
        body = self._article() if self._chance(0.96) or not self._named else ""
        body = self._some(self._menu, self._advert, share=0.3) + body
        body += self._some(
            self._social,
            self._sidebar,
            self._comments,
            self._form,
            self._advert,
            share=0.5,
        )
        if self._chance(0.35):
            body = self._region("main", body)
        columns = [
            self._some(self._sidebar, share=0.4),
            body,
            self._some(self._sidebar, self._comments, self._form),
        ]
        body = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.08)
            else "".join(columns)
        )
        top = self._some(
            self._header, self._menu, self._notice, self._advert, share=1.3
        )
        bottom = self._some(self._advert, share=0.4) + self._some(self._footer, share=2)
        bottom += self._some(self._notice, share=0.4)
        page = self._wrapped(top + self._wrapped(body) + bottom)
        return f"<form>{page}</form>" if self._chance(0.02) else page

    def _flat_page(self) -> str:
        """Generate a page without region containers, where boilerplate and article blocks are siblings."""
        top, bottom = (
            f"<p>{self._links(1)}</p>" * self._chance(probability)
            for probability in (0.7, 0.3)
        )
        copyright_line = "<hr>" * self._chance(0.3) + self._legal_line() * self._chance(
            0.7
        )
        return self._wrapped(
            f"{top}<span data-main>{self._title()}{self._body()}</span>{bottom}{copyright_line}"
        )

    def _legal_line(self) -> str:
        tag = self._random.choice(["p", "p", "div", "address"])
        rights = " All rights reserved." * self._chance(0.4)
        return f"<{tag}>{self._random.choice(['©', 'Copyright 2001'])} {self._words(4)}{rights}</{tag}>"

    def _body(self) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )
        insert_probability = self._random.choice([0, 0, 0.2, 0.5])
        median_words = self._random.choice([4, 15, 30, 30, 60, 100])

        def generate_blocks(n_extra: int) -> str:
            plain_flags = (
                not (index and self._chance(insert_probability))
                for index in range(1 + n_extra)
            )
            return "".join(
                (
                    template.format(self._prose(median_words))
                    if is_plain
                    else self._insert()
                )
                for is_plain in plain_flags
            )

        body = generate_blocks((self._count(5) - 1) * self._chance(0.85))
        if self._chance(0.15):
            tag = self._random.choice(["section", "div"])
            heading = "<h2>{}</h2>" if self._chance(0.7) else ""
            sections = (
                heading.format(self._words(4)) + generate_blocks(self._count(2))
                for _ in range(1 + self._count(2))
            )
            separator = self._some(self._advert) if self._named else ""
            wrapped_sections = (
                f"<{tag}{self._misleading(0.4)}>{section}</{tag}>"
                for section in sections
            )
            body = body * self._chance(0.5) + separator.join(wrapped_sections)
        if self._chance(0.08):
            body = f"<div{self._misleading(1)}>{body}</div>"
        if self._chance(0.25):
            body = f"<div{self._name('entry-content text article-body')}>{body}</div>"
        return body

    def _title(self) -> str:
        level = self._random.choice("111112")
        title = f"<h{level}>{self._link(7) if self._chance(0.12) else self._words(7)}</h{level}>"
        if self._chance(0.2):
            tag = "header" if self._chance(self._semantic) else "div"
            summary = f"<p>{self._words(12)}</p>" * self._chance(0.4)
            title = f"<{tag}{self._name('entry-header title')}>{title}{summary}</{tag}>"
        return title * self._chance(0.88)

    def _article(self) -> str:
        title, body = self._title(), self._body()
        if self._chance(0.1 * (1 - self._semantic)):
            start_tag = f"<div data-main{self._name(_REGIONS['article'][1])}>"
            separator = self._advert() if self._named else self._social()
            return f"{start_tag}{title}{body}</div>{separator}{start_tag}{self._body()}</div>"
        if self._named:
            body += self._some(
                self._social,
                self._footer,
                self._comments,
                self._form,
                self._sidebar,
                share=0.3,
            )
        if self._chance(0.08):
            return (
                f"<span data-main>{title}</span>{self._region('article', body, 'yes')}"
            )
        if self._chance(0.2 - 0.15 * self._semantic):
            return f"<span data-main>{title}{body}</span>"
        if self._chance(0.04) and self._named:
            return f"<article data-main{self._name('post-with-comments has-ads no-sidebar')}>{title}{body}</article>"
        if self._chance(0.06) and (self._named or self._semantic == 1):
            # A copyright notice inside an explicitly marked article counts as main text.
            body += self._legal_line() + self._body() * self._chance(0.5)
        return self._region("article", title + body * self._chance(0.98), "yes")

    def _insert(self) -> str:
        """Generate an in-article block other than a plain paragraph: usually content, sometimes boilerplate."""
        if self._chance(0.3):
            if not self._named:
                return self._social()
            hidden = f"<p data-main=no style='display:none'>{self._prose(15)}</p>"
            builders = (
                self._advert,
                self._advert,
                self._sidebar,
                self._social,
                self._form,
                self._notice,
                self._menu,
            )
            return self._random.choice(builders)() if self._chance(0.9) else hidden
        cells = "".join(f"<td>{self._words(2)}</td>" for _ in range(self._count(3)))
        return self._random.choice(
            [
                f"<h2{self._misleading(0.4)}>{self._words(4)}</h2>",
                f"<h3{self._misleading(0.4)}>{self._words(4)}</h3>",
                f"<p{self._misleading(1)}>{self._prose(30)}</p>",
                f"<section{self._misleading(1)}><h2>{self._words(3)}</h2><p>{self._prose(40)}</p></section>",
                f"<ul>{self._several(lambda: f'<li>{self._prose(7)}</li>', 4)}</ul>",
                f"<blockquote><p>{self._prose(20)}</p></blockquote>",
                f"<pre>{self._words(15)}</pre>",
                f"<table>{f'<tr>{cells}</tr>' * self._count(3)}</table>",
                f"<figure><img src=x><figcaption>{self._words(8)}</figcaption></figure>",
                f"<p>{self._words(2) * self._chance(0.7)} {self._link(6)}</p>",
                f"<p>{self._link(20)}</p>",
                f"<div{self._name('box note quote')}>{self._several(lambda: f'<p>{self._prose(25)}</p>', 1)}</div>",
                f"<p>{self._prose(20)} <span data-main=no class=ad>{self._words(4)}</span> {self._prose(8)}</p>",
            ]
        )

    def _header(self) -> str:
        site_name = self._link(2) if self._chance(0.6) else self._words(2)
        tag = self._random.choice(["h1", "div", "div", "p"])
        tagline = f"<p>{self._prose(10)}</p>" * self._chance(0.4)
        return self._region(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu, self._form)}",
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(1))

    def _social(self) -> str:
        return self._region("social", self._several(lambda: self._link(1) + " ", 3))

    def _footer(self) -> str:
        return self._region(
            "footer", self._links(2) * self._chance(0.3) + self._blurb(0.7)
        )

    def _advert(self) -> str:
        return self._region(
            "advert", self._link(8) if self._chance(0.3) else self._blurb(0.3)
        )

    def _notice(self) -> str:
        return self._region(
            "notice",
            self._blurb(0.6) + f"<button>{self._words(1)}</button>" * self._chance(0.5),
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(2)}</label><input name=q><button>{self._words(1)}</button>"
        return self._region("form", self._blurb(0.5) * self._chance(0.5) + fields)

    def _sidebar(self) -> str:
        def generate_teaser() -> str:
            tag = "article" if self._chance(self._semantic / 2) else "div"
            return f"<{tag}><h3>{self._link(6)}</h3><p>{self._prose(15)}</p></{tag}>"

        inner_html = self._random.choice(
            [
                self._links(5),
                self._several(generate_teaser, 3),
                self._blurb(0.1) + self._links(4),
            ]
        )
        if self._named and self._chance(0.3):
            inner_html = self._several(lambda: self._blurb(0.1), 2)
        return self._region(
            "sidebar", f"<h3>{self._words(2)}</h3>" * self._chance(0.5) + inner_html
        )

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<b>{}</b> ", "<div>{}</div>", "<h4>{}</h4>", "<a href=u>{}</a>", ""]
        )
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = self._name(_REGIONS["comment"][1])
        median_words = self._random.choice([10, 25, 60, 150])
        reply_link = "<a href=r>Reply</a>" * self._chance(0.4)

        def generate_comment() -> str:
            inner_html = f"{author_template.format(self._words(2))}<p>{self._prose(median_words)}</p>{reply_link}"
            return f"<{tag}{class_attr} data-main=no>{inner_html}</{tag}>"

        if self._named and self._chance(0.15):
            return self._several(generate_comment, 3)
        heading = self._random.choice(
            ["<h2>Comments</h2>", "<h3>Comments</h3>", f"<h3>{self._words(2)}</h3>", ""]
        )
        return self._region(
            "comments",
            heading
            + self._several(generate_comment, 4)
            + self._some(self._form, share=0.5),
        )

    def _region(self, region: str, inner_html: str, label: str = "no") -> str:
        tag, class_names = _REGIONS[region]
        if tag and self._chance(self._semantic):
            return f"<{tag} data-main={label}{self._name(class_names) * self._chance(0.3)}>{inner_html}</{tag}>"
        if region == "article" and self._chance(0.15):
            return f"<div data-main id=content>{inner_html}</div>"
        tag = "section" if self._chance(0.15) else "div"
        is_recognisable = self._named or inner_html.startswith(
            ("<a", *_BOILERPLATE_CUES)
        )
        if (
            label == "no"
            and region != "main"
            and is_recognisable
            and not _BLOCK_TAG_PATTERN.search(inner_html)
            and self._chance(0.3)
        ):
            tag = "p"
        if self._chance(0.12):
            class_names = " ".join(f"vendor-{name}" for name in class_names.split())
        return f"<{tag} data-main={label}{self._name(class_names)}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.3):
            inner_html = (
                f"<div{self._name(' '.join(_WRAPPER_CLASSES))}>{inner_html}</div>"
            )
        return inner_html

    def _name(self, class_names: str) -> str:
        if self._named:
            return f" class={self._random.choice(class_names.split())}"
        return f" class=x{self._random.randrange(1000)}" * (self._busy != 0.4)

    def _misleading(self, share: float) -> str:
        """With probability ``share``, return an id attribute for article content that has a boilerplate keyword."""
        return f" id=topic-{self._random.choice(_AMBIGUOUS_NAMES)}" * self._chance(
            share
        )

    def _some(self, *builders: Callable[[], str], share: float = 1.0) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(share * self._busy)
        )

    def _several(self, builder: Callable[[], str], median_count: int) -> str:
        return "".join(builder() for _ in range(self._count(median_count)))

    def _links(self, median_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: f'<li>{self._link(median_words)}</li>', 4)}</ul>"
        return self._several(
            lambda: self._link(median_words) + " | " * self._chance(0.5), 5
        )

    def _link(self, median_words: int) -> str:
        return f"<a href=x>{self._words(median_words)}</a>"

    def _blurb(self, cue_probability: float) -> str:
        cue = self._random.choice(_BOILERPLATE_CUES) * self._chance(cue_probability)
        text = f"{cue} {self._prose(self._random.choice([8, 15, 35]))}"
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _prose(self, median_words: int) -> str:
        link = f" {self._link(2)} {self._words(4)}" if self._chance(0.15) else ""
        full_stop = "." * self._chance(0.9 * self._punctuated)
        return f"{self._words(median_words)}{link}{self._random.choice(_BOILERPLATE_CUES) * self._chance(0.02)}{full_stop}"

    def _words(self, median_words: int) -> str:
        words = " ".join(
            self._random.choices(_FILLER_WORDS, k=self._count(median_words))
        )
        return words if self._punctuated else words.replace(",", "")

    def _count(self, median: int) -> int:
        return max(round(median * self._random.lognormvariate(0, 0.7)), 1)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
