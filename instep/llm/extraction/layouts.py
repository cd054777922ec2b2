"""Generate synthetic training examples: filler text in random page layouts, with the main text known by construction.

Training only on pages with semantic markup teaches a model to rely on that markup. Some of these pages have only
class names, or meaningless ones, so the model also learns to use text density and position.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

_FILLER_WORDS = "a in of ut sed elit amet ipsum dolor magna veniam tempor aliqua nostrud pariatur adipiscing".split()


def generated_examples(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with ``html`` and ``main_text`` columns. Deterministic for a given seed."""
    page_udf = udf(
        lambda index: generate_page(f"{seed}/{index}"),
        "html string, main_text string",
        useArrow=True,
    )
    return spark.range(count).select(page_udf("id").alias("page")).select("page.*")


def generate_page(seed: str) -> tuple[str, str]:
    layout = _SyntheticLayout(Random(seed))
    return layout.page(), "\n\n".join(layout.main_blocks)


class _SyntheticLayout:
    """Builder for a single page, with randomly chosen conventions for tags, class names and punctuation."""

    def __init__(self, rng: Random):
        self.random, self.main_blocks = rng, []
        self.tags_mean, self.names_mean = rng.choice(
            [(1, 0.9), (0.7, 0.7), (0, 1), (0, 0.7), (0, 0), (0.9, 0)]
        )
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self.stop = rng.choice([".", ".", ".", ""])

    def page(self) -> str:
        column = self.some(self.menu, self.advert, chance=0.2)
        # Without markup, a page with no article is indistinguishable from one with a short article.
        column += self.some(self.article, chance=0.9 if self.names_mean > 0.8 else 1)
        column += self.some(
            self.links, self.teasers, self.advert, self.form, chance=0.2
        ) + self.some(self.comments)
        columns = [
            self.maybe_in("main", "main content primary", column),
            self.some(self.sidebar),
        ]
        self.random.shuffle(columns)
        if self.chance(0.1):
            columns = [f"<table><tr><td>{columns[0]}<td>{columns[1]}</table>"]
        top = self.some(self.header, self.menu, chance=0.7) + self.some(
            self.notice, self.advert, chance=0.3
        )
        bottom = self.some(self.comments, self.advert, self.teasers, chance=0.15)
        bottom += self.some(self.notice, chance=0.4) + self.some(
            self.footer, chance=0.9
        )
        html = (
            top
            + self.maybe_in(
                "div", "container row content has-sidebar", "".join(columns)
            )
            + bottom
        )
        html = self.maybe_in("div", "page wrapper site", html) + self.some(
            self.notice, chance=0.2
        )
        return f"<form><input>{html}</form>" if self.chance(0.04) else html

    def article(self) -> str:
        headline = self.main("h1", self.words(1, 12)) if self.chance(0.85) else ""
        parts = [
            self.main_part()
            for _ in range(self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 30]))
        ]
        if self.chance(0.1):
            wrapper = self.box(
                "div", "block module", self.maybe_in("div", "inner text", "{}")
            )
            parts = list(map(wrapper.format, parts))
        if self.chance(0.25):
            headline = self.box(
                self.random.choice(["header", "section"]),
                "entry-header title hero",
                headline,
            )
        if self.chance(0.3):
            headline, parts[0] = "", headline + parts[0]
        if self.chance(0.25):
            template = self.box("section", "part section text", "{}")
            batch_size = self.random.randint(1, 6)
            parts = [
                template.format("".join(batch)) for batch in batched(parts, batch_size)
            ]
        for _ in range(self.random.choice([0, 0, 1, 1, 2, 3])):
            boilerplate = self.random.choice(
                [self.advert, self.links, self.form, self.teasers, self.marked_aside]
            )()
            parts.insert(self.random.randint(1, len(parts)), boilerplate)
        body = self.maybe_in(
            "div", "entry-content article-body text", "".join(parts), chance=0.3
        )
        body = self.maybe_in(
            "div",
            "container",
            self.maybe_in("div", "row", body, chance=0.1),
            chance=0.1,
        )
        return self.box(
            "article",
            "post story article content",
            headline + body + self.some(self.comments, chance=0.1),
        )

    def main_part(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            return self.repeat(2, 4, lambda: self.main(tag, self.words(1, max_words)))

        builder_weights = {
            self.paragraph: 20,
            lambda: self.main(self.random.choice(["h2", "h3"]), self.words(1, 8))
            + self.paragraph(): 3,
            lambda: self.paragraph() + f"<ul>{build_elements('li', 50)}</ul>": 2,
            lambda: self.paragraph()
            + f"<table><tr>{build_elements('th', 2)}<tr>{build_elements('td', 5)}</table>": 1,
            lambda: self.paragraph()
            + f"<figure><img>{self.main('figcaption', self.words(3, 15))}</figure>": 1,
            lambda: f"<blockquote>{self.paragraph()}</blockquote>": 1,
            lambda: self.main(
                self.random.choice(["pre", "blockquote"]), self.words(3, 40)
            ): 1,
        }
        return self.random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def paragraph(self) -> str:
        opening = self.words(1, self.random.choice([5, 30, 60, 150]))
        closing = self.words(1, 4) + self.stop
        self.main_blocks.append(f"{opening} {closing}")
        closing = self.link(closing) if self.chance(0.2) else closing
        return f"<{self.paragraph_tag}>{opening} {closing}</{self.paragraph_tag}>"

    def main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def header(self) -> str:
        site_name = (
            self.link(self.words(1, 3)) if self.chance(0.6) else self.words(1, 3)
        )
        logo = (
            f"<h1>{site_name}</h1>" if self.chance(0.3) else f"<div>{site_name}</div>"
        )
        extras = self.some(self.remark, self.menu, self.form, chance=0.4)
        return self.box("header", "header masthead top", logo + extras)

    def menu(self) -> str:
        return self.box("nav", "menu nav navbar breadcrumbs", self.link_list(2))

    def links(self) -> str:
        return self.box("div", "share social tags pagination", self.link_list(2))

    def sidebar(self) -> str:
        widgets = [
            self.teasers,
            self.advert,
            self.form,
            self.menu,
            lambda: self.heading() + self.remark(60),
        ]
        return self.box(
            "aside",
            "sidebar side rail",
            self.repeat(1, 3, lambda: self.random.choice(widgets)()),
        )

    def teasers(self) -> str:
        tag = self.random.choice(["div", "div", "article"]) if self.tags_mean else "div"
        cards = self.repeat(
            1,
            4,
            lambda: f"<{tag}><h3>{self.link(self.words(3, 9))}</h3>{self.remark(40)}</{tag}>",
        )
        content = self.random.choice([cards, self.link_list(9)])
        return self.box(
            "aside", "related recommended", self.some(self.heading) + content
        )

    def advert(self) -> str:
        content = self.some(self.remark) + self.link(self.words(3, 12))
        return self.some(self.marked_aside) or self.box(
            "aside", "ad promo banner", content
        )

    def marked_aside(self) -> str:
        """Build boilerplate prose that differs from article text only by its tag or class name.

        Returns an empty string if the page uses neither semantic tags nor meaningful class names.
        """
        templates = [
            f"<{tag}>{{}}</{tag}>" for tag in ("aside", "footer") if self.tags_mean
        ]
        templates += [
            f'<div class="{name}">{{}}</div>'
            for name in ("ad", "notice", "widget")
            if self.names_mean
        ]
        prose = self.random.choice(
            [self.words(2, 60) + self.stop, self.repeat(1, 3, lambda: self.remark(80))]
        )
        return self.random.choice(templates).format(prose) if templates else ""

    def notice(self) -> str:
        dismiss_control = self.random.choice(
            ["<button>ok</button>", self.link(self.words(1, 2)), ""]
        )
        return self.box(
            "dialog", "cookie consent notice alert", self.remark(45) + dismiss_control
        )

    def form(self) -> str:
        controls = self.random.choice(
            ["<input>", f"<label>{self.words(1, 4)}</label><input><button>ok</button>"]
        )
        fields = (
            self.some(
                self.heading, lambda: self.remark(self.random.choice([20, 40, 100]))
            )
            + controls
        )
        return self.maybe_in(
            "div", "newsletter search signup", f"<form>{fields}</form>"
        )

    def comments(self) -> str:
        template = self.box(
            self.random.choice(["article", "li"]), "comment reply item", "{}"
        )
        reply_link = self.some(lambda: self.link("reply"))
        byline = self.random.choice(
            [self.box("div", "author meta", "{}"), self.link("{}"), "<b>{}</b>"]
        )
        body = self.maybe_in("div", "comment-body content text", "{}")

        def build_comment() -> str:
            content = self.repeat(
                1, 2, lambda: self.remark(self.random.choice([15, 50, 120]))
            )
            return template.format(
                byline.format(self.words(1, 4)) + body.format(content) + reply_link
            )

        thread = (
            self.some(self.heading, chance=0.7)
            + self.repeat(1, 7, build_comment)
            + self.some(self.form, chance=0.3)
        )
        return self.box("section", "comments discussion responses", thread)

    def footer(self) -> str:
        copyright_text = (
            f"{self.random.choice(['© ', '© ', ''])}{self.words(2, 25)}{self.stop}"
        )
        return self.box(
            "footer",
            "footer foot copyright",
            self.some(self.links, self.remark) + copyright_text,
        )

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def remark(self, max_words: int = 15) -> str:
        return f"<{self.paragraph_tag}>{self.words(2, max_words)}{self.stop}</{self.paragraph_tag}>"

    def link_list(self, max_words: int) -> str:
        item, wrapper = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}"), ("<div>{}</div>", "{}")]
        )
        return wrapper.format(
            self.repeat(2, 7, lambda: item.format(self.link(self.words(1, max_words))))
        )

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def box(self, tag: str, class_names: str, content: str) -> str:
        tag = tag if self.chance(self.tags_mean) else "div"
        class_name = self.random.choice(
            class_names.split()
            if self.chance(self.names_mean)
            else ["", "xq", "kz", "wv"]
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def maybe_in(
        self, tag: str, class_names: str, content: str, chance: float = 0.5
    ) -> str:
        return self.box(tag, class_names, content) if self.chance(chance) else content

    def some(self, *parts: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(build_part() for build_part in parts if self.chance(chance))

    def repeat(
        self, min_count: int, max_count: int, build_part: Callable[[], str]
    ) -> str:
        return "".join(
            build_part() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
