"""Build training examples for the block labeller, since crawled pages are unlabelled.

Examples come from two sources. Real pages with an ``article`` element are labelled from their markup.
Synthetic pages, generated from common page regions, have known labels in every markup style, including
bare ``div`` elements, where block order and layout are the only signal.
"""

import random
from collections.abc import Callable, Sequence

from ratewright.llm.html_blocks import (
    REGION_MASKS,
    REGION_NAMES,
    BOILERPLATE_MASK,
    Block,
    extract_blocks,
    encode_path,
)

Example = tuple[Sequence[Block], Sequence[bool]]

_ARTICLE, _HEADER, _TITLE = (
    encode_path([name]) for name in ("article", "header", "h1")
)
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Marks main content during page generation. It is stripped before features are computed.
_MAIN_CONTENT_MARKER = "\ue000"


def label_from_markup(blocks: Sequence[Block]) -> Example | None:
    """Label blocks as main content if they are inside an article element and outside all boilerplate regions.

    Return None if no block qualifies, or if the markup cannot distinguish part of the article from reader comments.
    """
    paths = [
        block.path & ~_HEADER if block.path & _TITLE else block.path for block in blocks
    ]
    labels = [bool(path & _ARTICLE) and not path & BOILERPLATE_MASK for path in paths]
    is_ambiguous = any(
        label and path & REGION_MASKS["talk"]
        for label, path in zip(labels, paths, strict=True)
    )
    return (blocks, labels) if any(labels) and not is_ambiguous else None


def generate_synthetic_example(seed: object) -> Example:
    """Generate a synthetic page of random words and return its blocks and labels."""
    blocks = extract_blocks(_SyntheticPageGenerator(seed).page())
    labels = [_MAIN_CONTENT_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MAIN_CONTENT_MARKER, "")
    return blocks, labels


class _SyntheticPageGenerator:
    """Generates one page. The probabilities of semantic tags and descriptive class names are sampled once per page."""

    def __init__(self, seed: object):
        self._random = random.Random(str(seed))
        self._semantic, self._named = self._random.choice(
            [(1, 1), (1, 1), (0.5, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        after_article = self._some(
            self._byline,
            self._advert,
            self._sidebar,
            self._comments,
            self._comments,
            self._form,
        )
        after_article += self._some(
            lambda: self._part("talk", self._heading() + self._lines(3, 70)), share=0.1
        )
        main_column = (self._article() if self._happens(0.95) else "") + after_article
        if self._happens(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if self._happens(self._semantic)
                else self._part("content", main_column)
            )
        columns = [main_column, self._some(self._sidebar)]
        self._random.shuffle(columns)
        bottom = self._some(self._footer, self._notice, share=0.7)
        if self._happens(0.1):
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _article(self) -> str:
        tag = "div" if self._happens(0.1) else "p"
        body = "".join(
            self._article_block(tag)
            for _ in range(round(self._random.lognormvariate(1.7, 0.8)) + 1)
        )
        if self._happens(0.25 * self._semantic):
            body = body * self._happens(0.4) + self._repeated(self._section, 4)
        title = (
            f"<h1>{self._prose(2, 12, _MAIN_CONTENT_MARKER)}</h1>"
            if self._happens(0.9)
            else ""
        )
        body = (
            self._part("content", body) if self._happens(0.25) else self._wrapped(body)
        )
        if self._happens(0.06):
            return title + body
        if not self._happens(self._semantic):
            return self._part(
                "content",
                title + self._some(self._byline, share=0.3 * self._named) + body,
            )
        header = (
            f"<header>{title}{self._some(self._byline)}</header>"
            if self._happens(0.2)
            else title
        )
        trailer = self._some(
            self._footer,
            self._byline,
            self._comments,
            self._form,
            self._menu,
            share=0.1,
        )
        return f"<article>{header}{body}{trailer}</article>"

    def _section(self) -> str:
        """Generate an article section whose topic-based id may resemble that of a reader comments region."""
        section_id = (
            self._random.choice(REGION_NAMES["talk"].split())
            if self._happens(0.4)
            else self._words(1, 1)
        )
        heading = f"<h2>{self._prose(1, 4, _MAIN_CONTENT_MARKER)}</h2>" * self._happens(
            0.8
        )
        tag = self._random.choice(["section", "section", "div"])
        return f'<{tag} id="{section_id}">{heading}{self._repeated(lambda: self._article_block("p"), 3)}</{tag}>'

    def _interrupted(self) -> str:
        """Generate a line of article text with an inline advert or notice at its start, middle or end."""
        class_name = self._random.choice(
            ["hidden", *REGION_NAMES[self._random.choice(["advert", "notice"])].split()]
        )
        tag = self._random.choice(["span", "span", "a"])
        fragments = [
            self._prose(1, 60, _MAIN_CONTENT_MARKER)
            for _ in range(self._random.randint(1, 2))
        ]
        fragments.insert(
            self._random.choice([0, 1, 1, 1]),
            f'<{tag} class="{class_name}">{self._prose(1, 30)}</{tag}>',
        )
        return " ".join(fragments)

    def _article_block(self, tag: str) -> str:
        if self._happens(0.06):
            return f"<{tag}>{self._interrupted()}</{tag}>"
        if self._happens(0.08 * (self._named == 1)):
            return self._random.choice(
                [self._advert, self._advert, self._sidebar, self._notice, self._form]
            )()
        if self._happens(0.75):
            link = (
                f" <a>{self._words(1, 4)}</a> {self._prose(1, 20)}"
                if self._happens(0.2)
                else ""
            )
            return f"<{tag}>{self._prose(*self._random.choice([(1, 12), (15, 120), (15, 120)]), _MAIN_CONTENT_MARKER)}{link}</{tag}>"
        *outer_tags, inner_tag = self._random.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "pre",
                "blockquote",
                "blockquote p",
                "ul li",
                "ol li",
                "dl dd",
                "table tr td",
                "table tr th",
                "figure figcaption",
                "section p",
            ]
        ).split()
        items = self._repeated(
            lambda: f"<{inner_tag}>{self._prose(1, 25, _MAIN_CONTENT_MARKER)}</{inner_tag}>",
            4 if outer_tags else 1,
        )
        return (
            "".join(f"<{name}>" for name in outer_tags)
            + items
            + "".join(f"</{name}>" for name in reversed(outer_tags))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        return self._part(
            "header",
            self._line(1, 8, "h1", "div", "p")
            + self._some(self._menu, self._form, share=0.3),
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links) + self._lines(3, 30))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._heading()
            + (self._links() if self._happens(0.6) else self._lines(5, 50)),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._lines(5, 40) + self._some(lambda: self._line(1, 2, "button")),
        )

    def _advert(self) -> str:
        return self._part("advert", self._line(3, 40, "span", "span", "p", "a"))

    def _byline(self) -> str:
        return self._part(
            "byline", self._links() if self._happens(0.4) else self._words(2, 8)
        )

    def _form(self) -> str:
        return self._part(
            "form",
            self._repeated(
                lambda: self._line(1, 10, "label", "button", "option", "p"), 3
            ),
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article"] if self._named == 1 else ["div", "li"]
        )
        author_tag = self._random.choice(["div", "b", "a", "h4"])
        entries = self._repeated(
            lambda: f"<{tag}>{self._line(1, 2, author_tag)}{self._line(3, 70, 'p')}</{tag}>",
            5,
        )
        if self._happens(0.3):
            return self._part("talk", self._heading() + entries)
        return self._part(
            "comments",
            self._heading() + (entries if self._happens(0.8) else self._lines(3, 70)),
        )

    def _links(self) -> str:
        if self._happens(0.3):
            return self._repeated(lambda: f"<a>{self._words(1, 3)}</a> | ", 6)
        return f"<ul>{self._repeated(lambda: f'<li><a>{self._words(1, 5)}</a></li>', 6)}</ul>"

    def _part(self, region: str, inner_html: str) -> str:
        if region in _SEMANTIC_TAGS and self._happens(self._semantic):
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        class_tokens = (
            [self._random.choice(REGION_NAMES[region].split())]
            if self._happens(self._named)
            else []
        )
        if self._happens(0.3):
            class_tokens.append(
                self._random.choice(
                    [
                        self._words(1, 1),
                        self._random.choice(REGION_NAMES["content"].split()),
                    ]
                )
            )
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{"-".join(class_tokens)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self._words(1, 2)}">{inner_html}</div>'
            if self._happens(0.3)
            else inner_html
        )

    def _heading(self) -> str:
        return self._some(lambda: self._line(1, 4, "h2", "h3", "h4"))

    def _lines(self, min_words: int, max_words: int) -> str:
        return self._repeated(
            lambda: self._line(min_words, max_words, "p", "p", "div", "span"), 3
        )

    def _line(self, min_words: int, max_words: int, *tags: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{self._prose(min_words, max_words)}</{tag}> "

    def _prose(self, min_words: int, max_words: int, marker: str = "") -> str:
        return (
            marker
            + self._words(min_words, max_words)
            + "." * self._happens(0.85 if max_words > 25 else 0.3)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(
            "".join(self._random.choices("aeioubdgklmnprstvz", k=5))
            for _ in range(n_words)
        )

    def _some(self, *builders: Callable[[], str], share: float = 0.45) -> str:
        return "".join(builder() for builder in builders if self._happens(share))

    def _repeated(self, builder: Callable[[], str], max_repeats: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_repeats)))

    def _happens(self, share: float) -> bool:
        return self._random.random() < share
