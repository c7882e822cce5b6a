"""Synthetic labelled pages in common layouts, so that extraction works out of the box."""

import random

from starloom.llm.dom import AFFIXES, LABEL_ATTRIBUTE, PART_NAMES

_FILLER = "river stone market window garden letter morning engine paper harbour of the and".split()
# Less common semantic HTML elements for some page parts.
_RARE_ELEMENTS = {"nav": "menu", "notice": "dialog", "form": "search"}


class _PageGenerator:
    """Generates a random page with semantic elements, descriptive class names, both or neither."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.semantic = self.draw.random() < 0.5
        self.named = self.draw.random() < (0.5 if self.semantic else 0.8)
        self.paragraph = "div" if self.named and self.draw.random() < 0.2 else "p"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choices(_FILLER, k=self.draw.randint(min_words, max_words))
        )

    def prose(self) -> str:
        return self.words(1, self.draw.choice([3, 15, 60, 150]))

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(1, 4)}</a>'
            for _ in range(self.draw.randint(2, 6))
        ]
        if self.draw.random() < 0.3:
            return " | ".join(links)
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def name(self, part: str) -> str:
        name = self.draw.choice(PART_NAMES[part].split())
        return (
            f"{name}-{self.draw.choice(AFFIXES)}" if self.draw.random() < 0.2 else name
        )

    def box(
        self, part: str, inner_html: str, label: str = "other", tag: str | None = None
    ) -> str:
        has_semantic_tag = part in ("article", "nav", "header", "footer", "aside")
        if (
            not tag
            and self.semantic
            and part in _RARE_ELEMENTS
            and self.draw.random() < 0.3
        ):
            tag = _RARE_ELEMENTS[part]
        tag = tag or (
            part if (self.semantic and has_semantic_tag) or part == "form" else "div"
        )
        if tag == "div" and self.semantic and self.draw.random() < 0.3:
            tag = "section"
        elif (
            tag == "div"
            and self.named
            and "<" not in inner_html
            and self.draw.random() < 0.5
        ):
            tag = self.draw.choice(["p", "p", "span"])
        needs_class = part in ("notice", "advert", "comments") and self.semantic
        class_name = self.name(part) if self.named or needs_class else ""
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def clutter(self, *parts: str, chance: float = 0.6, tag: str | None = None) -> str:
        sampled_parts = [part for part in parts if self.draw.random() < chance]
        return "".join(
            self.box(part, self._filling(part), tag=tag) for part in sampled_parts
        )

    def _filling(self, part: str) -> str:
        if part in ("nav", "share"):
            return self.links()
        text = self.prose() if self.named or self.semantic else self.words(2, 15)
        if part == "comments":
            with_author = f"<b>name</b><p>{text}</p>"
            wrapped = self.box(
                part, with_author, tag="article" if self.semantic else "div"
            )
            comment = self.draw.choice(
                [wrapped, f"<div>{with_author}</div>", f"<p>{text}</p>"]
            )
            return f"<h3>{self.words(1, 2)}</h3>" + comment * self.draw.randint(1, 5)
        links = f"<h3>{self.words(1, 3)}</h3>{self.links()}"
        title = f"<h1>{self.words(1, 3)}</h1>" if part == "header" else text
        return self.draw.choice(
            [text, title, f"<p>{text}</p>", links, f"{links}<p>{text}</p>"]
        )

    def passage(self) -> str:
        if self.draw.random() < 0.6:
            return f"<{self.paragraph}>{self.prose()}</{self.paragraph}>"
        short_text = self.words(1, 8)
        long_text = self.prose()
        heading_tag = self.draw.choice(["h2", "h3", "h4"])
        list_tag = self.draw.choice(["ul", "ol"])
        return self.draw.choice(
            [
                f"<{heading_tag}>{short_text}</{heading_tag}>",
                f'<p>{long_text} <a href="/">{short_text}</a></p>',
                f"<{list_tag}><li>{short_text}</li><li>{long_text}</li></{list_tag}>",
                f"<blockquote><p>{long_text}</p></blockquote><pre>{short_text}</pre>",
                f"<table><tr><th>{short_text}</th><td>{long_text}</td></tr></table>",
                f"<figure><figcaption>{short_text}</figcaption></figure>",
                f"<dl><dt>{short_text}</dt><dd>{long_text}</dd></dl>",
                f"<section><h2>{short_text}</h2><p>{long_text}</p></section>",
                f"<div>{long_text}</div>",
                f"{long_text}<br>{short_text}<br>",
            ]
        )

    def article(self) -> str:
        noise_prob = 0.05 if self.named or self.semantic else 0
        n_passages = self.draw.choice([1, 1, 2, 4, 8] if noise_prob else [4, 8])
        body = "".join(
            self.passage()
            + self.clutter("advert", "aside", "notice", "form", chance=noise_prob)
            for _ in range(n_passages)
        )
        if self.draw.random() < 0.2:
            body = f"<div>{body}</div>"
        title = f"<h1>{self.words(1, 10)}</h1>" if self.draw.random() < 0.85 else ""
        if title and self.draw.random() < 0.25:
            tag = "header" if self.semantic else "div"
            class_name = f"{self.name('article')}-header" if self.named else ""
            title = f'<{tag} class="{class_name}">{title}</{tag}>'
        after = self.clutter(
            "share", "comments", "footer", "nav", chance=3 * noise_prob
        )
        tag = self.draw.choice(
            [None] * 6 + (["main", "section"] if self.semantic else ["td"] * 2)
        )
        article = self.box("article", title + body + after, "main", tag)
        if tag != "td":
            return article
        left, right = (self.clutter(part, tag="td") for part in ("nav", "aside"))
        return f"<table><tr>{left}{article}{right}</tr></table>"

    def loose_article(self) -> str:
        """Generate an article without a container element."""
        tags = [
            "h1",
            "p",
            *self.draw.choices(["p", "p", "p", "h2"], k=self.draw.randint(1, 6)),
        ]
        texts = [self.prose() if tag == "p" else self.words(1, 8) for tag in tags]
        blocks = zip(tags, texts)
        return "".join(
            f'<{tag} {LABEL_ATTRIBUTE}="main">{text}</{tag}>' for tag, text in blocks
        )

    def page(self) -> str:
        [article] = self.draw.choices(
            [self.article(), self.loose_article(), ""], [85, 10, 5]
        )
        body = (
            self.clutter("aside", chance=0.2)
            + article
            + self.clutter("comments", "aside")
        )
        if self.semantic and self.draw.random() < 0.3:
            body = f"<main>{body}</main>"
        elif self.draw.random() < 0.5:
            body = self.box("wrapper", body)
        before = self.clutter("notice", "header", "nav", "advert")
        page = before + body + self.clutter("advert", "form", "footer")
        return self.box("wrapper", page) if self.draw.random() < 0.3 else page


def labelled_layouts(n_pages: int, first_seed: int = 0) -> list[str]:
    return [_PageGenerator(first_seed + i).page() for i in range(n_pages)]
