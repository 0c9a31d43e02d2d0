"""Synthetic web pages that wrap a known article in a random combination of common layouts."""

from random import Random

from tests.llm.support import generate_text


class PageGenerator:
    """Generate pages with sections marked by ``landmarks``, class ``names``, or ``nothing``."""

    def __init__(self, seed: int, marking: str):
        self.chance = Random(seed)
        self.marking = marking
        self.article = []
        self._class_names = {}

    def page(self) -> str:
        """Generate a full HTML page and record its content blocks in ``article``."""
        site_template = self.chance.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>"]
        )
        sections = [
            self._maybe(
                self._part(
                    "cookie-notice", f"<p>{self._sentences(1)}<button>OK</button>"
                )
            ),
            self._part(
                "header",
                site_template.format(self._label()) + self._part("nav", self._links()),
            ),
            self._part("main", self._story() + self._maybe(self._comments())),
            self._maybe(
                self._part("aside", f"<p>{self._sentences(1)}</p>{self._links()}")
            ),
            self._part("footer", f"<p>{self._sentences(1)}</p>{self._links()}"),
        ]
        wrapper = self.chance.choice(
            ["{}", "<div id=page>{}</div>", "<form><div>{}</div></form>"]
        )
        return f"<html><body>{wrapper.format(''.join(sections))}</body></html>"

    def _story(self) -> str:
        headline = self._content("h1", self._label())
        headline = self.chance.choice([headline, self._part("header", headline)])
        wrapper = self.chance.choice(
            ["{}", "<section>{}</section>", "<div class=part>{}</div>"]
        )
        advert = self._maybe(self._part("ad", f"<a href=/buy>{self._label()}</a>"))
        sections = [
            wrapper.format(self._chapter()) for _ in range(self.chance.randint(1, 3))
        ]
        body = self.chance.choice(["{}", "<div class=text>{}</div>"]).format(
            advert.join(sections)
        )
        related_links = self._maybe(
            self._part("related", f"<h3>{self._label()}</h3>{self._links()}")
        )
        return self._part("article", headline + body + related_links)

    def _chapter(self) -> str:
        html = self._content("h2", self._label()) if self.chance.random() < 0.5 else ""
        for _ in range(self.chance.randint(1, 4)):
            html += self._content("p", self._sentences(self.chance.randint(2, 5)))
        extra_tags = self.chance.choice(
            [None, ("ul", "li"), ("blockquote", "p"), ("div", "pre")]
        )
        if extra_tags:
            html += f"<{extra_tags[0]}>{self._content(extra_tags[1], self._label())}</{extra_tags[0]}>"
        return html

    def _comments(self) -> str:
        list_tag, item_tag = self.chance.choice(
            [("div", "div"), ("div", "article"), ("ol", "li")]
        )
        comments = (
            f"<{item_tag}><b>{generate_text(self.chance, 2)}</b><p>{self._sentences(2)}</p></{item_tag}>"
            for _ in range(self.chance.randint(1, 12))
        )
        html = f"<h3>{self._label()}</h3><{list_tag}>{''.join(comments)}</{list_tag}>"
        return self._part("comments", html)

    def _part(self, name: str, html: str) -> str:
        if (
            self.marking == "landmarks"
            and name in "article aside footer header main nav".split()
        ):
            return f"<{name}>{html}</{name}>"
        if self.marking == "nothing":
            name = self._class_names.setdefault(name, f"c{len(self._class_names)}")
        return f"<div class={name}>{html}</div>"

    def _content(self, tag: str, text: str) -> str:
        self.article.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=/{n}>{self._label()}</a>' for n in range(5))}</ul>"

    def _label(self) -> str:
        return generate_text(self.chance, self.chance.randint(2, 5))

    def _sentences(self, count: int) -> str:
        return " ".join(
            f"{self._label()}, {generate_text(self.chance, 7)}." for _ in range(count)
        )

    def _maybe(self, html: str) -> str:
        return self.chance.choice([html, ""])
