"""Generate labelled pages in common layouts, for training without hand-labelled data.

The model uses lengths, links, punctuation and markup but not words, so the text is filler. Each
site identifies its page regions by semantic tags, descriptive classes or opaque classes. Names are
inflected and compounded, many are random, and article topics resemble boilerplate names. This
teaches the model how reliable a name is, and how to classify a node that has none.
"""

from random import Random

from samplelink.llm.dom import LABEL_ATTRIBUTE

MAIN = f' {LABEL_ATTRIBUTE}="1"'
OTHER = f' {LABEL_ATTRIBUTE}="0"'
FAMILY_TAGS = {
    "masthead": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
}
ARIA_ROLES = {
    "content": "main",
    "masthead": "banner",
    "menu": "navigation",
    "footer": "contentinfo",
    "sidebar": "complementary",
    "notice": "dialog",
}

# Common class and id names for each family of page regions, in English and some other languages.
CLASS_NAMES = {
    "content": "article main content post entry story text body prose blog inhalt contenu articulo",
    "inset": "note tip callout highlight example summary lead quote caption code section",
    "masthead": "header masthead banner topbar logo head kopf entete cabecera",
    "menu": "nav navbar navigation menu breadcrumb pagination pager toolbar navegacion",
    "footer": "footer foot copyright legal colophon imprint fusszeile pied pie",
    "sidebar": "aside sidebar side widget rail related recommended popular trending seitenleiste",
    "advert": "ad ads advert advertisement sponsor promo anzeige werbeplatz pub publicidad reklame",
    "notice": "cookie consent gdpr notice alert popup modal newsletter subscribe hinweis aviso",
    "comments": "comments comment replies responses feedback kommentare comentarios reacties",
    "trimmings": "share sharing social tags meta byline teilen partager compartir",
}
PREFIXES = [*[""] * 6, "site-", "box-", "main-", "post-", "entry-", "article__", "user"]
SUFFIXES = [*[""] * 8, "-area", "-wrap", "_block", "-content", "box"]

# Used to build classes that tag an article with its topics, or a wrapper with its contents.
TOPIC_PREFIXES = ["tag-", "category-", "has-", "topic-"]
TOPIC_FAMILIES = ["menu", "footer", "sidebar", "advert", "notice", "trimmings"]

BYLINE_TEMPLATES = [
    "<b>{}</b> ",
    "<div>{} <time>xx</time></div>",
    "<footer>{}</footer>",
]

# Containers for the main column, for the main column plus sidebar, and for the whole page.
WRAPPER_TEMPLATES = ["{}", "{}", "<div>{}</div>", '<div id="content">{}</div>']
LAYOUT_TEMPLATES = [
    *["{}{}"] * 4,
    "<div>{}{}</div>",
    '<div class="with-sidebar">{}{}</div>',
    '<div class="wrap {topic}">{}{}</div>',
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
]
PAGE_TEMPLATES = [
    *["<html><body>{}</body></html>"] * 7,
    "<body><div>{}</div>",
    "<form>{}</form>",
    "{}",
]


def labelled_page(seed: int) -> str:
    """Generate a deterministic page from ``seed``, with main text marked by ``LABEL_ATTRIBUTE``."""
    return _SiteGenerator(seed).page()


class _SiteGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.naming = self.choice(
            ["tags", "tags", "classes", "classes", "opaque", "mixed"]
        )
        self.paragraph_tag = self.choice(["p"] * 7 + ["div"])

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, min_count: int, max_count: int, *factories) -> str:
        return "".join(
            self.choice(factories)() for _ in range(self.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "x" * self.randint(2, 9) for _ in range(self.randint(min_words, max_words))
        )

    def prose(self, typical_clauses: float = 4) -> str:
        n_clauses = 1 + int(self.expovariate(1 / typical_clauses))
        punctuation = self.choice([[".", ","], [".", ",", ""], [".", ","], [""]])
        return " ".join(
            self.words(1, 10) + self.choice(punctuation) for _ in range(n_clauses)
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def invented(self, max_syllables: int = 3) -> str:
        syllables = range(self.randint(min(2, max_syllables), max_syllables))
        return "".join(
            self.choice("bdfgjklmnprstvz") + self.choice("aeiouy") for _ in syllables
        )

    def name(self, family: str) -> str:
        """Pick from a family's ``CLASS_NAMES``, favouring the first two and adding variations."""
        words = CLASS_NAMES[family].split()
        word = self.choice(words[: self.choice([2, len(words), len(words)])])
        if len(word) > 5 and self.chance(0.2):
            word = word[: self.randint(4, len(word))] + self.invented(2)
        return (
            word
            if family == "content"
            else self.choice(PREFIXES) + word + self.choice(SUFFIXES)
        )

    def topic(self) -> str:
        """Generate a topic slug for an article or one of its sections."""
        boilerplate_name = self.choice(CLASS_NAMES[self.choice(TOPIC_FAMILIES)].split())
        return "-".join(
            self.sample([boilerplate_name, self.invented(4)], self.randint(1, 2))
        )

    def part(
        self, family: str, inner_html: str, label: str = OTHER, is_plain: bool = False
    ) -> str:
        """Wrap ``inner_html`` in an element that follows this site's naming scheme.

        ``is_plain`` means the region is recognizable by structure alone, so its name may be random.
        """
        naming = self.naming
        if naming == "mixed":
            naming = self.choice(["tags", "classes", "opaque"])
        if naming == "opaque":
            name = self.choice(["", f' class="c{self.randrange(99)}"'])
            return f"<div{name}{label}>{inner_html}</div>"
        tag = self.choice(
            ["div", "div", "section", *["p", "span"] * ("<" not in inner_html)]
        )
        tag = self.choice(["ol", "ul"]) if inner_html.startswith("<li") else tag
        attribute = self.choice(["class", "class", "id"])
        name = self.name(family)
        if naming == "tags" and family in FAMILY_TAGS:
            tag = FAMILY_TAGS[family]
            name = self.choice(["", "", "site", name])
        elif is_plain and self.chance(0.35):
            tag = tag if tag in ("ol", "ul", "section") else "div"
            name = self.invented(4)
        elif family in ARIA_ROLES and self.chance(0.15):
            attribute, name = "role", ARIA_ROLES[family]
        return f'<{tag} {attribute}="{name}"{label}>{inner_html}</{tag}>' + "<hr>" * (
            tag == "span"
        )

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.some(
                2, 8, lambda: self.link(max_words) + self.choice(["", "| "])
            )
        return f"<ul>{self.some(2, 6, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"

    def blurb(self, typical_clauses: float = 2) -> str:
        text = self.prose(typical_clauses) + self.some(0, 1, self.link)
        return self.choice([text, f"<p>{text}</p>"])

    def heading(self) -> str:
        return f"<h3>{self.words(1, 7)}</h3>"

    def menu(self) -> str:
        return self.part("menu", self.links(), is_plain=True)

    def masthead(self) -> str:
        name = self.choice([self.link(), self.words(1, 3)])
        brand = self.choice(
            [f"<div>{name}</div>", f"<div>{name}</div>", f"<h1>{name}</h1>", name]
        )
        return self.part(
            "masthead", brand + self.some(0, 2, self.menu, self.blurb, self.form)
        )

    def advert(self) -> str:
        blurb = self.blurb()
        is_plain = "<a" in blurb or self.paragraph_tag == "p" and "<p" not in blurb
        return self.part("advert", blurb, is_plain=is_plain)

    def notice(self) -> str:
        return self.part(
            "notice", self.blurb(3) + self.choice(["", "<button>x</button>"])
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 5)}</label><input><button>x</button>"
        return (
            f"<form{OTHER}>{self.some(0, 2, self.blurb, self.heading)}{fields}</form>"
        )

    def trimmings(self) -> str:
        return self.part(
            "trimmings", self.words(0, 2) + self.some(1, 4, self.link), is_plain=True
        )

    def sidebar(self) -> str:
        def make_teaser() -> str:
            tag = "article" if self.naming == "tags" else "div"
            return f"<{tag}><h3>{self.link(8)}</h3>{self.blurb()}</{tag}>"

        widgets = self.some(
            1, 3, lambda: self.links(8), lambda: self.blurb(4), make_teaser
        )
        inner_html = self.some(0, 1, self.heading) + widgets
        return self.part("sidebar", inner_html, is_plain="<h3><a" in inner_html)

    def comments(self) -> str:
        tags = ["div", "div", "li", "p"] + ["article"] * (self.naming == "tags")
        tag = self.choice(tags)
        has_byline = self.naming in ("opaque", "mixed") or self.chance(0.5)
        name = self.choice(["comment", "item", "", self.invented()])
        name = "c0" if self.naming == "opaque" else name
        byline_template = self.choice(BYLINE_TEMPLATES)

        def make_comment() -> str:
            byline = (
                byline_template.format(self.choice([self.link(2), self.words(1, 2)]))
                * has_byline
            )
            if tag == "p":
                return (
                    f'<p class="{name}">{self.link(2) * has_byline}{self.prose()}</p>'
                )
            text = self.choice([self.prose(), *[self.blurb(4)] * 3])
            return f'<{tag} class="{name}">{byline}{text}</{tag}>'

        thread = self.some(1, 6, make_comment)
        is_plain = has_byline and tag != "p" and thread.count("<p>") > 1
        thread = self.some(0, 1, self.heading) + thread + self.some(0, 1, self.form)
        return self.part("comments", thread, is_plain=is_plain)

    def footer(self) -> str:
        return self.part("footer", self.some(1, 2, self.blurb, self.blurb, self.links))

    def paragraph(self) -> str:
        text = self.prose(self.choice([0.5, 3, 8]))
        if self.chance(0.2):
            text += self.some(1, 3, lambda: f" {self.link(5)}{self.prose(1)}")
        if self.paragraph_tag == "div":
            return f"<div>{text}</div>"
        name = self.choice([self.name("inset"), self.invented()])
        return (
            f'<p class="{name}">{text}</p>' if self.chance(0.05) else f"<p>{text}</p>"
        )

    def section(self) -> str:
        body = self.some(1, 4, self.paragraph)
        title = self.words(1, 8)
        return self.choice(
            [
                f'<h2 id="{self.topic()}">{title}</h2>{body}',
                f'<section id="{self.topic()}"><h2>{title}</h2>{body}</section>',
                f'<section id="{self.topic()}">{self.some(0, 1, self.heading)}{body}</section>',
                f'<div id="{self.topic()}" class="{self.choice(["", "section"])}">'
                f"<h2>{title}</h2>{body}</div>",
            ]
        )

    def inset(self) -> str:
        if self.chance(0.5):
            return f'<div class="{self.name("inset")}">{self.blurb()}</div>'
        factories = (
            lambda: f"<p>{self.prose()}</p>",
            lambda: f"<pre>{self.prose()}</pre>",
        )
        inner_html = self.some(1, 3, *factories)
        return f'<div class="{self.invented(4)}">{inner_html}</div>'

    def insert(self) -> str:
        """Generate an article block other than a plain paragraph."""
        items = self.some(
            2, 5, lambda: f"<li>{self.prose(0.7)}{self.some(0, 1, self.link, str)}"
        )
        cells = self.some(2, 3, lambda: f"<td>{self.words(1, 4)}</td>")
        return self.choice(
            [
                f"<h2>{self.words(1, 8)}</h2>{self.paragraph()}",
                f"<section><h2>{self.words(1, 8)}</h2>{self.some(1, 4, self.paragraph)}</section>",
                f"<ul>{items}</ul>",
                f"<table>{f'<tr>{cells}</tr>' * self.randint(1, 3)}</table>",
                f"<blockquote>{self.choice([self.prose(), self.paragraph()])}</blockquote>",
                f"<pre>{self.words(3, 40)}</pre>",
                f"<figure><img><figcaption>{self.prose(0.5)}</figcaption></figure>",
                self.prose(),
            ]
        )

    def article(self) -> str:
        factories = [self.paragraph] * 6 + [self.insert] * self.choice([0, 0, 3])
        factories += self.choice([[], [], [], [self.section] * 3, [self.inset]])
        if self.naming in ("tags", "classes") and self.chance(0.4):
            factories += [
                self.advert,
                self.choice([self.notice, self.sidebar, self.form]),
            ]
        body = self.paragraph() + self.some(0, self.choice([1, 4, 10, 24]), *factories)
        if self.chance(0.25):
            body = self.part("content", body, MAIN)
        title = self.choice(
            [f"<h1>{self.words(1, 12)}</h1>"] * 6 + [self.heading(), ""]
        )
        if self.naming == "tags" and self.chance(0.2):
            title = f"<header>{title}{self.some(0, 1, self.trimmings)}</header>"
        if self.chance(0.25):
            body += self.some(1, 2, self.trimmings, self.form)
        if self.naming in ("tags", "classes") and self.chance(0.25):
            body += self.some(
                1, 2, self.comments, self.comments, self.footer, self.sidebar
            )
        if self.naming == "tags" and self.chance(0.1):
            return f"<span{MAIN}>{title}{body}</span>"
        if self.naming != "tags":
            return self.part("content", title + body, MAIN)
        topics = self.some(
            0, 3, lambda: f" {self.choice(TOPIC_PREFIXES)}{self.topic()}"
        )
        tag = self.choice(["article", "article", "main"])
        name = self.choice(["", f"post{topics}"])
        outer_title = ""
        if "h1" in title and self.chance(0.15):
            outer_title = f"<span{MAIN}>{title}</span>"
            title = ""
        return f'{outer_title}<{tag} class="{name}"{MAIN}>{title}{body}</{tag}>'

    def page(self) -> str:
        main_column = (
            self.some(0, 1, self.advert, self.menu, self.notice, str) + self.article()
        )
        trailing_factories = [
            self.comments,
            self.comments,
            self.sidebar,
            self.advert,
            self.form,
        ]
        main_column += self.some(0, 2, *trailing_factories)
        wrapper = self.choice(
            WRAPPER_TEMPLATES + ["<main>{}</main>"] * (self.naming == "tags")
        )
        columns = [wrapper.format(main_column), self.some(0, 1, self.sidebar)]
        self.shuffle(columns)
        top = self.some(
            0, 3, self.masthead, self.menu, self.menu, self.notice, self.advert
        )
        bottom = self.some(
            0, 1, self.notice, self.advert, str
        ) + self.footer() * self.chance(0.9)
        topic = self.choice(TOPIC_PREFIXES) + self.name("sidebar")
        middle = self.choice(LAYOUT_TEMPLATES).format(*columns, topic=topic)
        return self.choice(PAGE_TEMPLATES).format(top + middle + bottom)
