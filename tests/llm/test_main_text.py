"""Tests for main text extraction on pages unseen during training. Inline pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from samplelink.llm.boosting import BoostedTrees
from samplelink.llm.dom import parse_page
from samplelink.llm.main_text import (
    decode,
    extract_main_text,
    generate_training_pages,
    train_extractor,
)
from samplelink.llm.page_layouts import labelled_page
from samplelink.llm.queries import page_main_texts
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose
from tests.tables import make_df, read_rows

MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/c">Contact us</a></ul>'
SITE_TEMPLATES = {
    "semantic": """<header><a href="/">Site</a><nav>{menu}</nav></header><main><article>{article}
        </article><section id="comments"><h2>Comments</h2><article><p>{a}</p></article></section>
        </main><aside><p>{b}</p></aside><footer>{c}</footer>""",
    "classes": """<div id="page"><div class="cookie-bar">{c}<button>OK</button></div>
        <div id="topNav">{menu}</div><div class="row has-sidebar"><div class="entry-content">
        {article}</div><div class="sidebar"><h3>About</h3><p>{b}</p></div></div>
        <div class="comments"><div class="comment"><p>{a}</p></div></div>
        <div id="footer"><p>{c}</p></div></div>""",
    "nested": """<nav>{menu}</nav><article class="post category-popular">{article}
        <div class="ad-slot">{c}</div><aside>{b}</aside><form><p>{c}</p><input></form>
        <div class="comments"><p>{a}</p></div></article>""",
    "roles": """<div role="banner">{c}</div><div role="navigation">{menu}</div>
        <div role="main">{article}</div><div role="complementary"><p>{a}</p></div>
        <div role="contentinfo">{c}</div>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2">{c}</div><div class="k3">
        <div class="k4">{article}</div><div class="k5">{menu}</div></div>
        <div class="k6">{c}</div>""",
    "table": """<table><tr><td colspan="2">{menu}<tr><td class="side">{menu}<td>{article}
        <tr><td class="footer">{c}</table>""",
    "bare": "<nav>{menu}</nav>{article}<footer><p>{c}</p></footer>",
}

# Below, {title}, {p}, {heading}, {q} and {r} are main text; {a}, {b} and {c} are boilerplate.
ARTICLE_TEMPLATE = "<nav>{{menu}}</nav><article><h1>{{title}}</h1><p>{{p}}</p>{}</article><footer>{{c}}"
ARTICLE_REMAINDER = "<h2>{heading}</h2><p>{q}</p><p>{r}</p>"
MISLEADING_TEMPLATES = [
    *(
        ARTICLE_TEMPLATE.format(body)
        for body in [
            *(
                f'<section id="{section_id}">{ARTICLE_REMAINDER}</section>'
                for section_id in ["discussion", "related-work"]
            ),
            *(
                f'<section id="{section_id}">{ARTICLE_REMAINDER}</section>'
                for section_id in ["side-effects", "advertising"]
            ),
            ARTICLE_REMAINDER.replace("<h2>", '<h2 id="social-impact">'),
            '<p>{heading} <span class="legal-term">{q}</span> {r}</p>',
            ARTICLE_REMAINDER
            + '<ol class="commentlist"><li><p>{a}</p></li><li><p>{b}</p></li></ol>',
            ARTICLE_REMAINDER
            + '<section id="commentaires"><h2>Avis</h2><p>{a}</p><p>{b}</p></section>',
            '<div class="werbung">{c}</div>' + ARTICLE_REMAINDER,
            '<div class="werbung"><p>{c}</p></div>' + ARTICLE_REMAINDER,
        ]
    ),
    '<nav>{menu}</nav><h1>{title}</h1><article class="post tag-social-media category-legal">'
    "<p>{p}</p>" + ARTICLE_REMAINDER + "</article><footer>{c}",
]
UNSEEN_TEMPLATES = [
    """<div class="valikko">{menu}</div><article class="juttu"><h1>{title}</h1><p>{p}</p>
    <div class="mainos">{c} <a href="/">Osta nyt</a></div>"""
    + ARTICLE_REMAINDER
    + """</article>
    <ul class="viestit"><li><cite>Anna</cite><p>{a}</p><li><cite>Otto</cite><p>{b}</p></ul>
    <div class="alatunniste">{c}</div>""",
    """<div id="ustbilgi">{menu}</div><div id="govde"><div class="yazi"><h1>{title}</h1>
    <p>{p}</p>"""
    + ARTICLE_REMAINDER
    + """</div><div class="kenar"><h3>Diger</h3>{menu}{menu}</div></div>
    <div id="yorumlar"><div class="yorum"><div><a href="/">Ali</a></div><p>{a}</p></div>
    <div class="yorum"><div><a href="/">Can</a></div><p>{b}</p></div></div><div id="alt">{c}""",
    """<header class="sc-hKgILt">{menu}</header><main class="jsx-qwzx"><h1>{title}</h1>
    <div class="xk-intro"><p>{p}</p></div><section id="methods">"""
    + ARTICLE_REMAINDER
    + """</section>
    <div class="outbrain"><h3><a href="/">{c}</a></h3><h3><a href="/">{c}</a></h3></div></main>
    <div class="sc-bdfBwQ"><p>{b}</p></div>""",
    """<table><tr><td class="lewa">{menu}<td class="srodek"><h1>{title}</h1><p class="wstep">{p}
    """
    + ARTICLE_REMAINDER
    + """<tr><td class="stopka">{c}</table>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_training_pages(spark))


def extract_texts(spark, model, pages):
    pages_df = make_df(
        spark,
        "page_id long, html string, text int",
        [(*row, 0) for row in enumerate(pages)],
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


def runs(page):
    return [node.text for node in parse_page(page) if node.text]


def test_parser_handles_blocks_entities_and_hidden_elements():
    page = """<title>t</title><script>var a = "</p><p>";</script><style>p {}</style><!-- note -->
        <p>a<b>b</b> &amp;&#x20;\n c&nbsp;<br>d<p><i>e<ul><li>f<li>g</ul>h</p>i</div>
        <div hidden>j</div><span style="display: none">k</span><![bogus]>&lt;p&gt;"""
    assert runs(page) == ["ab & c d", "e", "f", "g", "h i", "<p>"]
    assert runs(f"&#{'9' * 5_000};&#xD800;") == ["\ufffd\ufffd"]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 10, (3_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert np.array_equal(trees.log_odds(features[2_000:]) > 0, labels[2_000:])


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_best_consistent_labeling(seed):
    nodes = parse_page("<div><p>a</p><div><p>b</p>c</div></div><p>d</p>")
    log_odds = np.random.default_rng(seed).normal(size=len(nodes))

    def is_consistent(labels):
        return all(
            is_main == any(labels[child] for child in node.children)
            for node, is_main in zip(nodes, labels)
            if node.children
        )

    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert tuple(decode(nodes, log_odds.tolist())) == max(
        candidates, key=lambda labels: log_odds @ labels
    )


def test_accuracy_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_training_pages(spark, 500, first_seed=10**6), model
    ).collect()
    expected = [
        " ".join(n.text for n in parse_page(row.html) if n.text and n.is_main)
        for row in rows
    ]
    assert np.mean([row.text == text for row, text in zip(rows, expected)]) > 0.9


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_accuracy_on_handwritten_layouts(spark, model, site):
    rng = np.random.default_rng(1)
    pages = []
    expected = []
    for seed in range(40):
        sizes = [6, *rng.integers(2, 90, rng.integers(2, 9))]
        title, *paragraphs = [
            prose(100 * seed + n, size) for n, size in enumerate(sizes)
        ]
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        boilerplate = {"a": prose(seed, 90), "b": prose(seed, 35), "c": prose(seed, 12)}
        pages.append(
            SITE_TEMPLATES[site].format(menu=MENU, article=article, **boilerplate)
        )
        expected.append(" ".join(" ".join([title, *paragraphs]).split()))
    assert (
        np.mean(np.array(extract_texts(spark, model, pages)) == np.array(expected))
        >= 0.95
    )


def render_pages(templates, repeats=20):
    """Render templates with texts of varying length; return the pages and expected main texts."""
    rng = np.random.default_rng(2)
    pages = []
    expected = []
    for seed, template in enumerate(templates * repeats):
        p, q, r, a, b = rng.integers(12, 90, 5)
        sizes = dict(title=6, p=p, heading=3, q=q, r=r, a=a, b=b, c=12)
        texts = {
            name: prose(10 * seed + n, size)
            for n, (name, size) in enumerate(sizes.items())
        }
        pages.append(template.format(menu=MENU, **texts))
        expected.append(" ".join(" ".join(list(texts.values())[:5]).split()))
    return pages, expected


def compute_precision_recall(actual, expected):
    word_counts = [
        [Counter(text.split()) for text in texts] for texts in (actual, expected)
    ]
    true_positives = sum(
        (predicted & target).total() for predicted, target in zip(*word_counts)
    )
    return [
        true_positives / sum(map(Counter.total, counters)) for counters in word_counts
    ]


def test_handles_misleading_and_inflected_class_names_and_ids(spark, model):
    pages, expected = render_pages(MISLEADING_TEMPLATES)
    assert extract_texts(spark, model, pages) == expected


def test_generalizes_to_unseen_class_names_and_ids(spark, model):
    def get_classes_and_ids(pages):
        return set(re.findall(r'(?:class|id)="([^"]+)"', "".join(pages)))

    assert not get_classes_and_ids(UNSEEN_TEMPLATES) & get_classes_and_ids(
        map(labelled_page, range(2_500))
    )
    pages, expected = render_pages(UNSEEN_TEMPLATES)
    precision, recall = compute_precision_recall(
        extract_texts(spark, model, pages), expected
    )
    assert precision > 0.95 and recall > 0.99


def test_handles_edge_case_pages(spark, model):
    text = prose(1, 40).replace("\n", " ")
    article = f"<article><p>{text}</p></article>"
    pages = [
        None,
        "",
        "<<><p",
        "<script>open",
        article,
        article,
        "<div>" * 20_000 + article,
    ]
    pages.append(f"<nav>{MENU}</nav><article>{f'<p>{text}' * 10_000}")
    actual = extract_texts(spark, model, pages)
    assert actual[:2] == ["", ""] and actual[3:] == [
        "",
        text,
        text,
        text,
        " ".join([text] * 10_000),
    ]
    assert extract_texts(spark, model, []) == []


def test_extracts_article_text_from_corpus_pages(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_rows(data_dir / "sf0.1", "pages")
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in pages
    ]
    assert_same_rows(page_main_texts(spark, str(data_dir / "sf0.1")), expected)
