"""Tests for main-text extraction on sample pages, hand-written pages and layouts not seen in training.

The inline pages, including their comments and adverts, are synthetic test data.
"""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from heliovane.llm import queries
from heliovane.llm.pages.boosting import fit_boosted_trees
from heliovane.llm.pages.dom import parse_pages
from heliovane.llm.pages.extraction import decode_tree, extract_main_text, fit_extractor
from heliovane.llm.pages.features import Forest
from heliovane.llm.pages.layouts import generate_labelled_pages
from heliovane.llm.pages.tree_growth import TreeGrower
from tests.llm.samples import prose, stored, sorted_tuples
from tests.llm.unseen_layouts import UNSEEN_LAYOUTS

TITLE, ONE, TWO, THREE = "A title of some words", *(
    f"{prose(n, 45)}, {prose(-n, 9)}." for n in (1, 2, 3)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
COMMENTS_TEMPLATE = "".join(
    f"<div class='{{0}}'><b>reader {n}</b><p>{prose(n, 70)}.</p></div>"
    for n in range(10, 16)
)
BLURB = f"{prose(7, 25)}."
HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><p>{BLURB}</p></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}
        </article><section id="comments">{COMMENTS_TEMPLATE.format("c")}</section></main>
        <aside><p>{BLURB}</p></aside><footer>{BLURB}""",
    "class names": f"""<div id="cookieBanner">{BLURB}</div><div class="topMenu"><ul>{LINKS}</ul></div><div class="wrap">
        <div class="post">{ARTICLE}</div><div class="sidebar"><p>{BLURB}</p></div>{COMMENTS_TEMPLATE.format("comment")}</div>""",
    "meaningless names": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2">{ARTICLE}</div>
        <div class="c3"><h3>More</h3><ul>{LINKS}</ul></div><div class="d4">&copy; 2020 {BLURB}</div>""",
    "unnamed comments": f"""<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div>
        <div><h3>Comments</h3>{COMMENTS_TEMPLATE.format("q")}</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>&copy; Site</table>",
    "clutter within": f"""<article><header><h1>{TITLE}</h1></header><p>{ONE}<div class="ad-slot">{BLURB}</div><p>{TWO}
        <aside>{BLURB}</aside><p hidden>{BLURB}<p>{THREE}<form><p>{BLURB}</p><button>Go</button></form>
        <div class="comments">{COMMENTS_TEMPLATE.format("x")}</div><footer>Filed here</footer></article>""",
    "comments as articles": f"""<main><article>{ARTICLE}</article>
        <article class="comment"><p>{prose(5, 400)}</p></article></main>""",
    "line breaks": f"""<div id="nav"><ul>{LINKS}</ul></div>
        <div id="text"><h2>{TITLE}</h2>{ONE}<br><br>{TWO}<br>{THREE}</div>""",
    "misleading wrapper": f"""<form><div class="has-sidebar"><ul>{LINKS}</ul><div>{ARTICLE}</div></div></form>""",
    "bare": ARTICLE,
    "furniture as siblings": f"<ul>{LINKS}</ul>{ARTICLE}<hr><p><small>&copy; 2020 Site</small></p>",
    "run-together names": f"""<div id="maincol">{ARTICLE}</div><div id="rightsidebar"><p>{BLURB}</p></div>
        <div id="usercomments">{COMMENTS_TEMPLATE.format("x")}</div><div id="pagefoot">{BLURB}</div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(spark))


def extract_all_text(markup):
    (page,) = parse_pages([markup])
    return page.text([True] * len(page.nodes))


def test_extracts_exact_article_text_from_sample_pages(spark, corpus):
    def expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert sorted_tuples(queries.page_texts(spark, corpus).collect()) == sorted_tuples(
        map(expected_row, stored(corpus, "pages"))
    )


def test_extracts_article_from_hand_written_pages(spark, model):
    pages = spark.createDataFrame(
        HAND_WRITTEN_PAGES.items(), "name string, html string"
    )
    extracted = extract_main_text(pages, model).collect()
    assert not [
        row.name for row in extracted if row.text != f"{TITLE} {ONE} {TWO} {THREE}"
    ]


def test_preserves_copyright_notice_and_unpunctuated_paragraphs_in_article(
    spark, model
):
    bodies = [
        f"<p>{ONE}</p><p>Copyright 2020 Someone. All rights reserved.</p>",
        f"<p>{'汉字' * 400}</p>",
    ]
    bodies += [f"<p>{prose(n, n)}</p>" for n in (1, 5, 30, 100, 300, 3000)]
    articles = [f"<article><h1>{TITLE}</h1>{body}</article>" for body in bodies]
    rows = [
        (
            extract_all_text(article),
            f"<nav><ul>{LINKS}</ul></nav>{article}<footer>&copy; Site</footer>",
        )
        for article in articles
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, "expected string, html string"), model
    )
    assert not extracted.filter("text != expected").collect()


def test_preserves_article_content_with_boilerplate_keyword_in_class_or_id(
    spark, model
):
    section = f"<h2>A heading</h2><p>{TWO}</p>"
    bodies = [
        f'<div class="{name}"><p>{ONE}</p><p>{TWO}</p></div>'
        for name in ("overflow-hidden", "long-form rich")
    ]
    topics = (
        "binary-search",
        "social-history",
        "legalBackground",
        "market_share",
        "immune-response",
    )
    bodies += [
        f'<p>{ONE}</p><section id="{name}">{section}</section><p>{THREE}</p>'
        for name in topics
    ]
    bodies += [
        f'<p>{ONE}</p><h2 id="{name}">Heading</h2><p>{TWO}</p>'
        for name in ("related-work", "discussion")
    ]
    bodies += [f'<p>{ONE} <span class="label">Figure 2</span> {TWO}</p>']
    articles = [
        f"<main><article><h1>{TITLE}</h1>{body}</article></main>" for body in bodies
    ]
    page_template = (
        f'<nav><ul>{LINKS}</ul></nav>{{}}<div class="acme-sidebar"><p>{BLURB}</p></div>'
    )
    rows = [
        (extract_all_text(article), page_template.format(article), body)
        for article, body in zip(articles, bodies)
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, "expected string, html string, body string"), model
    )
    assert not [
        re.findall('"(.*?)"', row.body)
        for row in extracted.filter("text != expected").collect()
    ]


def make_unseen_pages_df(spark):
    rows = []
    for (name, layout), seed in product(UNSEEN_LAYOUTS.items(), range(25)):
        one, two, three, blurb = (
            f"{prose(4 * seed + n, Random(4 * seed + n).randint(12, 90))}."
            for n in range(4)
        )
        page = layout.format(
            title=TITLE,
            one=one,
            two=two,
            three=three,
            links=LINKS,
            blurb=blurb,
            talk=COMMENTS_TEMPLATE.format(""),
        )
        rows.append((name, page, f"{TITLE} {one} {two} {three}"))
    return spark.createDataFrame(rows, "name string, html string, expected string")


def test_exact_match_rate_on_unseen_layouts(spark, model):
    extracted = extract_main_text(make_unseen_pages_df(spark), model).collect()
    assert np.mean([row.text == row.expected for row in extracted]) > 0.85


def test_node_accuracy_on_held_out_layouts(spark, model):
    forest = Forest(
        parse_pages(
            [
                row.html
                for row in generate_labelled_pages(
                    spark, 300, first_seed=10**6
                ).collect()
            ]
        )
    )
    assert np.mean((model.log_odds(forest.features()) > 0) == forest.labels()) > 0.98


def test_handles_edge_case_pages(spark, model):
    long_body = "".join(f"<p>{prose(n, 30)}.</p>" for n in range(5000))
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<script>x</script>", ""),
        (4, ONE, ONE),
        (4, ONE, ONE),
        (None, ONE, ONE),
    ]
    cases += [
        (5, f"<article>{'<div>' * 5000}{ONE}", ONE),
        (6, f"<article>{long_body}</article>", extract_all_text(long_body)),
    ]
    cases += [(7, f"<nav><ul>{LINKS}</ul></nav><footer>{BLURB}</footer>", "")]
    cases += [(8, "<article><p>Hi</p></article>", "Hi")]
    rows = [(*case[:2], "old", 0) for case in cases]
    pages = spark.createDataFrame(
        rows, "id long, html string, text string, n_chars int"
    )
    extracted = extract_main_text(pages, model).collect()
    assert sorted_tuples(extracted) == sorted_tuples(
        (page_id, text, len(text)) for page_id, _, text in cases
    )
    assert extract_main_text(pages.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>w<b>or</b>d<br>next</p><p> a\n\t b </p>", "word next a b"),
        (
            "&lt;p&gt; &amp;amp; &#x1F600; &#233; &eacute &nosuch; &#"
            + "9" * 5000
            + ";",
            "<p> &amp; 😀 é é &nosuch; �",
        ),
        (
            "1 < 2 <3 <a title='a > b' href=x>link</a> <!-- <p>no --> <?php no ?>end<p",
            "1 < 2 <3 link end",
        ),
        (
            "<title>no</title><SCRIPT>'</p>'</SCRIPT ><style>p{}</style>yes<script>never closed",
            "yes",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d</p>e</div></span>f", "a b c d e f"),
        (
            "<b><p>bold</b>still</p><table><tr><td>1<td>2<tr><td>3</table>",
            "boldstill 1 2 3",
        ),
        (
            "a<script src=/js/>track(1, 2);</script>b<style />p{}</style>c<svg/>d<iframe src=/x/>no</iframe>",
            "abcd",
        ),
    ],
    ids=[
        "blocks",
        "references",
        "brackets",
        "unrendered",
        "implied ends",
        "misnested",
        "slashes",
    ],
)
def test_parses_html_to_text(markup, text):
    assert extract_all_text(markup) == text


def test_decoding_finds_optimal_consistent_labelling():
    for seed in range(200):
        rng = Random(seed)
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        children = {
            parent: [node for node in range(1, 8) if parents[node] == parent]
            for parent in parents
        }
        candidates = product((False, True), repeat=8)
        consistent = (
            c
            for c in candidates
            if all(
                c[parent] == any(c[n] for n in child_nodes)
                for parent, child_nodes in children.items()
            )
        )
        assert tuple(decode_tree(parents, log_odds)) == max(
            consistent, key=lambda labels: np.dot(labels, log_odds)
        )


def test_decoding_tie_breaking():
    assert decode_tree([0, 0, 0], [3.0, -1.0, -1.0]) == [True, True, False]
    assert decode_tree([0, 0, 0], [1.0, 1.0, 0.0]) == [True, True, False]
    assert decode_tree([0, 0], [1.0, -1.0]) == [False, False]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((6000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 2] > 0.25)
    trees = fit_boosted_trees(features[:4000], labels[:4000])
    assert np.mean((trees.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.97


def test_tree_split_maximizes_gain():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (200, 3)).astype(np.float32)
    gradients = rng.normal(size=200)
    tree = TreeGrower(x, max_depth=1, min_leaf_curvature=1).grow(
        np.arange(200), np.arange(3), gradients, np.ones(200)
    )
    splits = [x[:, column] > threshold for column in range(3) for threshold in range(5)]
    best_split = max(
        splits,
        key=lambda right: sum(
            gradients[side].sum() ** 2 / (side.sum() + 1) for side in (right, ~right)
        ),
    )
    leaf_values = (
        -gradients[side].sum() / (side.sum() + 1) for side in (best_split, ~best_split)
    )
    np.testing.assert_allclose(tree(x), np.where(best_split, *leaf_values))
