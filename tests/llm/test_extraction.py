import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import unseen_pages
from tests.llm.support import collect_sorted, random_text
from tests.support.frames import create_df
from tideline.llm import boosting, extraction, page_examples, queries
from tideline.llm.batches import read_table
from tideline.llm.dom import DomForest

# All pages here are synthetic and were written independently of the extractor's training layouts.
A, B, C, NOISE = (" ".join(random_text(Random(seed), 45).split()) for seed in range(4))
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <div id=cookie-bar><p>{NOISE}</p><button>Accept</button></div>
        <main><article><h1>Title</h1><p>{A}<div class="ad-slot">{NOISE}</div><p>{B}<p>{C}</article>
        <section id=comments><h2>Opinions</h2><article><p>{NOISE}<p>{NOISE}</article><article><p>{NOISE * 3}</article>
        </section></main><aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=topMenu><ul>{NAV_LINKS}</ul></div>
        <div class=post><h1>Title</h1><div class=entry-content><p>{A}</p><p>{B}</p><p>{C}</p></div></div>
        <div class=commentList><div class=comment><p>{NOISE}</p></div></div><div id=sidebar><p>{NOISE}</p></div>
        <form><p>{NOISE}</p><input name=q></form><div id=footer>{NOISE}</div></div>""",
    "nameless": f"""<div><ul>{NAV_LINKS}</ul></div><div><div><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div><h3>More</h3><ul>{NAV_LINKS}</ul></div></div><div>&copy; 2020 Daily. All rights reserved.</div>""",
    "tables": f"""<TABLE><TR><TD><A HREF=a>Home</A><BR><A HREF=b>News</A><BR><A HREF=c>Links</A>
        <TD><H1>Title</H1>{A}<BR><BR>{B}<P>{C}</TABLE><CENTER>Copyright 1999 Daily</CENTER>""",
    "one form": f"<form id=page><nav><ul>{NAV_LINKS}</ul></nav><div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div></form>",
    "bare": f"<h1>Title</h1><p>{A}</p><blockquote>{B}</blockquote><ul><li>{C}</ul>",
    "plain text": f"Title\n\n{A}\n{B}\n{C}",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit(page_examples.generate_training_data(spark))


def extract_all_text(page):
    forest = DomForest()
    forest.add_page(page)
    return " ".join("".join(filter(None, forest.texts)).split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    assert extractor.texts([LAYOUTS[layout]]) == [f"Title {A} {B} {C}"]


@pytest.mark.parametrize(
    "around", ["{}", f"<nav><ul>{NAV_LINKS}</ul></nav>{{}}<footer>{NOISE}</footer>"]
)
@pytest.mark.parametrize(
    "article",
    [
        f'<article class="post category-social-media"><h2>Title</h2><p>{A}<p>{B}</article>',
        f'<article><h1>Title</h1><p>{A}<section id="discussion"><h2>Discussion</h2><p>{B}</section></article>',
        f'<article><h1>Title</h1><p>{A}<section id="side-effects"><h2>Side effects</h2><p>{B}</section></article>',
        f'<article><h1>Title</h1><p>{A}<h2 id="binary-search">Binary search</h2><p>{B}</article>',
        f'<article><h1>Title</h1><p>{A}<p class="paywall">{B}<p class="paywall">{C}</article>',
        f'<article><h1>Title</h1><p>{A} See <a class="popup" href=x>the map</a> here. {B}</article>',
        f'<article><h1>Title</h1><p>{A}<pre><code>x <span class="hljs-comment"># one</span> y</code></pre></article>',
    ],
)
def test_keeps_text_with_misleading_attributes_and_drops_comments_with_unknown_class(
    extractor, around, article
):
    comments = (
        f'<div class="kommentare"><div><p>{NOISE}</div><div><p>{NOISE}</div></div>'
    )
    assert (
        extractor.texts([around.format(article), around.format(article + comments)])
        == [extract_all_text(article)] * 2
    )


def test_boilerplate_only_page_returns_empty_text(extractor):
    assert extractor.texts(
        [
            f"<nav><ul>{NAV_LINKS}</ul></nav><div class=ad>{NOISE}</div><footer>{A}</footer>"
        ]
    ) == [""]


def precision_and_recall(extractor, pages):
    forest = DomForest()
    for page in pages:
        forest.add_page(page)
    scores = extractor.trees.log_odds(extraction.node_features(forest)).tolist()
    selected = np.array(extraction.select_best_subtrees(forest.parents, scores))
    is_main = np.array(forest.labelled_main)
    n_chars = np.array([len(text or "") for text in forest.texts])
    return (
        n_chars[selected & is_main].sum() / n_chars[selected].sum(),
        n_chars[selected & is_main].sum() / n_chars[is_main].sum(),
    )


def test_precision_and_recall_on_held_out_pages(extractor):
    rng = Random(99)
    assert (
        min(
            precision_and_recall(
                extractor, [page_examples.example(rng) for _ in range(200)]
            )
        )
        > 0.97
    )


def test_generalizes_to_pages_unseen_in_feature_design_and_training(extractor):
    assert min(precision_and_recall(extractor, unseen_pages.PAGES)) > 0.85


def test_main_text_query_returns_article_for_every_page(spark, data_dir):
    def extract_article(page):
        match = re.search("<article>(.*?)(</article>|$)", page or "", re.DOTALL)
        return (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", match[1])).split())
            if match
            else ""
        )

    pages = collect_sorted(read_table(spark, data_dir, "pages"), "page_id")
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert (
        list(map(tuple, collect_sorted(queries.main_text(spark, data_dir), "page_id")))
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>in<b>line</b> <i>tags</p><p>next<br>line", "inline tags next line"),
        (
            "a &amp;lt; &#233;&#xE9;&eacute;&nbsp;b &unknown; 1 < 2",
            "a &lt; ééé b &unknown; 1 < 2",
        ),
        (
            '<script>"</p>"</SCRIPT >x<style>p{}</style><!-- <p>no -->y<title>t</title>',
            "xy",
        ),
        ("<p title='a > b'>x</p></div></p>y<script>never closed", "x y"),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>yes<select><option>no</select>',
            "yes",
        ),
        ("x<span class=share>y<span>z</span>z</span> w<svg/>v<a href='cut", "xyzz wv"),
        (
            'a<script src=/js/>var b=1;</script>c<script src="d"/>e<script>f</script>',
            "ace",
        ),
        ("a<template>b<template>c</template>d</template>e", "ae"),
        ("&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";", "A �"),
    ],
)
def test_parses_visible_text_from_html(page, text):
    assert extract_all_text(page) == text


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <div> </div> <td> <b> <nav> <h1> x & < > ' <!-- <hr>".split()
        )
    )
)
def test_malformed_html_parses_to_valid_tree(extractor, fragments):
    forest = DomForest()
    forest.add_page("".join(fragments))
    assert all(
        parent <= node < forest.ends[node] <= forest.ends[parent]
        for node, parent in enumerate(forest.parents)
    )
    assert len(extractor.texts(["".join(fragments), ""])) == 2


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-9, 9)), min_size=1, max_size=8)
)
def test_subtree_selection_matches_brute_force_optimum(nodes):
    parents = [parent % (node + 1) for node, (parent, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]
    valid_masks = [
        mask
        for mask in product([0, 1], repeat=len(nodes))
        if all(mask[p] >= k for p, k in zip(parents, mask))
    ]
    selected = extraction.select_best_subtrees(parents, scores)
    assert tuple(selected) in valid_masks
    assert np.dot(selected, scores) == max(np.dot(valid_masks, scores))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = boosting.fit(features[:2000], labels[:2000], feature_share=1)
    assert np.mean((trees.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.96


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, extractor):
    long_page = "<div>" * 5000 + "<article><h1>Title</h1>" + f"<p>{A}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (4, LAYOUTS["bare"]),
        (4, LAYOUTS["bare"]),
        (None, "<html>"),
    ]
    pages = create_df(spark, "page_id long, html string", rows).withColumn(
        "text", F.lit(7)
    )
    texts = [row.text for row in collect_sorted(extractor.extract(pages), "page_id")]
    assert texts == [
        "",
        "",
        " ".join(["Title"] + [A] * 3000),
        *[f"Title {A} {B} {C}"] * 2,
        "",
    ]
    assert extractor.extract(pages.limit(0)).collect() == []
    with pytest.raises(ValueError, match="marked"):
        extraction.fit(pages)
