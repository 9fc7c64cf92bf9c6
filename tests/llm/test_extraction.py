"""Test main text extraction on synthetic pages whose layouts are not in the decision tree's training data."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postharbor.llm.extraction import (
    MAIN_TEXT_MARKER,
    TextExtractor,
    load_bundled_pages,
    compose_training_pages,
)
from postharbor.llm.html_blocks import (
    FEATURES,
    NEIGHBOUR_FEATURES,
    compute_block_features,
    parse_text_blocks,
)
from tests.llm.corpora import LONG_TEXT, create_edge_case_documents, generate_prose
from tests.support import collect_sorted_rows

EXTRACTOR = TextExtractor.fit()
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Item {n}</a></li>" for n in range(5))
    + "</ul>"
)
BLURB = generate_prose(99, 25)
LAYOUTS = {
    "semantic": f"<nav>{MENU}</nav><div class='ad'>{BLURB}</div><article>@</article><footer>&copy; {BLURB}</footer>",
    "main": f"<header>{BLURB}</header><main>@<form><p>{BLURB}</p></form></main><aside>{BLURB}</aside><p>Bye</p>",
    "classes": f"<div id='mainNav'>{MENU}</div><div class='cookie_bar'>{BLURB}</div><div class='entry-content'>@</div>"
    f"<div class='commentList'><p>{BLURB}</p><p>{BLURB}</p></div>",
    "wrapped": f"<form><div class='page has-sidebar'><nav>{MENU}</nav><article>@</article></div></form>",
    "outweighed": f"<div><p>{BLURB}</p></div><article>@</article><div>{f'<p>{BLURB}</p>' * 30}</div>",
    "answers_beside": f"<main><article>@</article><div>{f'<article><p>{BLURB}</p></article>' * 9}</div></main>",
    "answers_inside": f"<article>@{f'<article><h3>Ann</h3><p>{BLURB}</p></article>' * 9}</article>",
    "bare": f"<div>{MENU}</div><div>@</div><div>{MENU}</div><div><p>All rights reserved</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "lengths", [(40, 1, 2, 60, 3), (80,), (12, 30, 30, 1), (25, 5, 90)]
)
def test_extracts_only_article_text(layout, lengths):
    paragraphs = [
        generate_prose(seed, num_words) for seed, num_words in enumerate(lengths)
    ]
    article = "<h1>The title</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    assert EXTRACTOR.extract([LAYOUTS[layout].replace("@", article)]) == [
        "\n".join(["The title", *paragraphs])
    ]


def test_nested_article_body_under_headline_is_not_treated_as_comment():
    page = f"<article><h1>The title</h1><article><p>{BLURB}</p><p><a href='/more'>More</a></p></article></article>"
    assert EXTRACTOR.extract([page]) == [f"The title\n{BLURB}\nMore"]


def test_boilerplate_only_page_has_no_main_text():
    assert EXTRACTOR.extract(
        [f"{MENU}<div class='cookie'>{BLURB}</div><footer>{BLURB}</footer>"]
    ) == [""]


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = (
        "<head><title>No</title><style>p{}</style><script>var t='</p><p>no';</script></head><article><!-- <p>no -->"
        "<p><b> Fish &amp;\n\t chips<br>&lt;b&gt; caf&eacute;&#33;<p title='a>b'>un<i>closed</i> 1 < 2"
        "<p hidden>no</p><p>one<script>no</script> more"
    )
    assert EXTRACTOR.extract([page]) == [
        "Fish & chips <b> café!\nunclosed 1 < 2\none more"
    ]


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            f'<section id="binary-search"><h2>Binary search</h2><p>{BLURB}</p></section>',
            ["Binary search", BLURB],
        ),
        (
            f'<section id="search"><h2>Search</h2><p>{BLURB}</p></section>',
            ["Search", BLURB],
        ),
        (
            '<p>One <span class="share-price">42 dollars</span> rose today.</p>',
            ["One 42 dollars rose today."],
        ),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', ["x = 1 # one"]),
        ('<ul><li><a href="/a">A source</a></li></ul>', ["A source"]),
        (
            '<ul><li><a href="/a">A source</a><li><a href="/b">Another one</a></ul>',
            ["A source", "Another one"],
        ),
        ('<h2><a href="#part">A linked heading</a></h2>', ["A linked heading"]),
        (f'<div class="ad-slot">{BLURB}</div>', []),
    ],
)
def test_id_class_or_link_alone_does_not_drop_article_content(markup, lines):
    first = generate_prose(1, 30)
    last = generate_prose(2, 40)
    page = LAYOUTS["semantic"].replace(
        "@", f"<h1>The title</h1><p>{first}</p>{markup}<p>{last}</p>"
    )
    assert EXTRACTOR.extract([page]) == ["\n".join(["The title", first, *lines, last])]


@pytest.mark.parametrize(
    "layout",
    ['<h1>Site</h1><article class="post comments-open">@</article>', f"<form>{MENU}@"],
)
def test_extracts_article_with_h2_title_regardless_of_wrapper(layout):
    page = layout.replace("@", f"<h2>The title</h2><p>{BLURB}</p><p>{BLURB}</p>")
    assert EXTRACTOR.extract([page]) == [f"The title\n{BLURB}\n{BLURB}"]


def build_training_data(pages):
    rows = [
        row
        for page in pages
        for row in compute_block_features(
            parse_text_blocks(page.replace(MAIN_TEXT_MARKER, ""))
        )
    ]
    labels = [
        block.text.startswith(MAIN_TEXT_MARKER)
        for page in pages
        for block in parse_text_blocks(page)
    ]
    return np.array(rows, float), np.array(labels)


def test_leave_one_out_accuracy_with_and_without_semantic_markup():
    pages = load_bundled_pages()
    composed_pages = compose_training_pages()
    trees = {
        page: TextExtractor.fit(
            [other for other in pages if other != page] + composed_pages
        ).tree
        for page in pages
    }
    non_semantic_pages = [
        page
        for page in pages
        if not re.search("<(article|aside|footer|main|nav)|class=", page)
    ]
    assert len(non_semantic_pages) >= 10
    for subset in (pages, non_semantic_pages):
        predicted = np.concatenate(
            [
                trees[page].predict(build_training_data([page])[0]) > 0.5
                for page in subset
            ]
        )
        is_main = build_training_data(subset)[1]
        assert (predicted == is_main).mean() > 0.9
        assert is_main[predicted].mean() > 0.9 and predicted[is_main].mean() > 0.85


def test_permuting_neighbour_features_increases_error_rate():
    rows, is_main = build_training_data(load_bundled_pages())
    shuffled = rows.copy()
    columns = [FEATURES.index(name) for name in NEIGHBOUR_FEATURES]
    shuffled[:, columns] = np.random.default_rng(0).permutation(rows[:, columns])
    error_rates = [
        ((EXTRACTOR.tree.predict(features) > 0.5) != is_main).mean()
        for features in (rows, shuffled)
    ]
    assert error_rates[0] < 0.02 and error_rates[1] > 0.1


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>=' px",
                "</",
                "<!",
                "<![",
                "--",
                "a href",
                "div",
                "nav",
                "&#",
                "9" * 5000,
            ]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert isinstance(EXTRACTOR.extract(["".join(parts)])[0], str)


def test_deeply_nested_long_page_is_not_truncated():
    assert EXTRACTOR.extract(["<div>" * 20_000 + "<article>" + "<p>word" * 20_000]) == [
        "\n".join(["word"] * 20_000)
    ]


def test_handles_edge_case_rows(spark):
    extracted_df = (
        create_edge_case_documents(spark)
        .filter("doc_id < 5")
        .select("doc_id", EXTRACTOR.main_text("text"))
    )
    assert collect_sorted_rows(extracted_df) == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_TEXT),
    ]
