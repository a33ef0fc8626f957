"""Test the minimum cut against brute force, and main text extraction on synthetic pages with varied layouts."""

import time
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import to_pandas
from tillguard.llm.html_extraction import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_main_text,
    label_blocks,
)
from tillguard.llm.min_cut import min_cut_source_side
from tillguard.llm.page_blocks import read_page


def sentence(seed: object, n_words: int = 40) -> str:
    return " ".join(prose(seed, n_words).split()).rstrip(".,") + "."


ONE, TWO, THREE, OTHER, LONG_OTHER = *map(sentence, range(4)), sentence(5, 150)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
WANTED = f"Title {ONE} {TWO} {THREE}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
COMMENTS = "".join(
    f"<div><div><a href='/u'>Reader {n}</a></div><p>{sentence(n + 9, 50)}</p></div>"
    for n in range(5)
)

LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE}</article>"
        f"<section id='comments'><article><p>{LONG_OTHER}</p></article></section></main>"
        f"<aside><p>{LONG_OTHER}</p></aside><footer>{OTHER}</footer>"
    ),
    "named divisions": (
        f"<div class=cookieNotice><p>{OTHER}</p><button>OK</button></div><div class='page has-sidebar'>"
        f"<div class='post'>{ARTICLE}<div class='share-bar'>Share this</div></div>"
        f"<div id='sidebar_left'><p>{OTHER}</p></div></div><div class='site-footer'>{OTHER}</div>"
    ),
    "nameless divisions": (
        f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div><div>{ARTICLE}</div><div><h3>5 replies</h3>{COMMENTS}</div>"
        f"</div><div><ul>{LINKS}</ul>© Site</div>"
    ),
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td><a href=/>Home</a> | <a href=/a>Help</a>",
    "inside a form": f"<form id=whole><nav>{LINKS}</nav><div>{ARTICLE}</div><label>Search</label></form>",
    "interrupted": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>{OTHER}</div><p>{TWO}"
        f"<span class=sponsored>Buy!</span><form><p>{OTHER}</p></form><p hidden>{OTHER}<p>{THREE}"
        f"<div style='DISPLAY: none'>{OTHER}</div><ul>{LINKS}</ul></article>"
    ),
    "in sections": (
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><section><p>{ONE}</p></section><section><p>{TWO}</p></section>"
        f"<section><p>{THREE}</p></section></div>"
    ),
    "line breaks only": f"<title>Site</title><center><b>Title</b><br>{ONE}<br><br>\n{TWO}<BR/>{THREE}",
    "never closed": f"<head><nav><ul>{LINKS}</ul><article><h1>Title</h1><p>{ONE}<p>{TWO}<p>{THREE}<a hr",
}

BLOCKS = {
    "a<b>b</b> <i>c</i><p>d": ["ab c", "d"],
    "<p> &lt;b&gt; &amp;amp; &#233;&#xE9;&eacute &nbsp; \n&unknown; </p>": [
        "<b> &amp; ééé &unknown;"
    ],
    "1 < 2 > 0 <3 <!-- <p>no --> <?x ?>ok<!-- never closed <p>no": ["1 < 2 > 0 <3 ok"],
    "<script>if (a<b) x='</p>'</SCRIPT >a<img alt='x > y'>b<textarea><p>no</textarea><style>no": [
        "ab"
    ],
    "</div></p>a</span>b</p>c<p title=it's>d": ["ab", "c", "d"],
    f"&#{'0' * 5_000}65;&#{'9' * 5_000};": ["A�"],
}


def make_pages_df(spark, html_pages):
    table = pa.table(
        {
            "page_id": range(len(html_pages)),
            "url": ["u"] * len(html_pages),
            "html": html_pages,
        }
    )
    return spark.createDataFrame(
        with_conflicting_columns(table.append_column("text", table["url"]))
    )


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=8), st.data())
@settings(deadline=None, database=None, max_examples=300)
def test_min_cut_returns_min_cost_labelling_with_fewest_content_nodes(
    node_weights, data
):
    node_ids = st.integers(0, len(node_weights) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_ids, node_ids, st.integers(0, 6)), max_size=16)
    )

    def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            weight for weight, label in zip(node_weights, labels) if label
        ), sum(labels)

    assert tuple(min_cut_source_side(node_weights, edges)) == min(
        product([False, True], repeat=len(node_weights)), key=compute_cost
    )


@pytest.mark.parametrize("markup", BLOCKS, ids=range(len(BLOCKS)))
def test_parsed_text_matches_browser_rendering(markup):
    assert [block.text for block in read_page(markup).blocks] == BLOCKS[markup]


@given(
    st.lists(
        st.sampled_from(
            "<p>,</p>,<div>,</div>,<li>,<a href>,</a>,<span hidden>,</span>,<svg/>,x".split(
                ","
            )
        )
    )
)
@settings(deadline=None, database=None)
def test_preserves_text_for_any_tag_order(fragments):
    assert "".join(block.text for block in read_page("".join(fragments)).blocks).count(
        "x"
    ) == fragments.count("x")


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        '<a b="x" c=',
        "<!--",
        "<div>",
        "<i class=ad>",
        "</p>",
        "&#1",
    ],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    read_page(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_only_article_text_from_every_layout(spark):
    result = to_pandas(
        extract_main_text(make_pages_df(spark, list(LAYOUTS.values()))), "page_id"
    ).text
    assert dict(zip(LAYOUTS, result)) == dict.fromkeys(LAYOUTS, WANTED)


def test_smoothing_overrides_classifier_labels_in_both_directions(spark):
    links = "".join(f'<p><a href="/{n}">Tag {n}</a></p>' for n in range(4))
    article = f"<p>{ONE}</p><p><a href=/r>The full report on it</a></p><p>{TWO}</p>"
    markup = f"<div>{article}{links}<p>Or try one of these.</p>{links}"
    for smoothness, expected in (
        (0, [ONE, TWO, "Or try one of these."]),
        (1, [ONE, "The full report on it", TWO]),
    ):
        blocks = (
            label_blocks(make_pages_df(spark, [markup]), BlockClassifier(), smoothness)
            .first()
            .blocks
        )
        assert [block.text for block in blocks if block.is_content] == expected


def test_fit_learns_weights_from_semantic_markup(spark):
    link_pages = [
        f"<nav>{sentence(n)}</nav><article><p><a href=/>{sentence(-n)}</a></p></article>"
        for n in range(30)
    ]
    link_idx = PRIOR_WEIGHTS.index(-5)
    assert (
        BlockClassifier.fit(make_pages_df(spark, link_pages)).weights[link_idx]
        > PRIOR_WEIGHTS[link_idx] + 2
    )
    assert (
        BlockClassifier.fit(make_pages_df(spark, [ARTICLE, None])) == BlockClassifier()
    )


def test_handles_empty_large_and_deeply_nested_pages(spark):
    paragraphs = [sentence(n, 80) for n in range(50)] * 120
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><article> </article><footer>{OTHER}</footer>": "",
        "Just text.": "Just text.",
        "<article><p>" + "<p>".join(paragraphs): " ".join(paragraphs),
        "<div>" * 100_000 + ONE: ONE,
    }
    result = to_pandas(
        extract_main_text(make_pages_df(spark, list(expected)), BlockClassifier()),
        "page_id",
    )
    assert (
        result.text.tolist() == list(expected.values())
        and result.text.str.len().max() > 2_500_000
    )
