"""Tests for main-text extraction: HTML parsing, BiLSTM gradients and accuracy on unseen pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packyard.llm import queries
from packyard.llm.html_blocks import parse_page
from packyard.llm.html_extraction import (
    build_block_features,
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from packyard.llm.lstm import BiLstm
from packyard.llm.page_layouts import generate_random_page
from tests.llm.corpus import sort_rows, generate_text
from tests.support import get_query_plan, get_sample_dir

# Synthetic test pages. The main text is the headline {h} followed by {a}, {b} and {c}.
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div id="cookieBar">{x}</div>
        <main><article><header><h1>{h}</h1></header><p>{a}<aside>{y}</aside><p>{b}
        <div class="ad-slot">{x}</div><p>{c}</article>
        <section id="comments"><h2>Comments</h2><article><p>{y}</article><article><p>{z}</article>
        </section></main><aside><p>{z}</aside><footer>{x}</footer>""",
    "named": """<body class="has-sidebar"><div id="top-menu">{links}</div><div class="wrap">
        <div class="sidebar"><p>{z}</p></div><div class="post-content"><h1>{h}</h1><div>{a}</div>
        <div>{b}</div><form><label>{x}</label><button>Go</button></form><div>{c}</div></div>
        <div class="comments"><div class="comment"><p>{y}</p></div></div></div>
        <div class="site-footer"><p>{y}</p></div>""",
    "unnamed": """<div class="a1">{links}</div><div class="a2">{x}</div><div class="a3"><h1>{h}</h1>
        <p>{a}</p><p>{b}</p><p>{c}</p></div><div class="a4"><h3>More</h3>{links}</div>
        <div class="a5"><div><b>Ann</b><p>{y}</p></div><div><b>Bo</b><p>{z}</p></div></div>
        <div class="a6">{x}</div>""",
    "table": """<table><tr><td>{links}<td><h1>{h}</h1><p>{a}<p>{b}<p>{c}</table><div>{x}</div>""",
    "main only": """<nav>{links}</nav><main><h1>{h}</h1><blockquote>{a}</blockquote><ul><li>{b}</ul>
        <pre>{c}</pre><div class="share">{links}</div></main><div role="contentinfo">{y}</div>""",
    "mixed": """<div class="a1">{links}</div><article><h1>{h}</h1><p>{a}<p>{b}<p>{c}</article>
        <div class="a2"><p>{y}</p><p>{z}</p></div><footer>{x}</footer>""",
    "line breaks": """<div id="menu">{links}</div><div id="content"><h2>{h}</h2>{a}<br>{b}<br>{c}
        </div><div id="comments"><div>{y}</div></div>""",
    "bare": "<h1>{h}</h1><p>{a}</p><p>{b}</p><p>{c}</p>",
}
PLACEHOLDER_TEXTS = {
    name: " ".join(generate_text(seed, num_words).split())
    for seed, (name, num_words) in enumerate(
        dict(h=6, a=70, b=3, c=45, x=9, y=60, z=40).items()
    )
}


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "0 AS text", "0 AS n_chars", "0 AS document")


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(
        queries.read_table(spark, get_sample_dir("sf0.001"), "pages")
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&amp;&#233;&lt;p&gt;<p> <p>e",
            ["ab c d &é<p>", "e"],
        ),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>c -->b',
            ["ab"],
        ),
        (
            "<svg><text>s</text></svg><select><option>o</select></i></div>1 < 2 R&D",
            ["1 < 2 R&D"],
        ),
        ("<![odd[x]]><p>a<!-- never closed <p>b", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parse_page_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(database=None, max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[-= \"'x9", "<![", "<p>", "</p>", "<a>", "</a>", "<li>", "<svg>"]
        )
    )
)
def test_malformed_html_produces_finite_features(fragments):
    page = parse_page("".join(fragments))
    (features,) = build_block_features([page])
    assert len(features) == len(page.blocks) and np.isfinite(features).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(4, embedding=3, hidden=2)
    model.weights = {
        name: value.astype(np.float64) for name, value in model.weights.items()
    }
    batch = (
        [rng.normal(size=(n, 4)) for n in (1, 5, 3)],
        [rng.integers(0, 2, n) for n in (1, 5, 3)],
    )
    loss, gradients = model.loss_and_slopes(*batch)
    for name, weights in model.weights.items():
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (model.loss_and_slopes(*batch)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-5
            ), name


def test_model_uses_bidirectional_context():
    rng = np.random.default_rng(0)
    marker_positions = [np.sort(rng.choice(14, 2, replace=False)) for _ in range(600)]
    sequences = [np.arange(14)[:, None] == pair for pair in marker_positions]
    labels = [
        (low < np.arange(14)) & (np.arange(14) < high) for low, high in marker_positions
    ]
    model = BiLstm(2, embedding=8, hidden=8)
    model.fit(sequences[:500], labels[:500], epochs=15)
    assert np.array_equal(np.array(model.predict(sequences[500:])) > 0.5, labels[500:])


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_main_text_from_hand_written_layouts(labeller, layout):
    page = parse_page(
        PAGE_TEMPLATES[layout].format(links=NAV_LINKS_HTML, **PLACEHOLDER_TEXTS)
    )
    assert predict_main_texts([page], labeller) == [
        "{h} {a} {b} {c}".format(**PLACEHOLDER_TEXTS)
    ]


def test_generalizes_to_unseen_layouts_and_words(labeller):
    words = generate_text(0, 5000).split()
    pages, labels = zip(
        *(generate_random_page(words, seed) for seed in range(10_000, 10_300))
    )
    probabilities = np.concatenate(labeller.predict(build_block_features(pages)))
    assert np.mean((probabilities >= 0.5) == np.concatenate(labels)) > 0.99


def test_handles_edge_case_rows_and_long_article(spark, labeller):
    paragraphs = [" ".join(generate_text(n, 1 + n % 60).split()) for n in range(6000)]
    long_html = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Top</h1><p>{'<p>'.join(paragraphs)}</article><footer>x"
    short_html = "<article><h1>Héllo 🙂</h1><p>More of it.</p></article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "u", long_html),
    ]
    rows += [(None, "v", short_html)] * 2
    expected_texts = [
        "",
        "",
        "",
        " ".join(["Top", *paragraphs]),
        *["Héllo 🙂 More of it."] * 2,
    ]
    result = extract_main_text(make_pages_df(spark, rows), labeller)
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert sort_rows(result.collect()) == sort_rows(
        expected
    ) and "Exchange" not in get_query_plan(result)


def test_empty_input_returns_no_rows(spark):
    pages = make_pages_df(spark, [])
    assert (
        extract_main_text(pages, fit_block_labeller(pages, layouts=20)).collect() == []
    )


def test_query_extracts_all_sample_articles(spark):
    source_dir, expected = get_sample_dir("sf0.1"), []
    for row in queries.read_table(spark, source_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row.page_id, row.url, text, len(text)))
    assert sort_rows(queries.page_main_texts(spark, source_dir).collect()) == sort_rows(
        expected
    )
