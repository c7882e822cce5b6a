import html
import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.dom import parse_page
from starloom.llm.main_text import (
    CONTENT,
    CONTENT_TOP,
    STATES,
    Forest,
    extract_main_text,
    fit_content_model,
)
from starloom.llm.page_layouts import labelled_layouts
from tests.llm.corpus import collect_sorted, read_parquet_rows
from tests.support import to_multiset, create_dataframe

# Synthetic test pages.
PROSE = "The harbour was quiet that morning, and the boats lay still on the grey water."
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About</a><li><a href="/c">Contact</a></ul>'
ARTICLE_HTML = f"<h1>A &amp; B</h1><p>{PROSE}<p>Yes.<h2>More</h2><p>See <a href=x>this</a>,\n {PROSE}</p>"
ARTICLE_TEXT = f"A & B\n{PROSE}\nYes.\nMore\nSee this, {PROSE}"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><p>{PROSE * 4}</p></section></main><footer>{PROSE}</footer>',
    f'<div class="cookieBanner"><p>{PROSE}</p></div><div id="wrap"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{PROSE}</p>{MENU}</div></div><div class="footer">Small print</div>',
    f'<article>{ARTICLE_HTML}<div class="ad">{PROSE}</div><aside><p>{PROSE}</p></aside>'
    f"<form><label>Mail</label><button>Go</button></form><script>x = '<p>y</p>'</script>"
    f'<div class="comments"><div class="comment"><p>{PROSE}</p></div></div></article>',
    f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div>{MENU}</div>",
    f"<nav>{MENU}</nav><main>{ARTICLE_HTML}</main><footer>Small print</footer>",
    f"<body><nav>{MENU}</nav>{ARTICLE_HTML}<footer>Small print</footer></body>",
    f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}</table>",
    f'<table><tr><td class="main">{ARTICLE_HTML}<td class="side">{PROSE}</table>',
    f'<article>{ARTICLE_HTML}</article><div id="comments"><article><p>{PROSE * 9}</p></article></div>',
    f'<form id="page"><nav>{MENU}</nav><div class="content">{ARTICLE_HTML}</div></form>',
    f'<article>{ARTICLE_HTML}<span class="ad"><span>Advert</span> {PROSE}</span></article>',
    f'<article>{ARTICLE_HTML} <ins class="adsbygoogle">{PROSE}</ins></article>',
    f"<article><cookie-banner>{PROSE}</cookie-banner>{ARTICLE_HTML}</article>",
    f'<article>{ARTICLE_HTML}<div aria-hidden="true"><p>{PROSE}</p></div></article>',
    f'<div class="entry">{ARTICLE_HTML}</div><ol class="commentlist">{("<li><p>" + PROSE * 2) * 4}</ol>',
    f'<div class="topnav">{MENU}</div><div class="maincontent">{ARTICLE_HTML}<div class="adbox">'
    f'<p>{PROSE}</p></div></div><div class="rightsidebar"><p>{PROSE}</p><p>{PROSE}</p></div>',
    f'<article><header class="entry-header">{ARTICLE_HTML.replace("</h1>", "</h1></header>")}'
    f'<footer class="entry-footer">{PROSE}</footer></article>',
    f'<body class="sidebar" style="display: none"><input hidden><img class="ad"><article>{ARTICLE_HTML}',
    f"<main>{ARTICLE_HTML}<dialog><p>{PROSE}</p></dialog><search><p>Search this site</p></search></main>",
    f'<article>{ARTICLE_HTML}<section aria-label="Comments"><p>{PROSE}</p></section></article>',
    f'<article>{ARTICLE_HTML}<div data-ad-slot="12">{PROSE}</div></article>',
    f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2>{f'<div><p>{PROSE}</div>' * 3}</section>",
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{f"<div><p>{PROSE * 2}</div>" * 500}</div>',
    f'<div class="layout has-comments"><article class="post comments-open">{ARTICLE_HTML}</article></div>',
]


@pytest.fixture(scope="module")
def model():
    return fit_content_model()


def make_pages(spark, sources):
    return create_dataframe(spark, "page_id long, html string", enumerate(sources))


def extract_texts(spark, sources, model):
    pages_df = make_pages(spark, sources).withColumn("text", F.lit(0))
    return [
        row.text
        for row in collect_sorted(extract_main_text(pages_df, model), "page_id")
    ]


def test_html_extraction_query_returns_exact_article_text(spark, corpus_tables):
    def extract_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    assert to_multiset(
        queries.html_extraction(spark, corpus_tables).drop("confidence")
    ) == to_multiset(
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in read_parquet_rows(corpus_tables, "pages")
    )


def test_extracts_same_article_across_layouts(spark, model):
    assert extract_texts(spark, LAYOUTS, model) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_drops_hidden_inline_text_and_keeps_spans_with_boilerplate_classes(
    spark, model
):
    snippets = [
        "<p>One <span hidden>no <span>no</span> no</span>two</p>",
        '<p>One <a href="/" style="display:none">no</a> two<i hidden>no</p>',
        '<pre><span class="comment">One</span> two</pre>',
        '<div>One <span class="tags">two</span></div>',
    ]
    sources = [
        f"<article>{ARTICLE_HTML}{snippet}<p>{PROSE}</article>" for snippet in snippets
    ]
    assert extract_texts(spark, sources, model) == [
        f"{ARTICLE_TEXT}\nOne two\n{PROSE}"
    ] * len(snippets)


def test_keeps_sections_with_ids_derived_from_headings(spark, model):
    source = (
        f'<article>{ARTICLE_HTML}<h2 id="social-effects">Social effects</h2><p>{PROSE}</p>'
        f'<section id="legal-questions"><h2>Legal questions</h2><p>{PROSE}</p></section></article>'
    )
    expected_blocks = [ARTICLE_TEXT, "Social effects", PROSE, "Legal questions", PROSE]
    assert extract_texts(spark, [source], model) == ["\n".join(expected_blocks)]


def test_block_classification_accuracy_on_held_out_pages(model):
    pages = [parse_page(source) for source in labelled_layouts(200, first_seed=10_000)]
    node_marginals, _ = Forest(pages, model.features).marginals(
        model.weights, model.ties
    )
    nodes = [node for page in pages for node in page]
    predictions = node_marginals[:, [CONTENT_TOP, CONTENT]].sum(axis=1) > 0.5
    correct = [
        is_main == node.labelled_main
        for node, is_main in zip(nodes, predictions)
        if node.text
    ]
    assert np.mean(correct) > 0.97


def test_belief_propagation_matches_brute_force_marginals(model):
    nodes = parse_page("<div><p>one</p>two</div><nav>three</nav>")
    rng = np.random.default_rng(0)
    weights = rng.normal(size=model.weights.shape)
    edge_weights = rng.normal(size=model.ties.shape)
    forest = Forest([nodes], model.features)
    node_potentials = forest.potentials(weights)
    node_totals = np.zeros_like(node_potentials)
    edge_totals = np.zeros_like(edge_weights)
    for states in map(np.array, product(STATES, repeat=len(nodes))):
        node_idx = (range(len(nodes)), states)
        edge_idx = (states[forest.parents[1:]], states[1:])
        unnormalized_prob = np.exp(
            node_potentials[node_idx].sum() + edge_weights[edge_idx].sum()
        )
        np.add.at(node_totals, node_idx, unnormalized_prob)
        np.add.at(edge_totals, edge_idx, unnormalized_prob)
    for actual, totals in zip(
        forest.marginals(weights, edge_weights), (node_totals, edge_totals)
    ):
        assert np.allclose(actual, totals / node_totals[0].sum())


def test_learns_site_specific_boilerplate_from_labelled_pages(spark):
    def make_html(main_attr="", other_attr=""):
        return f'<article {main_attr}>{ARTICLE_HTML}<p class="zorp" {other_attr}>{PROSE}</p></article>'

    labelled_html = make_html('data-label="main"', 'data-label="other"')
    site_model = fit_content_model(
        make_pages(spark, [None, *(labelled_html + " " * n for n in range(60))])
    )
    assert extract_texts(spark, [make_html()], site_model) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "units", [["<a "], ['<a b="'], ["<!-- a>"], ["<svg>", "</b>"]], ids="".join
)
def test_skips_large_unterminated_markup_within_time_limit(units):
    # Synthetic, deliberately malformed HTML.
    source = f"<!--><!-- a --!><p>{PROSE}" + "".join(unit * 150_000 for unit in units)
    start_time = time.process_time()
    assert [node.text for node in parse_page(source) if node.text] == [PROSE]
    assert time.process_time() - start_time < 30


def test_handles_edge_case_pages_and_empty_input(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "<script>never closed": "",
        f"<nav><button><div>Open</div> menu</nav><article>{ARTICLE_HTML}": ARTICLE_TEXT,
        f"</div></p><![odd[x]]><article>{ARTICLE_HTML}": ARTICLE_TEXT,
        f"<article><p>{PROSE}&#{'9' * 5000};&#065;</article>": f"{PROSE}�A",
        f"<article>{ARTICLE_HTML * 3000}</article>": "\n".join([ARTICLE_TEXT] * 3000),
        f"{'<div>' * 3000}<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    }
    assert extract_texts(spark, [*cases] * 2, model) == [*cases.values()] * 2
    assert extract_texts(spark, [], model) == []
