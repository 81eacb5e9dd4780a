"""Tests that main-text extraction returns exactly the article each page was built from. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import col, count_if

from flagfall.llm import queries
from flagfall.llm.extraction import FIXED, OPTIONAL, infer_templates, extract_text
from flagfall.llm.markup import Page
from flagfall.llm.slots import Layout, Template
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Daily Site</h1><p>{tagline}</p></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<footer>Filed under {tagline}</footer></article>
        <section id="comments">{comments}</section></main><aside>{teasers}</aside><footer>© Site</footer>""",
    "named": """<div class="cookie-notice">We use cookies.</div><div id="mainMenu">{menu}</div>
        <div class="wrap has-sidebar"><div class="post post-{number}"><h1>{title}</h1>{body}
        <div class="ad-slot">{tagline}</div></div><div class="sidebar">{teasers}</div></div>
        <div class="comments">{comments}</div><form><p>Write to us</p><input></form>""",
    "nameless": """<div>{menu}</div><div>Welcome to our site, where every word counts.</div>
        <div><div><h1>{title}</h1>{body}<p>Tell your friends about us.</p></div><div>{teasers}</div></div>
        <div><h3>Readers say</h3>{comments}</div><div>All rights reserved. {tagline}</div>""",
    "table": """<table><tr><td colspan=2>The Table Times<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td>{teasers}<tr><td>{comments}<tr><td>Printed on {tagline}</table>""",
    "headline_apart": """<form id="page"><div class="x1">{menu}</div><div class="x2"><h1>{title}</h1>
        <div class="x3">{body}</div></div><div class="x4">{comments}</div></form>""",
    "nested_comments": """<article><h1>{title}</h1><div class="k1">{body}</div><div class="k2">Share this story</div>
        <div class="k3"><h3>Readers say</h3>{comments}</div></article>""",
}


def build_page(layout, seed, paragraphs=None):
    """Return a page's HTML and expected article text. Every fifth article is much shorter than one of its comments."""
    title = generate_text(seed, 4)
    lengths = [8] if seed % 5 == 0 else [60] * (2 + seed % 4)
    paragraphs = paragraphs or [
        generate_text(100 * seed + i, n_words) for i, n_words in enumerate(lengths)
    ]
    comments = (
        f"<div><b>reader{n}</b><p>{generate_text(seed + n + 7000, 30)}</p></div>"
        for n in range(1 + seed % 3)
    )
    content = LAYOUTS[layout].format(
        number=seed,
        title=title,
        body="".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs),
        tagline=generate_text(seed + 5000, 9),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{generate_text(n + seed, 2)}</a>" for n in range(4)
        )
        + "</ul>",
        teasers="".join(
            f"<p>{generate_text(seed + n + 9000, 12)}</p>" for n in range(2)
        ),
        comments="".join(comments),
    )
    page = f"<!DOCTYPE html><html><head><title>{title}</title><script>x='</p>'</script></head><body>{content}"
    return page, "\n".join(" ".join(block.split()) for block in [title, *paragraphs])


def extract_without_template(page):
    return [block.text for block in Layout(Page(page)).main_blocks(Template())]


def wrap_in_theme(theme_id, sample):
    """Wrap the page body in a theme-specific element so that all of its markup gets different tokens."""
    page, article = sample
    return page.replace("<body>", f"<body><div class='skin-{'x' * theme_id}'>"), article


def find_single_host_mismatches(spark, samples):
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://large.test/{n}", page) for n, (page, _) in enumerate(samples)],
    )
    texts = dict(
        collect_sorted_tuples(extract_text(pages.repartition(3)), "page_id", "text")
    )
    return [n for n, (_, article) in enumerate(samples) if texts[n] != article]


@pytest.fixture(scope="module")
def extracted(spark):
    samples = {
        (layout, page_id): build_page(layout, page_id)
        for layout in LAYOUTS
        for page_id in range(1, 21)
    }
    rows = [
        (page_id, f"http://{layout}.test/{page_id}", page)
        for (layout, page_id), (page, _) in samples.items()
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows).repartition(3),
        "host",
        "text",
        "fixed",
        "slots",
        "page",
    )
    texts = dict(collect_sorted_tuples(extract_text(pages), "url", "text"))
    return {
        key: (texts["http://{}.test/{}".format(*key)], article)
        for key, (_, article) in samples.items()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(extracted, layout):
    for page_id in range(1, 21):
        text, article = extracted[layout, page_id]
        assert text == article, page_id


def test_unlabeled_boilerplate_is_retained_without_template():
    page, article = build_page("nameless", 1)
    assert extract_without_template(page) == [
        *article.split("\n"),
        "Tell your friends about us.",
    ]


def test_infers_templates_for_layouts_on_two_percent_of_host_pages(spark):
    samples = [build_page("semantic", seed) for seed in range(480)]
    samples += [
        build_page(layout, seed)
        for layout in ("nameless", "nested_comments")
        for seed in range(10)
    ]
    assert find_single_host_mismatches(spark, samples) == []


def test_infers_templates_for_many_equally_common_layouts(spark):
    samples = [
        wrap_in_theme(seed // 6 + 1, build_page("nameless", seed))
        for seed in range(25 * 6)
    ]
    assert find_single_host_mismatches(spark, samples) == []


def test_extracts_articles_from_small_duplicate_groups_on_large_host(spark):
    samples = [
        build_page(layout, seed)
        for layout in ("nameless", "named")
        for seed in range(100)
    ]
    samples += [build_page("nameless", 201)] * 4
    samples += [wrap_in_theme(1, build_page("semantic", 202))] * 4
    page, article = build_page("named", 203)
    samples += [
        (
            page.replace("post post-", "post essay post-") + f"<p>Seen {n} times</p>",
            article,
        )
        for n in range(4)
    ]
    assert find_single_host_mismatches(spark, samples) == []


def test_precomputed_templates_apply_to_new_pages(spark):
    rows = [
        (page_id, "http://known.test/", build_page("nameless", page_id)[0])
        for page_id in range(7)
    ]
    texts = extract_text(
        make_df(spark, PAGE_SCHEMA, rows[6:]),
        infer_templates(make_df(spark, PAGE_SCHEMA, rows[:6])),
    )
    assert collect_sorted_tuples(texts, "text") == [(build_page("nameless", 6)[1],)]


def test_duplicates_and_shared_passages_are_not_treated_as_boilerplate(spark):
    passage = generate_text(1, 40)
    samples = [("copies", build_page("semantic", 1)) for _ in range(6)]
    samples += [
        (
            "some",
            build_page("semantic", n, [generate_text(n + 50), *[passage] * (n % 2)]),
        )
        for n in range(12)
    ]
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"http://{host}.test/", page)
            for n, (host, (page, _)) in enumerate(samples)
        ],
    )
    assert collect_sorted_tuples(extract_text(pages), "page_id", "text") == [
        (n, text) for n, (_, (_, text)) in enumerate(samples)
    ]


def test_markup_unique_to_duplicate_group_is_not_treated_as_boilerplate(spark):
    quotation = generate_text(99, 12)

    def build_page_with_quote(ending):
        page, article = build_page(
            "nameless", 1, [generate_text(97, 80), generate_text(98, 80), ending]
        )
        return (
            page.replace("<p>Tell", f"<blockquote>{quotation}</blockquote><p>Tell"),
            f"{article}\n{quotation}",
        )

    unique_pages = [build_page("nameless", i) for i in range(2, 14)]
    samples = [
        ("exact", page)
        for page in [*unique_pages, *[build_page_with_quote("The end.")] * 6]
    ]
    samples += [
        ("near", page)
        for page in [
            *unique_pages,
            *(build_page_with_quote(f"Edition {i}.") for i in range(6)),
        ]
    ]
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"http://{host}.test/", page)
            for n, (host, (page, _)) in enumerate(samples)
        ],
    )
    assert collect_sorted_tuples(extract_text(pages), "page_id", "text") == [
        (n, text) for n, (_, (_, text)) in enumerate(samples)
    ]


def test_token_class_with_inconsistent_order_is_excluded_from_template(spark):
    def build_html(seed, first, second):
        return f"<div><p>{first}</p><p>{second}</p><p>{generate_text(seed)}</p></div>"

    rows = [
        (n, "http://steady.test/", build_html(n, "North", "South")) for n in range(6)
    ]
    rows += [
        (
            n,
            "http://shuffled.test/",
            build_html(n, *["North", "South"][:: 1 if n % 2 else -1]),
        )
        for n in range(6)
    ]
    is_fixed = col("role").isin(FIXED, OPTIONAL)
    templates = (
        infer_templates(make_df(spark, PAGE_SCHEMA, rows))
        .groupBy("host")
        .agg(count_if(is_fixed))
    )
    assert collect_sorted_tuples(templates) == [
        ("shuffled.test", 0),
        ("steady.test", 2),
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("bare  text &amp; more&#33; &lt;p&gt; 1 < 2", ["bare text & more! <p> 1 < 2"]),
        (
            "<P TITLE='a>b'>in<B>li</B>ne<br>next<p>last<!-- <p>unclosed",
            ["inline", "next", "last"],
        ),
        (
            "<p>a<script>'<p>x'</script>b<style>p{}</style><span hidden>c<span>d</span>e</span>f",
            ["abf"],
        ),
        (
            "<p>stays</p></div></span><p style='display: none'>goes<p>too<a href='x",
            ["stays", "too"],
        ),
        ("<nav><p>menu</p></nav><footer>foot</footer>", []),
        (
            "<div><h1>Head</h1><p>lead</p><div><p>first part</p><p>second part</p></div><p>end</p></div><p>out",
            ["Head", "lead", "first part", "second part", "end"],
        ),
        (
            "<div class=part><p>one one<p>two two</div><div class=part><p>three</div><div class=part2><p>x<p>y</div>",
            ["one one", "two two", "three"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/n>News</a></div><p>text<p><a href=/s>source</a>",
            ["text", "source"],
        ),
        (
            "<aside><article><h1>Teaser</h1></article></aside><p>The story that matters",
            ["The story that matters"],
        ),
        (
            "<div><h1>Head</h1><p>brief news</div><div><p>a wordy remark<p>and one more</div>",
            ["Head", "brief news"],
        ),
        ("a&#" + "9" * 5000 + ";b&#xD800;c&nbsp;d", ["a\ufffdb\ufffdc d"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<p>word</p>" * 20_000, ["word"] * 20_000),
    ],
    ids=range(14),
)
def test_handles_malformed_and_edge_case_markup(page, blocks):
    assert extract_without_template(page) == blocks


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{head}<div>{first}</div>{advert}<div>{second}</div></main>",
        "<main><div>{head}{first}</div><div class=rest><div>{second}</div></div>{advert}</main>",
        "<div>{head}<div class=start>{first}</div>{advert}<div>{second}</div></div>",
        "<div><header>{head}</header><div>{first}</div><div>{second}</div></div>",
        "{head}<div>{first}</div>{advert}<div>{second}</div>",
    ],
)
@pytest.mark.parametrize("lengths", [(3, 60), (60, 3)])
def test_extracts_article_split_across_containers(layout, lengths):
    texts = [" ".join(generate_text(n_words, n_words).split()) for n_words in lengths]
    first, second = (f"<h2>Part {i}</h2><p>{text}</p>" for i, text in enumerate(texts))
    page = layout.format(
        head="<h1>Head</h1>",
        first=first,
        second=second,
        advert="<div class=ad><p>Buy<p>now</div>",
    )
    assert extract_without_template(f"{page}<div><p>Other<p>news</div>") == [
        "Head",
        "Part 0",
        texts[0],
        "Part 1",
        texts[1],
    ]


def test_template_excludes_unlabeled_comments_from_split_article(spark):
    def build_split_page(seed):
        texts = [
            " ".join(generate_text(10 * seed + i, 3 + 4 * i).split()) for i in range(7)
        ]
        page = """<main><h1>{}</h1><div><h2>{}</h2><p>{}</p></div><div><p>{}</p><p>{}</p></div><div>Pass it on</div>
            <div><h3>Readers say</h3><div><p>{}</p><p>{}</p></div></div></main>"""
        return page.format(*texts), "\n".join(texts[:5])

    assert (
        find_single_host_mismatches(
            spark, [build_split_page(seed) for seed in range(6)]
        )
        == []
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, None, "<p>a"),
        (2, "http://h/", "<p>b"),
        (2, "http://h/", "<p>b"),
    ]
    assert collect_sorted_tuples(
        extract_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    ) == [(None, ""), (1, "a"), *[(2, "b")] * 2]


def test_sample_page_texts_match_article_elements(spark, odd_corpus):
    pages = dict(
        collect_sorted_tuples(
            queries.read_table(spark, odd_corpus, "pages"), "page_id", "html"
        )
    )
    results = queries.page_texts(spark, odd_corpus).collect()
    assert len(results) == len(pages)
    for row in results:
        assert row.n_chars == len(row.text)
        if article := re.search(
            "<article>(.*)</article>", pages[row.page_id] or "", re.S
        ):
            blocks = (
                " ".join(html.unescape(part).split())
                for part in re.split("<[^>]*>", article[1])
            )
            assert row.text == "\n".join(filter(None, blocks))
