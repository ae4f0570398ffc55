"""Tests for article extraction and per-host path consensus. All pages here are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from covercast.llm.html_extraction import find_consensus_paths, extract_main_text
from covercast.llm.page_layout import PageLayout
from tests.llm.samples import row_multiset, pages, prose

FIRST, SECOND = (" ".join(prose(seed, 60).split()) for seed in ("first", "second"))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
USER_COMMENTS = prose("chatter", 400)


def extract_article_text(html):
    layout = PageLayout(html)
    return layout.text_at(layout.best_paths()[0])


@pytest.mark.parametrize(
    "html",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><footer>c</footer>",
        f'<div id="top">{LINKS}</div><div class="x1">{BODY}</div><div class="x2">All rights</div>',
        f'<article>{BODY}<section id="comments"><article>{USER_COMMENTS}</article></section></article>',
        f'<div class="cookie-notice"><div>{USER_COMMENTS}</div></div><div class="post">{BODY}</div>',
        f'<article><div class="ad-slot">Buy</div>{BODY}{LINKS}<form>Name<input></form></article>',
        f'<form><div class="has-sidebar"><div>{BODY}</div><aside>{USER_COMMENTS}</aside></div></form>',
        f'<div class="sidebar-layout"><article>{BODY}</article><p class=ad>Buy</div>',
        f'<article class="post comments-open">{BODY}</article><div>All rights reserved</div>',
        f'<article>{BODY}<p itemprop="comment">{USER_COMMENTS}<ol class="kommentare"><li>No</article>',
        f"<div><p>{'<a href=/>A section of the site</a>' * 400}</p><article>{BODY}</article></div>",
        f"<div><div>{LINKS}</div></div><div><div>{BODY}</div></div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather</table>",
        f"<article><header><h1>Title</h1></header><div><p>{FIRST}</div><div>{SECOND}</div>",
        f'<article>{BODY}<p hidden>No<p style="display: none">No<p><span class=share>No</article>',
        f'<title>No</title><script>x = "</p><p>"</script><!-- <p>No --><style>p{{}}</style>{BODY}',
        f'<ARTICLE data-x="a > b"><H1>Ti<b>tle</H1><p><i>{FIRST}<br><p>{SECOND}</b></span><!-- cut',
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_article_text(html) == ARTICLE


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="sticky-header"><main><article>{BODY}</article></main></div>',
        f'<div class="content-sidebar-wrap"><div class="txt">{BODY}</div><p class=sidebar>No</div>',
        f'<div class="modal"><div class="txt"><p>Title<p>{FIRST}<p>{SECOND}</div></div>',
        f'<div class="post"><header><h1>Title</h1><p>{FIRST}</header><p>{SECOND}</div>',
        f'<div class="x"><header><h1>Title</h1></header><p>{FIRST}<p>{SECOND}</div>',
        f'<div class="x"><header><h1>Site</h1></header>{BODY}</div>',
        f'<article><h1>Title</h1><p>{FIRST}<section id="social-impact"><p>{SECOND}</section>',
        f'<article>{BODY}<div class="social-follow">See <a href=/>our feed</a></div></article>',
        f'<article>{BODY}<div class="related-posts"><p>{USER_COMMENTS}</div></article>',
    ],
)
def test_boilerplate_name_heuristics_preserve_article(html):
    assert extract_article_text(html) == ARTICLE


@pytest.mark.parametrize(
    "html, line",
    [
        (
            '<p>Closed at <span class="share-price">42</span> today',
            "Closed at 42 today",
        ),
        (
            '<p>See <a class="comments" href=#>the replies</a> below',
            "See the replies below",
        ),
        ('<pre><span class="hljs-comment"># adds one</span></pre>', "# adds one"),
    ],
)
def test_preserves_inline_text_in_prose_and_code(html, line):
    assert (
        extract_article_text(f"<article>{BODY}{html}</article>") == f"{ARTICLE}\n{line}"
    )


def test_empty_article_does_not_fall_back_to_comments():
    assert (
        extract_article_text(
            f"<article><p></article><div class=comments><div>{USER_COMMENTS}</div></div>"
        )
        == ""
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<p> a &amp;lt; b\n\t&lt;p&gt; caf&eacute;&nbsp;&#x1F35C; <a href=x>1 < 2</a> <p> <p>end"
    assert extract_article_text(html) == "a &lt; b <p> café 🍜 1 < 2\nend"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article_text(
            f"<nav>{LINKS}</nav><div class=ad>Buy</div><footer>{USER_COMMENTS}</footer>"
        )
        == ""
    )


TAGS = "<div> </div> <p> </p> <a href=x> </a> <li> <td> <nav> </nav> <form> </body> <h1> <ul> </ul>"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS.split(), "<", '="', "<!--", "<script>", "&#0;", " word "]
        )
    )
)
def test_handles_malformed_markup(parts):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text("".join(parts)).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<a ", "<svg ", "<!--", "<p a='", "&#9"]
)
def test_long_adversarial_pages_parse_in_linear_time(unit):
    assert extract_article_text(
        f"<article>{BODY}</article>" + unit * 30_000 + "9" * 5000 * (unit == "&#9")
    )


def test_deeply_nested_menus_parse_in_linear_time():
    menu = "<div>" + "<a href=/>Section</a>" * 3
    assert extract_article_text(f"<article>{BODY}{menu * 30_000}") == ARTICLE


def make_shop_page(page_id, num_comment_words):
    """Build a page where only the DOM path distinguishes the article from user comments."""
    return (
        f'<div class="frame"><div class="left item-{page_id}"><p>{page_id} {FIRST}</p></div></div>'
        f'<div class="frame"><div class="right"><p>{prose(page_id, num_comment_words)}</p></div></div>'
    )


def test_host_consensus_selects_article_over_longer_comments(spark):
    rows = [
        (n, f"https://Shop.example/{n}", make_shop_page(n, 900 if n < 3 else 5))
        for n in range(10)
    ]
    rows += [
        (n, "http://shop.example:80/", f"<article>{BODY}</article>") for n in (10, 11)
    ]
    rows += [(12, "http://shop.example/odd", "<section>Alone</section>")]
    rows += [(13, "http://other.example/", make_shop_page(13, 900))]
    pages_df = pages(spark, rows)
    extracted_rows = extract_main_text(pages_df).collect()
    actual = {row.page_id: (row.text, row.by_consensus) for row in extracted_rows}

    assert sorted(find_consensus_paths(pages_df).collect()) == [
        ("shop.example", "body > article", False, 2),
        ("shop.example", "body > div.frame > div.left", False, 7),
    ]
    assert FIRST not in extract_article_text(make_shop_page(0, 900))
    assert actual == {
        **{n: (f"{n} {FIRST}", True) for n in range(10)},
        **dict.fromkeys((10, 11), (ARTICLE, True)),
        12: ("Alone", False),
        13: (extract_article_text(make_shop_page(13, 900)), False),
    }


def test_distinguishes_siblings_by_numeric_class_suffix_or_id(spark):
    templates = {
        "a.example": '<div class="col-8">{}</div><div class="col-4">{}</div>',
        "b.example": '<div id="one">{}</div><div id="two">{}</div>',
    }
    rows = [
        (
            n,
            f"http://{host}/{n}",
            template.format(FIRST, prose(n, 200 if n == 0 else 20)),
        )
        for host, template in templates.items()
        for n in range(4)
    ]
    assert row_multiset(extract_main_text(pages(spark, rows)), "text") == {(FIRST,): 8}


def test_keeps_short_last_paragraph_and_removes_repeated_boilerplate(spark):
    templates = {
        "a.example": (
            '<div class="text">{}</div><div class="text">The end.</div>',
            "\nThe end.",
        ),
        "b.example": ("<div>{}</div><div>All rights reserved</div>", ""),
        "c.example": (
            '<article><p>{}<p class="share-appeal">Tell your friends.</article>',
            "",
        ),
    }
    cases = [
        (
            n,
            f"http://{host}/{n}",
            template.format(f"{n} {FIRST}"),
            f"{n} {FIRST}{suffix}",
        )
        for host, (template, suffix) in templates.items()
        for n in range(10)
    ]
    for n in range(10):
        unique_html, duplicate_html = (
            f"<div>{FIRST}</div><div>Part {part}</div>" for part in (n, "one")
        )
        cases += [(n, f"http://d.example/{n}", unique_html, f"{FIRST}\nPart {n}")]
        cases += [(n, f"http://e.example/{n}", duplicate_html, f"{FIRST}\nPart one")]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert row_multiset(result_df, "url", "text") == Counter(
        (url, text) for _, url, _, text in cases
    )


def reference_path_votes(rows):
    """Yield each page's text, path and consensus flag, using a pure Python version of the vote."""
    layouts = [(url.split("/")[2], PageLayout(html)) for _, url, html in rows]
    page_counts = Counter()
    votes = Counter()
    detailed_paths = set()
    for host, layout in layouts:
        page_counts.update(
            {(host, path) for node in layout.containers for path in node.paths}
        )
        votes.update({(host, path) for path in layout.best_paths()})
        detailed_paths.update(
            (host, node.paths[0])
            for node in layout.containers
            if len({*node.paths}) > 1
        )
    for host, layout in layouts:
        page_paths = {(host, path) for node in layout.containers for path in node.paths}
        consensus_paths = [
            key
            for key in page_paths
            if votes[key] >= 2 and 2 * votes[key] > page_counts[key]
        ]
        ranked = sorted(
            (key in detailed_paths, votes[key], key[1]) for key in consensus_paths
        )
        path = ranked[-1][2] if consensus_paths else layout.best_paths()[0]
        yield layout.text_at(path), path, bool(consensus_paths)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_consensus_matches_python_reference_including_rare_templates(
    spark, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(1)

    def make_page(page_id, host, template):
        sizes = (30, 60) if rng.random() < 0.25 else (30, 5)
        class_names = (f"{template} item-{rng.randrange(40)}", f"beside-{template}")
        render_block = '<div class="frame"><div class="{}">{}</div></div>'.format
        html = "".join(
            render_block(name, prose(page_id, size))
            for name, size in zip(class_names, sizes)
        )
        return page_id, f"http://{host}/{page_id}", html

    page_specs = (
        [("big", "usual")] * 300
        + [("big", "rare")] * 7
        + [("big", "once"), ("one", "usual")]
    )
    page_specs += [
        (rng.choice("abc"), rng.choice(["usual", "rare", "odd"])) for _ in range(40)
    ]
    rows = [make_page(page_id, *spec) for page_id, spec in enumerate(page_specs)]
    actual = [
        row[2:]
        for row in extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    ]

    assert actual == list(reference_path_votes(rows))
    assert all(
        "div.rare" in path and by_consensus for _, path, by_consensus in actual[300:307]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_host_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    rows = [
        (n, f"http://hot.example/{n}", f"<article>{BODY}</article>") for n in range(200)
    ]
    result_df = extract_main_text(pages(spark, rows)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = row_multiset(result_df, "text", "by_consensus", "task")

    assert {row[:2] for row in partition_counts} == {(ARTICLE, True)}
    assert partition_counts.total() == 200 and max(partition_counts.values()) < 100


def test_returns_one_result_per_edge_case_row(spark):
    cases = [
        (1, None, BODY, ARTICLE),
        (None, "not a url", BODY, ARTICLE),
        (2, "http://a.example/", None, ""),
        (3, "http://a.example/", "", ""),
        *[(4, "http://a.example/", "plain text", "plain text")] * 2,
        (
            5,
            "http://b.example/",
            f"<article>{BODY * 2000}",
            "\n".join([ARTICLE] * 2000),
        ),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert row_multiset(result_df, "page_id", "url", "text") == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []
