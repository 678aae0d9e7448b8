"""All pages here, including their notices, adverts and comments, are synthetic test data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.llm.html_lines import parse_page
from closebook.llm.main_text import (
    extract_article_lines,
    content_threshold,
    extract_main_text,
    gaussian_smooth,
)
from tests.llm.corpus import generate_text
from tests.support import collect_multiset, make_df

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><div role=dialog>{notice}</div>
        <main><article><header><h1>{title}</h1></header>{opening}<aside>{advert}</aside>{rest}
        <footer>{legal}</footer></article><section id=comments>{comments}</section></main>
        <form><label>{notice}</label><input><button>Send</button></form><footer>{legal}</footer>""",
    "named": """<div class="page has-sidebar"><div id=topNav>{menu}</div>
        <div class=cookie-bar><p>{notice}</div><div class=story><h1>{title}</h1>{opening}
        <div class="ad_slot">{advert}</div>{rest}</div><div class=sidebar><p>{advert}</p></div>
        <div class=comment-list>{comments}</div><div id=footer>{legal}</div></div>""",
    "unnamed": """<div class=x1>{menu}</div><div class=x2>{notice}</div><div class=x3>
        <div class=x4><h1>{title}</h1>{opening}<div class=x5><h3>More</h3>{menu}</div>{rest}</div>
        <div class=x6>{menu}<p>{advert}</p></div></div><div class=x7>{comments}</div>
        <div class=x8>{legal}</div>""",
    "table": """<form><table><tr><td colspan=2>{site}<tr><td>{menu}<td><h1>{title}</h1>
        {opening}{rest}<td>{advert}<tr><td>{legal}</table></form>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1><div class=part>{opening}</div>
        <div class=part>{rest}</div></div><div>{legal}</div>""",
    "bare": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{opening}{rest}</div>
        <div>{remarks}</div><div><p>{legal}</p></div>""",
    "headed": """{menu}<div><h2>{title}</h2>{opening}{rest}<h3>9 Comments</h3>{remarks}</div>""",
    "flat": """{menu}<div>{advert}</div><h1>{title}</h1>{opening}{rest}<div>{legal}</div>""",
    "misnamed": """<nav>{menu}</nav><div class="content sidebar-right">
        <article class="post comments-open"><h1>{title}</h1>{opening}{rest}</article></div>
        <div id=comments>{remarks}{remarks}{comments}</div><footer>{legal}</footer>""",
    "custom": """<site-header>{site}{menu}</site-header><sidebar-layout><article><h1>{title}</h1>
        {opening}<ins class=adsbygoogle>{advert}</ins><span class=sponsored>{advert}</span>{rest}
        <cookie-notice>{notice}</cookie-notice></article></sidebar-layout>
        <site-footer>{legal}</site-footer>""",
    "nested": """<nav>{menu}</nav><article><h1>{title}</h1>{opening}{rest}<section>
        <article>{remarks}</article><article><p>{advert}</p></article></section></article>""",
    "microdata": """<div>{menu}</div><article><h1>{title}</h1>{opening}
        <div aria-label=Advertisement>{advert}</div>{rest}<div itemprop=comment>{remarks}</div>
        </article><div>{legal}</div>""",
    "teasers": """<nav>{menu}</nav><div class=story><h1>{title}</h1>{opening}{rest}</div><div>
        <article><h3><a href=x>{site}</a></h3><p>{advert}</p></article>
        <article><h3><a href=y>{site}</a></h3><p>{notice}</p></article></div>""",
}


def extract_article_text(html):
    return " ".join(extract_article_lines(parse_page(html)))


def generate_page(layout, seed):
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    length_ranges = [
        (60, 120),
        *rng.choices([(1, 4), (20, 50), (60, 200)], k=rng.randint(2, 9)),
    ]
    title, *paragraphs = [
        random_text(3, 8),
        *(
            random_text(*bounds)
            for bounds in rng.sample(length_ranges, len(length_ranges))
        ),
    ]
    body = LAYOUTS[layout].format(
        title=title,
        opening=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]) + "</p>",
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{random_text(1, 3)}</a>' for n in range(6))}</ul>",
        comments="".join(
            f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 60)}</p></div>"
            for _ in range(5)
        ),
        remarks="".join(f"<p>{random_text(20, 90)}</p>" for _ in range(5)),
        **{name: random_text(4, 10) for name in ("site", "notice", "advert", "legal")},
    )
    head = "<head><title>T</title><style>p{}</style><script>x = '<p>no</p>'</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}", " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    pages = [generate_page(layout, seed) for seed in range(200)]
    assert (
        np.mean([extract_article_text(html) == article for html, article in pages])
        >= 0.99
    )


@given(
    st.lists(st.floats(0, 1e4), min_size=1, max_size=30), st.sampled_from([0.5, 1, 2.5])
)
def test_smoothing_and_threshold_match_reference(values, sigma):
    def gaussian_weighted_mean(centre):
        window = [
            i for i in range(len(values)) if abs(i - centre) <= math.ceil(3 * sigma)
        ]
        weights = [math.exp(-((i - centre) ** 2) / (2 * sigma**2)) for i in window]
        return np.average([values[i] for i in window], weights=weights)

    def squared_error(threshold):
        content_values = [value for value in values if value >= threshold]
        return sum(
            (v - np.mean(content_values)) ** 2 if v >= threshold else v**2
            for v in values
        )

    smoothed = gaussian_smooth(np.array(values), sigma)
    assert smoothed == pytest.approx(
        [gaussian_weighted_mean(i) for i in range(len(values))]
    )
    assert (
        squared_error(content_threshold(np.array(values)))
        <= min(map(squared_error, values)) + 1e-3
    )


def test_parser_counts_tags_and_link_chars_per_line():
    page = parse_page(
        "<div><p>One <a href=x>two</a></p><hr><ul><li>three<li>four<br>five</ul>"
    )

    assert [(*line[:3], line.block.tag) for line in page.lines] == [
        ("One two", 3, 4, "p"),
        ("three", 0, 4, "li"),
        ("four", 0, 1, "li"),
        ("five", 0, 1, "li"),
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F3D7;&eacute; \n\t c</p>", "a &lt; b 🏗é c"),
        (
            "<article>un<b>bro</b>ken<br>next<!-- not this --><p>last",
            "unbroken next last",
        ),
        (
            "<article><p>See <a href=x>a link's long title</a>",
            "See a link's long title",
        ),
        (
            "<article><p>a<table><tr><td>1<td><a href=x>2</a></table><ol><li>b</ol>",
            "a 1 2 b",
        ),
        (
            "<p>shown<span hidden>no</span><i style='DISPLAY: none'>no</i> too",
            "shown too",
        ),
        ("<a name=top><p>an anchor is no link", "an anchor is no link"),
        (
            "<div class='page no-ads'><div class=post-header>Title</div><p>text",
            "Title text",
        ),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("<nav><a href=x>Home</a></nav><footer>All rights reserved</footer>", ""),
        ("<ul><li><a href=x>only</a><li><a href=y>links</a></ul>", ""),
        ("<p>before<script>never closed", "before"),
        ("<![odd[ x ]]></div></p><p>still &#" + "9" * 5000 + "; read", "still � read"),
        ("<div class=a><p>one</p></div><div class=b><p>two</p></div>", "one"),
        (
            "<article><p>a <span class=ad>buy</span> b<span class=ad>unclosed<p>c",
            "a b c",
        ),
        ("<article><pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        (
            "<article><p>a<word-mark>b</word-mark><div aria-label='How ads work'>c",
            "ab c",
        ),
        (
            "<article><nav><p>menu</nav><article><h2>inner</h2><p>text</article>",
            "inner text",
        ),
        (
            "<div class=masthead><h1>Site</h1><p>motto</div><footer>all rights are reserved",
            "",
        ),
    ],
)
def test_extracts_expected_text_from_html_snippets(html, text):
    assert extract_article_text(html) == text


@settings(max_examples=500, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <td> <tr> <li> <a> </a> <h1> <nav> </nav> <article> </article>
            <svg> </svg> <br> <form> <section> <![ <!-- --> < > & &# word long-word \0
            <ad-slot> </ad-slot> <span/class=ad> <span> </span>""".split()
        )
    )
)
def test_malformed_html_yields_subsequence_of_page_lines(fragments):
    page = parse_page("".join(fragments))
    lines = iter(line.text for line in page.lines)
    assert all(text in lines for text in extract_article_lines(page))


def test_extracts_text_from_edge_case_rows(spark):
    html, article = generate_page("semantic", 1)
    paragraphs = [generate_text(seed, 50) + " &" for seed in range(10_000)]
    deeply_nested_html = "<div><b>" * 20_000 + "<p>".join(paragraphs).replace(
        "&", "&amp;"
    )
    rows = [
        (1, "u", html),
        (1, "u", html),
        (None, None, html),
        (2, "v", None),
        (3, "", ""),
    ]
    pages = make_df(
        spark,
        [*rows, (4, "w", deeply_nested_html)],
        "page_id long, url string, html string",
    )
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("text", "extracted", "n_lines", "a.b")}
    )

    actual = collect_multiset(
        extract_main_text(pages.repartition(3)), "page_id", "url", "text"
    )

    expected = [(page_id, url, article if html else "") for page_id, url, html in rows]
    assert actual == Counter([*expected, (4, "w", " ".join(paragraphs))])
    assert extract_main_text(pages.limit(0)).isEmpty()
