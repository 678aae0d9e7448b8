"""Tests for URL rule mining and classification. All hosts are fictitious."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from closebook.llm.queries import SITE_RULES
from closebook.llm.url_mining import MiningConfig
from closebook.llm.url_rules import classify_urls, mine_url_rules
from tests.llm.corpus import CONFLICTING_COLUMNS, WORDS
from tests.support import collect_multiset, make_df, collect_tuples

SITE_RULE_CASES = {
    "http://A.Example.NET/en/X?q=/#z": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
    "://net/": ("net", "/", "net/", "block"),
    "x://example.com/de/a://b\nc#d": (
        "example.com",
        "/de/a://b\nc",
        "example.com/de/",
        "block",
    ),
    "http://Éa.org/fr/": ("Éa.org", "/fr/", "org/fr/", "allow"),
    "example.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return make_df(spark, list(rows), "page_id long, url string")


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "url string, unwanted boolean")


def brute_force_rules(examples):
    totals, support = Counter(), Counter()
    for _, unwanted, tokens in examples:
        sizes = range(1, len(tokens) + 1)
        itemsets = [
            frozenset(subset) for size in sizes for subset in combinations(tokens, size)
        ]
        totals.update(itemsets)
        support.update(itemsets * unwanted)
    candidates = [
        rule
        for rule in support
        if support[rule] >= 10 and support[rule] / totals[rule] >= 0.85
    ]
    return {
        rule: [support[rule], support[rule] / totals[rule]]
        for rule in candidates
        if not any(other < rule for other in candidates)
    }


def expand_rules_by_token(mined):
    """Expand each rule into the Cartesian product of its token equivalence classes."""
    classes = collect_tuples(mined.classes)
    return {
        frozenset(itemset): metrics
        for representatives, *metrics in collect_tuples(
            mined.rules, "tokens", "support", "confidence"
        )
        for itemset in product(
            *(
                [token for token, class_rep in classes if class_rep == rep]
                for rep in representatives
            )
        )
    }


def test_longest_matching_site_rule_applies_to_edge_case_urls(spark):
    rows = [*enumerate(SITE_RULE_CASES), *enumerate(SITE_RULE_CASES), (None, "://net/")]
    pages_df = make_pages_df(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    empty_rules = mine_url_rules(make_labelled_df(spark, []))

    classified = classify_urls(pages_df, SITE_RULES, empty_rules)

    assert collect_multiset(classified, *classified.columns[:5]) == Counter(
        (page_id, *SITE_RULE_CASES[url]) for page_id, url in rows
    )
    assert classify_urls(make_pages_df(spark, []), [], empty_rules).isEmpty()


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng, examples = random.Random(1), []
    for i in range(900):
        site, section, page = (rng.choice(WORDS[:size]) for size in (6, 5, 4))
        unwanted = (
            site == "ta" or (section, page) == ("ne", "ri") or rng.random() < 0.05
        )
        tokens = {f"host:{site}", "host:example", f"path:{section}", f"query:{page}"}
        examples.append(
            (f"http://{site}.example/{section}/{i}?{page}", unwanted, tokens)
        )
    rows = [example[:2] for example in examples] * 2 + [
        (None, True),
        ("http://ri.example", None),
    ]

    mined = mine_url_rules(make_labelled_df(spark, rows))

    assert expand_rules_by_token(mined) == brute_force_rules(examples)
    unseen_urls = [
        "http://x/ne?RI=1",
        "http://x/ne",
        "http://x/ri?ne",
        "http://m.ta.org/",
    ]
    unseen_urls.append("http://ta.org/fr/")
    classified = classify_urls(
        make_pages_df(spark, enumerate(unseen_urls)), SITE_RULES, mined
    )
    assert collect_multiset(classified.where("verdict = 'block'"), "page_id") == {
        (0,): 1,
        (3,): 1,
    }


@pytest.mark.parametrize("basket_tokens", [1, 7, 20])
def test_mines_all_rules_from_long_urls_with_co_occurring_tokens(spark, basket_tokens):
    rng, examples = random.Random(2), []
    for i in range(300):
        path = rng.sample(WORDS[:11], rng.randint(5, 9)) + ["free", "prize"] * (i % 2)
        unwanted = {"ta", "ver", "prize"} <= set(path) or rng.random() < 0.2
        tokens = {"host:x", *(f"path:{word}" for word in path)}
        examples.append((f"http://x/{'/'.join(path)}/{i}", unwanted, tokens))
    labelled_df = make_labelled_df(spark, [example[:2] for example in examples])

    mined = mine_url_rules(labelled_df, MiningConfig(basket_tokens=basket_tokens))

    assert expand_rules_by_token(mined) == brute_force_rules(examples)
    assert max(map(len, expand_rules_by_token(mined))) > 4
    unseen_urls = [
        "http://y/ta/ver/free",
        "http://y/ta/ver/prize",
        "http://y/free/prize",
    ]
    classified = classify_urls(make_pages_df(spark, enumerate(unseen_urls)), [], mined)
    assert collect_multiset(classified.where("verdict = 'block'"), "page_id") == {
        (0,): 1,
        (1,): 1,
    }


def test_frequent_long_url_is_mined_and_matched_without_truncation(spark):
    long_path = "/".join(WORDS)
    rows = [
        (f"http://x/{long_path}/{'spam' * (n % 2)}{n}", n % 2 == 1) for n in range(40)
    ]

    mined = mine_url_rules(make_labelled_df(spark, rows), MiningConfig(min_urls=5))

    assert collect_tuples(mined.rules, "tokens", "support") == [(["path:spam"], 20)]
    classified = classify_urls(
        make_pages_df(spark, [(1, f"http://y/{long_path * 20}/spam")]), [], mined
    )
    assert collect_tuples(classified, "verdict", "mined_rule") == [
        ("block", "path:spam")
    ]


def test_mines_four_token_pattern_and_ip_address_host(spark):
    paths = [
        "/".join(segments)
        for n in (3, 4)
        for segments in combinations(["a", "b", "c", "77"], n)
    ]
    rows = [
        (f"http://x/{path}?{n}", len(path) == 8)
        for n, path in enumerate(paths * 12, 1000)
    ]
    rows += [(f"http://203.0.113.{7 + n % 2}/{n}", n % 2 == 0) for n in range(24)]

    mined = mine_url_rules(make_labelled_df(spark, rows))

    pattern = frozenset({"path:a", "path:b", "path:c", "path:77"})
    assert expand_rules_by_token(mined) == {
        pattern: [12, 1],
        frozenset({"host:203.0.113.7"}): [12, 1],
    }


def test_pattern_of_three_long_paths_yields_single_rule(spark):
    paths = ["/".join(WORDS[start : start + 40]) for start in (0, 40, 80)]
    urls = ["/".join(parts) for parts in product(*(("", path) for path in paths))]
    rows = [(f"http://x/{url}?{n}", url == urls[-1]) for n, url in enumerate(urls * 20)]

    mined = mine_url_rules(make_labelled_df(spark, rows))

    assert collect_tuples(mined.rules, F.size("tokens"), "support") == [(3, 20)]
    assert mined.classes.count() == 120


def test_template_of_many_benign_tokens_yields_only_minimal_rules(spark):
    template_rows = [(f"http://x/{'/'.join(WORDS[:40])}?{n}", True) for n in range(20)]
    benign_rows = [
        (f"http://x/{word}?{n}", False) for n, word in enumerate(WORDS[:40] * 9, 20)
    ]

    mined = mine_url_rules(make_labelled_df(spark, template_rows + benign_rows))

    assert collect_multiset(mined.rules, F.size("tokens")) == {(2,): 40 * 39 // 2}
