"""Tests for URL filtering. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from rostermend.llm.queries import URL_LIST
from rostermend.llm.url_filters import (
    apply_list_rules,
    apply_mined_rules,
    classify_urls,
    mine_rules,
)
from tests.llm import corpus
from tests.llm.corpus import collect_records
from tests.support import to_multiset, create_df, get_physical_plan

LABELLED_URLS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed, count):
    """Yield (url, verdict) pairs with 3% label noise.

    Casino URLs are blocked. "free" and "download" are blocked only in combination.
    """
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["casino", "free", "news", "wiki"])
        page = rng.choice(["download", "about", "help"])
        should_block = site == "casino" or (site, page) == ("free", "download")
        is_mislabelled = rng.random() < 0.03
        url = f"https://{site}.example/{page}/{rng.randrange(10**6)}"
        yield url, "block" if should_block != is_mislabelled else "allow"


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        *generate_labelled_urls(1, 1500),
        (None, "block"),
        ("https://casino.example/", None),
    ]
    return mine_rules(create_df(spark, LABELLED_URLS_SCHEMA, rows))


def compute_expected_rules(baskets, min_support=10, min_confidence=0.9):
    antecedent_counts = Counter()
    rule_counts = Counter()
    for tokens, verdict in baskets:
        for size in range(1, len(tokens) + 1):
            for antecedent in combinations(sorted(tokens), size):
                antecedent_counts[antecedent] += 1
                rule_counts[antecedent, verdict] += 1
    confidences = {
        rule: n / antecedent_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_support
    }
    for (antecedent, verdict), confidence in confidences.items():
        subsets = combinations(antecedent, len(antecedent) - 1)
        if confidence >= min_confidence and all(
            confidences.get((s, verdict), 0) < confidence for s in subsets
        ):
            yield antecedent, verdict, confidence


def listed(rules_df):
    return [
        (tuple(sorted(row.tokens)), row.verdict, row.confidence)
        for row in rules_df.collect()
    ]


def test_mined_rules_match_brute_force_reference(rules):
    baskets = []
    for url, verdict in generate_labelled_urls(1, 1500):
        site, page = re.match(r"https://(\w+)\.example/(\w+)", url).groups()
        baskets.append(([f"host:{site}", "host:example", f"path:{page}"], verdict))
    actual = listed(rules)
    assert to_multiset(actual) == to_multiset(compute_expected_rules(baskets))
    assert (("host:free", "path:download"), "block") in {rule[:2] for rule in actual}


def test_mining_counts_all_frequent_tokens_in_wide_baskets(spark):
    rng = random.Random(3)
    paths = [rng.sample("abcde", rng.randint(1, 3)) for _ in range(500)]
    paths += [list("abcd"), list("abcf"), list("abcdfghijklm")] * 15
    block_flags = [
        {"a", "b", "c"} <= set(path) or {"d", "e"} <= set(path) for path in paths
    ]
    labels = ["block" if should_block else "allow" for should_block in block_flags]
    urls_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        zip(("file:///" + "/".join(path) for path in paths), labels),
    )
    baskets = zip(([f"path:{word}" for word in path] for path in paths), labels)
    actual = listed(mine_rules(urls_df, min_confidence=0.4, widest_basket=3))
    assert to_multiset(actual) == to_multiset(
        compute_expected_rules(baskets, min_confidence=0.4)
    )
    assert (("path:a", "path:b", "path:c"), "block", 1.0) in actual
    assert (("path:d", "path:e"), "block", 1.0) in actual


def test_mined_rules_meet_accuracy_target_on_held_out_urls(spark, rules):
    classified_df = apply_mined_rules(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(2, 600)), rules
    )
    assert classified_df.filter("mined_verdict = verdict").count() > 0.94 * 600
    assert "Python" not in get_physical_plan(classified_df)


def test_list_rules_use_longest_match_on_whole_host_labels(spark):
    cases = [
        (
            "HTTP://M.Example.NET/en/A?/de/#y",
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("a://Ä.org/fr/\nb://net/", "Ä.org", "/fr/\nb://net/", "org/fr/", "allow"),
        ("http://planet/", "planet", "/", None, None),
        ("example.net/de/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = create_df(spark, "url string", [case[:1] for case in cases])
    assert to_multiset(apply_list_rules(urls_df, URL_LIST)) == to_multiset(cases)


def test_handles_edge_case_rows(spark, rules):
    cases = [
        (None, "allow"),
        ("", "allow"),
        ("http://CASINO.example/", "block"),
        ("http://CASINO.example/", "block"),
        ("http://casino.example.org/fr/", "allow"),
        ("http://wiki.example.net/", "block"),
        (
            "http://free.example/" + "/".join(map(str, range(20_000))) + "/download",
            "block",
        ),
    ]
    pages_df = create_df(spark, "url string", [case[:1] for case in cases])
    pages_df = corpus.with_conflicting_columns(
        pages_df, "Verdict", "host", "confidence", "tokens"
    )
    records = collect_records(classify_urls(pages_df, URL_LIST, rules))
    corpus.assert_columns_preserved(records)
    assert to_multiset((r["url"], r["verdict"]) for r in records) == to_multiset(cases)


def test_long_frequent_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam.example/" + "/".join(f"t{n}" for n in range(60))
    actual = mine_rules(
        create_df(spark, LABELLED_URLS_SCHEMA, [(url, "block")] * 50)
    ).collect()
    assert [(len(rule.tokens), rule.verdict) for rule in actual] == [(1, "block")] * 62


def test_long_frequent_url_with_mixed_labels_yields_one_rule_per_token(spark):
    url = "http://spam.example/" + "/".join(f"t{n}" for n in range(60))
    urls_df = create_df(
        spark, LABELLED_URLS_SCHEMA, [(url, "block")] * 48 + [(url, "allow")] * 2
    )
    actual = [(len(tokens), *rest) for tokens, *rest in listed(mine_rules(urls_df))]
    assert actual == [(1, "block", 0.96)] * 62
