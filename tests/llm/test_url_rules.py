"""Tests for URL rule mining against a brute-force reference, and for classifying synthetic URLs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_rows,
    sort_by_repr,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, plan_of
from tillwatch.llm import url_rules
from tillwatch.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls() -> list[tuple[str, set[str], bool]]:
    rng, rows = random.Random(8), []
    for i in range(600):
        choices = ("casino free news shop", "en fr de", "keys sport help")
        host, folder, name = (rng.choice(options.split()) for options in choices)
        blocked = (
            host == "casino" or (host, name) == ("free", "keys") or rng.random() < 0.1
        )
        tokens = {f"host:{host}", "host:test", f"path:{folder}", f"path:{name}"}
        rows.append((f"https://{host}.test/{folder}/{name}/{i}", tokens, blocked))
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(url, blocked) for url, _, blocked in generate_labelled_urls()]
    return mine_block_rules(
        frame(
            spark, LABELLED_SCHEMA, rows + rows[:50] + [("https://news.test/", None)]
        ),
        min_count=10,
    )


def brute_force_rules(
    rows: list[tuple[str, set[str], bool]], min_count: int
) -> dict[frozenset[str], object]:
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in rows:
        subsets = [
            frozenset(subset)
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets if is_blocked else [])
    strong_rules = {
        rule
        for rule, count in blocked_counts.items()
        if count >= min_count and count / total_counts[rule] >= 0.9
    }
    minimal_rules = (
        rule for rule in strong_rules if not any(other < rule for other in strong_rules)
    )
    return {
        rule: pytest.approx(
            [
                blocked_counts[rule] / total_counts[rule],
                blocked_counts[rule] / len(rows),
            ]
        )
        for rule in minimal_rules
    }


def test_mined_rules_match_brute_force(rules):
    expected = brute_force_rules(generate_labelled_urls(), 10)
    assert set(expected) == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:keys"}),
    }
    assert {
        frozenset(tokens): metrics for tokens, *metrics in rules.collect()
    } == expected


def test_urls_exceeding_max_basket_are_not_truncated(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        segments = (
            rng.sample("abcdefg", rng.randint(1, 6))
            if i % 10
            else ["z", rng.choice("abc")]
        )
        blocked = (
            any(set(segments) >= set(pattern) for pattern in ("z", "ab", "cde"))
            and rng.random() < 0.97
        )
        rows.append(
            (
                f"http://1/{'/'.join(segments)}/{i}",
                {f"path:{segment}" for segment in segments},
                blocked,
            )
        )
    labelled_df = frame(
        spark, LABELLED_SCHEMA, [(url, blocked) for url, _, blocked in rows]
    )
    actual = mine_block_rules(labelled_df, min_count=30, max_basket=4).collect()
    expected = brute_force_rules(rows, 30)
    assert {len(rule) for rule in expected} >= {1, 2, 3} and len(actual) == len(
        expected
    )
    assert {frozenset(tokens): metrics for tokens, *metrics in actual} == expected


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, rules):
    site_rules = [
        SiteRule(BLOCK, "net"),
        SiteRule(ALLOW, "example.net", "/en/"),
        SiteRule(ALLOW, "org", "/fr/"),
    ]
    long_path = "/" + generate_text(20_000, 0).replace(" ", "/")
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            None,
            ALLOW,
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", None, BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", None, BLOCK),
        ("http://example.net?x://y/", "example.net", "", None, None, ALLOW),
        ("http://Énet/", "Énet", "/", None, None, ALLOW),
        (
            "http://casino.org/fr/",
            "casino.org",
            "/fr/",
            "org/fr/",
            "host:casino",
            ALLOW,
        ),
        ("http://big-CASINO.org/", "big-casino.org", "/", None, "host:casino", BLOCK),
        ("http://big-CASINO.org/", "big-casino.org", "/", None, "host:casino", BLOCK),
        (
            "http://free.com/a/keys.html",
            "free.com",
            "/a/keys.html",
            None,
            "host:free path:keys",
            BLOCK,
        ),
        ("http://keys.com/free/casino", "keys.com", "/free/casino", None, None, ALLOW),
        (f"ftp://x{long_path}", "x", long_path, None, None, ALLOW),
        *((url, "", "", None, None, ALLOW) for url in (None, "", "casino.net/en/")),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(frame(spark, "url string", cases)), rules, site_rules
    )
    columns = ("url", "host", "path", "rule", "mined_rule", "verdict")
    assert sort_by_repr(
        tuple(row[name] for name in columns) for row in collect_rows(classified_df)
    ) == sort_by_repr(cases)
    assert "Python" not in plan_of(classified_df)


def test_ties_prefer_first_site_rule_and_highest_support_then_last_mined_rule(spark):
    mined_rules = [
        (["path:a"], 0.9, 0.2),
        (["path:b"], 0.9, 0.1),
        (["path:c"], 0.9, 0.1),
        (["path:d"], 1.0, 0.01),
    ]
    urls = [
        (f"http://{host_and_path}",)
        for host_and_path in ("x/a/b", "x/b/c", "x/a/d", "y/a")
    ]
    rules_df = frame(
        spark, "tokens array<string>, confidence double, support double", mined_rules
    )
    classified_df = classify_urls(
        frame(spark, "url string", urls),
        rules_df,
        [SiteRule(ALLOW, "y"), SiteRule(BLOCK, "y")],
    )
    assert sorted(classified_df.select("path", "mined_rule", "verdict").collect()) == [
        ("/a", "path:a", ALLOW),
        ("/a/b", "path:a", BLOCK),
        ("/a/d", "path:d", BLOCK),
        ("/b/c", "path:c", BLOCK),
    ]


def test_always_cooccurring_tokens_are_merged_without_losing_rules(spark, monkeypatch):
    monkeypatch.delattr(url_rules, "_rules_in_long_baskets")
    rows = []
    for i in range(80):
        segments = "abc" * (i % 2) + "de" * (i % 4 > 1) + "f"
        rows.append(
            (
                f"http://1/{'/'.join(segments)}/{i}",
                {f"path:{segment}" for segment in segments},
                len(segments) == 6,
            )
        )
    labelled_df = frame(
        spark, LABELLED_SCHEMA, [(url, blocked) for url, _, blocked in rows]
    )
    actual = mine_block_rules(labelled_df, max_basket=2).collect()
    assert len(actual) == 6 and {
        frozenset(tokens): metrics for tokens, *metrics in actual
    } == brute_force_rules(rows, 5)


def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(spark):
    path = generate_text(500, 1).replace(" ", "/")
    urls = [(f"http://a.test/{path}/{i}", True) for i in range(20)]
    rules_df = mine_block_rules(frame(spark, LABELLED_SCHEMA, urls), max_basket=8)
    tokens = {"host:a", "host:test", *(f"path:{word}" for word in path.split("/"))}
    assert sorted(rule.tokens for rule in rules_df.collect()) == [
        [token] for token in sorted(tokens)
    ]


def test_long_path_shared_with_allowed_urls_yields_no_rule(spark):
    path = generate_text(100, 2).replace(" ", "/")
    urls = [
        (f"http://{host}/{path}/{i}", host == "bad")
        for host in ("good", "bad")
        for i in range(5)
    ]
    assert mine_block_rules(frame(spark, LABELLED_SCHEMA, urls)).collect() == [
        (["host:bad"], 1.0, 0.5)
    ]


def test_host_rule_is_mined_regardless_of_dataset_size(spark):
    blocked_counts = {
        "casino.test/": 20,
        "pills.test/": 5,
        "free.keys.test/": 5,
        "rare.test/": 4,
        "free.test/odd/": 5,
    }
    urls = [
        (f"http://{site}{i}", True)
        for site, count in blocked_counts.items()
        for i in range(count)
    ]
    urls += [
        (f"http://{host}.test/{i}", False)
        for host in ("free", "keys")
        for i in range(3000)
    ]
    actual = mine_block_rules(frame(spark, LABELLED_SCHEMA, urls)).collect()
    assert sorted(
        (sorted(tokens), confidence, round(support * len(urls)))
        for tokens, confidence, support in actual
    ) == [
        (["host:casino"], 1.0, 20),
        (["host:free", "host:keys"], 1.0, 5),
        (["host:pills"], 1.0, 5),
    ]


def test_fewer_labels_than_min_count_yield_no_rules(spark):
    assert mine_block_rules(
        frame(
            spark,
            LABELLED_SCHEMA,
            [("http://a.test/1", True), ("http://a.test/2", True)],
        )
    ).isEmpty()


def test_no_labelled_urls_yield_no_rules(spark):
    rules_df = mine_block_rules(frame(spark, LABELLED_SCHEMA, [(None, True)]))
    assert (
        rules_df.isEmpty()
        and classify_urls(frame(spark, "url string", []), rules_df).isEmpty()
    )
