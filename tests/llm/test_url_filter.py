"""Tests for URL rules, lexical features and the URL classifier. All URLs are synthetic."""

import math
import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from clearwell.llm.queries import URL_RULES, read_corpus_table
from clearwell.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    train_url_classifier,
    lexical_features,
    training_rows,
)
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    generate_random_text,
    count_values,
    add_conflicting_columns,
)

URL_RULE_CASES = {
    "http://A.Example.NET/en/X?y=/z": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net#/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "x://org/fr/a\nb://c": ("org", "/fr/a\nb://c", "org/fr/", ALLOW),
    "https://É.magnet/": ("É.magnet", "/", None, None),
    "example.com/de/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_urls(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url STRING")


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(make_urls(spark, URL_RULE_CASES), URL_RULES)
    assert {row.url: tuple(row[1:]) for row in result_df.collect()} == URL_RULE_CASES


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.b"), UrlRule(BLOCK, "A.B"), UrlRule(ALLOW, "a.b")]
    assert apply_rules(make_urls(spark, ["x://a.b/"]), rules).first().verdict == BLOCK


def test_lexical_features(spark):
    features = lexical_features(F.col("url"))
    actual = (
        make_urls(spark, ["x://aab-/1//2?a=1&b#c&d", ""])
        .withColumns(features)
        .collect()
    )

    expected = {"length": 23, "depth": 2, "parameters": 2, "digit_ratio": 3 / 23}
    expected |= {"host_hyphens": 1, "host_entropy": 1.5}
    assert {name: actual[0][name] for name in expected} == pytest.approx(expected)
    assert set(actual[1][1:]) == {0}


def test_classifies_held_out_and_edge_case_urls(spark):
    rng, rows = random.Random(4), []
    for index in range(300):
        name = generate_random_text(rng, 1)
        rows.append(
            (
                index,
                f"https://{name}.{rng.choice(['test', 'example'])}/{name}.html",
                ALLOW,
            )
        )
        tracking_params = "&".join(
            f"p={rng.getrandbits(30)}" for _ in range(rng.randint(0, 3))
        )
        rows.append(
            (
                index,
                f"http://{name}-{index}.{rng.choice(['test', 'bad'])}/?{tracking_params}",
                BLOCK,
            )
        )
    labelled_df = create_small_dataframe(
        spark, [*rows, (0, None, None)], "number INT, url STRING, verdict STRING"
    )
    classifier = train_url_classifier(
        add_conflicting_columns(labelled_df.filter("number < 200")),
        trees=3,
        sample_urls=300,
    )

    predictions_df = classifier.judge(
        labelled_df.filter("number >= 200").withColumnRenamed("verdict", "truth")
    )
    edge_cases = add_conflicting_columns(
        make_urls(
            spark,
            [*URL_RULE_CASES, *URL_RULE_CASES, "http://long.test/" + "ab/" * 30_000],
        )
    )
    edge_cases = classifier.judge(edge_cases, URL_RULES).collect()

    assert count_values(predictions_df, "truth", "verdict") == {
        (ALLOW, ALLOW): 100,
        (BLOCK, BLOCK): 100,
    }
    assert len(edge_cases) == 2 * len(URL_RULE_CASES) + 1
    assert all(
        row.verdict == URL_RULE_CASES[row.url][3] for row in edge_cases if row.rule
    )
    assert all(
        row.verdict and 0 <= row.block_score <= 1 and row.features == "mine"
        for row in edge_cases
    )


def generate_noisy_urls(count):
    """Yield (url, label) pairs with distinct domains. Lexical features predict about 90% of labels."""
    rng = random.Random(5)
    for index in range(count):
        name = f"{generate_random_text(rng, 1)}{index:x}"
        is_spam = rng.random() < 0.5
        path = (
            f"{rng.getrandbits(40)}?id={index}&ref=1"
            if is_spam
            else generate_random_text(rng, 1)
        )
        yield f"https://{name}.test/{path}", int(is_spam != (rng.random() < 0.1))


def test_classifies_unseen_domains_by_lexical_features(spark):
    rows = [
        (url, BLOCK if label else ALLOW) for url, label in generate_noisy_urls(3000)
    ]
    train_df = create_small_dataframe(spark, rows[:2000], "url STRING, verdict STRING")
    test_df = create_small_dataframe(spark, rows[2000:], "url STRING, truth STRING")
    assert (
        train_url_classifier(train_df, trees=4)
        .judge(test_df)
        .filter("verdict = truth")
        .count()
        >= 850
    )


def test_training_features_have_no_target_leakage(spark):
    rows = [(f"https://site{n % 7}.test/{n}.html", n % 3 // 2) for n in range(60)]

    def compute_features(flipped_url):
        labelled_rows = [(url, label ^ (url == flipped_url)) for url, label in rows]
        train_df = training_rows(
            create_small_dataframe(spark, labelled_rows, "url STRING, label INT"), 100
        )
        return {row.url: row.features for row in train_df.collect()}

    before = compute_features(None)
    for url, _ in rows[:2]:
        after = compute_features(url)
        assert after[url] == before[url] and after != before


def test_rules_and_features_match_python_reference_for_all_pages(spark, data_dir):
    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    pages = apply_rules(
        read_corpus_table(spark, data_dir, "pages").select("url"), URL_RULES
    )
    for url, *actual in pages.withColumns(lexical_features(F.col("url"))).collect():
        parts = urlsplit(url)
        host, path, query = parts.netloc.lower(), parts.path, parts.query
        matching_rules = (r for r in URL_RULES if f".{host}".endswith(f".{r.host}"))
        matching_rules = [
            (r.name, r.verdict) for r in matching_rules if path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda pair: len(pair[0]), default=(None, None))
        num_host_labels, depth, num_params = (
            sum(map(bool, text.split(separator)))
            for text, separator in zip((host, path, query), "./&")
        )
        structural_features = [
            len(url),
            len(host),
            len(path),
            num_host_labels,
            host.count("-"),
            depth,
        ]
        char_features = [
            sum(map(str.isdigit, url)) / len(url),
            entropy(url),
            entropy(host),
        ]
        assert actual[:4] == [host, path, *rule]
        assert actual[4:] == pytest.approx(
            [*structural_features, *char_features, num_params, len(query)]
        )


def test_handles_single_class_and_empty_training_sets(spark):
    pages = make_urls(spark, ["x://a/"])
    blocked_df = pages.withColumn("verdict", F.lit(BLOCK))

    assert train_url_classifier(blocked_df).judge(pages).first().verdict == BLOCK
    untrained = train_url_classifier(blocked_df.limit(0))
    assert untrained.judge(pages).first().verdict == ALLOW
    assert untrained.judge(pages.limit(0)).count() == 0
