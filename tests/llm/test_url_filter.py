"""Test URL rules and host reputation. All URLs are synthetic."""

from collections import defaultdict

import numpy as np
import pytest

from gatelens.llm.corpus import read_table
from gatelens.llm.queries import URL_RULES, url_verdicts
from gatelens.llm.url_filter import Rule, UrlFilter, beta_quantiles
from tests.llm.support import LARGE_SCALE_CONF, add_conflicting_columns
from tests.support import make_df, collect_by_key, rows_of, settings


def make_pages_df(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return add_conflicting_columns(make_df(spark, rows, "page_id long, url string"))


def make_outcomes_df(spark, counts):
    rows = [
        {"url": f"http://{host}/", "bad": i < n_bad}
        for host, (n_bad, n) in counts.items()
        for i in range(n)
    ]
    return make_df(
        spark, [*rows, {"url": None, "bad": None}], "url string, bad boolean"
    )


@pytest.mark.parametrize("share", [0.05, 0.5, 0.9])
def test_beta_quantiles_match_closed_forms(share):
    shapes = np.array([0.2, 1, 3, 50, 1e6])
    ones = np.ones(5)
    assert beta_quantiles(shapes, ones, share) == pytest.approx(
        share ** (1 / shapes), abs=2e-4
    )
    assert beta_quantiles(ones, shapes, share) == pytest.approx(
        1 - (1 - share) ** (1 / shapes), abs=2e-4
    )
    assert beta_quantiles(
        np.array([1e9, 1e-9]), np.array([3e9, 5]), share
    ) == pytest.approx([0.25, 0], abs=1e-4)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/\n://b": ("net", "/es/\n://b", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://a.net/fr/"
        + "x" * 100_000: ("a.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
    }
    pages_df = make_pages_df(spark, cases)
    actual = rows_of(
        UrlFilter(URL_RULES)
        .judge(pages_df.union(pages_df), make_outcomes_df(spark, {}))
        .orderBy("page_id")
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual[::2]
    ] == list(cases.values())
    assert actual[::2] == actual[1::2] and [
        row["bad_rate"] for row in actual
    ] == pytest.approx([0.3] * len(actual))


@pytest.mark.parametrize("at_scale", [False, True])
def test_hosts_with_few_labels_shrink_toward_domain_rate(spark, at_scale):
    counts = {f"h{i}.spam.co.uk": (19, 20) for i in range(12)}
    counts |= {f"h{i}.fine.co.uk": (1, 20) for i in range(12)}
    counts |= {"unlucky.fine.co.uk": (1, 1), "hacked.fine.co.uk": (150, 300)}
    hosts = [
        "new.spam.co.uk",
        "me@new.spam.co.uk.:81",
        "new.fine.co.uk",
        *list(counts)[-2:],
        "a.test",
        "10.0.0.1",
    ]
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        urls = [f"http://{host}/" for host in hosts]
        actual = collect_by_key(
            UrlFilter().judge(
                make_pages_df(spark, urls), make_outcomes_df(spark, counts)
            ),
            "host",
        )
    assert [actual[host]["verdict"] for host in hosts] == [
        "block",
        "block",
        "allow",
        "allow",
        "block",
        "allow",
        "allow",
    ]
    assert [actual[host]["domain"] for host in hosts] == [
        *["spam.co.uk"] * 2,
        *["fine.co.uk"] * 3,
        "a.test",
        "10.0.0.1",
    ]
    assert (
        actual["new.fine.co.uk"]["bad_rate"]
        < actual["unlucky.fine.co.uk"]["bad_rate"]
        < 0.8
    )
    assert actual["hacked.fine.co.uk"]["bad_rate"] == pytest.approx(0.5, abs=0.02)
    assert all(0 <= row["lower_bound"] < row["bad_rate"] for row in actual.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("block", "test", "/a/"), Rule("allow", "a.test", "/")]
    for ordered_rules in (rules, rules[::-1]):
        (actual,) = rows_of(
            UrlFilter(ordered_rules).judge(
                make_pages_df(spark, ["http://a.test/a/"]), make_outcomes_df(spark, {})
            )
        )
        assert (actual["rule"], actual["verdict"]) == ("test/a/", "block")


@pytest.mark.parametrize("at_scale", [False, True])
def test_public_suffix_rules_support_wildcards_and_exceptions(spark, at_scale):
    lines = [
        "// a comment",
        "",
        None,
        "CO.UK",
        "co.uk and words",
        "*.ck",
        "!www.ck",
        "*.kobe.jp",
        "!city.kobe.jp",
    ]
    domains = {
        "a.b.co.uk": "b.co.uk",
        "co.uk": "co.uk",
        "a.b.com.tr": "com.tr",
        "a.b.c.ck:80": "b.c.ck",
        "a.www.ck": "www.ck",
        "ck": "ck",
        "a.b.c.kobe.jp": "b.c.kobe.jp",
        "a.city.kobe.jp": "city.kobe.jp",
        "[::1]": "[::1]",
        "": "",
    }
    url_filter = UrlFilter(
        suffix_rules=make_df(spark, [{"value": line} for line in lines], "value string")
    )
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        actual = rows_of(
            url_filter.reputation(
                make_pages_df(spark, [f"http://{host}/" for host in domains]),
                make_outcomes_df(spark, {}),
            )
        )
    assert sorted((row["host"], row["domain"]) for row in actual) == sorted(
        domains.items()
    )


def test_posteriors_match_top_down_reference(spark):
    rng, counts = np.random.default_rng(12), {}
    for suffix in ("org", "com.au", "com.tr"):
        for domain, rate in enumerate(rng.beta(1, 2, 5)):
            for host, n_pages in enumerate(rng.integers(1, 15, 4).tolist()):
                path = suffix, f"d{domain}.{suffix}", f"h{host}.d{domain}.{suffix}"
                counts[path] = int(rng.binomial(n_pages, rate)), n_pages
    totals = defaultdict(lambda: np.zeros(2))
    for path, (n_bad, n_pages) in counts.items():
        for depth in range(4):
            totals[path[:depth]] += n_bad, n_pages - n_bad
    posteriors = {(): totals[()] + [0.3, 0.7]}
    for depth in (1, 2, 3):
        leave_one_out = {
            path: posteriors[path[:-1]] - node_counts
            for path, node_counts in totals.items()
            if len(path) == depth
        }
        priors = {path: params / params.sum() for path, params in leave_one_out.items()}
        excess_variance = 0.25 / 11
        max_excess_variance = 0.25
        for path, (rate, good_rate) in priors.items():
            if (n_pages := totals[path].sum()) > 1:
                excess_variance += (
                    totals[path][0] - n_pages * rate
                ) ** 2 / n_pages - rate * good_rate
                max_excess_variance += (n_pages - 1) * rate * good_rate
        prior_strength = (
            1 / np.clip(excess_variance / max_excess_variance, 1 / 1001, 1 / 2) - 1
        )
        posteriors |= {
            path: prior_strength * prior + totals[path]
            for path, prior in priors.items()
        }

    outcomes_df = make_outcomes_df(
        spark, {path[-1]: host_counts for path, host_counts in counts.items()}
    )
    actual = collect_by_key(
        UrlFilter().reputation(make_pages_df(spark, []), outcomes_df), "host"
    )
    for path in counts:
        row, (alpha, beta) = actual[path[-1]], posteriors[path]
        assert (row["domain"], row["bad_rate"]) == (
            path[1],
            pytest.approx(alpha / (alpha + beta)),
        )
        assert row["lower_bound"] == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 100_000), 0.05), abs=0.005
        )


def test_query_blocks_unlabelled_pages_by_domain_reputation_alone(spark, tmp_path):
    domains = ["spam.com.tr", "fine.com.tr", "spam.com.au", "fine.com.au"]
    urls = [f"http://h{i // 40}.{domains[i % 4]}/en/{i}" for i in range(440)]
    make_pages_df(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality", "int(id % 37 = 0) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    unlabelled_df = url_verdicts(spark, tmp_path).filter("page_id >= 400")
    actual = {
        (row["domain"], row["n_labelled"], row["rule"], row["verdict"])
        for row in rows_of(unlabelled_df)
    }
    assert actual == {
        (domain, 0, None, "block" if "spam" in domain else "allow")
        for domain in domains
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            UrlFilter().judge(
                make_pages_df(spark, []), make_outcomes_df(spark, {}).limit(0)
            )
        )
        == []
    )


def test_query_uses_labelled_pages_to_classify_every_page(spark, data_root):
    actual = collect_by_key(url_verdicts(spark, data_root / "sf0.01"), "page_id")
    assert len(actual) == read_table(spark, data_root / "sf0.01", "pages").count()
    assert {row["verdict"] for row in actual.values()} == {"allow", "block"}
    assert any(row["n_labelled"] > row["n_bad"] > 0 for row in actual.values())
