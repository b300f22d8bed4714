"""Tests for URL rule matching on example URLs, and for host reputation on synthetic hosts with known bad-page rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm.corpus import PAGES
from marketbars.llm.queries import URL_RULES
from marketbars.llm.reputation import beta_quantile, compute_host_reputation, split_host
from marketbars.llm.urls import UrlRule, label_pages_by_content, classify_urls
from tests.building import make_df, collect_sorted_tuples
from tests.llm.building import collect_by_id, generate_text, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, bad boolean"
HOST_COUNTS_SCHEMA = "host string, labelled bigint, bad bigint"


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(urls)], PAGES
        )
    )


def test_longest_matching_rule_takes_precedence(spark, either_join):
    expected = {
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", "allow"),
        "://tie.example/": ("tie.example", "/", "tie.example/", "block"),
        "http://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, "allow")),
    }
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.example"),
        UrlRule("block", "tie.example"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, expected), make_df(spark, [], OUTCOMES_SCHEMA), rules
    )
    assert collect_by_id(classified_df, "host", "path", "rule", "verdict") == dict(
        enumerate(expected.values())
    )


def test_split_host_extracts_suffix_and_registered_domain(spark):
    expected = {
        "me@a.b.example.com.:8080": ("com", "example.com"),
        "shop.example.co.uk": ("co.uk", "example.co.uk"),
        "www.me.pages.example": ("pages.example", "me.pages.example"),
        **{host: ("", host) for host in ("10.0.0.1", "[::1]", "localhost", "")},
    }
    hosts_df = make_df(spark, [(host,) for host in expected], "host string")
    assert (
        collect_by_id(
            hosts_df.withColumns(split_host(F.col("host"), ["pages.example"])),
            "suffix",
            "domain",
        )
        == expected
    )


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark):
    def make_outcome_rows(host, n_bad, n_good):
        return [(f"http://{host}/", True)] * n_bad + [
            (f"http://{host}/", False)
        ] * n_good

    outcomes = [
        *[
            row
            for n in range(30)
            for row in make_outcome_rows(f"h{n}.fine{n % 6}.example", n % 3, 20)
        ],
        *[
            row
            for n in range(40)
            for row in make_outcome_rows(f"h{n}.spam.example", 20, n % 3)
        ],
        *make_outcome_rows("unlucky.fine0.example", 1, 0),
        *make_outcome_rows("hacked.fine1.example", 60, 1),
        *make_outcome_rows("honest.spam.example", 0, 25),
        *[("http://new.spam.example/", None), (None, False)],
    ]
    hosts = [
        "new.spam",
        "new.spam",
        "honest.spam",
        "unlucky.fine0",
        "hacked.fine1",
        "new.unknown",
    ]
    pages_df = make_pages_df(
        spark,
        [
            *[f"https://{host}.example/x" for host in hosts],
            "http://h1.spam.example/about",
        ],
    )
    classified_df = classify_urls(
        pages_df,
        make_df(spark, outcomes, OUTCOMES_SCHEMA),
        [UrlRule("allow", "spam.example", "/about")],
    )
    assert collect_by_id(classified_df, "verdict") == dict(
        enumerate(["block", "block", "allow", "allow", "block", "allow", "allow"])
    )


@pytest.mark.parametrize("probability", [0.01, 0.1, 0.9])
def test_beta_quantile_matches_empirical_quantiles(probability):
    shapes = np.array(
        [
            (1, 1),
            (0.01, 2),
            (2, 0.01),
            (1.7, 0.3),
            (0.5, 0.5),
            (3, 900),
            (40, 25),
            (3e9, 1e9),
        ]
    )
    empirical_quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 1_000_000), probability)
        for shape in shapes
    ]
    assert beta_quantile(*shapes.T, probability) == pytest.approx(
        empirical_quantiles, abs=0.003
    )


def test_shrinkage_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 6, 400), 15)
    true_rates = rng.beta(domain_rates * 30, (1 - domain_rates) * 30)
    n_labelled = rng.integers(1, 12, 6_000)
    n_labelled[::150] = 5_000
    n_bad = rng.binomial(n_labelled, true_rates)
    rows = [
        (f"h{n:04}.d{n // 15}.example", int(n_labelled[n]), int(n_bad[n]))
        for n in range(6_000)
    ]
    reputation = (
        compute_host_reputation(make_df(spark, rows, HOST_COUNTS_SCHEMA))
        .orderBy("host")
        .toArrow()
    )
    assert np.mean(
        (reputation["bad_rate"].to_numpy() - true_rates) ** 2
    ) < 0.25 * np.mean((n_bad / n_labelled - true_rates) ** 2)
    assert np.mean(
        reputation["bad_rate_bound"].to_numpy() <= true_rates
    ) == pytest.approx(0.9, abs=0.05)


def test_pages_are_labelled_by_visible_text(spark):
    hidden_markup = f"<script>{'a &amp;&amp; b ' * 99}</script><!-- {'x ' * 99} -->"
    html_pages = [
        f"{hidden_markup}<p>{generate_text(1)}</p>",
        f"{hidden_markup}<p>short",
        generate_text(1).replace(" ", "&amp;&amp; "),
        "",
        None,
    ]
    pages_df = make_df(
        spark,
        [(page_id, str(page_id), html) for page_id, html in enumerate(html_pages)],
        PAGES,
    )
    assert collect_sorted_tuples(label_pages_by_content(pages_df), "url", "bad") == [
        ("0", False),
        ("1", True),
        ("2", True),
        ("3", True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_df(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )
