"""Test URL rules and host reputation using synthetic hosts with known bad-page rates."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.llm.queries import URL_RULES
from flowguard.llm.reputation import (
    MAX_PRIOR_STRENGTH,
    posterior_lower_bound,
    estimate_prior_strength,
)
from flowguard.llm.url_filter import classify_urls, create_rules_df
from flowguard.llm.urls import COMPOUND_SUFFIXES, domain_and_suffix
from tests.llm.corpus import evaluate_on_texts
from tests.rows import collect_rows

LONG_HOST = "a." * 20_000 + "org"

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://Example.ORG/en/2?x=/es/#y": ("example.org", "/en/2", "org/", "allow"),
    "http://a.b.example.org/es/1": (
        "a.b.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/", "block"),
    "http://tie.net/abcd": ("tie.net", "/abcd", "net/abcd", "block"),
    f"://{LONG_HOST}/": (LONG_HOST, "/", "org/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, urls):
    row_ids = pa.array(range(len(urls)), pa.int64())
    conflicting_columns = dict.fromkeys(
        ["page_id", "host", "page", "rules", "bound"], row_ids
    )
    return spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string()), **conflicting_columns})
    )


def make_outcomes_df(spark, counts):
    """Build an outcomes DataFrame from per-host (good, bad) page counts."""
    rows = [
        {"url": f"https://{host}/", "bad": is_bad}
        for host, (good_count, bad_count) in counts.items()
        for is_bad in [False] * good_count + [True] * bad_count + [None]
    ]
    schema = pa.schema({"url": pa.string(), "bad": pa.bool_()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def test_longest_matching_rule_applies_without_python_udfs(spark, capsys):
    rules = URL_RULES | {
        "tie.net/": "allow",
        "net/abcd": "block",
        "tie.net/abc": "maybe",
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*URL_RULE_CASES] * 2),
        make_outcomes_df(spark, {}),
        create_rules_df(spark, rules),
    )
    rows = collect_rows(classified_df, "page_id")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        *URL_RULE_CASES.values()
    ] * 2
    assert all(
        row["page"] == row["rules"] == row["bound"] == row["page_id"] for row in rows
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "ExistingRDD"))


def test_reputation_combines_host_evidence_with_domain_prior(spark):
    counts = {f"{n}.site{m}.com": (18, 2) for n in range(3) for m in range(15)}
    counts |= {f"{n}.spam{m}.com": (1, 19) for n in range(3) for m in range(3)}
    counts |= {"hacked.site0.com": (20, 2000), "unlucky.site1.com": (0, 1)}
    expected = {
        "0.site2.com/": "allow",
        "0.spam0.com/": "block",
        "new.spam0.com/": "block",
        "user@new.spam0.com.:8080/": "block",
        "0.spam0.com/fr/": "allow",
        "hacked.site0.com/": "block",
        "new.site0.com/": "allow",
        "unlucky.site1.com/": "allow",
        "never.seen.net/": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{address}" for address in expected])
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, counts), create_rules_df(spark, URL_RULES)
    )
    rows = collect_rows(classified_df, "page_id")
    assert [row["verdict"] for row in rows] == list(expected.values())
    assert all(0 <= row["bad_share_bound"] < row["bad_share"] < 1 for row in rows)


@pytest.mark.parametrize("strength", [4, 30, 10**6])
def test_estimated_prior_strength_matches_true_value(spark, strength):
    rng = np.random.default_rng(0)
    domain_ids = rng.integers(40, size=6000)
    labelled_counts = rng.integers(80, size=6000)
    bad_rates = rng.uniform(0.1, 0.6, 40)[domain_ids]
    bad_counts = rng.binomial(
        labelled_counts, rng.beta(strength * bad_rates, strength * (1 - bad_rates))
    )
    hosts_df = spark.createDataFrame(
        pa.table({"domain": domain_ids, "labelled": labelled_counts, "bad": bad_counts})
    )
    assert estimate_prior_strength(hosts_df, ["domain"]) == pytest.approx(
        min(strength, MAX_PRIOR_STRENGTH), rel=0.12
    )


def test_lower_bound_approximates_posterior_quantile(spark):
    beta_params = [
        (1.0, 1.0),
        (2.0, 30.0),
        (9.0, 1.5),
        (40.0, 35.0),
        (0.2, 3.0),
        (12.0, 0.1),
    ]
    bounds = spark.createDataFrame(beta_params, "alpha double, beta double")
    bounds = [
        bound for (bound,) in bounds.select(posterior_lower_bound(0.95)).collect()
    ]
    expected = [
        np.quantile(np.random.default_rng(0).beta(*params, 200_000), 0.05)
        for params in beta_params
    ]
    assert bounds[:4] == pytest.approx(expected[:4], abs=0.01)
    assert all(bound <= quantile for bound, quantile in zip(bounds[4:], expected[4:]))


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "a.b.example.com": ["example.com", "com"],
        "www.example.co.uk:443": ["example.co.uk", "co.uk"],
        "localhost": ["localhost", "localhost"],
        "192.0.2.7:80": ["192.0.2.7", ""],
        "[2001:db8::1]:80": ["[2001:db8::1]", ""],
        "": ["", ""],
    }
    actual = evaluate_on_texts(
        spark, list(expected), F.array(*domain_and_suffix("text", COMPOUND_SUFFIXES))
    )
    assert actual == list(expected.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_outcomes_df(spark, {})).collect()
        == []
    )
