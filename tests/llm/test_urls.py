"""Test URL rules and host reputation. All hosts and the credentials in one URL are synthetic test data."""

import numpy as np
import pytest

from tests.llm.corpora import assert_same_rows, with_conflicting_columns
from topicmill.llm.urls import host_reputation, classify_urls
from topicmill.operators.bounds import create_local_dataframe

ALLOW = ["org/", "com/fr/", "a.net/x"]
BLOCK = ["example.org/es/", "example.org/en/1", "com/de/", "net/xyz"]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, [(url, "old") for url in urls], "url string, host string"
        )
    )


def create_outcomes_df(spark, counts):
    rows = [
        (f"https://{host}/{i}", i < n_bad)
        for host, (n_bad, n_total) in counts.items()
        for i in range(n_total)
    ]
    return create_local_dataframe(
        spark, [*rows, (None, None)], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    long_path = "/" + "p" * 100_000
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x=/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("a://É.com/de/\nb://c", "É.com", "/de/\nb://c", "com/de/", "block"),
        ("http://me:pw@x.com:80/de/", "me:pw@x.com:80", "/de/", None, "allow"),
        ("http://a.net/xyz", "a.net", "/xyz", "net/xyz", "block"),
        (f"http://org{long_path}", "org", long_path, "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        create_outcomes_df(spark, {}),
        ALLOW,
        BLOCK,
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_same_rows(
        classified_df.select("site", "bad_share").distinct(), [("mine", 0.5)]
    )


def assert_verdicts(spark, extra_counts, expected_verdicts):
    counts = {f"h{i}.spam.co.uk": (18 + i % 3, 20) for i in range(8)}
    counts |= {f"h{i}.fine{j}.co.uk": (i % 3, 20) for i in range(8) for j in range(5)}
    pages_df = create_pages_df(spark, [f"http://{host}/" for host in expected_verdicts])
    classified_df = classify_urls(
        pages_df,
        create_outcomes_df(spark, counts | extra_counts),
        allow=["ok.spam.co.uk/"],
    )
    assert_same_rows(
        classified_df.select("host", "verdict"),
        [(host.lower(), verdict) for host, verdict in expected_verdicts.items()],
    )


def test_hosts_with_few_labels_fall_back_to_domain_reputation(spark):
    blocked = dict.fromkeys(["new.spam.co.uk", "u@NEW.spam.co.uk.:80"], "block")
    allowed = dict.fromkeys(
        ["unlucky.fine0.co.uk", "new.co.uk", "10.0.0.1", "ok.spam.co.uk"], "allow"
    )
    assert_verdicts(spark, {"unlucky.fine0.co.uk": (1, 1)}, blocked | allowed)


def test_variance_between_hosts_weakens_domain_prior(spark):
    blocked = dict.fromkeys(["hacked.fine1.co.uk", "h0.spam.co.uk"], "block")
    allowed = dict.fromkeys(
        ["h0.fine1.co.uk", "new.fine1.co.uk", "new.spam.co.uk"], "allow"
    )
    assert_verdicts(spark, {"hacked.fine1.co.uk": (38, 40)}, blocked | allowed)


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_means = enumerate(rng.beta(3, 6, 30))
    true_rate_by_host = {
        f"h{i}.d{j}.com": rng.beta(20 * mean, 20 * (1 - mean))
        for j, mean in domain_means
        for i in range(20)
    }
    counts = {
        host: (rng.binomial(8, rate), 8) for host, rate in true_rate_by_host.items()
    }
    reputation_pdf = (
        host_reputation(create_outcomes_df(spark, counts))
        .toPandas()
        .set_index("site")
        .loc[list(true_rate_by_host)]
    )

    true_rates = np.array(list(true_rate_by_host.values()))
    raw_rates = np.array([n_bad / n_total for n_bad, n_total in counts.values()])
    assert ((reputation_pdf.bad_share - true_rates) ** 2).mean() < 0.4 * (
        (raw_rates - true_rates) ** 2
    ).mean()
    assert (reputation_pdf.bad_share_bound < true_rates).mean() == pytest.approx(
        0.94, abs=0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(
        classify_urls(
            create_pages_df(spark, []), create_outcomes_df(spark, {}).limit(0)
        ),
        [],
    )
