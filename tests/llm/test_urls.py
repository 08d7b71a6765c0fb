"""Tests for URL classification. All hosts and pages defined here are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cropclimate.llm import queries, urls
from tests.support import collect_sorted

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def make_pages_df(spark, page_urls):
    df = spark.createDataFrame(list(enumerate(page_urls)), "page_id long, url string")
    return df.withColumns(
        {name: lit(name) for name in ("host", "key", "rule", "verdict")}
    )


def make_outcome_rows(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"http://{host}/", i < bad_count) for i in range(bad_count + good_count)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "https://example.org/es/#a": ("example.org", "/es/", "example.org/es/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://a.com/de/\n://b.org/": ("a.com", "/de/\n://b.org/", "com/de/"),
        "://com/fr/": ("com", "/fr/", "com/fr/"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    reputation_df = urls.host_reputation(spark.createDataFrame([], OUTCOMES_SCHEMA))
    result_df = urls.classify_urls(
        make_pages_df(spark, cases), reputation_df, queries.URL_RULES
    )
    expected = [(*parts, verdicts.get(parts[2], "allow")) for parts in cases.values()]
    assert [row[1:5] for row in collect_sorted(result_df)] == expected
    assert urls.classify_urls(make_pages_df(spark, []), reputation_df).isEmpty()


def test_low_volume_hosts_shrink_toward_domain_prior(spark, monkeypatch):
    rows = [
        ("http://new.farm.co.uk/", None),
        ("http://user@10.0.0.1:80/", None),
        (None, None),
    ]
    for i in range(8):
        rows += make_outcome_rows(f"h{i}.farm.co.uk", 19, 1) + make_outcome_rows(
            f"h{i}.news.co.uk", 1, 19
        )
    rows += make_outcome_rows("unlucky.news.co.uk", 1, 0) + make_outcome_rows(
        "hacked.news.co.uk", 30, 3
    )
    reputation_df = urls.host_reputation(spark.createDataFrame(rows, OUTCOMES_SCHEMA))
    by_host = {row.host: row for row in reputation_df.collect()}
    assert by_host["new.farm.co.uk"][1:6] == ("farm.co.uk", "co.uk", 1, 0, 0)
    assert by_host["user@10.0.0.1:80"][1:3] == ("10.0.0.1", "")
    assert all(0 <= row.lower_bound < row.bad_rate < 1 for row in by_host.values())

    expected = {
        "http://h0.farm.co.uk/": "block",
        "http://h0.farm.co.uk/about": "allow",
        "http://h0.news.co.uk/": "allow",
        "http://unlucky.news.co.uk/": "allow",
        "http://hacked.news.co.uk/": "block",
        "http://unseen.net/": "allow",
    }
    assert (
        by_host["new.farm.co.uk"].bad_rate
        > 0.8
        > by_host["unlucky.news.co.uk"].bad_rate
    )
    monkeypatch.setattr(urls, "_MAX_HOT_HOSTS", 15)
    pages_df = make_pages_df(spark, expected)
    rules = [urls.Rule("allow", "farm.co.uk", "/about")]
    actual = collect_sorted(
        urls.classify_urls(pages_df.union(pages_df), reputation_df, rules)
    )
    assert [row[4] for row in actual[::2]] == list(expected.values()) and actual[
        ::2
    ] == actual[1::2]
    assert all(row[5] == by_host[row[1]].bad_rate for row in actual[:-2])


def test_estimates_prior_strength_from_data(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(5, 80, 3_000)
    bad_counts = rng.binomial(trials, rng.beta(0.3 * 12, 0.7 * 12, 3_000))
    rows = [("", float(n), float(b)) for n, b in zip(trials, bad_counts)]
    hosts_df = spark.createDataFrame(rows, "domain string, trials double, bad double")
    assert urls._estimate_prior_strength(hosts_df, ["domain"]) == pytest.approx(
        12, rel=0.15
    )


def test_labels_pages_by_visible_text(spark):
    prose = "<p>Rain fell on the fields all week. The harvest was late but good.</p>"
    cases = {
        f'<script>var casino = "</p>";</script><!-- poker -->{prose}': False,
        f"{prose}<footer>Best Casino</footer>": True,
        "<p>" + "BUY!! NOW!! " * 50_000: True,
        "<script>" * 50_000: None,
        "": None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(None, html) for html in cases], "url string, html string"
    )
    assert [row.is_bad for row in urls.label_pages(pages_df).collect()] == list(
        cases.values()
    )


def test_classifies_every_sample_page(spark, sample_dir):
    result_pdf = queries.url_verdicts(spark, sample_dir).toPandas()
    assert len(result_pdf) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    unmatched_pdf = result_pdf[result_pdf.rule.isna()]
    assert (
        (unmatched_pdf.lower_bound > 0.5) == (unmatched_pdf.verdict == "block")
    ).all()
    assert (
        result_pdf.bad_rate.notna().all()
        and (unmatched_pdf.verdict == "allow").mean() > 0.8
    )
