"""Test URL rules on hand-computed cases and host reputation scores on simulated hosts with known bad-page rates."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from paysieve.llm import queries, urls
from paysieve.llm.host_reputation import (
    beta_quantile,
    compute_host_reputation,
    judge_urls,
    is_low_quality_page,
)
from tests.llm.support import prose, read_sample_rows
from tests.support import index_by_key


def pages(spark, labelled_urls):
    rows = [
        (page_id, url, is_bad, "extra", "extra")
        for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    return spark.createDataFrame(
        rows, "page_id long, url string, bad boolean, host string, bad_rate string"
    )


def test_url_rules_handle_edge_cases_without_labels(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "://example.com/de/\nmore": (
            "example.com",
            "/de/\nmore",
            "example.com/de/",
            "block",
        ),
        "https://É.org/fr/http://example.net/": (
            "É.org",
            "/fr/http://example.net/",
            "org/fr/",
            "allow",
        ),
        "https://example.net:8080/": ("example.net:8080", "/", None, "allow"),
        f"https://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    pages_df = pages(spark, [(url, None) for url in cases])
    actual = (
        judge_urls(pages_df.union(pages_df), col("bad"), queries.URL_POLICY)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in actual[::2]] == list(cases.values()) and actual[
        ::2
    ] == actual[1::2]


def test_extracts_registered_domain_and_suffix(spark):
    cases = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "user@www.example.com.:80": ("example.com", "com"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = spark.createDataFrame([(host,) for host in cases], "host string")
    assert hosts_df.select(
        *urls.extract_domain_and_suffix(col("host"))
    ).collect() == list(cases.values())


@pytest.mark.usefixtures("as_if_large")
def test_domain_prior_dominates_only_for_hosts_with_few_labels(spark):
    labelled_urls = [
        (f"http://h{h}.good{d}.test/", n == 0)
        for d in range(6)
        for h in range(5)
        for n in range(20)
    ]
    labelled_urls += [
        (f"http://h{h}.farm.test/", n > 0) for h in range(12) for n in range(20)
    ]
    labelled_urls += [("http://unlucky.good0.test/", True)]
    labelled_urls += [("http://new.farm.test/", None), ("http://new.other.test/", None)]
    labelled_urls += [("http://hacked.good1.test/", n > 8) for n in range(50)] + [
        ("http://new.good1.test/", None)
    ]
    result_df = judge_urls(pages(spark, labelled_urls), col("bad"))
    blocked_hosts = {
        row.host for row in result_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {
        *(f"h{h}.farm.test" for h in range(12)),
        "new.farm.test",
        "hacked.good1.test",
    }


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    labelled_urls = []
    for domain, domain_rate in enumerate(rng.beta(2, 3, 60)):
        for host_index, rate in enumerate(
            rng.beta(20 * domain_rate, 20 * (1 - domain_rate), 12)
        ):
            true_rates[host := f"h{host_index}.d{domain}.test"] = rate
            labelled_urls += [
                (f"http://{host}/", bool(draw < rate))
                for draw in rng.random(rng.integers(1, 15))
            ]
    actual = index_by_key(compute_host_reputation(pages(spark, labelled_urls)), "host")
    shrinkage_mse = np.mean(
        [(actual[host]["bad_rate"] - rate) ** 2 for host, rate in true_rates.items()]
    )
    raw_mse = np.mean(
        [
            (actual[host]["bad"] / actual[host]["labelled"] - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert shrinkage_mse < raw_mse / 3
    assert (
        0.92
        < np.mean(
            [
                actual[host]["bad_rate_bound"] <= rate
                for host, rate in true_rates.items()
            ]
        )
        < 0.98
    )


def test_beta_quantiles_match_simulation(spark):
    shapes = [(1.0, 1.0), (2.0, 30.0), (30.0, 2.0), (5.5, 4.5), (4e6, 6e6), (0.3, 9.0)]
    result_df = spark.createDataFrame(shapes, "a double, b double").select(
        beta_quantile(col("a"), col("b"), 0.05)
    )
    simulated = [
        np.quantile(np.random.default_rng(0).beta(*shape, 400_000), 0.05)
        for shape in shapes
    ]
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        simulated, abs=0.005
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    text = prose("page", 60)
    cases = {
        f"<script>casino()</script><p title='casino'>{text}</p>": False,
        f"<p>{text} Casino</p>": True,
    }
    cases |= {
        text.replace(" ", "$$$ "): True,
        "<br>" * 100_000: True,
        "<" * 100_000: False,
        "": True,
        None: None,
    }
    result_df = spark.createDataFrame(
        [(html,) for html in cases], "html string"
    ).select(is_low_quality_page(col("html")))
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_every_sample_page_has_a_verdict(spark, sample_dir):
    verdicts = index_by_key(queries.url_verdicts(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        row = verdicts.pop(page["page_id"])
        assert (
            f"://{row['host']}{row['path']}" in page["url"]
            and 0 <= row["bad_rate_bound"] <= row["bad_rate"] <= 1
        )
    assert not verdicts


def test_handles_empty_input(spark):
    assert judge_urls(pages(spark, []), col("bad")).isEmpty()
