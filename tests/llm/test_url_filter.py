import re

import numpy as np

from tallystream.llm import queries
from tallystream.llm.url_filter import (
    compute_host_reputations,
    classify_urls,
    label_by_content,
)
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import capture_all_plans, assert_rows, fetch_rows

OUTCOMES_SCHEMA = "url STRING, is_bad BOOLEAN"


def test_verdict_uses_longest_matching_rule_and_falls_back_to_reputation(spark):
    outcomes = [
        (f"http://h{host}.good{host % 9}.org/", page == 0)
        for host in range(30)
        for page in range(20)
    ]
    outcomes += [
        (f"http://h{host}.spam.co.uk/", page > 0)
        for host in range(6)
        for page in range(20)
    ]
    outcomes += [
        (f"http://shop{host}.co.uk/", False) for host in range(12) for _ in range(20)
    ]
    outcomes += [
        ("http://unlucky.org/", True),
        ("http://bad.com/", None),
        (None, False),
        *[("http://bad.com/", True)] * 50,
    ]
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://A.Example.COM/en/x?y=/z#w": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.net/fr/http://b\n": ("É.net", "/fr/http://b\n", "net/fr/", "block"),
        "http://a.net/" + "p" * 100_000: ("a.net", "/" + "p" * 100_000, None, "allow"),
        "http://bad.com/": ("bad.com", "/", "com/", "allow"),
        "http://bad.com?q": ("bad.com", "", None, "block"),
        "http://h1.spam.co.uk/": ("h1.spam.co.uk", "/", None, "block"),
        "http://u@new.spam.co.uk:80/": ("u@new.spam.co.uk:80", "/", None, "block"),
        "http://new.co.uk/": ("new.co.uk", "/", None, "allow"),
        "http://unlucky.org/": ("unlucky.org", "/", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            [(url, 1, 2) for url in expected] * 2,
            "url STRING, host INT, bad_rate INT",
        )
    )
    verdicts_df = classify_urls(
        pages_df, create_df(spark, outcomes, OUTCOMES_SCHEMA), queries.URL_RULES
    )
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *rest) for url, rest in expected.items()] * 2,
    )


def test_shrinkage_reduces_rate_error_and_lower_bound_holds(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1.5, 4, 60)
    true_rates = {
        f"h{host}.d{host % 60}.org": rng.beta(
            20 * domain_rates[host % 60], 20 * (1 - domain_rates[host % 60])
        )
        for host in range(600)
    }
    outcomes = [
        (host, bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(rng.integers(1, 12))
    ]
    reputations = compute_host_reputations(
        create_df(spark, outcomes, "host STRING, is_bad BOOLEAN")
    ).collect()
    raw_error = sum(
        (row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in reputations
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in reputations)
        < raw_error / 3
    )
    assert (
        np.mean(
            [
                row.bad_rate_bound <= true_rates[row.host]
                for row in reputations
                if row.bad_rate > 0.3
            ]
        )
        >= 0.9
    )


def test_empty_outcomes_allow_all_urls_and_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], OUTCOMES_SCHEMA)
    assert (
        classify_urls(create_df(spark, [("http://a.org/",)], "url STRING"), empty_df)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(empty_df, empty_df).collect() == []


def test_pages_are_labelled_by_visible_text(spark):
    pages = [
        None,
        "",
        "<script>var a;</script>",
        "<p>win$$$ now!!</p>",
        "<style>*{}</style><p>Fish &amp; chips.</p>",
    ]
    labels_df = label_by_content(
        create_df(spark, [("u", page) for page in pages], "url STRING, html STRING")
    )
    assert [row.is_bad for row in labels_df.collect()] == [
        None,
        True,
        True,
        True,
        False,
    ]


def test_query_blocks_outlier_host_even_if_most_of_its_pages_are_good(spark, tmp_path):
    bad_page_counts = {f"site{i}.org": 8 + i % 5 for i in range(20)} | {"junk.org": 40}
    # The hosts and their pages are synthetic.
    pages = [
        (f"http://{host}/", "$$$" if i < num_bad else "prose")
        for host, num_bad in bad_page_counts.items()
        for i in range(100)
    ]
    pages_df = create_df(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "page_id BIGINT, url STRING, html STRING",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert_rows(blocked_df.select("host"), [("junk.org",)] * 100)


def test_query_classifies_every_page_without_python_udfs(spark, sample_tables, capsys):
    verdicts_df, plans = capture_all_plans(
        lambda: queries.url_verdicts(spark, sample_tables), capsys
    )
    assert_rows(
        verdicts_df.select("page_id", "host"),
        fetch_rows(
            sample_tables, "SELECT page_id, lower(split_part(url, '/', 3)) FROM pages"
        ),
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)
